"""Each job with reference SQL gives the same rows as DuckDB on the sf0.01 and odd tables."""
import pytest

from oracle import assert_matches
from tablelab.plans import (accounts, comments, features, files, modeling, profiling, recommender, scoring,
                            series, user_events)
from tablelab.streaming import events as streams

CASES = [
    (user_events.user_event_features, user_events.USER_EVENT_FEATURES_SQL),
    (scoring.roc_curve, scoring.ROC_CURVE_SQL),
    (scoring.score_decile_report, scoring.SCORE_DECILE_REPORT_SQL),
    (scoring.calibration, scoring.CALIBRATION_SQL),
    (scoring.threshold_sweep, scoring.THRESHOLD_SWEEP_SQL),
    (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    (scoring.group_means, scoring.GROUP_MEANS_SQL),
    (scoring.sort_table, scoring.SORT_TABLE_SQL),
    (series.lag_features, series.LAG_FEATURES_SQL),
    (series.rolling_features, series.ROLLING_FEATURES_SQL),
    (series.consecutive_runs, series.CONSECUTIVE_RUNS_SQL),
    (series.missing_periods, series.MISSING_PERIODS_SQL),
    (series.backtest_expanding, series.BACKTEST_EXPANDING_SQL),
    (profiling.missing_counts, profiling.MISSING_COUNTS_SQL),
    (profiling.key_uniqueness, profiling.KEY_UNIQUENESS_SQL),
    (profiling.category_jaccard, profiling.CATEGORY_JACCARD_SQL),
    (profiling.unparseable_integers, profiling.UNPARSEABLE_INTEGERS_SQL),
    (profiling.join_audit, profiling.JOIN_AUDIT_SQL),
    (profiling.merge_all, profiling.MERGE_ALL_SQL),
    (profiling.zip_columns, profiling.ZIP_COLUMNS_SQL),
    (profiling.union_tables, profiling.UNION_TABLES_SQL),
    (profiling.rows_at_positions, profiling.ROWS_AT_POSITIONS_SQL),
    (profiling.set_jaccard, profiling.SET_JACCARD_SQL),
    (accounts.crosstab, accounts.CROSSTAB_SQL),
    (accounts.cohort_retention, accounts.COHORT_RETENTION_SQL),
    (accounts.adjacent_groups, accounts.ADJACENT_GROUPS_SQL),
    (features.dense_ids, features.DENSE_IDS_SQL),
    (features.sparse_crosstab, features.SPARSE_CROSSTAB_SQL),
    (features.feature_matrix, features.FEATURE_MATRIX_SQL),
    (features.scaled_group_means, features.SCALED_GROUP_MEANS_SQL),
    (features.block_labels, features.BLOCK_LABELS_SQL),
    (recommender.user_auc, recommender.USER_AUC_SQL),
    (recommender.pooled_auc, recommender.POOLED_AUC_SQL),
    (recommender.precision_at_k, recommender.PRECISION_AT_K_SQL),
    (recommender.recall_at_k, recommender.RECALL_AT_K_SQL),
    (comments.clean_text, comments.CLEAN_TEXT_SQL),
    (accounts.retention_by_segment, accounts.RETENTION_BY_SEGMENT_SQL),
    (user_events.daily_event_counts, user_events.DAILY_EVENT_COUNTS_SQL),
    (user_events.collapse_repeats, user_events.COLLAPSE_REPEATS_SQL),
    (user_events.event_duration, user_events.EVENT_DURATION_SQL),
    (user_events.time_since_previous, user_events.TIME_SINCE_PREVIOUS_SQL),
    (user_events.transition_counts, user_events.TRANSITION_COUNTS_SQL),
    (user_events.group_sum, user_events.GROUP_SUM_SQL),
    (user_events.level_counts, user_events.LEVEL_COUNTS_SQL),
    (user_events.count_categorical, user_events.COUNT_CATEGORICAL_SQL),
    (user_events.time_unit_profile, user_events.TIME_UNIT_PROFILE_SQL),
    (user_events.period_unit_matrix, user_events.PERIOD_UNIT_MATRIX_SQL),
    (user_events.filter_users, user_events.FILTER_USERS_SQL),
    (user_events.top_levels, user_events.TOP_LEVELS_SQL),
    (user_events.round_to_multiple, user_events.ROUND_TO_MULTIPLE_SQL),
    (user_events.bin_by_width, user_events.BIN_BY_WIDTH_SQL),
    (user_events.mass_below, user_events.MASS_BELOW_SQL),
    (series.lag_matrix, series.LAG_MATRIX_SQL),
    (series.undifference, series.UNDIFFERENCE_SQL),
    (series.assign_intervals, series.ASSIGN_INTERVALS_SQL),
    (series.piecewise_trend, series.PIECEWISE_TREND_SQL),
    (series.group_regression, series.GROUP_REGRESSION_SQL),
    (series.period_box_stats, series.PERIOD_BOX_STATS_SQL),
    (series.fitted_vs_actual, series.FITTED_VS_ACTUAL_SQL),
    (series.error_by_horizon, series.ERROR_BY_HORIZON_SQL),
    (series.rmse_by_category, series.RMSE_BY_CATEGORY_SQL),
    (user_events.interaction_means, user_events.INTERACTION_MEANS_SQL),
    (user_events.dummies, user_events.DUMMIES_SQL),
    (user_events.undummy, user_events.UNDUMMY_SQL),
    (user_events.nth_day_week, user_events.NTH_DAY_WEEK_SQL),
    (user_events.filter_week_window, user_events.FILTER_WEEK_WINDOW_SQL),
    (user_events.filter_top, user_events.FILTER_TOP_SQL),
    (user_events.attach_column, user_events.ATTACH_COLUMN_SQL),
    (user_events.daily_event_sums, user_events.DAILY_EVENT_SUMS_SQL),
    (user_events.resample, user_events.RESAMPLE_SQL),
    (scoring.histogram, scoring.HISTOGRAM_SQL),
    (scoring.chronological_split, scoring.CHRONOLOGICAL_SPLIT_SQL),
    (scoring.classification_report, scoring.CLASSIFICATION_REPORT_SQL),
    (streams.event_stream_dedup, streams.EVENT_STREAM_DEDUP_SQL),
    (streams.event_window_stream, streams.EVENT_WINDOW_STREAM_SQL),
    (user_events.transition_probabilities, user_events.TRANSITION_PROBABILITIES_SQL),
    (user_events.cancel_after_event, user_events.CANCEL_AFTER_EVENT_SQL),
    (user_events.box_stats, user_events.BOX_STATS_SQL),
    (user_events.trim_quantiles, user_events.TRIM_QUANTILES_SQL),
    (user_events.user_period_matrix, user_events.USER_PERIOD_MATRIX_SQL),
    (accounts.kaplan_meier, accounts.KAPLAN_MEIER_SQL),
    (accounts.one_hot, accounts.ONE_HOT_SQL),
    (profiling.constant_columns, profiling.CONSTANT_COLUMNS_SQL),
    (profiling.top_correlations, profiling.TOP_CORRELATIONS_SQL),
    (profiling.select_columns, profiling.SELECT_COLUMNS_SQL),
    (profiling.drop_if_present, profiling.DROP_IF_PRESENT_SQL),
    (scoring.gains_lift_curve, scoring.GAINS_LIFT_CURVE_SQL),
    (scoring.error_profile, scoring.ERROR_PROFILE_SQL),
    (series.forecast_baselines, series.FORECAST_BASELINES_SQL),
    (series.forecast_vintages, series.FORECAST_VINTAGES_SQL),
    (series.backtest_strided, series.BACKTEST_STRIDED_SQL),
    (series.fourier_features, series.FOURIER_FEATURES_SQL),
    (comments.sentiment, comments.SENTIMENT_SQL),
    (comments.explode_top_level, comments.EXPLODE_TOP_LEVEL_SQL),
    (series.forecast_ses, series.FORECAST_SES_SQL),
    (series.forecast_holt, series.FORECAST_HOLT_SQL),
    (series.kalman_filter, series.KALMAN_FILTER_SQL),
    (files.route_files_by_label, files.ROUTE_FILES_BY_LABEL_SQL),
    (user_events.weighted_draws, user_events.WEIGHTED_DRAWS_SQL),
    (scoring.score_stability, scoring.SCORE_STABILITY_SQL),
    (features.gaussian_column, features.GAUSSIAN_COLUMN_SQL),
    (features.sequence_tensor, features.SEQUENCE_TENSOR_SQL),
    (features.sample_exact, features.SAMPLE_EXACT_SQL),
    (features.shuffle_rows, features.SHUFFLE_ROWS_SQL),
    (features.holdout_split, features.HOLDOUT_SPLIT_SQL),
    (modeling.cross_validate, modeling.CROSS_VALIDATE_SQL),
    (profiling.profile_by_target, profiling.PROFILE_BY_TARGET_SQL),
    (profiling.required_columns_report, profiling.REQUIRED_COLUMNS_CHECK_SQL),
    (streams.session_stream, streams.SESSION_STREAM_SQL),
    (streams.kalman_stream, streams.KALMAN_STREAM_SQL),
    (streams.comment_sample_stream, streams.COMMENT_SAMPLE_STREAM_SQL),
    (series.forecast_backtest_search, series.FORECAST_BACKTEST_SEARCH_SQL),
    (series.backtest_grid_search_holt, series.BACKTEST_GRID_SEARCH_HOLT_SQL),
    (files.export_table, files.EXPORT_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches(job(spark, base), base, sql)

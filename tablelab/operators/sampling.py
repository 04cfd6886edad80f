"""Seeded sampling, shuffling and holdout splits.

Randomness comes from :func:`tablelab.functions.columns.seeded_u`, a hash of
the seed and the row key, so results do not depend on partitioning, task
order or retries: the same seed always gives the same sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import seeded_u
from tablelab.operators.ordering import global_rank

#: Ranges of the seeded uniform that rows are counted in to find where a sample ends.
RANGES = 1 << 16


def sample_exact(df: DataFrame, key: Sequence[str], n: int, seed: int,
                 strict: bool = False) -> DataFrame:
    """Uniform sample of exactly ``min(n, N)`` rows without replacement.

    Rows are ordered by a seeded uniform of their key (ties by the key), and
    the first ``n`` are kept: every subset of size ``n`` is equally likely.
    With ``strict`` a table smaller than ``n`` raises ``ValueError``.

    Rows are first counted in equal ranges of the uniform.  Only those up to
    the range in which the ``n``-th row lies are sorted.
    """
    key = list(key)
    tagged = df.withColumn("_u", seeded_u(seed, *key))
    counts = tagged.groupBy(F.floor(F.col("_u") * RANGES).alias("r")).count().collect()
    if strict and sum(c for _, c in counts) < n:
        raise ValueError(f"cannot draw {n} rows from fewer")
    seen, end = 0, 0
    for r, c in sorted(counts):
        if seen >= n:
            break
        seen, end = seen + c, r + 1
    ranked = global_rank(tagged.filter(F.col("_u") * RANGES < end), ["_u", *key], rank_col="_p")
    return ranked.filter(F.col("_p") < n).drop("_u", "_p")


def shuffle_rows(df: DataFrame, key: Sequence[str], seed: int, pos_col: str = "pos") -> DataFrame:
    """A seeded uniformly random permutation: every row once, with its position."""
    tagged = df.withColumn("_u", seeded_u(seed, *key))
    return global_rank(tagged, ["_u", *key], rank_col=pos_col).drop("_u")


def holdout_flags(df: DataFrame, key: Sequence[str], n: int, seed: int,
                  flag_col: str = "is_valid") -> DataFrame:
    """Every row with ``flag_col`` true for a seeded uniform sample of ``min(n, N)``."""
    chosen = sample_exact(df.select(*key), key, n, seed).withColumn(flag_col, F.lit(True))
    out = df.join(chosen, list(key), "left")
    return out.withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(False)))

"""File and database sources and sinks.

* :func:`read_delimited_folder` - delimited files whose headers differ by file.
* :func:`read_string_grid` - an exported cell grid, every value as text.
* :func:`read_sql` - a JDBC query named by an INI connection section.
* :func:`write_table` - append, overwrite or create-only writes, optionally as text.
* :func:`write_by_label` - rows routed to one folder per label.
"""

from __future__ import annotations

import configparser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from tablelab.functions.columns import timestamp_text


def file_headers(spark: SparkSession, folder: str, sep: str = "|") -> DataFrame:
    """The header line of every file below ``folder``, found in one distributed scan.

    Lines are read as text with their file path and block start; a file's
    header is the first line of the block that starts at offset 0 (rows of a
    block keep file order, which ``monotonically_increasing_id`` preserves).
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_seq")))
    firsts = lines.filter(F.col("_start") == 0).groupBy("path").agg(F.min_by("value", "_seq").alias("header"))
    return firsts.select("path", F.split("header", "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
                         .alias("columns"))


def read_delimited_folder(spark: SparkSession, folder: str, sep: str = "|",
                          source_col: str = "source_file") -> DataFrame:
    """Stack delimited files with headers, aligning columns by header name, not position.

    One CSV read matches columns by position, so files are grouped by their
    header (a small table: one row per distinct header), each group is read
    with its own header, and the groups are unioned by name.  Every value is
    text exactly as written (an empty field is null); ``source_col`` holds
    each row's file path.  Columns are ordered by first appearance.
    """
    headers = file_headers(spark, folder, sep).groupBy("columns").agg(F.collect_list("path").alias("paths"))
    groups = headers.collect()
    if not groups:
        return spark.createDataFrame([], StructType([StructField(source_col, StringType())]))
    order: list[str] = []
    for g in groups:
        for c in g["columns"]:
            if c not in order:
                order.append(c)
    parts = []
    for g in groups:
        schema = StructType([StructField(c, StringType()) for c in g["columns"]])
        df = (spark.read.schema(schema).option("sep", sep).option("header", "true")
              .option("enforceSchema", "true").csv(list(g["paths"]))
              .withColumn(source_col, F.col("_metadata.file_path")))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*order, source_col)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write delimited text with every value exactly as it is.

    Spark's CSV writer trims leading and trailing spaces of values by
    default; here both are kept, so a grid read back with
    :func:`read_string_grid` returns the same text.  The target must not
    exist yet.
    """
    (df.write.mode("errorifexists").option("sep", sep).option("header", str(header).lower())
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_string_grid(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Read an exported cell grid with every value as text.

    With ``header`` the first line names the columns; without it columns are
    ``c0, c1, ...`` and the first line is data.  Empty cells are null.
    """
    df = spark.read.option("header", str(header).lower()).option("inferSchema", "false") \
        .option("sep", sep).csv(path)
    if header:
        return df
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def jdbc_options(config_path: str, section: str, query: str, prefix: str | None = None,
                 partition: dict | None = None) -> dict:
    """JDBC reader options from an INI section (url or host/port/db, user, password).

    ``partition`` may give ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` so that the query is read by parallel range scans.
    """
    cfg = configparser.ConfigParser()
    cfg.read(config_path)
    sec = cfg[section]
    key = (lambda k: f"{prefix}{k}") if prefix else (lambda k: k)
    url = sec.get(key("url"))
    if not url:
        driver = sec.get(key("dialect"), "postgresql")
        url = f"jdbc:{driver}://{sec.get(key('host'))}:{sec.get(key('port'))}/{sec.get(key('db'))}"
    opts = {"url": url, "query": query}
    for name in ("user", "password", "driver"):
        if sec.get(key(name)):
            opts[name] = sec.get(key(name))
    if partition:
        opts.pop("query")
        opts["dbtable"] = f"({query}) AS q"
        opts.update({k: str(v) for k, v in partition.items()})
    return opts


def read_sql(spark: SparkSession, config_path: str, section: str, query: str,
             prefix: str | None = None, partition: dict | None = None) -> DataFrame:
    """Run ``query`` against the database named by an INI section; the result is a table."""
    opts = jdbc_options(config_path, section, query, prefix, partition)
    reader = spark.read.format("jdbc")
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


WRITE_MODES = {"append": "append", "overwrite": "overwrite", "create-only": "errorifexists"}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; timestamps as ``YYYY-MM-DD HH:MM:SS``; nulls stay null."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            cols.append(timestamp_text(c).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, mode: str = "create-only", text: bool = False,
                fmt: str = "parquet") -> None:
    """Write ``df`` in ``append``, ``overwrite`` or ``create-only`` mode.

    ``create-only`` (the default) fails, leaving the target unchanged, when
    the target exists; only an explicit ``overwrite`` replaces it.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    out = as_text(df) if text else df
    out.write.mode(WRITE_MODES[mode]).format(fmt).save(path)


def first_matching_label(name_col: str, labels: Sequence[str]):
    """The first label that the name starts with (case-sensitive), else null."""
    expr = F.lit(None).cast("string")
    for lab in reversed(list(labels)):
        expr = F.when(F.col(name_col).startswith(lab), F.lit(lab)).otherwise(expr)
    return expr


def write_by_label(df: DataFrame, path: str, label_col: str = "label") -> None:
    """Write labelled rows into one folder per label; unlabelled rows are left out.

    The target must not exist yet: nothing already at ``path`` is replaced.
    """
    df.filter(F.col(label_col).isNotNull()).write.mode("errorifexists").partitionBy(label_col).parquet(path)

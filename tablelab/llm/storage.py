"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.session import stored


def numbered(df: DataFrame, row: str) -> DataFrame:
    """``df`` stored with a number of its own for each row in the column ``row``, whatever its ids are."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered")

"""Reading named parquet tables and checking required columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns that a job requires."""

    def __init__(self, missing: list[tuple[str, str]]):
        self.missing = missing
        text = ", ".join(f"{t}.{c}" for t, c in missing)
        super().__init__(f"missing required columns: {text}")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one parquet dataset per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table; with ``columns``, check they exist and project them.

    The projection lets Catalyst prune the parquet scan to those columns.
    """
    df = spark.read.parquet(table_path(base, name))
    if columns is None:
        return df
    columns = list(columns)
    require_columns({name: df}, {name: columns})
    return df.select(*columns)


def missing_columns(tables: Mapping[str, DataFrame],
                    required: Mapping[str, Iterable[str]]) -> list[tuple[str, str]]:
    """``(table, column)`` pairs that are required but absent (exact names).

    Only the schemas are inspected; no Spark job runs.
    """
    out = []
    for name, cols in required.items():
        present = set(tables[name].columns)
        out.extend((name, c) for c in cols if c not in present)
    return out


def require_columns(tables: Mapping[str, DataFrame],
                    required: Mapping[str, Iterable[str]]) -> None:
    """Raise :class:`MissingColumnsError` naming every missing column."""
    missing = missing_columns(tables, required)
    if missing:
        raise MissingColumnsError(missing)


def input_columns(**required: Iterable[str]) -> Callable:
    """Decorator: check keyword DataFrame arguments carry the named columns.

    ``@input_columns(events=["user_id", "ts"])`` checks the ``events`` argument
    before the function body runs; ``None`` arguments are skipped.
    """
    def wrap(fn):
        import functools
        import inspect

        sig = inspect.signature(fn)

        @functools.wraps(fn)
        def inner(*args, **kwargs):
            bound = sig.bind_partial(*args, **kwargs)
            tables = {k: v for k, v in bound.arguments.items() if k in required and v is not None}
            require_columns(tables, {k: required[k] for k in tables})
            return fn(*args, **kwargs)
        return inner
    return wrap


def output_columns(columns: Iterable[str]) -> Callable:
    """Decorator: check the returned DataFrame carries ``columns``."""
    columns = list(columns)

    def wrap(fn):
        import functools

        @functools.wraps(fn)
        def inner(*args, **kwargs):
            out = fn(*args, **kwargs)
            require_columns({"output": out}, {"output": columns})
            return out
        return inner
    return wrap

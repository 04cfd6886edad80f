"""Compare a Spark result with DuckDB SQL over the same parquet tables."""
import math
import os

import duckdb


def duck(base, sql):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, rows


def _key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) and not math.isnan(v) else str(v))
                 for v in row)


def _close(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, float(b), rel_tol=1e-6, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if type(a) is not type(b) else a == b
    return a == b


def assert_matches(df, base, sql):
    cols, ref = duck(base, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(ref)
    for x, y in zip(sorted(got, key=_key), sorted(ref, key=_key)):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)

"""Hard negatives against a plain search over all rows.  All vectors are made up for the test."""
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import hard_negatives as mining


def expected_rows(rows, every, positives=5, negatives=10):
    """``(anchor, positive, rank, negative, positive score, negative score)`` by scoring all pairs of rows."""
    own = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
           if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (anchor, label, v) in enumerate(own):
        if anchor % every == 0:
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for k, (i, other, w) in enumerate(own) if k != at)
            for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                found = [(s, i) for s, i, other in ranked if other != label and -30 * p <= -100 * s <= -90 * p][:negatives]
                out += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(found)]
    return sorted(out)


def test_product_is_exact():
    rng = np.random.default_rng(3)
    for high in (10, 2**20, 2**40):
        for rows, width, columns in [(1, 1, 1), (33, 64, 100), (70, 65, 133), (129, 40, 37), (5, 0, 7)]:
            a, b = rng.integers(-high, high, (rows, width)), rng.integers(-high, high, (width, columns))
            with np.errstate(over="ignore"):
                assert (mining.product(a, b) == a @ b).all()


@pytest.mark.parametrize("tile, held", [(4096, 1 << 14), (7, 3)])
def test_negatives_match_a_search_over_all_rows(spark, monkeypatch, tile, held):
    monkeypatch.setattr(mining, "TILE", tile)
    monkeypatch.setattr(mining, "BLOCK", tile)
    monkeypatch.setattr(mining, "_HELD", held)
    rng = random.Random(9)
    rows = [(i, rng.randint(0, 2), [rng.choice([0.0, 0.25, 0.5, 0.3, -0.2]) for _ in range(6)]) for i in range(150)]
    rows += [(i, 1, [0.5] * 6) for i in range(150, 190)]  # many equal vectors
    rows += [(200, None, [0.5] * 6), (201, 1, None), (202, 1, [0.5, None]), (203, 2, [math.inf] * 6), (204, 2, [math.nan]), (None, 1, [0.5] * 6),
             (205, 2, []), (210, 2, [0.5, 0.5]), (210, 2, [0.5, 0.5]), (20, 1, [0.4] * 6), (220, 9, [0.5] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, score int").repartition(3)
    rows = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    got = mining.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected_rows(rows, 10)


def test_tables_without_rows_or_anchors(spark):
    df = spark.createDataFrame([(1, 1, [0.5])], "vec_id long, label int, embedding array<float>")
    assert mining.hard_negatives(df.limit(0), F.lit(True)).collect() == []
    assert mining.hard_negatives(df, F.lit(False)).collect() == []
    assert mining.hard_negatives(df, F.lit(True)).collect() == []

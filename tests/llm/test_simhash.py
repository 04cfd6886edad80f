"""SimHash groups against a comparison of every pair."""
import random

import pytest
import xxhash

from tablelab.llm import simhash as sh
from tablelab.llm.components import connected_components


def plain_simhash(text):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not tokens:
        return 0
    grams = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes, linked):
    """nodes: {id: value}; the smallest id reachable from each."""
    comp = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if comp[a] > comp[b] and linked(nodes[a], nodes[b]):
                    comp[a], changed = comp[b], True
    return comp


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["alpha", "beta", "Gamma", "délta", "eps", "zeta", "eta"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(60)]
    base = [f"w{i}" for i in range(300)]
    for i in range(25):  # near copies of a longer text
        copy = list(base)
        copy[i * 7] = "changed"
        texts.append("\t".join(copy))
    texts += [None, "", " \n", "ONE", "one", base[0] + "\x1f" + base[1]] + [texts[0]] * 4
    rows = [(i * 3 + 1, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component int")
    got = {r.id: (r.fp % 2**64, r.component) for r in sh.near_duplicates(docs).collect()}
    fps = {i: plain_simhash(t) for i, t, *_ in rows}
    comp = plain_components(fps, lambda a, b: (a ^ b).bit_count() <= 2)
    assert got == {i: (fps[i], comp[i]) for i in fps}


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("dense", [2])
def test_links_lose_no_near_pair(spark, monkeypatch, distance, dense):
    monkeypatch.setattr(sh, "DENSE_KEY", dense)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c for c in centres}
    while len(values) < 60:
        x = rng.choice(centres)
        for b in rng.sample(range(64), rng.randint(0, 5)):
            x ^= 1 << b
        values.add(x)
    fps = dict(enumerate(sorted(values)))
    df = spark.createDataFrame([(i, sh._signed(v)) for i, v in fps.items()], "id long, fp long")
    links = sh.near_links(df, distance)
    assert all((fps[a] ^ fps[b]).bit_count() <= distance for a, b in links.collect())
    comp = plain_components(fps, lambda a, b: (a ^ b).bit_count() <= distance)
    found = dict(connected_components(links).collect())
    assert {i: found.get(i, i) for i in fps} == comp


def test_components_of_chains_stars_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    odd = [(7, 7), (None, 3), (500, None), (900, 901), (901, 900), (900, 901), (999, 999)]
    got = dict(connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 900: 900, 901: 900}


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert sh.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "quite another text here")]
    got = sorted(sh.near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted((r.id is None, r.component is None, r.component or 0) for r in got) == [
        (False, False, 4), (False, False, 4), (True, False, 4), (True, True, 0)]

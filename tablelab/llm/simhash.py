"""Near copies of documents by SimHash and the general pigeonhole principle."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.components import connected_components
from tablelab.session import checkpointed
from tablelab.sources.tables import read_table

BITS = 64
#: A key shared by more fingerprints than this is searched by common neighbours, not by pairs.
DENSE_KEY = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256
_CHUNK = 1 << 18


def simhash(text: bytes, words: int = 3) -> int:
    """Fingerprint of UTF-8 ``text``: the majority of each bit over the hashes of its word shingles.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(tokens) < words:
        return digest(join(tokens), 42)
    hashes = np.array([digest(join(t), 42) for t in zip(*(tokens[i:] for i in range(words)))], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        parts = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        ones += (np.bincount(parts.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(id, fp)``: the :func:`simhash` of every text as a signed long; a null text counts as empty."""
    def run(batches):
        for b in batches:
            texts = b.column(1).cast(pa.binary()).to_pylist()
            fps = np.array([simhash(t or b"", words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps)], ["id", "fp"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("t")).mapInArrow(
        run, f"id {kind}, fp long")


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bits i and j set, for all i and j."""
    def run(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            raw = np.ascontiguousarray(b.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total, n = total + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(total.ravel(), n).astype(np.int64))], ["k", "n"])
    rows = fps.select("fp").mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n")).collect()
    out = np.zeros(BITS * BITS + 1)
    for k, n in rows:
        out[k] = n
    return int(out[-1]), out[:-1].reshape(BITS, BITS)


def correlated_groups(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size that keep correlated bits together."""
    p = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (corr[b, sorted(left)].sum(), -b))]
        left -= set(group)
        while len(group) < size:
            best = max(left, key=lambda b: (corr[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(n: int, together: np.ndarray, groups: list[list[int]],
                        max_distance: int) -> tuple[float, list[int]]:
    """The cheapest distance threshold of every group, by dynamic programming.

    Two fingerprints within ``max_distance`` bits are within the threshold of
    at least one group when the thresholds add up to
    ``max_distance - len(groups) + 1``; -1 leaves a group out.  A group costs
    the keys it is probed with and the pairs expected to agree on one, from how
    often each bit differs between two fingerprints.
    """
    p = together.diagonal() / max(n, 1)
    differ = 2 * p * (1 - p)
    best = {0: (0.0, [])}
    for group in groups:
        within = np.array([1.0])
        for q in differ[group]:
            within = np.append(within, 0) * (1 - q) + np.append(0, within) * q
        found: dict = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, min(max_distance, len(group)) + 1):
                keys = sum(comb(len(group), k) for k in range(t + 1))
                price = cost + n * keys + n * n / 2 * within[:t + 1].sum()
                if total + t not in found or price < found[total + t][0]:
                    found[total + t] = (price, [*chosen, t])
        best = found
    return best[max_distance - len(groups) + 1]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _flips(bits: list[int], most: int) -> list[int]:
    """Every mask that flips up to ``most`` of ``bits``."""
    return [_signed(sum(1 << b for b in c)) for k in range(most + 1) for c in combinations(bits, k)]


def near_links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits of each other.

    ``fps`` has one row ``(id, fp)`` for each distinct fingerprint.  The split
    into groups of bits and their thresholds are those of least estimated cost.
    Fingerprints that agree on a group within its threshold are compared.  Keys
    shared by many fingerprints would give a square of pairs; their members are
    linked through every value halfway between two near ones instead, which is
    exact, and gives each member a fixed number of rows.
    """
    n, together = bit_statistics(fps)
    plans = []
    for parts in range(1, max_distance + 3):
        groups = correlated_groups(n, together, parts)
        plans.append((*allocate_thresholds(n, together, groups, max_distance), groups))
    _, thresholds, groups = min(plans)
    used = [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    masks = [_signed(sum(1 << b for b in g)) for g, _ in used]

    def keyed(flips):
        keys = F.array(*(F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseXOR(F.lit(x)).bitwiseAND(F.lit(m)).alias("key"))
                         for k, m in enumerate(masks) for x in flips[k]))
        return fps.select("id", "fp", F.explode(keys).alias("k")).select("id", "fp", "k.part", "k.key")

    index = keyed([[0]] * len(used))
    probes = keyed([_flips(g, t) for g, t in used])
    dense = checkpointed(index.groupBy("part", "key").count().where(F.col("count") > DENSE_KEY).select("part", "key"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance
    pairs = (probes.join(index.join(dense, ["part", "key"], "left_anti")
                         .select("part", "key", F.col("id").alias("b"), F.col("fp").alias("other")), ["part", "key"])
             .where((F.col("id") != F.col("b")) & near).select(F.col("id").alias("a"), "b"))
    crowd = probes.join(dense, ["part", "key"], "left_semi").select("id", "fp").distinct()
    return pairs.union(halfway_links(crowd, max_distance))


def halfway_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """Edges between fingerprints that meet in a value halfway between them.

    Two values within d bits have a value within d // 2 of one and d - d // 2
    of the other.  All that meet there are linked to the smallest of the former.
    """
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    near = _flips(list(range(BITS)), inner)
    far = _flips(list(range(BITS)), outer)[len(near):]
    reach = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(True).alias("near")) for x in near),
                    *(F.struct(F.lit(x).alias("x"), F.lit(False).alias("near")) for x in far))
    at = (fps.select("id", "fp", F.explode(reach).alias("m"))
          .select("id", F.col("fp").bitwiseXOR(F.col("m.x")).alias("mid"), "m.near"))
    hub = at.where("near").groupBy("mid").agg(F.min("id").alias("hub"))
    return at.join(hub, "mid").where(F.col("id") != F.col("hub")).select(F.col("id").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, each step at most ``max_distance`` bits.

    Returns ``(id, fp, component)``, one row per input row; ``component`` is
    the smallest id of the group, the document's own if it has no near copy.
    Null and empty texts have fingerprint 0 and form one group.  Rows with a
    null id get the component of the others with their fingerprint or a near
    one, null if there are none.  An empty table gives an empty result.

    Texts are read once.  Equal fingerprints are merged before the search, so a
    text with millions of copies takes part in it once.
    """
    fps = checkpointed(fingerprints(docs, id_col, text_col, words))
    distinct = checkpointed(fps.where(F.col("id").isNotNull()).groupBy("fp").agg(F.min("id").alias("id")))
    found = connected_components(near_links(distinct, max_distance))
    groups = (distinct.join(found, distinct.id == found.node, "left")
              .select("fp", F.coalesce("component", "id").alias("component")))
    nameless = fps.where(F.col("id").isNull()).select("fp").distinct().join(distinct, "fp", "left_anti")
    groups = groups.union(nameless.select("fp", F.lit(None).cast(groups.schema["component"].dataType)))
    return fps.join(groups, "fp").select("id", "fp", "component")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among the documents: fingerprint and smallest linked document of each."""
    out = near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))
    return out.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                      F.col("component").alias("component_id"))

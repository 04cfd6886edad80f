"""Removal of long byte strings that occur more than once in a corpus.

Windows that can only be equal if they share a long core are brought together,
and the suffix array of each such shard finds those that are.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.storage import stored
from tablelab.sources.tables import read_table

#: Length of the short grams whose smallest hash labels a window.
GRAM = 16
_BASE = 0x9E3779B97F4A7C15
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))}
_UP, _DOWN = _powers


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of an odd number, modulo 2**64."""
    if len(_powers[base]) <= n:
        steps = np.full(2 * n + 1, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of a text, from one running sum."""

    def __init__(self, text: bytes, seed: np.ndarray):
        self.n = len(text)
        values = seed[np.frombuffer(text, dtype=np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_UP, self.n)[:self.n], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``text[start:end]``, shifted to one position so that equal strings have equal ones."""
        return _mixed((self.sums[end] - self.sums[start]) * _power(_DOWN, self.n)[start])


def _slide(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over every ``width`` neighbours."""
    step = 1
    while step * 2 <= width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return pick(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


def _runs(text: bytes, length: int, width: int, seed: np.ndarray) -> tuple:
    """Runs of neighbouring windows that share a core: label, hash of the text they span, first and last start, core's start.

    Each window is anchored at the first of its grams with the smallest hash.
    Windows with one anchor whose distance to it lies in the same block of
    ``width`` all contain the same ``length + 1 - width`` bytes, the core.  The
    label is the core's hash, so equal windows have equal labels wherever they
    occur, and no two windows of one run are equal.

    Of runs that recur in the text, one is returned; the bytes they cover come
    as ranges beside the runs.
    """
    hashes, grams, span = Hashes(text, seed), np.arange(len(text) - GRAM + 1), length - GRAM + 1
    g = hashes.of(grams, grams + GRAM)
    smallest = _slide(g, span, np.minimum)
    n = len(smallest)
    begins = np.append(True, smallest[1:] != smallest[:-1])
    begins[1:] |= g[:n - 1] == smallest[:-1]
    first = np.flatnonzero(begins)
    last = np.append(first[1:], n) - 1
    pad = np.zeros(span - 1, dtype=np.uint64)
    low = np.flatnonzero(g == _slide(np.concatenate([pad, smallest, pad]), span, np.maximum))
    kinds, kind = np.unique(g[low], return_inverse=True)
    places = np.sort(kind << 32 | low)
    anchor = places[np.searchsorted(places, np.searchsorted(kinds, smallest[first]) << 32 | last)] & 0xFFFFFFFF

    far = (anchor - first) // width
    blocks = far - (anchor - last) // width + 1
    at = np.repeat(np.arange(len(first)), blocks)
    block = far[at] - np.arange(len(at)) + np.repeat(np.cumsum(blocks) - blocks, blocks)
    core = anchor[at] - block * width
    a, b = np.maximum(first[at], core - width + 1), np.minimum(last[at], core)
    label = hashes.of(core, core + length + 1 - width) + block.astype(np.uint64)
    spans = hashes.of(a, b + length)
    _, one, times = np.unique(label ^ _mixed(spans), return_index=True, return_counts=True)
    runs = [x[one] for x in (label.view(np.int64), spans.view(np.int64), *(x.astype(np.int32) for x in (a, b, core)))]
    if len(one) == len(a):
        return runs, []
    again = np.ones(len(a), dtype=bool)
    again[one[times == 1]] = False
    return runs, _joined(np.concatenate([np.arange(x, y + 1) for x, y in zip(a[again], b[again])]), length)


def suffix_array(s: list[int]) -> list[int]:
    """Starts of the sorted suffixes of ``s``, whose last symbol is 0 and occurs once, by induced sorting."""
    n, size = len(s), max(s) + 1
    small = bytearray(n)  # 1: the suffix is smaller than the next one
    small[-1] = 1
    for i in range(n - 2, -1, -1):
        small[i] = s[i] < s[i + 1] or (s[i] == s[i + 1] and small[i + 1])
    leftmost = [i for i in range(1, n) if small[i] and not small[i - 1]]
    ends = np.cumsum(np.bincount(s, minlength=size)).tolist()

    def induced(order: list[int]) -> list[int]:
        out, tail = [0] * n, ends[:]
        for i in reversed(order):
            tail[s[i]] -= 1
            out[tail[s[i]]] = i
        head = [0, *ends[:-1]]
        for j in range(n):
            i = out[j] - 1
            if i >= 0 and not small[i]:
                out[head[s[i]]] = i
                head[s[i]] += 1
        tail = ends[:]
        for j in range(n - 1, -1, -1):
            i = out[j] - 1
            if i >= 0 and small[i]:
                tail[s[i]] -= 1
                out[tail[s[i]]] = i
        out[0] = n - 1
        return out

    order = [i for i in induced(leftmost) if i and small[i] and not small[i - 1]]
    stop = dict(zip(leftmost, [i + 1 for i in leftmost[1:]] + [n]))
    names, name, before = {}, -1, None
    for i in order:
        part = s[i:stop[i]]
        name += part != before
        names[i], before = name, part
    if name + 1 < len(order):
        order = [leftmost[i] for i in suffix_array([names[i] for i in leftmost])]
    return induced(order)


def repeated_starts(pieces: list[list[int]], length: int, merged: list[int] | None = None) -> list[np.ndarray]:
    """For each piece, where ``length`` symbols start that also start elsewhere in the pieces; symbols are over 1.

    With ``merged``, each piece has one symbol over 257 that stands for so many
    further ones, and only strings that hold it count.
    """
    text = [x for p in pieces for x in (*p, 1)] + [0]
    least = []  # symbols that a string from each place must have, more than there are if it doesn't fit its piece
    for p, more in zip(pieces, merged or [None] * len(pieces)):
        core = None if more is None else next(i for i, x in enumerate(p) if x > 257)
        need = [length] * len(p) if core is None else [max(core - i + 1, length - more) for i in range(core + 1)]
        need += [len(text)] * (len(p) + 1 - len(need))
        least += [n if i + n <= len(p) else len(text) for i, n in enumerate(need)]
    least.append(len(text))
    order = suffix_array(text)
    before = dict(zip(order[1:], order))
    again, same = np.zeros(len(text), dtype=bool), 0
    for i in range(len(text) - 1):  # common prefixes with the suffix sorted before, in text order
        j = before[i]
        while text[i + same] == text[j + same]:
            same += 1
        if same >= least[i]:
            again[i] = again[j] = True
        same = max(same - 1, 0)
    at, out = 0, []
    for p in pieces:
        out.append(np.flatnonzero(again[at:at + len(p)]))
        at += len(p) + 1
    return out


def _joined(starts: np.ndarray, length: int) -> list[dict]:
    """The bytes that strings at sorted ``starts`` cover, as ranges."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return [{"a": int(a), "b": int(b) + length} for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)])]


def shared_windows(edges: DataFrame, length: int, width: int) -> DataFrame:
    """``(label, span, ranges)``: what windows cover that occur in several spans round one core.

    ``edges`` has the bytes ``before`` and ``after`` the core of each distinct
    span.  A window is known by its label and its own bytes outside the core, so
    equal ones are counted wherever they are, and no core is gathered in one task.
    """
    outside, before = width - 1, F.length("before")
    last = before + F.length("after") - outside
    windows = (edges.select("label", "span", "before", "after", F.explode(F.sequence(F.lit(0), last)).alias("at"))
               .select("label", "span", "at", F.expr("substring(before, at + 1)").alias("head"),
                       F.substring("after", F.lit(1), F.lit(outside) - before + F.col("at")).alias("tail")))
    key = ["label", "head", "tail"]
    # Stored, so that the join is dealt anew and can split a window of many spans over tasks.
    again = stored(windows.groupBy(*key).agg(F.count("at").alias("n")).where("n > 1").select(*key), "again")
    # All windows of a span overlap, so the first and the last of them bound what they cover.
    covered = F.struct(F.min("at").alias("a"), (F.max("at") + length).alias("b"))
    return windows.join(again, key, "left_semi").groupBy("label", "span").agg(F.array(covered).alias("ranges"))


_RANGES = "array<struct<a:int,b:int>>"
_RANGES_ARROW = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   width: int = 48, shard_symbols: int = 1 << 16) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere in the texts.

    Returns ``(id, n_bytes, n_removed, n_spans, kept)`` with the remaining UTF-8
    bytes.  Strings don't cross texts, may overlap, and are judged on the texts
    as given.  Null texts are empty.  Rows are told apart by a hash of id and text, so
    ids may be null or repeat; equal texts lose equal bytes in any case.

    Runs of windows whose whole span recurs are settled by counting: within a
    text where they are found, across texts by a shuffle.  Of runs
    that share only their core, one copy of each distinct span is sorted, with
    the core as a single symbol: at most ``2 * width - 1`` symbols each.  A core
    with more distinct spans than a shard holds is settled by
    :func:`shared_windows`, so no shard exceeds ``2 * shard_symbols``.
    """
    kind, width = docs.schema[id_col].dataType.simpleString(), min(width, length)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("t")).withColumn("key", F.xxhash64("id", "t"))
    seed = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

    def label(batches):
        for b in batches:  # keys and texts
            for k in range(0, b.num_rows, 500):
                rows = [(i, *_runs(t, length, width, seed)) for i, t in enumerate(b.column(1).slice(k, 500).cast(pa.binary()).to_pylist()) if len(t) >= length]
                if rows:
                    owner = np.repeat([k + i for i, _, _ in rows], [len(r[0]) for _, r, _ in rows])
                    columns = [np.concatenate(c) for c in zip(*(r for _, r, _ in rows))]
                    yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(owner)), *map(pa.array, columns)], names)
                known = [(k + i, r["a"], r["b"] - length) for i, _, ranges in rows for r in ranges]
                if known:
                    owner, first, last = (pa.array(c, pa.int32()) for c in zip(*known))
                    none = pa.nulls(len(known), pa.int64())
                    yield pa.RecordBatch.from_arrays([b.column(0).take(owner), none, none, first, last, first], names)

    names = ["key", "label", "span", "a", "b", "core"]
    runs = stored(texts.select("key", "t").mapInArrow(label, "key long, label long, span long, a int, b int, core int"), "runs")
    common = runs.where("label IS NOT NULL").groupBy("label").agg(F.count("a").alias("n")).where("n > 1").select("label")
    near = stored(runs.join(common, "label"), "near")
    spans = near.groupBy("label", "span").agg(F.count("a").alias("n"), F.min(F.struct("key", "a", "b", "core")).alias("one"))
    mixed = near.groupBy("label").agg((F.min("span") != F.max("span")).alias("mixed"))
    shared = stored(spans.join(mixed, "label").select("label", "span", "one", (F.col("n") > 1).alias("whole"), "mixed"), "shared")

    def cut(batches):
        for b in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            rows = [(w["label"], w["span"], t[w["a"]:w["core"]], t[w["core"] + length + 1 - width:w["b"] + length])
                    for t, own in zip(b.column(0).cast(pa.binary()).to_pylist(), b.column(1).to_pylist()) for w in own]
            for k in range(0, len(rows), 5000):
                columns = zip(*rows[k:k + 5000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                                 ["label", "span", "before", "after"])

    wanted = (shared.where("mixed").groupBy(F.col("one.key").alias("own"))
              .agg(F.collect_list(F.struct("label", "span", "one.a", "one.b", "one.core")).alias("cuts")))
    edges = stored(texts.join(wanted, F.col("key") == F.col("own")).select("t", "cuts")
                   .mapInArrow(cut, "label long, span long, before binary, after binary").dropDuplicates(["label", "span"]), "edges")
    crowded = stored(edges.groupBy("label").agg(F.count("span").alias("n")).where(F.col("n") > shard_symbols // (2 * width)).select("label"), "crowded")
    pieces = edges.join(crowded, "label", "left_anti").repartition("label").sortWithinPartitions("label")

    def sort_shards(batches):
        """Suffix arrays over whole cores; what follows a core in all its spans is merged into its symbol."""
        def found(held):
            starts = repeated_starts([p for _, _, p, _ in held], width, [more for *_, more in held])
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in held]), pa.array([x[1] for x in held]),
                                               pa.array([_joined(x, length) for x in starts], _RANGES_ARROW)], ["label", "span", "ranges"])
        held, size = [], 0
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for cores, (name, own) in enumerate(groupby(rows, key=itemgetter(0))):
            own = list(own)
            more = len(commonprefix([after for *_, after in own]))
            held += [(name, span, [*(x + 2 for x in before), 258 + cores, *(x + 2 for x in after[more:])], more) for _, span, before, after in own]
            size += sum(len(p) for _, _, p, _ in held[-len(own):])
            if size >= shard_symbols:
                yield found(held)
                held, size = [], 0
        if held:
            yield found(held)

    found_ranges = (pieces.mapInArrow(sort_shards, f"label long, span long, ranges {_RANGES}")
                    .unionByName(shared_windows(edges.join(crowded, "label"), length, width)))
    settled = shared.join(found_ranges, ["label", "span"], "left").where("whole OR size(ranges) > 0").select("label", "span", "whole", "ranges")
    covered = F.when(F.col("whole"), F.array(F.struct(F.col("a").cast("int").alias("a"), (F.col("b") + length).cast("int").alias("b")))).otherwise(
        F.transform("ranges", lambda r: F.struct((r.a + F.col("a")).cast("int").alias("a"), (r.b + F.col("a")).cast("int").alias("b"))))
    known = runs.where("label IS NULL").select("key", F.array(F.struct("a", (F.col("b") + length).cast("int").alias("b"))).alias("r"))
    gone = (near.join(settled, ["label", "span"]).select("key", covered.alias("r")).unionByName(known)
            .groupBy(F.col("key").alias("own")).agg(F.flatten(F.collect_set("r")).alias("ranges")))

    def remove(batches):
        for b in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            rows = []
            for t, ranges in zip(b.column(1).cast(pa.binary()).to_pylist(), b.column(2).to_pylist()):
                kept, at, spans = [], 0, 0
                for a, e in sorted((r["a"], r["b"]) for r in ranges or []):
                    if a > at or not spans:
                        kept.append(t[at:a])
                        spans += 1
                    at = max(at, e)
                kept = b"".join([*kept, t[at:]])
                rows.append((len(t), len(t) - len(kept), spans, kept))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return (texts.join(gone, F.col("key") == F.col("own"), "left").select("id", "t", "ranges")
            .mapInArrow(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    out = remove_repeats(read_table(spark, base, "documents", ["doc_id", "text"]))
    return out.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Hard negatives for contrastive training: rows of other classes that score close to an anchor's own positives."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.storage import stored

#: Rows of a candidate tile and of an anchor block.
TILE, BLOCK = 4096, 1024
#: A side of a matrix from which its product is no longer split.
LEAF = 32
#: Anchors whose heaps a task holds before it hands them on.
_HELD = 1 << 14


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices by Strassen's seven half-sized products; odd sides are padded with zeros."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        # Products below 2**53 are whole numbers in floating point too, where they are fastest.
        small = a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if small else a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) if x.shape[0] % 2 or x.shape[1] % 2 else x for x in (a, b))
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, of equal ones the first."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        own = scores[at]
        least = np.partition(own, len(own) - k)[len(own) - k]
        above = at[own > least]
        at = np.concatenate([above, at[own == least][:k - len(above)]])
    return at


def _matrix(vectors: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of each component, padded with zeros to one width, and which vectors are whole and finite."""
    lengths = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owner = np.repeat(np.arange(len(vectors)), lengths)
    finite = np.isfinite(flat)
    whole = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(owner[~finite], minlength=len(vectors)) == 0)
    out = np.zeros((len(vectors), lengths.max(initial=0)), dtype=np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[owner, place] = np.clip(np.floor(np.where(finite, flat, 0) * scale), -2.0**62, 2.0**62)
    return out, whole


_FIELDS = ["rows", "ids", "labels", "vectors"]


def _packed(key: int, columns: list[np.ndarray], anchors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key]), *(pa.array([np.ascontiguousarray(c, dtype=np.int64).tobytes()]) for c in columns),
                                       pa.array([anchors.tobytes()])], ["key", *_FIELDS, "anchors"])


def _unpacked(row: dict) -> list[np.ndarray]:
    rows, ids, labels, vectors = (np.frombuffer(row[f], dtype=np.int64) for f in _FIELDS)
    return [rows, ids, labels, vectors.reshape(len(rows), -1)]


_PACKED = "key long, rows binary, ids binary, labels binary, vectors binary, anchors binary"


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``.  Components become ``floor(scale * x)`` and a score is the inner product
    with the anchor; higher scores come first, then smaller ids.  ``anchor`` says which rows are anchors.  An anchor's
    ``positives`` are its best other rows of the same label, all if there are fewer.  ``window`` gives the
    percentages of the positive's score between which a negative's must lie.

    Ids and labels are whole numbers.  Rows with a null id, label or vector, or with a
    null or infinite component, take no part.  Shorter vectors are padded with
    zeros.  Repeated rows and rows with one id take part each on their own.

    Blocks of anchors meet tiles of all rows twice: for the positives, then for
    the negatives, whose windows depend on them.  A task keeps only the best of each anchor, and these merge in any order.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(anchor, F.lit(False)).alias("a")).where("id IS NOT NULL AND label IS NOT NULL")

    def tiles(batches):
        at = TaskContext.get().partitionId() << 33
        for b in batches:
            for k in range(0, b.num_rows, TILE):
                part = b.slice(k, TILE)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                matrix, whole = _matrix(part.column(2), scale)
                order = np.lexsort([ids])
                order = order[whole[order]]
                if len(order):
                    marks = part.column(3).to_numpy(zero_copy_only=False)[order]
                    yield _packed(at, [at + order, ids[order], labels[order], matrix[order]], marks)
                at += part.num_rows

    def blocks(batches):
        held, key = [], TaskContext.get().partitionId() << 33
        for b in batches:
            for row in b.to_pylist():
                marks = np.frombuffer(row["anchors"], dtype=bool)
                if marks.any():
                    held.append([c[marks] for c in _unpacked(row)])
                if sum(len(h[0]) for h in held) >= BLOCK:
                    yield joined(held, key)
                    held, key = [], key + 1
        if held:
            yield joined(held, key)

    def joined(held, key):
        width = max(h[3].shape[1] for h in held)
        matrix = np.concatenate([np.pad(h[3], ((0, 0), (0, width - h[3].shape[1]))) for h in held])
        return _packed(key, [*(np.concatenate([h[i] for h in held]) for i in range(3)), matrix], np.ones(len(matrix), dtype=bool))

    def scored(batches):
        """Each block and tile with the scores between them."""
        for b in batches:
            for row in b.to_pylist():
                block, tile = _unpacked({f: row[f"anchor_{f}"] for f in _FIELDS}), _unpacked(row)
                width = min(block[3].shape[1], tile[3].shape[1])
                yield row, block, tile, product(block[3][:, :width], tile[3][:, :width].T)

    def handed_on(heaps):
        """Rows of the best candidates by anchor: its key, place and id, number of the positive, candidate's score, id and row."""
        found = [(*key, score, doc, row) for key, heap in heaps.items() for score, doc, row in ((-s, d, r) for s, d, r in heap)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    def merge(heaps, key, k, scores, at, tile):
        heaps[key] = heapq.nsmallest(k, [*heaps.get(key, []), *zip((-scores[at]).tolist(), tile[1][at].tolist(), tile[0][at].tolist())])

    def find_positives(batches):
        heaps = {}
        for row, block, tile, scores in scored(batches):
            for i, (own, doc, label) in enumerate(zip(*(c.tolist() for c in block[:3]))):
                at = best(scores[i], (tile[2] == label) & (tile[0] != own), positives)
                if len(at):
                    merge(heaps, (row["anchor_key"], i, doc, 0), positives, scores[i], at, tile)
            if len(heaps) > _HELD:
                yield from handed_on(heaps)
                heaps = {}
        yield from handed_on(heaps)

    def find_negatives(batches):
        heaps = {}
        for row, block, tile, scores in scored(batches):
            for wanted in row["wanted"]:
                i, limit = wanted["place"], wanted["score"]
                key = (row["anchor_key"], i, int(block[1][i]), wanted["positive"])
                low, high = -(-limit * window[0] // 100), limit * window[1] // 100
                if len(heaps.get(key, [])) == negatives:
                    low = max(low, -heaps[key][-1][0])
                if low <= high:
                    at = best(scores[i], (scores[i] >= low) & (scores[i] <= high) & (tile[2] != block[2][i]), negatives)
                    if len(at):
                        merge(heaps, key, negatives, scores[i], at, tile)
            if len(heaps) > _HELD:
                yield from handed_on(heaps)
                heaps = {}
        yield from handed_on(heaps)

    names = ["block", "place", "anchor_id", "positive", "score", "id", "row"]
    schema = ", ".join(f"{n} long" for n in names)

    def first(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("block", "place", "positive").orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    tiled = stored(rows.mapInArrow(tiles, _PACKED), "tiles")
    candidates = tiled.select(*_FIELDS)
    anchors = stored(tiled.mapInArrow(blocks, _PACKED), "anchors").select(F.col("key").alias("anchor_key"), *(F.col(f).alias(f"anchor_{f}") for f in _FIELDS))
    nearest = stored(first(anchors.crossJoin(candidates).mapInArrow(find_positives, schema), positives)
                     .select("block", "place", F.col("rank").cast("long").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wanted = nearest.groupBy("block").agg(F.collect_list(F.struct("place", "positive", F.col("positive_score").alias("score"))).alias("wanted"))
    asked = stored(anchors.join(wanted, F.col("anchor_key") == F.col("block")).drop("block"), "wanted")
    return (first(asked.crossJoin(candidates).mapInArrow(find_negatives, schema), negatives).join(nearest, ["block", "place", "positive"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))

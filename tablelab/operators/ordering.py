"""Exact positions, neighbours and running sums in a global order, from one sort.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task, and a window partitioned by a key moves all rows of a hot key
into one.  :func:`in_order` instead range-partitions the rows on the full sort
key, which must be a total order, and sorts each partition.  Everything else is
found inside the sorted partitions; only one edge row per partition crosses
them.  The edge tables are thus bounded by the partition count and safe to
broadcast, and no row is shuffled again after the sort.

Range bounds are sampled each time a plan runs, so the sorted rows are
checkpointed in the shared ``spark.checkpoint.dir`` before they are read twice.
A lost executor re-reads them instead of sorting again with other bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tablelab.session import checkpointed, stored

_LOCAL_BITS = 33
#: Partition of a row in the global order, and its 0-based place there.
PLACE = ["_ord_part", "_ord_at"]


def _as_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def in_order(df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` sorted over all its partitions, with the columns of :data:`PLACE`."""
    cols = _as_columns(order_by)
    n = int(num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    place = F.monotonically_increasing_id()  # partition in the high bits, place in the low ones
    rows = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn("_ord_id", place)
    return checkpointed(rows.withColumn(PLACE[0], F.shiftright("_ord_id", _LOCAL_BITS))
                        .withColumn(PLACE[1], F.col("_ord_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
                        .drop("_ord_id"))


def global_rank(df: DataFrame, order_by: Sequence[str | Column], rank_col: str = "pos",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the exact 0-based position of each row in ``order_by``.

    ``order_by`` must be a total order (end it with a unique key), otherwise
    tied rows get an arbitrary but valid order.
    """
    rows = in_order(df, order_by, num_partitions)
    before = Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_ord_part").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_ord_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ord_start"))
    return (rows.join(F.broadcast(starts), "_ord_part")
            .withColumn(rank_col, F.col("_ord_start") + F.col("_ord_at")).drop("_ord_start", *PLACE))


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                rank_col: str = "pos", size_col: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """0-based position inside each ``keys`` group; optionally also the group's size.

    Groups are counted inside each sorted partition.  The counts are joined by
    partition and group, so rows of a hot group stay spread over its partitions
    even where there are too many groups to broadcast.
    """
    keys = list(keys)
    rows = in_order(df, [*keys, *order_by], num_partitions)
    parts = rows.groupBy(F.col("_ord_part").alias("_part"), *[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_ord_at").alias("_first"))
    group = Window.partitionBy(*[f"_key_{k}" for k in keys])
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("_part", *[f"_key_{k}" for k in keys], F.sum("_n").over(group).alias("_size"),
                                (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")),
                   "group-places")
    out = rows.join(parts, [F.col("_ord_part") == F.col("_part"),
                            *[F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]])
    out = out.withColumn(rank_col, F.col("_ord_at") + F.col("_shift"))
    if size_col:
        out = out.withColumn(size_col, F.col("_size"))
    return out.drop("_part", "_size", "_shift", *PLACE, *[f"_key_{k}" for k in keys])


def attach_neighbours(rows: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      prev_prefix: str | None = "prev_", next_prefix: str | None = None) -> DataFrame:
    """:func:`with_neighbours` for rows of :func:`in_order`, which keep their places."""
    carry = list(dict.fromkeys([*keys, *columns]))
    sides = [(p, shift) for p, shift in ((prev_prefix, 1), (next_prefix, -1)) if p is not None]
    fields = [StructField(f"_{p}{c}", rows.schema[c].dataType) for p, _ in sides for c in carry]
    schema = StructType([*rows.schema.fields, *fields])

    def moved(batch, before, after):
        new = []
        for _, shift in sides:
            for c in carry:
                x, other = batch.column(c), before if shift == 1 else after
                if other is None:
                    edge = pa.nulls(1, x.type)
                else:
                    edge = other.column(c).slice(other.num_rows - 1 if shift == 1 else 0, 1)
                new.append(pa.concat_arrays([edge, x.slice(0, len(x) - 1)] if shift == 1 else [x.slice(1), edge]))
        return pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    def run(batches):
        before = held = None
        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield moved(held, before, batch)
                before, held = held, batch
        if held is not None:
            yield moved(held, before, None)

    whole = F.struct(F.lit(True).alias("_there"), *carry)
    w = Window.orderBy("_part")
    edges = rows.groupBy(F.col("_ord_part").alias("_part")).agg(
        F.min_by(whole, "_ord_at").alias("_a"), F.max_by(whole, "_ord_at").alias("_b"), F.max("_ord_at").alias("_end"))
    edges = edges.select("_part", "_end", F.lag("_b").over(w).alias("_edge1"), F.lead("_a").over(w).alias("_edge-1"))
    out = rows.mapInArrow(run, schema).join(F.broadcast(edges), F.col("_ord_part") == F.col("_part"))
    for prefix, shift in sides:
        edge, at_edge = F.col(f"`_edge{shift}`"), F.col("_ord_at") == (F.lit(0) if shift == 1 else F.col("_end"))
        other = {c: F.when(at_edge, edge[c]).otherwise(F.col(f"_{prefix}{c}")) for c in carry}
        same = ~at_edge | edge["_there"].isNotNull()
        for k in keys:
            same = same & F.col(k).eqNullSafe(other[k])
        out = out.withColumns({f"{prefix}exists": same, **{f"{prefix}{c}": F.when(same, other[c]) for c in columns}})
    return out.drop("_part", "_end", "_edge1", "_edge-1", *[f.name for f in fields])


def with_neighbours(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                    columns: Sequence[str], prev_prefix: str | None = "prev_",
                    next_prefix: str | None = None) -> DataFrame:
    """Attach the previous and/or next row's ``columns`` within each ``keys`` group.

    The same result as ``lag`` / ``lead`` over ``Window.partitionBy(keys)``,
    but no task holds a whole group: neighbours are taken inside the sorted
    partitions.  ``{prefix}exists`` tells a missing neighbour from null values.
    """
    return attach_neighbours(in_order(df, [*keys, *order_by]), keys, columns, prev_prefix, next_prefix).drop(*PLACE)


def differ(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Where two arrays differ; null equals null and NaN equals NaN."""
    out = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.xor(pc.is_null(a), pc.is_null(b)))
    if pa.types.is_floating(a.type):
        out = pc.and_not(out, pc.fill_null(pc.and_(pc.is_nan(a), pc.is_nan(b)), False))
    return out.to_numpy(zero_copy_only=False)


def running_sums(rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], out_cols: Sequence[str]) -> DataFrame:
    """:func:`grouped_cumsum` for rows of :func:`in_order` sorted by ``keys`` first; they keep their places."""
    keys, values, outs = list(keys), list(value_cols), list(out_cols)
    schema = StructType([*rows.schema.fields, *[StructField(f"_sum_{o}", LongType()) for o in outs],
                         StructField("_head", BooleanType())])

    def run(batches):
        carry, last, head = [0] * len(values), None, True
        for b in batches:
            if not b.num_rows:
                continue
            new = np.zeros(b.num_rows, dtype=bool)
            for k in keys:
                x = b.column(k)
                new[1:] |= differ(x.slice(1), x.slice(0, len(x) - 1))
                if last is not None:
                    new[:1] |= differ(x.slice(0, 1), last.column(k).slice(last.num_rows - 1))
            starts, group, sums = np.flatnonzero(new), np.cumsum(new) - 1, []
            for i, v in enumerate(values):
                x = pc.fill_null(b.column(v).cast(pa.int64()), 0).to_numpy(zero_copy_only=False)
                total = np.cumsum(x)
                # Group -1 goes on from the batch before.
                sums.append(total - np.append(total[starts] - x[starts], -carry[i])[group])
                carry[i] = int(sums[-1][-1])
            first = (group < 0) & head
            last, head = b, bool(first[-1])
            yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, sums), pa.array(first)], schema.names)

    local = rows.mapInArrow(run, schema)
    key, w = F.struct(F.lit(True), *keys), Window.orderBy("_ord_part")
    edges = local.groupBy("_ord_part").agg(
        F.min_by(key, "_ord_at").alias("_a"), F.max_by(key, "_ord_at").alias("_b"), F.max_by("_head", "_ord_at").alias("_one"),
        *[F.max_by(f"_sum_{o}", "_ord_at").alias(f"_sum_{o}") for o in outs])
    edges = edges.select("_ord_part", "_one", F.col("_a").eqNullSafe(F.lag("_b").over(w)).alias("_goes_on"),
                         *[f"_sum_{o}" for o in outs])
    so_far, offsets = [0] * len(outs), []
    for part, one, goes_on, *sums in sorted(edges.collect()):
        start = so_far if goes_on else [0] * len(outs)
        offsets.append((part, *start))
        so_far = [s + (a if one else 0) for s, a in zip(sums, start)]
    table = rows.sparkSession.createDataFrame(
        offsets, StructType([StructField("_part", LongType()), *[StructField(f"_from_{o}", LongType()) for o in outs]]))
    out = local.join(F.broadcast(table), F.col("_ord_part") == F.col("_part"))
    out = out.withColumns({o: F.col(f"_sum_{o}") + F.when(F.col("_head"), F.col(f"_from_{o}")).otherwise(0) for o in outs})
    return out.drop("_part", "_head", *[f"{p}{o}" for o in outs for p in ("_sum_", "_from_")])


def grouped_cumsum(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   value_cols: Sequence[str], out_cols: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Running sums (inclusive) of integral columns inside each ``keys`` group; nulls count as 0.

    Sums run inside the sorted partitions; a group that crosses an edge goes on
    from the sum before it.
    """
    return running_sums(in_order(df, [*keys, *order_by], num_partitions), keys, value_cols, out_cols).drop(*PLACE)


def global_cumsum(df: DataFrame, order_by: Sequence[str | Column], value_col: str, out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Running sum (inclusive) of an integral column over the global ``order_by``."""
    return grouped_cumsum(df, [], order_by, [value_col], [out_col], num_partitions)

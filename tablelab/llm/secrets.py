"""Secrets in texts, with the weak parts of a credential linked to its other parts."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

#: Kinds that are secrets by their own form, in the order in which they are listed.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Kinds that many harmless strings look like.
WEAK = {
    "key": re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    "endpoint": re.compile(r"https?://[^\s\"'<>]+"),
}
_ORDER = {k: i for i, k in enumerate([*STRONG, *WEAK])}
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def find_secrets(text: str, scope: int = 200) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and kind.

    A key without a name beside it is reported only within ``scope`` characters
    of an access identifier, and an endpoint only if both an access identifier
    and a secret lie that near it.
    """
    found = [(kind, *m.span()) for kind, (pattern, group, least) in STRONG.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    access = [(s, e) for kind, s, e in found if kind == "access"]
    if access:
        near_access, strong = _Spans(access), _Spans((s, e) for _, s, e in found)
        keys = [m.span() for m in WEAK["key"].finditer(text)]
        keys = [k for k in keys if near_access.touch(k, scope) and not strong.touch(k, 0)]
        secrets = _Spans([(s, e) for kind, s, e in found if kind != "access"] + keys)
        ends = [m.span() for m in WEAK["endpoint"].finditer(text)]
        found += [("key", *k) for k in keys]
        found += [("endpoint", *x) for x in ends if near_access.touch(x, scope) and secrets.touch(x, scope)]
    return sorted(found, key=lambda x: (x[1], _ORDER[x[0]]))


class _Spans:
    """Spans sorted by start, each with the furthest end up to it, so that a search is logarithmic."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        spans = sorted(spans)
        self.starts, self.reach = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))

    def touch(self, span: tuple[int, int], scope: int) -> bool:
        """Whether any of the spans comes within ``scope`` of ``span``."""
        before = bisect_left(self.starts, span[1] + scope)
        return before > 0 and self.reach[before - 1] + scope > span[0]


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """``(id, spans)`` for each row, as of :func:`find_secrets`; null and empty texts have none."""
    def run(batches):
        for b in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "", scope)]
                     for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, pa.list_(_SPAN))], ["id", "spans"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("t")).mapInArrow(
        run, f"id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, text_col: str = "text", scope: int = 200) -> DataFrame:
    """``docs`` with every secret in its texts replaced by a mark; other columns and null texts stay."""
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: t if t is None else redact(t, find_secrets(t, scope)))
    return docs.withColumn(text_col, clean(F.col(text_col)))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones and all spans."""
    found = scan_secrets(read_table(spark, base, "documents", ["doc_id", "text"]))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s.kind.isin(*STRONG))
    return found.select(F.col("id").alias("doc_id"), *map(count, STRONG),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

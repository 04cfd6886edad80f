"""Merkle-tree fingerprints of documents: equal roots mean equal texts, differing branches locate edits."""

from __future__ import annotations

import hashlib
import re
from base64 import urlsafe_b64encode
from bisect import bisect_left
from collections import Counter, defaultdict, deque

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.storage import stored
from tablelab.sources.tables import read_table

#: Up to about 48 bytes of one sentence, to the end of a word, with what separates it from the next.
_PHRASE = re.compile(rb"[^.!?]{0,48}[^ .!?]*[.!? ]*")


def fingerprint(text: str) -> str:
    """``root:`` and the branches: sections split by ``/``, their paragraphs by ``,``, four characters a phrase.

    Leaves are phrases, a line is a paragraph, and a section ends after a paragraph
    whose own hash says so, which keeps the others as they are when one is
    edited.  Each node is the hash of its children's full hashes.
    """
    sections, paragraphs, root, branch = [], [], hashlib.sha256(), hashlib.sha256()
    for line in text.encode().split(b"\n"):
        leaves = [xxhash.xxh3_128_digest(p) for p in _PHRASE.findall(line) if p]
        node = xxhash.xxh3_128_digest(b"".join(leaves))
        branch.update(node)
        paragraphs.append(urlsafe_b64encode(b"".join(x[:3] for x in leaves)))
        if node[0] < 64:
            root.update(branch.digest())
            sections.append(b",".join(paragraphs))
            paragraphs, branch = [], hashlib.sha256()
    if paragraphs:
        root.update(branch.digest())
        sections.append(b",".join(paragraphs))
    return root.hexdigest()[:32] + ":" + b"/".join(sections).decode()


def _phrases(mark: str) -> Counter:
    body = mark[33:].replace("/", ",").replace(",", "")
    return Counter(body[i:i + 4] for i in range(0, len(body), 4))


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common: 1 for equal roots, 0 for none."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _phrases(a), _phrases(b)
    return min(2 * (x & y).total() / max(x.total() + y.total(), 1), 1 - 1e-6)


def edits(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs of ``a`` that ``b`` lacks or has elsewhere; sections that begin or end both alike are passed over whole."""
    if a[:32] == b[:32]:
        return []
    x, y = a[33:].split("/"), b[33:].split("/")
    while x and y and x[-1] == y[-1]:
        x.pop()
        y.pop()
    same = next((i for i, (s, t) in enumerate(zip(x, y)) if s != t), min(len(x), len(y)))
    skipped = sum(s.count(",") + 1 for s in x[:same])
    x, y = ([p for section in side[same:] for p in section.split(",")] for side in (x, y))
    places = defaultdict(deque)
    for j, p in enumerate(y):
        places[p].append(j)
    # The longest run of paragraphs that both have in the same order stays; ``ends`` holds where the shortest tails of each length are.
    ends, tails, before = [], [], {}
    for i, p in enumerate(x):
        if places[p]:
            j = places[p].popleft()
            n = bisect_left(ends, j)
            ends[n:n + 1], tails[n:n + 1] = [j], [i]
            before[i] = tails[n - 1] if n else None
    kept, i = set(), tails[-1] if tails else None
    while i is not None:
        kept.add(i)
        i = before[i]
    return [skipped + i for i in range(len(x)) if i not in kept]


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, and of it spliced with the next in descending order of ids.

    Returns ``(id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, edited_from)``, the last being the number of the first paragraph
    that the splice changes, from 0.  The first text follows the last.  Null texts are empty and a
    null id comes last; rows with equal ids follow each other by their texts' hash.

    Texts are sorted once.  A row finds its follower in its own partition; only
    the first and last text of every partition are joined across.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    ordered = (docs.select(F.col(id_col).alias("id"), text.alias("t")).repartitionByRange(F.desc("id"))
               .sortWithinPartitions(F.desc("id"), F.xxhash64("t")))
    fields = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
              ("near_edited", pa.float64()), ("near_next", pa.float64()), ("edited_from", pa.int32()), ("edge", pa.string()), ("t", pa.string())]
    schema = f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, " \
             "near_next double, edited_from int, edge string, t string"

    def compared(text, own, following, next_own):
        changed = spliced(text, following)
        other = fingerprint(changed)
        return len(text), hashlib.sha256(changed.encode()).hexdigest(), own, other, likeness(own, other), likeness(own, next_own), next(iter(edits(own, other)), None), None, None

    def batch(ids, rows):
        columns = list(zip(*rows)) or [[] for _ in fields]
        return pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, (_, t) in zip(columns, fields))], ["id", *(n for n, _ in fields)])

    def run(batches):
        held = None
        for b in batches:
            for k in range(0, b.num_rows, 500):
                part = b.slice(k, 500)
                ids, rows = [], []
                for doc, text in zip(part.column(0), part.column(1).to_pylist()):
                    own = fingerprint(text)
                    if held is None:
                        ids.append(doc)
                        rows.append((*[None] * 7, "first", text))
                    else:
                        ids.append(held[0])
                        rows.append(compared(held[1], held[2], text, own))
                    held = doc, text, own
                yield batch(pa.array([i.as_py() for i in ids], part.column(0).type), rows)
        if held:
            yield batch(pa.array([held[0].as_py()], held[0].type), [(*[None] * 7, "last", held[1])])

    def join_edges(batches):
        for b in batches:
            rows = [compared(t, fingerprint(t), n, fingerprint(n)) for t, n in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
            yield batch(b.column(0), rows)

    found = stored(ordered.mapInArrow(run, schema), "fingerprints")
    edges = found.where("edge IS NOT NULL").select("id", "edge")
    order = Window.orderBy(F.desc("id"), "edge")
    numbered = stored(edges.select("id", "edge", F.row_number().over(order).alias("at"), F.count("edge").over(Window.partitionBy()).alias("n")), "edges")
    texts = found.where("edge IS NOT NULL").select("id", "edge", "t")

    def side(edge, at):
        rows, own = numbered.where(F.col("edge") == edge), texts.where(F.col("edge") == edge)
        return rows.join(own, rows.id.eqNullSafe(own.id)).select(rows.id.alias("id"), at.alias("at"), "t")

    last = side("last", F.col("at") % F.col("n") + 1)
    first = side("first", F.col("at")).select("at", F.col("t").alias("following"))
    rest = last.join(first, "at").select("id", "t", "following").mapInArrow(join_edges, schema)
    return found.where("edge IS NULL").union(rest).drop("edge", "t")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Merkle fingerprints of all documents, beside those of half-replaced texts and of the next documents."""
    return compare_with_next(read_table(spark, base, "documents", ["doc_id", "text"])).withColumnRenamed("id", "doc_id")

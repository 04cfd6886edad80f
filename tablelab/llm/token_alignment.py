"""Alignment of the tokens that two tokenizers make of the same texts, and counts of the ids that meet."""

from __future__ import annotations

import hashlib
import os
import re
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.byte_bpe import ByteCoder
from tablelab.llm.storage import stored
from tablelab.sources.tables import read_table

#: Links of texts that are handled together; a longer text is handled alone.
CHUNK_LINKS = 1 << 21
#: A word with the spaces before it.
_WORDS = re.compile(" +[^ ]+")
#: Bytes of words that a worker remembers, about; it starts anew beyond.
_CACHE_BYTES = 1 << 28
_LONG_SPACE = re.compile(r"\s{10000}")


class ByteIds:
    """Ids of a byte-level BPE vocabulary and the bytes that each stands for."""

    #: All bytes are tokens, so the ids of any text spell it out and need no comparison with it.
    lossless = True

    def __init__(self, coder: ByteCoder):
        self.coder, self.spelled = coder, coder.spelled
        self.library = tiktoken.Encoding("ranks", pat_str=coder.model[1], mergeable_ranks=coder.model[0], special_tokens={})

    def __reduce__(self):
        return ByteIds, (self.coder,)

    def ids(self, text: str) -> list[int]:
        """Token ids by the library, whose pattern search can't take very long runs of white space; these are left to the coder."""
        return (self.coder.ids if _LONG_SPACE.search(text) else self.library.encode_ordinary)(text)


class PieceIds:
    """Ids of a SentencePiece model and the bytes that each stands for; the model puts a space before each text.

    The library encodes each word once, as no piece reaches from one word into the next.
    """

    lossless = False

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.spelled = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._words: dict[str, bytes] = {}
        self._held = 0

    def __reduce__(self):
        return PieceIds, (self.library.serialized_model_proto(),)

    @classmethod
    def load(cls, path: str) -> PieceIds:
        """Read a ``.model`` file."""
        with open(path, "rb") as file:
            return cls(file.read())

    def ids(self, text: str) -> np.ndarray:
        """Piece ids of a text that starts with a space, which the model adds itself."""
        if "▁" in text or text[-1] == " ":  # the mark would be taken for a space, and a last space alone can't be encoded
            return np.array(self.library.encode(text[1:]), dtype=np.uint32)
        if self._held > _CACHE_BYTES:
            self._words.clear()
            self._held = 0
        words, known = _WORDS.findall(text), self._words
        new = list({w for w in words if w not in known})
        for word, ids in zip(new, self.library.encode([w[1:] for w in new], num_threads=1)):
            found = known[word] = struct.pack(f"{len(ids)}I", *ids)
            self._held += 200 + 4 * len(word) + len(found)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.uint32)


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links of the tokens of two sequences that go on within a group of overlapping ones.

    ``a`` and ``b`` are the rising end offsets of the tokens, with the same last
    one.  A group ends where tokens of both do.  Its first tokens are linked; each later token of a group adds
    a link with the one of the other side that it starts in.  Returned are
    these further links, as token numbers, for the later tokens of ``a`` and those of ``b``.

    While tokens pair off one to one, the ends are equal at a fixed shift between
    the sequences: growing slices are compared there, then halved to find where
    the stretch stops.  The group that follows is walked token by token and gives the new shift.
    """
    later_a, later_b = [], []
    i = j = 0
    n = len(a)
    while True:
        width, growing = 4, True
        while width:
            if a[i:i + width] == b[j:j + width]:
                i += width
                j += width
                if i >= n:
                    return tuple(np.array(x, dtype=np.int64).reshape(-1, 2).T for x in (later_a, later_b))
                width = width * 2 if growing else width // 2
            else:
                growing = False
                width //= 2
        while (left := a[i]) != (right := b[j]):
            if left < right:
                i += 1
                later_a += i, j
            else:
                j += 1
                later_b += i, j
        i += 1
        j += 1
        if i == n:
            return tuple(np.array(x, dtype=np.int64).reshape(-1, 2).T for x in (later_a, later_b))


def _firsts(n: int, later: np.ndarray) -> np.ndarray:
    """Numbers of the tokens that begin a group."""
    first = np.ones(n, dtype=bool)
    first[later] = False
    return np.flatnonzero(first)


def written_groups(sides: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``, from each side's ids with the sign that ends its part, first tokens of groups and later tokens."""
    parts = [""] * (2 * len(sides[0][1]))
    for k, (ids, first, later) in enumerate(sides):
        column = ids[first].tolist()
        for group, token in zip((np.searchsorted(first, later) - 1).tolist(), ids[later].tolist()):
            column[group] = f"{column[group][:-1]},{token}"
        parts[k::2] = column
    return "".join(parts)[:-1]


class Aligner:
    """Aligns texts by two tokenizers, each with ``ids(text)``, a list or an array, ``spelled``, the bytes of every id, and ``lossless``."""

    def __init__(self, a, b):
        self.sides = a, b
        self._sizes = [np.array([*map(len, s.spelled)]) for s in self.sides]
        self._spelled = [np.array(s.spelled, dtype=object) for s in self.sides]
        self._names = [np.array([f"{i}{end}" for i in range(len(s.spelled))], dtype=object) for s, end in zip(self.sides, "|;")]

    def __reduce__(self):
        return Aligner, self.sides

    def aligned(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray]:
        """Counts of both sides' tokens, of groups and of links, the groups, and the two ids of each link as one number."""
        a, b = (np.array(s.ids(" " + text) if text else [], dtype=np.int64) for s in self.sides)
        raw = (" " + text).encode() if text else None
        if raw is None or any(b"".join(spelled[i].tolist()) != raw for s, spelled, i in zip(self.sides, self._spelled, (a, b)) if not s.lossless):
            return 0, 0, 0, 0, "", np.zeros(0, dtype=np.int64)
        later_a, later_b = align(*(np.cumsum(size[i]).tolist() for size, i in zip(self._sizes, (a, b))))
        first_a, first_b = _firsts(len(a), later_a[0]), _firsts(len(b), later_b[1])
        groups = written_groups([(self._names[0][a], first_a, later_a[0]), (self._names[1][b], first_b, later_b[1])])
        links = a[np.concatenate([first_a, later_a[0], later_b[0]])] << 32 | b[np.concatenate([first_b, later_a[1], later_b[1]])]
        return len(a), len(b), len(first_a), len(links), groups, links


_TEXT = [("id", None), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
         ("links", pa.binary())]
_PAIR = [("pair", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("texts", pa.int64())]


def align_texts(docs: DataFrame, a, b, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers in every text and rate the links by how common they are.

    Returns ``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each
    row.  A link is a token of each side that overlap.  Its count is the number of texts in which
    its two ids are linked; ``count_sum`` adds these, and ``n_best`` is how many
    links have the highest count of any with the same id of ``a``.  ``groups``
    reads ``a1,a2|b1;a3|b2,b3``, or is its SHA-256 with ``digest``.

    A tokenizer has ``ids(text)``, ``spelled``, the bytes of each id, and ``lossless``, which is true if ids
    always spell out their text.  Texts are encoded with a space in
    front.  Null and empty texts, and those that either side's tokens don't
    spell out, have zeros and empty groups.  Repeated rows count each; ids may repeat or be null.

    Texts are handled in chunks of bounded size.  A chunk sends each distinct
    pair of ids once to be counted and gets its counts back, so that neither the
    pairs of the corpus nor the links of a common id gather anywhere.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Aligner(a, b))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        own, rows, held, chunk = shared.value, [], 0, TaskContext.get().partitionId() << 32

        def batch(columns, fields, other):
            size, id_type = len(columns[0]), ids.type
            own_columns = [c if isinstance(c, pa.Array) else pa.array(c, t or id_type) for c, (_, t) in zip(columns, fields)]
            empty = [pa.nulls(size, t or id_type) for _, t in other]
            both = own_columns + empty if fields is _TEXT else empty + own_columns
            return pa.RecordBatch.from_arrays([pa.array(np.full(size, chunk)), *both], ["chunk", *(n for n, _ in _TEXT + _PAIR)])

        def flush():
            sizes = [len(r[-1]) for r in rows]
            links, pairs = pd.factorize(np.concatenate([r[-1] for r in rows]))
            links = np.split(links.astype("<u4"), np.cumsum(sizes)[:-1])
            yield batch([*zip(*(r[:-1] for r in rows)), [x.tobytes() for x in links]], _TEXT, _PAIR)
            texts, places, last = np.zeros(len(pairs), dtype=np.int64), np.arange(max(sizes)), np.zeros(len(pairs), dtype=np.int64)
            for x in links:
                last[x] = places[:len(x)]
                texts[x[last[x] == places[:len(x)]]] += 1  # each pair of the text once
            for k in range(0, len(pairs), 100_000):
                part = pairs[k:k + 100_000]
                yield batch([pa.array(np.arange(k, k + len(part), dtype=np.int32)), pa.array((part >> 32).astype(np.int32)),
                             pa.array((part & 0xFFFFFFFF).astype(np.int32)), pa.array(texts[k:k + 100_000])], _PAIR, _TEXT)

        for b in batches:
            ids = b.column(0)
            for doc, text in zip(ids.to_pylist(), b.column(1)):
                *counts, groups, links = own.aligned(text.as_py())
                rows.append((doc, *counts, hashlib.sha256(groups.encode()).hexdigest() if digest and groups else groups, links))
                held += len(rows[-1][-1])
                if held >= CHUNK_LINKS or len(rows) >= 100_000:
                    yield from flush()
                    rows, held, chunk = [], 0, chunk + 1
        if rows:
            yield from flush()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("t"))
    found = stored(texts.mapInArrow(run, f"chunk long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
                                         "pair int, a int, b int, texts long"), "links")
    pairs = found.where("pair IS NOT NULL").select("chunk", "pair", "a", "b", "texts")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("texts").alias("count")), "counts")
    rated = counts.join(counts.groupBy("a").agg(F.max("count").alias("most")), "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    known = pairs.join(rated, ["a", "b"]).select(F.col("chunk").alias("of"), "pair", "count", "best")

    def rate(rows: pa.Table, rates: pa.Table) -> pa.Table:
        count, best = np.zeros(rates.num_rows, dtype=np.int64), np.zeros(rates.num_rows, dtype=np.int64)
        pair = rates["pair"].to_numpy()
        count[pair], best[pair] = rates["count"].to_numpy(), rates["best"].to_numpy()
        links = [np.frombuffer(x, dtype="<u4") for x in rows["links"].to_pylist()]
        columns = {name: rows[name] for name in ("id", "n_a", "n_b", "n_groups", "n_links")}
        columns |= {"n_best": pa.array([int(best[x].sum()) for x in links], pa.int64()), "count_sum": pa.array([int(count[x].sum()) for x in links], pa.int64())}
        return pa.table(columns | {"groups": rows["groups"]})

    return (found.where("pair IS NULL").select("chunk", *(n for n, _ in _TEXT)).groupBy("chunk").cogroup(known.groupBy("of"))
            .applyInArrow(rate, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document line up, with a digest of the aligned groups."""
    folder = os.environ["TOKENIZER_DIR"]
    sides = ByteIds(ByteCoder.load_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))), PieceIds.load(os.path.join(folder, "piece_bpe_32k.model"))
    out = align_texts(read_table(spark, base, "documents", ["doc_id", "text"]), *sides, digest=True)
    return out.withColumnRenamed("id", "doc_id").withColumnRenamed("groups", "groups_sha256")

"""Byte-level BPE encoding and decoding: longest matches, taken back where a merge would join or split neighbours."""

from __future__ import annotations

import base64
import json
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

#: How the published rank files split texts into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of words and pairs that a coder remembers, about; it starts anew beyond.
_CACHE_BYTES = 1 << 28


class ByteCoder:
    """Encodes and decodes with the ranks of a byte-level BPE vocabulary, which must hold all 256 bytes.

    Bytes are handled as Latin-1 characters.  A word has one path of tokens on
    which merging any two neighbours by rank gives the same two back, and this
    is the path that merging the whole word ends with.  The search takes the longest
    match at each place and goes back to shorter ones where neighbours don't
    fit.  An end that led nowhere is not tried again, so time grows with the word's length.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.model = ranks, split
        self.split = regex.compile(split)
        self.ranks = {t.decode("latin-1"): i for t, i in ranks.items()}
        self.spelled = [b""] * (max(ranks.values()) + 1)
        self.matches = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            self.spelled[i] = token.encode("latin-1")
            self.matches.add_word(token, token)
        self._codes = {t: i.to_bytes(4, "little") for t, i in self.ranks.items()}
        self.matches.make_automaton()
        self._forget()

    def __reduce__(self):
        return ByteCoder, self.model

    @classmethod
    def load(cls, path: str, split: str = SPLIT) -> ByteCoder:
        """Read a rank file: one token in base64 and its rank a line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}, split)

    @classmethod
    def load_vocabulary(cls, path: str, split: str = SPLIT) -> ByteCoder:
        """Read a tokenizer's JSON file, whose ids are in the order of its merges and whose bytes are printable characters.

        Bytes that print stand for themselves there and the others, in order, for
        the characters from U+0100 on.  Special tokens are left out.
        """
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
        spelled = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - printed))}
        special = {t["content"] for t in saved["added_tokens"]}
        return cls({bytes(spelled[c] for c in t): i for t, i in saved["model"]["vocab"].items() if t not in special}, split)

    def _forget(self):
        self._words: dict[str, bytes] = {}
        self._fits: dict[tuple[str, str], str] = {}
        self._held = 0

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging the neighbours of lowest rank first, the leftmost of equals."""
        parts, ranks = list(text), self.ranks
        while True:
            best = min(((i, k) for k in range(len(parts) - 1) if (i := ranks.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def fitting(self, before: str, token: str) -> str:
        """The longest token that ``token`` starts with and that stays apart from ``before``, or nothing.

        Two tokens stay apart if merging them written together gives both back.
        """
        key = (before, token)
        while token and not (token in self.ranks and self.merged(before + token) == [t for t in (before, token) if t]):
            token = token[:-1]
        self._fits[key] = token
        self._held += 250
        return token

    def search(self, word: str) -> list[str]:
        """The tokens of a word given as Latin-1 characters."""
        fits, fitting, longest = self._fits, self.fitting, self.matches.iter_long
        path, before, at, dead, ahead = [], "", 0, set(), longest(word)
        while at < len(word):
            match = token = next(ahead)[1]
            start = at
            while True:
                key = (before, token)
                token = fits[key] if key in fits else fitting(*key)
                if not token:
                    dead.add(at)
                    token = path.pop()
                    at -= len(token)
                    before = path[-1] if path else ""
                elif at + len(token) not in dead:
                    break
                token = token[:-1]
            path.append(token)
            before = token
            at += len(token)
            if at != start + len(match):
                ahead = longest(word, at)
        return path

    def _packed(self, word: str) -> bytes:
        """Ids of one word, remembered."""
        plain, codes = word.encode().decode("latin-1"), self._codes
        found = self._words[word] = codes[plain] if plain in codes else b"".join([codes[t] for t in self.search(plain)])
        self._held += 200 + 4 * len(word) + len(found)
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self._held > _CACHE_BYTES:
            self._forget()
        known, packed = self._words, self._packed
        return b"".join([known[w] if w in known else packed(w) for w in self.split.findall(text)])

    def ids(self, text: str) -> list[int]:
        """Token ids of a text."""
        return np.frombuffer(self.encode(text), dtype="<u4").tolist()

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, coder: ByteCoder, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``(id, n_tokens, tokens)`` for each row, with the ids packed as in token files: little-endian, 32 bits each.

    Null and empty texts have no tokens; strings of special tokens are plain
    text.  Repeated rows and null ids are kept as they are.  With ``decode``, a fourth
    column ``decoded`` has the bytes that the ids give back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    names = ["id", "n_tokens", "tokens", "decoded"][:4 if decode else 3]

    def run(batches):
        own = shared.value
        for b in batches:
            for k in range(0, b.num_rows, 1000):
                part = b.slice(k, 1000)
                tokens = [own.encode(t) if t else b"" for t in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())]
                if decode:
                    columns.append(pa.array([own.decode(t) for t in tokens], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("t")).mapInArrow(
        run, f"id {kind}, n_tokens long, tokens binary" + ", decoded binary" * decode)


def decode_tokens(encoded: DataFrame, coder: ByteCoder) -> DataFrame:
    """``(id, text)`` from ``(id, tokens)``; null tokens give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(coder)

    @F.pandas_udf("binary")
    def text(tokens):
        return tokens.map(lambda t: None if t is None else shared.value.decode(t))
    return encoded.select("id", text("tokens").cast("string").alias("text"))


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the bytes that they decode to."""
    out = encode_texts(read_table(spark, base, "documents", ["doc_id", "text"]), ByteCoder.load(default_ranks()), decode=True)
    return out.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))

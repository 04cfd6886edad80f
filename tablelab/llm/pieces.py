"""SentencePiece encoding and decoding with a search shared by words that start alike."""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words and pairs of pieces remembered by a coder; it starts anew beyond.
_CACHE = 1_000_000


class PieceCoder:
    """Encodes and decodes with the pieces and merge ranks of a SentencePiece BPE model with byte fallback.

    A word's pieces are the path through it on which merging any two
    neighbours would leave both as they are.  Every prefix of a word has one
    such path, so the last piece of the path is all that the search keeps of it.
    """

    def __init__(self, pieces: list[str], scores: list[float], marks: list[int], raw: list[int]):
        """``marks`` are the numbers of pieces that stand for no text of their own, ``raw`` those of single bytes."""
        self.model = self.pieces, self.scores, self.marks, self.raw = pieces, scores, marks, raw
        apart = {*marks, *raw}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in apart}
        self.bytes = {int(pieces[i][3:5], 16): i for i in raw}
        self.longest = max(map(len, self.ids), default=1)
        self._spelled = [p.encode() for p in pieces]
        for b, i in self.bytes.items():
            self._spelled[i] = bytes([b])
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceCoder:
        """Read a ``.model`` file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in numbers], [model.get_score(i) for i in numbers],
                   [i for i in numbers if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)],
                   [i for i in numbers if model.is_byte(i)])

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            best = max(((self.scores[i], -k) for k in range(len(parts) - 1)
                        if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _stays(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if key not in self._pairs:
            if len(self._pairs) > _CACHE:
                self._pairs.clear()
            self._pairs[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self._pairs[key]

    def search(self, words: list[str]) -> dict[str, list[int]]:
        """Piece ids of distinct words.

        Sorted words are the leaves of a trie in depth-first order: each word
        takes over the last pieces of all prefixes that it shares with the one before.
        """
        out: dict[str, list[int]] = {}
        last, before, ids, pairs, stays = [""], "", self.ids, self._pairs, self._stays
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                # Only one last piece is right, so the likely ones come first: the one before grown by a letter, then short ones.
                grown = end - 1 - len(last[end - 1])
                for start in (grown, *range(end - 1, max(-1, end - 1 - self.longest), -1)):
                    piece = word[start:end]
                    if piece in ids or end - start == 1:
                        key = (last[start], piece)
                        if pairs[key] if key in pairs else stays(*key):
                            last.append(piece)
                            break
            path, end = [], len(word)
            while end:
                path.append(last[end])
                end -= len(last[end])
            out[word] = [i for p in reversed(path) for i in ([ids[p]] if p in ids else [self.bytes[b] for b in p.encode()])]
            before = word
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text; each distinct word is searched once."""
        units = [_UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._words) > _CACHE:
            self._words.clear()
        known = self._words
        found = self.search(list({u for row in units for u in row if u not in known}))
        known.update((u, array("i", ids).tobytes()) for u, ids in found.items())
        return [np.frombuffer(b"".join([known[u] for u in row]), dtype=np.int32) for row in units]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids.  Only the mark for spaces, U+2581, comes back as a space."""
        text = b"".join(map(self._spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


_coders: dict[int, PieceCoder] = {}


def _coder(model: tuple[list, ...]) -> PieceCoder:
    """One coder for each model and Python worker, so that later tasks find the words of earlier ones."""
    key = hash(tuple(map(tuple, model)))
    if key not in _coders:
        _coders.clear()
        _coders[key] = PieceCoder(*model)
    return _coders[key]


def encode_texts(docs: DataFrame, coder: PieceCoder, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``(id, pieces)`` for each row; null and empty texts have no pieces.

    With ``decode``, a third column ``decoded`` has the text that the pieces
    give back, found in the same pass over the table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder.model)
    names = ["id", "pieces", "decoded"][:3 if decode else 2]

    def run(batches):
        own = _coder(shared.value)
        for b in batches:
            for k in range(0, b.num_rows, 1000):
                part = b.slice(k, 1000)
                ids = own.encode([t or "" for t in part.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.concatenate(ids) if ids else np.array([], dtype=np.int32)
                columns = [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))]
                if decode:
                    columns.append(pa.array([own.decode(i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("t")).mapInArrow(
        run, f"id {kind}, pieces array<int>" + ", decoded string" * decode)


def decode_pieces(encoded: DataFrame, coder: PieceCoder) -> DataFrame:
    """``(id, text)`` from ``(id, pieces)``; null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(coder.model)

    @F.pandas_udf("string")
    def text(pieces):
        own = _coder(shared.value)
        return pieces.map(lambda p: None if p is None else own.decode(p.tolist()))
    return encoded.select("id", text("pieces").alias("text"))


def default_model() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, by the default model, and a digest of the text that they decode to."""
    out = encode_texts(read_table(spark, base, "documents", ["doc_id", "text"]), PieceCoder.load(default_model()), decode=True)
    return out.select(F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces",
                      F.sha2("decoded", 256).alias("decoded_sha256"))

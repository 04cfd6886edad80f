"""Aligned tokens against every pair of overlapping ones.  All texts are made up for the test."""
import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablelab.llm import token_alignment
from tablelab.llm.byte_bpe import ByteCoder

TEXTS = ["", None, "Hello worlds, unbelievable tokenizers!", "  two  spaces ", "é 😀 中文 ▁ mark", "plain é 😀 中文\n\ttab", "<|endoftext|> <s> text",
         "a" * 5000, "x", "Hello worlds, unbelievable tokenizers!", "nul \x00 byte"]


def expected_rows(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of each text with the libraries' tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    byte = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_level = ByteCoder.load_vocabulary(os.path.join(folder, "byte_bpe_50k.json")).spelled
    found = []
    for text in texts:
        raw = (" " + text).encode() if text else b""
        a = byte.encode(" " + text, add_special_tokens=False).ids if text else []
        b = piece.encode(text) if text else []
        spelled = [[byte_level[i] for i in a], [bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i)
                                                else piece.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not b"".join(spelled[0]) == raw == b"".join(spelled[1]):
            a, b, spelled = [], [], [[], []]
        ends = [[sum(map(len, s[:k + 1])) for k in range(len(s))] for s in spelled]
        cuts = sorted({*ends[0]} & {*ends[1]})
        starts = [[0, *e] for e in ends]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]] if len(a) < 1000 else None
        groups = ";".join("|".join(",".join(str(t) for t, e in zip(ids, own) if low < e <= high) for ids, own in zip((a, b), ends))
                          for low, high in zip([0, *cuts], cuts))
        found.append((len(a), len(b), len(cuts), links, groups))
    count = Counter(pair for *_, links, _ in found if links for pair in {*links})
    most = {}
    for (x, _), n in count.items():
        most[x] = max(most.get(x, 0), n)
    return [(n_a, n_b, n_groups, len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), groups) if links is not None
            else (n_a, n_b, n_groups, None, None, None, groups) for n_a, n_b, n_groups, links, groups in found]


def test_groups_and_links_of_random_ends():
    rng = random.Random(8)
    for _ in range(2000):
        n = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randint(0, n)), n}) for _ in range(2))
        if rng.random() < 0.3:
            b = a[:]
        later_a, later_b = token_alignment.align(a, b)
        starts = {0, *a} & {0, *b}
        overlap = [(i, j) for i in range(len(a)) for j in range(len(b)) if (a[i - 1] if i else 0) < b[j] and (b[j - 1] if j else 0) < a[i]]
        begins = [[k for k, start in enumerate([0, *ends][:-1]) if start in starts] for ends in (a, b)]
        assert sorted([*zip(*begins), *zip(*later_a.tolist()), *zip(*later_b.tolist())]) == overlap
        assert [i for i in range(len(a)) if i not in begins[0]] == later_a[0].tolist()
        assert [j for j in range(len(b)) if j not in begins[1]] == later_b[1].tolist()


@pytest.mark.parametrize("chunk", [token_alignment.CHUNK_LINKS, 10])
def test_documents_match_all_overlapping_pairs(spark, tables, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk)
    base = tables(documents=(list(enumerate(TEXTS)), "doc_id long, text string"))
    got = {r.doc_id: r[1:] for r in token_alignment.document_alignment(spark, base).collect()}
    assert len(got) == len(TEXTS)
    for i, (*numbers, groups) in enumerate(expected_rows(TEXTS)):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert [g for g, n in zip(got[i], numbers) if n is not None] == [n for n in numbers if n is not None]
        assert got[i][-1] == digest


def test_long_white_space_is_encoded():
    coder = ByteCoder.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    side = token_alignment.ByteIds(coder)
    text = " a" + " " * 1_500_000 + "b"
    assert side.coder.decode(side.coder.encode(text)) == text.encode() and side.ids(text) == coder.ids(text)


def test_odd_rows_and_empty_tables(spark):
    folder = os.environ["TOKENIZER_DIR"]
    sides = (token_alignment.ByteIds(ByteCoder.load_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))), token_alignment.PieceIds.load(os.path.join(folder, "piece_bpe_32k.model")))
    rows = [(None, "one two", 1, 2), (7, "one two", 3, 4), (7, "one two", 3, 4), (8, None, 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int, chunk int")
    got = token_alignment.align_texts(docs, *sides).collect()
    assert sorted((str(r.id), r.n_links, r.count_sum) for r in got) == [("7", 2, 6), ("7", 2, 6), ("8", 0, 0), ("None", 2, 6)]
    assert {r.groups.count(";") for r in got if r.id == 7} == {1}
    assert token_alignment.align_texts(docs.limit(0), *sides).collect() == []

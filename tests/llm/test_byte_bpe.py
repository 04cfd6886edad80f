"""Byte-level BPE against the public library and as an exact round trip.  All texts are made up for the test."""
import base64
import hashlib
import random
import struct

import pytest
import tiktoken

from tablelab.llm import byte_bpe

ODD = ["", None, " a  b ", "tab\tand\nline\x1c\x00", "é 😀 ＡＢ中文", "<|endoftext|> is text", "a" * 20_000, " " * 3_000, "It's we'll they'd 123 --==--"]


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.ByteCoder.load(byte_bpe.default_ranks())


@pytest.fixture(scope="module")
def library():
    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_random_words_equal_the_library(coder, library):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aAbehtinrs  \n'é😀中ÃÂ-=.12", k=rng.randint(0, 60))) for _ in range(4000)]
    texts += [b"".join(rng.choices(list(coder.spelled), k=4)).decode("utf-8", "ignore") for _ in range(2000)]
    for text in texts:
        ids = coder.encode(text)
        assert ids == packed(library.encode_ordinary(text))
        assert coder.decode(ids) == text.encode()


def test_small_vocabularies_end_where_merging_ends():
    rng = random.Random(6)
    for _ in range(200):
        parts = {bytes([b]) for b in range(256)}
        tokens = [bytes([b]) for b in range(256)]
        for _ in range(rng.randint(1, 12)):  # every token joins two earlier ones
            new = rng.choice([b"a", b"b", *tokens[256:]]) + rng.choice([b"a", b"b", *tokens[256:]])
            if new not in parts:
                parts.add(new)
                tokens.append(new)
        coder = byte_bpe.ByteCoder({t: i for i, t in enumerate(tokens)})
        for _ in range(20):
            word = "".join(rng.choices("ab", k=rng.randint(1, 14)))
            assert coder.search(word) == coder.merged(word)


def test_words_are_found_again_after_the_memory_is_cleared(coder, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHE_BYTES", 1)
    for text in ("one two", "two three one"):
        assert coder.encode(text) == packed(library.encode_ordinary(text))


def test_tables_with_odd_rows(spark, coder, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "y"), (1, "again", "z"), (1, "again", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoded = byte_bpe.encode_texts(docs, coder)
    expected = sorted((str(i), packed(library.encode_ordinary(t or ""))) for i, t, _ in rows)
    assert sorted((str(r.id), bytes(r.tokens)) for r in encoded.collect()) == expected
    assert sorted((str(r.id), r.text) for r in byte_bpe.decode_tokens(encoded, coder).collect()) == sorted((str(i), t or "") for i, t, _ in rows)
    assert byte_bpe.encode_texts(docs.limit(0), coder, decode=True).collect() == []


def test_document_digests(spark, tables, library):
    base = tables(documents=(list(enumerate(ODD)), "doc_id long, text string"))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.document_tokens(spark, base).collect()}
    ids = [library.encode_ordinary(t or "") for t in ODD]
    assert got == {i: (len(x), hashlib.sha256(packed(x)).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
                   for i, (x, t) in enumerate(zip(ids, ODD))}

"""Corpus operators against brute-force versions, round trips and odd rows."""
import functools
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tablelab.llm import (decontaminate, merkle, pieces, secrets, substring_dedup, suffix_tree_lm, toxicity,
                          url_filter, warc)

DOCS = "doc_id long, text string, id string, score int"


def frame(spark, texts):
    return spark.createDataFrame([(i + 1, t, "x", 0) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_passages_match_every_window(spark):
    rng = random.Random(5)
    items = [" ".join(rng.choices("abcdefgh", k=n)) for n in (14, 12, 3, 1)] + ["", None, "É é"]
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 60))) for _ in range(40)] + [None, "", "..", "É é!", "é é"]
    texts += ["x. " + items[0].upper() + "-y", items[1] + " " + items[0] + " z", items[0], items[0]]

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    expected = {}
    for i, t in enumerate(texts):
        w, hit, source = words(t), set(), set()
        for k, item in enumerate(items):
            own = words(item)
            for s in range(max(1, len(own) - 9) if own else 0):
                part = own[s:s + 10]
                for p in range(len(w) - len(part) + 1):
                    if w[p:p + len(part)] == part:
                        hit |= set(range(p, p + len(part)))
                        source.add(str(k))
        expected[i + 1] = (len(w), len(hit), sorted(source))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (100_000, 0):  # broadcast and shuffled index
        decontaminate.BROADCAST_TERMS, kept = limit, decontaminate.BROADCAST_TERMS
        got = decontaminate.contamination(frame(spark, texts), bench).collect()
        decontaminate.BROADCAST_TERMS = kept
        assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected


def test_proximity_finds_reordered_terms(spark):
    bench = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    found = decontaminate.find_passages(frame(spark, ["zero two one three four", "one two three four", "one two"]), bench, words=4, slop=1)
    assert {(r.id, r.exact) for r in found.where("item_id IS NOT NULL").collect()} == {(1, False), (2, True)}


def test_removed_repeats_match_every_window(spark):
    rng = random.Random(2)

    def text(n):
        return "".join(rng.choices("ab é", k=n))

    common = text(60)
    texts = [text(80) + common + text(30), common[5:] + text(50), "ab" * 70, "a" * 90, text(10), None, "", text(200)]
    texts += [texts[0]] * 2 + [common[:35], common[:20] + text(40)]
    raw, length = [(t or "").encode() for t in texts], 30
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for width in (1, 7, 30):
        got = {r.id: r for r in substring_dedup.remove_repeats(frame(spark, texts), length=length, width=width, shard_symbols=100).collect()}
        check_kept(raw, seen, length, got)


def test_repeats_of_texts_without_ids_of_their_own(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcd", k=n)) for n in (90, 70, 70)]
    texts += [texts[1], texts[0][10:50] + texts[2]]
    rows = spark.createDataFrame(list(zip([7, 7, 7, None, None], texts)), "doc_id long, text string")
    raw, length = [t.encode() for t in texts], 30
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    expected = sorted(bytes(c for b, c in enumerate(t) if not any(seen[t[k:k + length]] > 1 for k in range(max(0, b - length + 1), min(b, len(t) - length) + 1)))
                      for t in raw)
    assert sorted(bytes(r.kept) for r in substring_dedup.remove_repeats(rows, length=length).collect()) == expected


def test_passages_in_most_texts_are_sorted_in_bounded_shards(spark, monkeypatch):
    rng = random.Random(3)
    common, length, most = "".join(rng.choices("abcdefgh", k=60)), 30, 400
    texts = ["".join(rng.choices("xy", k=40)) + common + "".join(rng.choices("xy", k=40)) for _ in range(300)]
    sort = substring_dedup.repeated_starts

    def bounded(pieces, *sizes):
        assert sum(map(len, pieces)) <= 2 * most
        return sort(pieces, *sizes)

    monkeypatch.setattr(substring_dedup, "repeated_starts", bounded)
    raw = [t.encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    got = substring_dedup.remove_repeats(frame(spark, texts), length=length, width=8, shard_symbols=most).collect()
    check_kept(raw, seen, length, {r.id: r for r in got})


def check_kept(raw, seen, length, got):
    for i, t in enumerate(raw):
        gone = {b for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for b in range(k, k + length)}
        kept = bytes(c for b, c in enumerate(t) if b not in gone)
        assert (bytes(got[i + 1].kept), got[i + 1].n_removed) == (kept, len(gone))
        assert got[i + 1].n_spans == sum(b - 1 not in gone for b in gone)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        s = [rng.randint(1, 3) for _ in range(rng.randint(0, 30))] + [0]
        assert substring_dedup.suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_pieces_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder.load(path)
    texts = ["", None, " a  b ", "tab\tand\nline", "ﬁ Ａ é 😀", "aaaaaaaaaaaaaaaaaaaa the there then", "<s> no mark </s>", "word " * 500,
             "Class<?> c = new Box<>();", "<unk> <0x41>"]
    encoded = pieces.encode_texts(frame(spark, texts), coder)
    assert {r.id: r.pieces for r in encoded.collect()} == {i + 1: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.id: r.text for r in pieces.decode_pieces(encoded, coder).collect()} == {i + 1: t or "" for i, t in enumerate(texts)}


def test_documents_are_decoded_from_their_pieces(spark, tables):
    texts = ["List<?> a  b", "é 😀", "", None]
    base = tables(documents=([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r.decoded_sha256 for r in pieces.document_pieces(spark, base).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_archive_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 600
    rows = [(1, "http://a/ b\n", long), (2, None, long), (3, "http://c", long), (4, "http://d", "short"), (5, "http://e", "short"), (6, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name, table in (("some", pages), ("none", pages.limit(0))):
        warc.write_archive(table, f"{tmp_path}/{name}", partitions=2)
    got = {int(r.record_id): r for r in warc.read_archive(spark, f"{tmp_path}/some").collect()}
    for i, _, html in rows:
        raw, revisit = (html or "").encode(), i in (1, 2)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", "3") if revisit else ("response", None))
        assert revisit or bytes(got[i].payload) == raw
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0


def test_archived_pages_without_or_with_repeated_ids(spark, tables):
    long = "x" * 2000
    base = tables(pages=([(None, "http://a", long), (3, "http://b", long), (2, "http://c", long), (5, "http://d", "one"), (5, "http://d", "one"), (None, None, None)],
                         "page_id long, url string, html string"))
    got = sorted((str(r.page_id), r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, base).collect())
    assert got == [("2", 2000, "revisit", 3), ("3", 2000, "response", None), ("5", 3, "response", None), ("5", 3, "response", None),
                   ("None", 0, "response", None), ("None", 2000, "revisit", 3)]


def test_equivalent_addresses_share_a_verdict(spark):
    rows = [(1, "http://Q.net/1", ""), (2, "http://x.example.org/es/1", '<link rel="canonical" href="http://q.net/1">'),
            (3, "http://r.net", ""), (4, "http://y.example.org/es/2", '<link rel="canonical" href="HTTP://r.net:80/">'), (5, "http://r.net:8080/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, prefix string, verdict string")
    got = url_filter.judge_urls(pages, url_filter.page_links(pages), rules).where("verdict = 'block'").collect()
    assert {r.id for r in got} == {1, 2, 3, 4}


def test_url_verdicts_pass_to_aliases(spark):
    rows = [(1, "http://x.Example.org/es/1", None), (2, "http://x.example.org/a?utm_source=b", '<link rel="canonical" href="http://q.net/1">'),
            (3, "http://q.net/2", '<meta http-equiv="refresh" content="0; url=http://s.com/de/5">'), (4, None, None), (5, "no scheme", ""),
            (6, "http://q.net/1", ""), (7, "http://s.com/de/5", ""), (8, "http://q.net/9#top", '<link href=http://s.com/de/5 rel=canonical>'), (9, "http://org", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, prefix string, verdict string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.page_links(pages), rules).collect()}
    assert got == {1: ("x.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.example.org", "/a", "org/", "allow"),
                   3: ("q.net", "/2", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("q.net", "/1", None, "allow"),
                   7: ("s.com", "/de/5", "com/de/", "block"), 8: ("q.net", "/9", None, "block"), 9: ("org", "", None, "allow")}


def test_relative_links_stay_on_their_host(spark):
    # Addresses made up for this test, two of them malformed on purpose.
    link = '<link rel="canonical" href="%s">'
    rows = [(1, "http://s.com/x/1", link % "/de/5"), (2, "http://q.net/x/1", link % "/de/5"), (3, "http://q.net/x/2", link % "../y?a=1&amp;b=2&amp;utm_id=3#top"),
            (4, "http://q.net/x/3?k=1", '<base href="//s.com/de/">' + link % "6"), (5, "no scheme", link % "/"), (6, "http://q.net", '<meta http-equiv=refresh content="0; url=z">'),
            (7, "http://[q/1", link % "/a"), (8, "http://q.net/4", link % "http://[s/")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    links = url_filter.page_links(pages)
    assert {tuple(r) for r in links.collect()} == {
        ("http://s.com/x/1", "http://s.com/de/5"), ("http://q.net/x/1", "http://q.net/de/5"), ("http://q.net/x/2", "http://q.net/y?a=1&b=2"),
        ("http://q.net/x/3?k=1", "http://s.com/de/6"), ("http://q.net", "http://q.net/"), ("http://q.net", "http://q.net/z"), ("http://q.net/4", "http://[s/")}
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, prefix string, verdict string")
    assert {r.id for r in url_filter.judge_urls(pages, links, rules).where("verdict = 'block'").collect()} == {1, 4}


def test_html_is_searched_for_links_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", '<link rel=canonical href="/x">') for i in range(20)], schema).mapInArrow(counted, schema)
    links = url_filter.page_links(pages)
    assert links.count() == read.value == 20
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_\w+\(html", plan)) == 1


def test_links_of_odd_pages(spark):
    # Broken markup made up for this test.
    rows = [(1, "http://a.org/1", "<LINK title='<link' REL = 'Canonical'\nhref=/x"), (2, "http://a.org/2", "<linked rel=canonical href=/x><link rel=canonical><a href=/y>"),
            (3, "http://a.org/3", "<meta charset=x <link rel=canonical href=/x>"), (4, "http://a.org/4", None), (5, None, "<link rel=canonical href=/x>"), (6, "#top", ""),
            (7, "http://a.org/7", "<link rel=canonical href=/7><meta http-equiv=refresh content='0; url=/r'><link rel=canonical href=/x>"),
            (8, "http://a.org/8", "<link rel=canonical href=/x>"), (8, "http://a.org/8", "<link rel=canonical href=/x>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(map(tuple, url_filter.page_links(pages).collect())) == [
        ("#top", ""), ("http://a.org/1", "http://a.org/x"), ("http://a.org/3", "http://a.org/x"), ("http://a.org/7", "http://a.org/r"),
        ("http://a.org/8", "http://a.org/x"), ("http://a.org/8", "http://a.org/x")]


def test_secrets_and_linked_parts(spark):
    # Credentials made up for this test.
    key, ident = "aB3" * 13 + "x", "AKIA" + "Q7" * 8
    near = f"id {ident} key {key} at https://store.example.net/x"
    texts = [near, f"key {key} at https://store.example.net/x", f"{ident}{' .' * 300}{key}", 'PassWord" : "abcdefgh" token=short', "f" * 40, None, ""]
    kinds = {r.id: [(s.kind, s.start) for s in r.spans] for r in secrets.scan_secrets(frame(spark, texts)).collect()}
    assert kinds == {1: [("access", 3), ("key", 28), ("endpoint", 72)], 2: [], 3: [("access", 0)], 4: [("assign", 0)], 5: [("hex", 0)], 6: [], 7: []}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame(spark, texts)).collect()}
    assert clean[1] == "id [SECRET] key [SECRET] at [SECRET]" and clean[6] is None and clean[2] == texts[1]


def test_forward_backward_matches_all_taggings():
    tagger = toxicity.Tagger({"a": 0, "b": 1}, __import__("numpy").array([2.0, 3.0]), -1.5, (-0.4, 0.3, 0.6))
    words = ["x", "a", "x", "x", "b", "a", "x"]
    totals, by_word = 0.0, [0.0] * len(words)
    for tags in range(2 ** len(words)):
        y = [tags >> i & 1 for i in range(len(words))]
        score = sum(tagger.bias + ([2.0, 3.0]["ab".index(w)] if w in "ab" else 0) for w, s in zip(words, y) if s)
        score += sum({(0, 1): -0.4, (1, 0): 0.3, (1, 1): 0.6}.get(p, 0) for p in zip([0, *y], y))
        totals += math.exp(score)
        by_word = [t + s * math.exp(score) for t, s in zip(by_word, y)]
    p, log_z = tagger.marginals(*toxicity._padded([tagger.locate(" ".join(words))]))
    assert log_z[0] == pytest.approx(math.log(totals))
    assert list(p[0]) == pytest.approx([by_word[i] / totals for i in (1, 4, 5)])


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choices(["sun", "rain", "snow", "wind", "cloud", "frost"], k=20)) for _ in range(160)]
    texts = [t + " Grumble!" if i % 4 == 0 else t for i, t in enumerate(plain)] + [None, ""]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    tagger = toxicity.fit(docs, labels)
    got = {r.id: r for r in toxicity.score_toxicity(docs, tagger).collect()}
    assert all((got[i + 1].score >= 0.3) == (i % 4 == 0 and i < 160) for i in range(len(texts)))
    assert all(texts[i][s.start:s.end] == "Grumble" for i in range(0, 160, 4) for s in got[i + 1].spans) and got[1].spans
    none = toxicity.fit(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, none).count() == len(texts)


def test_scores_of_texts(spark):
    texts = ["a b a", "A c", "b d", None, "zz a " * 50, ""]
    docs = frame(spark, texts)
    got = {r.id: r for r in suffix_tree_lm.score_texts(docs, docs.doc_id != 3).collect()}
    bags = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, b in enumerate(bags) if i != 2 for w in b)
    n, v = sum(counts.values()), len(counts)
    for i, b in enumerate(bags):
        r = got[i + 1]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(b), sum(counts[w] > 0 for w in b), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in b))
        assert r.score < 0
    assert suffix_tree_lm.score_texts(docs.limit(0), docs.doc_id > 0).count() == 0


def test_rows_with_null_and_repeated_ids_are_scored_alone(spark):
    rows = [(None, "a b"), (None, "c d e"), (7, "a b"), (7, "a b"), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = suffix_tree_lm.score_texts(docs, F.lit(True)).collect()
    assert sorted((str(r.id), r.n_tokens) for r in got) == [("7", 3), ("7", 3), ("8", 1), ("None", 3), ("None", 4)]
    assert len({r.base_score for r in got if r.n_tokens == 3}) == 1


def test_stages_decide_by_rows(spark, tables):
    passage, other = "one two three four five six seven eight nine ten", "quite another text about rain and wind"
    rows = [(None, other), (5, other), (5, other), (9, other), (None, "snow fell"), (None, "snow fell"), (None, f"x {passage}"), (3, f"y {passage} z"), (3, "sun")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    base = tables(benchmark=([(1, passage)], "item_id long, text string"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, base)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(5, other), (None, "snow fell"), *rows[6:]])
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, base)
    assert Counter(map(tuple, clean.collect())) == Counter([*rows[:6], rows[8]])


def tree_by_hand(texts, least, depth, prior=5.0, min_gain=3.0):
    """Log probability of a word after others, from dictionaries of all runs."""
    bags = [("$", *t.lower().split(), "$") for t in texts]
    words = Counter(w for b in bags for w in b[1:])
    size = sum(words.values()) + len(words) + 1
    runs = Counter(b[i:i + n] for b in bags for n in range(2, depth + 2) for i in range(len(b) - n + 1))
    runs = {r: n for r, n in runs.items() if n >= least}
    runs |= {(w,): n for w, n in words.items()}
    after = {}
    for r, n in runs.items():
        after.setdefault(r[:-1], {})[r[-1]] = n

    @functools.cache
    def state(context):
        """Whether the context is one of its own, and what it leaves to its suffix."""
        n, next_words = runs[context], after.get(context, {})
        left = n - sum(next_words.values())
        rest = math.log((left + prior) / (n + prior))
        told = sum(k * (own(context, w) - p(context[1:], w)) for w, k in next_words.items())
        return bool(next_words) and told + left * rest >= min_gain, rest

    def own(context, word):
        n, next_words = runs[context], after[context]
        rest = (n - sum(next_words.values()) + prior) / (n + prior)
        return math.log(next_words[word] / (n + prior) + rest * math.exp(p(context[1:], word)))

    def p(context, word):
        if not context:
            return math.log((words[word] + 1) / size)
        if context not in runs or not state(context)[0]:
            return p(context[1:], word)
        return own(context, word) if word in after[context] else state(context)[1] + p(context[1:], word)

    return p, words


def test_scores_match_a_tree_built_by_hand(spark, monkeypatch):
    rng = random.Random(8)
    phrases = ["the cat sat on", "the mat", "a dog ran to", "the cat ran", "rain fell", "on a hill"]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(60)] + ["", "Unseen words here", "the cat"]
    docs = frame(spark, texts)
    p, words = tree_by_hand(texts[:50], least=3, depth=2)
    for context in (("the",), ("$",), ("the", "cat"), ("cat", "ran")):
        assert sum(math.exp(p(context, w)) for w in [*words, "unseen"]) == pytest.approx(1)
    for slots in (1 << 20, 4):  # with few slots, most keys are joined
        monkeypatch.setattr(suffix_tree_lm, "COMMON_SLOTS", slots)
        got = {r.id: r for r in suffix_tree_lm.score_texts(docs, docs.doc_id <= 50, least=3).collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(texts):
            b = ("$", *t.lower().split(), "$")
            expected = sum(p(b[max(0, k - 2):k], b[k]) for k in range(1, len(b))) / math.log(10)
            assert got[i + 1].score == pytest.approx(expected)
    assert sum(r.score - r.base_score for r in got.values()) > 0


def test_runs_are_counted_in_small_buckets_too(spark, monkeypatch):
    """Many buckets, and one pair of words that fills its bucket several times over."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["so it", "so it", "is", "rains", "here"], k=30)) for _ in range(80)]
    docs = frame(spark, texts)
    p, _ = tree_by_hand(texts, least=5, depth=2)
    monkeypatch.setattr(suffix_tree_lm, "BUCKET_WORDS", 64)
    got = {r.id: r.score for r in suffix_tree_lm.score_texts(docs, F.lit(True), least=5).collect()}
    for i, t in enumerate(texts):
        b = ("$", *t.split(), "$")
        assert got[i + 1] == pytest.approx(sum(p(b[max(0, k - 2):k], b[k]) for k in range(1, len(b))) / math.log(10))


def test_words_are_split_and_told_apart_like_bytes():
    rng = random.Random(1)
    letters = ["a", "B", "b", "é", " ", "\n", "\x0b", "\x1c", "\xa0", "zz"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(3000)] + ["", "x" * 100 + " X", " ", "X" * 100, ""]
    key_of, word_of = {}, {}
    for (ids,), read in suffix_tree_lm._read_parts([pa.record_batch([pa.array(texts), pa.array(range(len(texts)))], ["t", "id"])]):
        words = [w for i in ids.to_pylist() for w in (*texts[i].encode().lower().split(), None)]
        keys = [k for _, found, _ in read for k in found.tolist()]
        assert len(keys) == len(words)
        assert all(key_of.setdefault(w, k) == k and word_of.setdefault(k, w) == w for w, k in zip(words, keys))


def test_a_word_travels_once_however_frequent_its_runs_are():
    """Five times the text takes five times the room, also where most runs have become frequent."""
    rng = np.random.default_rng(3)

    def sent(size):
        codes = np.append(rng.zipf(1.3, size) % 5000 + 2, 1)
        windows = suffix_tree_lm._windows(codes, np.array([0]), np.arange(len(codes)), 2)
        _, sizes, data = suffix_tree_lm._dealt([windows], [codes], 16)
        assert sum(sizes) == len(codes)
        return sum(map(len, data))

    assert sent(500_000) < 5.5 * sent(100_000) < 5.5 * 100_000 * 8


def test_a_larger_corpus_keeps_the_contexts_of_a_small_one(spark):
    few = ["blue birds sing at dawn"] * 9
    other = [f"w{i % 97} x{i % 89} y{i}" for i in range(9000)]

    def runs(texts):
        docs = frame(spark, texts).select(F.col("text").alias("t"))
        counts = suffix_tree_lm._counted(docs)
        return {r.key for r in suffix_tree_lm.suffix_tree(docs, counts, 10 ** 6).collect()}

    assert runs(few) <= runs(few + other)


def shared_phrases(a, b):
    if a == b:
        return 1.0
    x, y = (Counter(p for line in t.encode().split(b"\n") for p in merkle._PHRASE.findall(line) if p) for t in (a, b))
    return 2 * (x & y).total() / max(x.total() + y.total(), 1)


def test_fingerprints_locate_every_changed_paragraph():
    rng = random.Random(11)
    for _ in range(200):
        lines = [f"Paragraph {rng.randint(0, 10**9)} of a text." for _ in range(rng.randint(1, 60))]
        changed = sorted(rng.sample(range(len(lines)), rng.randint(0, min(5, len(lines)))))
        other = [f"New {rng.random()}." if i in changed else line for i, line in enumerate(lines)]
        a, b = merkle.fingerprint("\n".join(lines)), merkle.fingerprint("\n".join(other))
        assert merkle.edits(a, b) == changed
        added = merkle.fingerprint("\n" + "\n".join(lines))
        assert merkle.edits(a, added) == [] and merkle.likeness(a, added) > 0.99
    a, b = (merkle.fingerprint("\n".join(t)) for t in (["one", "two", "three", "four"], ["two", "one", "three", "four"]))
    assert len(merkle.edits(a, b)) == 1


def test_fingerprints_of_neighbours(spark):
    rng = random.Random(6)
    texts = ["\n".join(f"Line {rng.randint(0, 9**6)} of many." for _ in range(rng.randint(1, 30))) for _ in range(12)] + [None, "", "é"]
    got = {r.id: r for r in merkle.compare_with_next(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        t, following, r = t or "", texts[i - 1] or "", got[i + 1]
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (t == edited) == (r.near_edited == 1)
        assert r.near_edited == pytest.approx(shared_phrases(t, edited), abs=1e-5)
        assert r.near_next == pytest.approx(shared_phrases(t, following), abs=1e-5)
        changed = [k for k, (a, b) in enumerate(zip(t.split("\n"), edited.split("\n"))) if a != b]
        if changed:
            assert r.edited_from == changed[0]
    a = "\n".join(f"Paragraph {i}." for i in range(50))
    assert merkle.edits(merkle.fingerprint(a), merkle.fingerprint(a.replace("Paragraph 7.", "Changed."))) == [7]

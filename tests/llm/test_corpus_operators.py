"""Corpus operators against brute force, round trips and the tokenizers library, on small rows with odd ones."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from billforge.llm import (bpe, languages, licenses, near_dedup, packing, personal_data, quality, substring_dedup, suffix_dedup,
                           vector_search)
from billforge.llm.suffix_arrays import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, block int, n_words string"  # two names that the operators use themselves
RND = random.Random(7)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(RND.choices(VOCABULARY, k=n))


SHARED = prose(60)
# Made-up texts: copies, a shared passage, odd characters, empty and null ones.
TEXTS = [None, "", " \n\t", "short", prose(200), prose(40) + "\n" + SHARED + " " + prose(50), SHARED + " tail", prose(3000), "é日本 😀 " * 80, "aaaa" * 400,
         "Released under the MIT License.", "mail ann.lee@post.example.org or +1 (555) 010-4477"]
TEXTS += [TEXTS[4]] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 5, "kept") for i, t in enumerate(TEXTS)] + [(None, SHARED, None, None), (3, "short", 5, "kept")]
    return spark.createDataFrame(rows, SCHEMA)


def removed(sequences, width):
    """Which items lie in a window that occurs twice or more."""
    count = Counter(tuple(s[i:i + width]) for s in sequences for i in range(len(s) - width + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - width + 1):
            if count[tuple(s[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append(gone)
    return out


def test_repeated_passages_are_removed(docs):
    rows = docs.collect()
    words = [(r.text or "").encode().split() for r in rows]
    want = [(r.doc_id, len(w), sum(g), b" ".join(x for x, y in zip(w, g) if not y).decode()) for r, w, g in zip(rows, words, removed(words, 35))]
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_removed, r.text)) for r in got)
    assert got[0].block in (5, None)


def test_repeated_strings_are_removed(docs):
    rows = docs.collect()
    data = [(r.text or "").encode() for r in rows]
    want = [(r.doc_id, sum(g), bytes(x for x, y in zip(d, g) if not y)) for r, d, g in zip(rows, data, removed(data, 120))]
    got = suffix_dedup.remove_repeated_strings(docs, width=120, as_bytes=True).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_removed, bytes(r.text))) for r in got)


def test_suffix_array_and_common_prefixes():
    r = np.random.default_rng(1)
    for _ in range(300):
        text = np.append(np.tile(r.integers(1, r.integers(2, 5), r.integers(1, 30)), r.integers(1, 4)), 0).astype(np.int16)
        plain = text.tolist()
        order = sorted(range(len(plain)), key=lambda i: plain[i:])
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([plain[a:], plain[b:]]))


def test_bpe_equals_the_library_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    own = {r.doc_id: r for r in bpe.encode_documents(docs).collect() if r.doc_id is not None}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own[i].ids, "<u4").tolist() == ids
        assert own[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_and_no_gap(docs):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = packing.pack_documents(docs, with_tokens=True).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.piece)):
        whole.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        if i != 3:  # that row is there twice
            assert whole[i] == library.encode(text or "", add_special_tokens=False).ids + [packing.SEPARATOR]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_near_copies_are_grouped(spark):
    base = [prose(300) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i, t in enumerate(base[:10]):  # two words changed, one left out
        words = t.split()
        words[20], words[150] = "new", "other"
        del words[250]
        rows.append((100 + i, " ".join(words)))
    rows += [(200, base[0]), (201, None), (202, ""), (203, "two words"), (204, "two words")]
    got = {r.doc_id: r.class_id for r in near_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {i: i for i in range(20)} | {100 + i: i for i in range(10)} | {200: 0, 201: 201, 202: 202, 203: 203, 204: 203}
    assert got == want


def test_copies_that_only_their_original_links_are_grouped(spark):
    original = prose(1000).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 301):  # each 0.85 like the original, but about 0.73 like another copy
        words = list(original)
        for k, at in enumerate(RND.sample(range(5, 995, 6), 16)):
            words[at] = f"edit{i}x{k}"
        rows.append((i, " ".join(words)))
    got = near_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0} and sum(r.is_first for r in got) == 1


def test_twins_are_found_among_copies_that_differ_too_much(spark, monkeypatch):
    original, rows, calls, pairs = prose(300).split(), [], [], near_dedup.differences.pairs
    for i in range(0, 160, 2):  # each 0.79 like the original, but for its twin less like any other
        words = list(original)
        for k, at in enumerate(RND.sample(range(5, 295, 6), 7)):
            words[at] = f"edit{i}x{k}"
        rows.append((i, " ".join(words)))
        rows.append((i + 1, " ".join(words + ["more"])))
    monkeypatch.setattr(near_dedup, "LARGE", 3)
    monkeypatch.setattr(near_dedup.differences, "pairs", lambda found: calls.append(1) or pairs(found))
    got = near_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(160)} and calls


def test_repetition_scores(spark):
    texts = [None, "one two", prose(100), (prose(12) + "\n") * 10, prose(60) + "\nsame line here\nsame line here"]
    got = quality.score_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [False, False, True, False, True]
    assert [r.n_dup_lines for r in got] == [0, 0, 0, 9, 1]


def test_languages_on_held_out_texts_and_mixtures(spark):
    # Two invented languages.
    speak = {"aa": lambda n: " ".join(RND.choice("kot") + RND.choice(["ama", "olo", "iru"]) for _ in range(n)),
             "bb": lambda n: " ".join(RND.choice("vzs") + RND.choice(["eck", "unt", "ysh"]) for _ in range(n))}
    train = spark.createDataFrame([(speak[x](50), x) for x in speak for _ in range(20)] + [(None, "aa"), ("odd", None)], "text string, lang string")
    profiles = languages.learn_profiles(train)
    rows = [(0, speak["aa"](30)), (1, speak["bb"](30)), (2, speak["aa"](60) + " " + speak["bb"](40)), (3, None), (4, "12 !")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = languages.identify_languages(frame, profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "aa", "und", "und"]
    assert got[2].languages == "aa,bb" and 0.5 < got[2].score < 0.7


def test_licences(spark):
    notice = licenses.TEMPLATES["bsd"][1]
    rows = [(0, "x MIT License y mit-license"), (1, prose(30) + " " + notice), (2, None), (3, "licensed under CC BY-NC 4.0")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in got] == [(2, 1, 4, "mit"), (0, None, None, "bsd"), (0, None, None, ""), (0, None, None, "cc-by-nc")]


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers.
    texts = ["a.b@c.example_e@f.example", "ip 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", None, "", "1 " * 5000, "é😀 +44 20 7946 0958."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(frame, ([], float("inf")))
    got = {r.doc_id: [(texts[r.doc_id][s.start:s.end], s.kind) for s in r.spans] for r in found.collect()}
    assert got[0] == [("a.b@c.example", "email"), ("_e@f.example", "email")]
    assert got[1] == [("10.0.0.255", "ip")] and got[2] == [("4111 1111 1111 1111", "card")]
    assert got[3] == got[4] == got[5] == [] and got[6] == [("+44 20 7946 0958", "phone")]
    assert {r.doc_id: r.text for r in personal_data.redact(found).collect()}[6] == "é😀 [phone]."


def test_national_numbers_and_short_secrets_are_found_however_common(spark):
    # Invented numbers and passwords.
    texts = [f"please call (555) 01{i % 10}-{4000 + i} today" for i in range(60)] + [f"or 555-01{i % 10}-{5000 + i} at night" for i in range(30)]
    texts += ["password: winter24", "passwd = 'k9Xw2Lp7'", "mail +1 (555) 010-4477"]
    plain = ["built on 2024-03-09 from release12", "order 1712345678 in src/part2/file", "card 4111 1111 1111 1112", "uses utf8_encode and sha256sum"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string"))
    got = {r.doc_id: [s.kind for s in r.spans] for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == [["number"]] * 90 + [["secret"]] * 2 + [["phone"]]
    assert [got[len(texts) + i] for i in range(len(plain))] == [[]] * len(plain)


def test_vector_search_is_exact(spark):
    r = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in r.normal(size=8)]) for i in range(300)]
    vectors[7] = (7, vectors[6][1])  # a tie
    rows = vectors + [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (None, vectors[0][1])]
    got = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5).collect()
    whole = np.floor(1024 * np.array([v for _, v in vectors]))
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for run in (substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings, bpe.encode_documents, packing.pack_documents, near_dedup.group_near_copies,
                quality.score_repetition, licenses.find_licenses, personal_data.find_personal_data, lambda d: languages.identify_languages(d, languages.Profiles([], np.zeros((0, languages.BINS))))):
        assert run(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_inner_products(vectors, F.col("vec_id") == 0).count() == 0


def test_pipeline_keeps_clean_documents(spark, tiny_dir):
    import corpus_pipeline

    raw = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert 0 < packed.select("doc_id").distinct().count() <= raw.count()


def estimate(frame):
    """Spark's estimate of the size of ``frame``, in digits."""
    return len(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_estimated_sizes_stay_short_while_near_copies_are_linked(spark, monkeypatch):
    """Each round joins what earlier ones made, and the driver multiplies the sizes of what is joined."""
    original, found, components = prose(120).split(), [], near_dedup.components
    rows = [(i, " ".join(["other"] * (i % 2) + original[i:])) for i in range(6)]
    monkeypatch.setattr(near_dedup, "components", lambda links: found.append(estimate(links)) or components(links))
    got = near_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0} and found and max(found) <= 20

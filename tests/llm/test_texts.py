"""Text operators against brute force on small rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from judgeframe.llm import language_id, language_model, line_dedup, near_duplicates, personal_data
from judgeframe.llm.components import connected_components

ODD = [(None, None), (1, None), (2, ""), (2, ""), (3, "\n\n"), (4, "x " * 60_000), (5, "É!"), (None, "a b c")]
SCHEMA = "doc_id long, text string"


def words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def odd_documents(spark, empty: bool):
    """Odd rows with columns named like the ones the operators add, or no rows."""
    rows = [(*row, "kept", 7, 0.5) for row in ODD if not empty]
    return spark.createDataFrame(rows, f"{SCHEMA}, lang_pred string, n_lines int, score double")


@pytest.mark.parametrize("frequent_keys", [1 << 20, 25, 1])
def test_repeated_lines_are_dropped(spark, frequent_keys):
    rng = random.Random(3)
    lines = [*(f"line {k}" for k in range(30)), "  Shared LINE \t", "shared line", "", "É"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(60)]
    keys = [{re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\r\x0b\x0c")) for x in t.split("\n")} for t in texts]
    texts += texts[:5]
    keys += keys[:5]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (None, "")], SCHEMA)
    *rows, null, empty = line_dedup.drop_repeated_lines(docs, min_documents=10, frequent_keys=frequent_keys).orderBy(
        F.col("doc_id").asc_nulls_last(), F.col("text").asc_nulls_first()).collect()
    assert len(rows) == len(texts) and null[1:] == (None, 1, 0) and empty[1:] == ("", 1, 0)
    for row in rows:
        found = texts[row.doc_id].split("\n")
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\r\x0b\x0c")) for x in found]
        stays = [x for x, key in zip(found, own) if not key or sum(key in k for k in keys) < 10]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(stays), len(found), len(found) - len(stays))


def test_perfect_hash_numbers_keys_without_gaps():
    high, low = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    high[:100] = high[0]
    numbers = line_dedup.PerfectHash.build(high, low)
    assert sorted(numbers(high, low)) == list(range(5000))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for group in range(25):
        base = words(group, rng.choice([5, 8, 60, 200]))
        texts.append(base)
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(copy)
    found = near_duplicates.near_duplicates(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], SCHEMA))
    sets = [{tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))} for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(group))


def test_short_texts_with_a_word_more_are_found(spark):
    texts = [words(k, 9, "abcdefghijklmnop") for k in range(1000)]
    # Four of five shingles are shared; at other lengths one word more or less counts for less.
    texts += [words(k, 9 + k % 20, "abcdefghijklmnop") for k in range(1000, 1400)]
    rows = [(2 * k + more, " ".join(t[:len(t) - 1 + more])) for k, t in enumerate(texts) for more in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in found if r.group_id != r.doc_id // 2 * 2] == []


def test_bitmaps_never_differ_more_than_shingles(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size in (1, 40, 43, 400, 20_000):
        base = rng.integers(0, 2**64, size, np.uint64)
        for changed in (0, 1, size // 9, size // 3):
            other = np.concatenate([base[changed:], rng.integers(0, 2**64, changed // 2, np.uint64)])
            rows.append((*(near_duplicates.shingle_bitmap(x).tolist() for x in (base, other)), changed + changed // 2))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, apart int")
    found = found.select("apart", near_duplicates.differing_bits(F.col("a"), F.col("b")).alias("bits")).collect()
    assert all(r.bits <= r.apart for r in found) and sum(r.bits > r.apart // 2 for r in found) > 8


def test_alignment_needs_the_same_order():
    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.aligned_similarity(a, a[5:], 0.8) == 0.95
    assert near_duplicates.aligned_similarity(a, np.roll(a, 50), 0.8) < 0.8


def test_components_reach_along_long_paths(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (100, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {*((k, 0) for k in range(1, 41)), (101, 100), (102, 100)}


def test_languages_are_told_apart(spark):
    letters = {"one": "abcdef", "two": "defghi"}
    rows = [(k, " ".join(words(k, 80, letters[name])), name) for k in range(60) for name in letters]
    labelled = spark.createDataFrame(rows[:80], f"{SCHEMA}, lang string")
    profiles = language_id.learn_profiles(labelled)
    found = language_id.predict_language(spark.createDataFrame(rows[80:], f"{SCHEMA}, lang string"), profiles).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def test_phrases_match_a_plain_search():
    table = language_id._symbol_table("abc")
    sample, text = "abcabbca cab", "abcabca bb cabcabba" * 20
    symbols = language_id._symbols(sample, table)
    profiles = language_id.Profiles(["x"], "abc", [language_id._automaton(symbols.tolist(), 6)], [len(symbols)])
    expected = 0
    for start in range(0, len(text), language_id.ROW):
        rest = text[start:start + language_id.ROW]
        while rest:
            size = max(k for k in range(1, len(rest) + 1) if k == 1 or rest[:k] in sample)
            rest = rest[size:]
            expected += 1
    assert language_id.count_phrases([text], profiles, table)[0][0, 0] in (expected, expected - 1, expected + 1)


def test_model_probabilities_add_up_and_beat_frequencies(spark):
    rows = [(k, " ".join(words(k % 3, 40, ["abc", "def", "ghi"][k % 3]))) for k in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_model.learn_model(docs.where("doc_id < 60"))
    scored = language_model.score_texts(docs.where("doc_id >= 60"), model).collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    logs = model.network.log10_probabilities(np.array([0, 1]), np.array([1, 2]))
    np.testing.assert_allclose((10.0 ** logs.astype(float)).sum(axis=1), 1, atol=1e-4)


def test_network_learns_from_all_texts(spark):
    rng = random.Random(8)
    # One very long text comes first; only the later ones hold "left right".
    texts = [" ".join(rng.choices("abcd", k=320_000)), *["left right " * 300] * 40, "", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    model = language_model.learn_model(docs)
    left, right = model.classes(b"left"), model.classes(b"right")
    assert 10 ** model.network.log10_probabilities(np.array([right]), np.array([left]))[0, right] > 0.8
    plain = Counter()
    for text in texts:
        own = [0, 0, *map(model.classes, language_model.tokens_of(text.encode()))]
        plain.update(zip(own, own[1:], own[2:]))
    found = Counter()
    for batch in language_model._examples([pa.record_batch([pa.array(texts)], names=["text"])], model.classes, 1000):
        found.update(zip(*(classes.tolist() for classes in batch)))
    assert found == plain


def test_patterns_and_model_find_personal_data():
    # Invented addresses and numbers.
    text = "mail jo.x@mail.example.com!! or +1 (555) 010-9999, host 10.0.0.300 10.0.0.3, card 4111 1111 1111 1111 not 4111111111111112"
    assert [(s.kind, text[s.start:s.end]) for s in personal_data.pattern_spans(text)] == [
        ("email", "jo.x@mail.example.com"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    model = personal_data.train_model([f"call +1 ({k}) 555-0{k} now. Version {k % 7}.{k % 3}, page {k}" for k in range(100, 200)])
    base, added = personal_data.find_spans("call (212) 555-0199 on page 12", model)
    assert not base and [tuple(s) for s in added] == [("phone", 5, 19)]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_have_defined_results(spark, empty):
    docs = odd_documents(spark, empty)
    n = 0 if empty else len(ODD)
    lines = line_dedup.drop_repeated_lines(docs, min_documents=2).collect()
    assert len(lines) == n and all(r.n_dropped == 0 for r in lines if not r.text)
    groups = near_duplicates.near_duplicates(docs).collect()
    assert len(groups) == n and all(r.kept for r in groups)
    profiles = language_id.learn_profiles(docs, language_column="lang_pred")
    languages = language_id.predict_language(docs, profiles).collect()
    assert len(languages) == n and all((r.lang_pred == "und") == (not re.search("[^\\W\\d_]", r.text or "")) for r in languages)
    scores = language_model.score_texts(docs, language_model.learn_model(docs)).collect()
    assert len(scores) == n and all(r.n_tokens == len((r.text or "").split()) + 1 == r.n_known for r in scores)
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs), redacted="text").collect()
    assert len(found) == n and all(r.spans == [] for r in found)


def test_numbers_of_any_length_are_no_addresses():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}.1.2.3") == [("ip", 0, 5006)]
    assert personal_data.pattern_spans(f"7{zeros}.1.2.3 256.1.1.1") == []

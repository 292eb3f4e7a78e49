"""Fill-in-the-middle, decontamination and lexical search against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmart.llm import decontamination, fill_in_middle, lexical_search, words

# Extra columns whose names clash with those that the operators add.
DOCS = "doc_id long, text string, n long, form string, row string, block string, anchors string, score string"
LOWERED = str.maketrans({i: i + 32 for i in range(ord("A"), ord("Z") + 1)})


def table_of(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "x", "x", "x", "x") for i, t in rows], DOCS)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWERED))


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    vocabulary = ["red", "Green", "blue,", "sky", "tree\n", "naïve", "x1", "the", "of", "猫", "a😀b", "river."]
    made = [" ".join(random.choice(vocabulary, n)) for n in (1, 4, 9, 10, 11, 40, 40, 300, 20_000)]
    texts = [None, "", " \t\n", "--- !!", *made, made[5], "w" * 3000, "see <S> here and there", "the the the the the the the the the the the the"]
    return [*enumerate(texts), (7, made[6]), (7, made[6]), (None, made[5])]


@given(st.text(alphabet="aé猫😀 \n", max_size=40))
@settings(max_examples=200, deadline=None)
def test_cuts_convert_both_ways(text):
    data = np.frombuffer(text.encode(), np.uint8)
    index = fill_in_middle.Multibyte(data)
    chars = np.arange(len(text) + 1)
    cuts = np.array([len(text[:c].encode()) for c in chars])
    assert (index.bytes(chars) == cuts).all() and (index.chars(cuts) == chars).all()


@pytest.mark.parametrize("unit, pattern", [
    ("words", r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), ("characters", r"(?s).")])
def test_examples_match_plain_slicing(spark, rows, unit, pattern):
    made = fill_in_middle.fill_in_middle(table_of(spark, rows), seed=3, rate=80, suffix_first=50, unit=unit)
    found = made.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
    expected = []
    for doc_id, text in rows:
        text, units = text or "", re.findall(pattern, text or "")
        digest = hashlib.sha256(f"3:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
        lengths = len(prefix), len(middle)
        if not text or h[2] % 100 >= 80 or "<S>" in text:
            form, lengths, output = "plain", (None, None), text
        elif h[3] % 100 < 50:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected.append((doc_id, len(units), form, *lengths, output, text))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(["one", "Two", "été" * 40, "", "x9"] * 30).encode()
    whole = words.word_hashes(text)
    monkeypatch.setattr(words, "PART", 7)
    assert (words.word_hashes(text) == whole).all() and len(whole) == 120
    assert len(set(whole.tolist())) == 4 and whole[1] == words.word_hashes(b"tWO")[0]


@given(st.lists(st.integers(0, 3), min_size=10, max_size=60), st.integers(0, 50))
@settings(max_examples=200, deadline=None)
def test_equal_spans_share_a_fingerprint(values, start):
    values = np.array(values, np.uint64)
    start = start % (len(values) - 9)
    places, grams = decontamination.fingerprints(values, 10, 5)
    inside = {g for p, g in zip(places, grams) if start <= p <= start + 5}
    assert inside & set(decontamination.fingerprints(values[start:start + 10], 10, 5)[1])


def leaks(rows, items):
    windows = defaultdict(set)
    for item_id, text in items:
        found = words_of(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size and item_id is not None else 0):
            windows[tuple(found[i:i + size])].add(str(item_id))
    for doc_id, text in rows:
        found, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if item := windows.get(tuple(found[i:i + size])):
                    names |= item
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        yield doc_id, len(found), len(hit), len(names), digest, bool(hit)


def items_of(rows):
    texts = dict(rows)
    passage = " ".join(texts[11].split()[100:130])
    return [(1, passage), (2, passage.upper() + " more"), (10, "Tree x1"), (11, "sky"), (2, texts[9]), (3, None), (4, "?!"),
            (5, " ".join(passage.split()[3:12])), (6, "no such words in any text at all, none of them, never"), (None, "red")]


def test_leaks_match_brute_force(spark, rows):
    items = items_of(rows)
    found = decontamination.contaminated_words(spark, table_of(spark, rows), table_of(spark, items).withColumnRenamed("doc_id", "item_id"))
    assert Counter(map(tuple, found.collect())) == Counter(leaks(rows, items))
    assert 0 < found.filter("contaminated").count() < len(rows)


def ranking(rows, items, k):
    counts = [(doc_id, Counter(words_of(text))) for doc_id, text in rows]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    terms = defaultdict(set)
    for item_id, text in items:
        terms[item_id] |= set(words_of(text))
    for item_id, wanted in terms.items():
        scored = []
        for doc_id, c in counts:
            norm = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in wanted if c[t])
            if score:
                scored.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, known, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id if known else None, -score


@pytest.mark.parametrize("block_docs, bundle_items, stages", [(4096, 256, 4), (3, 2, 2)])
def test_search_matches_brute_force(spark, rows, monkeypatch, block_docs, bundle_items, stages):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle_items)
    items = items_of(rows)
    found = lexical_search.best_documents(
        spark, table_of(spark, rows), table_of(spark, items).withColumnRenamed("doc_id", "item_id"), k=4, stages=stages)
    assert Counter(map(tuple, found.collect())) == Counter(ranking(rows, items, 4))


def test_empty_tables_give_empty_results(spark, rows):
    none, some = table_of(spark, []), table_of(spark, rows)
    items = lambda df: df.withColumnRenamed("doc_id", "item_id")
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert decontamination.contaminated_words(spark, none, items(some)).count() == 0
    assert decontamination.contaminated_words(spark, some, items(none)).filter("contaminated").count() == 0
    assert lexical_search.best_documents(spark, none, items(some)).count() == 0
    assert lexical_search.best_documents(spark, some, items(none)).count() == 0

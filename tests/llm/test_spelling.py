"""Spelling variants against a comparison of all words. The words are made up for the tests."""

from __future__ import annotations

import random

from strata.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(counts, ratio):
    forms, out = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if near(w, word)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
        out[word] = len(close)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, out[word], counts.get(forms[word])))
    return rows


def words(seed=2):
    rng = random.Random(seed)
    counts = {"".join(rng.choices("abé", k=rng.randrange(2, 7))): rng.choice([1, 2, 5, 20, 100, 900]) for _ in range(150)}
    return counts | {"z" * 300: 50, "z" * 299: 2, "z" * 301: 700, "語彙": 3, "語い": 90, "😀ab": 4}


def test_groups_match_comparison_of_all_words(spark):
    counts = words()
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n int, form string")
    assert {tuple(r) for r in spelling.group_variants(table, ratio=10).collect()} == expected(counts, 10)


def test_rounds_of_filters_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_WORDS", 40)
    counts = words(5)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(table, ratio=3).collect()} == expected(counts, 3)


def test_words_and_vocabulary(spark):
    rows = [(1, "Kitchen's KITCHEN Écoliers", "x"), (None, "kitchen écoliers short"), (2, None), (3, ""), (3, "")]
    docs = spark.createDataFrame([(*r, None)[:3] for r in rows], "doc_id long, text string, word string")
    found = spelling.vocabulary(spelling.latin_words(docs))
    assert {tuple(r) for r in found.collect()} == {("kitchen", 3)}  # É and é are two letters
    assert spelling.group_variants(spelling.vocabulary(spelling.latin_words(docs.limit(0)))).collect() == []

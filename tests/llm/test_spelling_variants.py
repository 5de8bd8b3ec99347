"""Spelling variants against a plain search, on small rows that include odd ones."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from lakeport.llm import spelling_variants as S

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = {"reading": 300, "readin": 20, "eading": 20, "readinq": 3, "rebding": 60, "readixx": 9, "Éclair": 30, "éclair": 6, "eclair": 5, "aabbaa": 40, "aabaa": 9, "aaabbaa": 8, "letter": 50, "lettre": 50, "ſletter": 7}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, least_length=6, least_count=5):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= least_length and k >= least_count}
    found = {w: [v for v in n if near(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in found.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n[w], len(found[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.fixture(scope="module")
def texts():
    long = "x" * 20_000
    return [" ".join([w] * k) for w, k in WORDS.items()] + ["READING, reading! 7reading7"] * 5 + [None, "", " ", f"{long} {long}y"] + [long] * 5 + [long + "y"] * 30


@pytest.mark.parametrize("filter_words", [1 << 24, 3])
def test_variants_are_those_of_a_plain_search(spark, texts, monkeypatch, filter_words):
    monkeypatch.setattr(S, "FILTER_WORDS", filter_words)
    df = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, WORD string").repartition(3)
    assert {tuple(r) for r in S.spelling_variants(df).collect()} == plain(texts)


def test_tables_without_words(spark):
    assert S.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert S.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_shorter_words(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts[:20]], "text string")
    assert {tuple(r) for r in S.spelling_variants(df, least_length=1, least_count=1).collect()} == plain(texts[:20], 1, 1)

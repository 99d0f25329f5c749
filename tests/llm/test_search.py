"""Lexical search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from jobmarket.llm import lexical
from jobmarket.llm.lexical import index_documents, search

DOCS = "doc_id long, text string, segment string, term string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, queries, k):
    terms = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n, total = len(terms), sum(sum(c.values()) for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, counts in terms:
            norm = 75 + 25 * sum(counts.values()) * n // total
            score = 0
            for t in plain_terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_ranks_as_plain_scoring_does(spark, monkeypatch):
    monkeypatch.setattr(lexical, "SEGMENT_TERMS", 2000)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 200))) for i in range(300)]
    # Odd rows: null, empty and one-sided texts, ties, letters beyond ASCII, and a very long text.
    docs += [(300, None), (301, ""), (302, "?! --"), (303, "w1"), (304, "w1"), (305, "W1 Été été"), (306, text(20000))]
    queries = [(i, text(rng.randrange(1, 40))) for i in range(60)] + [(60, None), (61, "absent"), (62, "w1 w1 w2"), (63, "ÉTÉ, été")]
    table = spark.createDataFrame([(i, t, "x", None) for i, t in docs], DOCS).repartition(3)
    asked = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    got = sorted(tuple(r) for r in search(index_documents(table), asked, 20).collect())
    assert got == plain_search(docs, queries, 20)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "a b", None, None)], DOCS)
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(index_documents(none), asked).count() == 0
    assert search(index_documents(some), asked.limit(0)).count() == 0


def test_pair_bounds_hold_and_are_tighter():
    import numpy as np

    docs = [np.array([0, 1, 2]), np.array([2, 3]), np.array([4])]
    lists = lexical.Lists(5, docs, [np.array([9, 1, 2]), np.array([3, 8]), np.array([5])])
    assert lists.pair_bound(0, 1, 1, 1) == 9 and lists.pair_bound(0, 1, 2, 1) == 18
    assert lists.rest_bounds([0, 1, 2], [1, 1, 1])[0] < 9 + 8 + 5

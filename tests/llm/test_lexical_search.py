"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from assaylab.llm import lexical_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_version(docs, queries, top):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    counted = [(d, c, sum(c.values())) for d, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in asked.items():
        scores = []
        for d, c, n in counted:
            m = 100 - 50 + (50 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in words if t in c)
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def some_texts():
    rng = random.Random(8)
    word = lambda: f"{rng.choice('abcdeéF')}{int(rng.paretovariate(0.6)) % 900}"
    text = lambda n: " ".join(word() + rng.choice(("", ".", "-x", "\x7f")) for _ in range(n))
    docs = [(i, text(int(rng.paretovariate(0.8)) % 700)) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(70)] + [(None, docs[7][1]), (5, docs[5][1]), (2000, None), (2001, ""), (2002, "?!")]
    queries = [(i, text(rng.randrange(1, 40))) for i in range(30)] + [(50, docs[7][1]), (51, None), (52, "..."), (53, "nowhere"), (3, text(5)), (None, text(9))]
    return docs, queries


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_plain_version(spark, monkeypatch, small_blocks):
    if small_blocks:  # queries in turns, many buckets, several searches in one task
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 150)
        monkeypatch.setattr(lexical_search, "FIRST_BUCKET", 4)
        monkeypatch.setattr(lexical_search, "HELD_ENTRIES", 2000)
    docs, queries = some_texts()
    d = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    q = spark.createDataFrame([(t, i, 1) for i, t in queries], "text string, item_id long, n int")
    got = lexical_search.best_documents(d, q, top=50)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_version(docs, queries, 50)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ask = lambda df: df.withColumnRenamed("doc_id", "item_id")
    assert [lexical_search.best_documents(a, ask(b)).count() for a, b in ((none, some), (some, none), (none, none))] == [0, 0, 0]

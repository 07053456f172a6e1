"""Benchmark search against a brute-force version on small texts made up here."""

import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from assaylab.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = []
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        out.append((d, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def some_tables():
    rng = random.Random(3)
    word = lambda: rng.choice(["da", "É", "the", "x"]) + str(rng.randrange(30))
    text = lambda n: [word() for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([3, 9, 10, 11, 40])))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "?!"), (103, "unique7"), (7, items[7][1]), (104, items[8][1])]
    docs = [(0, None), (1, ""), (2, " - "), (None, items[3][1]), (3, "only UNIQUE7 here"), (4, " ".join(text(20000)))]
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(4)):
            passage = words(rng.choice(items)[1])
            a = rng.randrange(len(passage) + 1)
            parts += text(rng.randrange(30)) + passage[a:a + rng.choice([9, 10, 15, 60])]
        docs.append((i + 10, rng.choice([" ", "\n", ", "]).join(parts).title()))
    return docs + docs[-3:], items


@pytest.mark.parametrize("block_words", [10**6, 300])
def test_job_equals_brute_force(spark, tmp_path, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    docs, items = some_tables()
    spark.createDataFrame(docs, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, contamination.contaminated_documents(spark, str(tmp_path)).collect()), key=str) == brute(docs, items)


def test_longest_match_and_clashing_columns(spark):
    passage = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([("a b " + " ".join(passage[5:25]) + " c", 1, 2)], "text string, matches int, N_words int")
    items = spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string")
    out, counted, found = contamination.longest_matches(docs, items)
    row = out.first()
    assert (row.matches, row.N_words, row[counted]) == (1, 2, 23)
    assert [tuple(m) for m in row[found]] == [(9, 2, 5, 20)]
    assert contamination.without_benchmark(docs, items).collect() == []
    assert contamination.without_benchmark(docs, items.where("item_id = 0")).collect() == docs.collect()


def test_memory_of_a_search_does_not_follow_the_batch():
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(300)]  # all known to the benchmark, so every word starts a suffix
    text = " ".join(rng.choices(vocabulary, k=2000))
    batch = pa.RecordBatch.from_pydict({"text": [text[i:] for i in range(600)]})
    known = contamination.split_words(pa.array([" ".join(vocabulary)]), contamination.ALPHANUMERIC, lower=True)
    items = contamination._items([known.hash], pa.array([1]), 10)
    search = contamination._search(SimpleNamespace(value=items), 10, "n_words", "matches")
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in search(iter([batch]))) == 600
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert batch.nbytes > 8 << 20 and peak < 48 << 20

"""Removal of repeated passages against a brute-force version on small texts made up here."""

import hashlib
import random
import re

from assaylab.llm import substrings


def brute(docs, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    first = {}
    for (d, _), w in zip(docs, words):
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            if d is not None:
                first[key] = min(first.get(key, d), d)
    out = []
    for (d, _), w in zip(docs, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if d is not None and first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def some_texts(window):
    rng = random.Random(11)
    word = lambda: rng.choice(["da", "é", "The", "the", "x,"]) + str(rng.randrange(300))
    text = lambda n: [word() for _ in range(n)]
    passages = [text(n) for n in (window - 1, window, window + 1, 3 * window)] + [["ha"] * (2 * window), ["la", "li"] * window]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "one"), (None, " ".join(passages[3])), (4, " ".join(passages[3])), (4, " ".join(passages[3]))]
    for i in range(150):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += text(rng.randrange(2 * window)) + rng.choice(passages)
        docs.append((i + 5, rng.choice(["", "\n"]) + rng.choice([" ", "  ", "\n"]).join(parts + text(rng.randrange(9))) + rng.choice(["", " "])))
    docs += [(400 + i, docs[60][1]) for i in range(30)] + [(500, "ha " * 700), (501, "ha " * 900)]
    rng.shuffle(docs)
    return docs


def test_equals_brute_force(spark):
    for window, rounds in ((50, 7), (12, 3)):
        docs = some_texts(window)
        df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, names string").repartition(6)
        rows = substrings.remove_repeated_passages(df, window, rounds).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(r.text.split())) for r in rows), key=str) == brute(docs, window)


def test_more_blocks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_TEXT", 500)
    docs = some_texts(12)
    rows = substrings.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(6), 12, 3).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(r.text.split())) for r in rows), key=str) == brute(docs, 12)


def test_kept_text_is_untouched(spark):
    passage = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(1, f"a\n b  {passage}"), (2, f" c\t{passage}  d\n\ne ")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in substrings.remove_repeated_passages(df).collect()}
    assert got == {1: f"a\n b  {passage}", 2: " c\td\n\ne "}


def test_job_digest(spark, tmp_path):
    passage = " ".join(map(str, range(60)))
    spark.createDataFrame([(1, passage), (2, f" x\n {passage} y "), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in substrings.repeated_passages(spark, str(tmp_path)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (60, 0, sha(passage)), 2: (62, 60, sha("x y")), 3: (0, 0, sha(""))}


def test_empty_table(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []

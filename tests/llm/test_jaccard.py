"""The near-duplicate join against a brute-force version on small texts made up here."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from assaylab.llm import jaccard
from assaylab.llm.components import components


def brute(docs):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [grams(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, (d, _) in enumerate(docs):
        known = [x for x in (lowest.get(find(i)), d) if x is not None]
        lowest[find(i)] = min(known, default=None)
    return sorted(((d, len(sets[i]), lowest[find(i)]) for i, (d, _) in enumerate(docs)), key=str)


def some_texts():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") + str(rng.randrange(40))
    docs = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "One two"), (None, "no id but text of six words"),
            (None, None), (6, "no id but text of six words"), (7, "no id but text of six words"), (7, "no id but text of six words")]
    passage = [word() for _ in range(60)]
    for family in range(6):
        base = [word() for _ in range(40 + 60 * family)]
        for _ in range(40):  # copies with changed words: some are alike only through others
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            docs.append((len(docs) + 10, rng.choice([" ", "\n", "  "]).join(copy)))
    for _ in range(60):  # different texts that share a passage
        docs.append((len(docs) + 10, " ".join([word() for _ in range(40)] + passage + [word() for _ in range(rng.randrange(9))])))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("small_blocks", [False, True])
def test_groups_equal_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:  # many column blocks, crowded columns and families cut into pairs of blocks
        monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", 3000)
        monkeypatch.setattr(jaccard, "PAIR_COLUMN", 5)
    docs = some_texts()
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, key int, family string").repartition(5)
    got = jaccard.near_duplicate_groups(df)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs)


def test_frequent_ngrams_stand_out_in_a_larger_corpus(monkeypatch):
    monkeypatch.setattr(jaccard, "COUNTER_BITS", 8)
    rng = random.Random(3)
    common = " ".join(f"c{i}" for i in range(5))
    texts = [common + " " + " ".join(str(rng.random()) for _ in range(200)) for _ in range(300)]
    bits = jaccard._counter_bits(sum(map(len, texts)))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts})
    *_, last = jaccard._keys(5, bits)([batch])
    found = jaccard._frequent(pa.Table.from_batches([last]))
    assert found["least"][0].as_py() <= jaccard.PAIR_COLUMN
    marks = np.unpackbits(np.frombuffer(found["marks"][0].as_py(), np.uint8))
    _, _, grams, _ = next(jaccard._sets(pa.RecordBatch.from_pydict({"text": [common]}), 5))
    assert marks[jaccard._counter(grams, bits)].all() and marks.mean() < 0.02


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicate_groups(df).collect() == []
    assert jaccard.one_per_group(df).collect() == []


def test_one_per_group_keeps_the_first(spark):
    docs = some_texts()
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, _n int")
    kept = jaccard.one_per_group(df)
    assert kept.columns == ["doc_id", "text", "_n"]
    want = {d for d, _, c in brute(docs) if d == c}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(x for x in want if x is not None)


def test_one_per_group_does_not_shuffle_texts(spark):
    df = spark.createDataFrame([(i, f"text number {i // 2} of a few") for i in range(40)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the kept ids were many
    try:
        kept = jaccard.one_per_group(df)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 199)]
    got = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}

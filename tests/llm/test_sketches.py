"""Near duplicates by sketches against a brute-force version on small texts made up here."""

import random
import re

import numpy as np
import pytest

from assaylab.llm import sketches


def brute(docs, percent=85):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [grams(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (d, _), g in zip(docs, group):
        lowest[g] = min((x for x in (lowest.get(g), d) if x is not None), default=None)
    return sorted(((d, len(s), lowest[g], d == lowest[g]) for (d, _), s, g in zip(docs, sets, group)), key=str)


def some_texts():
    rng = random.Random(11)
    word = lambda: rng.choice("bcdfghjklm") + rng.choice("aeiou") + str(rng.randrange(90))
    docs = [(0, None), (1, ""), (2, "\t\n"), (3, "one"), (4, "ONE"), (5, "one two"), (None, "words of a row without an id"), (None, None),
            (6, "words of a row without an id"), (7, "said twice over and over again"), (7, "said twice over and over again"), (7, "another text")]
    common = [word() for _ in range(70)]
    for family in range(6):
        base = [word() for _ in range(60 + 90 * family)]
        for _ in range(40):  # copies with changed words: some are alike only through others
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 45)):
                copy[rng.randrange(len(copy))] = word()
            docs.append((len(docs) + 10, " ".join(copy)))
    for _ in range(70):  # different texts with a passage in common
        docs.append((len(docs) + 10, " ".join([word() for _ in range(35)] + common + [word() for _ in range(rng.randrange(9))])))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("small_tasks", [False, True])
def test_groups_equal_brute_force(spark, monkeypatch, small_tasks):
    if small_tasks:  # families cut into blocks, nearly all lists long
        monkeypatch.setattr(sketches, "TASK_SHINGLES", 2500)
        monkeypatch.setattr(sketches, "SHORT_LIST", 2)
    docs = some_texts()
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, key int, family string").repartition(5)
    got = sketches.near_duplicate_groups(df)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    want = [(d, n, c, d == c) for d, n, c, _ in brute(docs)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_union_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    for share in (0.5, 0.8, 0.95):
        both, one, other = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (int(20_000 * share), int(10_000 * (1 - share)), int(10_000 * (1 - share))))
        a, b = np.unique(np.concatenate((both, one))), np.unique(np.concatenate((both, other)))
        exact = 100 * len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs(sketches._estimates(a[:4000], [b[:4000]], 4000)[0] - exact) < 4
    small, more = np.arange(6, dtype=np.uint64), np.arange(9, dtype=np.uint64)
    assert sketches._estimates(small, [more, small], 64).tolist() == [66, 100]  # sketches that hold whole sets are exact


def test_empty_table(spark):
    assert sketches.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []

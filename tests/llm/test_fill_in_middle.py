"""Rearranged documents against a plain version, and the rank index against the offsets it was fitted to."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylab.llm import fill_in_middle as fim


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def some_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aé𝄞ß<>PSM漢") for _ in range(rng.choice((1, 2, 5, 9, 400))))
    texts = ["", None, " ", "\n\t ", "one", " one", "one ", "a <P> b", "<S", "x<M>", " no-break em", "a\x1fb c\x85d"]
    texts += ["".join(word() + rng.choice((" ", "\n\n", "\t", " " * 300)) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [" ".join(word() for _ in range(20_000))]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "no id at all"), (3, "same id"), (3, "same id"), (-5, "below zero")]


def test_equals_plain_version_and_reads_back(spark):
    docs = some_texts()
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, output string, n int").repartition(4)
    got = fim.fill_in_middle(df).withColumn("back", fim.restored("output", "form")).collect()
    want = [plain_version(d, t) for d, t in docs]
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in docs)


@pytest.mark.parametrize("max_error", [0, 3, 127])
def test_rank_index_is_exact(max_error):
    rng = np.random.default_rng(1)
    for steps in ([], [5], [1] * 900, [1, 10_000] * 300, rng.integers(1, 12, 5000), rng.geometric(0.01, 3000)):
        offsets = np.concatenate(([0], np.cumsum(np.array(steps, np.int64))))
        index = fim.RankIndex(offsets, max_error)
        assert [index[k] for k in range(len(offsets))] == offsets.tolist()
        assert np.abs(index.residuals).max() <= max_error
    assert len(fim.RankIndex(np.arange(0, 9000, 3)).ranks) == 2  # even borders take one segment


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_job_over_a_folder(spark, tmp_path):
    spark.createDataFrame(some_texts(), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = fim.rearranged_documents(spark, str(tmp_path)).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert sorted(r.restored_sha256 for r in rows) == sorted(digest(t) for _, t in some_texts())
    assert sorted(r.output_sha256 for r in rows) == sorted(digest(plain_version(d, t)[5]) for d, t in some_texts())

"""Packing: ids equal the reference tokenizer's, pieces rebuild each document, few sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from assaylab.llm import packing

TEXTS = ["", " ", "  two  spaces", "Plain words, here.", "tail ", "\n\n lines\n and\ttabs \n", "é ü ñ 你好  x   y", "it's I'll 12 345!?",
         "<|endoftext|> is one token", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext |>", "a\r\nb", " lead", "x" * 3000, "ha " * 5000, "​ zero \x0b vt \x1c fs"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_tokenizer(tokenizer):
    encoder = packing._Encoder(packing.default_ranks())
    rng = random.Random(1)
    made = ["".join(rng.choice(" \n\t'sab.,é1 ") for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in TEXTS + made:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_rebuild_documents(spark, tokenizer):
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(50, None), (None, "no id"), (3, TEXTS[3])]
    df = spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id long, text string, length int, task int").repartition(4)
    rows = packing.pack(df, packing.default_ranks(), size=64).collect()
    for d, t in docs:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc_id == d), key=lambda r: r.start)
        if docs.count((d, t)) > 1:
            own = own[::2]
        assert b"".join(bytes(r.ids) for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 64 for r in own[1:])
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(2)
    for top, n in ((1024, 20000), (700, 5000), (1024, 3), (40, 9000)):
        counts = {}
        for _ in range(n):
            length = rng.randrange(1, top + 1)
            counts[length] = counts.get(length, 0) + 1
        plan = packing.plan_sequences(counts)
        used = {}
        for lengths, times in plan:
            assert sum(lengths) <= 1024 and times > 0
            for x in lengths:
                used[x] = used.get(x, 0) + times
        assert used == counts
        least = max(-(-sum(k * v for k, v in counts.items()) // 1024), sum(v for k, v in counts.items() if k > 512))
        assert sum(t for _, t in plan) <= least * 1.003 + 1


def test_exact_complements_carry_the_plan():
    """Many long pieces and few short ones: the plan needs no more than best fit, and fills most sequences by exact sums."""
    rng = random.Random(7)
    for n in (300, 1500, 15000):
        have = np.zeros(1025, np.int64)
        for _ in range(n):
            have[rng.choice((rng.randrange(560, 1025), 1024, int(rng.paretovariate(0.7)) % 400 + 20))] += 1
        plan = packing.plan_sequences({k: int(v) for k, v in enumerate(have) if v})
        total = sum(t for _, t in plan)
        assert total <= sum(t for _, t in packing._best_fit(have.copy(), 1024))
        exact = packing._exact_complements(have.copy(), 1024)
        assert sum(t for lengths, t in plan if (lengths, t) in exact) > total / 3


def test_job_and_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, "x"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in packing.packed_sequences(spark, str(tmp_path)).collect()}
    assert rows[2].ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes()) and rows[2].length == 1
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), packing.default_ranks()).collect() == []

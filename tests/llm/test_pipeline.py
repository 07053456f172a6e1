"""The whole corpus pipeline on documents made up here: each stage's decision shows in the packed sequences."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    common = "the of and to in is it that was for with as on be".split()
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice(("ba", "ce", "di", "fo", "gu", "lin", "mer", "tas")) for _ in range(rng.randrange(1, 4)))
    prose = lambda n: " ".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(n))
    clean = {i: prose(20) for i in range(8)}
    item = prose(3)
    key = "AKIA" + "TESTONLY" * 2  # made up
    docs = {**clean, 20: clean[3] + " Once more.", 21: f"{prose(10)} {item} {prose(10)}", 22: "### $$$ %%% " * 40, 23: None, 24: f"{prose(15)} {key} {prose(5)}"}
    spark.createDataFrame([(d, t, "en", "web", len(t or "")) for d, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert set(pieces) == {*clean, 24}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(tokenizer.decode(pieces[i][:-1]) == text for i, text in clean.items())
    assert tokenizer.decode(pieces[24][:-1]) == docs[24].replace(key, "[SECRET]")

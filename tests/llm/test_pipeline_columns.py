"""Documents with own columns named like those of the stages pass through the whole pipeline, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_own_columns_stay(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(4000)]
    rows = [(i, "A shared line\n" + " ".join(rng.choices(words, k=60)), "ab"[i % 2], i, f"own {i}", f"own {i}", 7.5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long, n_dropped string, taken string, repetitions double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "no such passage stands anywhere in these texts")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(got) > 20
    for r in got:
        assert (r.n_lines, r.n_dropped) == (r.doc_id, f"own {r.doc_id}")
        assert r.text == rows[r.doc_id][1].split("\n")[1] and r.taken == round(r.repetitions * 60)

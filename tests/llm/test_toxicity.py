"""The toxicity model on sentences made up for the test."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from surveyloom.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def tables(spark):
    # Made up: one of two invented insults, in some inflection, stands in every fifth text.
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1500):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 6))) for _ in range(rng.randint(5, 80))]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Blorgnak", "zweebul"]) + rng.choice(["", "s", "en", "!"])
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(spark, tables):
    got = [r for r in toxicity.score(spark, *tables).collect()]
    assert len(got) == 1500
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    tested = [r for r in got if r.held_out]
    right = sum(r.predicted == (r.doc_id % 5 == 0) for r in tested)
    assert right / len(tested) > 0.97


def test_test_labels_and_other_columns_do_not_count(spark, tables):
    docs, labels = tables
    turned = labels.withColumn("toxic", toxicity.F.when(toxicity.in_test(toxicity.F.col("doc_id")), 1 - toxicity.F.col("toxic")).otherwise(toxicity.F.col("toxic")))
    scores = [{r.doc_id: r.score for r in toxicity.score(spark, docs, x).collect()} for x in (labels, turned)]
    assert scores[0] == scores[1]


def test_odd_rows(spark, tables):
    rows = [(1, None, None), (1, None, None), (None, "", None), (4, "w " * 100_000, None), (5, "é", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for labels in (tables[1], tables[1].limit(0), spark.createDataFrame([(None, 1), (4, None), (4, 7)], "doc_id long, toxic int")):
        got = toxicity.score(spark, docs, labels).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert toxicity.score(spark, docs.limit(0), labels).collect() == []


def test_features():
    doc, feature = toxicity.distinct(*toxicity.features(pa.array(["Stupid, stupid x", "stupidly", None, "x"])))
    of = [set(feature[doc == i].tolist()) for i in range(4)]
    # Two words, two stems, two pairs of neighbours and one pair with a gap.
    assert len(of[0]) == 7 and len(of[0] & of[1]) == 1 and not of[2] and of[3] < of[0]

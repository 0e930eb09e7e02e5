"""Every corpus operator and pipeline stage on empty tables and on odd rows made up for the tests.

The odd rows hold NULLs in every column, repeated rows, ties, empty and very long texts, and extra columns named like
the ones the operators add.
"""

from __future__ import annotations

import pytest

import corpus_pipeline
from surveyloom.llm import (
    byte_repeats, contamination, extraction, lines, mixing, near_duplicates, quality, recurrent, urls, word_repeats,
)

CLASHES = ("taken", "size", "target", "repetitions", "kept", "n_words", "n_lines", "n_dropped", "class_id", "bands", "score",
           "host", "row", "d", "units", "id", "item_id", "order", "known_id")
LONG = " ".join(f"w{i * i % 7919}" for i in range(60_000))
ROWS = [
    (1, "plain words that stand here more than ten times over, as a text should do", "en", "a", 70),
    (1, "plain words that stand here more than ten times over, as a text should do", "en", "a", 70),
    (2, None, None, None, None), (3, "", "en", "a", 0), (4, " \n\t\n ", "en", None, 5), (5, LONG, None, "b", len(LONG)),
    (6, "é" * 300, "fr", "b", 300), (None, "a text without a number, of more than ten words, that came from somewhere", None, "b", 3),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", *[f"'clash' AS `{c}`" for c in CLASHES])


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, LONG[:200]), (None, None), (3, "")], "item_id long, text string")


OPERATORS = {
    "mix": mixing.mix, "quality": quality.judge, "language model": recurrent.score,
    "word repeats": word_repeats.remove_repeated_words, "lines": lines.drop_shared_lines,
    "near-duplicates": near_duplicates.duplicate_classes, "byte repeats": byte_repeats.remove_repeated_bytes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_gets_one_result(spark, odd, name):
    got = OPERATORS[name](spark, odd).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in ROWS)
    assert OPERATORS[name](spark, odd.limit(0)).collect() == []


def test_benchmark_search(spark, odd, items):
    assert {(r.doc_id, r.item_id) for r in contamination.leaks(spark, odd, items).collect()} == {(5, 1)}
    assert contamination.leaks(spark, odd.limit(0), items).collect() == []
    assert contamination.leaks(spark, odd, items.limit(0)).collect() == []


def test_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "http://a.org/x", "<p>one<p>two"), (2, "", "")],
                                  "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS host", "3 AS score")
    for job in (lambda p: urls.judge_urls(spark, p), extraction.extract):
        assert sorted(str(r.page_id) for r in job(pages).collect()) == ["1", "1", "2", "None"]
        assert job(pages.limit(0)).collect() == []


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_pipeline_stages(spark, odd, items, tmp_path, stage):
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    name, run = corpus_pipeline.STAGES[stage]
    got = run(spark, odd, str(tmp_path))
    if stage < len(corpus_pipeline.STAGES) - 1:
        assert got.columns == odd.columns
    assert {r.doc_id for r in got.collect()} <= {r[0] for r in ROWS}
    assert run(spark, odd.limit(0), str(tmp_path)).collect() == []

"""Altered copies of benchmark items, planted in texts made up for the test, are found whatever the items' length."""

from __future__ import annotations

import random

import numpy as np
import pytest

from surveyloom.llm import contamination

PLANTED = 100


@pytest.mark.parametrize("items,length,changed", [(200, 12, 0.2), (1500, 12, 0.35), (1500, 30, 0.35)])
def test_recall_of_altered_copies(spark, items, length, changed):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8))) for _ in range(6000)]
    # Few words make up most of a text, as in prose.
    draw = lambda n: rng.choices(words, weights=1 / np.arange(1, len(words) + 1), k=n)
    benchmark = [draw(length) for _ in range(items)]
    texts = []
    for item in benchmark[:PLANTED]:
        copy = list(item)
        # The last words, which hold the answer, stay.
        for place in rng.sample(range(length - contamination.ANSWER_WORDS), round(changed * length)):
            copy[place] = draw(1)[0]
        texts.append(" ".join([*draw(150), *copy, *draw(150)]))
    texts += [" ".join(draw(300)) for _ in range(PLANTED)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {(r.doc_id, r.item_id) for r in contamination.leaks(
        spark, docs, spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(benchmark)], "item_id long, text string")).collect()}
    assert sum((i, i) in found for i in range(PLANTED)) >= 0.9 * PLANTED

"""The filter audit against filters applied one after another, on rows made up for the test."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from surveyloom.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(210))
TEXTS = [LONG, LONG, LONG.upper(), "few words", "few words", None, "", "a b " * 150, "a b " * 150 + "#", LONG + " $", LONG + " $", "É" * 50]
ROWS = [(i, t, ("en", "fr", None)[i % 3], "clash") for i, t in enumerate(TEXTS)]
LABELS = [(0, 1, 0), (1, 1, 1), (4, 0, 1), (6, None, 1), (9, 1, None), (10, 1, 0), (10, 1, 0), (99, 1, 1)]


def failed(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             re.search(r"[#$%&*|]", text))
    return "".join(f for f, test in zip("ABCD", tests) if test)


def test_every_order_gives_what_its_filters_remove(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, mask string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(spark, docs, labels).collect()}
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    seen, fails = set(), {}
    for i, text, lang, _ in ROWS:
        fails[i] = (lang or "", failed(text or "") + "E" * ((text or "") in seen))
        seen.add(text or "")
    assert len(got) == 3 * 600
    for part in ("en", "fr", ""):
        mine = {i: f for i, (p, f) in fails.items() if p == part}
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in mine[i]}
                left -= gone
                share[f] += len(gone)
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed, r.good_lost, r.toxic_lost) == (len(left), len(gone), len(gone & good), len(gone & toxic))
                assert r.redundant == sum(f in x for x in mine.values()) - len(gone)
                assert r.unique_fails == sum(f == x for x in mine.values())
        assert {(k[1][k[2] - 1], r.shapley) for k, r in got.items() if k[0] == part} == set(share.items())


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (None, None, None), (3, "x", "en"), (3, "x", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    copies = {r.part: r.removed for r in filter_audit.audit(spark, docs, labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert copies == {"": 1, "en": 1}
    assert filter_audit.audit(spark, docs.limit(0), labels).collect() == []
    assert filter_audit.audit(spark, docs, labels.limit(0)).count() == 1200


def test_walk_visits_every_subset():
    masks, counts = np.array([0, 1, 3, 6]), np.array([[5], [4], [2], [1]])
    states = filter_audit.survivors(masks, counts, 3)
    assert [int(s[0]) for s in states] == [int(counts[masks & subset == 0].sum()) for subset in range(8)]

"""The corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from surveyloom.llm import (
    byte_repeats, contamination, extraction, lines, mixing, near_duplicates, quality, recurrent, urls, word_repeats,
)

SCHEMA = "doc_id long, text string, source string, n_lines string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    passage = " ".join(prose(1, 60))
    base = prose(2, 300)
    near = list(base)
    near[150] = "changed"
    made = [" ".join(base), " ".join(near), " ".join(base), f"{passage} " + " ".join(prose(3, 50)),
            " ".join(prose(4, 40)) + f"\n{passage}", None, "", "one", "a" * 700, "x y " * 60]
    made += [f"Shared line \n{' '.join(prose(10 + i, 12))}" for i in range(12)]
    return [(i, t, "ab"[i % 2] if i % 5 else None, "clash") for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_word_repeats(spark, docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        w = (text or "").split()
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            run = tuple(w[k:k + 20])
            if run in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(run)
        want[i] = " ".join(x for x, g in zip(w, gone) if not g)
    assert {r.doc_id: r.kept for r in word_repeats.remove_repeated_words(spark, docs).collect()} == want


def test_byte_repeats(spark, docs, rows):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    count = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if count[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        want[i] = np.frombuffer(b, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in byte_repeats.remove_repeated_bytes(spark, docs).collect()} == want


def test_near_duplicates(spark, docs, rows):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark, docs).collect()}
    assert got == {i: 0 if i in (1, 2) else i for i, *_ in rows}


def test_shared_lines(spark, docs, rows):
    got = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_shared_lines(spark, docs).collect()}
    assert got[5] == got[6] == ("", 0)
    assert got[12] == (rows[12][1].split("\n")[1], 1)
    assert got[4] == (rows[4][1], 0)


def test_quality(spark, docs):
    got = {r.doc_id: r for r in quality.judge(spark, docs).collect()}
    assert got[0].n_words == 300 and got[0].n_repeat_words == 0 and not got[0].base_failed
    assert got[9].n_repeat_words == 120 and got[9].base_failed and not got[9].kept
    assert got[5].n_words == 0 and got[5].base_failed


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix(spark, docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(7, " ".join(prose(1, 60)[10:50])), (8, " ".join(prose(99, 30))), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.leaks(spark, docs, items).collect()} == {(3, 7), (4, 7)}


def test_verbatim_copies_of_short_items_are_found(spark):
    # Made up: the items' words are common in all documents, and the words around them are not.
    common = prose(5, 12)
    texts = [" ".join([*prose(50 + i, 60), *common[::-1], *prose(90 + i, 60)]) for i in range(20)]
    texts[3] += " " + " ".join(common[:9]).upper() + " " + " ".join(prose(7, 60))
    texts[4] += " " + " ".join(common[5:9])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(common[:9])), (2, " ".join(common[5:9]))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.leaks(spark, docs, items).collect()} == {(3, 1), (3, 2), (4, 2)}


def test_url_rules(spark):
    pages = spark.createDataFrame([
        (1, "http://A.org/x?q"), (2, "https://b.example.org/es/1"), (3, "http://x.com/de/1"), (4, None), (5, "no scheme")],
        "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(spark, pages).collect()}
    assert got == {1: ("a.org", "/x", "org/"), 2: ("b.example.org", "/es/1", "example.org/es/"),
                   3: ("x.com", "/de/1", "com/de/"), 4: ("", "", None), 5: ("", "", None)}


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><li>Home</nav><article><h1>A &amp; b</h1><p>First  text, long enough."
            "<p>Second.</article><div class='comments'><p>Reader words, many of them.</div><footer>(c)</footer></body></html>")
    assert extraction.main_text(page) == "A & b\nFirst text, long enough.\nSecond."
    assert extraction.main_text(None) == ""


def test_main_text_keeps_titles_and_short_parts():
    long = "".join(f"<p>Paragraph {i}, which is long enough, and has its marks; it goes on.</p>" for i in range(40))
    lines = [f"Paragraph {i}, which is long enough, and has its marks; it goes on." for i in range(40)]
    for page, want in (
            (f"<article><h1>Title</h1><div>{long}</div></article>", ["Title", *lines]),
            (f"<div><h1>Title</h1><div>{long}</div></div>", ["Title", *lines]),
            (f"<article><section><p>Short, but a part.</p></section><section>{long}</section></article>", ["Short, but a part.", *lines]),
            (f"<article><div>{long}</div><section><ul><li>Last</ul></section></article>", [*lines, "Last"])):
        assert extraction.main_text(f"<html><body><nav>Home</nav>{page}<footer>(c)</footer></body></html>").split("\n") == want


def test_language_model_beats_word_counts_on_held_out_text():
    tokens = np.tile(np.array([1, 2, 3, 4, 1023], np.int32), 4000)
    start = recurrent.new_parameters(np.bincount(tokens, minlength=1024).astype(float), 0)
    taught = recurrent.train(start, tokens)
    first = np.array([0, 5, 10])
    before, after = (recurrent.log_likelihoods(p, tokens[:10], first).sum() for p in (start, taught))
    assert after > before / 2


def test_language_model_learns_from_every_training_document(spark):
    # Made up: one long text with a fixed order of words among many texts of one word.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "IF(id = 17, repeat('one two three four five ', 4000), 'x') AS text")
    row = recurrent.score(spark, docs).where("doc_id = 17").first()
    assert not row.held_out and row.score > row.base_score / 2


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for job in (word_repeats.remove_repeated_words, byte_repeats.remove_repeated_bytes, near_duplicates.duplicate_classes,
                lines.drop_shared_lines, quality.judge, mixing.mix):
        assert job(spark, none).count() == 0

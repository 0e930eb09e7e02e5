"""The language model against plain versions that take one word at a time."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from surveyloom.llm import recurrent


def plain_log_likelihood(p, tokens):
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    share = lambda x, i: x[i] - np.log(np.exp(x).sum())
    n, h, before, total = recurrent.HIDDEN, np.zeros(recurrent.HIDDEN), recurrent.FREQUENT - 1, 0.0
    for token in tokens:
        x, u = p["input"][before] + p["bias"], h @ p["state"]
        z, r = sigmoid(x[:n] + u[:n]), sigmoid(x[n:2 * n] + u[n:2 * n])
        h = z * h + (1 - z) * np.tanh(x[2 * n:] + r * u[2 * n:])
        group, place = divmod(int(token), recurrent.PER_CLASS)
        total += share(h @ p["class"] + p["class_bias"], group)
        if group < recurrent.CLASSES:
            total += share(h @ p["word"][group] + p["word_bias"][group], place)
        before = token
    return total


def test_batches_score_like_single_words():
    rng = np.random.default_rng(3)
    p = {k: v + rng.normal(0, 0.3, v.shape).astype(np.float32)
         for k, v in recurrent.new_parameters(rng.integers(0, 50, recurrent.FREQUENT).astype(float), 40.0).items()}
    # Lengths with ties, a lone end of document, and one text much longer than the rest.
    first = np.append(0, np.cumsum([5, 1, 90, 5, 12]))
    tokens = rng.integers(0, recurrent.FREQUENT + 1, first[-1]).astype(np.int32)
    found = recurrent.log_likelihoods(p, tokens, first)
    assert found == pytest.approx([plain_log_likelihood(p, tokens[a:b]) for a, b in zip(first, first[1:])], rel=1e-4)


def test_slopes_match_small_differences():
    rng = np.random.default_rng(4)
    p = recurrent.new_parameters(np.ones(recurrent.FREQUENT), 1.0)
    h = rng.normal(0, 1, (recurrent.HIDDEN, 6)).astype(np.float32)
    token = np.array([3, 3, 40, 1023, 1024, 700], np.int32)
    grad = {k: np.zeros_like(v) for k, v in p.items()}
    _, back = recurrent.outputs(p, h, token, grad)
    loss = lambda p, h: -recurrent.outputs(p, h, token)[0].sum(dtype=np.float64)
    for name, at in (("class", (2, 32)), ("class_bias", (0,)), ("word", (0, 5, 3)), ("word_bias", (1, 8))):
        more, less = ({k: v.copy() for k, v in p.items()} for _ in range(2))
        more[name][at] += 0.05
        less[name][at] -= 0.05
        assert grad[name][at] == pytest.approx((loss(more, h) - loss(less, h)) / 0.1, abs=2e-3)
    for column in range(6):
        shift = np.zeros_like(h)
        shift[7, column] = 0.05
        assert back[7, column] == pytest.approx((loss(p, h + shift) - loss(p, h - shift)) / 0.1, abs=2e-3)


def test_baseline_matches_word_counts(spark):
    texts = {i: f"Word{i % 7} the\tTHE cat{i}" for i in range(40)} | {40: None, 41: "", 42: "Été été the"}
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, text in texts.items() if not held_out(i) for w in words(text))
    n, v = sum(counts.values()), len(counts)
    rows = recurrent.score(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out(row.doc_id), len(own), sum(counts[w] > 0 for w in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert row.score < 0


def test_sums_by_token():
    rng = np.random.default_rng(5)
    token = np.array([0, 1024, 31, 32, 0, 1023, 0, 1024], np.int32)
    columns = rng.normal(0, 1, (3, len(token))).astype(np.float32)
    wanted = np.zeros((recurrent.FREQUENT + 1, 3))
    np.add.at(wanted, token, columns.T)
    assert recurrent.summed(columns, token) == pytest.approx(wanted.T, abs=1e-5)


def test_words_met_in_the_join_count_like_held_ones(spark, monkeypatch):
    texts = [(i, f"the the cat{i % 5} rare{i}") for i in range(30)] + [(30, None), (31, "new"), (3, "the the cat3 rare3")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = lambda: sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in recurrent.score(spark, rows).collect())
    held = found()
    monkeypatch.setattr(recurrent, "HELD_WORDS", 2)
    for row, wanted in zip(found(), held, strict=True):
        assert row == pytest.approx(wanted)

"""Toxicity scores by logistic regression over hashed words, stems, word pairs and skip-grams.

The weights are learned by follow-the-regularised-leader with a learning rate per feature.  Its L1 penalty leaves a few
hundred of them, which every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.repeats import batches_of
from surveyloom.llm.tokens import BYTE_VALUES, LOWER, MIX, Words, landed, mixed, text_bytes
from surveyloom.sources.tables import read_table

BITS = 20
STEM = 5
# Distances between the two words of a pair: neighbours, and one word skipped.
GAPS = (1, 2)
# Most labelled documents that the weights are learned from, chosen by a hash of their ids.
MAX_EXAMPLES = 20_000
PASSES = 5
RATE, SMOOTHING, L1 = 1.0, 1.0, 8.0
LIMIT = 0.7
# ASCII letters in lower case; other ASCII characters than letters and digits part words.
LETTERS = np.where([b > 127 or chr(b).isalnum() for b in range(256)], LOWER, 32).astype(np.uint8)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of everything that stands in a batch of texts, in no set order."""
    raw, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LETTERS[raw]))
    words = Words(plain)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    stem = np.full(len(doc), STEM, np.uint64)
    for k in range(STEM):
        at = words.start + k
        inside = at < words.end
        stem = stem * MIX + np.where(inside, BYTE_VALUES[words.raw[np.where(inside, at, 0)]] if len(at) else 0, np.uint64(0))
    found = [(doc, words.hash), (doc, mixed(stem))]
    for gap in GAPS:
        same = doc[gap:] == doc[:-gap]
        pair = mixed(words.hash[:-gap] * MIX + words.hash[gap:] + np.uint64(gap))
        found.append((doc[gap:][same], pair[same]))
    doc, code = (np.concatenate(x) for x in zip(*found))
    return doc, (code >> np.uint64(64 - BITS)).astype(np.int32)


def distinct(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, in order."""
    key = np.unique(doc.astype(np.int64) << BITS | feature)
    return key >> BITS, (key & ((1 << BITS) - 1)).astype(np.int32)


class Regression:
    """Weights that follow the regularised leader; the bias is learned alike, but not penalised."""

    def __init__(self):
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)
        self.bias, self.bias_n = 0.0, 1.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        return (np.sign(z) * L1 - z) * (np.abs(z) > L1) * RATE / (SMOOTHING + np.sqrt(self.n[at]))

    def learn(self, at: np.ndarray, toxic: float) -> None:
        """One step for a text that has the features `at`."""
        w = self.weights(at)
        slip = float(chance(w.sum() + self.bias)) - toxic
        n = self.n[at] + slip * slip
        self.z[at] += slip - (np.sqrt(n) - np.sqrt(self.n[at])) / RATE * w
        self.n[at] = n
        self.bias_n += slip * slip
        self.bias -= 0.3 * slip / np.sqrt(self.bias_n)


def chance(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def in_test(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: the CRC-32 of their id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> tuple[dict[int, float], float]:
    """The weights that are not 0, by feature, and the bias.

    Learns from at most `max_examples` labelled documents outside the test fold; the texts meet them
    in their own tasks, which send on hashed features only.
    """
    order = F.xxhash64("doc_id")
    sample = labels.where(F.col("toxic").isin(0, 1) & ~in_test(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled"), "toxic", order.alias("order")).orderBy("order", "labelled", "toxic").limit(max_examples)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("text", "toxic", "order")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, 0):
                doc, feature = distinct(*features(batch.column(0)))
                offsets = (4 * np.searchsorted(doc, np.arange(batch.num_rows + 1))).astype(np.int32)
                found = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(feature)])
                yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(1).cast(pa.float64()), found], ["order", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = pa.Table.from_batches(batches, pa.schema([("order", pa.int64()), ("toxic", pa.float64()), ("features", pa.binary())]))
        examples = examples.sort_by([("order", "ascending"), ("toxic", "ascending"), ("features", "ascending")])
        toxic = examples.column("toxic").to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.int32) for x in examples.column("features")]
        model = Regression()
        for _ in range(PASSES):
            for at, y in zip(found, toxic):
                model.learn(at, y)
        w = model.weights(slice(None))
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array([*used, -1], pa.int64()), pa.array([*w[used], model.bias])], ["feature", "weight"])

    coded = landed(spark, chosen.mapInArrow(encode, "order long, toxic double, features binary"), "toxicity-examples")
    weights = dict(map(tuple, coded.repartition(1).mapInArrow(learn, "feature long, weight double").collect()))
    return weights, weights.pop(-1, 0.0)


def score(spark: SparkSession, docs: DataFrame, labels: DataFrame, limit: float = LIMIT) -> DataFrame:
    """doc_id, held_out, score (the chance that a text is toxic) and predicted (1 from `limit` on) of every document.

    Only the text enters a score; a NULL text is an empty one.  Repeated rows are scored each.  Without any label to learn
    from, every score is 0.5.  An empty table gives no rows.
    """
    weights, bias = fit(spark, docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[list(weights)] = list(weights.values())
        for whole in batches:
            for batch in batches_of(whole, 1):
                doc, feature = features(batch.column(1))
                used = table[feature] != 0
                doc, feature = distinct(doc[used], feature[used])
                total = np.bincount(doc, table[feature], minlength=batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance(total + bias))], ["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")
    return scored.select("doc_id", in_test(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to be toxic."""
    return score(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

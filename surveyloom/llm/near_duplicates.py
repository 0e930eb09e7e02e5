"""Near-duplicate documents by weighted MinHash over word runs, with every link checked on the whole texts.

A text is a multiset of five-word runs.  Its signature comes from Poisson processes over the weights
of its runs, so two signatures agree in a slot with a probability equal to the texts' weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.tokens import MIX, Words, landed, mixed, windows
from surveyloom.operators.graph import connected_components
from surveyloom.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 6
SLOTS = BANDS * ROWS
# Signatures that agree in fewer slots than this are over five standard errors below the similarity.
MIN_AGREEMENT = 0.65
BATCH_DOCS = 1024
BLOCK = 2000


def shingles(words: Words, i: int) -> np.ndarray:
    """The fingerprints of a text's five-word runs; a shorter text is one run."""
    codes = words.hash[words.first[i]:words.first[i + 1]]
    return windows(codes, min(SHINGLE, len(codes))) if len(codes) else codes


def multiset(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(runs, return_counts=True)


def signatures(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """BagMinHash signatures of multisets given as (doc, item, weight) rows; one row of slots per document.

    An item's weight axis is cut at 1, 2, 4, 8 ...  Each piece has its own Poisson process, whose rate is the
    piece's length and whose points carry a slot and a place on the axis.  A document sees the points
    below its weight, and each slot keeps the earliest.  Heavy items thus cost about as many points as they
    win slots.  An item's later points are drawn only while they can still win a slot.
    """
    parts, low = [], 0
    while True:
        rows = np.flatnonzero(weight > low)
        if not len(rows):
            break
        high = max(1, 2 * low)
        parts.append((doc[rows], mixed(item[rows] + np.uint64(int(MIX) * high % 2**64)), np.full(len(rows), low),
                      np.full(len(rows), high), weight[rows]))
        low = high
    best = np.full(n_docs * SLOTS, np.inf)
    name = np.zeros(n_docs * SLOTS, np.uint64)
    if not parts:
        return name.reshape(n_docs, SLOTS)
    doc, seed, low, high, weight = (np.concatenate(x) for x in zip(*parts))
    clock, drawn, step = np.zeros(len(doc)), 0, 1
    while len(doc):
        turn = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
        draw = mixed(seed[:, None] ^ turn[None, :])
        gap = -np.log(((draw >> np.uint64(40)).astype(np.float64) + 0.5) / 2**24) / (high - low)[:, None]
        times = clock[:, None] + np.cumsum(gap, axis=1)
        slot = (((draw >> np.uint64(24)) & np.uint64(0xFFFF)) * np.uint64(SLOTS)) >> np.uint64(16)
        place = low[:, None] + (draw & np.uint64(0xFFFFFF)).astype(np.float64) / 2**24 * (high - low)[:, None]
        seen = (place < weight[:, None]).ravel()
        at = (doc[:, None] * SLOTS + slot.astype(np.int64)).ravel()[seen]
        when = times.ravel()[seen]
        np.minimum.at(best, at, when)
        won = best[at] == when
        name[at[won]] = draw.ravel()[seen][won]
        clock, drawn = times[:, -1], drawn + step
        worst = best.reshape(n_docs, SLOTS).max(axis=1)
        on = clock < worst[doc]
        doc, seed, low, high, weight, clock = (x[on] for x in (doc, seed, low, high, weight, clock))
        step = max(1, min(256, 200_000 // max(1, len(doc)), 2 * step))
    return name.reshape(n_docs, SLOTS)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, a 128-bit fingerprint of the multiset, band hashes and one byte per slot; texts without a word are left out."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                words = Words(part.column(1))
                bags = [multiset(shingles(words, i)) for i in range(part.num_rows)]
                keep = np.array([len(b[0]) > 0 for b in bags])
                item, count = (np.concatenate([b[k] for b in bags]) for k in (0, 1))
                doc = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
                sums = np.zeros((2, len(bags)), np.uint64)
                for k in (0, 1):
                    np.add.at(sums[k], doc, mixed(item ^ np.uint64(k + 1)) * count.astype(np.uint64))
                slots = signatures(doc, item, count, len(bags))
                bands = windows_of_slots(slots)[keep]
                small = (slots & np.uint64(0xFF)).astype(np.uint8)[keep]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).filter(pa.array(keep)), pa.array(sums[0][keep].view(np.int64)),
                    pa.array(sums[1][keep].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel())),
                    pa.array([x.tobytes() for x in small], pa.binary()),
                ], ["doc_id", "key", "key2", "bands", "slots"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, key long, key2 long, bands array<long>, slots binary")


def windows_of_slots(slots: np.ndarray) -> np.ndarray:
    """One hash per band of a signature."""
    bands = slots.reshape(len(slots), BANDS, ROWS)
    h = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        h = mixed(h * MIX + bands[:, :, k])
    return h.view(np.int64)


def _overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return shared / (a[1].sum() + b[1].sum() - shared)


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) pairs whose whole texts reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, bag = [], None, None
            left, right = Words(batch.column(2)), Words(batch.column(3))
            for i, a in enumerate(batch.column(0).to_pylist()):
                if a != last:
                    last, bag = a, multiset(shingles(left, i))
                keep.append(_overlaps(bag, multiset(shingles(right, i))) >= similarity)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots, less the part that agrees by chance."""
    return ((a == b).mean(axis=-1) - 1 / 256) * 256 / 255


def _alike(pairs: DataFrame, slots: DataFrame) -> DataFrame:
    """The (a, b) pairs whose signatures agree well enough to be worth a look at the texts."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, SLOTS) for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array(agreement(a, b) >= MIN_AGREEMENT))

    left = slots.select(F.col("doc_id").alias("a"), F.col("slots").alias("slots_a"))
    right = slots.select(F.col("doc_id").alias("b"), F.col("slots").alias("slots_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "slots_a", "slots_b").mapInArrow(check, "a long, b long")


def _across(spark: SparkSession, members: DataFrame, first: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between members of one band bucket that no chain of links joins yet.

    `members` has bucket, doc_id and component.  A large bucket is cut into blocks, and each pair of
    blocks is one group, so no group holds more than two blocks.  Texts are compared inside the group, and one link
    from a document to another component is enough, so the result never grows with the pairs.
    """
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    sizes = landed(spark, members.groupBy("bucket").agg(
        blocks.alias("blocks"), F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 != c1"), "open-buckets")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    spread = (
        members.join(sizes.select("bucket", "blocks"), "bucket").join(first.select("doc_id", "bands", "slots"), "doc_id")
        .join(texts, "doc_id").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id",
                "component", "slots", "bands", "text")
    )

    def compare(table: pa.Table) -> pa.Table:
        own, doc, part = (table.column(k).to_numpy() for k in ("own", "doc_id", "component"))
        slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), np.uint8).reshape(-1, SLOTS)
        bands = np.concatenate([c.flatten().to_numpy() for c in table.column("bands").chunks]).reshape(-1, BANDS)
        text, bags = table.column("text"), {}
        i, j, bucket = (table.column(k)[0].as_py() for k in ("i", "j", "bucket"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)

        def bag(k: int) -> tuple[np.ndarray, np.ndarray]:
            if k not in bags:
                bags[k] = multiset(shingles(Words(pa.array([text[k].as_py()])), 0))
            return bags[k]

        links = []
        for k in left:
            others = right[(part[right] != part[k]) & ((i != j) | (doc[right] > doc[k]))]
            # Pairs that meet in several bands are compared in the first of them.
            others = others[bands[k][(bands[others] == bands[k]).argmax(axis=1)] == bucket]
            alike = agreement(slots[others], slots[k])
            linked = set()
            for m in others[np.argsort(-alike, kind="stable")][:int((alike >= MIN_AGREEMENT).sum())]:
                if part[m] not in linked and _overlaps(bag(k), bag(m)) >= similarity:
                    linked.add(part[m])
                    links.append((doc[k], doc[m]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return spread.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def duplicate_classes(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of every document; a class is named by its least doc_id.

    Documents whose weighted Jaccard similarity over five-word runs is at least `similarity` share a class, and
    so do chains of them.  Texts with equal runs are one document up to the last step.  In each band bucket every
    document is held against the one that meets the most others; then those that no chain joins yet are held against each
    other.  A NULL text, or one without a word, is a class of its own.  Repeated rows are returned as
    often as they came.  Other columns are ignored.
    """
    rows = landed(spark, fingerprints(docs), "signatures")
    first = landed(spark, rows.groupBy("key", "key2").agg(
        F.min_by(F.struct("doc_id", "bands", "slots"), "doc_id").alias("x")).select("x.*"), "distinct-texts")
    buckets = first.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = landed(spark, buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    shared = landed(spark, buckets.join(sizes, "bucket").select("bucket", "doc_id", "n"), "band-buckets")
    # The text that others were copied from meets more of them than they meet each other.
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leaders = landed(spark, shared.join(met, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("met", "doc_id")).getField("doc_id").alias("first")), "bucket-leaders")
    slots = first.select("doc_id", "slots")
    star = _alike(shared.join(leaders, "bucket").where(F.col("doc_id") != F.col("first")).select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), slots)
    texts = landed(spark, docs.select("doc_id", "text").join(
        shared.select("doc_id").distinct(), "doc_id", "left_semi"), "bucket-texts")
    links = landed(spark, verified(star, texts, similarity), "links")
    parts = connected_components(spark, links, "a", "b")
    known = shared.select("bucket", "doc_id").join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    more = landed(spark, _across(spark, known, first, texts, similarity), "links")
    if not more.isEmpty():
        parts = connected_components(spark, links.union(more), "a", "b")
    names = first.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        F.col("doc_id").alias("first_id"), F.coalesce("component", "doc_id").alias("class_id"))
    keyed = rows.groupBy("key", "key2").agg(F.min("doc_id").alias("first_id")).join(names, "first_id")
    classes = rows.join(keyed, ["key", "key2"]).groupBy(F.col("doc_id").alias("known_id")).agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(classes, F.col("doc_id") == F.col("known_id"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return duplicate_classes(spark, read_table(spark, folder, "documents"))

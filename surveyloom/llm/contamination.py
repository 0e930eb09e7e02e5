"""Benchmark passages inside documents: latent semantic search, then word-order and answer checks.

Benchmark passages span a latent space, found by a randomised decomposition of their TF-IDF matrix.  Every passage of
every document is projected into it, and pairs with a high cosine are compared word by word.  Verbatim copies of whole
items are looked up by their first words as well, so that neither short items nor large benchmarks lose any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.repeats import batches_of
from surveyloom.llm.tokens import Words, windows
from surveyloom.sources.tables import read_table

# Width of the passages that documents are searched in and the step between them, for items of up to so many words.
SIZES = ((16, 12, 4), (1 << 30, 24, 8))
PASSAGE, STEP = SIZES[-1][1:]
# Least and most dimensions of the latent space; in between, one for every so many benchmark passages.
RANK, MOST_RANK, PASSAGES_PER_RANK = 256, 512, 4
MIN_COSINE = 0.5
# Least share of a passage's squared TF-IDF weight that must lie in the benchmark's vocabulary.
MIN_KNOWN = 0.2
COPIED, PARAPHRASED = 0.8, 0.6
ANSWER_WORDS = 5
# Verbatim copies are looked up by so many first words of an item, or by all of a shorter one.
FIRST_WORDS = 8
# Benchmark items searched for in one pass over the documents; more items take more passes.
BLOCK_ITEMS = 1000


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for w in text.tolist():
        at = row & places.get(w, 0)
        if at:
            row = ((row + at) | (row - at)) & full
    return len(item) - row.bit_count()


class Verbatim:
    """Finds whole items in texts, word for word."""

    def __init__(self, items: list[np.ndarray]):
        # Width and fingerprint of the first words, then the item's length, then its words.
        self.items: dict[int, dict[int, dict[int, dict[bytes, list[int]]]]] = {}
        for i, item in enumerate(items):
            if len(item):
                width = min(len(item), FIRST_WORDS)
                start = int(windows(item[:width], width)[0])
                same = self.items.setdefault(width, {}).setdefault(start, {}).setdefault(len(item), {})
                same.setdefault(item.tobytes(), []).append(i)
        self.starts = {width: np.array(sorted(known), np.uint64) for width, known in self.items.items()}

    def find(self, text: Words) -> set[tuple[int, int]]:
        """(text, item) for every item that stands in a text of the batch."""
        found = set()
        for width, starts in self.starts.items():
            runs = windows(text.hash, width)
            at = np.minimum(np.searchsorted(starts, runs), len(starts) - 1)
            hits = np.flatnonzero(starts[at] == runs)
            docs = np.searchsorted(text.first, hits, side="right") - 1
            if width < FIRST_WORDS:
                # These words are the whole item, so one place in each text will do, if it does not run into the next.
                inside = hits + width <= text.first[docs + 1]
                hits, docs = hits[inside], docs[inside]
                _, one = np.unique(docs * len(starts) + at[hits], return_index=True)
                hits, docs = hits[one], docs[one]
            for place, doc in zip(hits.tolist(), docs.tolist()):
                for n, same in self.items[width][int(runs[place])].items():
                    if place + n <= text.first[doc + 1]:
                        found.update((doc, i) for i in same.get(text.hash[place:place + n].tobytes(), ()))
        return found


def document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary stands, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary) + 1, np.int64), 0
        for whole in batches:
            for batch in batches_of(whole, 0):
                words = Words(batch.column(0), lower=True)
                at = np.searchsorted(vocabulary, words.hash)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hash
                doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
                seen = np.unique(doc[known] * len(vocabulary) + at[known]) % len(vocabulary)
                total[:-1] += np.bincount(seen, minlength=len(vocabulary))
                n += batch.num_rows
        total[-1] = n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["word", "docs"])

    rows = docs.select("text").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs")).collect()
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in rows:
        counts[word] = n
    return counts[:-1], int(counts[-1])


def latent_basis(passages: DataFrame, size: int, rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """An orthonormal basis of the leading right singular vectors of sparse rows (words, weights).

    Subspace iteration from a random start.  Each round is one Spark job: a task multiplies its own rows, and only
    matrices of `size` by `rank` come back.
    """
    basis = np.random.default_rng(5).normal(size=(size, min(rank, size)))
    for _ in range(rounds):
        start = basis

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(start)
            for batch in batches:
                for words, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    w = np.array(weights)
                    total[words] += w[:, None] * (w @ start[words])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

        parts = passages.select("words", "weights").mapInArrow(multiply, "part binary").toLocalIterator()
        basis, _ = np.linalg.qr(sum(np.frombuffer(p[0]).reshape(start.shape) for p in parts))
    return basis


def cut_passages(n: int) -> list[tuple[int, int]]:
    """Overlapping passages of an item with n words."""
    return [(a, min(n, a + PASSAGE)) for a in range(0, max(1, n - STEP), PASSAGE // 2)]


def _search(spark: SparkSession, docs: DataFrame, ids: list[int], texts: list[str]) -> DataFrame:
    words = Words(pa.array(texts, pa.string()), lower=True)
    items = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
    vocabulary = np.unique(words.hash)
    counts, n_docs = document_counts(docs, vocabulary)
    weight = np.log((n_docs + 1) / (counts + 1)) + 0.1
    rare = float(weight.max())
    cuts = [(i, a, b) for i, item in enumerate(items) for a, b in cut_passages(len(item))]
    rows = []
    for i, a, b in cuts:
        at, times = np.unique(np.searchsorted(vocabulary, items[i][a:b]), return_counts=True)
        rows.append((at.tolist(), (times * weight[at]).tolist()))
    passages = spark.createDataFrame(rows, "words array<int>, weights array<double>")
    basis = latent_basis(passages, len(vocabulary), min(MOST_RANK, max(RANK, len(cuts) // PASSAGES_PER_RANK)))
    wanted = np.array([np.array(w) @ basis[at] for at, w in rows])
    wanted = (wanted / np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    latent = (basis * weight[:, None]).astype(np.float32)
    square = np.append(weight**2, rare**2)
    item_of = np.array([i for i, _, _ in cuts])
    length = np.array([len(items[i]) for i in item_of])
    # Items of each size, so that a short one is held against passages that it can fill.
    sizes = [(width, step, np.flatnonzero((length > least) & (length <= most)))
             for (most, width, step), least in zip(SIZES, (0, *[most for most, *_ in SIZES]))]
    sizes = [(width, step, here) for width, step, here in sizes if len(here)]
    verbatim = Verbatim(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, 1):
                text = Words(batch.column(1), lower=True)
                at = np.minimum(np.searchsorted(vocabulary, text.hash), len(vocabulary) - 1)
                known = vocabulary[at] == text.hash
                mass = square[np.where(known, at, len(vocabulary))]
                everything, inside = (np.append(0, np.cumsum(m)) for m in (mass, mass * known))
                n = np.diff(text.first)
                found = {}
                for width, step, chosen in sizes:
                    pieces = np.maximum(0, -(-(n - width) // step)) + (n > 0)
                    doc = np.repeat(np.arange(len(n)), pieces)
                    begin = text.first[doc] + step * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                    end = np.minimum(begin + width, text.first[doc + 1])
                    near = np.flatnonzero(inside[end] - inside[begin] >= MIN_KNOWN * (everything[end] - everything[begin]))
                    for some in np.array_split(near, len(near) // 4096 + 1):
                        vectors = np.array([latent[at[a:b][known[a:b]]].sum(axis=0) for a, b in zip(begin[some], end[some])],
                                           np.float32).reshape(len(some), latent.shape[1])
                        cosine = vectors @ wanted[chosen].T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                        for p, q in zip(*np.nonzero(cosine >= MIN_COSINE)):
                            k, i = some[p], item_of[chosen[q]]
                            pair = (doc[k], i)
                            if pair in found and found[pair][1] == 1:
                                continue
                            item = items[i]
                            reach = len(item)
                            region = text.hash[max(text.first[doc[k]], begin[k] - reach):min(text.first[doc[k] + 1], end[k] + reach)]
                            share = common_words(item, region) / len(item)
                            answer = item[-ANSWER_WORDS:]
                            if share >= COPIED or share >= PARAPHRASED and common_words(answer, region) >= PARAPHRASED * len(answer):
                                found[pair] = max(found.get(pair, (0, 0)), (float(cosine[p, q]), share), key=lambda x: x[1])
                for pair in verbatim.find(text):
                    if found.get(pair, (0, 0))[1] < 1:
                        found[pair] = (1.0, 1.0)
                pairs = list(found)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([d for d, _ in pairs], pa.int64())),
                    pa.array([ids[i] for _, i in pairs], pa.int64()),
                    pa.array([found[p][0] for p in pairs], pa.float64()), pa.array([found[p][1] for p in pairs], pa.float64()),
                ], ["doc_id", "item_id", "cosine", "shared_words"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, item_id long, cosine double, shared_words double")


def leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(doc_id, item_id, cosine, shared_words) for every benchmark item that a document holds.

    An item counts as held if at least 80 % of its words stand near each other in its order, or 60 % and most of its
    last words, where the answer is.  Verbatim copies are all found, however short; altered ones if the latent search
    meets them.  A verbatim copy that it misses has a cosine of 1.  A-Z and a-z are alike.  Documents and items that are NULL or have no
    word match nothing.  Repeated rows are judged each.  The benchmark is the query set: it reaches the
    tasks in blocks of `block_items` items, and every block is held against all documents.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    blocks = -(-items.count() // block_items)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, shared_words double")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        if block:
            found = found.union(_search(spark, docs, [r.item_id for r in block], [r.text for r in block]))
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return leaks(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

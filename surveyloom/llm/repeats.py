"""Finding long repeated runs in a corpus without shuffling every position.

A window is a run of `width` consecutive codes (bytes or words) of one document.  Each window is filed
under its anchor: the run of `gram` codes inside it with the least fingerprint.  Equal windows have equal
anchors, so only windows whose anchor occurs twice can repeat.  Neighbouring windows with one anchor form a unit,
about half as many codes apart as a window is longer than an anchor, and units are what Spark shuffles.  Copies of
a whole unit settle all its windows at once.  Where different units share an anchor, their windows are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.tokens import BYTE_VALUES, MIX, landed, mixed, sliding_min, windows

PLACE_BITS = np.uint64(26)
BATCH_CODES = 1 << 18
# Anchors with more windows than this are compared by Spark's aggregation, not inside one task.
HOT_WINDOWS = 500_000
GROUP_WINDOWS = 1_000_000

Codes = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    codes: turns a batch of texts into one array of codes (bytes or 64-bit) and the n + 1 offsets of the texts.
    earlier: a window repeats if it also starts earlier (smaller doc_id, or earlier in the same document);
    otherwise if it also starts anywhere else.
    nodes: numbers the windows of many runs of codes, equal windows alike.
    """

    codes: Codes
    width: int
    gram: int
    earlier: bool
    nodes: Callable[[np.ndarray, np.ndarray], np.ndarray]
    dtype: type = np.uint64


def wide(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit values."""
    return BYTE_VALUES[codes] if codes.dtype == np.uint8 else codes


def batches_of(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about BATCH_CODES bytes of text, so that arrays stay small."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // BATCH_CODES
    edges = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(edges, [*edges[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def units(kind: Repeats, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """text number, first window, number of windows, anchor and unit fingerprints of a batch."""
    codes, offsets = kind.codes(texts)
    if len(codes) < kind.width:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int64, np.int64))
    codes = wide(codes)
    grams, whole = windows(codes, kind.gram), windows(codes, kind.width)
    mask = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    place = np.arange(len(grams), dtype=np.uint64) & mask
    anchor = (sliding_min(grams & ~mask | place, kind.width - kind.gram + 1) & mask).astype(np.int64)
    count = np.maximum(np.diff(offsets) - kind.width + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + offsets[text]
    first = np.flatnonzero(np.diff(anchor[at], prepend=-1) | np.diff(text, prepend=-1))
    n = np.diff(np.append(first, len(at)))
    begin, end = at[first], at[first] + n - 1
    found = anchor[begin] + (begin & ~np.int64(mask))
    found[found < begin] += np.int64(mask) + 1
    unit = mixed(whole[begin] * MIX + whole[end] + n.astype(np.uint64))
    return (text[first], (begin - offsets[text[first]]).astype(np.int32), n.astype(np.int32),
            grams[found].view(np.int64), unit.view(np.int64))


def _anchored(docs: DataFrame, kind: Repeats) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, 1):
                text, start, n, anchor, unit = units(kind, batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), *map(pa.array, (start, n, anchor, unit))],
                    ["doc_id", "start", "n", "anchor", "unit"])

    return docs.select("doc_id", "text").mapInArrow(split, "doc_id long, start int, n int, anchor long, unit long")


def _cut(docs: DataFrame, chosen: DataFrame, kind: Repeats) -> DataFrame:
    """The codes of the chosen units, taken from the texts."""
    per_doc = chosen.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "n", "anchor", "hot")).alias("units"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, 1):
                codes, offsets = kind.codes(batch.column(1))
                lists = batch.column(2)
                flat, text = lists.flatten(), np.repeat(np.arange(batch.num_rows), lists.value_lengths())
                start, n = (flat.field(k).to_numpy() for k in (0, 1))
                begin = offsets[text] + start
                runs = [codes[b:b + k + kind.width - 1].tobytes() for b, k in zip(begin, n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), *(flat.field(k) for k in range(4)), pa.array(runs, pa.binary())],
                    ["doc_id", "start", "n", "anchor", "hot", "codes"])

    return docs.select("doc_id", "text").join(per_doc, F.col("doc_id") == F.col("id")).select(
        "doc_id", "text", "units").mapInArrow(
            cut, "doc_id long, start int, n int, anchor long, hot boolean, codes binary")


def _window_table(table: pa.Table | pa.RecordBatch, kind: Repeats) -> tuple[np.ndarray, ...]:
    """Node number, row and offset of every window of a table of units."""
    n = table.column("n").to_numpy().astype(np.int64)
    runs = wide(np.frombuffer(b"".join(table.column("codes").to_pylist()), kind.dtype))
    row = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    size = n + kind.width - 1
    return kind.nodes(runs, (np.cumsum(size) - size)[row] + offset), row, offset


def _spans(doc: pa.Array, start: np.ndarray) -> pa.Table:
    """Runs of windows that follow each other in one document, from single windows in order."""
    ids = doc.to_numpy()
    first = np.flatnonzero((np.diff(start, prepend=-9) != 1) | np.diff(ids, prepend=ids[:1] - 1).astype(bool))
    n = np.diff(np.append(first, len(start)))
    return pa.table({"doc_id": ids[first], "start": start[first].astype(np.int32), "n": n.astype(np.int32)})


def repeated_windows(spark: SparkSession, docs: DataFrame, kind: Repeats) -> DataFrame:
    """(doc_id, start, n): runs of n repeated windows; a run may come in pieces."""
    docs = docs.where("doc_id IS NOT NULL")
    anchored = _anchored(docs, kind)
    # Written before the join, so that Spark can split an anchor that holds many of the rows.
    twice = landed(spark, anchored.groupBy("anchor").count().where("count > 1").select("anchor"), "repeat-anchors")
    candidates = landed(spark, anchored.join(twice, "anchor", "left_semi"), "repeat-candidates")
    distinct = landed(spark, candidates.groupBy("anchor", "unit").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.first("n").alias("n"), F.count("*").alias("copies")), "repeat-units")
    copied = distinct.where("copies > 1").select("anchor", "unit", "first")
    copies = candidates.join(copied, ["anchor", "unit"])
    if kind.earlier:
        copies = copies.where(F.struct("doc_id", "start") != F.col("first"))
    shared = landed(spark, distinct.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.sum("n").alias("windows")).where("kinds > 1"), "shared-anchors")
    open_units = distinct.join(shared, "anchor").select(
        "anchor", "first.*", "n", (F.col("windows") > HOT_WINDOWS).alias("hot"))
    cut = landed(spark, _cut(docs, open_units, kind), "repeat-texts")
    total = cut.where("NOT hot").agg(F.sum("n")).first()[0] or 0

    def compare(table: pa.Table) -> pa.Table:
        node, row, offset = _window_table(table, kind)
        doc, at = table.column("doc_id").to_numpy()[row], table.column("start").to_numpy()[row] + offset
        order = np.lexsort((at, doc, node))
        same = node[order][1:] == node[order][:-1]
        repeats = np.zeros(len(order), bool)
        repeats[1:] = same
        if not kind.earlier:
            repeats[:-1] |= same
        chosen = order[repeats]
        chosen = chosen[np.lexsort((at[chosen], doc[chosen]))]
        return _spans(pa.array(doc[chosen]), at[chosen])

    groups = F.pmod(F.xxhash64("anchor"), F.lit(total // GROUP_WINDOWS * 2 + 1))
    compared = cut.where("NOT hot").groupBy(groups.alias("g")).applyInArrow(
        compare, "doc_id long, start int, n int")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            size = n + kind.width - 1
            runs = wide(np.frombuffer(b"".join(batch.column("codes").to_pylist()), kind.dtype))
            name = windows(runs, kind.width)[(np.cumsum(size) - size)[row] + offset]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                 pa.array((batch.column("start").to_numpy()[row] + offset).astype(np.int32))], ["name", "doc_id", "start"])

    spelled = cut.where("hot").mapInArrow(spell, "name long, doc_id long, start int")
    named = landed(spark, spelled.groupBy("name").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("c")).where("c > 1"), "hot-windows")
    hot = spelled.join(named, "name")
    if kind.earlier:
        hot = hot.where(F.struct("doc_id", "start") != F.col("first"))
    return copies.select("doc_id", "start", "n").unionByName(compared).unionByName(
        hot.select("doc_id", "start", F.lit(1).alias("n")))


def covered(starts: np.ndarray, counts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of `size` codes lie in a repeated window."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.minimum(starts, size), 1)
    np.add.at(edge, np.minimum(starts.astype(np.int64) + counts + width - 1, size), -1)
    return np.cumsum(edge)[:-1] > 0


def without_repeats(spark: SparkSession, docs: DataFrame, kind: Repeats,
                    keep: Callable[[pa.Array, list[np.ndarray | None]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply `keep` to the texts and, per text, its repeated (start, n) runs; adds its columns to doc_id."""
    runs = repeated_windows(spark, docs, kind).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "n")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, 1):
                found = [(x.values.field(0).to_numpy(), x.values.field(1).to_numpy()) if x.is_valid else None
                         for x in batch.column(2)]
                kept = keep(batch.column(1), found)
                yield pa.RecordBatch.from_arrays([batch.column(0), *kept.columns], ["doc_id", *kept.schema.names])

    return docs.select("doc_id", "text").join(runs, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "text", "runs").mapInArrow(remove, f"doc_id long, {schema}")

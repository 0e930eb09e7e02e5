"""Word splitting and fingerprints shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters.
The NumPy helpers work on a whole Arrow batch of texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.session import new_run_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE_CHARS = " \t\n\x0b\x0c\r"

MIX = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words(text: Column) -> Column:
    """The words of a text as an array; NULL gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def landed(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal low bits mean equal values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch in one array, and the n + 1 offsets of its texts; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a batch of texts: 64-bit fingerprints, byte spans and the first word of each text."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        raw, self.offsets = text_bytes(texts)
        self.raw = raw
        inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        if len(self.start) == 0:
            self.hash = np.zeros(0, np.uint64)
            return
        length = self.end - self.start
        letters = np.flatnonzero(inside)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(length) - length, length)
        powers = np.cumprod(np.full(int(length.max()), MIX))
        values = BYTE_VALUES[LOWER[raw[letters]] if lower else raw[letters]] * powers[place]
        self.hash = mixed(np.add.reduceat(values, np.cumsum(length) - length) + length.astype(np.uint64))


def windows(ranks: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of all runs of `width` values, by doubling.

    The name of a run of 2h values is made from the names of its two halves, h apart,
    so a width of w takes about log2(w) passes.
    """
    if len(ranks) < width:
        return np.zeros(0, np.uint64)
    h, have = ranks, 1
    while have < width:
        step = min(have, width - have)
        h = mixed(h[:-step] * MIX + np.uint64(have)) + h[step:] * np.uint64(0xD6E8FEB86659FD93)
        have += step
    return mixed(h)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of `width` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values

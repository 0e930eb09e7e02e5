"""Removing long repeated byte strings, wherever else they occur, by prefix doubling."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from surveyloom.llm.repeats import Repeats, covered, without_repeats
from surveyloom.llm.tokens import text_bytes, windows
from surveyloom.sources.tables import read_table

LENGTH = 200


def doubled_ranks(length: int):
    """Ranks of strings of `length` bytes, from the ranks of their halves at growing offsets."""
    return lambda codes, at: windows(codes, length)[at]


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes of any `length`-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept (the bytes left, which may
    cut a character) and kept_sha256.  All copies go, the first too.  Strings never cross documents.
    A NULL text is empty.  Rows that share a doc_id should hold one text; they count as copies.
    A NULL doc_id is returned unchanged.

    Positions start with the ranks of short strings.  Those whose rank is unique drop out, the rest get the
    rank of a string made of two shorter ones, until the strings are `length` bytes long.
    """
    kind = Repeats(text_bytes, length, max(1, length * 64 // 200), False, doubled_ranks(length), np.uint8)

    def keep(texts: pa.Array, runs: list) -> pa.RecordBatch:
        raw, offsets = text_bytes(texts)
        rows = []
        for i, found in enumerate(runs):
            text = raw[offsets[i]:offsets[i + 1]]
            if found is None:
                rows.append((len(text), 0, 0, text.tobytes()))
                continue
            gone = covered(*found, length, len(text))
            rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                         text[~gone].tobytes()))
        total, removed, spans, kept = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
            ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return without_repeats(spark, docs, kind, keep,
                           "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts of every document and the fingerprint of what is left without repeated strings."""
    return remove_repeated_bytes(spark, read_table(spark, folder, "documents")).drop("kept")

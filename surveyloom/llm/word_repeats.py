"""Removing word sequences that an earlier place in the corpus already has, found with suffix trees."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from surveyloom.llm.repeats import Repeats, covered, without_repeats
from surveyloom.llm.tokens import Words
from surveyloom.sources.tables import read_table

LENGTH = 20


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hash, words.first


def deep_nodes(length: int):
    """Numbers the suffixes at given places by the node at depth `length` above their leaves.

    The suffixes are put in order, as the leaves of a suffix tree are.  Two neighbours hang from one node
    of that depth if they share their first `length` words.
    """

    def number(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        order = np.argsort(codes[at], kind="stable")
        shared = np.zeros(len(at), np.int64)
        # Branch depth by depth: a group of suffixes with a common prefix splits where the next words differ.
        for depth in range(length):
            if depth:
                order = order[np.lexsort((codes[at[order] + depth], shared[order]))]
            word = codes[at[order] + depth]
            split = np.ones(len(order), bool)
            split[1:] = (word[1:] != word[:-1]) | (np.diff(shared[order]) != 0)
            branch = np.cumsum(split) - 1
            size = np.bincount(branch) if len(branch) else branch
            shared[order] = branch + depth * len(at)
            leaf = size[branch] == 1
            shared[order[leaf]] = -1 - order[leaf]
            order = order[~leaf]
        return shared

    return number


def remove_repeated_words(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the words of any run of `length` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same one, so the first of all copies stays.
    Returns doc_id, n_words, n_removed, kept (the words left, joined by single spaces) and kept_sha256.
    Runs never cross documents.  A NULL text has no words.  Rows that share a doc_id should hold one text.
    A NULL doc_id is returned unchanged.

    Suffixes are dealt to groups by a run of words they share; groups that would be too large for a task are
    counted by full-length prefix instead.  Each group's tree is grown down to `length` words.
    """
    kind = Repeats(word_codes, length, max(1, length * 2 // 5), True, deep_nodes(length))

    def keep(texts: pa.Array, runs: list) -> pa.RecordBatch:
        words = Words(texts)
        rows = []
        for i, found in enumerate(runs):
            a, b = words.first[i], words.first[i + 1]
            gone = covered(*found, length, b - a) if found else np.zeros(b - a, bool)
            start, end = words.start[a:b][~gone], words.end[a:b][~gone]
            if len(start):
                raw = words.raw[start[0]:end[-1]]
                edge = np.zeros(len(raw) + 1, np.int8)
                edge[start - start[0]] += 1
                edge[end - start[0]] -= 1
                inside = np.cumsum(edge[:-1]).astype(bool)
                text = np.full(int(inside.sum()) + len(start) - 1, 32, np.uint8)
                place = np.arange(int(inside.sum())) + np.repeat(np.arange(len(start)), end - start)
                text[place] = raw[inside]
                kept = text.tobytes()
            else:
                kept = b""
            rows.append((int(b - a), int(gone.sum()), kept))
        total, removed, kept = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept])], ["n_words", "n_removed", "kept", "kept_sha256"])

    return without_repeats(spark, docs, kind, keep, "n_words long, n_removed long, kept string, kept_sha256 string")


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and the fingerprint of what is left without repeated passages."""
    return remove_repeated_words(spark, read_table(spark, folder, "documents")).drop("kept")

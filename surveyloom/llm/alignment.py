"""Which tokens of two tokenizers stand for each other: tokens that end at the same byte are linked, and links are counted.

The links are kept as an inverted index.  For each pair of token ids, a compressed bitmap holds the documents in which
the pair is linked, and further planes hold the binary digits of how often.  Counting a pair means counting bits, and its
count then goes back to the documents in its bitmaps.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.repeats import batches_of
from surveyloom.llm.tokens import landed
from surveyloom.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
# A block of documents is indexed once it holds this many links or documents; places in a block are 16-bit numbers.
BLOCK_LINKS, BLOCK_DOCS = 4_000_000, 1 << 16
# Bitmaps with fewer documents are written as a list of places.
DENSE = 1 << 12
PAIR = 1 << 32


class Vocabulary:
    """The bytes of every token, and its id in decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.length = np.array([len(t) for t in tokens], np.int64)
        # Seven digits and room for the mark that follows a number; unused places are 0.
        self.digits = np.array([f"{i:>7} " for i in range(len(tokens))], "S8").view(np.uint8).reshape(-1, 8)
        self.digits = np.where(self.digits == 32, 0, self.digits).astype(np.uint8)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """A byte-level vocabulary, in which each byte is spelled as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as f:
        described = json.load(f)
    special = {t["content"] for t in described.get("added_tokens", ())}
    ids = described["model"]["vocab"]
    ranks = {bytes(byte[c] for c in token): i for token, i in ids.items() if token not in special}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), Vocabulary(tokens)


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """A vocabulary of pieces, of which some stand for single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, Vocabulary([bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                              else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)])


def joined(ids: list) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and the n + 1 offsets of the texts."""
    return np.concatenate([np.zeros(0, np.int64), *[np.asarray(x, np.int64) for x in ids]]), np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64))


class Aligned:
    """A batch of texts, with a space before each, as tokens of both vocabularies, linked where they end together.

    Texts that are empty, or that a vocabulary can't spell back byte for byte, have no tokens.
    """

    def __init__(self, texts: list[str | None], folder: str):
        bytes_model, a = byte_tokenizer(os.path.join(folder, BYTE_FILE))
        pieces_model, b = piece_tokenizer(os.path.join(folder, PIECE_FILE))
        texts = [t or "" for t in texts]
        a_ids = [bytes_model.encode_to_numpy(" " + t, disallowed_special=()) if t else () for t in texts]
        b_ids = pieces_model.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join([v.tokens[k] for k in ids]) != whole for v, ids in ((a, a_ids[i]), (b, b_ids[i]))):
                a_ids[i] = b_ids[i] = ()
        self.a, self.a_first = joined(a_ids)
        self.b, self.b_first = joined(b_ids)
        a_end, b_end = np.cumsum(a.length[self.a]), np.cumsum(b.length[self.b])
        size = int(a_end[-1]) + 1 if len(a_end) else 1
        ends = np.zeros((2, size), bool)
        ends[0, a_end], ends[1, b_end] = True, True
        # The last tokens of the groups.  Groups never cross texts, which end in both vocabularies.
        self.a_last, self.b_last = ends[1, a_end], ends[0, b_end]
        self.first = np.append(0, np.cumsum(self.a_last))[self.a_first]
        self.vocabularies = a, b

    def pairs(self) -> np.ndarray:
        """The linked ids, in order."""
        return self.a[self.a_last] * PAIR + self.b[self.b_last]

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; '' for texts without tokens."""
        a_to, b_to = np.append(0, np.flatnonzero(self.a_last) + 1), np.append(0, np.flatnonzero(self.b_last) + 1)
        a_group = np.cumsum(self.a_last) - self.a_last
        b_group = np.cumsum(self.b_last) - self.b_last
        spelled = np.zeros((len(self.a) + len(self.b), 8), np.uint8)
        for ids, at, last, mark, v in (
                (self.a, np.arange(len(self.a)) + b_to[a_group], self.a_last, b"|", self.vocabularies[0]),
                (self.b, np.arange(len(self.b)) + a_to[b_group + 1], self.b_last, b";", self.vocabularies[1])):
            rows = v.digits[ids]
            rows[:, -1] = np.where(last, mark[0], b","[0])
            spelled[at] = rows
        first = self.a_first + self.b_first
        spelled[first[1:][first[1:] > first[:-1]] - 1, -1] = 0
        used = spelled != 0
        text = spelled[used].tobytes()
        to = np.append(0, np.cumsum(used.sum(axis=1)))[first]
        return [hashlib.sha256(text[x:y]).hexdigest() if y > x else "" for x, y in zip(to, to[1:])]


def write_bitmaps(group: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """One compressed bitmap per group: first row, number of bits and bytes.  Rows come sorted by group and place."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    n = np.diff(np.append(first, len(group)))
    parts, at = [], 0
    size = 2 * n
    for k in np.flatnonzero(n >= DENSE):
        bits = np.zeros(BLOCK_DOCS, bool)
        bits[place[first[k]:first[k] + n[k]]] = True
        parts += [place[at:first[k]].tobytes(), np.packbits(bits).tobytes()]
        at, size[k] = first[k] + n[k], BLOCK_DOCS // 8
    parts.append(place[at:].tobytes())
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    return first, n, pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(parts))])


def read_bitmap(n: int, data: memoryview) -> np.ndarray:
    """The places whose bits are set."""
    if n < DENSE:
        return np.frombuffer(data, np.uint16)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))


def index_rows(pair: np.ndarray, place: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
    """Bitmaps of a block's links: plane 0 has a pair's documents; plane k has binary digit k - 1 of their further links."""
    order = np.lexsort((place, pair))
    pair, place = pair[order], place[order]
    first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    further = np.diff(np.append(first, len(pair))) - 1
    pair, place = pair[first], place[first].astype(np.uint16)
    digits = [further >> k & 1 > 0 for k in range(int(further.max(initial=0)).bit_length())]
    for plane, chosen in enumerate([np.ones(len(pair), bool), *digits]):
        start, n, bitmap = write_bitmaps(pair[chosen], place[chosen])
        yield pa.RecordBatch.from_pydict({
            "block": np.full(len(n), block), "pair": pair[chosen][start], "plane": np.full(len(n), plane, np.int32), "n": n,
            "bitmap": bitmap})


def aligned(spark: SparkSession, docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Token counts and groups of every document, with its block and place there; and the index of all links."""
    kind = dict(docs.dtypes)["doc_id"]
    fields = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, block long, place int, pair long, plane int, n long, bitmap binary"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in schema], schema=schema)

        # Blocks are numbered by task, so a task that is run again gives the same ones.
        block, place, pairs, places, held = TaskContext.get().partitionId() << 32, 0, [], [], 0
        schema = None
        for whole in batches:
            schema = schema or pa.schema([
                ("doc_id", whole.schema.field(0).type), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                ("groups_sha256", pa.string()), ("block", pa.int64()), ("place", pa.int32()), ("pair", pa.int64()),
                ("plane", pa.int32()), ("n", pa.int64()), ("bitmap", pa.binary())])
            for batch in batches_of(whole, 1):
                if held > BLOCK_LINKS or place + batch.num_rows > BLOCK_DOCS:
                    yield from map(full, index_rows(np.concatenate(pairs), np.concatenate(places), block))
                    block, place, pairs, places, held = block + 1, 0, [], [], 0
                found = Aligned(batch.column(1).to_pylist(), folder)
                here = np.arange(place, place + batch.num_rows)
                pairs.append(found.pairs())
                places.append(np.repeat(here, np.diff(found.first)))
                held += len(pairs[-1])
                yield full(pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0), "n_a": np.diff(found.a_first), "n_b": np.diff(found.b_first), "n_groups": np.diff(found.first),
                    "groups_sha256": found.digests(), "block": np.full(len(here), block), "place": here}))
                place += batch.num_rows
        if held:
            yield from map(full, index_rows(np.concatenate(pairs), np.concatenate(places), block))

    both = landed(spark, docs.select("doc_id", "text").mapInArrow(link, fields), "token-links")
    return (both.where("pair IS NULL").select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "block", "place"),
            both.where("pair IS NOT NULL").select("block", "pair", "plane", "n", "bitmap"))


def pair_counts(index: DataFrame) -> DataFrame:
    """pair, a, b, documents, links, and whether no other pair of the same b has more links."""
    digit = F.pow(2.0, F.greatest(F.col("plane") - 1, F.lit(0))).cast("long")
    counts = index.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("documents"), F.sum(F.col("n") * digit).alias("links"))
    counts = counts.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(PAIR - 1).alias("b"), "documents", "links")
    most = counts.groupBy(F.col("b").alias("of")).agg(F.max("links").alias("most"))
    return counts.join(most, F.col("b") == F.col("of")).select("pair", "a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def align(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every document.

    `folder` holds the two vocabularies (default: the environment variable TOKENIZER_DIR), at the same path on
    every executor.  Texts are read whole.  NULL and empty texts, and those that a vocabulary changes, have
    no tokens.  Repeated rows are documents of their own.  An empty table gives no rows.
    """
    documents, index = aligned(spark, docs, folder or os.environ["TOKENIZER_DIR"])
    scored = index.join(pair_counts(index).select("pair", "links", "best"), "pair").select("block", "plane", "n", "bitmap", "links", "best")

    def gather(postings: pa.Table) -> pa.Table:
        """Sums of a block's documents over their links."""
        best, total = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
        columns = (postings.column(c).to_pylist() for c in ("plane", "n", "links", "best"))
        for bitmap, plane, n, links, top in zip(postings.column("bitmap"), *columns):
            at, times = read_bitmap(n, bitmap.as_buffer()), 1 << max(plane - 1, 0)
            total[at] += links * times
            if top:
                best[at] += times
        place = np.flatnonzero(total)
        return pa.table({"of_block": np.full(len(place), postings.column("block")[0].as_py()), "of_place": place.astype(np.int32),
                         "n_best": best[place], "count_sum": total[place]})

    sums = scored.groupBy("block").applyInArrow(gather, "of_block long, of_place int, n_best long, count_sum long")
    return documents.join(sums, (F.col("block") == F.col("of_block")) & (F.col("place") == F.col("of_place")), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align(spark, read_table(spark, folder, "documents"))

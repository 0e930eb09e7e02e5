"""Token alignment against a plain loop over the tokens, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from surveyloom.llm import alignment

TEXTS = [
    "The cat sat on the mat, unbelievably.", "The cat sat on the mat, unbelievably.", None, "", " ", "\n\t  x ", "naïve Äpfel, 猫が好き 😀!",
    "a piece mark ▁ is lost", "<|endoftext|> and <s> are text", "the the the the the cat", "x" * 3000, "don't  stop\r\n\r\nnow 12345", "\u0000null",
]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def groups(text: str | None) -> tuple[list, list, list]:
    """Tokens of both vocabularies and the groups between their common ends."""
    a_model = Tokenizer.from_file(os.path.join(folder(), alignment.BYTE_FILE))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder(), alignment.PIECE_FILE))
    if not text:
        return [], [], []
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    a_bytes = [alignment.byte_tokenizer(os.path.join(folder(), alignment.BYTE_FILE))[1].tokens[i] for i in a]
    b_bytes = [alignment.piece_tokenizer(os.path.join(folder(), alignment.PIECE_FILE))[1].tokens[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], [], []
    ends = [{sum(map(len, x[:k + 1])): k + 1 for k in range(len(x))} for x in (a_bytes, b_bytes)]
    found, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        found.append((a[i:ends[0][end]], b[j:ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return a, b, found


def test_matches_a_plain_loop(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links string").coalesce(1)
    known = [groups(t) for t in TEXTS]
    links = Counter((x[-1], y[-1]) for *_, found in known for x, y in found)
    most = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    got = {r.doc_id: r for r in alignment.align(spark, docs).collect()}
    for i, (a, b, found) in enumerate(known):
        mine = [(x[-1], y[-1]) for x, y in found]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        assert tuple(got[i]) == (
            i, len(a), len(b), len(found), len(mine), sum(links[p] == most[p[1]] for p in mine), sum(links[p] for p in mine),
            hashlib.sha256(text.encode()).hexdigest() if text else ""), TEXTS[i]


def test_index_counts_documents_and_links(spark):
    docs = spark.createDataFrame([(i, "cat " * (i + 1)) for i in range(6)], "doc_id long, text string")
    _, index = alignment.aligned(spark, docs, folder())
    top = max(alignment.pair_counts(index).collect(), key=lambda r: r.links)
    assert (top.documents, top.links) == (6, 1 + 2 + 3 + 4 + 5 + 6)


def test_bitmaps_round_trip():
    # One group above and one below the size from which bits are written, and one of a single place.
    places = [np.arange(0, 20_000, 2), np.array([5, 7, 65_535]), np.array([0])]
    group = np.repeat([3, 8, 9], [len(p) for p in places])
    _, n, data = alignment.write_bitmaps(group, np.concatenate(places).astype(np.uint16))
    for size, bits, want in zip(n, data, places):
        assert alignment.read_bitmap(size, bits.as_buffer()).tolist() == want.tolist()
    assert len(data[0].as_buffer()) == alignment.BLOCK_DOCS // 8


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "x"), (1, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in alignment.align(spark, docs).collect()) == [(0, 0, 0), (1, 1, 2), (1, 1, 2)]
    assert alignment.align(spark, docs.limit(0)).collect() == []

"""Main text of web pages, found by the text and punctuation that each tag path carries."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|template|noscript|svg|textarea|select|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote opens a value only after an equals sign.
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.I | re.S)
SPACES = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?¿¡…。，、；：！？]")
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
BOILERPLATE_TAGS = frozenset("head nav header footer aside button dialog menu".split())
BOILERPLATE_LABEL = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|sidebar|side-bar|footer|masthead|cookies?|consent"
    r"|notice|popup|modal|share|social|related|newsletter|subscribe|breadcrumbs?|widget|complementary|contentinfo|search)(?:$|[^a-z])", re.I)
COMMENT_LABEL = re.compile(r"(?:^|[^a-z])(?:comments?|replies|disqus)(?:$|[^a-z])", re.I)
# Names that say what an element has or allows, not what it is.
SETTING = re.compile(r"^(?:has|with|without|no|is|show|hide)[-_]|[-_](?:enabled|disabled|open|closed|on|off)$", re.I)
# Whether a marked element is always left out, or only unless it holds the article.
SURE, DOUBT = "sure", "doubt"
# Blocks of a tag path are links if more than this share of the path's text is.
MAX_LINK_SHARE = 0.8
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address hr center details summary fieldset caption form".split()) | BOILERPLATE_TAGS
CONTAINERS = frozenset("html body article main section div td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A start tag on the left ends an open element on the right, as in pages that leave out end tags.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}


class Block(NamedTuple):
    """A run of text between block elements."""

    path: tuple[str, ...]
    containers: tuple[int, ...]
    marks: tuple[tuple[int, str], ...]
    text: str
    linked: int


def mark(tag: str, attributes: str) -> str | None:
    """Whether an element is boilerplate by its tag, class, id or role."""
    if tag in BOILERPLATE_TAGS:
        return SURE
    names = [n for value in LABELS.findall(attributes) for n in value.strip("\"'").split() if not SETTING.search(n)] if attributes else []
    if tag in ("html", "body") or not names:
        return DOUBT if tag == "form" else None
    if any(map(COMMENT_LABEL.search, names)):
        return SURE
    return DOUBT if tag == "form" or any(map(BOILERPLATE_LABEL.search, names)) else None


def text_blocks(page: str) -> Iterator[Block]:
    """The text of every block with its tag path, the numbers of the containers around it, and those of marked elements."""
    stack: list[tuple[str, int, tuple, bool]] = []  # tag, number, marked elements around and including it, whether in a link
    number, at, parts, where, linked = 0, 0, [], [], 0

    def block():
        nonlocal linked
        text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield Block(tuple(e[0] for e in where), tuple(e[1] for e in where if e[0] in CONTAINERS), where[-1][2] if where else (), text, linked)
        linked = 0

    for m in TOKEN.finditer(page + "<hr>"):
        piece, at = page[at:m.start()], m.end()
        if piece and not any(kind == SURE for _, kind in (stack[-1][2] if stack else ())):
            if not parts or not "".join(parts).strip():
                where = list(stack)
            parts.append(piece)
            linked += len(piece.strip()) if stack and stack[-1][3] else 0
        tag = (m[3] or "").lower()
        if tag in ("br", "wbr", "img"):
            parts.append(" " if tag != "wbr" else "")
        if tag in BLOCKS:
            yield from block()
        if not tag or tag in VOID:
            continue
        if m[2]:
            known = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if known is not None:
                del stack[known:]
            continue
        if tag in BLOCKS:
            ends = {"p"} | IMPLIED_END.get(tag, set())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINERS or stack[i][0] in ("ul", "ol", "table"):
                    break
        number += 1
        kind = mark(tag, m[4])
        around = stack[-1][2] if stack else ()
        stack.append((tag, number, (*around, (number, kind)) if kind else around, tag == "a" or bool(stack) and stack[-1][3]))


def without_boilerplate(blocks: list[Block]) -> list[Block]:
    """The blocks outside marked elements.

    An element in doubt doesn't count as marked if it holds most of the page's sentences: of those in <article> and <main>
    elements, or of all if there are none.
    """
    core = [b for b in blocks if "article" in b.path or "main" in b.path] or blocks
    held, total = Counter(), 0
    for b in core:
        size = max(len(b.text) - b.linked, 0) * (1 + len(PUNCTUATION.findall(b.text)))
        total += size
        for number, _ in b.marks:
            held[number] += size
    return [b for b in blocks if all(2 * held[number] > total for number, _ in b.marks)]


def main_text(page: str | None) -> str:
    """The article of one page, one line per block.

    Text length and punctuation are summed per tag path and divided by the path's nodes.  Both ratios
    are smoothed over neighbouring nodes and multiplied; nodes at or above half the mean
    are content.  The smallest container that holds all of them and the headings before them is the article,
    or the <article> or <main> element around it.  Its blocks are returned, short parts and last lines too, but for tag
    paths below the threshold whose text is nearly all links: menus without a name.
    """
    blocks = without_boilerplate(list(text_blocks(page or "")))
    if len(blocks) < 2:
        return "\n".join(b.text for b in blocks)
    number = {}
    path = np.array([number.setdefault(b.path, len(number)) for b in blocks])
    length = np.array([len(b.text) for b in blocks], float)
    marks = np.array([len(PUNCTUATION.findall(b.text)) for b in blocks], float)
    nodes = np.bincount(path)
    score, plain = np.ones(len(blocks)), np.ones(len(blocks))
    for feature in (length, marks + 1):
        ratio = (np.bincount(path, feature) / nodes)[path]
        plain *= ratio
        ratio = np.pad(ratio, 1, "edge")
        score *= (ratio[:-2] + 2 * ratio[1:-1] + ratio[2:]) / 4
    links = (np.bincount(path, [b.linked for b in blocks]) / np.bincount(path, length))[path] > MAX_LINK_SHARE
    menu = links & (plain < score.mean() / 2) & (nodes[path] > 1)
    content = (score >= score.mean() / 2) & ~menu
    if not content.any():
        return "\n".join(b.text for b in blocks)
    last = np.flatnonzero(content)[-1]
    wanted = [set(b.containers) for i, b in enumerate(blocks) if content[i] or i < last and not HEADINGS.isdisjoint(b.path)]
    article = max(set.intersection(*wanted), default=None)
    containers = zip((t for t in blocks[last].path if t in CONTAINERS), blocks[last].containers)
    article = max([n for t, n in containers if t in ("article", "main") and n <= (article or 0)], default=article)
    return "\n".join(b.text for b, gone in zip(blocks, menu) if not gone and (article is None or article in b.containers))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page; a NULL or empty page has an empty text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["page_id", "url", "text"])

    chosen = pages.select("page_id", "url", "html")
    types = dict(chosen.dtypes)
    return chosen.mapInArrow(texts, f"page_id {types['page_id']}, url {types['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))

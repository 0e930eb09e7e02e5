"""Main text of pages made up for the test: articles inside elements with misleading names, and unnamed menus."""

from __future__ import annotations

import pytest

from surveyloom.llm.extraction import main_text

LINES = [f"Paragraph {i}, which is long enough, and has its marks; it goes on." for i in range(6)]
ARTICLE = "".join(f"<p>{x}</p>" for x in LINES)
MENU = "<ul>" + "".join(f"<li><a href='/x{i}'>Topic {i}</a></li>" for i in range(8)) + "</ul>"
COMMENTS = "".join(f"<p>I think so too, number {i}, and more of it, really.</p>" for i in range(40))
SAME = {
    "wrapper with a sidebar": f'<div class="site-content has-sidebar"><article>{ARTICLE}</article><div class="sidebar">{MENU}<p>Buy, now.</p></div></div>',
    "setting in a name": f'<div class="post related-posts-enabled">{ARTICLE}</div>',
    "page in a form": f"<form action=x>{ARTICLE}<footer>The end.</footer></form>",
    "article in a widget": f'<div class="widget-area">{ARTICLE}</div><div class=ads>Buy, now. Yes, buy.</div>',
    "small form": f"<article>{ARTICLE}<form>Your mail, please.<input></form></article>",
    "long comments": f"<article>{ARTICLE}</article><div id=comments>{COMMENTS}</div>",
    "comments in the post": f'<div class="post-wrap comments-open">{ARTICLE}<div class="comments-area">{COMMENTS}</div></div>',
    "unnamed menu": f"<div>{MENU}<div>{ARTICLE}</div></div>",
    "menu in the article": f"<article>{MENU}{ARTICLE}</article>",
}


def page(body: str) -> str:
    return f"<html><head><title>T</title></head><body><nav>Home</nav>{body}<footer>(c)</footer></body></html>"


@pytest.mark.parametrize("name", SAME)
def test_article_survives_its_surroundings(name):
    assert main_text(page(SAME[name])).split("\n") == LINES


@pytest.mark.parametrize("last,text", [
    ("<p title=it's>First part, don't lose it.</p>", "First part, don't lose it."),
    ("<p data-x='a>b' title = \"c>d\">Signs in values.</p>", "Signs in values."),
    ("<p><a href=x>The whole report, with all its tables.</a></p>", "The whole report, with all its tables."),
])
def test_last_paragraph_stays(last, text):
    assert main_text(page(f"<article>{ARTICLE}{last}</article>")).split("\n") == [*LINES, text]


def test_short_article_beside_a_longer_advert():
    assert main_text(page("<div class=ad>Buy, now. It is cheap, and good; buy, buy!</div><article><h1>Rain</h1><p>It rains.</article>")) == "Rain\nIt rains."


def test_broken_markup_ends():
    for text in ("<p " + 'a="b" ' * 5000, "<" * 5000, "<p title=\"" * 2000, "<a href='" + "x" * 100_000):
        assert isinstance(main_text(text), str)

"""Unusual and broken markup keeps its text and is read in linear time.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from tailwag.llm import page_text

STORY = "The mill stands by the river and turns all day. " * 6


@pytest.fixture(scope="module")
def main_text(spark):
    tree = page_text.train_tree(spark)
    return lambda page: " ".join(t for t, f in page_text.text_blocks(page) if page_text.is_main(tree, f))


@pytest.mark.parametrize("markup,want", [
    ("<header class='entry-header'><h1>Old mills</h1></header><p>{}</p>", "Old mills {}"),
    ("<h2 id='related-work'>Related work</h2><p>{}</p>", "Related work {}"),
    ("<section id='search-trees'><h2>Search trees</h2><p>{}</p></section>", "Search trees {}"),
    ("<p title=John's>{}</p><p>It's John's mill.</p><p>And the last.</p>", "{} It's John's mill. And the last."),
    ("<p data-x='a > b'>{}</p><!-- <p>old</p> -->", "{}"),
    ("<p>{}</p><textarea><p>draft</p></textarea><p>The end.", "{} The end."),
])
def test_article_text_stays(main_text, markup, want):
    assert main_text(f"<body><article>{markup.format(STORY)}</article></body>") == want.format(STORY.strip())


@pytest.mark.parametrize("piece", ['<a "', "<a ", '<a ="', "<a ='>", "<a ='\">", "<!--", "<script", "<script>", "</", "<", "<p class='"])
def test_long_broken_pages_take_seconds(piece):
    start = time.monotonic()
    page_text.text_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 30

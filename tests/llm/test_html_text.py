"""Titles around and inside articles, and broken markup. The pages are made up for the tests."""

import time

import pytest

from cardlens.llm.html_text import main_text

STORY = "<p>Rain fell, then it stopped.</p><p>Later, much later, it fell again.</p>"
SAID = "Rain fell, then it stopped.\nLater, much later, it fell again."


@pytest.mark.parametrize(("page", "text"), [
    (f"<main><h1>Title</h1><article>{STORY}</article></main>", f"Title\n{SAID}"),
    (f"<main><div><h1>Title</h1><p>Lead.</p></div><div><article>{STORY}</article></div></main>", f"Title\nLead.\n{SAID}"),
    (f"<article><header><h1>Title</h1><p>Lead.</p></header>{STORY}</article>", f"Title\nLead.\n{SAID}"),
    (f"<header>Site</header><main><header class='masthead'>Brand</header><article>{STORY}</article></main><footer>End</footer>", SAID),
    (f"<main><article>{STORY}</article><article><p>Another one, short.</p></article><ul><li><a>More</a></li></ul></main>", SAID),
    (f"<div><article>{STORY}</article><p>Beside.</p></div>", SAID),
    ("<article><ul><li>one, two<li><b>three<ul><li>four</ul><li>five</ul></article>", "one, two\nthree\nfour\nfive"),
    (f"<article>{STORY}</article><!-- <p>never closed, though</p>", SAID),
    ("a < b, no tag", "a < b, no tag"),
])
def test_what_belongs_to_the_article(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<span>", "<span><li>x", "<li><span>x", "<b ", "<!", "<!-- ", "<td>x<b>", "<p><i>x", '<a href="x>'])
def test_broken_markup_takes_linear_time(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    main_text("<span>" * 80_000 + piece * (500_000 // len(piece)) + ">")
    assert time.process_time() - start < 15

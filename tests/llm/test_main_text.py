"""Main text of pages without helpful names, with misleading ones, and of broken markup; all pages are made up."""

import time

import pytest

from meterlake.llm.html_text import main_text

PARAGRAPH = "A paragraph of the article, with many words, a comma or two and a full stop."
ARTICLE = f"<h1>Title</h1><p>{PARAGRAPH * 5}</p><p>Short <a href='/x'>link</a>.</p><p>{PARAGRAPH * 5}</p>"
TEXT = f"Title {PARAGRAPH * 5} Short link. {PARAGRAPH * 5}"
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Another story, number {i}</a></li>" for i in range(30)) + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div>",
        f"<div>{ARTICLE}<div>{LINKS}</div></div>",
        f"<a href='#c'>Skip to content</a><div class='content has-sidebar'>{ARTICLE}</div>",
        f"<div id='post-with-comments'>{ARTICLE}<div class='comments'>I disagree. So do I.</div></div>",
        f"<div class='cookie'>{PARAGRAPH * 40}</div><article>{ARTICLE}</article>",
        f"<nav>{LINKS}</nav><main><div class='widget'>{LINKS}</div>{ARTICLE}</main><footer>Imprint</footer>",
    ],
)
def test_text_without_menus(page):
    assert main_text(f"<html><body>{page}</body></html>") == TEXT


@pytest.mark.parametrize("broken", ["<a ' ", "<script ", '<div class="x ', "<!-", "<b>x", "</", "&#"])
def test_a_megabyte_of_broken_markup_takes_seconds(broken):
    start = time.time()
    main_text(broken * (1_000_000 // len(broken)))
    assert time.time() - start < 20

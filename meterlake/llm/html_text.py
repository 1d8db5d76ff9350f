"""Main text of web pages by composite text density.

The page is read once into a tree without what is never text: scripts, styles,
hidden parts and forms.  Every node gets its characters per tag, lowered where much
of the text is links.  The container whose children's densities have the largest sum
is the article.  The smallest density on its path up to the body is the threshold at
which text beside that path still belongs to the article; inside it, lists of links
below the threshold go.

Tags, roles and names that sound like menus, adverts or comments are further evidence:
such a part goes before densities are compared, unless the page's text lies in it.
"""

from __future__ import annotations

import html
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^<>]*+>.*?(?:</\1\s*>|$)"
    # The bound keeps broken markup from being read again and again from every later tag.
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'){0,400}+)>"
    r"|<[!?/][^<>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WORDS = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = set("body main article section div td blockquote center table tbody tr".split())
NEVER_BOILERPLATE = set("html body main article".split())
NEVER_TEXT = set("head form button select dialog object audio video canvas map".split())
BOILERPLATE_TAGS = set("nav footer aside menu".split())
BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "notification overlay pagination pager popup promo promoted related replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: So many links make a list of them, if most of its text is theirs.
LINK_LIST = 3
#: An opening tag of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _judge(tag: str, attributes: str, in_article: bool) -> str:
    """``never`` for parts without text to read, ``maybe`` for what sounds like boilerplate, or nothing."""
    if tag in NEVER_BOILERPLATE:
        return ""
    if tag in NEVER_TEXT:
        return "never"
    found = "maybe" if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article) else ""
    for name, value in NAMES.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and HIDDEN.search(value)):
            return "never"
        if name == "role" and value in BOILERPLATE_ROLES:
            found = "maybe"
        if name in ("class", "id") and not BOILERPLATE_NAMES.isdisjoint(WORDS.findall(value)):
            found = "maybe"
    return found


def _tree(page: str) -> tuple[list[list], list[tuple[int, str]], list[int]]:
    """Nodes as [tag, parent, characters, tags, link characters, link tags], parents first, (node, text) pieces, and the nodes that may be boilerplate."""
    nodes: list[list] = [["body", -1, 0, 0, 0, 0]]
    doubtful: list[int] = []
    pieces: list[tuple[int, str]] = []
    stack = [("body", 0, False, False)]  # tag, node, in an article, in a link
    skipped: list[str] = []  # open elements of a boilerplate part
    at = 0

    def text(until: int) -> None:
        if until > at and not skipped:
            piece = html.unescape(page[at:until])
            _, node, _, in_link = stack[-1]
            pieces.append((node, piece))
            n = len(" ".join(piece.split()))
            nodes[node][2] += n
            nodes[node][4] += n * in_link

    for token in TOKEN.finditer(page):
        text(token.start())
        at = token.end()
        closing, tag = token[2], token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if skipped:
            if closing:
                if tag in skipped:
                    while skipped.pop() != tag:
                        pass
                    continue
                if not any(tag == open_tag for open_tag, *_ in stack[1:]):
                    continue
                skipped.clear()  # the end of an outer element ends the part too
            else:
                if tag not in VOID and not token[4].endswith("/"):
                    if skipped[-1] in CLOSES.get(tag, ()):
                        skipped.pop()
                    skipped.append(tag)
                continue
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            if tag not in INLINE:
                pieces.append((stack[-1][1], "\n"))
            continue
        if tag in ("html", "body"):
            continue
        if tag not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                open_tag = stack[i][0]
                if open_tag == "p" and tag != "br" or open_tag in CLOSES.get(tag, ()):
                    del stack[i:]
                    break
                if open_tag in CONTAINERS or open_tag in ("ul", "ol", "dl"):
                    break
            pieces.append((stack[-1][1], "\n"))
        _, parent, in_article, in_link = stack[-1]
        if tag in VOID:
            nodes[parent][3] += 1
            continue
        verdict = _judge(tag, token[4], in_article)
        if verdict == "never":
            skipped.append(tag)
            continue
        if verdict:
            doubtful.append(len(nodes))
        is_link = tag == "a"
        nodes.append([tag, parent, 0, 1, 0, int(is_link)])
        if not token[4].endswith("/"):
            stack.append((tag, len(nodes) - 1, in_article or tag in ("article", "main"), in_link or is_link))
    text(len(page))
    return nodes, pieces, doubtful


def _boilerplate(nodes: list[list], doubtful: list[int]) -> list[bool]:
    """Which nodes lie in doubtful parts that do not hold the page's text.

    That is its article or main element, or where there is none with text, more than half of all text outside links.
    """
    suspected = set(doubtful)
    plain = [chars - links for _, _, chars, _, links, _ in nodes]
    article = [tag in ("article", "main") and i > 0 for i, (tag, *_) in enumerate(nodes)]
    for i in range(len(nodes) - 1, 0, -1):
        article[i] &= plain[i] > 0
        plain[nodes[i][1]] += plain[i]
        article[nodes[i][1]] |= article[i]
    cut = [False] * len(nodes)
    for i in range(1, len(nodes)):
        cut[i] = cut[nodes[i][1]] or (i in suspected and not article[i] and (article[0] or 2 * plain[i] <= plain[0]))
    return cut


def _densities(nodes: list[list]) -> list[float]:
    """Link-adjusted characters per tag of every node, over its whole subtree."""
    for node in reversed(nodes[1:]):
        above = nodes[node[1]]
        for k in (2, 3, 4, 5):
            above[k] += node[k]
    _, _, page_chars, _, page_links, _ = nodes[0]
    found = []
    for _, _, chars, tags, link_chars, link_tags in nodes:
        if not chars:
            found.append(0.0)
            continue
        tags, link_tags = max(tags, 1), max(link_tags, 1)
        plain = max(chars - link_chars, 1)
        base = math.log(chars / plain * link_chars + page_links / page_chars * chars + math.e)
        ratio = chars / max(link_chars, 1) * tags / link_tags
        found.append(max(0.0, chars / tags * math.log(max(ratio, 1.0)) / base))
    return found


def _article(page: str) -> str:
    nodes, pieces, doubtful = _tree(page)
    cut = _boilerplate(nodes, doubtful)
    for node, gone in zip(nodes, cut):
        if gone:
            node[2:] = 0, 0, 0, 0
    density = _densities(nodes)
    sums = [0.0] * len(nodes)
    for i in range(1, len(nodes)):
        sums[nodes[i][1]] += density[i]
    best = max((i for i, node in enumerate(nodes) if node[0] in CONTAINERS), key=lambda i: (sums[i], -i))
    path, i = {best}, best
    while i:
        i = nodes[i][1]
        path.add(i)
    threshold = min(density[i] for i in path)
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        tag, parent, chars, _, link_chars, link_tags = nodes[i]
        if i in path:
            continue
        if cut[i]:
            kept[i] = False
        elif parent == best:
            kept[i] = density[i] >= threshold or link_tags < LINK_LIST or 2 * link_chars < chars
        elif parent in path and parent != best:
            kept[i] = tag == "h1" or (density[i] >= threshold and 2 * link_chars < chars)
        else:
            kept[i] = kept[parent]
    return " ".join("".join(text for node, text in pieces if kept[node]).split())


def main_text(page: str | None) -> str:
    """The article of an HTML page as one line; empty for null, blank or text-free pages.

    Unclosed and misnested tags, comments and scripts are accepted.
    """
    return _article(page) if page else ""


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of text) for every row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Null
    html gives an empty text.  Repeated rows are extracted each on its own.
    """
    return pages.select("page_id", "url", _main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )

"""Extract the main text of web pages by tag-path ratios.

Text of one kind sits under one tag path: paragraphs under one, menu entries
under another. So the text is measured per root-to-leaf path, not per node:
how long and how punctuated the path's nodes are on average, and how much of
their text is links. The ratios are smoothed over neighbouring nodes, so that
a heading follows its paragraphs, and raised where the markup says that this is
the content (an `article` element). Paths below a threshold go.
Elements that declare themselves as something else, such as `nav`, `footer`,
a form or `class="ad"`, are left out from the start.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The share of the page's best path that a path needs to count as content.
THRESHOLD = 0.15
# What an article element adds to a path's score, in scores of the best path.
ARTICLE_BONUS = 1.0

# Elements that never hold main text.
ASIDE_TAGS = frozenset("aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object select svg template video".split())
# The same, said by a class, id or role.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog discussion disqus footer header login menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted "
    "promotion reactions related replies reply respond responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words before such a name that turn it into something else, as in "layout-with-sidebar".
_NEGATIONS = frozenset("has hide is js no non not show with without".split())
ARTICLE_TAGS = frozenset(("article", "main"))
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that a new one of the same kind ends, up to the element around them.
_ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_AROUND = frozenset("ul ol dl table tbody thead tfoot article section div body blockquote main".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|xmp)\b.*?(?:</(?P=raw)\s*+[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")


class Block(NamedTuple):
    path: str
    text: str
    link_chars: int
    in_article: bool


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        attribute, value = attribute.lower(), "".join(values)
        if attribute == "hidden" or (attribute == "aria-hidden" and value.lower() == "true") or (attribute == "style" and _NOT_SHOWN.search(value)):
            return True
        if attribute in ("class", "id", "role") and any(map(_names_aside, value.split())):
            return True
    return False


def _names_aside(name: str) -> bool:
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return bool(parts) and (parts[0] in ASIDE_NAMES or (parts[-1] in ASIDE_NAMES and _NEGATIONS.isdisjoint(parts)))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without those in aside elements.
    Works on broken markup: missing end tags, pages cut anywhere."""
    found: list[Block] = []
    open_: list[tuple[str, bool, bool, bool]] = []  # tag, aside, link, in article
    pieces: list[str] = []
    link_chars, at = 0, 0

    def end_block() -> None:
        nonlocal link_chars
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                found.append(Block("/".join(t for t, *_ in open_ if t not in INLINE_TAGS), text, link_chars, open_[-1][3] if open_ else False))
            pieces.clear()
        link_chars = 0

    def close(tags: tuple[str, ...], within: frozenset[str]) -> None:
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] in tags:
                del open_[i:]
                return
            if open_[i][0] in within:
                return

    for m in _MARKUP.finditer(page):
        if m.start() > at and not (open_ and open_[-1][1]):
            pieces.append(page[at : m.start()])
            if open_ and open_[-1][2]:
                link_chars += m.start() - at
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        inline = tag in INLINE_TAGS
        if tag in VOID_TAGS:
            if tag == "hr":
                end_block()
            elif tag == "br":
                pieces.append(" ")
            continue
        if not inline:
            end_block()
        if m["end"]:
            close((tag,), _AROUND if inline or tag == "p" else frozenset())
            continue
        if not inline:
            close(("p",), _AROUND)
            if tag in _ENDED_BY:
                close(_ENDED_BY[tag], _AROUND)
        _, aside, link, in_article = open_[-1] if open_ else ("", False, False, False)
        if not m["attributes"].endswith("/") or not inline:
            open_.append((tag, aside or _is_aside(tag, m["attributes"]), link or tag == "a", in_article or tag in ARTICLE_TAGS))
    if at < len(page) and not (open_ and open_[-1][1]):
        pieces.append(page[at:])
    end_block()
    return found


def content_paths(page: list[Block]) -> set[tuple[str, bool]]:
    """The (path, in article) keys of the blocks that hold the main text."""
    nodes: dict[tuple[str, bool], list[int]] = defaultdict(list)
    for i, b in enumerate(page):
        nodes[b.path, b.in_article].append(i)
    ratio = [0.0] * len(page)
    near = lambda i: [ratio[k] for k in range(max(0, i - 1), min(len(page), i + 2)) if page[k].in_article == page[i].in_article]
    plain = {}
    for path, own in nodes.items():
        chars = sum(len(page[i].text) for i in own)
        marks = sum(len(_PUNCTUATION.findall(page[i].text)) for i in own)
        plain[path] = max(0.0, 1 - sum(page[i].link_chars for i in own) / chars)
        for i in own:
            ratio[i] = chars / len(own) * (1 + marks / len(own)) * plain[path]
    smooth = [sum(near(i)) / len(near(i)) for i in range(len(page))]
    score = {path: sum(smooth[i] for i in own) / len(own) for path, own in nodes.items()}
    best = max(score.values(), default=0) or 1.0
    raised = {path: score[path] / best + ARTICLE_BONUS * path[1] for path in nodes}
    least = THRESHOLD * max(raised.values(), default=0)
    content = {path for path in nodes if raised[path] * min(1.0, max(0.0, 2 * plain[path] - 0.5)) >= max(least, 1e-9)}
    # An article that holds most of the text found is the whole content; what
    # stands beside it is a notice or the like.
    chars = lambda paths: sum(len(page[i].text) for path in paths for i in nodes[path])
    in_article = {path for path in content if path[1]}
    return in_article if 2 * chars(in_article) > chars(content) else content


def main_text(page: str) -> str:
    """The main text of one page: its content blocks in page order, joined by
    one space; white space inside a block becomes one space."""
    found = blocks(page)
    content = content_paths(found)
    return " ".join(b.text for b in found if (b.path, b.in_article) in content)


def extract(page: Column) -> Column:
    """The main text of a column of HTML pages. NULL, empty and text-free
    pages give an empty text; nothing is cut from long ones."""

    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py() or "") for p in pages), pa.string())

    return F.arrow_udf(extracted, "string")(page)

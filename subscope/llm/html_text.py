"""The main text of web pages, by how much text and punctuation their tag paths carry.

All blocks under one root-to-leaf tag path are judged together: article
paragraphs share a path with much text and punctuation in each node, menus one
with many short nodes.  The two ratios are fused, smoothed along the page and
compared with the page's own best; the part of the page that holds the blocks above
the threshold is its article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from pyspark.sql import DataFrame

from subscope.llm.frames import map_rows

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?。、！？،؛]")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = set("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
# Their contents are no markup, or nothing that is shown as text.
_OPAQUE = set("script style title textarea noscript template iframe svg math object select".split())
_BESIDES = set("nav footer aside form button dialog menu".split())
_BESIDES_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget|complementary|contentinfo|search|form)(?:$|[\s_-])", re.IGNORECASE)
# A page's layout ("has-sidebar", "no-comments") says nothing about the element itself.
_LAYOUT = re.compile(r"(?<!\S)(?:has|have|no|not|with|without)[-_]\S*", re.IGNORECASE)
# An element that begins ends an open one of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}}
# Blocks count as content from this share of the page's best score.
THRESHOLD = 0.25
# An element with so much of a page's text is its frame, whatever it is called.
FRAME = 0.8


class _Node:
    __slots__ = ("tag", "path", "above", "besides", "suspect", "length")

    def __init__(self, tag: str, names: str, above: _Node | None):
        self.tag, self.above, self.length = tag, above, 0
        self.path = f"{above.path if above else ''}/{tag}.{names}"
        self.besides = tag in _BESIDES or (
            tag == "header" and not any(x.tag in ("article", "main") for x in _up(above)))
        # Names are only a hint until the whole page is known.
        self.suspect = above is not None and tag not in ("body", "article", "main") and bool(
            _BESIDES_NAMES.search(_LAYOUT.sub("", names)))
        if tag == "main":
            for x in _up(above):
                x.suspect = False


def _content(blocks: list[tuple[_Node, str]]) -> list[tuple[_Node, str]]:
    """The blocks that stand in no menu, advert and the like, by tags and names."""
    kept = [(node, text) for node, text in blocks if not any(x.besides for x in _up(node))]
    for node, text in kept:
        for x in _up(node):
            x.length += len(text)
    most = FRAME * sum(len(text) for _, text in kept)
    return [(node, text) for node, text in kept if not any(x.suspect and x.length < most for x in _up(node))]


def _up(node: _Node | None):
    while node is not None:
        yield node
        node = node.above


def page_blocks(html: str) -> list[tuple[_Node, str]]:
    """The text blocks of a page in order, each with the element that holds it."""
    node = _Node("html", "", None)
    blocks: list[tuple[_Node, str]] = []
    pieces: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            holder = next(x for x in _up(node) if x.tag in _BLOCKS)
            blocks.append((holder, text))
        pieces.clear()

    while match := _MARKUP.search(html, at):
        pieces.append(html[at:match.start()])
        at = match.end()
        closing, tag, rest = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in _BLOCKS:
            flush()
        if closing:
            if tag != "html" and any(x.tag == tag for x in _up(node)):
                node = next(x for x in _up(node) if x.tag == tag).above or node
            continue
        if tag in _OPAQUE:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _VOID or tag in ("html", "head"):
            continue
        ended = _ENDS.get(tag, set()) | ({"p"} if tag in _BLOCKS else set())
        for open_ in _up(node):
            if open_.tag in ended:
                node = open_.above or node
            elif open_.tag in _BLOCKS:
                break
        names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(rest or "")) if rest else ""
        node = _Node(tag, names, node)
    pieces.append(html[at:])
    flush()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, each on a line; empty if there is none."""
    blocks = _content(page_blocks(html or ""))
    if not blocks:
        return ""
    length: dict[str, int] = defaultdict(int)
    marks: dict[str, int] = defaultdict(int)
    nodes: dict[str, int] = defaultdict(int)
    for node, text in blocks:
        length[node.path] += len(text)
        marks[node.path] += len(_PUNCTUATION.findall(text))
        nodes[node.path] += 1
    fused = [length[n.path] / nodes[n.path] * (1 + marks[n.path] / nodes[n.path]) for n, _ in blocks]
    around = [fused[0], *fused, fused[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(around, fused, around[2:], strict=False)]
    least = THRESHOLD * max(smooth)
    content = [node for (node, _), score in zip(blocks, smooth, strict=True) if score >= least]
    # The innermost element that holds all content blocks, not counting those themselves.
    shared = [x for x in _up(content[0].above or content[0])]
    for node in content[1:]:
        own = {id(x) for x in _up(node.above or node)}
        shared = [x for x in shared if id(x) in own]
    region = next((x for x in reversed(shared) if x.tag in ("article", "main")), shared[0])
    return "\n".join(text for node, text in blocks if any(x is region for x in _up(node)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored,
    and every row gives one row.  Returns ``page_id``, ``url`` and ``text``, empty
    for a null or empty page and for one without text.
    """
    def make():
        return lambda page_id, url, html: [(page_id, url, main_text(html))]

    return map_rows(pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html"), make,
                    "page_id long, url string, text string")

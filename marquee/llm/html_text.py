"""Main-text extraction from HTML by the distribution of text over lines.

Markup is stripped, which leaves one line for each block of text. Text lengths
are summed over sliding windows of lines. The main text begins where the sums
surge and ends where they dive to nothing. Text in links and in parts that a page
declares as something else (menus, headers, footers, sidebars, notices, adverts,
forms, comments) counts as no text, so such lines form the valleys between.
Where a page declares its main text, each line of that makes a surge by itself,
and the rest of the page counts as no text. Only the parts named above are left
out between the surge and the dive; links there belong to the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.words import put_columns, put_fields

#: Lines in a window, and the text that a window needs to count as a surge.
WINDOW, SURGE = 3, 80

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""")
# Elements whose content is never text of the page.
_RAW = frozenset("script style template noscript svg math iframe object canvas title textarea select audio video datalist head".split())
# Elements that run on in a line; every other one begins a new line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and whole names in class, id or role, of parts that aren't the main text.
_ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset".split())
_ASIDE_WORDS = frozenset(
    "nav navbar navigation menu menubar topbar header masthead banner footer contentinfo sidebar aside complementary ad ads advert adverts advertisement "
    "sponsor sponsored promo cookie cookies consent gdpr notice notices alert popup modal dialog newsletter subscribe signup login search form "
    "comment comments disqus respond replies related recommended share sharing social breadcrumb breadcrumbs pagination pager widget skip copyright "
    "site-header site-footer page-footer main-nav main-menu main-navigation site-nav site-navigation nav-menu nav-links post-navigation skip-link "
    "cookie-notice cookie-banner cookie-bar cookie-consent ad-banner ad-container ad-slot adsbygoogle newsletter-signup search-form login-form widget-area "
    "comment-list comments-area comment-respond comment-form related-posts related-articles share-buttons social-share social-links".split()
)
_MAIN_TAGS, _MAIN_WORDS = frozenset(("article", "main")), frozenset(("article", "post", "entry", "main", "story"))
# End tags may be missing. A paragraph ends where one of these begins.
_BLOCKS = frozenset(
    "address article aside blockquote center details dialog dd dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu "
    "nav ol p pre search section summary table ul".split()
)
# List items, cells, rows and row groups end where the next one of their table or list begins.
_PARAGRAPH, _ITEM, _CELL, _ROW, _ROWS = range(5)
_ENDS = {"p": _PARAGRAPH, "li": _ITEM, "dt": _ITEM, "dd": _ITEM, "td": _CELL, "th": _CELL, "tr": _ROW, "thead": _ROWS, "tbody": _ROWS, "tfoot": _ROWS}
_CELLS = frozenset("table td th caption".split())
# A form that has one of these in it is around the page, not a part of it.
_PAGE_TAGS = frozenset("article main nav aside".split())


@dataclass(slots=True)
class Block:
    """An element that begins a new line. Blocks are known by their place in the page; the page itself is the first."""

    tag: str
    parent: int
    side: bool  # looks like a part that isn't the main text
    declared: int  # the nearest article or main element, which may be itself; 0 without one
    form: int  # the nearest form that is a side part only because it is a form, or 0
    ends: tuple[int, ...] = (0,) * 5  # the open paragraph, item, cell, row and row group that a new one ends, or 0


class Line(NamedTuple):
    text: str
    size: int  # of its text outside links and side parts
    side: bool  # inside a part that isn't the main text
    heading: bool
    main: bool  # inside an element that is declared as the main text


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` string and ``n_chars`` long, from the whole of the column ``html``.

    Blocks are trimmed, white space in them is one space, and one space joins
    them in page order. A null or empty page, or one without a main text, has
    an empty text.
    """

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            texts = [main_text(page.as_py()) for page in table["html"]]
            yield from put_columns(table, {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}).to_batches()

    return pages.mapInArrow(run, put_fields(pages.schema, "text string, n_chars long"))


def main_text(page: str | None) -> str:
    """The main text of one page."""
    lines = page_lines(page or "")
    sizes = [line.size for line in lines]
    declared = [line.main and not line.side for line in lines]
    # Links alone, such as teasers, are the main text only if there is no story elsewhere.
    if any(map(min, declared, sizes)) or max(_window_sums(sizes), default=0) < SURGE:
        sizes = [SURGE * own for own in declared] if any(declared) else sizes
    start, end = _surge_and_dive(sizes, [line.heading and not line.side and not any(declared) for line in lines])
    return " ".join(line.text for line in lines[start:end] if not line.side)


def _window_sums(sizes: list[int]) -> list[int]:
    return [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]


def _surge_and_dive(sizes: list[int], headings: list[bool]) -> tuple[int, int]:
    """The lines from the first surge of the window sums to the last dive; without a surge, the highest sum counts as one."""
    if not any(sizes):
        return 0, 0
    sums = _window_sums(sizes)
    surge = min(SURGE, max(sums))
    high = [i for i, s in enumerate(sums) if s >= surge]
    start, end = high[0], high[-1]
    while not sizes[start]:  # the window may begin with the end of a menu
        start += 1
    while start and (sizes[start - 1] or headings[start - 1]):  # short lines right before belong to it
        start -= 1
    while end < len(sizes) and sums[end]:
        end += 1
    return start, end


def page_lines(page: str) -> list[Line]:
    """The lines of text of a page. Missing and surplus end tags are tolerated."""
    found_lines: list[tuple[str, int, int]] = []  # text, size outside links, block
    pieces: list[str] = []
    size = link = at = 0
    blocks = [Block("", 0, False, 0, 0)]
    stack = [0]  # open blocks
    counts: Counter[str] = Counter()  # of their tags

    def end_block(block: int) -> None:
        while stack[-1] >= block > 0:
            counts[blocks[stack.pop()].tag] -= 1

    def end_line() -> None:
        nonlocal size
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found_lines.append((text, min(size, len(text)), stack[-1]))
        pieces.clear()
        size = 0

    while found := _MARKUP.search(page, at):
        piece = page[at : found.start()]
        at = found.end()
        if piece:
            pieces.append(piece)
            size += 0 if link else len(piece.strip())
        if not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        if tag in _RAW and not closing:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*+>", re.I).search(page, at)
            at = close.end() if close else len(page) if tag in ("script", "style") else at
        elif tag == "a":
            link = not closing
        elif tag in _INLINE:
            continue
        else:
            end_line()
            link = 0
            if tag in _VOID:
                continue
            if not closing:
                if tag in _BLOCKS:
                    end_block(blocks[stack[-1]].ends[_PARAGRAPH])
                if tag in _ENDS:  # a row also ends the cell before it, and a row group the row
                    kind = _ENDS[tag]
                    end_block(min(filter(None, blocks[stack[-1]].ends[min(kind, _CELL) : kind + 1]), default=0))
                _open(blocks, stack[-1], tag, _names(found[3]))
                stack.append(len(blocks) - 1)
                counts[tag] += 1
            elif counts[tag]:
                end_block(next(b for b in reversed(stack) if blocks[b].tag == tag))
    pieces.append(page[at:])
    size += 0 if link else len(page[at:].strip())
    end_line()
    side = _side_parts(blocks, found_lines)
    return [Line(t, 0 if side[b] else n, side[b], blocks[b].tag in _HEADINGS, blocks[b].declared > 0) for t, n, b in found_lines]


def _open(blocks: list[Block], parent: int, tag: str, names: set[str]) -> None:
    """Add a block in ``parent``."""
    around = blocks[parent]
    heading = names & _ASIDE_WORDS <= {"header", "banner"} and (around.declared or tag in _MAIN_TAGS or not names.isdisjoint(_MAIN_WORDS))
    named = not names.isdisjoint(_ASIDE_WORDS) and not heading
    side = named or (tag in _ASIDE_TAGS and not (tag == "header" and around.declared))
    form = around.form
    if tag in _PAGE_TAGS:
        while form:
            blocks[form].side = False
            form = blocks[blocks[form].parent].form
    own = len(blocks)
    ends = list(around.ends)
    if tag in _CELLS or tag == "button":
        ends[_PARAGRAPH] = 0
    if tag in _CELLS or (tag in _BLOCKS and tag not in ("address", "div", "p")):
        ends[_ITEM] = 0
    if tag == "table":
        ends[_CELL:] = [0, 0, 0]
    if tag in _ENDS:
        ends[_ENDS[tag]] = own
    declared = own if tag in _MAIN_TAGS else around.declared
    blocks.append(Block(tag, parent, side and tag not in ("html", "body"), declared, own if tag == "form" and not named else form, tuple(ends)))


def _side_parts(blocks: list[Block], lines: list[tuple[str, int, int]]) -> list[bool]:
    """Whether each block is in a side part. What is, or is around, the declared main text is none.

    That is the article or main element in the fewest side parts: articles may also be comments or teasers.
    """
    depth = _depths(blocks)
    if lines and all(depth[b] for _, _, b in lines):  # a form around the whole page
        for i, block in enumerate(blocks):
            block.side = block.side and block.form != i
        depth = _depths(blocks)
    texts: dict[int, bool] = {}  # declared elements with lines of their own, and whether these are more than headings and links
    for _, size, b in lines:
        of = blocks[b].declared
        if of and depth[b] == depth[of]:
            texts[of] = texts.get(of, False) or (size > 0 and blocks[b].tag not in _HEADINGS)
    texts = {b: True for b, more in texts.items() if more} or texts
    least = min((depth[b] for b in texts), default=0)
    if least:
        around = {0}
        for b in (b for b in texts if depth[b] == least):
            while b not in around:
                around.add(b)
                blocks[b].side = False
                b = blocks[b].parent
        depth = _depths(blocks)
    return [d > 0 for d in depth]


def _depths(blocks: list[Block]) -> list[int]:
    """How many side parts each block is in, itself included."""
    depth = [0] * len(blocks)
    for i, block in enumerate(blocks):
        depth[i] = depth[block.parent] + block.side
    return depth


def _names(attributes: str) -> set[str]:
    """The names in an element's class, id and role."""
    if "=" not in attributes:
        return set()
    named = (m.groups() for m in _ATTRIBUTE.finditer(attributes))
    return {w for name, value in named if name.lower() in ("class", "id", "role") for w in value.strip("\"'").lower().split()}

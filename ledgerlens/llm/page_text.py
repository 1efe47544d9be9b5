"""Extract the main text of web pages by markup and by page differencing.

A page is cut into blocks. Blocks in menus, headers, footers, sidebars, notices,
adverts, forms and reader comments are dropped, but never the page's only article
with them. Elements end where HTML ends them, closing tag or not. Every page is then
compared with the two pages nearest to it by URL on the same host: lines that pages
have in common in the same order belong to the site's frame and are deleted. Where
the markup declares an article, it protects passages that pages copied from each
other: there a line goes only if both neighbours have it and it is no paragraph,
heading, quotation or table cell.

Defined results: a null or empty page gives an empty text; a page without a
neighbour on its host, or whose neighbours are copies of it, keeps all its
blocks; a null URL has no host and no neighbours; repeated rows are extracted each
for itself; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ordering import key_ranges, with_neighbours
from ledgerlens.session import ship_library

# Comments, elements whose content is no markup, declarations and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|template|noscript|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.I | re.S)
BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section
summary table tbody td tfoot th thead title tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIDE = frozenset("nav header footer aside form button select dialog head menu".split())
# Start tags that end open elements whose closing tags may be left out.
ENDS = dict.fromkeys("""address article aside blockquote details dialog div dl fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section summary table ul""".split(), ("p",)) | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": ("td", "th"), "th": ("td", "th"),
    "tr": ("caption", "tr"), **dict.fromkeys(["tbody", "thead", "tfoot"], ("caption", "tbody", "thead", "tfoot", "tr"))}
IN_HEAD = frozenset("base link meta title".split())
# Open elements beyond which a tag ends nothing: "*" is any block but a paragraph.
CELLS = ("table", "td", "th", "caption", "button")
FENCES = dict.fromkeys(BLOCKS | SIDE, CELLS) | dict.fromkeys(
    "caption tbody thead tfoot tr td th".split(), ("table",)) | {
    "table": (), "button": (), "li": ("ul", "ol", "menu", *CELLS), "dt": ("dl", *CELLS), "dd": ("dl", *CELLS)}
# Where text stands: outside articles, in a main element, in an article, in an
# article within a left-out element, in a left-out element, in one of an article.
OPEN, MAIN, ARTICLE, SPARE, SIDE_PART, GONE = range(6)
# Class, id and role names made up of these words mark what is not part of an article.
SIDE_WORDS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies consent disqus footer header masthead menu modal nav navbar
navigation newsletter notice notices popup promo promoted related replies search share sharing sidebar
social sponsored subscribe toolbar widget""".split())
# Words that may stand beside them in such a name, as in "ad-slot".
PART_WORDS = frozenset("""area bar block body box button buttons container frame group holder icons inner item
items list panel section slot space unit wrap wrapper zone""".split())
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements that hold an article's own text.
PROSE = ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "caption", "td", "th", "dt", "dd")
COPY_SHARE = 0.8


def _is_side(tag: str, attributes: str, in_article: bool = False) -> bool:
    """Whether an element is left out. The header of an article holds its title."""
    own = {"header"} if in_article else set()
    if tag in SIDE - own:
        return True
    if not attributes:
        return False
    names = [set(re.findall("[a-z]+", name)) - PART_WORDS for value in MARKS.findall(attributes)
             for name in value.lower().strip("\"'").split()]
    return any(words and words <= SIDE_WORDS - own for words in names)


def _place_within(place: int, tag: str, attributes: str) -> int:
    """Where the text of an element stands that opens at ``place``."""
    if place == GONE:
        return GONE
    if place in (ARTICLE, SPARE):  # articles in an article are comments if marked so
        return GONE if _is_side(tag, attributes, in_article=True) else place
    if tag == "main":
        return MAIN
    if tag == "article":
        return SPARE if place == SIDE_PART else ARTICLE
    return SIDE_PART if place == SIDE_PART or _is_side(tag, attributes) else place


def page_blocks(page: str) -> tuple[bool, list[tuple[str, bool]]]:
    """Whether the page declares an article, and the blocks of that or else its open
    blocks, each with whether it stands in a paragraph or the like.

    Text beside the articles of a main element counts only if there is more of it
    than in them, since they are teasers then. Articles in left-out elements, such as
    a sidebar, count only on pages that declare no other."""
    blocks: list[tuple[int, str, bool]] = []  # place, text, in prose
    parts: list[str] = []
    prose = False  # whether the text in parts stands in a paragraph or the like
    held = place = OPEN  # where the text in parts stands, and where the page is
    stack: list[tuple[str, int]] = []  # open elements, each with the place around it
    opened: dict[str, list[int]] = defaultdict(list)  # their positions in the stack by tag
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((held, text, prose))
        parts.clear()

    def end(tag: str) -> None:
        """End the innermost open ``tag`` and all within it."""
        nonlocal place
        if not opened[tag] or any(opened[x] and opened[x][-1] > opened[tag][-1] for x in FENCES.get(tag, "*")):
            return
        for _ in range(len(stack) - opened[tag][-1]):
            name, place = stack.pop()
            opened[name].pop()
            if name in FENCES and name != "p":
                opened["*"].pop()

    def add(text: str) -> None:
        nonlocal held, prose
        if text and place < SIDE_PART:
            if place != held:
                close()
                held = place
            if not parts:
                prose = any(opened[x] for x in PROSE)
            parts.append(text)

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if opened["head"] and not m[2] and tag not in IN_HEAD:
            end("head")
        if place < SIDE_PART and (tag in BLOCKS or tag in SIDE):
            close()
        elif tag == "br":
            add(" ")
        if tag in ("html", "body"):
            continue
        if m[2]:
            end(tag)
            continue
        for name in ENDS.get(tag, ()):
            end(name)
        if tag not in EMPTY:
            opened[tag].append(len(stack))
            if tag in FENCES and tag != "p":
                opened["*"].append(len(stack))
            stack.append((tag, place))
            place = _place_within(place, tag, m[4])
    add(page[at:])
    close()

    def at_places(*places: int) -> list[tuple[str, bool]]:
        return [(text, in_prose) for at, text, in_prose in blocks if at in places]

    def size(found: list[tuple[str, bool]]) -> int:
        return sum(len(text) for text, _ in found)

    inside, beside = at_places(ARTICLE), at_places(MAIN)
    if size(beside) > size(inside):
        inside = at_places(ARTICLE, MAIN)
    inside = inside or at_places(SPARE)
    return bool(inside), inside or at_places(OPEN)


def common_lines(a: list, b: list) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    tail = 0
    while tail < end - start and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    found = {*range(start), *range(len(a) - tail, len(a))}
    places: dict = {}
    for j in range(start, len(b) - tail):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []            # smallest last position in b per length
    chains: list[tuple | None] = []  # (position in a, shorter chain)
    for i in range(start, len(a) - tail):
        for j in reversed(places.get(a[i], ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def frame_lines(lines: list, prose: list[bool], neighbours: list[list], declared: bool) -> set[int]:
    """Positions of the lines that belong to the site's frame: those shared with the
    first neighbour that is not a copy of the page or, in a ``declared`` article,
    those outside ``prose`` shared with two such neighbours."""
    if declared and (all(prose) or len(neighbours) < 2):
        return set()
    shared = [x for x in (common_lines(lines, other) for other in neighbours) if len(x) < COPY_SHARE * len(lines)]
    if not declared:
        return shared[0] if shared else set()
    return {i for i in shared[0] & shared[1] if not prose[i]} if len(shared) > 1 else set()


def _place(url: str | None) -> str:
    """Host and path, in an order that keeps the pages of a folder together."""
    try:
        parts = urlsplit(url or "")
        return f"{(parts.hostname or '').removeprefix('www.')} {parts.path}"
    except ValueError:
        return " "


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                  page: str = "html") -> DataFrame:
    """Per row of ``pages``: page_id, url, text and n_chars.

    Pages are read once; only their blocks are dealt out by URL and id, so neither
    the pages of a host nor those with one URL need to fit into one task.
    Neighbours are compared by hashes of their lines."""
    ship_library(pages.sparkSession)

    @F.pandas_udf("declared boolean, lines array<string>, prose array<boolean>")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        rows = [page_blocks(t or "") for t in texts]
        return pd.DataFrame([(declared, [x for x, _ in blocks], [x for _, x in blocks]) for declared, blocks in rows],
                            columns=["declared", "lines", "prose"])

    @F.pandas_udf("string")
    def reduced(places: pd.Series, declared: pd.Series, lines: pd.Series, prose: pd.Series, marks: pd.Series,
                next_place: pd.Series, next_marks: pd.Series, last_place: pd.Series,
                last_marks: pd.Series) -> pd.Series:
        def one(place, article, lines, prose, marks, *beside):
            host = place.split(" ")[0]
            near = [(len(_shared_start(place, p)), x.tolist()) for p, x in zip(beside[::2], beside[1::2])
                    if host and p is not None and p.split(" ")[0] == host]
            near.sort(key=lambda x: -x[0])
            frame = frame_lines(marks.tolist(), prose, [x for _, x in near], article)
            return "\n".join(x for i, x in enumerate(lines) if i not in frame)
        return pd.Series([one(*row) for row in zip(places, declared, lines, prose, marks, next_place,
                                                   next_marks, last_place, last_marks)], dtype=object)

    places = F.pandas_udf(lambda urls: urls.map(_place, na_action=None), "string")
    place = F.concat_ws(" ", places(F.col(url)), F.lpad(F.col(page_id).cast("string"), 20, "0"))
    ranges = key_ranges(pages.select(place.alias("place")), "place")
    blocks = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), place.alias("place"),
                          parsed(F.col(page)).alias("p")).select("page_id", "url", "place", "p.*").withColumn(
        "marks", F.transform("lines", lambda x: F.xxhash64(x)))
    beside = with_neighbours(
        blocks, "place", "page_id", ranges, {"place": "next_place", "marks": "next_marks"},
        {"place": "last_place", "marks": "last_marks"})
    none = F.array().cast("array<long>")
    text = reduced("place", "declared", "lines", "prose", "marks", "next_place", F.coalesce("next_marks", none),
                   "last_place", F.coalesce("last_marks", none))
    return beside.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def _shared_start(a: str, b: str) -> str:
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[:n]

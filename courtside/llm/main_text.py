"""Main text of web pages by tag-path ratios.

Each block of text has a path of enclosing tags.  Articles put much text with
punctuation under few paths, menus and notices put little under many.  So the
characters outside links and the punctuation marks are added up per path, their
ratios to the number of blocks are fused, smoothed with those of the enclosing
paths, and paths below a share of the page's best are dropped.

Classes, ids and roles that name clutter drop small elements at once.  Articles
and containers of most of the text can bear such words too (``has-sidebar``), so
there a name only lowers the score that the element has to show.

Short blocks such as headings and list items have low ratios of their own.  Inside
an article the ratios of the whole article speak for them.  On a page without
one, the element that directly holds most of the text takes its place.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table

#: Share of the best path's score that a path needs.
SHARE = 0.4
#: What is left of an element's score if its name speaks against it.
NAMED = 0.5

_ATTRIBUTES = r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>|[^>]*+>"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|(\Z))"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</\2\s*+>|(\Z))"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})"
    r"|<[!?/][^>]*+>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?。，！？]")
_OPEN_TAG = re.compile("<[a-zA-Z/!?]")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text, and words that name such parts in classes, ids and roles.
BOILERPLATE_TAGS = set("head nav footer aside form button select menu dialog object canvas audio video".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|header|comments?|respond|disqus|replies|related|share|sharing"
    r"|social|widget|login|search|contentinfo|complementary)(?:$|[\s_-])", re.IGNORECASE)
#: An open element of these ends where the next of its kind begins.
_SELF_CLOSING = set("p li dt dd tr td th option".split())
_CONTENT = {"article", "main"}


class Landmark(NamedTuple):
    """An article, or an element whose name speaks against it."""
    parent: int  # the landmark around it
    tag: str
    named: bool


class Block(NamedTuple):
    path: int
    text: str
    plain: int  # characters outside links
    landmark: int  # the innermost one
    element: int


class Paths:
    """Tag paths as a tree: every path has a number, its last step and the path around it.

    A step is a tag, with a star if the element's name speaks against it.
    """

    def __init__(self) -> None:
        self.steps, self.around, self.known = [""], [0], {}

    def below(self, path: int, step: str) -> int:
        number = self.known.setdefault((path, step), len(self.steps))
        if number == len(self.steps):
            self.steps.append(step)
            self.around.append(path)
        return number


class Page(NamedTuple):
    blocks: list[Block]  # text outside boilerplate tags, in page order
    landmarks: list[Landmark]  # the page itself first
    paths: Paths
    elements: list[int]  # the element around each element; the page itself first


def parsed(page: str) -> Page:
    """Blocks of text and the elements around them."""
    # open block elements: tag, is it boilerplate, is it inside an article, path, innermost landmark, number
    stack: list[tuple[str, bool, bool, int, int, int]] = []
    paths, elements = Paths(), [0]
    landmarks = [Landmark(0, "", False)]
    still_open: Counter[str] = Counter()
    blocks, text, links = [], [], 0
    in_link = False

    def flush() -> None:
        nonlocal links
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block and not (stack and stack[-1][1]):
                path, landmark, element = stack[-1][3:] if stack else (0, 0, 0)
                blocks.append(Block(path, block, max(0, len(block) - links), landmark, element))
        text.clear()
        links = 0

    def add(part: str) -> None:
        nonlocal links
        if part:
            text.append(part)
            links += len(part) * in_link

    last = page.rfind(">") + 1  # no tag ends after it, so what opens there is cut off
    at = 0
    rest = None
    for token in _TOKEN.finditer(page, 0, last):
        add(page[at:token.start()])
        at = token.end()
        if token[1] is not None or token[3] is not None:
            rest = ""  # a comment or script without end takes all that follows
        closing, tag, attributes = token[4], (token[5] or "").lower(), token[6]
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            text.append(" ")
        if tag in INLINE or (tag in VOID and tag != "hr"):
            continue
        flush()
        if closing:
            while still_open[tag]:
                ended = stack.pop()[0]
                still_open[ended] -= 1
                if ended == tag:
                    break
            continue
        if tag == "hr":
            continue
        in_link = False
        if stack and stack[-1][0] in _SELF_CLOSING and (stack[-1][0] in ("p", tag)):
            still_open[stack.pop()[0]] -= 1
        _, dropped, within, path, landmark, element = stack[-1] if stack else ("", False, False, 0, 0, 0)
        named = False
        if not dropped:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if len(attributes) > 4 else ""
            dropped = tag in BOILERPLATE_TAGS or (tag == "header" and not within)
            named = tag not in ("html", "body") and bool(names) and bool(BOILERPLATE_NAMES.search(names))
            if not dropped and (named or tag in _CONTENT):
                landmarks.append(Landmark(landmark, tag, named))
                landmark = len(landmarks) - 1
        elements.append(element)
        stack.append((tag, dropped, within or tag in _CONTENT, paths.below(path, tag + "*" * named), landmark,
                      len(elements) - 1))
        still_open[tag] += 1
    rest = page[at:] if rest is None else rest
    cut = _OPEN_TAG.search(rest)
    add(rest[:cut.start()] if cut else rest)
    flush()
    return Page(blocks, landmarks, paths, elements)


def _weights(blocks: list[Block], landmarks: list[Landmark]) -> list[float]:
    """What the names around each landmark leave of its score; 0 drops it.

    Names count against articles, against what holds the longest article, and once
    against all that holds most of the text.  Other named elements are dropped, and
    so is a single block of text beside an article, however short the article is.
    """
    held, count = [0] * len(landmarks), [0] * len(landmarks)
    for block in blocks:
        held[block.landmark] += block.plain
        count[block.landmark] += 1
    for k in range(len(landmarks) - 1, 0, -1):
        held[landmarks[k].parent] += held[k]
        count[landmarks[k].parent] += count[k]
    around = set()
    for tag in _CONTENT:
        k = max((k for k, mark in enumerate(landmarks) if mark.tag == tag), key=held.__getitem__, default=0)
        while k and held[k]:
            around.add(k)
            k = landmarks[k].parent
    weights = [1.0]
    for k, (parent, tag, named) in enumerate(landmarks[1:], 1):
        weight = weights[parent]
        if named and weight and 2 * held[k] > held[0] and (count[k] > 1 or k in around or not around):
            weight = NAMED
        elif named:
            weight *= NAMED if tag in _CONTENT or k in around else 0
        weights.append(weight)
    return weights


def main_text(page: str) -> str:
    """Article text of one page, blocks joined by one space."""
    blocks, landmarks, paths, elements = parsed(page)
    weights = _weights(blocks, landmarks)
    blocks = [block for block in blocks if weights[block.landmark]]
    if any(weights[block.landmark] < 1 for block in blocks):
        scores = path_scores(blocks, paths)
        best = [0.0] * len(landmarks)
        for block in blocks:
            best[block.landmark] = max(best[block.landmark], scores[block.path] * weights[block.landmark])
        for k in range(len(landmarks) - 1, 0, -1):
            best[landmarks[k].parent] = max(best[landmarks[k].parent], best[k])
        blocks = [block for block in blocks
                  if weights[block.landmark] == 1 or best[block.landmark] >= SHARE * best[0]]
    scores = path_scores(blocks, paths)
    least = SHARE * max(scores.values(), default=0)
    has_article = any(mark.tag in _CONTENT for mark in landmarks)
    inside = [False] * len(blocks) if has_article else _in_content(blocks, elements)
    return " ".join(block.text for block, held in zip(blocks, inside, strict=True) if held or scores[block.path] >= least)


def _in_content(blocks: list[Block], elements: list[int]) -> list[bool]:
    """Which blocks the element that directly holds most of the page's text has, link lists aside.

    Directly: in its own text or that of its children.
    """
    direct: dict[int, int] = defaultdict(int)
    for block in blocks:
        for element in {block.element, elements[block.element]}:
            direct[element] += block.plain
    content = max(direct, key=lambda k: (direct[k], -k), default=0)
    if 2 * direct[content] <= sum(block.plain for block in blocks):
        return [False] * len(blocks)
    held = [False] * len(elements)
    for k, parent in enumerate(elements):  # elements come after those around them
        held[k] = k == content or (k > 0 and held[parent])
    main = [k for k, block in enumerate(blocks) if content in (block.element, elements[block.element]) and 2 * block.plain > len(block.text)]
    longest = max((blocks[k].plain for k in main), default=0)
    long = [k for k in main if 4 * blocks[k].plain >= longest]
    # what comes before the first long text or after the last may be a menu or notice in the same element
    return [held[block.element] and 2 * block.plain > len(block.text) and long[0] - 1 <= k <= long[-1] + 1 if long else False
            for k, block in enumerate(blocks)]


def path_scores(blocks: list[Block], paths: Paths) -> dict[int, float]:
    """Fused and smoothed ratios of every tag path that has text."""
    own: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])  # of blocks right below a path
    for block in blocks:
        total = own[block.path]
        total[0] += block.plain
        total[1] += len(_PUNCTUATION.findall(block.text)) if block.plain else 0
        total[2] += 1
    inside = [list(own[k]) if k in own else [0, 0, 0] for k in range(len(paths.steps))]  # of all blocks below it
    for k in range(len(inside) - 1, 0, -1):
        for part, value in enumerate(inside[k]):
            inside[paths.around[k]][part] += value

    def ratio(total: list[int]) -> float:
        chars, marks, count = total
        return (chars / count * (1 + marks / count)) ** 0.5

    # wrappers around the whole page say nothing about its parts: the innermost one ends every path
    top = max((k for k, total in enumerate(inside) if total[2] == len(blocks)), default=0)
    article = [0] * len(inside)  # the innermost article's path at or around each path
    for k in range(1, len(inside)):
        article[k] = k if paths.steps[k].rstrip("*") in _CONTENT else article[paths.around[k]]

    def score(path: int) -> float:
        value, around = ratio(own[path]), path
        for up in range(1, 9):
            if around in (0, top):
                break
            around = paths.around[around]
            value += ratio(inside[around]) / 2 ** up
        return value + (ratio(inside[article[path]]) if article[path] else 0)

    return {path: score(path) for path in own}


def extracted(page: Column) -> Column:
    """Main text of an HTML column; empty for null, empty and text-free pages."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(page.as_py() or "") for page in column], pa.string())

    return F.arrow_udf(run, "string")(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``page_id, url, html``; repeated rows are kept."""
    return (pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_pages(read_table(spark, data_dir, "pages"))

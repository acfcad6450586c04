"""The main text of web pages, chosen by tag-path ratios.

A page is a row of text blocks, each under a path of tags from the root. Text length and
punctuation are added up per path and divided by the number of blocks, so that paths of
running text stand out from paths of menus and notes. The ratios are smoothed over
neighbouring blocks and weighted by what the tags themselves say. Blocks above a threshold show
where the text is; everything else in the same part of the page belongs to it, such as lists,
tables and headings, unless it is a menu, a notice or a comment.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.text_units import prepare_workers, text_slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.DOTALL)

# Tags whose content is never text of the page.
UNSEEN = {"script", "style", "template", "noscript", "svg", "title", "textarea", "iframe", "object", "canvas"}
# Tags inside a line of text; they do not end a block and do not count in a path.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Parts of a page that surround its article.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|popup|modal|comments?|replies|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|social|related|newsletter|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ARTICLE = {"article", "main"}
PAGE = {"html", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Name, whether around the article, article number and own number of what holds the whole page.
OUTSIDE = ("", False, 0, 0)
# Classes of these speak of the page's layout, such as "has-sidebar".
NAMED_FREELY = {"html", "body"} | ARTICLE
# Tags that a new one of the given kind closes if they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

PUNCTUATION = re.compile(r"[.,;:!?、。]")

# A block is kept from this share of the page's best smoothed ratio. If the best one lies inside an
# article tag, ratios inside such tags count twice and others half. Otherwise the tags mark
# something else, such as teasers, and do not count.
LEAST_RATIO = 0.3
ARTICLE_WEIGHT = 2
SMOOTHING = (0.25, 0.5, 0.25)


class Block(NamedTuple):
    """A text block: its path of tags, whether it lies around the article, and the numbers of the elements that hold it.

    ``article`` is the nearest article element, ``part`` the element around the block's own; both are 0
    if there is none. The whole page is no part.
    """

    path: str
    text: str
    around: bool
    article: int
    part: int
    holders: tuple[int, ...]


def page_blocks(html: str) -> list[Block]:
    """Text blocks in page order.

    White space inside a block is one space. Unclosed and misplaced tags are taken as browsers do:
    a new block ends an open paragraph, and an end tag closes what is still open inside it.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, bool, int, int]] = []
    parts: list[str] = []
    at = number = 0

    def finish() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            _, around, article, _ = stack[-1] if stack else OUTSIDE
            part = stack[-2] if len(stack) > 1 else OUTSIDE
            blocks.append(Block("/".join(s[0] for s in stack), text, around, article, 0 if part[0] in PAGE else part[3], tuple(s[3] for s in stack)))

    def add(raw: str) -> None:
        if raw:
            parts.append(unescape(raw) if "&" in raw else raw)

    while tag := TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in UNSEEN and not tag[1]:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?![a-zA-Z0-9:-])[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        finish()
        if tag[1]:
            if any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            if stack and stack[-1][0] == "p":
                stack.pop()
            while stack and stack[-1][0] in CLOSES.get(name, ()):
                stack.pop()
            _, around, article, _ = stack[-1] if stack else OUTSIDE
            number += 1
            names = " ".join(a or b or c for a, b, c in NAMED.findall(tag[3])) if tag[3] else ""
            around = around or name in AROUND or bool(names and name not in NAMED_FREELY and AROUND_NAMES.search(names))
            stack.append((name, around, number if name in ARTICLE else article, number))
    add(html[at:])
    finish()
    return blocks


def chosen_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks the ratios of their paths choose."""
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        total = totals[block.path]
        total[0] += len(block.text)
        total[1] += len(PUNCTUATION.findall(block.text))
        total[2] += 1
    ratio = {path: length / n * (1 + marks / n) for path, (length, marks, n) in totals.items()}
    padded = [0.0, *(0.0 if block.around else ratio[block.path] for block in blocks), 0.0]
    smooth: dict[str, float] = defaultdict(float)
    for i, block in enumerate(blocks):
        smooth[block.path] += sum(w * r for w, r in zip(SMOOTHING, padded[i : i + 3])) / totals[block.path][2]
    # Smoothing alone would lift a short note beside the text, so its own ratio counts as much.
    smooth = {path: math.sqrt(value * ratio[path]) for path, value in smooth.items()}
    best = max((smooth[block.path] for block in blocks if not block.around), default=0.0)
    in_article = any(block.article and not block.around and smooth[block.path] == best for block in blocks)

    def fused(block: Block) -> float:
        weight = (ARTICLE_WEIGHT if block.article else 1 / ARTICLE_WEIGHT) if in_article else 1
        return 0.0 if block.around else smooth[block.path] * weight

    return [(score := fused(block)) > 0 and score >= LEAST_RATIO * best for block in blocks]


def main_text(html: str | None) -> str:
    """The text of the parts of the page that the ratios choose, joined by blank lines; empty if there are none.

    A part is the article element around a chosen block or, without one, the element in which the
    block stands beside others. A heading right before the text belongs to it too.
    """
    blocks = page_blocks(html or "")
    chosen = chosen_blocks(blocks)
    parts = {block.article or block.part for block, is_chosen in zip(blocks, chosen) if is_chosen} - {0}
    kept = [is_chosen or (not block.around and not parts.isdisjoint(block.holders)) for block, is_chosen in zip(blocks, chosen)]
    for i in range(len(blocks) - 2, -1, -1):
        kept[i] = kept[i] or (kept[i + 1] and not blocks[i].around and blocks[i].path.rsplit("/", 1)[-1] in HEADINGS)
    return "\n\n".join(block.text for block, is_kept in zip(blocks, kept) if is_kept)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Main text of every page: the id, the ``keep`` columns and ``text``.

    A null or empty page and one without text give an empty text. Repeated rows are worked on
    each; other columns are ignored, also one named ``text``.
    """
    prepare_workers(pages.sparkSession)
    source = pages.select(id_column, *keep, F.col(html_column).cast("string").alias("html"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.names)

    return source.mapInArrow(extract, schema)

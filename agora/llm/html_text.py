"""Extract the article from web pages by deducing each site's template.

The elements of a page are tokens, named by a running hash of their path, however deep. Over the pages of one host,
every token has an occurrence vector: how often it occurs on each page. Tokens with
equal vectors form a class. Classes that occur once per page on most pages, with more
than one token, are valid; nested in each other they are the template, and what their
elements enclose are the slots. The slot that holds the text is the article's. Blocks of
text are tokens too: one that stands once on each of most pages, beside texts that differ from
page to page, belongs to the site and splits the slot it stands in. Where the texts around it are the
same as well, the pages are versions of one article, and it stays. Vectors
are compared by a 64-bit digest, so that a host may have any number of pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.urls import host

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+))?(?=[\s/]|$)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

# Elements without an end tag, with text that is no markup, and those that don't break a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements that never hold an article's text, and whole names in class, id or role that mark
# what isn't part of an article unless they enclose it. A header within an article is its heading.
APART_TAGS = frozenset(
    "nav header footer aside script style noscript template head iframe object svg button select textarea dialog menu".split()
)
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_NAMES = frozenset(("articlebody", "main"))
# Where an element that was left open ends.
_LISTS = frozenset(("ul", "ol", "menu"))
_P_HOLDERS = frozenset("article main section div td th li blockquote body aside nav header footer form figure button".split())


class Element(NamedTuple):
    """An element: its tag, a hash of its path, its parent's place on the page, and its depth.

    ``article`` says whether it is marked as an article, ``silent`` whether its text is
    never an article's, ``apart`` whether its name marks it as apart from the article, and
    ``inside`` whether it is or lies in an element marked as an article.
    """

    tag: str
    path: int
    parent: int
    depth: int
    article: bool
    silent: bool
    apart: bool
    inside: bool


class Page(NamedTuple):
    """The elements of a page, parents first, and its blocks of text as pieces, each with the place of its element."""

    elements: list[Element]
    blocks: list[list[tuple[int, str]]]


# A text is the site's only if at least so many different pages hold it.
_LEAST_PAGES = 3
_ROOT = Element("", 0, 0, 0, False, False, False, False)


@lru_cache(maxsize=1 << 14)
def _read(tag: str, attributes: str, inside: bool) -> tuple[str, bool, bool, bool]:
    """An element's label, and whether it is marked as an article, silent and apart; ``inside`` an article or not."""
    named = {k.lower(): v.lower().strip("\"'").split() for k, v in _ATTRIBUTE.findall(attributes)}
    names = {v for k in ("class", "id", "role") for v in named.get(k, ())}
    heading = {"header"} if inside else set()
    silent = tag in APART_TAGS - heading or "hidden" in named
    apart = tag == "form" or (tag not in ("html", "body") and not names.isdisjoint(APART_NAMES - heading))
    article = tag in ARTICLE_TAGS or not ARTICLE_NAMES.isdisjoint(named.get("role", []) + named.get("itemprop", []))
    label = ".".join([tag, *sorted(w for v in named.get("class", ()) for w in _WORD.findall(v))])
    return label + "*" * article, article, silent, apart


def _open(parent: Element, place: int, tag: str, attributes: str) -> Element:
    # Long attributes, such as embedded images, aren't worth remembering.
    label, article, silent, apart = (_read if len(attributes) < 300 else _read.__wrapped__)(tag, attributes, parent.inside)
    path = xxhash.xxh64_intdigest(f"{parent.path}/{label}") >> 1
    return Element(tag, path, place, parent.depth + 1, article, parent.silent or silent, apart, parent.inside or article)


def parse(html: str) -> Page:
    """The elements and text blocks of a page, in order."""
    elements, blocks = [_ROOT], []
    stack, pieces, at = [0], [], 0

    def end_block() -> None:
        if pieces:
            blocks.append(pieces.copy())
            pieces.clear()

    def add(text: str) -> None:
        if text and not elements[stack[-1]].silent:
            pieces.append((stack[-1], unescape(text)))

    def close(tag: str, within: frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            open_tag = elements[stack[i]].tag
            if open_tag == tag:
                del stack[i:]
                return
            if open_tag in within:
                return

    while found := _MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        slash, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append((stack[-1], " "))
        if tag not in INLINE:
            end_block()
        if slash:
            close(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                close("p", _P_HOLDERS)
            if tag == "li":
                close("li", _LISTS)
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
                continue
            if not attributes.endswith("/") or tag not in ("svg", "path"):
                elements.append(_open(elements[stack[-1]], stack[-1], tag, attributes))
                stack.append(len(elements) - 1)
    add(html[at:])
    end_block()
    return Page(elements, blocks)


def _sizes(page: Page, kept: list[bool] | None = None) -> list[int]:
    """How much text each element holds, in all or in the elements to keep."""
    sizes = [0] * len(page.elements)
    for block in page.blocks:
        for place, text in block:
            if (kept is None or kept[place]) and not text.isspace():
                sizes[place] += len(text)
    for place in range(len(sizes) - 1, 0, -1):
        sizes[page.elements[place].parent] += sizes[place]
    return sizes


def _within(page: Page, slots: set[int]) -> list[bool]:
    """For each element, whether it belongs to one of the elements at ``slots``.

    Elements inside a slot that are named as apart don't, unless they are or enclose
    the article. Articles within an article, such as comments, don't count as one.
    """
    holds = [e.article for e in page.elements]
    for place in range(len(holds) - 1, 0, -1):
        holds[page.elements[place].parent] |= holds[place]
    inside: list[bool] = []
    in_article: list[bool] = []
    for place, element in enumerate(page.elements):
        above = place > 0 and in_article[element.parent]
        in_article.append(above or element.article)
        apart = element.apart and (above or not holds[place])
        inside.append(place in slots or (place > 0 and inside[element.parent] and not apart))
    return inside


def _own_slots(page: Page) -> set[int]:
    """The slot of a page that doesn't follow its host's template: its first article with text, or all of it."""
    sizes = _sizes(page)
    first = next((i for i, e in enumerate(page.elements) if e.article and sizes[i]), 0)
    return {i for i, e in enumerate(page.elements) if e.path == page.elements[first].path}


def _join(pieces: list[tuple[int, str]]) -> str:
    return " ".join("".join(text for _, text in pieces).split())


def _text_token(page: Page, block: list[tuple[int, str]]) -> int:
    """The token of a block: a hash of its path and text."""
    return xxhash.xxh64_intdigest(f"{page.elements[block[0][0]].path}:{_join(block)}") >> 1


def _blocks_in(page: Page, slots: set[int]) -> list[tuple[list[tuple[int, str]], str]]:
    """The blocks with text in one of the elements at ``slots``, each with that text."""
    kept = _within(page, slots)
    found = ((block, _join([piece for piece in block if kept[piece[0]]])) for block in page.blocks)
    return [(block, text) for block, text in found if text]


def _article_blocks(page: Page, slot: int | None) -> list[tuple[list[tuple[int, str]], str]]:
    """The blocks in ``slot``, or in the page's own article if it has no such slot or nothing in it."""
    slots = {i for i, e in enumerate(page.elements) if e.path == slot}
    return (_blocks_in(page, slots) if slots else []) or _blocks_in(page, _own_slots(page))


def article(page: Page, slot: int | None, repeated: frozenset[int] = frozenset()) -> str:
    """The blocks in ``slot``, one per line, without those whose token is in ``repeated``."""
    return "\n".join(text for block, text in _article_blocks(page, slot) if not repeated or _text_token(page, block) not in repeated)


def templates(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", most: float = 0.5) -> DataFrame:
    """The article's slot of each host: ``host`` and ``slot``, the hash of an element's path, and
    ``repeated``, the tokens of texts that most of its pages hold (see :func:`site_texts`).

    A host whose pages share no template has no row.
    """

    def rows(seen: dict[tuple[str, int], list[int]]) -> pa.RecordBatch:
        names, paths = [*zip(*seen)] or [(), ()]
        numbers = [paths, *([*zip(*seen.values())] or [()] * 8)]
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array(c, pa.int64()) for c in numbers)],
            ["host", "path", "pages", "n", "chars", "whole", "vector", "depth", "article", "variety"],
        )

    # Texts have depth -1. ``variety`` has a bit for each different page, in 63 places, so that copies of a page count once.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, int], list[int]] = {}
            for name, key, html in zip(*(c.to_pylist() for c in batch.columns)):
                page = parse(html or "")
                counts: dict[int, list[int]] = {}
                for element, size, whole in [*zip(page.elements, _sizes(page, _within(page, {0})), _sizes(page))][1:]:
                    if element.tag not in INLINE:
                        row = counts.setdefault(element.path, [0, 0, 0, element.depth, element.article])
                        row[0] += 1
                        row[1] += size
                        row[2] += whole
                digest = xxhash.xxh64()
                for block in page.blocks:
                    if _join(block):
                        token = _text_token(page, block)
                        digest.update(token.to_bytes(8))
                        counts.setdefault(token, [0, 0, 0, -1, False])[0] += 1
                for path, (n, size, whole, depth, marked) in counts.items():
                    row = seen.setdefault((name, path), [0, 0, 0, 0, 0, depth, int(marked), 0])
                    row[0] += 1
                    row[1] += n
                    row[2] += size
                    row[3] += whole
                    row[4] ^= xxhash.xxh64_intdigest(f"{key}:{n}") >> 1
                    row[7] |= 1 << digest.intdigest() % 63
                if len(seen) >= 50_000:
                    yield rows(seen)
                    seen = {}
            yield rows(seen)

    read = pages.select(
        host(F.col(url_column)).alias("host"), F.col(id_column).cast("string").alias("page"), F.col(html_column).alias("html")
    )
    tokens = (
        read.mapInArrow(run, "host string, path long, pages long, n long, chars long, whole long, vector long, depth long, article long, variety long")
        .groupBy("host", "path")
        .agg(
            *[F.sum(c).alias(c) for c in ("pages", "n", "chars", "whole")], F.bit_xor("vector").alias("vector"),
            *[F.max(c).alias(c) for c in ("depth", "article")], F.bit_count(F.bit_or("variety")).alias("variety"),
        )
        .where((F.col("depth") >= 0) | ((F.col("n") == F.col("pages")) & (F.col("variety") >= _LEAST_PAGES)))
        .checkpoint()
    )
    elements = tokens.where("depth >= 0")
    classes = elements.groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.max("n").alias("n"), F.collect_list(F.struct("path", "chars", "whole", "depth", "article")).alias("tokens")
    )
    sizes = classes.groupBy("host").agg(
        F.max("pages").alias("all"), *[F.max(F.array_max(f"tokens.{c}")).alias(f"all_{c}") for c in ("chars", "whole")]
    )
    valid = (
        classes.join(sizes, "host")
        .where((F.col("n") == F.col("pages")) & (F.col("pages") >= most * F.col("all")) & (F.size("tokens") > 1))
        .select("host", "all_chars", "all_whole", F.inline("tokens"))
    )
    # Where nearly all text is in elements named as apart, the names say nothing about the article.
    named = F.col("all_chars") >= 0.1 * F.col("all_whole")
    valid = valid.select(
        "host", "path", "depth", "article", F.when(named, F.col("chars")).otherwise(F.col("whole")).alias("chars"),
        F.when(named, F.col("all_chars")).otherwise(F.col("all_whole")).alias("text"),
    )
    # An article element if there is one, outermost first; else the innermost slot with most of the text.
    is_article = F.col("article") == 1
    rank = F.struct(is_article, F.when(is_article, -F.col("depth")).otherwise(F.col("depth")), F.col("chars"), F.col("path"))
    slots = valid.where((F.col("chars") > 0) & (is_article | (F.col("chars") >= 0.8 * F.col("text"))))
    common = elements.groupBy("host").agg(F.max("pages").alias("all"), F.max("variety").alias("different"))
    repeated = (
        tokens.where("depth < 0").join(common, "host")
        .where((F.col("pages") >= most * F.col("all")) & (F.col("variety") >= most * F.col("different")))
        .groupBy("host").agg(F.collect_list("path").alias("repeated"))
    )
    return slots.groupBy("host").agg(F.max_by("path", rank).alias("slot")).join(repeated, "host", "left")


def site_texts(known: DataFrame) -> DataFrame:
    """``host`` and ``repeated``: of the texts that most pages of a host hold, those that belong to the site.

    ``known`` has ``host``, ``html``, ``slot`` and ``repeated``. A text is the site's if, on three pages and a quarter of
    those that hold it, at least half of the other blocks in the slot are the page's own. Versions of one
    article have little of their own, so their common text stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, int], list[int]] = {}
            for name, html, slot, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                page, common = parse(html or ""), set(repeated)
                tokens = [_text_token(page, block) for block, _ in _article_blocks(page, slot)]
                own = sum(token not in common for token in tokens)
                for token in common.intersection(tokens):
                    row = seen.setdefault((name, token), [0, 0])
                    row[0] += 1
                    row[1] += own > 0 and 2 * own >= len(tokens) - 1
            names, tokens = [*zip(*seen)] or [(), ()]
            pages, among_own = [*zip(*seen.values())] or [(), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array(c, pa.int64()) for c in (tokens, pages, among_own))],
                ["host", "path", "pages", "among_own"],
            )

    counted = known.where(F.size("repeated") > 0).select("host", "html", "slot", "repeated")
    counted = counted.mapInArrow(run, "host string, path long, pages long, among_own long")
    sums = counted.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("among_own").alias("among_own"))
    belongs = (F.col("among_own") >= _LEAST_PAGES) & (4 * F.col("among_own") >= F.col("pages"))
    return sums.where(belongs).groupBy("host").agg(F.collect_list("path").alias("repeated"))


def extract(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", few_hosts: int = 100_000
) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, one row per row.

    The text is the article's, without navigation, headers, footers, sidebars, notices,
    adverts, forms and comments, and without texts that the site repeats on most pages. White space within a block becomes one space, and
    blocks are joined by ``\\n``. NULL, empty and text-free pages have an empty text.
    Pages without a host share one template. Templates are sent to all tasks if they and
    their repeated texts are at most ``few_hosts`` in all; more are joined by host. Other columns of ``pages`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in (2, 3, 4)]
            texts = [article(parse(html or ""), slot, frozenset(repeated or ())) for html, slot, repeated in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))

    def with_template(found: DataFrame) -> DataFrame:
        size = found.agg(F.sum(1 + F.coalesce(F.array_size("repeated"), F.lit(0)))).first()[0] or 0
        return rows.join(F.broadcast(found) if size <= few_hosts else found, host(F.col("url")) == F.col("host"), "left")

    slots = templates(pages, id_column, url_column, html_column).checkpoint()
    belonging = site_texts(with_template(slots))
    slots = slots.drop("repeated").join(belonging, "host", "left").checkpoint()
    return with_template(slots).select("page_id", "url", "html", "slot", "repeated").mapInArrow(run, f"page_id {pages.schema[id_column].dataType.simpleString()}, url string, text string")

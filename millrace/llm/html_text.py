"""Main text of web pages, with site templates removed.

Parts that a site repeats on many of its pages are not what a page is about.
Spark counts, per host and per section of a host, the pages that hold each element
subtree, and subtrees recurring on many of them are deleted. What a page marks as something else than
its article (menus, footers, forms, adverts, comments and so on) goes as well,
also on hosts with few pages. Where a page has a ``main`` element, or ``article``
elements with most of its text, only what is in them counts. A subtree is no template
if the rest of the text is the same wherever it recurs: an article that a site prints
on several pages stays whole. Within the main text only boxes can be templates, not
headings, paragraphs or items, which articles of one kind have in common.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import free_name, read_table, stored

# A subtree is a template when at least this many pages with different texts have it, and this share of the host or section.
LEAST_PAGES = 5
LEAST_SHARE = 0.3

# Comments, elements whose content is no markup, declarations, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|iframe|template|xmp)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

MAIN = {"article", "main"}
# Elements that never hold main text.
ASIDE = set("nav footer aside form head select button svg canvas dialog menu object audio video datalist".split())
# Words in a class, id or role that mark such a part.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored cookie cookies consent "
    "notice gdpr newsletter subscribe subscription sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
    "masthead share sharing social popup modal overlay widget "
    "toolbar pagination pager login signup search complementary contentinfo".split()
)
COMMENT_MARKS = set("comment comments disqus respond".split())
# These words mark links to other pages, but only alone or with a word for such pages.
LINK_MARKS = {"related", "recommended"}
LINKED = set("post posts article articles story stories news link links item items page pages content reading products".split())
# With one of these a name tells how a page is laid out or what state it is in, not what a part is.
STATES = set("has have with without no not is hide show open closed enabled disabled active layout template".split())
# Elements within a line; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of their kind, up to the container they belong to.
SIBLINGS = {
    "p": set("article main section div td th li dd blockquote body table".split()),
    "li": {"ul", "ol", "menu"},
    "dt": {"dl"},
    "dd": {"dl"},
    "tr": {"table"},
    "td": {"table", "tr"},
    "th": {"table", "tr"},
    "option": {"select"},
}
# Elements whose text articles of one kind may have in common.
COMMON = set("h1 h2 h3 h4 h5 h6 p li dt dd td th tr caption figcaption blockquote pre".split())
# Blocks that end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)


class Element(NamedTuple):
    """An element with the blocks it spans, and whether its text may count."""

    name: str
    first: int
    kept: bool
    main: str  # the ``main`` or ``article`` element that it is in, or is
    cause: str  # what the outermost element that doesn't count was left out for


class Page(NamedTuple):
    blocks: list[str]
    kept: list[bool]
    main: list[str]
    subtrees: list[tuple[str, int, int]]  # name and block range


def _mark(attributes: str) -> str:
    """What class, id and role mark an element as: a ``part`` beside the text, ``comments`` or nothing."""
    found = ""
    for value in NAMED.findall(attributes):
        for name in "".join(value).lower().split():
            words = {word for word in re.split(r"[^a-z]+", name) if word}
            if words & STATES:
                continue
            if words & COMMENT_MARKS:
                return "comments"
            if words & MARKS or (words & LINK_MARKS and words <= LINK_MARKS | LINKED):
                found = "part"
    return found


def parse(source: str) -> Page:
    """Split a page into blocks of text and the element subtrees around them."""
    page = Page([], [], [], [])
    line: list[str] = []
    opened = [Element("", 0, True, "", "")]
    shared: set[tuple[int, int]] = set()

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            page.blocks.append(text)
            page.kept.append(opened[-1].kept)
            page.main.append(opened[-1].main)

    def close(depth: int) -> None:
        if any(element.name not in INLINE for element in opened[depth:]):
            end_block()
        for element in reversed(opened[depth:]):
            blocks = element.first, len(page.blocks)
            if element.main and element.name in COMMON:
                shared.add(blocks)
            elif element.name not in MAIN | INLINE and blocks[0] < blocks[1] and blocks not in shared:
                page.subtrees.append((element.name, *blocks))
        del opened[depth:]

    def innermost(name: str, within: set[str]) -> int:
        for depth in range(len(opened) - 1, 0, -1):
            if opened[depth].name == name:
                return depth
            if opened[depth].name in within:
                break
        return 0

    at = 0
    for found in MARKUP.finditer(source):
        if found.start() > at:
            text = source[at : found.start()]
            line.append(html.unescape(text) if "&" in text else text)
        at = found.end()
        name = found[3] or found[6]
        if not name:
            continue
        name, attributes = name.lower(), found[4] or found[7] or ""
        if found[2] or found[5]:
            depth = innermost(name, set())
            if depth:
                close(depth)
            continue
        if name not in INLINE:
            if name in ENDS_PARAGRAPH and (depth := innermost("p", SIBLINGS["p"])):
                close(depth)
            elif name in SIBLINGS and (depth := innermost(name, SIBLINGS[name])):
                close(depth)
            end_block()
        if name in EMPTY or attributes.endswith("/") and name not in INLINE:
            continue
        outer = opened[-1]
        cause = outer.cause
        if name in MAIN and not outer.main and (cause in ("part", "form") or name == "main"):
            # What holds the article is no part beside it, whatever its class says. Some sites put all into one form.
            cause = ""
        if not cause and name in ASIDE or name == "header" and not outer.main:
            cause = cause or name
        elif not cause and name not in ("html", "body") and (name not in MAIN or outer.main):
            cause = _mark(attributes)
        opened.append(Element(name, len(page.blocks), not cause, outer.main or (name if name in MAIN else ""), cause))
    if at < len(source):
        line.append(html.unescape(source[at:]))
    close(1)
    end_block()
    return page


def _prints(page: Page) -> np.ndarray:
    """A fingerprint of every subtree's element and text."""
    texts = [f"{name}\n" + "\n".join(page.blocks[first:last]) for name, first, last in page.subtrees]
    return pd.util.hash_array(np.array(texts, object), categorize=False).view(np.int64) if texts else np.zeros(0, np.int64)


def _counted(page: Page, kept: np.ndarray | None = None) -> np.ndarray:
    """Which blocks are main text, of those ``kept`` (by default all that the page itself marks as text).

    Text outside ``main`` never counts beside it. Articles may be mere teasers,
    so text outside them doesn't count only if they have most of the text.
    """
    kept = np.array(page.kept, bool) if kept is None else kept
    within = np.array(page.main, object)
    if (np.array(page.kept, bool) & (within == "main")).any():
        return kept & (within == "main")
    sizes = np.array([len(block) for block in page.blocks]) * kept
    article = within == "article"
    return kept & article if 2 * sizes[article].sum() > sizes.sum() else kept


def _rests(page: Page) -> np.ndarray:
    """For every subtree, a fingerprint of the main text without it."""
    if not page.subtrees:
        return np.zeros(0, np.int64)
    blocks = pd.util.hash_array(np.array(page.blocks, object), categorize=False) * _counted(page)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(blocks, dtype=np.uint64)))
    first, last = np.array([subtree[1:] for subtree in page.subtrees]).T
    return (sums[-1] - (sums[last] - sums[first])).view(np.int64)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct subtrees with the rest of its text, and a NULL one to count the page by, for its host and its section."""
    for batch in batches:
        sites, prints, rests = [], [], []
        for *within, source in zip(*(batch.column(name).to_pylist() for name in ("host", "section", "html"))):
            page = parse(source or "")
            found = dict(zip(_prints(page).tolist(), _rests(page).tolist()))
            for site in within:
                if site is not None:
                    sites += [site] * (len(found) + 1)
                    prints += [None, *found]
                    rests += [None, *found.values()]
        columns = [pa.array(sites, pa.string()), pa.array(prints, pa.int64()), pa.array(rests, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["site", "subtree", "rest"])


def main_text(source: str, templates: set[int]) -> str:
    """The page's main text without the given subtrees; blocks are joined by a space."""
    page = parse(source)
    kept = np.array(page.kept, bool)
    if templates:
        for print_, (_, first, last) in zip(_prints(page).tolist(), page.subtrees):
            if print_ in templates:
                kept[first:last] = False
    return " ".join(page.blocks[i] for i in np.flatnonzero(_counted(page, kept)))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1))


def section_of(url: Column) -> Column:
    """The host with the first folder of the path; NULL without one."""
    return F.nullif(F.lower(F.regexp_extract(url, "(?s)^[^/?#]*://([^/?#]*/[^/?#]+)/", 1)), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """Per host and section, the fingerprints of subtrees that recur on many of its pages.

    Takes ``host``, ``section`` and ``html``; returns ``site`` (either of the
    two) and ``templates``. The list is short: a page has a bounded number of
    subtrees, and each template is on a fixed share of pages.
    """
    found = pages.mapInArrow(_subtrees, "site string, subtree long, rest long").groupBy("site", "subtree", "rest").count()
    counts = found.groupBy("site", "subtree").agg(F.sum("count").alias("count"), F.count("rest").alias("rests"))
    counts = stored(counts, "subtrees")
    totals = counts.where("subtree is null").select("site", F.col("count").alias("pages"))
    often = counts.where(F.col("subtree").isNotNull() & (F.col("rests") >= LEAST_PAGES)).join(totals, "site")
    often = often.where(F.col("count") >= LEAST_SHARE * F.col("pages"))
    return stored(often.groupBy("site").agg(F.collect_list("subtree").alias("templates")), "templates")


def _texts(templates: str, text: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(templates).to_pylist()
            texts = [main_text(s or "", set(t or ())) for s, t in zip(batch.column("html").to_pylist(), known)]
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("html", templates)}
            yield pa.RecordBatch.from_pydict({**columns, text: pa.array(texts, pa.string())})

    return rows


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by the page's main text, in a new column ``text``.

    Needs ``url`` for the host; pages without one form a host of their own. A
    NULL or empty page has an empty text. Other columns stay.
    """
    host, section, templates, more, text = (
        free_name(pages, name) for name in ("host", "section", "templates", "section_templates", "text")
    )
    hosted = pages.withColumns({host: host_of(F.col("url")), section: section_of(F.col("url"))})
    known = site_templates(hosted.select(F.col(host).alias("host"), F.col(section).alias("section"), "html"))
    others = [name for name in pages.columns if name != "html"]
    schema = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in others)
    for site, found in ((host, templates), (section, more)):
        hosted = hosted.join(known.select(F.col("site").alias(site), F.col("templates").alias(found)), site, "left")
    none = F.array().cast("array<bigint>")
    both = F.concat(F.coalesce(F.col(templates), none), F.coalesce(F.col(more), none)).alias(templates)
    joined = hosted.select(*others, "html", both)
    return joined.mapInArrow(_texts(templates, text), f"{schema}, `{text}` string")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))

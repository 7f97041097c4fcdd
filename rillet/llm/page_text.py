"""Main text of web pages, found through the template that pages of one host share.

A page's block elements are its tokens, told apart by their path of tags, ids and classes. Tokens that occur
equally often on each page of a host form an equivalence class. Classes found on most of the pages are
valid, and as a path lies within its parent's, they nest into the host's template. Between its elements
lie slots, and what these hold on all pages together tells what they are for:

- the article is the innermost element that occurs once a page and has nearly all the running text;
- slots that hold mostly links, and texts worded alike on most pages, are furniture of the site;
- so is a form or a template element named as such (an advert, a comment list), unless it is a heading or has most
  of the text. A name that only some pages use, such as a section's, says nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rillet.session import materialize

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(?P<skip>script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr input link meta param source track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements outside the article. A header's headings within an article belong to it.
ASIDE_TAGS = frozenset("aside button dialog footer head menu nav".split())
# Words in the names of template elements that hold no part of the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|form|header|login|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|respond|search|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Pages that a template takes at least, and the share of a host's pages that have its elements.
LEAST_PAGES, MOST = 3, 0.5
# Share of the running text that the article's element has.
NEARLY_ALL = 0.9


class Run(NamedTuple):
    """Text between block tags, or the opening of an element. An element's key stands for its path."""

    key: int
    parent: int
    depth: int = 0
    text: str = ""
    linked: int = 0  # characters of the text in links
    opens: bool = False
    heading: bool = False
    aside: bool = False  # within an element that no article has, or within a header without being a heading
    header: bool = False
    article: bool = False
    named: bool = False  # the element's own name speaks against it
    form: bool = False


def key(*parts: object) -> int:
    """A signed 64-bit hash of an element's path, or of a text in an element."""
    return xxh3_64_intdigest("\n".join(map(str, parts))) - 2**63


def blocks(html: str) -> Iterator[Run]:
    """The openings of block elements and the texts between block tags, in page order."""
    stack = [("", Run(0, 0))]
    held: list[str] = []
    links = linked = 0

    def flush() -> Iterator[Run]:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        around = stack[-1][1]
        if text:
            yield around._replace(text=text, linked=min(linked, len(text)), aside=around.aside or around.header and not around.heading)
        held.clear()
        linked = 0

    for found in _MARKUP.finditer(html):
        if found["text"]:
            held.append(found["text"])
            linked += len(found["text"].strip()) if links else 0
        elif found["tag"] and (tag := found["tag"].lower()) in INLINE:
            links = max(links + (-1 if found["end"] else 1), 0) if tag == "a" else links
        elif found["tag"]:
            yield from flush()
            if found["end"]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                del stack[at or len(stack):]
            elif tag not in VOID:
                if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                    stack.pop()
                names = " ".join(sorted(name.strip("\"'") for name in _NAMES.findall(found["rest"])))
                around, heading = stack[-1][1], tag in HEADINGS
                # A header outside the article is the page's; one within it holds the article's title.
                aside = around.aside or tag in ASIDE_TAGS or tag == "header" and not around.article
                stack.append((tag, Run(key(around.key, tag, names), around.key, around.depth + 1, heading=heading, aside=aside,
                                       header=around.header or tag == "header", article=around.article or tag in ("article", "main"),
                                       named=tag == "form" or not heading and bool(ASIDE_WORDS.search(names)), form=tag == "form")))
                yield stack[-1][1]._replace(opens=True)
    yield from flush()


class Part(NamedTuple):
    """What a page may share with others of its host: an element, or a text outside articles."""

    key: int
    text: bool
    depth: int
    n: int
    running: int  # characters outside links and asides, in all of the element
    linked: int
    page_running: int
    title: bool  # has the page's first heading
    named: bool
    article: bool


def page_parts(html: str | None) -> list[Part]:
    elements: dict[int, list] = {0: [Run(0, 0), 1, 0, 0, False]}
    texts: Counter = Counter()
    title = False
    for run in blocks(html or ""):
        if run.opens:
            found = elements.setdefault(run.key, [run, 0, 0, 0, False])
            found[1] += 1
            if run.heading and not run.aside and not title:
                found[4] = title = True
        elif not run.aside:
            elements[run.key][2] += len(run.text) - run.linked
            elements[run.key][3] += run.linked
            if not run.article:
                texts[run.key, run.text] += 1
    for run, _, running, linked, first in reversed(elements.values()):  # parents come before their children
        if run.key:
            around = elements[run.parent]
            around[2:] = around[2] + running, around[3] + linked, around[4] or first
    total = elements[0][2]
    return [*(Part(run.key, False, run.depth, n, running, linked, total, first or not title, run.named, run.article and not run.form)
              for run, n, running, linked, first in elements.values()),
            *(Part(key(*found), True, 0, n, n * len(found[1]), 0, total, False, False, False) for found, n in texts.items())]


def article_text(html: str | None, root: int, furniture: Container[int], template: Container[int]) -> str:
    """Texts of the page within the article's element ``root``, without ``furniture`` (elements) and ``template`` (texts).

    A page without that element is searched whole. One of nothing but template texts is returned with them.
    """
    runs = list(blocks(html or ""))
    root = root if any(run.key == root for run in runs) else 0
    within, out = {0: root == 0}, {0: False}
    for run in runs:
        if run.opens:
            within[run.key] = within[run.parent] or run.key == root
            out[run.key] = out[run.parent] or run.key in furniture
    kept = [run for run in runs if run.text and within[run.key] and not run.aside and not out[run.key]]
    own = [run.text for run in kept if run.article or key(run.key, run.text) not in template]
    return " ".join(own or [run.text for run in kept])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, root, furniture, template``: the key of each host's article element, and those of elements and
    of texts that belong to the site."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, page, *part) for host, page, html in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for part in page_parts(html)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    long, flag = pa.int64(), pa.bool_()
    kinds = {"host": pa.string(), "page": long, "key": long, "text": flag, "depth": long, "n": long, "running": long, "linked": long,
             "page_running": long, "title": flag, "named": flag, "article": flag}
    seen = pages.select("host", F.xxhash64("page_id", "url").alias("page"), "html").mapInArrow(
        run, "host string, page long, key long, text boolean, depth long, n long, running long, linked long, page_running long, "
             "title boolean, named boolean, article boolean")
    # Equal sums of hashes stand for equal vectors of counts over the host's pages.
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector")
    sums = [F.sum(c).alias(c) for c in ("n", "running", "linked", "page_running")]
    parts = materialize(seen.groupBy("host", "text", "key").agg(
        vector, F.count("*").alias("pages"), *sums, F.count_if("title").alias("titles"), F.first("depth").alias("depth"),
        F.first("named").alias("named"), F.first("article").alias("article")), "page-parts")
    # The page itself is the part with key 0, which every page has.
    sizes = parts.where("key = 0 AND NOT text").select("host", F.col("pages").alias("all_pages"), F.col("running").alias("all_running"))
    minor = F.col("running") <= MOST * F.col("page_running")
    few = F.col("all_pages") < LEAST_PAGES
    elements = parts.where("NOT text AND key != 0").join(sizes, "host").where(few | (F.col("pages") >= MOST * F.col("all_pages")))
    root = (~few & (F.col("n") == F.col("pages")) & (F.col("running") >= NEARLY_ALL * F.col("all_running"))
            & (F.col("titles") >= MOST * F.col("pages")))
    # Two pages show no template. There only forms count within the article, names outside it.
    furniture = minor & F.when(few, F.col("named") & ~F.col("article")).otherwise(F.col("named") | (F.col("linked") > F.col("running")))
    classes = elements.where(~few).select("host", "vector").distinct()
    shared = (parts.where(F.col("text") & (F.col("pages") >= LEAST_PAGES) & minor).join(classes, ["host", "vector"], "left_semi")
              .groupBy("host").agg(F.collect_list("key").alias("template")))
    return (elements.groupBy("host").agg(F.max_by(F.when(root, F.col("key")), F.when(root, F.col("depth"))).alias("root"),
                                         F.collect_list(F.when(furniture, F.col("key"))).alias("furniture"))
            .join(shared, "host", "left"))


def page_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the article of every page, blocks joined by one space.

    Reads ``page_id, url, html``. A page without text, with null html included, has an empty one.
    Pages without a host in their url share one template; rows may repeat a page_id. Hosts with
    fewer than ``LEAST_PAGES`` pages have no template, for two pages may be copies.
    """
    pages = pages.select("page_id", "url", "html", F.coalesce(F.regexp_extract(F.lower("url"), r"^\w+://([^/:?#]+)", 1), F.lit("")).alias("host"))
    templates = materialize(host_templates(pages), "page-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(html.as_py(), root.as_py() or 0, set(furniture.as_py() or ()), set(template.as_py() or ()))
                     for html, root, furniture, template in zip(*batch.columns[2:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (pages.join(templates, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "root", "furniture", "template")
            .mapInArrow(run, "page_id long, url string, text string"))

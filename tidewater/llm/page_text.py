"""The main text of web pages, without what the pages of a site have in common.

Menus, notices, adverts and footers are built from a site's templates, so their
elements come back on page after page.  Every element's subtree gets a digest, Spark
counts the digests of each host, and subtrees that many different pages share are
deleted.  Elements that say what they are (``nav``, ``class="comments"``, ...) go as
well, which covers hosts with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import configure, work_dir

from .html_tree import RAW, Tree, attributes, parse
from .text_arrays import text_slices

#: A subtree is part of a template once so many different pages of a host hold it.
MANY = 5

#: Elements that are never part of the running text.
_UNSEEN = RAW | frozenset("head noscript template svg canvas object audio video button select datalist".split())
_APART = frozenset("nav aside footer form dialog menu search".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
#: Words in a class or id that name such parts of a page.
_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo related share sharing
    sidebar social sponsor sponsored subscribe""".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Parts of an article that a template may fill; single paragraphs, headings and list items
#: are the author's, however often they are repeated.
_BOXES = frozenset("div section ul ol dl table figure details center fieldset".split())


def _named(tree: Tree, node: int, inside: bool) -> bool:
    """Whether an element says that it is no part of the main text."""
    element = tree.elements[node]
    if element.tag in _UNSEEN or element.tag in _APART or element.tag == "header" and not inside:
        return True
    if not element.attributes or element.tag in ("html", "body", "main"):
        return False
    given = attributes(element)
    if "hidden" in given or given.get("role", "").lower() in _ROLES:
        return True
    for name in f"{given.get('class', '')} {given.get('id', '')}".split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if words and words[0] not in ("has", "no", "with", "without") and (
                [words[0]] == words and words[0] in _NAMES if element.tag == "article" else not _NAMES.isdisjoint(words) or words[-1] == "header" and not inside):
            return True
    return False


def _within(tree: Tree, tags: tuple[str, ...]) -> list[bool]:
    """Flags the elements that are, or lie in, an element of ``tags``."""
    inside: list[bool] = []
    for element in tree.elements:
        inside.append(element.tag in tags or element.parent >= 0 and inside[element.parent])
    return inside


def _lengths(tree: Tree) -> list[int]:
    """Characters of text in each element's subtree."""
    sizes = [0] * len(tree.elements)
    for node, text in tree.texts:
        sizes[node] += len(text or "")
    for node in range(len(sizes) - 1, 0, -1):
        sizes[tree.elements[node].parent] += sizes[node]
    return sizes


def _candidates(tree: Tree, inside: list[bool]) -> list[bool]:
    """Flags the elements that a template may fill: all outside an article, and in it the
    boxes that don't hold most of its text."""
    sizes = _lengths(tree)
    whole = sum(sizes[n] for n, element in enumerate(tree.elements) if inside[n] and not inside[element.parent])
    return [element.parent >= 0 and sizes[n] > 0 and element.tag not in ("html", "body")
            and (not inside[n] or element.tag in _BOXES and 2 * sizes[n] <= whole) for n, element in enumerate(tree.elements)]


def page_parts(html: str) -> tuple[int, list[int]]:
    """A digest of the page's own content, and those of all subtrees that a template may fill.

    Copies of an article count as one page, so they don't turn its text into a template.
    """
    tree = parse(html)
    inside = _within(tree, ("article", "main"))
    own = [tree.digests[n] for n, element in enumerate(tree.elements) if inside[n] and not inside[element.parent]]
    may = _candidates(tree, inside)
    return sum(own or tree.digests[:1]) & (1 << 63) - 1, sorted({tree.digests[n] for n in range(len(may)) if may[n]})


def main_text(html: str, templates: set[int]) -> tuple[str, int]:
    """The main text of a page, one line per block, and how many subtrees of ``templates`` went."""
    tree = parse(html)
    inside = _within(tree, ("article", "main"))
    may, gone, shared = _candidates(tree, inside), [], 0
    for node, element in enumerate(tree.elements):
        above = element.parent >= 0 and gone[element.parent]
        common = not above and may[node] and tree.digests[node] in templates
        shared += common
        gone.append(above or common or _named(tree, node, inside[node]))
    left = [(node, text) for node, text in tree.texts if text is None or not gone[node]]
    for tags in (("article",), ("main",)):
        within = _within(tree, tags)
        if any(text and within[node] for node, text in left):
            left = [(node, text) for node, text in left if text is None or within[node]]
            break
    blocks, block = [], []
    for _, text in [*left, (0, None)]:
        if text is not None:
            block.append(text)
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(filter(None, blocks)), shared


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        rows = [page_parts(html) for html in batch.column("html").to_pylist()]
        yield pa.record_batch({"host": batch.column("host"), "page": batch.column("page"), "own": pa.array([own for own, _ in rows], pa.int64()),
                               "parts": pa.array([parts for _, parts in rows], pa.list_(pa.int64()))})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        rows = [main_text(html, set(parts or ())) for html, parts in zip(batch.column("html").to_pylist(), batch.column("parts").to_pylist())]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array([t for t, _ in rows], pa.string()),
                               "n_templates": pa.array([n for _, n in rows], pa.int64())})


def extract_text(pages: DataFrame, many: int = MANY) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and n_templates,
    the number of subtrees deleted because ``many`` different pages of the host or more hold them.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by one line feed.  Null and empty pages give an empty text.  Pages whose url
    names no host (or is null) share no templates; repeated rows are copies of one page.  An
    empty table gives no rows.  Other columns are ignored.
    """
    spark = configure(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = (pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
            .withColumn("page", F.xxhash64("host", "html")))
    path = work_dir(spark, "page_parts")
    (rows.where("host <> '' and html is not null").select(F.xxhash64("host").alias("host"), "page", "html")
     .mapInArrow(_parts, "host long, page long, own long, parts array<long>").write.parquet(path))
    parts = spark.read.parquet(path).select("host", "page", "own", F.explode("parts").alias("part"))
    parts = parts.withColumn("key", F.xxhash64("host", "part"))
    # pages first, then counts: a host with a third of all pages is spread by its parts and pages
    shared = parts.select("key", "own").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= many).select("key")
    deleted = (parts.select("key", "page", "part").distinct().join(shared, "key")
               .groupBy("page").agg(F.collect_list("part").alias("parts")))  # the elements of one page
    return rows.join(deleted, "page", "left").select("page_id", "url", "html", "parts").mapInArrow(
        _texts, "page_id long, url string, text string, n_templates long")

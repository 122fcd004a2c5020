"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one tree: a node is the path of elements
and classes that leads to blocks of text. A block's importance adds up three
parts. Its content is important when it differs from page to page, measured by
the number of pages that repeat the block and by the entropy of all texts of
its node. The presentation of the element around it is important when its
sequence of blocks differs from page to page, which is the entropy of its
styles. Its markup tells articles from menus, adverts, forms and the like.
Blocks of low importance are removed from each page, in articles too.
"""

from __future__ import annotations

import html
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.session import Scratch
from rdfsplit.sources.tables import table_path

#: Up to so many unimportant blocks are sent to every task; beyond that pages are shuffled to meet those of their site.
BROADCAST_BLOCKS = 1 << 18
#: Tasks over which the pages of a site are then spread.
SPREAD = 16
MIN_IMPORTANCE = 0.5
#: A site is judged as if it had so many more pages that are all different, so few pages prove little.
UNSEEN_PAGES = 5
#: What menus and the like, blocks without a telling markup, and articles add to the importance of a content (0 to 1).
MARKUP = (-1.0, 0.0, 0.5)
#: What an element that looks the same on all pages takes away.
SAME_STYLE = 0.25

_RAW = "script|style|noscript|template|textarea|title|iframe"
#: Left out with their content when they are closed before the next one opens.
_DRAWN = "svg|math|object|select"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<({_DRAWN})\b[^>]*+(?<!/)>[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-z!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that hold blocks; others that end a block follow below.
_HOLDERS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figure footer form header li main menu nav ol section table td th tr ul".split())
_BLOCKS = _HOLDERS | frozenset("figcaption h1 h2 h3 h4 h5 h6 head hr html legend option p pre summary tbody tfoot thead".split())
#: Items that end when the next one of their list or table begins.
_ENDS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
_LISTS = frozenset("dl menu ol table ul".split())
_MAIN = frozenset(["article", "main"])
_ASIDE = frozenset("nav footer aside menu dialog".split())
#: Names, or parts of them, that mark what is not the article. "no-sidebar" or "has-menu" tell of the page, not of the element.
_ASIDE_NAMES = re.compile(
    r"(?<!\S)(?!(?:no|not|has|with|without|is)[_-])(?:\S*[_-])?(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal"
    r"|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: An article that is a reader's comment.
_COMMENT_NAMES = re.compile(r"(?<!\S)(?:comment|reply)(?=$|[\s_-])", re.IGNORECASE)
_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav\w*|newsletter|notices?"
    r"|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:$|[\s_-])",
    re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def _key(text: str) -> int:
    raw = text.encode("utf-8", "replace")
    return zlib.crc32(raw) << 31 ^ zlib.adler32(raw)


class _Element:
    """An open element: its node, what its markup tells, and the sequence of text blocks seen in it so far.

    ``kind`` is 2 inside an article, 1 where the markup does not tell, 0 inside
    an element that a name or a form sets aside, and -1 inside menus, site
    footers and the like.
    """

    __slots__ = ("kind", "name", "node", "style")

    def __init__(self, name: str, node: int, kind: int):
        self.name, self.node, self.kind, self.style = name, node, kind, 0


def page_blocks(page: str) -> tuple[list[tuple[int, int, int, int, str]], list[_Element]]:
    """Blocks of text in page order, and the elements that hold them.

    A block is (its node, the node of its element, kind of markup: 0 to 2 as
    in ``MARKUP``, its key on this site, text). A name or a form around the
    page's first article or main part does not set it aside.
    """
    out: list[tuple[int, int, int, int, str]] = []
    held: list[_Element] = []
    stack = [_Element("", 0, 1)]
    pieces: list[str] = []
    leaf, at, aside_leaf, main_seen = "", 0, False, False

    def flush():
        nonlocal main_seen
        text = "".join(pieces)
        pieces.clear()
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            top = stack[-1]
            if not top.style:
                held.append(top)
            top.style = zlib.crc32(leaf.encode("utf-8", "replace"), top.style) or 1
            node = _key(f"{top.node}/{leaf}")
            main_seen |= top.kind == 2
            out.append((node, top.node, 0 if aside_leaf else max(0, top.kind), _key(f"{node}\n{text}"), text))

    for m in _TAG.finditer(page):
        if m.start() > at:
            pieces.append(page[at : m.start()])
        at = m.end()
        name = (m[4] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name not in _BLOCKS:
            continue
        flush()
        names = " ".join(next(filter(None, x), "") for x in _NAMES.findall(m[5])) if m[5] else ""
        leaf, aside_leaf = "", False
        if name not in _HOLDERS:
            if not m[3]:
                leaf, aside_leaf = f"{name}.{names}", name not in ("html", "head") and bool(_ASIDE_NAMES.search(names))
            continue
        if m[3]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), None)
            if depth:
                del stack[depth:]
            continue
        if name in _ENDS:
            around = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name in _LISTS), 0)
            open_item = next((i for i in range(around + 1, len(stack)) if stack[i].name in _ENDS[name]), None)
            if open_item:
                del stack[open_item:]
        above = stack[-1].kind
        if name in _ASIDE or name == "header" and above != 2:
            kind = -1
        elif name in _MAIN:
            kind = 2 if above > 0 or above == 0 and not main_seen and not _COMMENT_NAMES.search(names) else above
        else:
            kind = 0 if above > 0 and (name == "form" or name != "body" and _ASIDE_NAMES.search(names)) else above
        stack.append(_Element(name, _key(f"{stack[-1].node}/{name}.{names}"), kind))
    pieces.append(page[at:])
    flush()
    return out, held


def _nodes(batches):
    """Each node of a page and each block or style below it, once: (host, page, node, block), block null for the node itself.

    Pages whose longest blocks are equal are copies of one page.
    """
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            rows = []
            for host, page in zip(*(c.to_pylist() for c in part.columns), strict=True):
                blocks, held = page_blocks(page or "")
                number = _key(max((b[4] for b in blocks), key=len, default=""))
                below = {(b[0], b[3]) for b in blocks} | {(-e.node, e.style) for e in held}
                rows += [(host, number, *x) for x in below] + [(host, number, node, None) for node in {x for x, _ in below}]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["host", "page", "node", "block"])


def main_text(page: str, low: dict[int, float]) -> str:
    """The blocks that are important enough.

    ``low`` has the importance of contents by block and of presentations by
    the negative node of an element; those that it lacks count 1.
    """
    return "\n".join(
        text for _, element, kind, block, text in page_blocks(page)[0]
        if low.get(block, 1.0) - SAME_STYLE * (1 - low.get(-element, 1.0)) + MARKUP[kind] >= MIN_IMPORTANCE
    )


def _texts(known):
    """Pages (id, url, host, html) to texts, with the unimportant blocks of all sites in ``known``.

    Without ``known``, rows with a ``block`` precede the pages of their site.
    """

    def run(batches):
        site, lists = None, known.value if known else {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                hosts, pages, blocks, values = (part.column(c).to_pylist() for c in range(2, 6))
                texts, keep = [], [b is None for b in blocks]
                for host, page, block, value in zip(hosts, pages, blocks, values, strict=True):
                    if not known and host != site:
                        site, lists = host, {host: {}}
                    if block is None:
                        texts.append(main_text(page or "", lists.get(host, {})))
                    else:
                        lists[host][block] = value
                rows = part.filter(pa.array(keep))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    return run


def _by_site(low: DataFrame) -> dict[str, dict[int, float]]:
    """At most ``BROADCAST_BLOCKS`` rows (host, block, importance) as one dictionary per site."""
    lists: dict[str, dict[int, float]] = {}
    for host, block, importance in zip(*(c.to_pylist() for c in low.toArrow().columns), strict=True):
        lists.setdefault(host, {})[block] = importance
    return lists


def extract_main_text(spark: SparkSession, pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Extract the main text of every page: (id, url, ``text``, ``n_chars``).

    Blocks are joined by a line break; white space inside a block is one
    space. A null page, or one without main text, has an empty text. Pages
    with a null or odd address share one site. Copies of a page, also changed
    ones that keep its longest block, count once in their site's tree. Repeated
    rows are kept; other columns are ignored.
    """
    work = Scratch(spark, "sites")
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_column), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.col(html_column).cast("string").alias("html"), host.alias("host"))
    found = rows.select("host", "html").mapInArrow(_nodes, "host string, page bigint, node bigint, block bigint")
    blocks = work.materialize(found.distinct().groupBy("host", "node", "block").count(), "nodes")
    n = F.sum(F.when(F.col("block").isNotNull(), F.col("count")))
    same = F.sum(F.when(F.col("block").isNotNull(), F.col("count") * F.log("count"))) / n
    pages = F.max(F.when(F.col("block").isNull(), F.col("count")))
    nodes = blocks.groupBy("host", "node").agg(pages.alias("pages"), n.alias("n"), same.alias("same")).where("same > 0")
    seen = F.log(F.col("pages") + UNSEEN_PAGES)
    # Presentation: 1 when every page has its own style, 0 when all share one.
    styles = nodes.where("node < 0").select("host", F.col("node").alias("block"), F.greatest(F.lit(0.0), 1 - F.col("same") / seen).alias("importance"))
    # Content: 1 for a text of one page, 0 for one that all pages with this node have; less where the node's texts have little entropy.
    repeated = blocks.where("node >= 0 AND block IS NOT NULL AND count > 1").join(nodes, ["host", "node"])
    content = (1 - F.log("count") / seen) * (2 - F.col("same") / F.log("n")) / 2
    contents = repeated.select("host", "block", content.alias("importance"))
    # Contents above this are kept whatever their presentation, articles or not, and need not be listed.
    low, n_low = work.materialize_count(contents.where(F.col("importance") < MIN_IMPORTANCE + SAME_STYLE).unionByName(styles), "blocks")
    pages = rows.select("id", "url", "host", "html", F.lit(None).cast("bigint").alias("block"), F.lit(None).cast("double").alias("importance"))
    if n_low <= BROADCAST_BLOCKS:
        known = spark.sparkContext.broadcast(_by_site(low))
    else:
        known = None
        part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
        blocks_first = low.withColumn("part", part).unionByName(pages.withColumn("part", F.pmod(F.xxhash64("id", "html"), F.lit(SPREAD)).cast("int")), True)
        blocks_first = blocks_first.repartition("host", "part").sortWithinPartitions("host", "part", F.col("block").isNull())
        pages = blocks_first.select(pages.columns)
    texts = pages.mapInArrow(_texts(known), "id bigint, url string, text string")
    return texts.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(spark, spark.read.parquet(table_path(tables_dir, "pages")))

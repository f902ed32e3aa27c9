"""The main text of web pages: templates that a site repeats are removed, then page furniture.

Every element's subtree is hashed.  A subtree that many pages of one host share
is part of the site's template and is deleted.  What remains loses the elements
that hold no article text by their name, role or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.storage import stored

#: a subtree on at least this many pages of a host is a template
LEAST_PAGES = 5
#: the pages that share a template are dealt to this many groups, each with its own copy of it
TEMPLATE_PARTS = 16

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg".split())
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_DROPPED = _RAW | set("head nav header footer aside form button select dialog menu object canvas audio video".split())
_CONTENT = set("html body main article h1".split())
_CONTAINERS = set("aside details dialog div dl fieldset figure footer form header menu nav ol section table ul".split())
#: words in a class, id or role that name a part other than the article
_FURNITURE = (
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|share|social|related|recommend\w*|comments?|disqus|replies|"
    r"complementary|contentinfo|search|pagination|pager|login|signup"
)
#: words that say nothing more about such a part
_PLAIN = r"site|page|main|global|top|bottom|left|right|box|bar|block|section|list|wrap\w*|container|slot|area|widget|links?|items?|inner|form|\d+"
#: a name made of such words alone: a share-box, but no share-price
_NAME = re.compile(rf"(?:^|\s)(?:(?:{_PLAIN})[_-])*(?:{_FURNITURE})\d*(?:[_-](?:{_FURNITURE}|{_PLAIN})\d*)*(?=$|\s)", re.I)
#: these hold text of the article, whatever their names
_TEXT = set("p h1 h2 h3 h4 h5 h6 blockquote pre li td th figcaption".split())
_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)", re.S
)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: an opening tag on the left closes an open element on the right
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element:
    """A node of the page; `parts` holds texts and child elements in order."""

    __slots__ = ("name", "attributes", "parts", "subtree")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.attributes, self.parts = name, attributes, []
        #: hash of the subtree if it could be a template
        self.subtree: int | None = None


def mark_subtrees(root: Element) -> set[int]:
    """Hash all subtrees; returns the hashes of those that could be templates.

    These are containers without an article's frame or title.  Paragraphs could
    not be templates, so articles that a site repeats keep their text.
    """
    order, open_parts = [], [root]
    while open_parts:
        element = open_parts.pop()
        order.append(element)
        open_parts += [p for p in element.parts if not isinstance(p, str)]
    found, known = set(), {}
    # from the innermost elements outwards, however deep they are
    for element in reversed(order):
        h = blake2b(f"<{element.name}{element.attributes}>".encode(), digest_size=8)
        own = element.name in _CONTENT
        for part in element.parts:
            below, content = (part.encode(), False) if isinstance(part, str) else known.pop(id(part))
            h.update(below)
            own = own or content
        if not own and element.name in _CONTAINERS:
            element.subtree = int.from_bytes(h.digest(), "big", signed=True)
            found.add(element.subtree)
        known[id(element)] = h.digest(), own
    return found


def parse(html: str) -> Element:
    """The page's tree.  Elements left open end with their parent; stray end tags are ignored."""
    root = Element("")
    stack, at = [root], 0
    while match := _TAG.search(html, at):
        if match.start() > at:
            stack[-1].parts.append(html[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        name = match[2].lower()
        if match[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    del stack[k:]
                    break
            continue
        if name in _BLOCK:
            # a paragraph ends where a block starts, with the formatting left open in it
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == "p" or stack[k].name in _CLOSES.get(name, ()):
                    del stack[k:]
                    break
                if stack[k].name in _BLOCK:
                    break
        element = Element(name, match[3].strip())
        stack[-1].parts.append(element)
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            element.parts.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif name not in _VOID and not match[3].endswith("/"):
            stack.append(element)
    if at < len(html):
        stack[-1].parts.append(html[at:])
    return root


def is_furniture(element: Element) -> bool:
    if element.name in _DROPPED:
        return True
    if element.name in ("html", "body", "main") or element.name in _TEXT or not element.attributes:
        return False
    return any(_NAME.search(unescape(next(filter(None, m.groups()), ""))) for m in _NAMED.finditer(element.attributes))


def main_text(html: str | None, templates: frozenset[int] | set[int] = frozenset()) -> str:
    """The article's blocks, one a line; white space inside a block becomes one space."""
    root = parse(html or "")
    if templates:
        mark_subtrees(root)
    blocks: list[list[str]] = [[]]
    for article in _articles(root) or [root]:
        # what is still to read, last first; None ends a block
        left: list[Element | str | None] = [None, *reversed(article.parts)]
        while left:
            part = left.pop()
            if part is None:
                blocks.append([])
            elif isinstance(part, str):
                blocks[-1].append(unescape(part))
            elif part.name == "br":
                blocks[-1].append(" ")
            elif not is_furniture(part) and part.subtree not in templates:
                if part.name in _BLOCK:
                    blocks.append([])
                    left.append(None)
                left += reversed(part.parts)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def _articles(element: Element) -> list[Element]:
    """The outermost article elements outside page furniture; else the main element, if there is one."""
    for name in ("article", "main"):
        found, open_parts = [], [element]
        while open_parts:
            e = open_parts.pop()
            if is_furniture(e):
                continue
            if e.name == name:
                found.append(e)
            else:
                open_parts += [p for p in reversed(e.parts) if not isinstance(p, str)]
        if found:
            return found
    return []


def page_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """page and templates: the hashes of its subtrees that recur across its host's pages, for each page with any.

    `page` is a hash of page_id and url.
    """

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch["html"].to_pylist():
                found.append(sorted(mark_subtrees(parse(html or ""))))
            yield pa.record_batch(
                [batch["page"], batch["host"], pa.array(found, pa.list_(pa.int64()))], names=["page", "host", "subtrees"]
            )

    hosted = pages.select(F.xxhash64("page_id", "url").alias("page"), _host("url").alias("host"), "html")
    seen = stored(hosted.mapInArrow(subtrees, "page long, host string, subtrees array<long>"))
    seen = seen.select("page", "host", F.explode("subtrees").alias("subtree"))
    known = seen.groupBy("host", "subtree").count().where(F.col("count") >= least_pages)
    # a template can be on all pages of a large host
    known = known.select("host", "subtree", F.explode(F.sequence(F.lit(0), F.lit(TEMPLATE_PARTS - 1))).alias("part"))
    seen = seen.withColumn("part", F.pmod("page", F.lit(TEMPLATE_PARTS)).cast("int"))
    return seen.join(known, ["host", "subtree", "part"]).groupBy("page").agg(F.collect_set("subtree").alias("templates"))


def _host(url: str) -> F.Column:
    """The host that a URL names, in lower case; an unreadable or null URL gives an empty one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """page_id, url and text for each row of `pages`, from the whole html.

    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows are kept and count as pages of their own.  Other columns are
    ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"].to_pylist(), batch["templates"].to_pylist())
            texts = [main_text(html, frozenset(own or ())) for html, own in rows]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    own = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url").alias("page"))
    joined = own.join(page_templates(pages, least_pages), "page", "left").select("page_id", "url", "html", "templates")
    return joined.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

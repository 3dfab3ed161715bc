"""Main text of web pages: site templates found by counting element subtrees per host.

Every element beside a page's article is hashed as a whole. A subtree found on many different
pages of its host belongs to the site's template and is deleted; so are elements whose tag or
class says that they are no content. Boxes inside an article are counted by the different
articles around them, so a copied article keeps all of its parts. An article itself and what it stands in are
never deleted.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import checkpointed
from streamlens.llm.url_filter import host_and_path
from streamlens.sources.tables import read_table

TAG = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
TAG_PART = re.compile(r"""[>"']""")
# Elements whose content is not parsed.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "button", "canvas", "cite", "code", "data", "del", "dfn", "em", "font", "i", "iframe", "img",
    "input", "ins", "kbd", "label", "link", "mark", "meta", "noscript", "object", "q", "s", "samp", "script", "select", "small", "span",
    "strong", "style", "sub", "sup", "svg", "template", "textarea", "time", "tt", "u", "var", "wbr",
}
NO_CONTENT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object", "canvas"}
# Class names, ids and roles of page parts that are no content, and words that such names are combined with.
NO_CONTENT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
}
NEUTRAL_NAMES = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "icons", "inner", "links", "list", "main", "page",
    "post", "posts", "primary", "respond", "secondary", "section", "site", "top", "widget", "wrapper",
}
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# An end of the first kind is implied by a start of the second; a paragraph ends at any block.
CLOSES = {"p": None, "li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
# Elements inside an article that may be boxes of the site's template.
BOXES = {"div", "section", "ul", "ol", "dl", "table", "figure", "details"}
# Template subtrees up to this number (8 bytes each) go to every task; more are joined to their pages.
TEMPLATES_IN_TASKS = 2_000_000


class Element:
    __slots__ = ("attributes", "content", "digest", "parent", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag, self.attributes, self.parent, self.digest = tag, attributes, parent, 0
        self.content: list[Element | str] = []

    def names(self) -> Iterator[list[str]]:
        """The words of each of its class names, ids and roles."""
        for found in NAMES.finditer(self.attributes):
            for name in (found[1] or found[2] or found[3] or "").lower().split():
                yield re.split(r"[-_]+", name)

    def no_content(self) -> bool:
        """Whether a whole name says that it is no content; ``has-sidebar`` does not."""
        return any(NO_CONTENT_NAMES & {*words} and {*words} <= NO_CONTENT_NAMES | NEUTRAL_NAMES for words in self.names())

    def is_article(self) -> bool:
        """Whether it is marked as the page's content, and not as a reader's comment."""
        return self.tag in ("article", "main") and not any(words[0] in ("comment", "comments") for words in self.names())


def tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Text, and whether the tag after it is an end tag, its name and attributes; reads each character a bounded number of times."""
    last = {c: page.rfind(c) for c in "\"'>"}
    at, quotes = 0, True
    while (found := TAG.search(page, at)) and (found.start() < last[">"] or found[1]):
        text, end = page[at : found.start()], -1
        if found[1]:
            end = page.find("-->", found.end())
            end = len(page) if end < 0 else end + 2
        elif found[4] and quotes:
            i = found.end()
            while part := TAG_PART.search(page, i):
                if part[0] == ">":
                    end = part.start()
                    break
                i = page.index(part[0], part.end()) + 1 if part.start() < last[part[0]] else part.end()
            quotes = end >= 0  # else a stray quote swallowed the rest; from here on quotes mean nothing
        if end < 0:
            end = page.find(">", found.end())
        if end < 0:
            at = found.start()
            break
        yield text, bool(found[3]), (found[4] or "").lower(), page[found.end() : end] if found[4] else ""
        at = end + 1
        if found[4] and not found[3] and found[4].lower() in RAW:
            stop = re.compile(rf"</{re.escape(found[4])}\s*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
    yield page[at:], False, "", ""


def parse(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Elements in page order, and text runs with the element around each; "\\n" ends a block."""
    top = Element("", "", None)
    elements, runs, here, opened = [top], [], top, Counter()
    for text, ends, tag, attributes in tokens(page):
        if text:
            here.content.append(text)
            runs.append((here, html.unescape(text).replace("\n", " ")))
        if not tag:
            continue
        if tag not in INLINE:
            runs.append((here, "\n"))
        elif tag == "br":
            runs.append((here, " "))
        if ends:
            while opened[tag]:
                opened[here.tag] -= 1
                closed, here = here.tag, here.parent
                if closed == tag:
                    break
            continue
        closes = CLOSES.get(here.tag, ())
        if here.parent and (tag not in INLINE if closes is None else tag in closes):
            opened[here.tag] -= 1
            here = here.parent
        new = Element(tag, attributes, here)
        here.content.append(new)
        elements.append(new)
        if not (tag in RAW or tag in VOID or attributes.endswith("/")):
            here = new
            opened[tag] += 1
    for e in reversed(elements):
        parts = [str(c.digest) if isinstance(c, Element) else c for c in e.content]
        e.digest = xxhash.xxh64_intdigest("\0".join([e.tag, e.attributes, *parts]))
    return elements, runs


def above(some: list[Element]) -> set[Element]:
    """All elements that contain one of these."""
    found: set[Element] = set()
    for e in some:
        e = e.parent
        while e and e not in found:
            found.add(e)
            e = e.parent
    return found


def judge(page: str, host: str | None, is_template: Callable[[int], bool]) -> tuple[dict[Element, str], list[tuple[Element, str]], list[tuple[int, int]]]:
    """Each element's part in the page ("drop", "article" or "body"), the text runs, and the keys of what may be template.

    A key stands for a subtree on its host, and comes with a hash of the page or article that it was found in.
    """
    elements, runs = parse(page)
    articles = {e for e in elements if e.is_article()}
    around = above([*articles]) | articles
    forms = around | above([e for e in elements if e.tag == "h1"])
    part: dict[Element, str] = {}
    inside: dict[Element, Element] = {}
    longest: dict[Element, str] = {}
    for e in elements:
        outer = part[e.parent] if e.parent else "body"
        named = e not in around and e.tag not in ("html", "body", "") and e.no_content()
        tagged = e.tag in NO_CONTENT and not (e.tag == "form" and e in forms) or e.tag == "header" and outer != "article"
        if outer == "drop" or tagged or named or e.tag in ("article", "main") and e not in articles:
            part[e] = "drop"
        elif outer == "article" or e in articles:
            part[e] = "article"
            inside[e] = inside.get(e.parent, e) if e.parent else e
        else:
            part[e] = "body"
    for e, text in runs:
        if e in inside and len(text) > len(longest.get(inside[e], "")):
            longest[inside[e]] = text
    keys, whole = [], xxhash.xxh64_intdigest(page)
    for e in elements:
        if e.parent and part[e.parent] == "drop":
            part[e] = "drop"
        elif part[e] != "drop" and e not in around and e.parent and (e not in inside or e.tag in BOXES):
            key = xxhash.xxh64_intdigest(f"{host}\0{e.digest}") - 2**63
            # Versions of one article share their longest text.
            keys.append((key, (xxhash.xxh64_intdigest(longest.get(inside[e], "")) if e in inside else whole) - 2**63))
            if is_template(key):
                part[e] = "drop"
    return part, runs, keys


def main_text(page: str, host: str | None, is_template: Callable[[int], bool]) -> str:
    """Blocks of a page's article, or of its body without the site template, one a line."""
    part, runs, _ = judge(page, host, is_template)
    wanted = "article" if "article" in part.values() else "body"
    text = "".join(t if part[e] == wanted or t == "\n" else "" for e, t in runs)
    return "\n".join(line for line in (" ".join(block.split()) for block in text.split("\n")) if line)


def extract(pages: DataFrame, min_pages: int = 5, most: int = TEMPLATES_IN_TASKS) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    A subtree belongs to the template of its host when at least ``min_pages`` different pages
    have it, or different articles for a box inside them. Null and empty html give an empty
    text; null URLs form one host. Repeated rows are kept, other columns ignored, and an empty table gives an empty
    result. The time for a page grows with its length, however broken it is. Up to ``most`` template subtrees are
    looked up inside the tasks; more are joined to the pages that hold them.
    """
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    pages = pages.withColumn("page", F.xxhash64("host", "html"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, text in zip(*(batch[c].to_pylist() for c in ("page", "host", "html")), strict=True):
                rows += {(page, *pair) for pair in judge(text or "", host, lambda _: False)[2]}
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["page", "key", "around"])

    found = pages.select("page", "host", "html").mapInArrow(subtrees, "page long, key long, around long")
    counts = found.select("key", "around").distinct().groupBy("key").count()
    template = checkpointed(counts.where(F.col("count") >= min_pages).select("key"))
    if template.count() <= most:
        common = np.sort(template.toArrow()["key"].to_numpy())
        pages = pages.withColumn("template", F.lit(None).cast("array<long>"))
    else:
        common = np.zeros(0, np.int64)
        own = found.select("page", "key").distinct().join(template, "key").groupBy("page").agg(F.collect_list("key").alias("template"))
        pages = pages.join(own, "page", "left")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = set(common.tolist())
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("html", "host", "template")), strict=True)
            found = [main_text(page or "", host, (shared if own is None else {*own}).__contains__) for page, host, own in rows]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], names=["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html", "host", "template").mapInArrow(texts, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))

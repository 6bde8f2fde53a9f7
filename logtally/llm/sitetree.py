"""The main text of web pages, with what pages of a site share taken out.

The pages of a host are merged into one style tree: a node is a chain of elements with
their classes. A node where all pages look and read alike has little entropy, so it is a
part of the site and not of a page, and its text is left out. This holds inside articles
too. Elements that say by their name, role, class or id that they are no content are left
out on any page. The headings and sections of an article are spared if only a word says so
that is as likely to be their subject.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.urlfilter import host_of
from logtally.session import shared_root

#: Share of the greatest possible entropy under which a node belongs to the site.
LEAST_IMPORTANCE = 0.2
#: Pages that must have a node before it is judged.
LEAST_PAGES = 10
#: Nodes of all hosts that are sent to every executor, at most. More are joined by host.
SENT_PATHS = 100_000

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
#: Elements that hold no article text, and those that do.
_ASIDE = frozenset("head nav footer aside form button select datalist dialog menu object audio video canvas".split()) | _RAW
_CONTENT = frozenset(("article", "main"))
#: Classes that never name a subject of an article's sections.
_SURE_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus newsletter"
    " pagination promo promoted replies reply respond sidebar sponsor sponsored".split()
)
#: An element ends an open one of these unless one of the others stands between.
_ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
#: Their ids are anchors that name the subject.
_TITLED = frozenset("h1 h2 h3 h4 h5 h6 section article main".split())
#: Words in a class, id or role that mark what is no article text.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies copyright dialog disclaimer disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notices"
    " pager pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup social sponsor"
    " sponsored subscribe subscription toolbar topbar widget".split()
)
#: These are left out too, but not inside an article, where they may hold its title.
_OUTSIDE = frozenset(("header", "masthead"))


class Block(NamedTuple):
    path: str
    style: int
    text: str
    article: int  # number of the outermost article element around it, or 0


def _open(tag: str, attributes: str, in_content: bool) -> tuple[str, bool]:
    """The element's name in the style tree, and whether it is left out by what it says."""
    name, words, roles, hidden = tag, set(), set(), False
    if attributes and not attributes.isspace():
        for key, value in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'").lower()
            if key in ("class", "id", "role"):
                said = set(re.split(r"[^a-z]+", value))
                if key == "role":
                    roles |= said
                elif key == "class" or tag not in _TITLED:
                    words |= said
                name += "." + re.sub(r"\d+", "0", value)  # numbers tell pages apart, not nodes
            elif key == "hidden" or key == "aria-hidden" and value == "true" or re.search(r"display\s*:\s*none", value):
                hidden = True
    marks = roles | (words & _SURE_MARKS if in_content and tag in _TITLED else words)
    out = tag in _ASIDE or hidden or tag != "body" and tag not in _CONTENT and bool(marks & _MARKS)
    out = out or tag == "article" and bool((roles | words) & {"comment", "comments", "reply"})
    return name, out or not in_content and (tag in _OUTSIDE or tag != "body" and bool(marks & _OUTSIDE))


def blocks_of(html: str) -> list[Block]:
    """The texts between block elements in page order, without those marked as no content."""
    found: list[Block] = []
    stack: list[tuple[str, str, bool, int]] = [("", "", False, 0)]  # tag, path, left out, article
    held: list[str] = []
    shape = at = articles = 0

    def flush() -> None:
        nonlocal shape
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                inner = next(s for s in reversed(stack) if s[0] not in _INLINE)
                found.append(Block(inner[1], shape, text, inner[3]))
            held.clear()
        shape = 0

    while tag := _TAG.search(html, at):
        if not stack[-1][2]:
            held.append(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _INLINE:
            shape = crc32(name.encode(), shape)
            if name == "br" and not stack[-1][2]:
                held.append(" ")
        else:
            flush()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and not (name in _INLINE and any(s[0] not in _INLINE for s in stack[depth:])):
                del stack[depth:]
            continue
        if name in _VOID or tag[3].endswith("/") and name in _RAW:
            continue
        ends, within = _ENDS.get(name, ("", ""))
        if name not in _INLINE:
            ends += " p"
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in within.split():
                break
            if stack[i][0] in ends.split():
                del stack[i:]
                break
        _, path, out, inside = stack[-1]
        own, marked = _open(name, tag[3], inside > 0 or ">main" in path)
        if name == "article" and not inside:
            inside = articles = articles + 1
        stack.append((name, path if name in _INLINE else f"{path}>{own}", out or marked, inside))
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
            at = end.start() if end else len(html)
    if not stack[-1][2]:
        held.append(html[at:])
    flush()
    return found


def site_nodes(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """Nodes of each host's style tree that belong to the site: ``(host, site_paths)``.

    A node's importance is the entropy of its contents and of its inner elements over the
    host's pages, as a share of the greatest one possible; the larger of the two counts.
    """

    @F.arrow_udf("array<struct<path: string, style: long, content: long>>")
    def nodes(pages: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"path": pa.string(), "style": pa.int64(), "content": pa.int64()}))
        rows = []
        for html in pages.to_pylist():
            seen = {(b.path, b.style, crc32(b.text.encode())) for b in blocks_of(html or "")}
            rows.append([{"path": p, "style": s, "content": c} for p, s, c in seen])
        return pa.array(rows, kind)

    seen = pages.select(host.alias("host"), F.explode(nodes(F.col(html_col))).alias("node")).select("host", "node.*")
    counts = seen.groupBy("host", "path", "style", "content").agg(F.count("*").alias("n"))
    styles = counts.groupBy("host", "path", "style").agg(F.sum("n").alias("n"), F.sum(F.expr("n * ln(n)")).alias("content"))
    sums = styles.groupBy("host", "path").agg(F.sum("n").alias("all"), F.sum("content").alias("content"), F.sum(F.expr("n * ln(n)")).alias("style"))
    entropy = F.log("all") - F.least("content", "style") / F.col("all")
    low = sums.where((F.col("all") >= LEAST_PAGES) & (entropy < LEAST_IMPORTANCE * F.log("all")))
    return low.groupBy("host").agg(F.collect_list("path").alias("site_paths"))


def _main_blocks(found: list[Block]) -> list[Block]:
    """The blocks in articles if one article has as much text as all that is outside; else all blocks.

    Short articles beside a longer text are teasers, and the text is the story.
    """
    sizes = Counter({0: 0})
    for block in found:
        sizes[block.article] += len(block.text)
    outside = sizes.pop(0)
    return [b for b in found if b.article] if sizes and max(sizes.values()) >= outside else found


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The pages with one more column, ``main_text``: blocks joined by an empty line.

    Character references are decoded and white space inside a block is one space. What
    the site repeats is left out, unless nothing else is on the page. The text is empty for
    null, empty and textless pages. Pages without a host share the host "".
    """

    @F.arrow_udf("string")
    def text(pages: pa.Array, shared: pa.Array) -> pa.Array:
        rows = []
        for html, site in zip(pages.to_pylist(), shared.to_pylist()):
            found, site = blocks_of(html or ""), frozenset(site or ())
            found = _main_blocks([b for b in found if b.path not in site] or found)
            rows.append("\n\n".join(b.text for b in found))
        return pa.array(rows, pa.string())

    sites = site_nodes(pages, host_of(F.col(url_col)), html_col).withColumnsRenamed({"host": "_host", "site_paths": "_site_paths"})
    shared_root(pages.sparkSession)
    sites = sites.checkpoint()
    if (sites.agg(F.sum(F.size("_site_paths") + 1)).first()[0] or 0) <= SENT_PATHS:
        sites = F.broadcast(sites)  # so the pages of a large host stay spread out
    joined = pages.withColumn("_page_host", host_of(F.col(url_col))).join(sites, F.col("_page_host") == F.col("_host"), "left")
    return joined.withColumn("main_text", text(F.col(html_col), F.col("_site_paths"))).drop("_page_host", "_host", "_site_paths")

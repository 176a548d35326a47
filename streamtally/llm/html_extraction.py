"""Main text of web pages by removing site templates.

Elements are hashed with all they contain, and Spark counts on how many pages of its host each hash occurs.
Elements that recur across many pages of a host are its template: menus, notices, boxes. They go, as do
elements that say by their tag or a whole class name what they are, except for a ``main`` in them. Inside an article only containers are counted, so a sentence
or heading that recurs stays. If an article holds most of what is left, text outside articles goes as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import cut_lineage

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_ASIDE = set("nav footer aside form select button iframe dialog svg".split())
_ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer menu nav navbar navigation"
    " newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
_PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address figcaption caption summary thead tbody tfoot tr td th".split())
_NEVER_NAMED = set("html body main article p h1 h2 h3 h4 h5 h6".split())
_WHOLE = {"html", "body", "main"}
_SPACE = re.compile(r"\s+")
_BROADCAST_ROWS = 200_000


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not in_article):
        return True
    if tag in _NEVER_NAMED or "=" not in attributes:
        return False
    named = (a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))
    return any(x in _ASIDE_NAMES for names in named for x in names.lower().split())


def _subtree(html: str) -> int:
    return int.from_bytes(blake2b(_SPACE.sub(" ", html).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _walk(html: str) -> tuple[list[tuple[int, list[int], str]], dict[int, tuple[int, int]]]:
    """Blocks of text as (outermost article or 0, open elements that may be template, text), and each element's range in the page."""
    blocks: list[tuple[int, list[int], str]] = []
    ranges: dict[int, tuple[int, int]] = {}
    stack: list[tuple[str, int, bool, int]] = []
    text: list[str] = []
    at, count = 0, 0

    def close_block() -> None:
        joined = _SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if joined and not (stack and stack[-1][2]):
            article = stack[-1][3] if stack else 0
            blocks.append((article, [n for tag, n, _, inside in stack if tag not in _WHOLE and not (inside and tag in _PROSE)], joined))

    for token in _TOKEN.finditer(html):
        text.append(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in _INLINE:
            text.append(" " if tag == "br" else "")
            continue
        close_block()
        if token[2]:
            depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
            if depth is not None:
                for _, number, _, _ in stack[depth:]:
                    ranges[number] = (ranges[number][0], at)
                del stack[depth:]
        elif tag not in _VOID:
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                _, number, _, _ = stack.pop()
                ranges[number] = (ranges[number][0], token.start())
            article = stack[-1][3] if stack else 0
            aside = tag != "main" and ((stack[-1][2] if stack else False) or _is_aside(tag, token[4], article > 0))
            count += 1
            ranges[count] = (token.start(), len(html))
            stack.append((tag, count, aside, article or (count if tag in ("article", "main") else 0)))
    text.append(html[at:])
    close_block()
    return blocks, ranges


def _subtrees(html: str) -> tuple[int, set[int]]:
    """A hash of the page's text, and hashes of all elements that may be template."""
    blocks, ranges = _walk(html)
    content = _subtree(" ".join(text for _, _, text in blocks))
    return content, {_subtree(html[slice(*ranges[n])]) for n in {n for _, inside, _ in blocks for n in inside}}


def _main_text(html: str, template: set[int]) -> str:
    blocks, ranges = _walk(html)
    if template:
        repeated = {n for n in {n for _, inside, _ in blocks for n in inside} if _subtree(html[slice(*ranges[n])]) in template}
        blocks = [x for x in blocks if not repeated.intersection(x[1])]
    sizes = Counter()
    for article, _, text in blocks:
        sizes[article] += len(text)
    outside = sizes.pop(0, 0)
    marked = max(sizes.values(), default=0) >= max(outside, 1)
    return "\n\n".join(text for article, _, text in blocks if article or not marked)


def extract_main_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.3) -> DataFrame:
    """The main text of every page: page_id, url, text.

    ``pages`` has page_id, url and html; other columns are ignored. An element is template when it occurs
    on at least ``least_pages`` pages and ``least_share`` of all pages of its host. Pages of a host with the
    same text count as one, so copies of a page don't make its text template. A null page is empty; pages
    without a url share one host.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [(h, *_subtrees(html or "")) for h, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True)]
            rows = [(h, content, s) for h, content, found in pages for s in {0} | found]
            columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.record_batch(columns, names=["host", "content", "subtree"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            template = [set(x or ()) for x in batch["template"].to_pylist()]
            found = [_main_text(html or "", t) for html, t in zip(batch["html"].to_pylist(), template, strict=True)]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(found, pa.string())], names=["page_id", "url", "text"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    counted = hosted.select("host", "html").mapInArrow(hashes, "host string, content long, subtree long").distinct().groupBy("host", "subtree").count()
    counted = cut_lineage(counted.where(F.col("count") >= least_pages))
    all_pages = counted.where("subtree = 0").select("host", F.col("count").alias("pages"))
    recurring = counted.where("subtree != 0").join(all_pages, "host").where(F.col("count") >= F.col("pages") * least_share)
    templates = recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))
    small = recurring.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS
    joined = hosted.join(F.broadcast(templates) if small else templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(texts, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")

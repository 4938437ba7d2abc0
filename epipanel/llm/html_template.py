"""Main text of web pages, by deducing each host's page template from equivalence classes of tokens.

Tokens are element openings (with their path) and texts. Across the pages of a
host, a token has an occurrence vector: how often each page holds it. Tokens with
the same vector form a class. A class that is frequent and holds an element is
part of the template, nested by the paths of its elements; its texts are fixed
wording, such as menus and headings of boxes. What lies between them fills the
remaining slots and is the page's text. An article or main element settles the matter
itself: all of its text stays, however many pages share it.

Tags and names of elements only tell menus, adverts, forms and the like apart. A
name that would leave a page without text is ignored, and so is a form around most of it.

A vector is never gathered: a class is recognised by a hash that is summed up over
pages, so a host with a third of all pages is handled like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple
from zlib import adler32, crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.tables import written

#: Elements whose whole content is no text of the page.
_SKIPPED = "script|style|title|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption hr address summary ul ol dl tr td th tbody thead tfoot".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_ASIDE_TAGS = frozenset("head nav aside footer menu dialog".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Words in class and id names that mark a box beside the article.
_ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead comment comments disqus respond reply replies notice notices notification "
    "alert cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription signup login search form share sharing "
    "social related recommended recommendations widget toolbar pagination pager skip".split()
)
#: Words that may stand beside them in a name; with any other word ("has-sidebar", "social-science") it marks no box.
_NEUTRAL_NAMES = frozenset(
    "area articles bar block body bottom box button buttons col column container content count fixed global group header icon icons inner "
    "item items left link links list main message meta outer page panel post posts primary right row secondary section side site slot "
    "stories text thread title tools top unit user wrap wrapper zone".split()
)
_REST = rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)"
_TOKEN = re.compile(_REST + r"""((?:[^>"']++|"[^"]*"|'[^']*')*+)(>|["']|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
#: For pages with a quote that never ends: every tag then ends at the next bracket.
_PLAIN_TOKEN = re.compile(_REST + r"([^>]*)(>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_PLAIN, _ARTICLE, _BESIDE, _NAMED, _FORM = range(5)


def _markup(html: str) -> Iterator[re.Match]:
    """Comments, tags and whole skipped elements, in time linear in the page's length."""
    at = 0
    for m in _TOKEN.finditer(html):
        if m[3] is not None and m[5] != ">":
            break
        yield m
        at = m.end()
    else:
        return
    yield from _PLAIN_TOKEN.finditer(html, at)


def _names_box(name: str) -> bool:
    words = {w.lower() for w in _NAME.findall(name) if len(w) > 1}
    return not words.isdisjoint(_ASIDE_NAMES) and words <= _ASIDE_NAMES | _NEUTRAL_NAMES


def _kind(tag: str, attributes: str, inside: int) -> int:
    """What an element opens: the article, a box beside it by its tag or role, or one by its name only."""
    if tag in _ARTICLE_TAGS:
        return _ARTICLE
    if tag in ("html", "body"):
        return _PLAIN
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    role = found.get("role", "").lower()
    if (
        tag in _ASIDE_TAGS or role in _ASIDE_ROLES or "hidden" in found or found.get("aria-hidden") == "true"
        or "display:none" in found.get("style", "").replace(" ", "").lower() or (not inside and tag == "header")
    ):
        return _BESIDE
    if role == "main" or found.get("itemprop") == "articleBody":
        return _ARTICLE
    names = [n for k in ("class", "id") for n in found.get(k, "").split()]
    if any(map(_names_box, names)) or (not inside and "header" in names):
        return _NAMED
    return _FORM if tag == "form" else _PLAIN


class Block(NamedTuple):
    """A piece of a page's text. ``article`` is 1 inside an article element, 2 if a box by name is around that, else 0.

    ``named`` is the innermost box by name since the article element opened, 0 if there is none; ``box`` the
    innermost element that is no paragraph or the like; ``path`` the number of the path of elements.
    """

    text: str
    article: int
    named: int
    box: int
    path: int


def read_blocks(html: str) -> tuple[list[Block], Counter, list[tuple[int, bool]]]:
    """Text blocks in page order, how often each element path opens, and all boxes by name as (box around it, is a form).

    Text in menus and other boxes that tags or roles tell is left out.
    """
    blocks, paths, parts = [], Counter(), []
    stack: list[tuple[str, int, int, int]] = []  # tag, kind, path, box
    open_tags: Counter = Counter()
    inside = beside = boxes = named_open = 0
    names = [(0, False)]
    named = [[0]]  # open boxes by name: outside the article, and since each article element opened
    at = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text and not beside:
            path, box = stack[-1][2:] if stack else (0, 0)
            article = (2 if named_open >= len(named[-1]) else 1) if inside else 0
            blocks.append(Block(text, article, named[-1][-1], box, path))

    def pop() -> None:
        nonlocal inside, beside, named_open
        tag, kind, _, _ = stack.pop()
        open_tags[tag] -= 1
        if kind == _ARTICLE:
            inside -= 1
            named.pop()
        elif kind in (_NAMED, _FORM):
            named[-1].pop()
            named_open -= 1
        beside -= kind == _BESIDE

    for m in _markup(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag in _BLOCKS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            if open_tags[tag]:
                while stack[-1][0] != tag:
                    pop()
                pop()
        elif tag not in _VOID:
            path, box = stack[-1][2:] if stack else (0, 0)
            if tag in _BLOCKS:
                # A new block ends an open paragraph, and a new list item the one before.
                ends = {"p"} | ({tag} if tag in ("li", "dt", "dd", "tr", "td", "th") else set())
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in ends:
                        while len(stack) > k:
                            pop()
                        break
                    if stack[k][0] in _BLOCKS:
                        break
                path, box = stack[-1][2:] if stack else (0, 0)
                path = _number(f"{path}/{tag}")
                paths[path] += 1
                if tag not in _TEXT_BLOCKS:
                    boxes += 1
                    box = boxes
            kind = _kind(tag, m[4], inside)
            stack.append((tag, kind, path, box))
            open_tags[tag] += 1
            if kind == _ARTICLE:
                inside += 1
                named.append([0])
            elif kind in (_NAMED, _FORM):
                names.append((named[-1][-1], kind == _FORM))
                named[-1].append(len(names) - 1)
                named_open += 1
            beside += kind == _BESIDE
    parts.append(html[at:])
    close_block()
    return blocks, paths, names


def _beside(blocks: list[Block], names: list[tuple[int, bool]], forms_only: bool) -> list[bool]:
    """For each box by name, whether it stands beside the text: not if it holds most of it and is a form, or any box."""
    size = [0] * len(names)
    for b in blocks:
        size[b.named] += len(b.text)
    total = sum(size)
    for k in range(len(names) - 1, 0, -1):
        size[names[k][0]] += size[k]
    beside = [False]
    for k in range(1, len(names)):
        around, form = names[k]
        beside.append(beside[around] or not (2 * size[k] > total and (form or not forms_only)))
    return beside


def main_text(html: str, fixed: Collection[int] = ()) -> str:
    """The page's text, given the numbers of its template's fixed texts.

    Outside an article element, fixed texts at the start and end of a box belong to the template; those
    between texts of the page's own stay. A page without text of its own keeps the template's.
    """
    blocks, _, names = read_blocks(html)
    for forms_only, article in ((True, 1), (True, 2), (True, 0), (False, 1), (False, 2), (False, 0)):
        slots = [b for b in blocks if b.article == article]
        beside = _beside(slots, names, forms_only) if slots else []
        slots = [b for b in slots if not beside[b.named]]
        if slots:
            break
    else:
        return ""
    if not article and fixed:
        own = [k for k, b in enumerate(slots) if _number(f"{b.path}>{b.text}") not in fixed]
        first, last = {slots[k].box: k for k in reversed(own)}, {slots[k].box: k for k in own}
        slots = [b for k, b in enumerate(slots) if first.get(b.box, k + 1) <= k <= last.get(b.box, -1)] or slots
    return "\n".join(b.text for b in slots)


def _number(token: str) -> int:
    """A positive 63-bit number for a token."""
    raw = token.encode("utf-8", "surrogatepass")
    return crc32(raw) << 31 | adler32(raw) >> 1


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            row, token, element, count = [], [], [], []
            for k, html in enumerate(part.column("html").to_pylist()):
                blocks, paths, _ = read_blocks(html or "")
                texts = Counter(_number(f"{b.path}>{b.text}") for b in blocks)
                for tokens, is_element in ((paths, True), (texts, False)):
                    row += [k] * len(tokens)
                    token += tokens
                    element += [is_element] * len(tokens)
                    count += tokens.values()
            yield pa.RecordBatch.from_arrays(
                [part.column("host").take(pa.array(row, pa.int32())), part.column("page").take(pa.array(row, pa.int32())),
                 pa.array(token, pa.int64()), pa.array(element, pa.bool_()), pa.array(count, pa.int32())],
                names=["host", "page", "token", "element", "count"],
            )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            pairs = zip(part.column("html").to_pylist(), part.column("fixed").to_pylist(), strict=True)
            texts = [main_text(html or "", set(fixed or ())) for html, fixed in pairs]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def host_templates(pages: DataFrame, least_pages: int = 5, least_share: float = 0.6) -> DataFrame:
    """(host, fixed): the fixed texts of each host's template.

    A class of tokens belongs to it if at least ``least_pages`` different pages and
    ``least_share`` of the host's different pages hold it, and one of its tokens is an element.
    """
    rows = pages.select("host", F.xxhash64("html").alias("page"), "html")
    rows = rows.mapInArrow(_tokens, "host string, page long, token long, element boolean, count int")
    # Copies of a page count once, or their articles would pass for template.
    tokens = rows.groupBy("host", "page", "token", "element").agg(F.max("count").alias("count"))
    tokens = tokens.groupBy("host", "token", "element").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.xxhash64("page", "count").cast("decimal(20,0)")).alias("vector")
    )
    frequent = written(tokens.filter(F.col("pages") >= least_pages), "page-tokens")
    total = pages.select("host", F.xxhash64("html").alias("page")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    classes = frequent.join(total, "host").filter(F.col("pages") >= least_share * F.col("total"))
    classes = classes.groupBy("host", "vector", "pages").agg(
        F.max("element").alias("valid"), F.collect_list(F.when(~F.col("element"), F.col("token"))).alias("texts")
    )
    return classes.filter("valid").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, to the rows of ``pages`` without their ``html``.

    ``pages`` needs ``url`` and ``html``; a column named ``text`` is replaced, all others are kept.
    Blocks are joined by line breaks; inside a block, character references are decoded
    and white space becomes one space. A null or empty page has an empty text. Repeated rows
    each get their text, pages of any length are read whole, and pages without a host share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    kept = [c for c in pages.columns if c.lower() not in ("html", "text")]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "html", host.alias("host"))
    templates = written(host_templates(rows), "page-templates")
    # One short row per host; broadcast only if its measured size allows.
    rows = rows.join(templates, "host", "left").drop("host")
    return rows.mapInArrow(_extract, rows.select("row", F.lit("").alias("text")).schema).select("row.*", "text")

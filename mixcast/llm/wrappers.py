"""Extract main texts with wrappers inferred from the pages of a host.

A page is a stream of tags and texts. Streams of one host are aligned: what they share stays, parts that follow
themselves become repeated groups, parts that only some pages have become optional groups, and places where
the texts differ become text slots. The result is a regular expression without alternatives, a wrapper.

A place that holds the same text in different stories belongs to the template, whatever it is called: a
sidebar, a notice, an advert. The other slots are content unless their elements are named as menus, headers,
comments and the like.
"""

from __future__ import annotations

import ast
import html
import re
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.tables import Batches, map_arrow
from mixcast.session import materialize

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.S | re.I,
)
#: HTML elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: HTML elements that flow inside a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements, roles and class words of page parts around the main text.
ASIDE_TAGS = frozenset("head nav header footer aside form button select dialog menu iframe object".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header menu "
    "nav navbar navigation newsletter notice notification pagination popup promo related reply replies share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))
#: Elements whose classes describe the page or the story, not a part beside it.
WHOLE_TAGS = MAIN_TAGS | {"html", "body"}
#: Words of class names that tell an element's state: ``has-sidebar``, ``comments-open``.
STATE_WORDS = frozenset("has with without no is open closed enabled disabled".split())
#: What makes an article inside an element something else than the story: replies and teasers.
AROUND_ARTICLES = frozenset("aside nav footer comment comments reply replies related".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Wrappers of a host that one task aligns with each other.
GROUP = 64
#: Different stories that a text has to stand beside, and their least share of a slot's, to be template.
LEAST_STORIES, TEMPLATE_SHARE = 4, 0.5


@lru_cache(maxsize=10_000)
def element(tag: str, attributes: str) -> str:
    """A tag with its class names, id and role: ``div.cookie-notice``.

    Names with digits are left out, as they differ by page. Elements inside a line keep only names of parts
    around the main text, so that marked words stay in the slot of their line.
    """
    names = set()
    if tag not in WHOLE_TAGS:
        names = {x for m in NAMED.finditer(attributes) for x in re.split(r"[^a-z0-9_-]+", m[2].lower()) if x and not re.search(r"\d", x)}
        if tag in INLINE:
            names = {x for x in names if named_aside(x)}
    role = " role=main" if re.search(r"role\s*=\s*[\"']?main\b", attributes, re.I) else ""
    return ".".join([tag, *sorted(names)]) + role


def words(name: str) -> frozenset[str]:
    """Words of a class name, none if it tells a state."""
    found = frozenset(re.split(r"[_-]+", name))
    return frozenset() if found & STATE_WORDS else found


def named_aside(name: str) -> bool:
    return not ASIDE_WORDS.isdisjoint(words(name))


def closes(tag: str, opened: str) -> bool:
    """HTML lets these end tags be left out: a new item ends the one before."""
    if opened in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
        return tag == opened or (opened == "p" and tag not in INLINE and tag not in VOID) or {tag, opened} <= {"dt", "dd"} or {tag, opened} <= {"td", "th"}
    return False


def stream(page: str) -> list[tuple[str, str]]:
    """``(path, text)`` in page order: for a text, the elements it lies in; for a block's edge, an empty text."""
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    at = 0

    def add(text: str) -> None:
        if text:
            out.append(("/".join(name for tag, name in stack if tag not in INLINE or "." in name), text))

    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            out.append(("", ""))
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            while stack and closes(tag, next((t for t, _ in reversed(stack) if t not in INLINE), "")):
                while stack.pop()[0] in INLINE:
                    pass
            stack.append((tag, element(tag, m[4])))
    add(page[at:])
    return out


def fold(items: list) -> tuple:
    """Replace a part that follows itself by one repeated group, shortest parts first."""
    size = 1
    while size <= len(items) // 2:
        at = 0
        while at + 2 * size <= len(items):
            part, end = items[at : at + size], at + size
            while items[end : end + size] == part:
                end += size
            if end > at + size:
                group = part[0] if size == 1 and isinstance(part[0], tuple) and part[0][0] == "+" else ("+", *part)
                items = [*items[:at], group, *items[end:]]
            at += 1
        size += 1
    return tuple(items)


def align(wrapper: tuple, other: tuple) -> tuple:
    """Merge two token streams: mismatches become optional, a group and its single part the group."""
    out: list = []

    def bare(x):
        return x[1:] if isinstance(x, tuple) and x[0] in "+?" else (x,)

    matcher = SequenceMatcher(None, [bare(x) for x in wrapper], [bare(x) for x in other], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], other[c:d], strict=True):
                marks = {z[0] for z in (x, y) if isinstance(z, tuple)}
                out.append(x if x == y else ("+" if "+" in marks else "?", *bare(x)))
        else:
            for x in (*wrapper[a:b], *other[c:d]):
                out.append(x if isinstance(x, tuple) and x[0] == "?" else ("?", *bare(x)) if not isinstance(x, tuple) else x)
    return fold(out)


def slots(wrapper: tuple) -> set[str]:
    """Paths of all text slots of a wrapper."""
    return {p for x in wrapper for p in (slots(x[1:]) if isinstance(x, tuple) else (x,))}


@lru_cache(maxsize=10_000)
def outside(path: str) -> bool:
    """Whether the names of a slot's elements say that it lies beside the main text."""
    names = [re.split(r"[. ]", x) for x in path.split("/")]
    story = max((i for i, (tag, *more) in enumerate(names) if tag in MAIN_TAGS or "role=main" in more), default=-1)
    around = any(n in AROUND_ARTICLES or not AROUND_ARTICLES.isdisjoint(words(n)) for x in names[: max(story, 0)] for n in x)
    return around or any(tag in ASIDE_TAGS or any(map(named_aside, more)) for tag, *more in names[max(story, 0) :])


@lru_cache(maxsize=10_000)
def is_main(path: str) -> bool:
    return any(re.split(r"[. ]", x)[0] in MAIN_TAGS or x.endswith("role=main") for x in path.split("/"))


def content_slots(wrapper: tuple, template: set[str]) -> list[str]:
    """Slots of a wrapper that hold the pages' own text, outside menus, comments and the like.

    A heading that all pages share, as "Method" in recipes, stays if its element also holds text of the page.
    """
    named = {p for p in slots(wrapper) if not outside(p)}
    own = named - template
    parents = {"/".join(parts[:i]) for parts in (p.split("/") for p in own) for i in range(len(parts))}
    for p in named & template:
        parent, _, last = p.rpartition("/")
        if re.split(r"[. ]", last)[0] in HEADINGS and parent in parents:
            own.add(p)
    return sorted(own)


def extract(page: str, content: frozenset[str]) -> str:
    """Text of the content slots, only of those in an article or main element if the page has any there; blocks
    are joined by single spaces."""
    blocks, now, found = [], [], stream(page)
    if any(text.strip() and path in content and is_main(path) for path, text in found):
        content = frozenset(filter(is_main, content))
    for path, text in found:
        if not text:
            blocks.append("".join(now))
            now = []
        elif path in content:
            now.append(text)
    blocks.append("".join(now))
    clean = (" ".join(html.unescape(b).split()) for b in blocks)
    return " ".join(b for b in clean if b)


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def outline(page: str) -> tuple[str, int, list[tuple[str, int]]]:
    """A page's own wrapper, its story (the longest slot's text) and the text of each slot; texts as hashes."""
    found: dict[str, list[str]] = {}
    order = []
    for path, text in stream(page):
        if text.strip():
            order.append(path)
            found.setdefault(path, []).append(" ".join(text.split()))
    texts = {path: "\n".join(parts) for path, parts in found.items()}
    story = max((t for p, t in texts.items() if not outside(p)), key=lambda t: (len(t), t), default="")
    return repr(fold(order)), digest(story), [(p, digest(t)) for p, t in texts.items()]


def template_slots(outlines: DataFrame) -> DataFrame:
    """``(host, template)``: slots of each host that hold one text in most of the stories they occur with.

    Stories count, not pages: copies of an article do not make its text a template.
    """
    texts = outlines.select("host", "story", F.inline("slots")).distinct().groupBy("host", "path", "text").agg(F.count("*").alias("stories"))
    slots = texts.groupBy("host", "path").agg(F.max("stories").alias("most"), F.sum("stories").alias("all"))
    constant = (F.col("most") >= LEAST_STORIES) & (F.col("most") > TEMPLATE_SHARE * F.col("all"))
    return slots.where(constant).groupBy("host").agg(F.collect_set("path").alias("template"))


def align_all(structures: DataFrame) -> DataFrame:
    """One wrapper for each host from its different page structures, ``(host, wrapper)``.

    Structures are aligned in groups of about ``GROUP``, then the groups' wrappers, with results written in between.
    """

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        wrappers = [ast.literal_eval(x) for x in sorted(table["wrapper"].to_pylist(), key=lambda x: (len(x), x))]
        merged = wrappers[0]
        for other in wrappers[1:]:
            merged = align(merged, other)
        return pa.table({"host": [key[0].as_py()], "wrapper": [repr(merged)]})

    most = structures.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    while most > 1:
        most = -(-most // GROUP)
        share = F.pmod(F.xxhash64("wrapper"), F.lit(most))
        structures = materialize(
            structures.withColumn("share", share).groupBy("host", "share").applyInArrow(merge, "host string, wrapper string"),
            structures.sparkSession, "wrappers")
    return structures


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, slots)``: the content slots of each host's wrapper, from ``pages(host, html)``."""

    def outlines(batches: Batches) -> Batches:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64())]))]
        for batch in batches:
            found = [outline(page) for page in batch["html"].to_pylist()]
            columns = [batch["host"], [w for w, _, _ in found], [s for _, s, _ in found],
                       [[{"path": p, "text": t} for p, t in slots] for _, _, slots in found]]
            yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x, k) for x, k in zip(columns, kinds, strict=True)],
                                  ["host", "wrapper", "story", "slots"])

    schema = "host string, wrapper string, story long, slots array<struct<path:string,text:long>>"
    found = materialize(map_arrow(pages, outlines, schema), pages.sparkSession, "outlines")
    wrappers = align_all(materialize(found.select("host", "wrapper").distinct(), pages.sparkSession, "structures"))

    def contents(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(batch["wrapper"].to_pylist(), batch["template"].to_pylist(), strict=True)
            own = [content_slots(ast.literal_eval(w), set(t or ())) for w, t in pairs]
            yield pa.record_batch([batch["host"], pa.array(own, pa.list_(pa.string()))], ["host", "slots"])

    return map_arrow(wrappers.join(template_slots(found), "host", "left"), contents, "host string, slots array<string>")


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space within a block becomes one space and blocks are joined by
    one. Pages without html, or without text in the main part, give an empty text. Pages without a host in
    their url are treated as one host. Repeated ids stay repeated; other columns are ignored. Template text is
    known only on hosts with at least ``LEAST_STORIES`` different stories; on others the names of elements decide.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = materialize(infer_wrappers(rows.select("host", "html")), pages.sparkSession, "wrappers")

    def texts(batches: Batches) -> Batches:
        for batch in batches:
            known: dict[tuple[str, ...], frozenset[str]] = {}
            found = []
            for page, own in zip(batch["html"].to_pylist(), batch["slots"].to_pylist(), strict=True):
                key = tuple(own or ())
                found.append(extract(page, known.setdefault(key, frozenset(key))))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = dict(rows.dtypes)["page_id"]
    return map_arrow(rows.join(wrappers, "host", "left").select("page_id", "url", "html", "slots"), texts, f"page_id {kind}, url string, text string, n_chars long")

"""Main text of web pages by wrappers learned per host.

A wrapper is a union-free regular expression over tags and text: the shape that
pages of one host share.  It starts as one page and is aligned with further
pages of the host.  Runs that repeat become repeated groups, runs that some
pages lack become optional ones, and texts that differ become slots; a text
that all pages share stays as part of the template.

A page is read by matching it against the wrapper: texts at a place of the
template go, whatever elements they stand in.  The wrapper then tells for each
slot whether it holds the page's own text.  Slots in menus, headers, footers, notices, adverts, forms and reader comments
do not, nor does template text; where a host marks its articles, only slots
within them do.  Pages are read by these decisions, so shapes that the sample
lacks are still read, by the same rules without the host's evidence.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_corpus, stored

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr img".split()
)
#: Elements that end an open one of the same kind.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
_HOLDS = frozenset("ul ol dl table select body article section main div aside nav header footer form blockquote".split())
#: Elements that never hold a page's own text.
_ASIDE = frozenset("head title nav footer aside form button select menu dialog".split())
#: Words in class, id or role that tell the same.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter"
    r"|subscri\w+|share|sharing|social|comments?|replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|foot(?:er)?|masthead"
    r"|site-header|page-header|related|recommend\w*|widget|toolbar|pagination|search|login|complementary|contentinfo)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Words that tell of reader comments, which are often longer than the page's own text.
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?=$|[\s_-])", re.IGNORECASE)
_ARTICLE = ("article", "main")


@lru_cache(maxsize=100_000)
def _label(name: str, attributes: str) -> str:
    """The element with its class, id and role, as wrappers name it."""
    named = " ".join(filter(None, (next(filter(None, m), "") for m in _NAMED.findall(attributes)))) if attributes else ""
    return f"{name}.{re.sub(r'[0-9]+', '0', named)}" if named else name


def pieces(page: str) -> Iterator[tuple[str, str, bool]]:
    """The page's texts in order, each with its path and whether a new block begins there."""
    path: list[str] = []
    names: list[str] = []
    apart = True
    for part in _PART.finditer(page):
        text = part["text"]
        if text is not None:
            yield "/".join(path), text, apart
            apart = False
            continue
        if part["name"] is None:
            continue
        name = part["name"].lower()
        apart = apart or name not in _INLINE
        if part["end"]:
            if name in names:
                at = len(names) - 1 - names[::-1].index(name)
                del names[at:], path[at:]
            continue
        if name in _VOID or part["attributes"].endswith("/") and name not in _HOLDS:
            continue
        ends = {"p"} if name not in _INLINE else set()
        ends |= _CLOSES.get(name, set())
        for at in range(len(names) - 1, -1, -1):
            if names[at] in ends:
                del names[at:], path[at:]
                break
            if names[at] in _HOLDS:
                break
        names.append(name)
        path.append(_label(name, part["attributes"]))


def _fold(shape: list, longest: int = 8) -> list:
    """``shape`` with runs that repeat one after another as one repeated group."""
    for size in range(1, longest + 1):
        folded, at = [], 0
        while at < len(shape):
            group, end = shape[at : at + size], at + size
            while len(group) == size and shape[end : end + size] == group:
                end += size
            if end > at + size:
                folded.append(("+", tuple(group)) if size > 1 or not _repeated(group[0]) else group[0])
                at = end
            else:
                folded.append(shape[at])
                at += 1
        shape = folded
    return shape


def _repeated(item) -> bool:
    return isinstance(item, tuple) and item[0] == "+"


def _core(item):
    """What an item matches once, without its marks of repetition or absence."""
    while isinstance(item, tuple) and len(item[1]) == 1:
        item = item[1][0]
    return item[1] if isinstance(item, tuple) else item


#: Pages with more parts than this after folding are too irregular to align; their texts count all the same.
_PARTS = 400


def align(wrapper: list, page: list) -> list:
    """The wrapper that also matches ``page``: what only one of both has becomes optional."""
    rows, columns = len(wrapper), len(page)
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    left, right = [_core(item) for item in wrapper], [_core(item) for item in page]
    for i in range(rows - 1, -1, -1):
        for j in range(columns - 1, -1, -1):
            both = 1 + best[i + 1][j + 1] if left[i] == right[j] else 0
            best[i][j] = max(both, best[i + 1][j], best[i][j + 1])
    merged, i, j = [], 0, 0
    while i < rows or j < columns:
        if i < rows and j < columns and left[i] == right[j] and best[i][j] == 1 + best[i + 1][j + 1]:
            merged.append(_both(wrapper[i], page[j]))
            i, j = i + 1, j + 1
        elif j == columns or i < rows and best[i + 1][j] >= best[i][j + 1]:
            merged.append(_optional(wrapper[i]))
            i += 1
        else:
            merged.append(_optional(page[j]))
            j += 1
    return merged


def _both(item, other):
    """``item`` with the marks that it or ``other``, the same part of another page, has."""
    if isinstance(item, tuple) and item[0] == "?":
        return _optional(_both(item[1][0], other))
    return other if _repeated(other) else item


def _optional(item):
    return item if isinstance(item, tuple) and item[0] == "?" else ("?", (item,))


def _block(path: str) -> str:
    """The path without the elements that only stand within a line."""
    elements = path.split("/")
    while elements and elements[-1].partition(".")[0] in _INLINE:
        elements.pop()
    return "/".join(elements)


def infer_wrapper(pages: list[str]) -> dict:
    """The wrapper of pages of one host: its ``shape``, its ``template`` and, by path, whether a slot is ``kept``.

    ``opened`` are the elements that hold most of what differs between the
    pages, though their names tell of something else.

    The template holds the texts that at least three pages and more than half of
    them share, in the order in which the aligned pages have them.
    """
    shape: list = []
    orders: list[list[tuple[str, str, int]]] = []
    paths: set[str] = set()
    articles: frozenset[str] = frozenset()
    pages_with: Counter = Counter()
    distinct = sorted(set(filter(None, pages)))
    for page in distinct:
        order = []
        parts = list(pieces(page))
        articles |= _opened_articles(_lengths(parts))
        for path, text, _ in parts:
            if text := " ".join(text.split()):
                order.append(path)
        paths.update(order)
        orders.append(_blocks(parts))
        pages_with.update({(path, text) for path, text, _ in orders[-1]})
        folded = _fold(order)
        if len(folded) <= _PARTS:
            shape = align(shape, folded) if shape else folded
    own = Counter()
    for (path, text), count in pages_with.items():
        own[path] += len(text) if count == 1 else 0
    opened = _opened(own, most=len(distinct) >= 3)
    marked = any(_in_article(path) and not _aside(path, opened | articles) for path in paths)
    often = lambda count: count >= 3 and 2 * count > len(distinct)
    aligned: list = []
    for blocks in orders:
        shared = [f"{path}\n{text}" for path, text, _ in blocks if text and often(pages_with[path, text])]
        aligned = align(aligned, shared) if aligned else shared
    template = [_core(item) for item in aligned]
    stands = Counter(place for blocks in orders for place in _matched(blocks, template))
    template = [item for place, item in enumerate(template) if often(stands[place])]
    kept = {path: not _aside(path, opened) and (_in_article(path) or not marked) for path in paths}
    return {"shape": _written(shape), "template": template, "kept": kept, "marked": marked, "opened": sorted(opened)}


def _blocks(parts: list[tuple[str, str, bool]]) -> list[tuple[str, str, int]]:
    """(path, text, parts) of each block of text: parts within one line belong together."""
    found: list[tuple[str, list[str]]] = []
    for path, text, apart in parts:
        if apart or not found:
            found.append((_block(path), []))
        found[-1][1].append(text)
    return [(path, " ".join("".join(texts).split()), len(texts)) for path, texts in found]


def _matched(blocks: list[tuple[str, str, int]], template: list[str]) -> list[int | None]:
    """The place in the template that each block stands at, in rising order; None for slots."""
    places: dict[str, list[int]] = {}
    for place, item in enumerate(template):
        places.setdefault(item, []).append(place)
    reached, found = 0, []
    for path, text, _ in blocks:
        place = next((p for p in places.get(f"{path}\n{text}", ()) if p >= reached), None)
        reached = reached if place is None else place + 1
        found.append(place)
    return found


def _written(shape: list) -> str:
    """The wrapper as a regular expression over slots."""
    return " ".join(f"( {_written(list(item[1]))} ){item[0]}" if isinstance(item, tuple) else item for item in shape)


def _in_article(path: str) -> bool:
    return any(element.split(".", 1)[0] in _ARTICLE for element in path.split("/"))


@lru_cache(maxsize=100_000)
def _aside(path: str, opened: frozenset[str] = frozenset()) -> str:
    """The outermost element that sets a path beside the page's own text; empty if none does.

    Elements in ``opened`` do not, whatever their names say.
    """
    inside = False
    elements = path.split("/")
    for at, element in enumerate(elements, 1):
        name, _, named = element.partition(".")
        told = named and name not in ("html", "body") and _ASIDE_NAMES.search(named)
        if name in _ASIDE or told or name == "header" and not inside:
            found = "/".join(elements[:at])
            if found not in opened:
                return found
        inside = inside or name in _ARTICLE
    return ""


def _opened(lengths: dict[str, int], most: bool) -> frozenset[str]:
    """Forms and elements with telling names that hold the page's own text all the same.

    ``lengths`` has the characters of such text by path.  An element is opened
    if nothing is left outside or, with ``most``, less than it holds; one that
    is named after comments only if nothing is left and no other can be opened.
    """
    opened: frozenset[str] = frozenset()
    while True:
        held = Counter()
        for path, length in lengths.items():
            held[_aside(path, opened)] += length
        outside = held.pop("", 0)
        ranked = []
        for element, length in held.items():
            name, _, named = element.rpartition("/")[2].partition(".")
            comments = bool(_COMMENTS.search(named))
            if (name == "form" or name not in _ASIDE and name != "header") and length > (outside if most and not comments else 0):
                if not outside or most and not comments:
                    ranked.append((not comments, length, element))
        if not ranked:
            return opened
        opened |= {max(ranked)[2]}


def _opened_articles(lengths: dict[str, int]) -> frozenset[str]:
    """What must be opened for a page's articles to be read, if all of them seem to stand aside."""
    return _opened({path: length for path, length in lengths.items() if _in_article(path)}, most=False)


def _lengths(parts: list[tuple[str, str, bool]]) -> dict[str, int]:
    lengths = Counter()
    for path, text, _ in parts:
        lengths[path] += len(text.strip())
    return lengths


def main_text(page: str, wrapper: dict | None) -> str:
    """The page's own text: blocks in page order, white space as single spaces."""
    kept = wrapper["kept"] if wrapper else {}
    marked = bool(wrapper and wrapper["marked"] and re.search(r"<(?:article|main)\b", page, re.IGNORECASE))
    parts = list(pieces(page))
    known = frozenset(wrapper["opened"]) if wrapper else frozenset()
    articles = _opened_articles(_lengths(parts)) if marked else frozenset()
    opened = known | articles
    # articles are the page's own; elsewhere the template's texts are not
    slots = [True] * len(parts)
    if wrapper and not marked:
        blocks = _blocks(parts)
        slots = [place is None for block, place in zip(blocks, _matched(blocks, wrapper["template"])) for _ in range(block[2])]
    found = []
    for (path, text, apart), slot in zip(parts, slots):
        keep = kept.get(path) if not articles and (marked or not (wrapper and wrapper["marked"])) else None
        if keep is None:
            keep = not _aside(path, opened) and (_in_article(path) or not marked)
        if apart:
            found.append(" ")
        if keep and slot:
            found.append(html.unescape(text))
    return " ".join("".join(found).split())


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _infer(samples: pd.Series) -> pd.Series:
    return samples.map(lambda pages: json.dumps(infer_wrapper(list(pages)), ensure_ascii=False))


_read_wrapper = lru_cache(maxsize=10_000)(json.loads)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, wrappers = batch.column(2), batch.column(3).to_pylist()
        texts = [main_text(page.as_py() or "", w and _read_wrapper(w)) for page, w in zip(pages, wrappers)]
        counts = pa.array([len(text) for text in texts], pa.int64())
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts), counts], names=["page_id", "url", "text", "n_chars"])


def host_wrappers(pages: DataFrame, samples: int = 12, longest: int = 1_000_000) -> DataFrame:
    """(host, wrapper): a wrapper for each host from up to ``samples`` of its pages.

    Pages are dealt to ``samples`` places by a hash and one stays at each, so a
    host with a third of all pages is reduced before anything is shuffled.
    Pages of over ``longest`` characters are read like all others, but not used
    to learn from.
    """
    draw = F.xxhash64("html")
    known = pages.where(F.length("html") <= longest).select(host_of(F.col("url")).alias("host"), "html", draw.alias("draw"))
    chosen = known.groupBy("host", F.pmod("draw", F.lit(samples)).alias("place")).agg(F.min_by("html", "draw").alias("html"))
    return chosen.groupBy("host").agg(F.collect_list("html").alias("pages")).select("host", F.pandas_udf(_infer, "string")("pages").alias("wrapper"))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, its main text and n_chars, the text's length.

    A NULL page counts as empty and has the text ''.  A NULL or malformed URL
    belongs to the host ''.  Repeated rows are read alike; an empty table gives
    no rows.
    """
    wrappers = stored(host_wrappers(pages), "host-wrappers")
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    rows = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page of ``base``."""
    return extract_text(read_corpus(spark, base, "pages"))

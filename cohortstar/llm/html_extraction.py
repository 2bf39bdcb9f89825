"""Main text of web pages, with page templates inferred per host.

Pages of a host come from few templates. Each page becomes a stream of tags and
texts in which repeated groups are folded; streams of a host are aligned one after
another into a wrapper, a regular expression without alternatives: what every page
has is fixed, what some lack is optional, what recurs is a repeated group, and
texts that differ become slots. A text that a host's pages share in the same place
of the wrapper is page furniture, also within the article. With what the markup
itself says (navigation, adverts, forms), that leaves the article.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|([^<]+|<)""", re.S | re.I)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE_TAGS = frozenset("head title nav footer aside form button select textarea menu dialog".split())
# End tags may be left out. A start tag ends these open elements, if none of the second set lies between.
SCOPE = frozenset("table td th caption button object".split())
ENDS = dict.fromkeys("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 "
                     "h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split(),
                     (frozenset(["p", "head"]), SCOPE)) | {
    "body": (frozenset(["head"]), frozenset()),
    "li": (frozenset(["li", "p"]), SCOPE | {"ul", "ol", "menu"}),
    "dt": (frozenset(["dt", "dd", "p"]), SCOPE | {"dl"}),
    "dd": (frozenset(["dt", "dd", "p"]), SCOPE | {"dl"}),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    "td": (frozenset(["td", "th"]), frozenset(["table"])),
    "th": (frozenset(["td", "th"]), frozenset(["table"])),
    "tr": (frozenset(["td", "th", "tr"]), frozenset(["table"])),
} | dict.fromkeys(["thead", "tbody", "tfoot"], (frozenset("td th tr thead tbody tfoot caption".split()), frozenset(["table"])))
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th caption body html".split())
# Words in class, id or role that name page furniture.
ASIDE_WORDS = frozenset("ad ads advert advertisement sponsored sponsor promo banner nav navbar navigation menu breadcrumb "
                        "breadcrumbs sidebar footer cookie cookies consent notice notices popup modal newsletter subscribe "
                        "share social related comment comments disqus widget login search".split())
ARTICLE = frozenset(["article", "main"])
LONGEST_GROUP = 8
FEWEST_PAGES = 5
# The share of a host's pages that must have a text in the same place. Error pages and misaligned ones lack it.
COMMON_SHARE = 0.8


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``("text", decoded text, "")`` or ``("open"/"close", tag name, attributes)``; scripts, styles and comments go."""
    for m in TOKEN.finditer(page):
        _, slash, tag, attributes, text = m.groups()
        if text is not None:
            yield "text", html.unescape(text), ""
        elif tag:
            yield "close" if slash else "open", tag.lower(), attributes


def still_open(path: list[str], kind: str, tag: str) -> int:
    """How many of the open elements in ``path`` a start or end tag leaves open."""
    if kind == "open":
        ended, between = ENDS.get(tag, ((), ()))
        left = len(path)
        for i in range(left - 1, -1, -1) if ended else ():
            if path[i] in ended:
                left = i
            elif path[i] in between:
                break
        return left
    for i in range(len(path) - 1, -1, -1):
        if path[i] == tag:
            return i
        # An inline end tag ends no block, and nothing but a table's own tags reaches out of a cell.
        if tag in INLINE and path[i] not in INLINE or path[i] in SCOPE and tag not in TABLE_TAGS:
            break
    return len(path)


def text_blocks(page: str) -> list[tuple[str, int]]:
    """Text blocks of the article, or of the whole page where none is marked, each with the place of its first text.

    Places count the texts of the page that are not blank, also those left out.
    """
    found: list[tuple[bool, str, int]] = []
    parts: list[str] = []
    path: list[str] = []
    skipped, inside, place, first = 0, 0, 0, 0  # skipped: length of the path down to the element left out

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append((inside > 0, text, first))

    for kind, value, attributes in tokens(page):
        if kind == "text":
            shown = bool(value.strip())
            if not skipped:
                if shown and not any(map(str.strip, parts)):
                    first = place
                parts.append(value)
            place += shown
            continue
        del path[still_open(path, kind, value):]
        if len(path) < skipped:
            skipped = 0
        if kind == "open" and value not in VOID:
            path.append(value)
        if skipped:
            continue
        if value in INLINE and not (kind == "open" and attributes and _aside(value, attributes, inside)):
            if value == "br":
                parts.append(" ")
        else:
            end_block()
            if kind == "open" and value not in VOID and _aside(value, attributes, inside):
                skipped = len(path)
            elif value in ARTICLE:
                inside = max(inside + (1 if kind == "open" else -1), 0)
    end_block()
    marked = any(x[0] for x in found)
    return [(text, at) for within, text, at in found if within or not marked]


def blocks(page: str) -> list[str]:
    """The texts of `text_blocks`."""
    return [text for text, _ in text_blocks(page)]


def _aside(tag: str, attributes: str, inside: int) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not inside:
        return True
    if tag in ARTICLE or tag in ("body", "html"):
        return False
    words = re.split(r"[^a-z0-9]+", " ".join(LABEL.findall(attributes)).lower()) if attributes else ()
    return not ASIDE_WORDS.isdisjoint(words)


# A wrapper is (pages, items); an item is [key, text or None for a slot, pages that have it].
Wrapper = tuple[int, list[list]]


def folded(page: str) -> list[list]:
    """``[key, text, number of texts]`` for each tag and text, with three or more equal neighbours folded into a group."""
    items: list[list] = []
    for kind, value, _ in tokens(page):
        if kind == "text":
            text = " ".join(value.split())
            if not text:
                continue
            items.append(["#", text, 1])
        else:
            items.append([f"<{'/' * (kind == 'close')}{value}>", None, 0])
        key = items[-1][0]
        for size in range(1, min(LONGEST_GROUP, len(items) - 1) + 1):
            # Most tokens end no repetition; one look at the neighbours tells.
            before = items[-size - 1][0]
            if before[0] != "(" and (before != key or size == 1 or len(items) < 3 * size or items[-2 * size - 1][0] != key):
                continue
            last = [x[0] for x in items[-size:]]
            group = f"({' '.join(last)})+"
            if items[-size - 1][0] == group:
                items[-size - 1][2] += sum(x[2] for x in items[-size:])
                del items[-size:]
                break
            if size > 1 and len(items) >= 3 * size and [x[0] for x in items[-3 * size:-size]] == 2 * last:
                items[-3 * size:] = [[group, None, sum(x[2] for x in items[-3 * size:])]]
                break
    return items


def page_stream(page: str) -> Wrapper:
    """A page as a wrapper of its own."""
    return 1, [[key, text, 1] for key, text, _ in folded(page)]


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that covers both: matched items stay, others become optional, differing texts become slots."""
    (n, left), (m, right) = a, b
    keys = [x[0] for x in left], [x[0] for x in right]
    steps = ([("equal", 0, len(left), 0, len(right))] if keys[0] == keys[1]
             else SequenceMatcher(None, *keys, autojunk=False).get_opcodes())
    out = []
    for kind, i, j, k, l in steps:
        if kind == "equal":
            out += [[x[0], x[1] if x[1] == y[1] else None, x[2] + y[2]] for x, y in zip(left[i:j], right[k:l], strict=True)]
        else:
            out += left[i:j] + right[k:l]
    return n + m, out


def align_all(wrappers: Iterable[Wrapper]) -> Wrapper:
    total: Wrapper | None = None
    for one in wrappers:
        total = one if total is None else align(total, one)
    return total or (0, [])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (as JSON) for the pages of each host.

    Each task aligns the pages it reads and hands on one wrapper per host and
    distinct folded stream; these meet in two steps, so that a host with a large
    share of the pages never has them in one place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId() % 64, {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                one = page_stream(page)
                found[host] = align(found[host], one) if host in found else one
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([part] * len(found), pa.int32()),
                                          pa.array(map(json.dumps, found.values()), pa.string())], ["host", "part", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        merged = align_all(map(json.loads, sorted(table.column("wrapper").to_pylist())))
        return pa.table([table.column("host").slice(0, 1), table.column("part").slice(0, 1), pa.array([json.dumps(merged)])],
                        ["host", "part", "wrapper"])

    kind = "host string, part int, wrapper string"
    first = pages.mapInArrow(run, kind).groupBy("host", "part").applyInArrow(merge, kind)
    return first.groupBy("host").applyInArrow(merge, kind).select("host", "wrapper")


@lru_cache(maxsize=1024)
def outline(wrapper: str) -> SequenceMatcher:
    """Aligns pages with the items that at least half of a host's pages have."""
    pages, items = json.loads(wrapper)
    return SequenceMatcher(None, (), [x[0] for x in items if 2 * x[2] >= pages], autojunk=False)


def number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def placed_blocks(page: str, wrapper: str) -> list[tuple[str, list[int]]]:
    """Each text block with numbers that stand for this text in this place of the wrapper.

    Texts in a repeated group have two places, counted from its start and from its
    end. A text where the page departs from the wrapper has none.
    """
    items, matcher = folded(page), outline(wrapper)
    matcher.set_seq1([x[0] for x in items])
    item_at = {i + d: k + d for i, k, n in matcher.get_matching_blocks() for d in range(n)}
    places: list[list[str]] = []
    for i, (key, _, n) in enumerate(items):
        at = item_at.get(i)
        places += [[] if at is None else [f"{at}"] if key == "#" else [f"{at}+{k}", f"{at}-{n - k}"] for k in range(n)]
    return [(text, [number(f"{place} {text}") for place in places[first]]) for text, first in text_blocks(page)]


def host_furniture(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``host, wrapper, fixed``: what stands in the same place on most pages of a host with enough pages to tell.

    ``fixed`` holds numbers of `placed_blocks`. Pages with the same text count once, so copies of an article do not
    make it furniture; pages without text do not count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [placed_blocks(*x) for x in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True)]
            told = pa.RecordBatch.from_arrays([
                batch.column("host"), pa.array([number("\n".join(text for text, _ in row)) for row in rows], pa.int64()),
                pa.array([[x for _, marks in row for x in marks] for row in rows], pa.list_(pa.int64()))], ["host", "page", "marks"])
            yield told.filter(pa.array(map(bool, rows), pa.bool_()))

    telling = wrappers.where(F.get_json_object("wrapper", "$[0]").cast("long") >= FEWEST_PAGES)
    seen = stored(pages.join(telling, "host").select("host", "html", "wrapper").mapInArrow(
        run, "host string, page long, marks array<long>").groupBy("host", "page").agg(F.min("marks").alias("marks")), "places")
    counted = seen.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= FEWEST_PAGES)
    shared = seen.select("host", F.explode("marks").alias("mark")).groupBy("host", "mark").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= COMMON_SHARE * FEWEST_PAGES)
    fixed = shared.join(counted, "host").where(F.col("n") >= COMMON_SHARE * F.col("pages")).groupBy("host").agg(
        F.collect_list("mark").alias("fixed"))
    return telling.join(fixed, "host")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the article's blocks in page order, parted by an empty line.

    Null html gives an empty text. Pages without a url, or with one that names no
    host, share a wrapper. Every row of ``pages`` gets a row, also
    where ``page_id`` is null or repeated.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1), F.lit(""))
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(host).alias("host"))
    texts = known.select("host", "html").where(F.col("html").rlike(r"\S"))
    furniture = stored(host_furniture(texts, stored(host_wrappers(texts), "wrappers")), "furniture")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, wrapper, fixed in zip(*(batch.column(x).to_pylist() for x in ("html", "wrapper", "fixed")), strict=True):
                kept = blocks(page) if wrapper is None else [
                    text for text, marks in placed_blocks(page, wrapper) if not set(fixed).intersection(marks)]
                texts.append("\n\n".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return known.join(furniture, "host", "left").select("page_id", "url", "html", "wrapper", "fixed").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")

"""Main text of web pages by the maximum-scoring run of words and tags.

A page is a row of tokens. A word scores one and a tag scores a negative
weight of its own, so the best contiguous run is where words are dense and the
tags are those of running text. One linear scan finds it. The weights are
fitted on pages that mark their article themselves; pages without such marks
are then judged by the same weights.

Within the run, text of elements that never belong to an article (menus,
forms, adverts, notices, reader comments) is left out, unless such an element
wraps the article itself.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About this many pages with a marked article are fitted on.
FIT_PAGES = 400

# Outside quotes an attribute holds no "<", so a tag that is never closed ends the search where the next one begins.
ATTRIBUTES = r"((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|select|iframe|svg|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*>"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*){ATTRIBUTES}>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^<>]*)>",
    re.DOTALL | re.IGNORECASE,
)
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose end tag is needed to know what they hold.
CONTAINERS = frozenset("article aside div dl figure footer form header main nav ol section table ul".split())
NEVER_TEXT = frozenset("aside button footer form nav".split())
# Elements that hold nothing and have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in the names that sites give to what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement sponsored banner promo menu nav navigation navbar breadcrumb breadcrumbs sidebar complementary footer "
    "cookie cookies consent notice alert popup modal comment comments disqus replies share social related newsletter subscribe login search".split()
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME_PARTS = re.compile(r"[\s_-]+")
Event = tuple[str, str]  # a tag's name and "", or "" and a text


@dataclass
class Element:
    name: str
    surrounds: bool  # its name or attributes are those of surroundings
    hide: bool
    start: int  # events of its tags
    end: int = 0


def named_as_surroundings(attributes: str) -> bool:
    return any(not SURROUNDINGS.isdisjoint(NAME_PARTS.split("".join(m.groups("")).lower())) for m in NAMES.finditer(attributes))


def page_events(html: str) -> Iterator[Event]:
    """Tags and the texts between them; text inside surroundings is dropped, their tags stay.

    Any element may be hidden. Only containers, hidden elements and elements of
    the same name inside those are followed to their end tags, each once, so
    the time is in proportion to the page.
    """
    at, open_elements, elements, events = 0, [], [], []
    counts: Counter[str] = Counter()

    def close() -> Element:
        closed = open_elements.pop()
        closed.end = len(events)
        counts[closed.name] -= 1
        return closed

    for tag in TOKEN.finditer(html):
        if tag.start() > at:
            events.append(("", html[at : tag.start()]))
        at = tag.end()
        name = (tag[4] or tag[7] or "").lower()
        if not name:
            continue
        if tag[3] or tag[6]:
            while counts[name] and close().name != name:
                # The end of a phrase doesn't end the blocks around it.
                if name not in BLOCKS and open_elements and open_elements[-1].name in CONTAINERS:
                    break
        elif name not in VOID:
            if name in BLOCKS and open_elements and open_elements[-1].name == "p":
                close()
            surrounds = name in NEVER_TEXT or (name == "header" and not counts["article"] and not counts["main"]) or named_as_surroundings(tag[5] or tag[8] or "")
            if surrounds or name in CONTAINERS or counts[name]:
                open_elements.append(Element(name, surrounds, surrounds and name not in ("article", "main"), len(events)))
                elements.append(open_elements[-1])
                counts[name] += 1
        events.append((name, ""))
    if at < len(html):
        events.append(("", html[at:]))
    while open_elements:
        close()
    hidden = {x.start: x.end for x in surroundings(events, elements)}
    until = 0
    for i, event in enumerate(events):
        until = max(until, hidden.get(i, 0))
        if i >= until or event[0]:
            yield event


def surroundings(events: list[Event], elements: list[Element]) -> list[Element]:
    """The elements to hide: those named as surroundings that do not wrap the article.

    The longest `article` and the longest `main` are never hidden. Nor is an
    element with most of the page's words, unless the article lies elsewhere.
    """
    words = [0, *accumulate(len(text.split()) for _, text in events)]

    def held(x: Element) -> int:
        return words[x.end] - words[x.start]

    marked = [max((x for x in elements if x.name == name and not x.surrounds), key=held, default=None) for name in ("article", "main")]
    article = marked[0]

    def wraps_article(x: Element) -> bool:
        if any(m and x.start < m.start < x.end for m in marked):
            return True
        return 2 * held(x) > words[-1] and (article is None or article.start < x.start < article.end)

    return [x for x in elements if x.hide and not wraps_article(x)]


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum; the first such run, empty if no score is positive."""
    best, start, end, total, begin = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, start, end = total, begin, i + 1
    return start, end


def event_scores(events: list[Event], weights: dict[str, float]) -> list[float]:
    usual = weights.get("", -1.0)
    return [len(text.split()) if text else weights.get(name, usual) for name, text in events]


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Blocks of the best run in page order, joined by an empty line; empty for null, empty or wordless pages."""
    events = list(page_events(html or ""))
    start, end = best_run(event_scores(events, weights))
    blocks, block = [], []
    for name, text in [*events[start:end], ("p", "")]:
        if text:
            block.append(text)
        elif name == "br":
            block.append(" ")
        elif name in BLOCKS:
            if joined := " ".join(unescape("".join(block)).split()):
                blocks.append(joined)
            block = []
    return "\n\n".join(blocks)


def fit_weights(pages: list[str], rounds: int = 10) -> dict[str, float]:
    """Tag weights under which the best run of each page is its marked article, by a structured perceptron.

    The article is what lies inside the page's only `article` (or `main`)
    element. Pages without one teach nothing. Tags never seen get the mean
    weight, under the key "".
    """
    taught = []
    for html in pages:
        events = list(page_events(html))
        for mark in ("article", "main"):
            places = [i for i, (name, _) in enumerate(events) if name == mark]
            if len(places) == 2:
                taught.append((events, places[0] + 1, places[1]))
                break
    weights: dict[str, float] = defaultdict(lambda: -1.0)
    for _ in range(rounds):
        wrong = 0
        for events, start, end in taught:
            got = best_run([len(text.split()) if text else weights[name] for name, text in events])
            words = [i for i in range(start, end) if events[i][1].strip()]
            chosen = [i for i in range(*got) if events[i][1].strip()]
            if words == chosen:
                continue
            wrong += 1
            change = Counter(name for name, text in events[start:end] if not text)
            change.subtract(name for name, text in events[slice(*got)] if not text)
            for name, n in change.items():
                weights[name] = min(-0.01, weights[name] + 0.2 * n)
        if not wrong:
            break
    return {**weights, "": sum(weights.values()) / len(weights) if weights else -1.0}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` (code points) for every row, repeated and null ids included.

    Null and empty pages have an empty text, an empty table has no rows. Pages
    may have any length: the time for one is in proportion to it.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[\\s>]")).select("page_id", "html")
    count = marked.count()
    draw = F.pmod(F.xxhash64("page_id", F.lit("fit")), F.lit(1 << 30))
    sample = marked.where(draw < int(min(1.0, FIT_PAGES / max(count, 1)) * (1 << 30)))
    weights = fit_weights([row.html for row in sample.orderBy("page_id").toLocalIterator()])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, weights) for html in batch["html"].to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")

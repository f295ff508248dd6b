"""Main text of web pages: the contiguous run of a page's words and tags with the largest total score.

Words score by the log odds that words of their kind (the block they stand in, whether they are link text) belong to
the article, tags never score above a small penalty. Both weights are counted on the pages that mark their own article
with an ``<article>`` or ``<main>`` element. Such a page is counted twice, once with the mark visible and once without,
so that pages without a mark are scored by what articles look like elsewhere. One linear scan then finds the best run.
Elements that are page furniture by name (navigation, forms, adverts, comments and the like) are left out of the text
wherever they stand, without ending the run.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart.llm.corpus import slices, utf8

#: HTML elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: HTML elements that run on inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never article text.
FURNITURE = frozenset("nav footer aside form script style noscript template head title iframe object svg canvas select button "
                      "textarea dialog menu audio video".split())
#: Words in class, id and role attributes that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion promoted banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead "
    "footer contentinfo copyright colophon sidebar aside complementary widget widgets rail related recommended "
    "recommendations share sharing social comment comments commentlist disqus replies respond "
    "cookie cookies consent gdpr notice notices notification popup modal overlay dialog alert "
    "newsletter subscribe subscription signup login search form hidden".split())
#: The few of them that also tell an ``article`` element that isn't the page's own.
OTHER_ARTICLES = frozenset("ad advert sponsored promo promoted related recommended comment comments".split())
#: Names of elements whose header holds a headline.
STORY_NAMES = frozenset("article post entry story content".split())
#: End tags that HTML lets authors leave out: the element ends where one of these begins.
ENDS = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                       "nav ol p pre section table ul".split()),
        "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
        "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}
#: Blocks and other tags told apart by the weights; all others count as one kind.
LAYOUT = frozenset("ul ol table br".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li td th dd dt pre blockquote figcaption div section article main body".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"\w")
MOST = 3.0
TAG_COST = 0.05


class PageReader(HTMLParser):
    """Reads a page into tokens [text, kind, place], without page furniture.

    A token holds the text between two tags, or None for a tag. ``kind`` is what the weights depend on: the enclosing
    block for text, the tag's name for tags. ``place`` is 2 inside an ``article``, 1 inside a ``main`` element, else 0.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool, bool]] = []  # tag, furniture, place, in a link, in a story
        self.tokens: list[list] = []
        self.line: list[tuple[list, bool]] = []  # text tokens since the last block tag, and whether they are links

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            last = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] not in INLINE), None)
            if last is not None and tag in ENDS.get(self.open[last][0], ()):
                del self.open[last:]
        _, furniture, place, link, story = self.open[-1] if self.open else ("", False, 0, False, False)
        if not furniture:
            self._tag(tag, place)
        if tag in VOID:
            return
        names = {w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in NAME.findall(v)}
        furniture = furniture or tag in FURNITURE or self._is_furniture(tag, names, dict(attrs), story or place > 0)
        place = max(place, 2 if tag == "article" else 1 if tag == "main" or ("role", "main") in attrs else 0)
        self.open.append((tag, furniture, place, link or tag == "a", story or bool(names & STORY_NAMES) and tag not in ("html", "body")))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                _, furniture, place, _, _ = self.open[i]
                del self.open[i:]
                if not furniture:
                    self._tag(tag, place)
                return

    def handle_data(self, data: str) -> None:
        _, furniture, place, link, _ = self.open[-1] if self.open else ("", False, 0, False, False)
        if not furniture:
            block = next((t for t, *_ in reversed(self.open) if t not in INLINE), "body")
            self.tokens.append([data, block if block in BLOCKS else "other", place])
            self.line.append((self.tokens[-1], link))

    def close(self) -> None:
        super().close()
        self._end_line()

    def _tag(self, tag: str, place: int) -> None:
        if tag not in INLINE:
            self._end_line()
        self.tokens.append([None, "inline" if tag in INLINE else f"<{tag if tag in BLOCKS or tag in LAYOUT else 'other'}>", place])

    def _end_line(self) -> None:
        """Text between two block tags counts as links if it has no words but links, as lists of links have."""
        if any(link for _, link in self.line) and not any(WORD.search(token[0]) for token, link in self.line if not link):
            for token, _ in self.line:
                token[1] = f"link {token[1]}"
        self.line.clear()

    @staticmethod
    def _is_furniture(tag: str, names: set[str], attrs: dict[str, str | None], story: bool) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag == "article":
            return bool(names & OTHER_ARTICLES)
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDDEN.search(attrs.get("style") or "")
        header = (tag == "header" or "header" in names) and not story and not names & STORY_NAMES
        return bool(hidden or header or names & FURNITURE_NAMES)


def read_tokens(html: str) -> list[tuple[str | None, str, str]]:
    """Tokens (text, kind, mark) of a page. The mark is "in" or "out" of the marked article, or empty if none is marked."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    most = max((place for text, _, place in reader.tokens if text and not text.isspace()), default=0)
    return [(text, kind, "" if not most else "in" if place == most else "out") for text, kind, place in reader.tokens]


def best_run(tokens: list[tuple[str | None, str, str]], weights: dict[str, float]) -> tuple[int, int]:
    """Begin and end of the run of tokens with the largest total score, the first of equal ones."""
    best, found, low, begin, total = 0.0, (0, 0), 0.0, 0, 0.0
    for end, (text, kind, mark) in enumerate(tokens, 1):
        if text is None:
            total += min(0.0, weights.get(kind, 0.0)) - TAG_COST
        else:
            total += len(text.split()) * weights[f"{mark} {kind}" if mark else kind]
        if total - low > best:
            best, found = total - low, (begin, end)
        if total < low:
            low, begin = total, end
    return found


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text of the best run: white space as single spaces, blocks joined by one space."""
    tokens = read_tokens(html)
    begin, end = best_run(tokens, weights)
    parts = [text if text is not None else "" if kind == "inline" else " "
             for text, kind, mark in tokens[begin:end] if text is None or mark != "out"]
    return " ".join("".join(parts).split())


def fit_weights(pages: DataFrame, one_in: int = 8) -> dict[str, float]:
    """Log odds of kinds of words and tags to belong to the article, from the pages that mark theirs.

    Learns from one in ``one_in`` pages, chosen by a hash of the page, as the counts settle soon. Each task adds up its
    own pages; only one count for each kind, of which there are under 200, reaches the driver.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches, "html"):
            for html in batch.column("html").to_pylist():
                for text, kind, mark in read_tokens(html.decode()):
                    if mark:
                        n = 1 if text is None else len(text.split())
                        counts[kind, mark == "in"] += n
                        if text is not None:
                            counts[f"{mark} {kind}", mark == "in"] += n
        yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": n} for (k, i), n in counts.items()],
                                         pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    chosen = pages.filter(F.pmod(F.xxhash64("html"), F.lit(one_in)) == 0)
    counted = chosen.select(utf8("html")).mapInArrow(task, "kind string, inside boolean, n long")
    counts = {(r.kind, r.inside): r.n for r in counted.groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()}
    return weights_from(counts)


def weights_from(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds within +-3. Kinds that aren't seen count as text, but lines of links only in headings and paragraphs."""
    blocks = [*BLOCKS, "other"]
    assumed = {b: (8, 2) for b in blocks} | {f"link {b}": (6, 4) if b in ("p", "h1", "h2", "h3") else (2, 8) for b in blocks}
    assumed |= {f"{mark} {k}": (8, 0) if mark == "in" else (0, 8) for mark in ("in", "out") for k in [*assumed]}
    weights = {}
    for kind in {*assumed, *(k for k, _ in counts)}:
        inside, outside = assumed.get(kind, (1, 1))
        odds = log((counts.get((kind, True), 0) + inside + 0.1) / (counts.get((kind, False), 0) + outside + 0.1))
        weights[kind] = max(-MOST, min(MOST, odds))
    return weights


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The pages' columns but ``html``, and ``main_text``, which replaces a column of that name.

    ``main_text`` holds the article without page furniture, markup and scripts; character references are decoded, white space
    inside a block is one space, and blocks follow in page order, joined by one space. A null or empty page and one
    without article text give an empty string. Every page is read whole and on its own, so repeated rows give equal
    texts and an empty table an empty result.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [main_text(html.decode(), weights) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(found, pa.string())], names=["page", "main_text"])

    others = [c for c in pages.columns if c not in ("html", "main_text")]
    rows = pages.select(F.struct(*others, F.lit(0).alias("_")).alias("page"), utf8("html"))
    schema = T.StructType([rows.schema["page"], T.StructField("main_text", T.StringType())])
    return rows.mapInArrow(task, schema).select(*[F.col(f"page.`{c}`") for c in others], "main_text")

"""Main text of web pages by text-to-tag ratios.

The standard library's streaming parser turns a page into lines, one for each
block of text, with their number of characters and tags. The ratios are
smoothed with a Gaussian and a threshold splits content from the rest. The
content tells which element is the article, and all its blocks, long or short,
are returned but for menus, forms, comments and the like.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea".split()
)
CLOSED_BY_NEXT = {  # an open element of this kind ends where one of these begins
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
        "nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
# Words in a name of class, id or role that mark parts beside the article.
BESIDE = regex.compile(
    r"(?i)(^|[^a-z])(ad|ads|advert\w*|banner|breadcrumbs?|consent|cookies?|copyright|footer|"
    r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)([^a-z]|$)"
)
READERS = regex.compile(r"(?i)(^|[^a-z])(comments?|discussion|disqus|replies|respond)([^a-z]|$)")
# Names that say what a wrapper holds, or that belong to the article's own head.
LAYOUT = regex.compile(r"(?i)^((has|with|no|without)[-_].*|(article|post|entry|story|content)[-_]*header)$")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLANKS = regex.compile(r"\s+")
SIGMA = 1.0


KEPT, SOFT, HARD = range(3)  # how surely an element lies beside the article


@dataclass
class Line:
    text: str
    tags: int
    place: int  # the innermost element around it that isn't inline


class _Lines(HTMLParser):
    """Collects the blocks of text outside elements that surely lie beside the article.

    Elements are numbered as they begin, so those inside one follow it; 0 is
    the page itself.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.kinds, self.parents, self.beside = [""], [0], [KEPT]
        self._open: list[tuple[str, int, bool]] = []  # tag, number, dropped
        self._tags_open: Counter[str] = Counter()
        self._blocks = [0]  # numbers of the open elements that aren't inline
        self._parts: list[str] = []
        self._tags = 0

    def _end_block(self) -> None:
        text = BLANKS.sub(" ", "".join(self._parts)).strip()
        if text:
            self.lines.append(Line(text, self._tags, self._blocks[-1]))
            self._tags = 0
        self._parts.clear()

    def _pop(self, to: int) -> None:
        gone = self._open[to:]
        blocks = sum(t not in INLINE for t, _, _ in gone)
        if blocks:
            self._end_block()
            del self._blocks[-blocks:]
        self._tags_open.subtract(t for t, _, _ in gone)
        del self._open[to:]

    def handle_starttag(self, tag, attrs):
        dropped = bool(self._open) and self._open[-1][2]
        self._tags += not dropped
        if tag not in INLINE:
            for i in range(len(self._open) - 1, -1, -1):
                t = self._open[i][0]
                if tag in CLOSED_BY_NEXT.get(t, ()):
                    self._pop(i)
                    break
                if t not in INLINE:
                    break
            self._end_block()
            dropped = bool(self._open) and self._open[-1][2]
        elif tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        beside = self._beside(tag, attrs)
        number = len(self.kinds)
        self._open.append((tag, number, dropped or beside == HARD))
        self._tags_open[tag] += 1
        self.kinds.append(tag)
        self.parents.append(self._blocks[-1])
        self.beside.append(beside)
        if tag not in INLINE:
            self._blocks.append(number)

    def _beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in DROPPED or any(k == "hidden" for k, _ in attrs):
            return HARD
        if tag in INLINE or tag in ("html", "body", "main", "article"):
            return KEPT
        # A header inside an article holds its title.
        if tag == "header":
            return KEPT if self._tags_open["article"] + self._tags_open["main"] else SOFT
        names = [n for k, v in attrs if v and k in ("class", "id", "role") for n in v.split() if not LAYOUT.match(n)]
        if any(READERS.search(n) for n in names):
            return HARD
        return SOFT if tag == "form" or any(BESIDE.search(n) for n in names) else KEPT

    def handle_endtag(self, tag):
        if self._tags_open[tag] > 0:
            self._pop(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data):
        if not (self._open and self._open[-1][2]):
            self._parts.append(data)

    def close(self):
        super().close()
        self._end_block()


class _Page:
    """The elements of a page and the lines that don't lie beside its article."""

    def __init__(self, source: str):
        parser = _Lines()
        parser.feed(source)
        parser.close()
        self.kinds, self.parents = parser.kinds, parser.parents
        self.last = list(range(len(self.kinds)))  # the last element inside each one
        for i in range(len(self.kinds) - 1, 0, -1):
            self.last[self.parents[i]] = max(self.last[self.parents[i]], self.last[i])
        text = self.weights(parser.lines)
        articles = [int(k in ("article", "main")) for k in self.kinds]
        for i in range(len(self.kinds) - 1, 0, -1):
            articles[self.parents[i]] += articles[i]
        # What holds the article, or most of the text of a page without one, is a wrapper, whatever it is called.
        out = [False] * len(self.kinds)
        for i in range(1, len(self.kinds)):
            wrapper = articles[i] > 0 if articles[0] else 2 * text[i] > text[0]
            out[i] = out[self.parents[i]] or (parser.beside[i] == SOFT and not wrapper)
        self.lines = [x for x in parser.lines if not out[x.place]]

    def weights(self, lines: list[Line]) -> list[int]:
        """Characters of the lines inside each element."""
        out = [0] * len(self.kinds)
        for x in lines:
            out[x.place] += len(x.text)
        for i in range(len(out) - 1, 0, -1):
            out[self.parents[i]] += out[i]
        return out

    def inside(self, place: int, element: int) -> bool:
        return element <= place <= self.last[element]

    def path(self, element: int) -> list[int]:
        """The element and all around it, outermost first."""
        out = [element]
        while element:
            element = self.parents[element]
            out.append(element)
        return out[::-1]

    def around(self, a: int, b: int) -> int:
        """The innermost element around both."""
        while a != b:
            a, b = min(a, b), self.parents[max(a, b)]
        return a


def _smoothed(x: list[float]) -> list[float]:
    reach = math.ceil(3 * SIGMA)
    weights = [math.exp(-(k * k) / (2 * SIGMA * SIGMA)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(x)):
        near = [(x[i + k], w) for k, w in zip(range(-reach, reach + 1), weights, strict=True) if 0 <= i + k < len(x)]
        out.append(sum(v * w for v, w in near) / sum(w for _, w in near))
    return out


def _threshold(x: list[float]) -> float:
    """Between the means of the low and the high values, moved until it stays (two clusters)."""
    cut = sum(x) / len(x)
    for _ in range(50):
        low, high = [v for v in x if v < cut], [v for v in x if v >= cut]
        if not low or not high:
            break
        new = (sum(low) / len(low) + sum(high) / len(high)) / 2
        if abs(new - cut) < 1e-9:
            break
        cut = new
    return cut


def _article(page: _Page, content: list[int]) -> int:
    """The element of the article, from the indices of the lines that are surely content."""
    places = [page.lines[k].place for k in content]
    weight = page.weights([page.lines[k] for k in content])
    # The innermost element that holds nearly all of the content.
    core = max(i for i, n in enumerate(weight) if n >= 0.9 * weight[0])
    for i in page.path(core):
        if page.kinds[i] in ("article", "main"):
            return i
    around = page.around(min(places), max(places))
    titles = [x.place for x in page.lines[: content[0] + 1] if page.kinds[x.place] in HEADINGS]
    if titles and not any(page.inside(t, around) for t in titles):
        around = page.around(around, titles[-1])
    # A section is a part of what is around it, and so is a single block.
    around = next((page.parents[i] for i in page.path(around) if page.kinds[i] == "section"), around)
    if sum(page.inside(x.place, around) for x in page.lines) == 1 < len(page.lines):
        around = page.parents[around]
    return around


def main_text(source: str | None) -> str:
    """The article's blocks, joined by an empty line; empty for a null or empty page, or one without text."""
    page = _Page(source or "")
    if not page.lines:
        return ""
    ratios = _smoothed([len(x.text) / (1 + x.tags) for x in page.lines])
    cut = _threshold(ratios)
    article = _article(page, [k for k, ratio in enumerate(ratios) if ratio >= cut] or [0])
    return "\n\n".join(x.text for x in page.lines if page.inside(x.place, article))


def extract(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """``key``, ``url``, text and n_chars (code points) for every page, from its whole source.

    A null or empty page has an empty text. Repeated rows give the same text,
    an empty table an empty one; other columns are left out.
    """
    rows = pages.select(F.col(key), F.col(url), F.col(html))
    schema = rows.drop(html).withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema

    def work(batches):
        for b in batches:
            texts = [main_text(x.as_py()) for x in b.column(2)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=schema.names,
            )

    return rows.mapInArrow(work, schema)

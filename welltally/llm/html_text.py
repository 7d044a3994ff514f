"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes a line. Lines inside
elements that never hold article text (navigation, forms, comments and so on)
keep their place but count as empty, as do lines of links outside an article.

The text lengths of each few adjacent lines are summed. The sum surges over the
page's level where the article begins and dives below it where it ends; the text
between the first surge and the last dive is kept. Short lines beside it belong
to the article if they stand in the same part of the page as its first or last
long line, and so does a heading just before it.

Marks weigh in: where a page marks its article (<article>, else <main>), lines
outside the mark have no weight in the sums, and the inside of a mark is one
part. An article that is marked and empty has no text. A page with several marked
articles gives those from the surge to the dive, not short teasers around them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input label menu nav noscript object "
    "option script select style svg template textarea title video".split()
)
HIDDEN_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in class and id attributes that name parts of a page other than its article.
HIDDEN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# "has-sidebar" and the like describe an element's surroundings.
MODIFIERS = frozenset(("has", "is", "no", "with", "without"))
# Elements that structure a text; all other blocks divide the page into parts.
TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre table tbody td tfoot th thead tr ul".split()
)
PART_TAGS = BLOCK_TAGS - TEXT_TAGS
MARKS = {"main": 1, "article": 2}  # the closer to the article, the higher
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
WINDOW_LINES = 3
FULL_CHARS = 200  # adjacent lines with so much text are never taken for a menu or footer


class Blocks(HTMLParser):
    """Collects a page's lines: the text of each block, and whether it counts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.places: dict[str, list[int]] = {}  # of each tag among the open ones
        self.hidden = 0
        self.in_article = 0
        self.best_mark = 0
        self.link_chars = 0
        self.line: list[str] = []
        self.lines: list[str] = []
        self.mark: list[int] = []
        self.n_parts = 0
        self.parts = [0]
        self.in_heading = 0
        self.part: list[int] = []
        self.heading: list[bool] = []

    def end_line(self) -> None:
        if self.line:
            text = "".join(self.line)
            only_links = not self.in_article and len("".join(text.split())) <= self.link_chars
            self.lines.append("" if only_links else " ".join(text.split()))
            self.mark.append(max((rank for tag, rank in MARKS.items() if self.places.get(tag)), default=0))
            self.part.append(self.parts[-1])
            self.heading.append(self.in_heading > 0)
            self.line, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_line()
            if self.places.get("p"):  # a block ends the paragraph before it
                self.close_from(self.places["p"][-1])
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        hides = tag in HIDDEN_TAGS or tag == "header" and not self.in_article or self.named_apart(tag, attrs)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, hides))
        self.hidden += hides
        if tag in PART_TAGS:
            apart = not self.in_article or tag == "article" and len(self.places[tag]) == 1
            self.n_parts += apart
            self.parts.append(self.n_parts if apart else self.parts[-1])
        if tag in MARKS:
            self.in_article += 1
            if not self.hidden:
                self.best_mark = max(self.best_mark, MARKS[tag])
        self.in_heading += tag in HEADINGS

    def named_apart(self, tag, attrs) -> bool:
        """Whether its attributes say that an element isn't part of the article."""
        if tag in ("html", "body", "main"):
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in HIDDEN_ROLES:
                return True
            for token in (value or "").lower().split() if name in ("class", "id") else ():
                words = re.split(r"[_-]+", token)
                if words[0] not in MODIFIERS and not HIDDEN_NAMES.isdisjoint(words):
                    return not (self.in_article and HIDDEN_NAMES.intersection(words) == {"header"})
        return False

    def close_from(self, i: int) -> None:
        for tag, hides in self.open[i:]:
            self.places[tag].pop()
            self.hidden -= hides
            self.in_article -= tag in MARKS
            self.in_heading -= tag in HEADINGS
            if tag in PART_TAGS:
                self.parts.pop()
        del self.open[i:]

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_line()
        if self.places.get(tag):
            self.close_from(self.places[tag][-1])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in ("p", "div", "span", "a", "b", "i", *MARKS):
            self.handle_endtag(tag)

    def handle_data(self, data):
        self.line.append("" if self.hidden else data)
        if self.places.get("a") and not self.hidden:
            self.link_chars += len("".join(data.split()))


def article_lines(page: Blocks, window_lines: int) -> list[str]:
    """The lines from the surge of text that begins the article to the dive that ends it."""
    lengths, mark = np.array([len(t) for t in page.lines], np.int64), np.array(page.mark)
    weights = np.where(mark >= page.best_mark, lengths, 0)
    if not weights.any():
        return []
    # The page's level is the length of the line that its average character stands in.
    level = min(FULL_CHARS, (weights**2).sum() / weights.sum())
    sums = np.convolve(weights, np.ones(window_lines, np.int64))[window_lines - 1 :]  # this line and the next ones
    full = np.flatnonzero(sums >= level)
    surge, dive = (int(i + weights[i : i + window_lines].argmax()) for i in (full[0], full[-1]))
    part, used = np.array(page.part), np.flatnonzero((lengths > 0) & (mark >= min(page.best_mark, 1)))
    first = used[part[used] == part[surge]][0]
    last = used[part[used] == part[dive]][-1]
    before = used[used < first][-window_lines:]
    first = next((i for i in before if page.heading[i]), first)
    return [page.lines[i] for i in used[(used >= first) & (used <= last)]]


def main_text(html: str, window_lines: int = WINDOW_LINES) -> str:
    """The article's blocks, joined by line feeds; empty if there are none."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_line()
    return "\n".join(article_lines(page, window_lines))


def extract_text(html: Column) -> Column:
    """Main text of a column of pages. A null page counts as empty."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(F.coalesce(html, F.lit("")))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text`` and ``n_chars``. Every row is
    returned, repeated ones too; other columns of these two names are replaced."""
    found = pages.withColumn("text", extract_text(F.col(html_col)))
    found = found if html_col == "text" else found.drop(html_col)
    return found.withColumn("n_chars", F.char_length("text").cast("long"))

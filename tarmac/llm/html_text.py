"""The main text of web pages: blocks of text score the containers around them, and the best container is kept."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that begin a block of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th"
    " thead tr ul".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements without main text, whatever they hold.
NEVER_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object script search select"
    " style svg template textarea title video".split())
#: Elements that have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new one closes when it begins right inside them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
             "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead"}, "tfoot": {"td", "th", "tr", "tbody"}}
#: Words in a class, an id or a role that mark what isn't part of the article.
SIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies discussion disqus feedback footer gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice outbrain pager pagination popup promo promoted promotion recommended related replies respond search"
    " share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar tooltip widget".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """A block element with what lies right inside it, part by part: a text and whether it is a link, or an element.

    ``side``: it isn't part of the article, as it or an element around it says.
    """

    def __init__(self, tag: str, parent: Element | None, side: bool):
        self.tag, self.parent, self.side, self.parts = tag, parent, side or bool(parent and parent.side), []
        self.chars = self.linked = 0
        self.score = 0.0


def marks_side(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element's own attributes say that it isn't part of the article, or isn't shown."""
    if tag in ("html", "body"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style") or ""):
        return True
    words = [w.lower() for k in ("class", "id", "role") for w in WORDS.findall(attributes.get(k) or "")]
    # "with-sidebar" tells of the page around it.
    return any(w in SIDE_WORDS and before not in ("has", "with", "no", "without")
               for before, w in zip(["", *words], words, strict=False))


class PageTree(HTMLParser):
    """The block elements of a page, in page order; markup that isn't closed, or closed twice, is put right."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.here = Element("html", None, False)
        self.elements, self.open, self.links, self.skipped = [self.here], Counter(), 0, []
        last = page.rfind("<")
        unfinished = last > page.rfind(">") and re.match("[a-zA-Z/!]", page[last + 1:last + 2])
        self.feed(page[:last] if unfinished else page)
        self.close()

    def leave(self) -> None:
        self.open[self.here.tag] -= 1
        self.here = self.here.parent

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.append(tag)
        elif tag == "body" and self.here.tag == "html":
            pass
        elif tag in EMPTY:
            self.here.parts.append((" ", False))
        elif tag in NEVER_TEXT or (tag not in BLOCKS and tag != "a" and marks_side(tag, dict(attributes))):
            self.skipped.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag in BLOCKS:
            while self.here.parent and (self.here.tag in CLOSED_BY.get(tag, ()) or self.here.tag == "p"
                                        or (self.here.tag in HEADINGS and tag in HEADINGS)):
                self.leave()
            side = marks_side(tag, dict(attributes)) or (tag == "header" and not self.open["article"])
            child = Element(tag, self.here, side)
            self.here.parts.append(child)
            self.elements.append(child)
            self.here, self.links = child, 0
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.pop()
            elif tag in ("body", "html") or (tag == "head" and self.skipped[0] == "title"):
                self.skipped = []
        elif tag == "a":
            self.links = 0
        elif self.open[tag] > 0:
            while self.here.tag != tag:
                self.leave()
            self.leave()
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.here.parts.append((data, bool(self.links)))


def score_elements(elements: list[Element]) -> None:
    """Give each element its text's length, the length of links in it, and its score.

    A block has a point, one for each 100 characters and one for each comma, less its share of links.  Half of an element's
    points go on to the element around it, so a container's score tells how much running text lies close below it.
    """
    for e in reversed(elements):  # what lies inside an element comes after it
        if e.side:
            continue
        texts = [p for p in e.parts if isinstance(p, tuple)]
        own = " ".join("".join(t for t, _ in texts).split())
        linked = sum(len(" ".join(t.split())) for t, link in texts if link)
        e.chars, e.linked = e.chars + len(own), e.linked + linked
        if own:
            points = (1 + len(own) / 100 + own.count(",")) * max(0.0, 1 - linked / len(own))
            # Text right inside a container counts for the container itself.
            if e.tag in ("p", "pre", "td", "li", "dd", "dt", "blockquote") or e.tag in HEADINGS:
                e.score += points / 2
                if e.parent:
                    e.parent.score += points / 2
            else:
                e.score += points
        if e.parent:
            e.parent.chars, e.parent.linked = e.parent.chars + e.chars, e.parent.linked + e.linked
            e.parent.score += e.score / 2


def link_share(e: Element) -> float:
    return e.linked / e.chars if e.chars else 0.0


def blocks_of(top: Element) -> list[str]:
    """The text blocks of an element in page order, without side elements and lists or boxes that are mostly links."""
    found, current = [], []
    work = [iter([top])]
    while work:
        part = next(work[-1], None)
        if isinstance(part, tuple):
            current.append(part[0])
            continue
        found.append(" ".join("".join(current).split()))
        current = []
        if part is None:
            work.pop()
        elif not part.side and not (part is not top and part.tag not in ("p", *HEADINGS) and link_share(part) > 0.5):
            work.append(iter(part.parts))
    return [b for b in found if b]


def main_text(page: str | None) -> str:
    """The article of a web page as plain text: its blocks in page order, joined by one space; empty if there is none."""
    tree = PageTree(page or "")
    score_elements(tree.elements)
    outside = [e for e in tree.elements if not e.side]
    best = max(outside, key=lambda e: e.score * (1 - link_share(e)))
    around = best
    while around and around.tag != "article":
        around = around.parent
    if around or not best.parent:
        return " ".join(blocks_of(around or best))
    # Text next to the best container belongs to it if it is a paragraph, a heading or scores well itself.
    kept = [e for e in best.parent.parts if isinstance(e, Element) and not e.side and (
        e is best or (link_share(e) <= 0.25 and (e.tag == "p" or e.tag in HEADINGS or e.score >= best.score / 5)))]
    return " ".join(b for e in kept for b in blocks_of(e))


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None).astype(object)


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of each row of ``pages(page_id, url, html)``.

    ``text`` is the article without menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments.  Character references are decoded; white space within a block becomes one space.  Null, empty and textless
    pages give an empty text; broken markup is read as browsers do, as far as blocks go.  Repeated rows are kept, other columns
    ignored; no rows give no rows.
    """
    return (pages.select("page_id", "url", _main_texts("html").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))

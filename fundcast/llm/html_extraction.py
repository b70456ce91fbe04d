"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, less to farther ones.  An element's points are discounted by
the share of its text that lies in links.  The best container is the article.
Where the page marks an article, nothing outside it is taken; elsewhere titles,
paragraphs, lists and sections beside the container belong to it, unless they
are named as boilerplate or are mostly links.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of an article.
DROPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas nav footer aside form dialog menu "
    "select button textarea".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HOLDERS = frozenset("ul ol dl table tbody thead article section div main body td th blockquote".split())
# Words in the class or id of what stands around an article.
UNLIKELY = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|comment(?:er|ers|list|form|area|section)|consent|cookies?|copyright|disclaimer|disqus|footer|"
    r"gdpr|header|menu|modal|nav\w*|newsletter|notices?|notification|popup|promo\w*|related|replies|responses?|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget"
)
# Words that say nothing of their own beside them: "share-buttons" is no more than "share".
NEUTRAL = frozenset(
    "area articles bar block bottom box button buttons content container form group icons inner items left link links list main message new "
    "outer page panel posts right row section signup site slot stories text thread top unit wrap wrapper".split()
)
LIKELY = frozenset("article body content entry main post story text".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Elements that hold text of their own, however short.
TEXTS = HEADINGS | frozenset("p pre blockquote ul ol dl table figure".split())
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu".split())


class Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "unlikely", "length", "linked", "points")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, unlikely: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.unlikely = tag, parent, dropped, unlikely
        self.parts: list[Element | str] = []
        self.length = self.linked = 0
        self.points = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.length, 1))


def _standing(label: str) -> str:
    """What the names of an element say of it: around the article, perhaps so, or nothing."""
    found = "nothing"
    for name in label.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        around = [w for w in words if UNLIKELY.fullmatch(w)]
        if words and not around and LIKELY.issuperset(words):
            return "nothing"
        if around:
            plain = all(w in NEUTRAL or w in around for w in words)
            found = "around" if plain or found == "around" else "perhaps"
    return found


class PageTree(HTMLParser):
    """Elements of a page in the order in which they open; unclosed ones are closed by what follows."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.open = Element("html", None, False)
        self.elements = [self.top]

    def _inside(self, tag: str) -> bool:
        at = self.open
        while at is not None and at.tag != tag:
            at = at.parent
        return at is not None

    def _close(self, tags: str, stop: frozenset[str]) -> None:
        at = self.open
        while at.parent is not None and at.tag not in stop:
            if at.tag in tags.split():
                self.open = at.parent
                return
            at = at.parent

    def _stands(self, tag: str, attributes: dict[str, str | None]) -> str:
        if tag in DROPPED or attributes.get("role") in ROLES or "hidden" in attributes:
            return "around"
        if attributes.get("aria-hidden") == "true" or "display:none" in (attributes.get("style") or "").replace(" ", ""):
            return "around"
        if tag in ("html", "body", "main"):
            return "nothing"
        label = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        if tag == "header" or "header" in label:
            # The header of an article holds its title.
            return "nothing" if self._inside("article") or self._inside("main") else "around"
        return _standing(label)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in INLINE:
            self._close("p", HOLDERS)
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], HOLDERS - {"td", "th"})
        if tag == "body":
            self.open = self.top
        stands = self._stands(tag, dict(attrs))
        one = Element(tag, self.open, self.open.dropped or stands == "around", stands == "perhaps")
        self.open.parts.append(one)
        self.elements.append(one)
        if tag not in VOID:
            self.open = one

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        stop = HOLDERS - {tag} if tag in INLINE or tag == "p" else frozenset()
        if tag not in ("html", "body"):
            self._close(tag, stop)

    def handle_data(self, data: str) -> None:
        if not self.open.dropped:
            self.open.parts.append(data)


def _score(elements: list[Element]) -> None:
    """Text lengths of all elements, then the points paragraphs pass upwards."""
    commas = {}
    for one in reversed(elements):
        own = [p for p in one.parts if isinstance(p, str)]
        one.length += sum(len(p) - p.count("\n") for p in own)
        commas[one] = commas.get(one, 0) + sum(p.count(",") for p in own)
        if one.tag == "a":
            one.linked = one.length
        if one.parent is not None and not one.dropped:
            one.parent.length += one.length
            one.parent.linked += one.linked
            if one.tag in INLINE:
                commas[one.parent] = commas.get(one.parent, 0) + commas[one]
        text = one.tag in ("p", "pre", "blockquote", "td") or one.tag not in INLINE and any(p.strip() for p in own)
        if text and one.length and not one.dropped:
            points = (1 + commas[one] + min(one.length / 100, 3)) * (1 - one.linked / one.length)
            share, at = 1.0, one.parent or one
            for step in range(2, 7):
                at.points += points * share
                share, at = 1 / step if step == 2 else 1 / (3 * (step - 1)), at.parent
                if at is None:
                    break


def _article(elements: list[Element]) -> list[Element | str]:
    best = max((e for e in elements if not e.dropped), key=Element.score)
    at, article = best, None
    while at is not None:
        article = at if at.tag == "article" else article
        at = at.parent
    if article or best.parent is None:
        return [article or best]

    # Wrappers that hold nothing else have no title beside them.
    while best.parent.parent is not None and not any(
        p.strip() if isinstance(p, str) else p is not best and p.length and not p.dropped for p in best.parent.parts
    ):
        best = best.parent
    return [p for p in best.parent.parts if isinstance(p, str) or p is best or _belongs(p)]


def _belongs(beside: Element) -> bool:
    """Whether an element beside the container is part of the article: a text, or a section that earned points."""
    if beside.dropped or beside.tag == "article" or beside.linked > 0.5 * beside.length:
        return False
    return beside.tag in TEXTS or beside.tag in INLINE or beside.score() > 0


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line; empty when the page has no text.

    Character references are decoded and white space inside a block becomes
    one space.
    """
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    _score(tree.elements)
    blocks: list[str] = []
    words: list[str] = []

    def end_block() -> None:
        block = " ".join("".join(words).split())
        if block:
            blocks.append(block)
        words.clear()

    # None closes the block of the element before it.
    waiting: list[Element | str | None] = [None, *reversed(_article(tree.elements))]
    while waiting:
        part = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            words.append(part)
        elif not part.dropped and not (part.unlikely and part.linked > 0.5 * part.length):
            if part.tag == "br":
                words.append(" ")
            if part.tag not in INLINE:
                end_block()
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    return "\n".join(blocks)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``row`` (the page) and ``text``, its main text; a null page has an empty one."""

    @F.pandas_udf("string")
    def text(bodies: pd.Series) -> pd.Series:
        return pd.Series([main_text(b) for b in bodies], dtype="object")

    return pages.select(F.struct("*").alias("row"), text(F.col(f"`{html}`").cast("string")).alias("text"))

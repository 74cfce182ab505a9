"""Main text of web pages by tree scoring.

A page is parsed into its element tree.  Elements that never hold the article
(scripts, menus, footers, forms, adverts, reader comments, ...) are left out by tag,
role or name, unless the article turns out to be inside.  A name is a whole class or id:
``site-footer`` names a footer, ``no-sidebar`` doesn't name a sidebar.  Every block of running text then earns
points for its length and its commas and passes them to its ancestors, half as many
with each step up.  An element's score is discounted by the share of its text that
lies inside links.  The element with the best score holds the article; if it is
part of an ``article`` or ``main`` element, that whole element does.  Otherwise an
article can be spread over several sections, so all neighbours of the best element
are kept as well, short ones too, unless they are mostly links.  Of the neighbours of
an ``article`` or ``main`` element, those that score well and paragraphs are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.sources.tables import read_table

NEVER_TEXT = frozenset(
    "head title script style noscript template button select textarea iframe object svg canvas audio video".split()
)
LEFT_OUT = frozenset("nav footer aside form dialog menu".split())
# Words that name navigation, notices, adverts and comments.
UNWANTED_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "promotion related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in a name without changing what it says.
NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons col column container content extra fixed form global group "
    "inner item items left links list main media module nav new outer overlay page panel post posts primary reader readers "
    "right row secondary section sections signup site slot stories sticky thread top unit user web website wrap wrapper".split()
)
UNWANTED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# What can stand in a page's head; anything else ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])
# Opening one of these ends an open element of the given kinds.
ENDS = {
    **{t: ("p",) for t in "address article aside blockquote div dl fieldset figure footer form header hr main nav ol "
       "p pre section table ul h1 h2 h3 h4 h5 h6".split()},
    "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "tr": ("p", "td", "th", "tr"),
    "td": ("p", "td", "th"), "th": ("p", "td", "th"), "option": ("option",),
}
# An implied end doesn't reach beyond the element that holds these.
SCOPES = frozenset("ul ol dl table article section main div body html blockquote".split())

POINTS_PER_LETTERS = 100
MAX_LENGTH_POINTS = 3.0
STEPS_UP = 4
NEIGHBOUR_SHARE = 0.2
# Neighbours with a larger share of linked text are lists of links, unless they score well.
MAX_LINKED = 0.5
MIN_TEXT = 25
# An element with a larger share of the page's text holds the article, whatever its name says.
MOST_TEXT = 0.8


class Element:
    """An element with its parts (texts and elements) in page order."""

    __slots__ = ("tag", "parent", "parts", "left_out", "doubtful", "points", "letters", "linked")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, doubtful: bool = False):
        self.tag, self.parent, self.left_out, self.doubtful = tag, parent, left_out, doubtful
        self.parts: list[str | Element] = []
        self.points = 0.0
        self.letters = self.linked = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.letters) if self.letters else 0.0


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.at.tag == "head" and tag not in HEAD_PARTS | {"html", "head"}):
            self._close("head")
        if tag in ("html", "body"):
            return
        for kind in ENDS.get(tag, ()):
            self._close(kind, implied=True)
        values = dict(attrs)
        never = tag in NEVER_TEXT or "hidden" in values
        self.at.parts.append(new := Element(tag, self.at, never, self._unwanted(tag, values)))
        if tag not in VOID:
            self.at = new

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._close("head")
        self.at.parts.append(data)

    def _close(self, tag: str, implied: bool = False) -> None:
        e = self.at
        while e.parent and e.tag != tag:
            if implied and e.tag in SCOPES:
                return
            e = e.parent
        if e.parent:
            self.at = e.parent

    def _unwanted(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether tag, role or names say that this isn't part of an article."""
        if tag in LEFT_OUT or attrs.get("role") in UNWANTED_ROLES:
            return True
        if (tag == "header" or "header" in self._names(attrs)) and self._inside_article():
            return False
        return tag == "header" or any(map(_names_unwanted, self._names(attrs)))

    def _inside_article(self) -> bool:
        e = self.at
        while e and e.tag not in ARTICLE:
            e = e.parent
        return e is not None

    @staticmethod
    def _names(attrs: dict[str, str | None]) -> list[str]:
        return f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()


def _names_unwanted(name: str) -> bool:
    """Whether a class or id, such as ``site-footer`` or ``relatedPosts``, names something unwanted."""
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower())
    return not UNWANTED_WORDS.isdisjoint(words) and UNWANTED_WORDS.union(NEUTRAL_WORDS).issuperset(words)


def _leave_out(root: Element) -> None:
    """Leave out the doubtful elements, except those around the article.

    If every ``article`` and ``main`` element is inside doubtful ones, the largest of them is the article.  On a
    page without such elements, text is never left out if it is most of the page.
    """
    elements = list(_in_order(root))
    letters = dict.fromkeys(elements, 0)
    for e in reversed(elements):
        letters[e] += sum(len(x.strip()) for x in e.parts if isinstance(x, str))
        if e.parent:
            letters[e.parent] += letters[e]
    inside = dict.fromkeys(elements, False)
    for e in elements:
        inside[e] = e.doubtful or (e.parent is not None and inside[e.parent])
    articles = [e for e in elements if e.tag in ARTICLE and letters[e]]
    around = set()
    if articles and all(inside[e] for e in articles):
        e: Element | None = max(articles, key=letters.get)
        while e:
            around.add(e)
            e = e.parent
    for e in elements:
        most = not articles and letters[e] > MOST_TEXT * letters[root]
        e.left_out = e.doubtful and not most and e not in around


def _in_order(root: Element) -> Iterator[Element]:
    """Elements that are not left out, each before the elements inside it."""
    waiting = [root]
    while waiting:
        e = waiting.pop()
        if not e.left_out:
            yield e
            waiting += [x for x in reversed(e.parts) if isinstance(x, Element)]


def _give_points(root: Element) -> None:
    elements = list(_in_order(root))
    for e in reversed(elements):
        own = [x for x in e.parts if isinstance(x, str)]
        e.letters += sum(len(x.strip()) for x in own)
        if e.tag == "a":
            e.linked = e.letters
        if e.parent:
            e.parent.letters += e.letters
            e.parent.linked += e.linked
        inline = [x for x in e.parts if isinstance(x, Element) and x.tag in INLINE and not x.left_out]
        running = sum(len(x.strip()) for x in own) + sum(x.letters for x in inline)
        if e.tag in INLINE or e.tag in HEADINGS or running < MIN_TEXT:
            continue
        commas = sum(len(re.findall("[,،、,]", x)) for x in own)
        points = 1 + commas + min(running / POINTS_PER_LETTERS, MAX_LENGTH_POINTS)
        points *= 1 - min(1.0, sum(x.linked for x in inline) / running)
        above = e.parent if e.tag in ("p", "pre", "td", "li", "dd", "blockquote") and e.parent else e
        for _ in range(STEPS_UP):
            above.points += points
            above, points = above.parent, points / 2
            if above is None:
                break


def _letters(part: str | Element) -> tuple[int, int]:
    """How many letters a part has outside left-out elements, and how many of them are linked."""
    return (len(part.strip()), 0) if isinstance(part, str) else (part.letters, part.linked)


def _neighbours(parent: Element) -> Iterator[list[str | Element]]:
    """The parts of an element: each block alone, texts and inline elements between blocks together."""
    for inline, run in groupby(parent.parts, lambda x: isinstance(x, str) or x.tag in INLINE):
        yield from [list(run)] if inline else ([x] for x in run)


def _text(roots: list[str | Element]) -> str:
    """The texts of all blocks, white space and block ends as single spaces."""
    found: list[str] = []
    waiting: list[str | Element] = list(reversed(roots))
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            found.append(x)
        elif not x.left_out:
            around = [] if x.tag in INLINE else [" "]
            waiting += [*around, *reversed(x.parts), *around]
    return " ".join("".join(found).split())


def main_text(html: str | None) -> str:
    """The article of one page; empty if the page has no text."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    root = builder.root
    _leave_out(root)
    _give_points(root)
    best = max(_in_order(root), key=Element.score)
    if best.score() <= 0:
        return _text([root])
    e = best
    while e and e.tag not in ARTICLE:
        e = e.parent
    best = e or best
    least, whole = NEIGHBOUR_SHARE * best.score(), best.tag in ARTICLE
    # An element that holds all the text of its parent has its neighbours further up.
    while not whole and best.parent and best.letters == best.parent.letters:
        best = best.parent
    if best.parent is None:
        return _text([best])
    kept, before = [], True
    for run in _neighbours(best.parent):
        letters, linked = (sum(n) for n in zip(*map(_letters, run)))
        elements = [x for x in run if isinstance(x, Element) and not x.left_out]
        if best in elements:
            before = False
        # Next to a marked article only paragraphs can belong to it.
        reads_like_text = letters > 0 and linked <= MAX_LINKED * letters
        if whole:
            paragraph = any(x.tag == "p" for x in elements)
            reads_like_text = paragraph and letters - linked >= MIN_TEXT and linked <= 0.25 * letters
        scores_well = any((x.points and x.score() >= least) or (before and x.tag == "h1") for x in elements)
        if best in elements or scores_well or reads_like_text:
            kept += [" ", *run, " "]
    return _text(kept)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to pages; columns of these names are replaced and ``html`` is dropped.

    A NULL or empty page, and one without text, gives an empty text.  Text outside any element counts
    as part of the page.  Every row is kept, repeated ones too.
    """

    @F.pandas_udf("string")
    def article(column: pd.Series) -> pd.Series:
        return column.map(main_text).astype(object)

    found = pages.withColumn("text", article(F.col(html)))
    return found.withColumn("n_chars", F.length("text").cast("long")).drop(*([html] if html != "text" else []))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")

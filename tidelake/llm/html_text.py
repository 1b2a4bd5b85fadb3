"""The main text of web pages, found by scoring the tree of elements.

Every paragraph earns points for its length and its commas and passes them to
the elements around it: all to its parent, half to the next, and less and less
further out.  An element's points are discounted by the share of its text that
is links.  The element with the most points holds the article; neighbours with
text of their own are kept with it, however short, unless they are mostly links.  Elements that are never part of an article, such
as menus, footers, forms and adverts, are left out before.  Some of them are
known by their names only, and the element around the article can have such a
name too ("has-sidebar"), so names count only once all text is known.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidelake.llm.staging import bound_batches

# Comments, declarations and tags; one that the page ends in has no closing bracket.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)[^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold one paragraph.
PARAGRAPHS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("aside button dialog footer form head menu nav select svg".split())
#: Words in an element's class, id or role that say the same.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|alerts?|advertisements?|advertising|banners?|breadcrumbs?|comments?|complementary|"
    r"contentinfo|cookies?|consent|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pagination|popup|promos?|promotions?|related|replies|respond|share|sharing|sidebar|signup|social|sponsor|"
    r"sponsored|subscribe|toolbar|widget)(?:$|[^a-z])")
#: Elements that a new one of the same kind closes, up to the element that holds them.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("tr", "td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table select menu".split())

#: A neighbour of the best element is left out if more of its text is links.
LINKED_SHARE = 0.5


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    outside: bool
    named: bool = False  # like an element that is never part of an article
    points: float = 0.0
    chars: int = 0
    linked: int = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / max(1, self.chars))


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


class _Page:
    """The elements of a page and its blocks of text, each with the element that holds it."""

    def __init__(self, source: str):
        self.elements = [_Element("", -1, False)]
        self.blocks: list[tuple[int, str, int]] = []
        self.parts: list[tuple[int, list[tuple[int, str, bool]]]] = []  # of each block: element, text, whether a link
        self.stack = [0]
        self.open: dict[str, int] = {}
        self.text: list[tuple[int, str, bool]] = []
        at = 0
        while match := _MARKUP.search(source, at):
            self._add(source[at: match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self._close(tag)
            elif tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(source, at)
                at = end.end() if end else len(source)
            else:
                self._open(tag, match[3])
        self._add(source[at:])
        self._end_block()
        if any(x.named for x in self.elements):
            self._leave_out_named()
        for holder, parts in self.parts:
            parts = [part for part in parts if not self.elements[part[0]].outside]
            text = " ".join("".join(part for _, part, _ in parts).split())
            if text:
                linked = sum(len(part.strip()) for _, part, link in parts if link)
                self.blocks.append((holder, text, min(linked, len(text))))

    def _leave_out_named(self) -> None:
        """Leave out elements by their names, except those around the main article.

        That is the article element with the most points; without one, names do
        not count for an element that holds most points of the page.
        """
        held = [0.0] * len(self.elements)
        for _, parts in self.parts:
            text = "".join(part for _, part, _ in parts)
            for element, part, link in parts:
                if not link:
                    held[element] += _points(text) * len(part) / len(text)
        for e in range(len(self.elements) - 1, 0, -1):  # children come after their parents
            held[self.elements[e].parent] += held[e]
        at = max((e for e, x in enumerate(self.elements) if x.tag == "article" and held[e]), key=held.__getitem__, default=0)
        around = {e for e in range(len(held)) if 2 * held[e] > held[0]} if not at else set()
        while at:
            around.add(at)
            at = self.elements[at].parent
        for e, x in enumerate(self.elements[1:], 1):
            x.outside |= self.elements[x.parent].outside or x.named and e not in around

    def _add(self, text: str) -> None:
        if text and not self.elements[self.stack[-1]].outside:
            self.text.append((self.stack[-1], html.unescape(text), bool(self.open.get("a"))))

    def _end_block(self) -> None:
        if any(text.strip() for _, text, _ in self.text):
            holder = next(e for e in reversed(self.stack) if self.elements[e].tag in BLOCKS or e == 0)
            self.parts.append((holder, self.text))
        self.text = []

    def _pop(self) -> None:
        self.open[self.elements[self.stack.pop()].tag] -= 1

    def _open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add(" ")
        if tag in BLOCKS:
            self._end_block()
            if self.open.get("p"):
                self._close("p")
        for place in range(len(self.stack) - 1, 0, -1) if tag in SIBLINGS else ():
            other = self.elements[self.stack[place]].tag
            if other in HOLDERS:
                break
            if other in SIBLINGS[tag]:
                while len(self.stack) > place:
                    self._pop()
        if tag in EMPTY:
            return
        parent = self.stack[-1]
        outside = self.elements[parent].outside or tag in OUTSIDE or tag == "header" and not self.open.get("article")
        named = False
        # An article within another is a comment, as a rule; one that stands alone is never left out.
        if not outside and tag not in ("html", "body", "main") and (tag != "article" or self.open.get("article")):
            names = " ".join(m[1] for m in _NAMES.finditer(attributes)) if "=" in attributes else ""
            named = bool(names and OUTSIDE_NAMES.search(re.sub("([a-z])([A-Z])", r"\1-\2", names).lower()))
        self.elements.append(_Element(tag, parent, outside, named))
        self.stack.append(len(self.elements) - 1)
        self.open[tag] = self.open.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if self.open.get(tag):
            while self.elements[self.stack[-1]].tag != tag:
                self._pop()
            self._pop()

    def _score(self) -> None:
        for holder, text, linked in self.blocks:
            points = _points(text)
            # A paragraph scores for the element around it; text that stands in another element for that one.
            at = self.elements[holder].parent if self.elements[holder].tag in PARAGRAPHS else holder
            level = 0
            while at >= 0:
                element = self.elements[at]
                element.points += points / (1, 2)[level] if level < 2 else points / (3 * level)
                element.chars += len(text)
                element.linked += linked
                at, level = element.parent, level + 1

    def article(self) -> list[str]:
        """The blocks of the best element and of its neighbours, or of the article or main element around it."""
        if not self.blocks:
            return []
        self._score()
        best = max(range(len(self.elements)), key=lambda e: self.elements[e].score())
        around = best
        while around > 0 and self.elements[around].tag not in ("article", "main"):
            around = self.elements[around].parent
        kept = {around if around > 0 else best}
        if around <= 0 and best:
            kept |= {e for e, x in enumerate(self.elements) if x.parent == self.elements[best].parent and not x.outside
                     and (x.linked <= LINKED_SHARE * x.chars or x.tag in PARAGRAPHS)}
        inside = [False] * len(self.elements)
        for e, x in enumerate(self.elements):  # parents come before their children
            inside[e] = e in kept or x.parent >= 0 and inside[x.parent]
        return [text for holder, text, _ in self.blocks if inside[holder]]


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in order, two line feeds between them; empty if there is none.

    Character references are decoded, and white space within a block becomes one space.
    """
    return "\n\n".join(_Page(source).article()) if source else ""


@F.arrow_udf(StringType())
def extracted(pages: pa.Array) -> pa.Array:
    """``main_text`` of a column of pages."""
    return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Every row stays, repeated ones too; a null or empty page has an empty text.
    """
    bound_batches(pages.sparkSession)
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))

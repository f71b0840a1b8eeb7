"""Cut an HTML page into blocks of text, each with its place in the page.

A block is the text of a paragraph, heading, list item, table row or another
element that starts a new line. Elements that by their name, role or class
are not part of the main text (menus, adverts, forms, reader comments, ...)
are left out here.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

#: A comment, a declaration or a tag; one that is never closed reaches to the end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden)(?=[\s=/]|\Z)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
#: Inline elements that still part two words.
SPACED = frozenset("br td th".split())
#: Their content is text, whatever it looks like.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that never hold main text. A header counts as main text inside an article.
OUTSIDE = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noembed noframes noscript object script select style "
    "svg template textarea video xmp".split()
)
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that name adverts, notices and reader comments.
ADDED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts comment comments consent cookie cookies disqus gdpr newsletter "
    "popup promo sponsor sponsored".split()
)
#: Words that name parts of the layout, unless the same name also says that it is about the main text.
LAYOUT_NAMES = frozenset("banner breadcrumb breadcrumbs footer header masthead menu nav navbar navigation notice share sidebar social".split())
MAIN_NAMES = frozenset("article body container content entry has layout no page post with without wrapper".split())
MAIN = frozenset(("article", "main"))
#: Elements that end where the next of their kind starts, and what bounds the search.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}


def hashed(text: str, seed: int = 0) -> int:
    """A 64-bit hash as a signed integer, the same in every process."""
    value = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), seed & 0xFFFFFFFFFFFFFFFF)
    return value - (1 << 64) if value >> 63 else value


@dataclass(slots=True)
class Element:
    tag: str
    place: int  # a hash of the tags and classes from the root to here
    outside: bool = False
    added: bool = False  # outside as an advert, notice or comment
    main: bool = False  # inside an article
    children: list[str] = field(default_factory=list)  # kinds of child elements, runs of equal ones once


@dataclass(slots=True)
class Block:
    text: str
    tag: str
    place: int
    siblings: list[str]  # the children of the element around it


def _names(rest: str) -> tuple[str, bool, bool, bool]:
    """Class of a start tag, and whether its names say advert, layout or hidden."""
    label, added, layout, hidden = "", False, False, False
    for name, *values in _ATTRIBUTE.findall(rest):
        name, value = name.lower(), next(filter(None, values), "")
        if name == "hidden":
            hidden = True
        elif name == "role":
            layout |= value.strip().lower() in OUTSIDE_ROLES
        else:
            for part in value.split():
                words = {w.lower() for w in _NAME_WORD.findall(part)}
                added |= not words.isdisjoint(ADDED_NAMES)
                layout |= not words.isdisjoint(LAYOUT_NAMES) and words.isdisjoint(MAIN_NAMES)
            if name == "class":
                label = value
    return label, added, layout, hidden


class Page:
    """Blocks of main text of one page, in page order, and its title."""

    def __init__(self, html: str | None):
        self.blocks: list[Block] = []
        self.title = ""
        self._stack = [Element("", 0)]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._read(html or "")
        self._end_block()

    @property
    def heading(self) -> str:
        """The first main heading, else the title."""
        return next((b.text for b in self.blocks if b.tag == "h1"), self.title)

    def _read(self, html: str) -> None:
        at = 0
        for token in iter(lambda: _TOKEN.search(html, at), None):
            self._add(html[at : token.start()])
            at = token.end()
            if not token["tag"]:
                continue
            tag = token["tag"].lower()
            if token["end"]:
                self._close(tag)
                continue
            self._start(tag, token["rest"])
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
                stop = end.start() if end else len(html)
                if tag == "title" and not self.title:
                    self.title = " ".join(unescape(html[at:stop]).split())
                at = stop
        self._add(html[at:])

    def _add(self, text: str) -> None:
        if text and not self._stack[-1].outside and self._stack[-1].tag != "title":
            self._text.append(unescape(text))

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            at = len(self._stack) - 1
            while at > 1 and self._stack[at].tag in INLINE:
                at -= 1
            own = self._stack[at]
            self.blocks.append(Block(text, own.tag, own.place, self._stack[max(at - 1, 0)].children))

    def _start(self, tag: str, rest: str) -> None:
        if tag in SPACED:
            self._add(" ")
        if tag not in INLINE:
            self._end_block()
            if self._open["p"]:
                self._close("p")
        bounds = SIBLINGS.get(tag)
        if bounds and self._open[tag]:
            for element in reversed(self._stack):
                if element.tag == tag:
                    self._close(tag)
                if element.tag == tag or element.tag in bounds:
                    break
        if tag in VOID:
            return
        parent = self._stack[-1]
        label, added, layout, hidden = _names(rest) if rest.strip(" /") else ("", False, False, False)
        kind = f"{tag}.{label}"
        if tag not in INLINE and parent.children[-1:] != [kind]:
            parent.children.append(kind)
        element = Element(tag, hashed(kind, parent.place), parent.outside, parent.added, parent.main)
        if tag in MAIN and not (parent.added or added or hidden):
            # Main text inside a part named for the layout is main text.
            element.outside, element.main = False, True
        elif tag not in ("html", "body"):
            layout |= tag == "header"
            element.outside |= tag in OUTSIDE or hidden or added or (layout and not parent.main)
            element.added |= added or hidden
        self._stack.append(element)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag`` and all within it; an inline one only within its block."""
        if tag not in INLINE:
            self._end_block()
        elif tag in SPACED:
            self._add(" ")
        if not self._open[tag]:
            return
        for at in range(len(self._stack) - 1, 0, -1):
            found = self._stack[at].tag
            if found == tag:
                for element in self._stack[at:]:
                    self._open[element.tag] -= 1
                del self._stack[at:]
                return
            if tag in INLINE and found not in INLINE:
                return

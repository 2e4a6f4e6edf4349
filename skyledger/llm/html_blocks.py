"""The text blocks of an HTML page, each with the elements around it.

Made for pages as they are found: end tags may be missing, and a page may stop
anywhere.  Only elements that shape the page are followed; inline markup such as
``<b>`` leaves its text in the block around it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# One match for each piece of markup.  What has no end runs to the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|textarea|select|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = _HEADINGS | {"p", "li", "dt", "dd", "pre", "blockquote", "figcaption", "caption", "td", "th", "summary", "address"}
_CONTAINERS = set(
    "html body main article section div nav header footer aside form fieldset ul ol dl table thead tbody tfoot tr"
    " figure details dialog menu center button".split()
)
_BREAKS = {"br", "wbr", "img", "input"}

# Elements that one of the same kind closes, up to the nearest of the second set.
_CLOSED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Elements, and words in the class, id or role of one, that stand for the parts
# of a page around its article.
_AROUND_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "fieldset"}
_AROUND_WORDS = re.compile(
    r"(?<![a-z])(?<!no-)(?<!has-)(?<!with-)"
    r"(?:ads?|adverts?|advertisements?|advertising|sponsors?|sponsored|promos?|promotions?|banners?"
    r"|nav|navbar|navigation|menus?|breadcrumbs?|headers?|masthead|footers?|sidebars?|aside|complementary|contentinfo"
    r"|comments?|respond|replies|disqus|cookies?|consent|gdpr|notices?|alerts?|popups?|modals?|overlay"
    r"|related|recommended|share|sharing|social|newsletter|subscribe|subscription|signup|login|search|toolbar"
    r"|widgets?|pagination|pager|skip)(?![a-z])"
)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_VARIABLE = re.compile(r"[0-9a-f]*[0-9][0-9a-f]*")


@dataclass(slots=True)
class Element:
    """An open or closed element: ``path`` is the same for the same place of
    other pages of a site, as numbers in classes are left out."""

    tag: str
    parent: Element | None
    path: str
    around: bool


@dataclass(slots=True)
class Block:
    """Text between two block borders: white space is one blank each, trimmed."""

    text: str
    element: Element
    link_chars: int

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADINGS

    @property
    def container(self) -> Element:
        element = self.element
        while element.tag in _PARAGRAPHS and element.parent is not None:
            element = element.parent
        return element


def _opened(tag: str, attributes: str, parent: Element | None) -> Element:
    around, classes = tag in _AROUND_TAGS, ""
    if "=" in attributes:
        for name, *values in _NAMES.findall(attributes):
            value = _CAMEL.sub("-", html.unescape("".join(values))).lower()
            # A body or main element with such a word still holds the article.
            around = around or (tag not in ("body", "main") and bool(_AROUND_WORDS.search(value)))
            if name.lower() == "class":
                classes = "".join("." + word for word in sorted(set(_VARIABLE.sub("#", value).split())))
    path = f"{parent.path}>{tag}{classes}" if parent else tag + classes
    return Element(tag, parent, path, around or (parent is not None and parent.around))


def page_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order."""
    blocks: list[Block] = []
    parts: list[str] = []
    link_chars, in_link = 0, False
    current = Element("html", None, "html", False)

    def end_block() -> None:
        nonlocal link_chars
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(Block(text, current, link_chars))
            parts.clear()
        link_chars = 0

    def close(tags: set[str], up_to: set[str]) -> None:
        """Close the outermost element of ``tags`` inside the nearest of ``up_to``."""
        nonlocal current
        found, element = None, current
        while element.parent is not None and element.tag not in up_to:
            if element.tag in tags:
                found = element
            element = element.parent
        if found is not None:
            current = found.parent

    at = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            parts.append(html.unescape(page[at : markup.start()]))
            link_chars += in_link * (markup.start() - at)
        at = markup.end()
        name = markup.group(3)
        if name is None:
            continue
        tag, ends = name.lower(), bool(markup.group(2))
        if tag in _BREAKS:
            parts.append(" ")
        elif tag == "a":
            in_link = not ends
        elif tag == "hr":
            end_block()
        elif tag in _PARAGRAPHS or tag in _CONTAINERS:
            end_block()
            if ends:
                element = current
                while element.parent is not None and element.tag != tag:
                    element = element.parent
                if element.parent is not None:
                    current = element.parent
                continue
            if current.tag == "p" or current.tag in _HEADINGS:
                current = current.parent
            if tag in _CLOSED_BY_NEXT:
                close(*_CLOSED_BY_NEXT[tag])
            if tag != "html":
                current = _opened(tag, markup.group(4), current)
    parts.append(html.unescape(page[at:]))
    end_block()
    return blocks

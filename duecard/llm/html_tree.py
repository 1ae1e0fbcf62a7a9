"""Parses HTML into a tree of visible content, closing elements whose optional end tags are omitted.

Implements the parts of the HTML standard that affect text: raw-text elements, implied end tags, end tag
scope, and elements hidden by the default style sheet. CSS support is limited to inline styles.
Any input produces a tree in linear time, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
LISTS = tags("dir menu ol ul")
CELLS = tags("td th")
ROW_GROUPS = tags("tbody tfoot thead")
PREFORMATTED = tags("listing plaintext pre textarea xmp")
PARAGRAPHS = (
    HEADINGS | LISTS | tags("blockquote dl figure hr listing p plaintext pre table xmp")
)
BLOCKS = PARAGRAPHS | tags(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary"
)
TABLE_PARTS = CELLS | ROW_GROUPS | tags("caption tr")
_VOID_TAGS = tags(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tags(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_HIDDEN_TAGS = tags(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video"
)
_IMPLIED_TAGS = tags("body colgroup head html")
_FOREIGN_TAGS = tags("math svg")
_FORMATTING_TAGS = tags("a b big code em font i nobr s small strike strong tt u")

# Scope boundaries: an end tag cannot close elements outside the nearest of these.
_TABLE_SCOPE = tags("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tags("caption marquee object")
_INLINE_SCOPE = _SCOPE | BLOCKS

# End tags that also close nested blocks. Other end tags cannot close elements outside an open block.
_CLOSING_BLOCKS = _INLINE_SCOPE | _FOREIGN_TAGS | tags("button select")

# Maps a start tag to pairs of (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": [(["li"], _SCOPE | LISTS)],
    "option": [(["option"], ["select"])],
    "optgroup": [(["option"], ["select"]), (["optgroup"], ["select"])],
    "tr": [(CELLS | {"caption"}, _TABLE_SCOPE), (["tr"], _TABLE_SCOPE)],
    **dict.fromkeys(["dd", "dt"], [(["dd", "dt"], _SCOPE | {"dl"})]),
    **dict.fromkeys(["rp", "rt"], [(["rp", "rt"], ["ruby"])]),
    **dict.fromkeys(CELLS, [(CELLS | {"caption"}, _TABLE_SCOPE)]),
    **dict.fromkeys(
        ROW_GROUPS,
        [(part, _TABLE_SCOPE) for part in (CELLS | {"caption"}, ["tr"], ROW_GROUPS)],
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|opacity|white-space)\s*:\s*([\w.-]+)"
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*|&#0+")


@dataclass(slots=True)
class Element:
    """An HTML element. `style` holds the inline CSS properties that affect text; `children` holds elements and strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


@dataclass(slots=True)
class _OpenElement:
    """An entry on the stack of open elements. Tracks where content is appended and whether its own text is visible."""

    tag: str
    content: list
    visible: bool = True
    # Destination for the first <summary> of a collapsed <details>, which is its only visible content.
    summary_slot: list | None = None
    # True if the end tag appeared inside a nested block; the element then closes with that block.
    has_ended: bool = False


def parse_page(html: str) -> tuple[Element, str | None]:
    """Return the page's body with hidden content removed, and its title (None if missing)."""
    builder = _TreeBuilder()
    title = None
    pos = 0
    is_displayed = True
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.text(_unescape(html[pos : match.start()]))
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag in ("body", "html") and not match["end"]:
            is_displayed &= builder.style_page(_parse_element(tag, match["attributes"]))
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if match["end"]:
            builder.end(tag)
        elif builder.start(tag, match["attributes"]) and tag in _RAW_TEXT_TAGS:
            content = html[pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()]
            pos += len(content)
            builder.text(_unescape(content) if tag == "textarea" else content)
            if tag == "title" and title is None and not builder.nearest(_FOREIGN_TAGS):
                title = " ".join(_unescape(content).split())
    builder.text(_unescape(html[pos:]))
    return builder.body if is_displayed else Element("body"), title


class _TreeBuilder:
    def __init__(self):
        self.body = Element("body")
        self._open = [_OpenElement("body", self.body.children)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text and self._open[-1].visible:
            self._open[-1].content.append(text)

    def style_page(self, root: Element) -> bool:
        """Apply the visibility of the html or body element. Return whether that element is displayed."""
        self._open[0].visible = _is_visible(root, self._open[0].visible)
        return _is_displayed(root)

    def start(self, tag: str, raw_attributes: str) -> bool:
        """Handle a start tag and its unparsed attributes. Return whether the element stays open."""
        for tags_to_close, scope in _IMPLICIT_CLOSE_RULES.get(tag, ()):
            self._close(tags_to_close, scope)
        if tag in BLOCKS:
            self._close(["p"], _SCOPE)
            if tag in HEADINGS and self._open[-1].tag in HEADINGS:
                self.end(tag)
        elif tag == "a":
            self.end(tag)
        elif tag in CELLS and self.nearest(["table"]) > self.nearest(["tr"]):
            self.start("tr", "")

        element = _parse_element(tag, raw_attributes)
        parent = self._open[-1]
        siblings = parent.content
        if tag == "summary" and parent.summary_slot is not None:
            siblings, parent.summary_slot = parent.summary_slot, None
        if _is_displayed(element):
            siblings.append(element)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and (tag in _FOREIGN_TAGS or self.nearest(_FOREIGN_TAGS))
        ):
            return False
        entry = _OpenElement(
            tag, element.children, _is_visible(element, parent.visible)
        )
        if tag == "details" and "open" not in element.attributes:
            entry.content, entry.summary_slot = [], element.children
        self._depths[tag].append(len(self._open))
        self._open.append(entry)
        return True

    def end(self, tag: str) -> None:
        if tag in TABLE_PARTS or tag in _TABLE_SCOPE:
            scope = ["template"] if tag == "template" else _TABLE_SCOPE
        else:
            scope = _SCOPE if tag in _CLOSING_BLOCKS else _INLINE_SCOPE
        if self._close(HEADINGS if tag in HEADINGS else [tag], scope):
            return
        if tag in ("br", "p"):
            self._open[-1].content.append(Element(tag))
        elif (
            tag in _FORMATTING_TAGS
            and (depth := self.nearest([tag]))
            and depth > self.nearest(_SCOPE)
        ):
            self._open[self._depths[tag].pop()].has_ended = True

    def nearest(self, tag_names: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tag_names`, or 0 if there is none."""
        return max(
            [depths[-1] for name in tag_names if (depths := self._depths.get(name))],
            default=0,
        )

    def _close(self, tag_names: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self.nearest(tag_names)
        if not depth or depth < len(self._open) - 1 and depth < self.nearest(scope):
            return False
        while len(self._open) > depth or self._open[-1].has_ended:
            if not (entry := self._open.pop()).has_ended:
                self._depths[entry.tag].pop()
        return True


def _parse_element(tag: str, raw_attributes: str) -> Element:
    if not raw_attributes:
        return Element(tag)
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }
    return Element(
        tag,
        attributes,
        dict(_STYLE_PATTERN.findall(attributes.get("style", "").lower())),
    )


def _is_visible(element: Element, parent_visible: bool) -> bool:
    visibility = element.style.get("visibility")
    return (
        visibility == "visible"
        or parent_visible
        and visibility not in ("hidden", "collapse")
    )


def _is_displayed(element: Element) -> bool:
    if element.tag in _HIDDEN_TAGS or element.style.get("opacity") in ("0", "0.0"):
        return False
    if "display" in element.style:
        return element.style["display"] != "none"
    return "hidden" not in element.attributes and (
        element.tag != "dialog" or "open" in element.attributes
    )


def _unescape(text: str) -> str:
    """Decode character references, first truncating numeric ones to stay within Python's int conversion limit."""
    if "&#" in text:
        text = _OVERLONG_CHARREF_PATTERN.sub(lambda match: f"&#{match[1] or 0}", text)
    return unescape(text)

"""Extract lines of text from HTML, removing boilerplate identified by tags and attributes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their role in text extraction.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_CONTAINER_TAGS = _BOILERPLATE_TAGS | _name_set("article center div main td th")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_LIST_TAGS = _name_set("dl ol table ul")
# Maps each tag with an optional end tag to the open tags that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    tag: peers
    for peers in (["li"], ["dd", "dt"], ["td", "th"], ["tr"])
    for tag in peers
}
_TEXT_BLOCK_TAGS = _name_set(
    "address blockquote br caption details fieldset figcaption figure hr p pre section summary"
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _LIST_TAGS
    | _TEXT_BLOCK_TAGS
    | set(_IMPLIED_END_TAGS)
)

# Keywords in class, id and role attributes that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Labels such as "has-sidebar" and "tag-cookies" describe an element's layout or topic, not its role.
_QUALIFIER = re.compile(r"(?<![A-Za-z])(?:has|with|without|no|tag|category)[-_A-Z]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element with its nearest enclosing block, layout container and article, each of which may be itself."""

    tag: str
    parent: Element | None = None
    style_class: str = ""
    depth: int = 0
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    silent: bool = False
    furniture: bool = False
    holds_lead: bool = False
    n_chars: int = 0
    n_lines: int = 0


@dataclass
class Line:
    """The text between two block boundaries, with its non-link character count and link count."""

    text: str
    n_plain: int
    n_links: int
    block: Element


def strip_markup(html: str) -> list[Line]:
    """Return the non-boilerplate lines in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(re.sub(r"<!\[(?!CDATA\[)", "<! [", html))
    parser.close()

    root = parser.elements[0]
    for element in parser.elements[1:]:
        # A content wrapper around the headline is not boilerplate, even if labelled "sidebar-left" or "post-header".
        wraps_content = element.holds_lead and (
            element.article is not None or 2 * element.n_chars > root.n_chars
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_content
        )
    return [line for line in parser.lines if not line.block.furniture]


class _LineParser(HTMLParser):
    """Parses HTML into lines in linear time, tracking open elements despite missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        root.block = root.container = root
        self.elements, self.lines = [root], []
        self._current = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts = []
        self._n_linked = 0
        self._n_links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self._current.block.tag == "p":
                self._end(self._current.block)
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._depth_of(implied_tag) > max(map(self._depth_of, _LIST_TAGS)):
                    self._end(self._open[implied_tag][-1])
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._current.block.tag in _HEADING_TAGS:
            tag = self._current.block.tag
        if tag in _BLOCK_TAGS:
            self._end_line()
        # An inline end tag does not close elements outside the current block.
        if self._depth_of(tag) > (
            0
            if tag in _BLOCK_TAGS or self._current.silent
            else self._current.block.depth
        ):
            self._end(self._open[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self._current.silent:
            self._parts.append(data)
            if self._open["a"]:
                self._n_linked += len(" ".join(data.split()))

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the incomplete markup.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_line()
        while self._current.parent:
            self._end(self._current)

    def _depth_of(self, tag: str) -> int:
        return self._open[tag][-1].depth if self._open[tag] else 0

    def _begin(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag == "a":
            self.handle_endtag("a")
            if "href" not in attrs:
                return
            self._n_links += 1
        parent = self._current
        element = Element(
            tag,
            parent,
            attrs.get("class") or "",
            parent.depth + 1,
            holds_lead=tag in ("h1", "main"),
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = element if tag == "article" else parent.article
        element.furniture = tag in _BOILERPLATE_TAGS or (
            bool(attrs) and self._is_labelled_furniture(tag, attrs)
        )
        hidden = "hidden" in attrs or (
            "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"] or ""))
        )
        element.silent = (
            parent.silent
            or hidden
            or tag in _NON_TEXT_TAGS
            or (element.furniture and tag not in _BLOCK_TAGS)
        )
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _is_labelled_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        # Avoid false positives: heading ids derive from their text, and syntax highlighters use a "comment" class.
        if (
            tag in _HEADING_TAGS
            or self._current.block.tag in _HEADING_TAGS
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        labels = _QUALIFIER.sub(
            "", " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        )
        return not _BOILERPLATE_KEYWORDS.isdisjoint(
            map(str.lower, _LABEL_WORD.findall(labels))
        )

    def _end(self, element: Element) -> None:
        """Close an element and any descendants that are still open."""
        while self._current is not element.parent:
            child, self._current = self._current, self._current.parent
            self._open[child.tag].pop()
            self._current.holds_lead |= child.holds_lead
            self._current.n_chars += child.n_chars
            self._current.n_lines += child.n_lines

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            line = Line(
                text,
                max(len(text) - self._n_linked, 0),
                self._n_links,
                self._current.block,
            )
            line.block.n_chars += line.n_plain
            line.block.n_lines += 1
            self.lines.append(line)
        self._parts, self._n_linked, self._n_links = [], 0, 0

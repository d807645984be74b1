"""Streaming HTML parser that emits one line per text block, annotated with its markup context."""

import re
from collections import Counter
from enum import IntEnum
from functools import reduce
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how the parser treats them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
CONTAINER_TAGS = frozenset("article body center div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure form hr li ol p pre summary "
    "table th tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | LANDMARK_TAGS | TEXT_BLOCK_TAGS

# Keywords in class, id and role attributes. In order, they indicate non-article content, layout
# components, either boilerplate or a topic, and generic page structure.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright gdpr newsletter notice pagination promo replies reply "
    "signup sponsor sponsored subscribe".split()
)
LAYOUT_WORDS = frozenset(
    "banner footer header masthead menu modal nav navbar navigation popup sidebar toolbar topbar".split()
)
AMBIGUOUS_WORDS = frozenset("alert discussion related share social".split())
STRUCTURE_WORDS = frozenset(
    "area bar block body bottom box container content form global inline inner item left links list main "
    "outer page panel primary reader right secondary section site slot text top unit user widget wrap "
    "wrapper".split()
)
_ROLE_KEYWORDS = BOILERPLATE_WORDS | LAYOUT_WORDS | AMBIGUOUS_WORDS
# Names that would be false positives for boilerplate: layout modifiers ("has-sidebar"), topic labels
# ("tag-social") and the article's own header ("post-header").
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b(?:article|content|entry|post|story)[-_]*[Hh]eader"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Decimal character references with more digits than any code point, which the parser may reject.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{8})0*([0-9]+)")


class Role(IntEnum):
    """How strongly an element's tag or attributes indicate boilerplate."""

    NONE = 0
    # A weak signal, such as a keyword mixed with other words in "related-work" or "comments-open".
    HINTED = 1
    # A form or layout component, which may also wrap the article.
    LAYOUT = 2
    FOREIGN = 3


class Element(NamedTuple):
    """An open element and the context its text inherits from it and its ancestors.

    ``container``, ``layout`` and ``hinted`` are the IDs of the nearest element of each kind, or 0 if none.
    """

    tag: str = ""
    block: str = ""
    container: int = 0
    layout: int = 0
    hinted: int = 0
    is_foreign: bool = False
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False
    invisible: bool = False


class Line(NamedTuple):
    """A text block. ``plain`` is its non-link text and ``n_tags`` counts tags since the previous block."""

    text: str
    plain: str
    n_tags: int
    element: Element


def _classify_name(name: str, in_content: bool) -> Role:
    words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - STRUCTURE_WORDS
    if in_content:
        words.discard("header")
    if words.isdisjoint(_ROLE_KEYWORDS):
        return Role.NONE
    if words - _ROLE_KEYWORDS or words <= AMBIGUOUS_WORDS:
        return Role.HINTED
    return Role.LAYOUT if words.isdisjoint(BOILERPLATE_WORDS) else Role.FOREIGN


def _classify_element(tag: str, attrs: dict[str, str | None], in_content: bool) -> Role:
    """Return a block element's role. Headings get none, since their class or id usually repeats their text."""
    if tag in LANDMARK_TAGS and not (tag == "header" and in_content):
        return Role.FOREIGN
    role = Role.LAYOUT if tag == "form" else Role.NONE
    if not attrs or tag == "body" or tag in HEADING_TAGS:
        return role
    names = _IGNORED_NAME_PATTERN.sub(
        "", " ".join(attrs.get(attr) or "" for attr in ("class", "id", "role"))
    )
    return reduce(
        max, (_classify_name(name, in_content) for name in names.split()), role
    )


class LineParser(HTMLParser):
    """Parses a page into ``lines`` without building a DOM tree, implicitly closing unclosed tags.

    ``enclosing`` maps each layout element's ID to the ID of the layout element that contains it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.enclosing = [0]
        self._open = [Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._plain_parts: list[str] = []
        self._owner: Element | None = None
        self._n_blocks = self._n_tags = 0
        self.feed(_LONG_CHARREF_PATTERN.sub(lambda match: f"&#{match[1][:8]}", html))
        self.close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
        if (
            tag == "a"
            or tag in ("li", "dd", "dt", "td", "tr")
            and self._open[-1].tag == tag
        ):
            self._close(tag)
        self._n_tags += 1
        if tag not in VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.invisible:
            self._parts.append(data)
            if not element.in_link or element.block in HEADING_TAGS:
                self._plain_parts.append(data)
            if self._owner is None and data.strip():
                self._owner = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do; the standard parser raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def _child(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        in_link = parent.in_link or tag == "a" and "href" in attrs
        invisible = parent.invisible or tag in INVISIBLE_TAGS or hidden
        if tag not in BLOCK_TAGS:
            return parent._replace(tag=tag, in_link=in_link, invisible=invisible)

        self._n_blocks += 1
        if tag == "main" or attrs.get("role") == "main":
            return Element(
                tag,
                tag,
                self._n_blocks,
                in_main=True,
                in_link=in_link,
                invisible=invisible,
            )
        in_content = parent.in_main or parent.in_article
        role = _classify_element(tag, attrs, in_content)
        if role == Role.LAYOUT:
            self.enclosing.append(parent.layout)
        is_continuation = (
            tag == "section"
            and self.lines
            and self.lines[-1].element.container == parent.container
        )
        is_container = (
            tag == "article"
            or tag in CONTAINER_TAGS
            and not in_content
            and not is_continuation
        )
        return Element(
            tag,
            block=tag,
            container=self._n_blocks if is_container else parent.container,
            layout=len(self.enclosing) - 1 if role == Role.LAYOUT else parent.layout,
            hinted=(
                0
                if tag == "article"
                else self._n_blocks if role == Role.HINTED else parent.hinted
            ),
            is_foreign=parent.is_foreign or role == Role.FOREIGN,
            in_main=parent.in_main,
            in_article=parent.in_article or tag == "article",
            in_link=in_link,
            invisible=invisible,
        )

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        if self._owner is not None:
            text = " ".join("".join(self._parts).split())
            has_links = len(self._plain_parts) < len(self._parts)
            plain_text = (
                " ".join("".join(self._plain_parts).split()) if has_links else text
            )
            self.lines.append(Line(text, plain_text, self._n_tags, self._owner))
            self._n_tags = 0
        self._parts, self._plain_parts, self._owner = [], [], None

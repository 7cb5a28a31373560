"""Extract text from an HTML page, one line per block element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset("body center div section td".split())
_ARTICLE_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer header menu nav".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote br caption dd details dl dt figcaption figure form h1 h2 h3 h4 h5 h6 hr li ol p pre summary
    table th tr ul""".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _ARTICLE_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = frozenset("code pre".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# The subset that marks a site header, where an h1 is the site name rather than the article title.
_SITE_HEADER_NAMES = frozenset("banner header masthead navbar topbar".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Modifier classes such as `has-sidebar` or `tag-social` describe a wrapper and do not indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# These are not valid code points, and Python refuses to parse very long integer strings.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_LINK_DENSITY_THRESHOLD = 0.6

# The line and column of a start tag.
_Position = tuple[int, int]


class LayoutContainer(NamedTuple):
    """A layout element with a class, id or child blocks. Same-class siblings, or sibling sections, share a `kind`."""

    kind: int
    depth: int


class Line(NamedTuple):
    """The text of one block element."""

    text: str
    # Prose length in characters; 0 for a non-title line that consists mostly of links.
    length: int
    box: LayoutContainer
    is_title: bool
    in_article: bool
    in_form: bool


@dataclass
class _BoilerplateCandidate:
    """An element flagged as boilerplate only by keyword, with its text length excluding nested candidates."""

    place: _Position
    outer: _BoilerplateCandidate | None
    length: int = 0


class _Element(NamedTuple):
    """An open element and the state its descendants inherit."""

    tag: str = ""
    name: str | None = None
    is_unseen: bool = False
    is_furniture: bool = False
    suspect: _BoilerplateCandidate | None = None
    is_article_header: bool = False
    in_article: bool = False
    in_form: bool = False
    in_code: bool = False
    is_link: bool = False
    is_title: bool = False


def strip_markup(html: str) -> list[Line]:
    """Return a page's text lines in document order, excluding hidden elements and boilerplate.

    A name such as `sidebar-left` or `comments-open` can also appear on an article wrapper. If such a false
    positive removes the title and most of the text, the page is parsed again with those names ignored.
    """
    stripper = _MarkupStripper().read(html)
    if wrapper_positions := stripper.mistaken_wrappers():
        stripper = _MarkupStripper(wrapper_positions).read(html)
    # Some frameworks wrap the whole page in a form, so keep form text when a form contains the title.
    is_wrapped_in_form = any(line.in_form and line.is_title for line in stripper.lines)
    return [line for line in stripper.lines if is_wrapped_in_form or not line.in_form]


class _MarkupStripper(HTMLParser):
    def __init__(self, wrapper_positions: frozenset[_Position] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._wrappers = wrapper_positions
        self._headline_holders: list[_BoilerplateCandidate] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._boxes = [LayoutContainer(0, 0)]
        self._runs: list[tuple[str, _Element]] = []

    def read(self, html: str) -> _MarkupStripper:
        # Marked sections are not valid HTML, and some versions of the parser fail on them.
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("&#xFFFD", html.replace("<![", "<! [")))
        self.close()
        self.end_line()
        return self

    def mistaken_wrappers(self) -> frozenset[_Position]:
        """Return the positions of article wrappers misclassified as boilerplate.

        These are the longest candidate containing an h1 and its enclosing candidates, provided it has
        more text than was extracted and no title or article text was found.
        """
        if any(line.is_title or line.in_article for line in self.lines):
            return frozenset()
        candidate = max(self._headline_holders, key=lambda c: c.length, default=None)
        positions = set()
        if candidate and candidate.length > sum(line.length for line in self.lines):
            while candidate:
                positions.add(candidate.place)
                candidate = candidate.outer
        return frozenset(positions)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._begin_box()
            self.end_line()
            current_tag = self._open[-1].tag
            if (
                current_tag == "p"
                and tag != "br"
                or current_tag == tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(current_tag)
        if tag not in _VOID_TAGS:
            element = _build_child_element(
                self._open[-1], tag, dict(attrs), self.getpos(), self._wrappers
            )
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _ARTICLE_TAGS or element.name:
                self._begin_box()
            if tag == "h1" and element.suspect:
                self._headline_holders.append(element.suspect)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._boxes[-1].depth == len(self._open):
                self._boxes.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        if not element.is_furniture:
            self._runs.append((data, element))
        elif element.suspect and not element.is_link and not element.is_title:
            element.suspect.length += len(data.strip())

    def end_line(self) -> None:
        runs, self._runs = self._runs, []
        if line := " ".join("".join(text for text, _ in runs).split()):
            first = next(element for text, element in runs if text.strip())
            link_length = sum(
                len(" ".join(text.split())) for text, element in runs if element.is_link
            )
            length = (
                len(line)
                if first.is_title or link_length < _LINK_DENSITY_THRESHOLD * len(line)
                else 0
            )
            self.lines.append(
                Line(
                    line,
                    length,
                    self._boxes[-1],
                    first.is_title,
                    first.in_article,
                    first.in_form,
                )
            )

    def _begin_box(self) -> None:
        """Register the current element as a layout container once it is known not to be a plain paragraph.

        Layout elements inside an article are skipped because they only style its text.
        """
        element, parent = self._open[-1], self._boxes[-1]
        is_container = (
            element.tag in _ARTICLE_TAGS
            or element.tag in _LAYOUT_TAGS
            and not self._open_tags["article"]
        )
        if (
            is_container
            and parent.depth < len(self._open)
            and not element.is_unseen
            and not element.is_furniture
        ):
            sibling_key = element.name or element.tag == "section" or self.getpos()
            self._boxes.append(
                LayoutContainer(
                    hash((parent.kind, element.tag, sibling_key)), len(self._open)
                )
            )


def _name_words(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> set[str]:
    """Split an element's class, id and role into lowercase words.

    Ignores elements inside code, whose classes are for syntax highlighting, and heading ids, which repeat the text.
    """
    if parent.in_code:
        return set()
    attribute_names = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    attribute_text = " ".join(attributes.get(name) or "" for name in attribute_names)
    return {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attribute_text))
    }


def _build_child_element(
    parent: _Element,
    tag: str,
    attributes: dict[str, str | None],
    position: _Position,
    wrapper_positions: frozenset[_Position],
) -> _Element:
    words = (
        set() if position in wrapper_positions else _name_words(parent, tag, attributes)
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    has_boilerplate_name = tag not in ("html", "body") and not words.isdisjoint(
        _BOILERPLATE_NAMES
    )
    # Within an article's own header, only the title counts as content.
    is_header = (tag == "header" or "header" in words) and not parent.is_furniture
    is_article_header = is_header and (
        parent.in_article or not words.isdisjoint(_ARTICLE_NAMES)
    )
    is_content = tag == "main" or tag == "h1" and parent.is_article_header
    is_definite_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _SITE_HEADER_NAMES
    )
    if (
        parent.is_furniture
        and not parent.suspect
        or is_definite_boilerplate
        and not parent.in_article
    ):
        candidate = None
    else:
        candidate = (
            _BoilerplateCandidate(position, parent.suspect)
            if has_boilerplate_name and not is_definite_boilerplate
            else parent.suspect
        )
    return _Element(
        tag=tag,
        name=attributes.get("class") or attributes.get("id"),
        is_unseen=parent.is_unseen or tag in _HIDDEN_TAGS or is_hidden,
        is_furniture=(
            parent.is_furniture or tag in _BOILERPLATE_TAGS or has_boilerplate_name
        )
        and not is_content,
        suspect=candidate,
        is_article_header=parent.is_article_header or is_article_header,
        in_article=parent.in_article
        or tag in _ARTICLE_TAGS
        or attributes.get("role") in _ARTICLE_TAGS,
        in_form=parent.in_form or tag == "form",
        in_code=parent.in_code or tag in _CODE_TAGS,
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        is_title=parent.is_title or tag == "h1",
    )

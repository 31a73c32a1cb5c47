"""Parse HTML into lines of text, each annotated with metadata from its enclosing markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements continue the current line; other elements start a new one.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"th": _IMPLICITLY_CLOSED_BY["td"], "tr": {"tr"}}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Main content containers. Their class names are ignored, as they may describe the page layout.
_CONTAINER_TAGS = {"article", "body", "html", "main"}
# Class names and ids that identify an article in the absence of an <article> tag.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|text))?"
)
# Class names that are not boilerplate: layout modifiers like "with-sidebar", and article headers.
_NON_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(has|no|with|without)[-_].*|(article|entry|post)[-_]*header"
)
_WORD_PATTERN = re.compile(r"[a-z]+")
_TRUNCATED_TAG_PATTERN = re.compile(r"</?[A-Za-z][^<>]*\Z")


class Line(NamedTuple):
    """The text of one block, with HTML entities decoded and whitespace collapsed."""

    text: str
    tag: str
    parent: int
    in_article: bool
    is_furniture: bool
    is_links: bool


class _Element(NamedTuple):
    tag: str
    number: int
    in_article: bool
    is_furniture: bool
    is_unseen: bool


def extract_visible_lines(html: str) -> list[Line]:
    """Return visible lines in document order, tolerating unclosed, unmatched and truncated tags."""
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed(_TRUNCATED_TAG_PATTERN.sub("", html).replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element("", 0, False, False, False)] * 2
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._in_link = self._has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
            self._parts.append(" " if tag == "br" else "")
            return
        if tag not in _HIDDEN_TAGS and not self._open[-1].is_unseen:
            self.end_line()
            while (
                open_tag := self._open[-1].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self._close_last()
        if tag not in _VOID_TAGS:
            self._elements += 1
            self._open.append(self._describe(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            if not self._open[-1].is_unseen:
                self.end_line()
            while self._close_last() != tag:
                continue
        elif tag == "p":
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._has_plain_text |= not self._in_link and any(map(str.isalnum, data))

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent, block = self._open[-2:]
            is_link_only = not self._has_plain_text and any(map(str.isalnum, text))
            self.lines.append(
                Line(
                    text,
                    block.tag,
                    parent.number,
                    block.in_article,
                    block.is_furniture,
                    is_link_only,
                )
            )
        self._parts, self._has_plain_text = [], False

    def _close_last(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _describe(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        names = (
            " ".join(attrs.get(attr) or "" for attr in ("class", "id", "role"))
            .lower()
            .split()
        )
        boilerplate_markers = {tag} & _BOILERPLATE_TAGS
        for name in names:
            if (
                tag not in _CONTAINER_TAGS
                and not _NON_BOILERPLATE_NAME_PATTERN.fullmatch(name)
            ):
                boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
                    _WORD_PATTERN.findall(name)
                )
        if parent.in_article:
            boilerplate_markers.discard("header")
        is_article = tag == "article" or (
            tag not in _CONTAINER_TAGS
            and any(map(_ARTICLE_NAME_PATTERN.fullmatch, names))
        )
        return _Element(
            tag,
            self._elements,
            parent.in_article or is_article,
            (parent.is_furniture and tag != "main")
            or bool(boilerplate_markers)
            or "hidden" in attrs,
            parent.is_unseen or tag in _HIDDEN_TAGS,
        )

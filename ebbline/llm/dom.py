"""A lenient, linear-time HTML parser that builds a tree of block elements.

Leaves are text runs between block boundaries. Inline elements are merged into the surrounding run
unless their attributes mark them as non-content. Scripts, styles and elements without text are
dropped.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

PAGE, TEXT = "#page", "#text"

# Semantic hints and the class, id or role keywords that imply them. The first match is used.
HINT_WORDS = {
    "hidden": "hidden invisible sr skip",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo banner",
    "notice": (
        "cookie cookies consent gdpr notice alert dialog modal popup overlay disclaimer legal"
    ),
    "form": "form search login signin signup subscribe subscription newsletter",
    "share": "share sharing social follow",
    "related": "related recommended popular trending teaser more tags",
    "menu": (
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc"
    ),
    "sidebar": "sidebar side aside rail widget widgets complementary",
    "footer": "footer foot copyright contentinfo colophon",
    "byline": "byline author meta date",
    "header": "header masthead topbar logo brand",
    "content": "article content main post entry story body text prose",
}
_HINTS = {hint: frozenset(words.split()) for hint, words in HINT_WORDS.items()}

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_CONTAINER_TAGS = frozenset([PAGE, "article", "div", "header", "main", "section"])
# Elements whose content is excluded from the page text.
_SKIPPED_CONTENT_TAGS = "script style title textarea noscript template iframe".split()
_IGNORED = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
    + _SKIPPED_CONTENT_TAGS
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_PARAGRAPH_CHILD_TAGS = _INLINE | {"button", "label", "select", "svg"}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
# SVG and XHTML self-closing syntax. A trailing slash in an unquoted URL does not count.
_SELF_CLOSING = r"""(?:[^<>]*["'\s])?/>"""
# Every alternative also matches at the end of the input, to avoid backtracking.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"
    rf"|({'|'.join(_SKIPPED_CONTENT_TAGS)})(?=[\s/>])(?:{_SELF_CLOSING}|.*?(?:</\1\b[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# CSS classes for styling, responsive visibility or the article's topic.
_NON_SEMANTIC_CLASS = re.compile(
    r"(?<![\w:-])(?:overflow-|category-|tag-|hidden-(?:xs|sm|md|lg|xl|print)\b|\w+:)[\w:-]*"
)
# Captures the role in a name with a position prefix or layout suffix, such as "topnav" or "adbox".
_COMPOUND = re.compile(
    r"(?:top|bottom|left|right|main|page|site|user|reader)?(.*?)"
    r"(?:area|bar|block|box|container|links|list|slot|unit|wrap|wrapper)?"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Forest:
    """The nodes of several pages in preorder. Node ``i``'s subtree spans ``[i, ends[i])``."""

    tags: list[str] = field(default_factory=list)
    hints: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(
        self, tag: str, hint: str, parent: int, text: str = "", link_chars: int = 0
    ) -> int:
        """Append a node and return its index. Page roots have parent -1."""
        self.tags.append(tag)
        self.hints.append(hint)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1

    def finish(self, node: int) -> None:
        """Close a node's subtree. Childless elements are removed, except for page roots."""
        self.ends[node] = len(self.tags)
        if node + 1 == len(self.tags) and self.tags[node] != PAGE:
            for column in vars(self).values():
                column.pop()


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse arbitrary text as HTML, decoding character references and collapsing whitespace."""
    forest = Forest()
    for page in pages:
        _PageParser(forest).read(page)
    return forest


def _decode_references(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed every code point.
    """
    if "&#" in text:
        text = _LONG_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    return unescape(text)


@lru_cache(maxsize=1 << 12)
def _extract_hint(attributes: str, is_heading: bool) -> str:
    """Return the semantic hint implied by an element's attributes, or an empty string.

    For headings, the id only repeats the text and "header" is redundant, so both are ignored.
    """
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        is_label = name == "id" or name == "aria-label" and len(value.split()) <= 2
        if name in ("class", "role", "itemprop") or is_label and not is_heading:
            for word in map(
                str.lower, _NAME_WORD.findall(_NON_SEMANTIC_CLASS.sub("", value))
            ):
                words |= {word, _COMPOUND.fullmatch(word)[1]}
        elif name == "hidden" or name == "style" and _INVISIBLE.search(value):
            return "hidden"
    words -= {"header"} if is_heading else set()
    return next(
        (hint for hint, keywords in _HINTS.items() if not keywords.isdisjoint(words)),
        "",
    )


class _PageParser:
    _may_hint = re.compile(
        "class|id|role|itemprop|style|aria-label", re.IGNORECASE
    ).search

    def __init__(self, forest: Forest):
        self._forest = forest
        # Stack of open blocks: (tag, node index, inline tags open directly inside the block).
        self._open: list[tuple[str, int, list[str]]] = [
            (PAGE, forest.add(PAGE, "", -1), [])
        ]
        self._open_blocks: dict[str, int] = defaultdict(int)
        self._open_links = 0
        self._run: list[str] = []
        self._link_chars = 0

    def read(self, page: str) -> None:
        parts = _MARKUP.split(page)
        self._run.append(_decode_references(parts[0]))
        for slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in (2, 3, 4, 5))
        ):
            if tag and (tag := tag.lower()) not in _IGNORED:
                if tag == "br":
                    self._run.append(" ")
                elif slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._run.append(_decode_references(text))
                self._link_chars += len(text.strip()) if self._open_links else 0
        while self._open:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        hint = (
            _extract_hint(attributes, tag in _HEADINGS)
            if self._may_hint(attributes)
            else ""
        )
        if tag in _INLINE and not (hint and self._sets_apart(hint)):
            self._open[-1][2].append(tag)
            self._open_links += tag == "a"
            return
        self._end_run()
        if tag not in _PARAGRAPH_CHILD_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if (
            tag != "hr"
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._open.append((tag, self._forest.add(tag, hint, self._open[-1][1]), []))
            self._open_blocks[tag] += 1

    def _sets_apart(self, hint: str) -> bool:
        """Return whether an inline element with this hint should be treated as a block here."""
        starts_container = self._open[-1][0] in _CONTAINER_TAGS and not any(
            map(str.strip, self._run[-2:])
        )
        return (
            hint in ("hidden", "advert", "share")
            or starts_container
            and hint != "content"
        )

    def _end(self, tag: str) -> None:
        inline_tags = self._open[-1][2]
        if tag in inline_tags[-8:]:
            while (closed_tag := inline_tags.pop()) != tag:
                self._open_links -= closed_tag == "a"
            self._open_links -= tag == "a"
        elif self._open_blocks[tag]:
            while self._close() != tag:
                pass
        elif tag not in _INLINE:
            self._end_run()

    def _close(self) -> str:
        self._end_run()
        tag, node, inline_tags = self._open.pop()
        self._open_blocks[tag] -= 1
        self._open_links -= inline_tags.count("a")
        self._forest.finish(node)
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._link_chars, len(text))
                self._forest.add(TEXT, "", self._open[-1][1], text, link_chars)
            self._run, self._link_chars = [], 0

"""Parse an HTML page into nested elements and text blocks, with browser-like recovery from malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in a page.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "template svg canvas audio video object select button dialog".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("main article section div td center".split())
_TEXT_BLOCK_TAGS = frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption tr th figure figcaption details summary fieldset".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | HEADING_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement sponsored promo nav navbar breadcrumb breadcrumbs pagination pager toolbar
    masthead footer contentinfo sidebar aside newsletter subscribe signup popup comment comments commentlist disqus
    adsbygoogle""".split()
)

# Words that may also describe an article's topic. Conclusive only if every word in the name is ambiguous or a layout word.
_AMBIGUOUS_WORDS = frozenset(
    """advertising sponsor banner navigation menu header complementary widget related recommended share sharing social
    login search cookie cookies consent notice alert modal dialog replies respond""".split()
)
_LAYOUT_WORDS = _AMBIGUOUS_WORDS.union(
    """area bar block box container panel section slot unit wrap wrapper inner outer top bottom left right inline site
    page main global mobile primary secondary legal privacy article articles entry post posts story stories content list
    item items link links button buttons btn icon icons tools form js""".split()
)

# Prefixes indicating that a name does not describe the element's own role, e.g. "has-sidebar".
_QUALIFIERS = frozenset("has with without no is tag category".split())

# A section id with at least this many words is a heading slug, so it describes the topic rather than the layout role.
_SLUG_WORDS = 3

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?-->|.*)"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's text blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: tuple[str, ...]
    parent: "Element | None"
    furniture: bool
    unseen: bool
    first: int
    is_main: bool = False
    suspect: bool = False
    end: int = 0
    own_chars: int = 0
    own_link_chars: int = 0
    own_links: int = 0


@dataclass
class Outline:
    """Block-level ``elements`` in document order (root first), and text ``blocks`` with their enclosing elements."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", (), None, False, False, 0)]
    )
    blocks: list[tuple[Element, str]] = field(default_factory=list)


def outline(html: str) -> Outline:
    """Parse a page in a single pass, in linear time and without recursion."""
    parser, position = _OutlineParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        else:
            parser.start(tag, attributes)
    parser.text(html[position:])
    return parser.finish()


class _ElementTraits(NamedTuple):
    """Properties derived from an element's attributes. ``classes`` falls back to the id if there are none."""

    classes: tuple[str, ...] = ()
    furniture: bool = False
    suspect: bool = False
    hidden: bool = False
    is_main: bool = False
    is_bookmark: bool = False


class _OutlineParser:
    def __init__(self) -> None:
        self.outline = Outline()
        self.open = [self.outline.elements[0]]
        self.holders = self.open[:]
        self.n_open: Counter[str] = Counter()
        self.pending: list[str] = []
        self.pending_is_prose = False

    def text(self, raw: str) -> None:
        if not self.open[-1].unseen:
            self.pending.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if not raw.isspace() and (
                self.open[-1] is self.holders[-1] or not self.open[-1].furniture
            ):
                self.pending_is_prose |= bool(raw)
            if self.n_open["a"]:
                self.holders[-1].own_link_chars += len(self.pending[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            self._break_line(tag)
            return
        traits = _parse_traits(tag, attributes) if attributes else _ElementTraits()
        if traits.is_bookmark:
            return
        if tag in _BLOCK_TAGS:
            while self.holders[-1].tag == "p" or self.holders[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._end_block()
        elif tag == "a":
            self.end("a")
            self.holders[-1].own_links += 1
        parent = self.holders[-1]
        if tag == "th" and parent.tag == "tr":
            parent.furniture = False
        has_boilerplate_hint = (
            traits.furniture or traits.suspect
        ) and not self._is_named_for_its_text(tag)
        in_inline_boilerplate = self.open[-1] is not parent and self.open[-1].furniture
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or traits.furniture
            and has_boilerplate_hint
            or in_inline_boilerplate
        )
        is_hidden = self.open[-1].unseen or traits.hidden or tag in _IGNORED_TAGS
        is_main = tag == "main" or traits.is_main
        is_ambiguous = traits.suspect and has_boilerplate_hint
        element = Element(
            tag,
            traits.classes,
            parent,
            is_boilerplate,
            is_hidden,
            len(self.outline.blocks),
            is_main,
            is_ambiguous,
        )
        self.open.append(element)
        self.n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self.holders.append(element)
            self.outline.elements.append(element)

    def end(self, tag: str) -> None:
        if not self.n_open[tag]:
            self._break_line(tag)
            return
        # An inline end tag never closes a visible block element that was opened inside it.
        while (
            tag in _BLOCK_TAGS
            or self.open[-1].unseen
            or self.open[-1] is not self.holders[-1]
        ):
            if self._close() == tag:
                break

    def finish(self) -> Outline:
        while self.open:
            self._close()
        return self.outline

    def _is_named_for_its_text(self, tag: str) -> bool:
        """Return whether to ignore boilerplate-like names, e.g. a table "header" or a "comment" in highlighted code."""
        return (
            tag in HEADING_TAGS
            or tag == "th"
            or tag == "span"
            and self.n_open["pre"] + self.n_open["code"] > 0
        )

    def _break_line(self, tag: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag in ("hr", "p"):
            self._end_block()

    def _close(self) -> str:
        element = self.open.pop()
        self.n_open[element.tag] -= 1
        if element is self.holders[-1]:
            self._end_block()
            self.holders.pop().end = len(self.outline.blocks)
        return element.tag

    def _end_block(self) -> None:
        """Flush pending text as a block, unless it consists entirely of inline boilerplate.

        Inline boilerplate within running text is kept because it is part of the sentence.
        """
        if self.pending:
            if self.pending_is_prose and (
                text := " ".join("".join(self.pending).split())
            ):
                self.outline.blocks.append((self.holders[-1], text))
                self.holders[-1].own_chars += len(text)
            self.pending, self.pending_is_prose = [], False


def _parse_traits(tag: str, attributes: str) -> _ElementTraits:
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }
    classes, ids, roles = (
        values.get(name, "").split() for name in ("class", "id", "role")
    )
    names = (
        classes
        + roles
        + [
            name
            for name in ids
            if tag != "section" or len(_split_identifier(name)) < _SLUG_WORDS
        ]
    )
    tokenized_names = [
        words
        for words in map(_split_identifier, names)
        if words and words[0] not in _QUALIFIERS
    ]
    tokenized_names.append([values.get("aria-label", "").lower()])
    ambiguous_names = [
        words for words in tokenized_names if not _AMBIGUOUS_WORDS.isdisjoint(words)
    ]
    is_boilerplate = not all(
        map(_BOILERPLATE_WORDS.isdisjoint, tokenized_names)
    ) or any(map(_LAYOUT_WORDS.issuperset, ambiguous_names))
    is_hidden = (
        "hidden" in values
        or "style" in values
        and bool(_INVISIBLE_STYLE.search(values["style"]))
    )
    is_bookmark = tag == "a" and bool(values) and values.keys() <= {"name", "id"}
    return _ElementTraits(
        tuple(sorted(classes or ids)),
        is_boilerplate,
        bool(ambiguous_names),
        is_hidden,
        "main" in roles,
        is_bookmark,
    )


def _split_identifier(name: str) -> list[str]:
    return [
        word.lower().rstrip("0123456789")
        for word in _NAME_WORD.findall(name)
        if not word.isdigit()
    ]

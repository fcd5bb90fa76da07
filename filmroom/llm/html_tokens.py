"""A lenient HTML parser that builds a well-formed tree of block elements and text runs."""

import html
import re
from collections import defaultdict
from collections.abc import Callable

TEXT = "#text"

# Tags grouped by their role in a page. Any other tag is inline, and its text is merged into the surrounding run.
PROSE_TAGS = frozenset(
    f"{TEXT} p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption summary".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
HEADING_TAGS = SUBHEADING_TAGS | {"h1"}
_LAYOUT_TAGS = frozenset(
    "div section article main table thead tbody tfoot tr td th center details hgroup".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog address button select label".split()
)
_FORM_TAGS = frozenset("form fieldset".split())
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS | _FORM_TAGS
_PHRASE_TAGS = frozenset("a b em font i ins small span strong sub sup".split())

# Keywords in a class, id or role that suggest an ad, other boilerplate, or the main content.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    dialog discussion footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup related replies reply search share sidebar signup social subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names with one of these prefixes, such as "has-sidebar" or "tag-social", do not indicate the element's role.
_QUALIFIERS = frozenset("category has no tag with".split())

# Comment section headings, such as "Comments (3)" or "12 replies", in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)[ :(\d)]*|\d+ (?:replies|responses)",
    re.IGNORECASE,
)

# Maps a start tag to the open elements it implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """A block element and its children, or a text run if the tag is ``TEXT``.

    ``label`` is the token used to align pages: the tag plus the words of its first class or its id.
    ``furniture`` flags boilerplate, which is never part of an article. Forms, hidden blocks and blocks named with a
    boilerplate keyword are only ``hinted`` as likely boilerplate, since some sites wrap their articles in them.
    """

    furniture = hinted = hinted_by_id = announces_content = optional = repeated = (
        joined
    ) = False

    def __init__(
        self, tag: str, attributes: str = "", text: str = "", link_chars: int = 0
    ) -> None:
        self.tag = self.label = tag
        self.text = text
        self.chars = len(text)
        self.link_chars = link_chars
        self.children: list[Element] = []
        self.furniture = tag in _BOILERPLATE_TAGS
        self.hinted = tag in _FORM_TAGS
        self.announces_content = tag in ("article", "main")
        if attributes:
            self._read(_values(attributes))

    @property
    def left_out(self) -> bool:
        """Whether this element is boilerplate or has a boilerplate hint that has not been cleared."""
        return self.furniture or self.hinted

    def append(self, child: "Element") -> None:
        """Append a fully parsed child. A container that starts with a comments heading is flagged as boilerplate."""
        if (
            not self.children
            and self.tag in ("div", "section")
            and child.tag in SUBHEADING_TAGS
        ):
            self.furniture |= bool(_COMMENTS_HEADING.fullmatch(child.children[0].text))
        self.children.append(child)
        self.chars += child.chars
        self.link_chars += child.link_chars

    def walk(self, skip: Callable[["Element"], bool] | None = None) -> list["Element"]:
        """Return this element and its descendants at any depth in pre-order, pruning subtrees that match ``skip``."""
        elements, stack = [], [self]
        while stack:
            element = stack.pop()
            if skip is None or not skip(element):
                elements.append(element)
                if element.children:
                    stack += element.children[::-1]
        return elements

    def _read(self, attrs: dict[str, str]) -> None:
        # A heading's id, such as "related-work", is generated from its text and does not indicate its role.
        classes = _tokenize_attribute_values(attrs, "class")
        ids = (
            [] if self.tag in HEADING_TAGS else _tokenize_attribute_values(attrs, "id")
        )
        names = classes + ids + _tokenize_attribute_values(attrs, "role", "itemprop")
        self.label = "-".join([self.tag, *names[0]]) if names else self.tag
        semantic_names = [name for name in names if name and name[0] not in _QUALIFIERS]
        hints = [
            name for name in semantic_names if not _BOILERPLATE_WORDS.isdisjoint(name)
        ]
        if any(map(_CONTENT_WORDS.issuperset, semantic_names[:1])):
            hints = []
        self.hinted_by_id = bool(hints) and hints == ids and not _is_hidden(attrs)
        self.hinted |= bool(hints) or _is_hidden(attrs)
        self.announces_content |= not all(
            _CONTENT_WORDS.isdisjoint(name)
            for name in semantic_names
            if name not in hints
        )


def parse(source: str) -> Element:
    """Parse HTML into a tree of the blocks that contain text, decoding character references.

    Scripts, styles, comments, and inline elements that are hidden or marked as ads are dropped.
    """
    parser = _ParserState()
    parts = [*_MARKUP.split(source.removeprefix("\ufeff")), None, "/", "p", ""]
    for text, _, closing, tag, attributes in zip(*[iter(parts)] * 5):
        if text:
            parser.add_text(text)
        if tag:
            (parser.block if (tag := tag.lower()) in _BLOCK_TAGS else parser.inline)(
                tag, bool(closing), attributes
            )
    return parser.finish()


class _ParserState:
    """Tracks the stack of open elements and buffers the current text run."""

    def __init__(self) -> None:
        self._stack = [Element("page")]
        self._depths = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        # The inline element being skipped: its tag, its nesting count, and the depth of its enclosing block.
        self._muted_tag = ""
        self._muted = 0
        self._muted_depth = 0

    def add_text(self, text: str) -> None:
        if not self._muted:
            # Truncate decimal references to eight digits (already out of range), as Python rejects very long integers.
            self._pieces.append(
                html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link and len(self._pieces[-1].strip())

    def inline(self, tag: str, closing: bool, attributes: str) -> None:
        if self._muted:
            self._muted += (tag == self._muted_tag) * (-1 if closing else 1)
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif (
            tag in _PHRASE_TAGS
            and attributes
            and not closing
            and _is_hidden_or_advert(attributes)
        ):
            self._muted_tag, self._muted, self._muted_depth = tag, 1, len(self._stack)
        elif tag == "a":
            self._in_link = not closing and "href" in attributes.lower()

    def block(self, tag: str, closing: bool, attributes: str) -> None:
        stack = self._stack
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                stack[-1].append(
                    Element(TEXT, "", text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0
        if closing:
            self._close(self._depths[tag][-1] if self._depths[tag] else len(stack))
            self._in_link = False
            return
        while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(len(stack) - 1)
        self._depths[tag].append(len(stack))
        stack.append(Element(tag, attributes))

    def finish(self) -> Element:
        self._close(1)
        return self._stack[0]

    def _close(self, depth: int) -> None:
        self._muted *= depth >= self._muted_depth
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.chars:
                self._stack[-1].append(element)


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }


def _tokenize_attribute_values(
    attrs: dict[str, str], *attr_names: str
) -> list[list[str]]:
    """Split each whitespace-separated name in the given attributes into lowercase words."""
    names = (
        name for attr_name in attr_names for name in attrs.get(attr_name, "").split()
    )
    return [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )


def _is_hidden_or_advert(attributes: str) -> bool:
    attrs = _values(attributes)
    semantic_names = (
        name
        for name in _tokenize_attribute_values(attrs, "class", "id")
        if _QUALIFIERS.isdisjoint(name[:1])
    )
    return not attributes.endswith("/") and (
        _is_hidden(attrs) or not all(map(_ADVERT_WORDS.isdisjoint, semantic_names))
    )

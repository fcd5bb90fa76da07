"""Page outlines: block trees with text replaced by hashes, compact enough to compare across an entire host.

Pages that differ only in text and block repetition counts share a shape. Each element's ``place`` is its position in
that shape, and repeated blocks reuse the positions of their first occurrence. A wrapper can also be serialized as an
outline and aligned like a page.
"""

import pickle
from collections.abc import Iterable
from hashlib import blake2b
from operator import attrgetter

from filmroom.llm.html_tokens import TEXT, Element
from filmroom.llm.wrappers import Term, is_anonymous_block

_FIELDS = "tag label text chars link_chars place furniture hinted announces_content optional repeated joined".split()


class Outline(Element):
    """An element whose ``text`` is a hash."""

    place: int

    def __init__(self, fields: tuple, children: list["Outline"]) -> None:
        self.tag, self.label, self.text, self.chars, self.link_chars, self.place = (
            fields[:6]
        )
        (
            self.furniture,
            self.hinted,
            self.announces_content,
            self.optional,
            self.repeated,
            self.joined,
        ) = fields[6:]
        self.children = children


def key(*parts: object) -> int:
    """Return a 64-bit hash that is stable across processes."""
    return int.from_bytes(
        blake2b("\0".join(map(str, parts)).encode(), digest_size=8).digest(),
        signed=True,
    )


def pack(page: Element, host: str) -> tuple[int, bytes]:
    """Hash the page's text in place and return its shape hash and serialized outline. Hashes are salted by host."""
    elements = page.walk()
    id_by_shape = {}
    shape_ids = {}
    sizes = {}
    for element in reversed(elements):
        deduplicated, sizes[element], element.place = [], 1, 0
        for child in element.children:
            if (
                deduplicated
                and shape_ids[child] == shape_ids[deduplicated[-1]]
                and not is_anonymous_block(child)
            ):
                deduplicated[-1].repeated, child.place = True, deduplicated[-1].place
            else:
                deduplicated.append(child)
                child.place = sizes[element]
                sizes[element] += sizes[child]
        shape = element.label, *[
            (shape_ids[child], child.repeated) for child in deduplicated
        ]
        shape_ids[element] = id_by_shape.setdefault(shape, len(id_by_shape))
    for element in elements:
        element.text = key(host, element.text) if element.tag == TEXT else None
        for child in element.children:
            child.place += element.place
    return key(host, *id_by_shape), _serialize_elements(elements)


def unpack(outline: bytes) -> Outline:
    """Deserialize an outline into a tree."""
    stack = []
    for num_children, fields in reversed(pickle.loads(outline)):
        stack.append(
            Outline(
                fields,
                [stack.pop() for _ in range(num_children)] if num_children else [],
            )
        )
    return stack[0]


def align(outlines: Iterable[bytes]) -> tuple[Term, list[list[Term]]]:
    """Return the inferred wrapper and each outline's matched terms by position. Sets ``place`` on every term."""
    wrapper, matched_terms = Term("page"), []
    for page in map(unpack, outlines):
        for element in page.walk():
            element.children = list(
                {child.place: child for child in reversed(element.children)}.values()
            )[::-1]
        matched_terms.append(list(map(wrapper.absorb(page).get, page.walk())))
    for position, term in enumerate(wrapper.walk()):
        example = term.example or Element("page")
        term.place, term.text, term.chars, term.link_chars = (
            position,
            example.text,
            example.chars,
            example.link_chars,
        )
    return wrapper, matched_terms


def wrapper_to_outline(wrapper: Term) -> bytes:
    """Serialize a wrapper returned by :func:`align` as an outline."""
    return _serialize_elements(wrapper.walk())


def _serialize_elements(elements: Iterable[Element]) -> bytes:
    get_fields = attrgetter(*_FIELDS)
    return pickle.dumps(
        [(len(element.children), get_fields(element)) for element in elements]
    )

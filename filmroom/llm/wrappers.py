"""Wrapper induction: infer a site's template as a union-free regular expression.

Based on Crescenzi, Mecca and Merialdo (2001). The wrapper is initialised from the first page. Each subsequent page
is aligned with it token by token, and every mismatch generalises it: differing text becomes a text slot, a tag
that repeats an earlier one turns that range into a repeated group, and any other tag becomes optional.
"""

from collections.abc import Iterator
from itertools import pairwise

from filmroom.llm.html_tokens import PROSE_TAGS, TEXT, Element

# Maximum distance searched for a matching tag during alignment. Unmatched tags become new optional terms.
_SEARCH_WINDOW = 48
_ALIKE = 0.5
_ALIKE_IF_NAMELESS = 0.85
_CLEARLY_BETTER = 0.1


class Term(Element):
    """An element or text slot in a wrapper.

    A ``joined`` term belongs to the same repeated group as the preceding term.
    """

    def __init__(self, label: str) -> None:
        self.tag = label.partition("-")[0]
        self.label = label
        self.children: list[Term] = []
        self.example: Element | None = None

    def absorb(self, element: Element) -> dict[Element, "Term"]:
        """Generalise this term to accept a page or another wrapper, and return the element-to-term mapping."""
        matches = {element: self}
        stack = [self._align(element)]
        while stack:
            if pair := next(stack[-1], None):
                child, matches[child] = pair
                stack.append(matches[child]._align(child))
            else:
                stack.pop()
        return matches

    def __str__(self) -> str:
        """Render the expression, such as ``<div>(<h1>#text</h1>)?(<p>#text</p>)+</div>``."""
        rendered = {}
        for term in reversed(self.walk()):
            group_offsets = [
                pos for pos, child in enumerate(term.children) if not child.joined
            ] + [len(term.children)]
            inner = ""
            for start, end in pairwise(group_offsets):
                group = "".join(map(rendered.pop, term.children[start:end]))
                inner += f"({group})+" if term.children[start].repeated else group
            pattern = (
                TEXT if term.label == TEXT else f"<{term.label}>{inner}</{term.label}>"
            )
            rendered[term] = f"({pattern})?" if term.optional else pattern
        return rendered[self]

    def _align(self, element: Element) -> Iterator[tuple[Element, "Term"]]:
        """Yield each child of the element with its term. The caller must align each pair before advancing."""
        had_example, self.example = self.example is not None, self.example or element
        terms, cursor = self.children, 0
        for index, child in enumerate(element.children):
            pos = self._counterpart(
                child, cursor, element.children[index + 1 : index + _SEARCH_WINDOW]
            )
            if pos is not None:
                for skipped in terms[cursor:pos]:
                    skipped.optional = True
            elif (pos := self._repetition(child, cursor, had_example)) is not None:
                self._fold(pos, cursor)
            else:
                terms.insert(pos := cursor, Term(child.label))
                terms[pos].optional = had_example
                if pos + 1 < len(terms) and terms[pos + 1].joined:
                    self._fold(pos - 1, pos + 2)
            terms[pos].optional |= child.optional
            if child.repeated:
                self._fold(min(pos, cursor - 1) if child.joined else pos, pos + 1)
            yield child, terms[pos]
            cursor = pos + 1
        for skipped in terms[cursor:]:
            skipped.optional = True

    def _counterpart(
        self, element: Element, cursor: int, next_siblings: list[Element]
    ) -> int | None:
        """Return the index of the best matching term ahead, if any, unless a later sibling matches it better."""
        lookahead = enumerate(self.children[cursor : cursor + _SEARCH_WINDOW], cursor)
        candidates = [pos for pos, term in lookahead if term.label == element.label]
        if not candidates or element.tag in PROSE_TAGS:
            return next(iter(candidates), None)
        same_label_siblings = [
            sibling for sibling in next_siblings if sibling.label == element.label
        ]
        if len(candidates) == len(same_label_siblings) + 1:
            return candidates[0]
        best_pos = max(
            candidates,
            key=lambda pos: _element_similarity(self.children[pos].example, element),
        )
        example = self.children[best_pos].example
        similarity = _element_similarity(example, element)
        return (
            None
            if any(
                _element_similarity(example, sibling) > similarity + _CLEARLY_BETTER
                for sibling in same_label_siblings
            )
            else best_pos
        )

    def _repetition(
        self, element: Element, cursor: int, had_example: bool
    ) -> int | None:
        """Return the index of the earlier term that the element repeats, if any.

        Anonymous layout blocks are hard to distinguish, so they can only repeat the preceding term, and only on a
        mismatch.
        """
        is_anonymous = is_anonymous_block(element)
        lookback, threshold = (
            (int(had_example or cursor >= _SEARCH_WINDOW), _ALIKE_IF_NAMELESS)
            if is_anonymous
            else (_SEARCH_WINDOW, _ALIKE)
        )
        for pos in range(cursor - 1, max(cursor - lookback, 0) - 1, -1):
            term = self.children[pos]
            if term.label == element.label and (
                element.tag in PROSE_TAGS
                or _element_similarity(term.example, element) > threshold
            ):
                return pos
        return None

    def _fold(self, start: int, end: int) -> None:
        """Merge the terms in ``[start, end)``, and any groups they belong to, into one repeated group."""
        for pos, term in enumerate(self.children[start:end], start):
            term.repeated = True
            term.joined |= pos > start
            term.optional |= end - start > 1


def is_anonymous_block(element: Element) -> bool:
    """Return whether the element is a layout block with no class or id to distinguish it from its siblings."""
    return element.label == element.tag and element.tag in (
        "div",
        "section",
        "td",
        "table",
    )


def _element_similarity(left: Element, right: Element) -> float:
    """Score similarity from 0 to 1.25 by child tag overlap (weighted most), leading text, link density and length."""
    left_tags, right_tags = (
        {child.label for child in element.children} for element in (left, right)
    )
    link_density_diff = abs(
        left.link_chars / left.chars - right.link_chars / right.chars
    )
    length_ratio = min(left.chars, right.chars) / max(left.chars, right.chars)
    tag_jaccard = len(left_tags & right_tags) / len(left_tags | right_tags)
    return (
        2 * tag_jaccard
        + (_leading_text(left) == _leading_text(right))
        + (1 - link_density_diff)
        + length_ratio
    ) / 4


def _leading_text(element: Element) -> str:
    while element.children:
        element = element.children[0]
    return element.text

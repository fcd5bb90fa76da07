"""Classify a page's text runs as article content or boilerplate, using slot statistics from its host's wrapper."""

from collections import Counter
from collections.abc import Callable, Container, Iterable
from functools import cached_property
from itertools import pairwise, takewhile
from operator import attrgetter

from filmroom.llm.html_outlines import key, pack, unpack
from filmroom.llm.html_tokens import (
    HEADING_TAGS,
    PROSE_TAGS,
    SUBHEADING_TAGS,
    TEXT,
    Element,
    parse,
)

COUNT_FIELDS = ("pages", "values", "weight", "leads")

# A value is template text if it appears on at least this number and this fraction of its slot's distinct pages.
# So are recurring values in a rotating slot, such as an ad, that averages at least this many pages per value.
_FIXED_PAGES, _FIXED_SHARE = 4, 0.8
# A block is the article's container if it exceeds this share of the total weight among its siblings.
_DOMINANT_SHARE = 0.6
_SECTION_SHARE = 0.15
_LINK_LIST_SHARE = 0.7
# Pages with the same headings and this many shared body characters are deduplicated in the host statistics.
_COPIED_CHARS = 200
_GRID_TAGS = frozenset(f"table caption thead tbody tfoot tr th td {TEXT}".split())
_BYLINE_TAGS = frozenset(f"div p header footer address {TEXT}".split())
# Weight multipliers relative to a page's unique plain text: values shared with other pages, repeated records
# such as comments, blocks with a boilerplate hint, and landmarks (blocks with a heading or main-content markup).
_SEEN_ELSEWHERE = 0.02
_RECORD = 0.2
_HINTED = 0.25
_LANDMARK = 4

_is_furniture = attrgetter("furniture")
_is_left_out = attrgetter("left_out")


def extract_page_features(source: str, host: str) -> dict:
    """Parse a page into its ``shape``, ``outline``, text ``runs`` and the text hashes to count (``texts``).

    ``texts`` also includes a hash of the host, so its count gives the host's number of pages.
    """
    page = parse(source)
    _unmark_article_parts(page)
    _collapse_boilerplate(page)
    runs = _runs(page)
    texts = [run.text for run in runs]
    shape, outline = pack(page, host)
    hashes = {key(host), *(run.text for run, text in zip(runs, texts) if text)}
    return {"shape": shape, "outline": outline, "runs": texts, "texts": list(hashes)}


class Page:
    """A page outline with its elements mapped to the ``slots`` of its host's wrapper.

    ``values`` maps each (slot, text) hash to the number of the host's articles containing it, and may omit counts
    of one. ``totals`` holds the per-slot sums of those articles' :meth:`tallies`.
    """

    def __init__(
        self,
        row: dict,
        values: dict[int, int] | None = None,
        totals: dict[int, dict] | None = None,
    ) -> None:
        self._host = row["host"]
        self._root = unpack(row["outline"])
        self._slots = {
            element: row["slots"][element.place] for element in self._root.walk()
        }
        self._repeats = row["repeats"]
        self._values = values
        self._totals = totals
        self._cleared = set()

    def lead(self, doc_freqs: dict[int, int]) -> list[int]:
        """Return the slots of the boilerplate-hinted blocks that enclose the highest-scoring prose.

        ``doc_freqs`` maps text hashes to page counts. Text shared by most pages only breaks ties. Inside a hinted
        block, a single paragraph with no heading or main-content markup does not qualify.
        """
        freq_threshold = max(2, _FIXED_SHARE * doc_freqs.get(key(self._host), 1))
        parents = {self._root: None}
        flags = {None: (False, False, False, False)}
        scores = {}
        for block in self._root.walk(
            lambda node: node.furniture
            or node.tag in PROSE_TAGS
            or self._is_signed(node)
        ):
            parents |= dict.fromkeys(block.children, block)
            prose = [child for child in block.children if child.tag in PROSE_TAGS]
            hinted, repeated, in_content, has_heading = flags[parents[block]]
            in_content = block.announces_content or (in_content and not block.hinted)
            has_heading = any(child.tag in HEADING_TAGS for child in prose) or (
                has_heading and not block.hinted
            )
            hinted = hinted or block.hinted
            repeated = repeated or self._repeats[block.place]
            flags[block] = hinted, repeated, in_content, has_heading
            body = [
                run
                for child in prose
                if child.tag not in HEADING_TAGS
                for run in _content_runs(child)
            ]
            if body and (not hinted or in_content or has_heading or len(prose) > 1):
                factor = (
                    _HINTED**hinted
                    * _RECORD**repeated
                    * _LANDMARK ** (in_content + has_heading)
                )
                content_chars = _count_non_link_chars(
                    run for run in body if doc_freqs.get(run.text, 1) < freq_threshold
                )
                has_headline = in_content and any(child.tag == "h1" for child in prose)
                is_article = (
                    (has_headline or block.tag == "article")
                    and content_chars > 0
                    and not (hinted or repeated)
                )
                scores[block] = (
                    is_article,
                    factor * content_chars,
                    factor * _count_non_link_chars(body),
                )
        block, hinted_slots = max(scores, key=scores.get, default=None), []
        while block:
            hinted_slots += [self._slots[block]] * block.hinted
            block = parents[block]
        return hinted_slots

    def clear(self, slots: Iterable[int]) -> "Page":
        """Clear the boilerplate hint on the blocks in these slots so they are treated as layout."""
        self._cleared = set(slots)
        for element, slot in self._slots.items():
            element.hinted &= slot not in self._cleared
        return self

    def marks(self, doc_freqs: dict[int, int]) -> list[int]:
        """Hashes of which exact and near copies of an article share at least one. ``texts`` has counts of pages.

        Copies agree in their longest text of their own, or in their headings if an announced headline is among
        them, or in their headings and in a good part of their body. Without headings, the body's first run is one.
        """
        runs = _content_runs(self._root)
        freq_threshold = _FIXED_SHARE * doc_freqs.get(key(self._host), 1)
        longest = _longest_run(
            run for run in runs if doc_freqs.get(run.text, 1) < freq_threshold
        )
        fingerprints = [key(self._host, "longest", longest and longest.text)]

        heading_runs = _runs_in(HEADING_TAGS, self._slots)
        heading_hashes = [
            run.text for run in self._counted_runs(_is_left_out) if run in heading_runs
        ]
        if self._announced.intersection(self._headlines, runs):
            fingerprints.append(key(self._host, "headings", *heading_hashes))

        body = [run for run in runs if self._slots[run] == self._slots.get(longest)]
        if body and not heading_hashes:
            heading_hashes = [body.pop(0).text]
        shared_runs = [run for run in body if doc_freqs.get(run.text, 1) > 1]
        shared_chars = sum(run.chars for run in shared_runs)
        if shared_chars >= _COPIED_CHARS or 2 * shared_chars > sum(
            run.chars for run in body
        ):
            fingerprints.append(
                key(self._host, "body", _longest_run(shared_runs).text, *heading_hashes)
            )
        return fingerprints

    def shared_values(self, doc_freqs: dict[int, int]) -> list[int]:
        """Return the distinct (slot, text) hashes whose text also appears on another page."""
        return list(
            {
                self._value(run)
                for run in self._counted_runs(_is_furniture)
                if doc_freqs.get(run.text, 1) > 1
            }
        )

    def tallies(self) -> dict[int, dict]:
        """Return this page's contribution to each slot's ``pages``, distinct ``values``, ``weight`` and ``leads``."""
        slot_stats = {
            slot: {
                "pages": 1,
                "values": 0.0,
                "weight": 0.0,
                "leads": int(slot in self._cleared),
            }
            for slot in set(self._slots.values())
        }
        for run in {
            self._value(run): run for run in self._counted_runs(_is_left_out)
        }.values():
            slot_stats[self._slots[run]]["values"] += 1 / self._count(run)
        weights = {}
        for element in reversed(self._root.walk(_is_left_out)):
            weights[element] = self._weigh(element, weights)
            # Round to a multiple of 1/1024 so the floating-point sum does not depend on aggregation order.
            slot_stats[self._slots[element]]["weight"] += (
                round(weights[element] * 1024) / 1024
            )
        return slot_stats

    def kept_runs(self) -> list[int]:
        """Return the indices of the text runs that make up the article.

        A boilerplate-hinted slot is treated as layout if it holds the highest-scoring prose on at least half of its
        pages. Repeated blocks with a byline are dropped as comments, unless only headings would remain.
        """
        self.clear(
            slot
            for slot, total in self._totals.items()
            if 2 * total["leads"] >= total["pages"]
        )
        blocks = self._with_headline(self._article())
        elements = [element for block in blocks for element in block.walk()]
        runs = [
            run for block in blocks for run in _content_runs(block, self._is_signed)
        ]
        if _runs_in(HEADING_TAGS, self._slots).issuperset(runs):
            runs = [run for block in blocks for run in _content_runs(block)]
        content_chars = Counter()
        template_chars = Counter()
        template_runs = set(filter(self._is_fixed, runs))
        for run in runs:
            (template_chars if run in template_runs else content_chars)[
                self._slots[run]
            ] += run.chars
        # If even the slot with the most text is mostly template, these pages are near duplicates of one article.
        body_slot = max(
            content_chars + template_chars,
            key=(content_chars + template_chars).get,
            default=None,
        )
        duplicate_slot = (
            body_slot
            if template_chars[body_slot] > content_chars[body_slot]
            and (content_chars[body_slot] or not content_chars)
            else None
        )
        selected = {
            run
            for run in runs
            if self._slots[run] == duplicate_slot or run not in template_runs
        }
        selected = _include_subheadings(
            elements, _include_whole_lists_and_tables(elements, selected)
        )
        run_indices = {
            run: index
            for index, run in enumerate(
                node for node in self._slots if node.tag == TEXT
            )
        }
        return [run_indices[run] for run in runs if run in selected]

    @cached_property
    def _headlines(self) -> set[Element]:
        return _runs_in(("h1",), self._slots)

    @cached_property
    def _announced(self) -> set[Element]:
        """The runs of headlines (at any depth) and direct child paragraphs in blocks marked as main content."""
        paragraph_runs, content_nodes = set(), set()
        for block in (element for element in self._slots if element.announces_content):
            paragraph_runs |= _runs_in(("p",), block.children)
            if block not in content_nodes:
                content_nodes.update(block.walk())
        return paragraph_runs | (self._headlines & content_nodes)

    def _counted_runs(self, skip: Callable[[Element], bool]) -> list[Element]:
        """Return the candidate article runs: every run that is not skipped, plus all headlines."""
        candidates = self._headlines.union(self._root.walk(skip))
        return [run for run in self._slots if run.tag == TEXT and run in candidates]

    def _value(self, run: Element) -> int:
        return self._slots[run] ^ run.text

    def _count(self, run: Element) -> int:
        return self._values.get(self._value(run), 1)

    def _total(self, element: Element) -> tuple[int, int, float]:
        """Return the page count, distinct value count and mean weight of the element's slot."""
        total = self._totals.get(self._slots[element])
        return (
            (total["pages"], round(total["values"]), total["weight"] / total["pages"])
            if total
            else (0, 0, 0)
        )

    def _is_fixed(self, run: Element) -> bool:
        num_pages, num_values, _ = self._total(run)
        count = self._count(run)
        is_rotating = (
            count > 1
            and num_pages >= _FIXED_PAGES * num_values
            and run not in self._announced
        )
        return is_rotating or count >= max(_FIXED_PAGES, _FIXED_SHARE * num_pages)

    def _is_signed(self, element: Element) -> bool:
        """Return whether the block repeats and starts with a comment-style byline (not a heading or plain ``p``)."""
        if (
            element.tag not in ("div", "article")
            or len(element.children) < 2
            or not self._repeats[element.place]
        ):
            return False
        first = element.children[0]
        last = element.children[-1]
        if (
            first.tag not in _BYLINE_TAGS
            or first.label == "p"
            or first.label == last.label != "div"
        ):
            return False
        return all(node.tag not in HEADING_TAGS for node in first.walk())

    def _weigh(self, element: Element, weights: dict[Element, float]) -> float:
        """Compute the element's content weight. The boost from nested landmarks is capped at three levels."""
        if element.tag == TEXT:
            return (element.chars - element.link_chars) * (
                _SEEN_ELSEWHERE if self._count(element) > 1 else 1
            )
        weight = sum(weights.get(child, 0) for child in element.children)
        if (
            self._repeats[element.place]
            and element.tag not in PROSE_TAGS
            and len(element.children) > 1
        ):
            return weight * (_SEEN_ELSEWHERE if self._is_signed(element) else _RECORD)
        if element.announces_content or any(
            child.tag == "h1" for child in element.children
        ):
            return min(weight * _LANDMARK, element.chars * _LANDMARK**3)
        return weight

    def _article(self) -> list[Element]:
        """Find the article's blocks by descending into the dominant container, or the only one marked as the article.

        A headline before the container is included, along with its prose. If siblings with the same label also have
        enough weight, they are treated as the article's sections and the descent stops.
        """
        element, intro = self._root, []
        while True:
            blocks = [child for child in element.children if not child.left_out]
            if element.tag == "article" or not blocks:
                return intro + blocks
            weights = {self._slots[block]: self._total(block)[2] for block in blocks}
            semantic_blocks = (
                [block for block in blocks if self._is_declared(block)]
                if len(blocks) > 1
                else []
            )
            best = max(
                semantic_blocks or blocks, key=lambda block: weights[self._slots[block]]
            )
            best_weight = weights[self._slots[best]]
            is_ambiguous = len(
                semantic_blocks
            ) != 1 and best_weight <= _DOMINANT_SHARE * sum(weights.values())
            if (
                is_ambiguous
                or best.tag in PROSE_TAGS
                or _is_data_table(best)
                or self._is_signed(best)
            ):
                return intro + blocks
            candidates = (block for block in blocks if block.label == best.label)
            sections = [
                block
                for block in candidates
                if weights[self._slots[block]] >= _SECTION_SHARE * best_weight
            ]
            preceding = blocks[: blocks.index(sections[0])]
            headline_index = next(
                (i for i, block in enumerate(preceding) if block.tag in ("h1", "h2")),
                len(preceding),
            )
            intro += [
                block for block in preceding[headline_index:] if block.tag in PROSE_TAGS
            ]
            if len(sections) > 1:
                return intro + sections
            element = best

    def _is_declared(self, block: Element) -> bool:
        """Return whether the block is a ``main``, or a non-repeating ``article`` with a headline and paragraphs."""
        if block.tag != "article" or self._repeats[block.place]:
            return block.tag == "main"
        return {"h1", "p"} <= {node.tag for node in block.walk(_is_left_out)}

    def _with_headline(self, blocks: list[Element]) -> list[Element]:
        """Prepend the nearest preceding ``h1`` to an article that has none, if that slot's text varies across pages.

        A host's only article has nothing to compare against. It takes the headline if it is in a main-content block,
        or if it is outside boilerplate and the article does not start with a heading.
        """
        if not blocks or any(
            element.tag == "h1" for block in blocks for element in block.walk()
        ):
            return blocks
        preceding = takewhile(lambda element: element is not blocks[0], self._slots)
        headlines = [element for element in preceding if element.tag == "h1"]
        runs = [run for headline in headlines[-1:] for run in _runs(headline)]
        candidates = self._announced.union(
            () if blocks[0].tag in HEADING_TAGS else _content_runs(self._root)
        )
        selected = [
            run
            for run in runs
            if self._total(run)[1] > 1 or (run in candidates and self._count(run) == 1)
        ]
        return selected + blocks


def _unmark_article_parts(page: Element) -> None:
    """Clear false-positive boilerplate flags on an article's header and sections.

    The header retains only its headline. The id of a section with a heading, such as "discussion", is just an anchor.
    """
    containers = {page: ""}
    for element in page.walk(lambda node: node.tag in PROSE_TAGS):
        container = containers[element]
        tags = [child.tag for child in element.children]
        containers |= dict.fromkeys(
            element.children,
            element.tag if element.tag in ("article", "main") else container,
        )
        headline_tag = "h2" if container == "article" and "h1" not in tags else "h1"
        if (
            element.left_out
            and container
            and headline_tag in tags
            and "header" in element.label
        ):
            element.furniture = element.hinted = False
            for child in element.children:
                child.furniture = child.tag != headline_tag
        for child in element.children:
            if child.hinted_by_id and (
                containers[child] == "article"
                or child.tag == "section"
                and "h1" in tags
            ):
                first, *rest = (node.tag for node in child.children)
                child.hinted = not (
                    child.tag in ("div", "section")
                    and first in SUBHEADING_TAGS
                    and "p" in rest
                )


def _collapse_boilerplate(page: Element) -> None:
    """Replace the contents of each boilerplate block with a single empty run, unless it contains a headline."""
    for element in page.walk(_is_furniture):
        for child in element.children:
            if (
                child.furniture
                and child.children
                and all(node.tag != "h1" for node in child.walk())
            ):
                child.children = [Element(TEXT, link_chars=child.link_chars)]
                child.children[0].chars = child.chars


def _runs(
    element: Element, skip: Callable[[Element], bool] | None = None
) -> list[Element]:
    return [node for node in element.walk(skip) if node.tag == TEXT]


def _runs_in(tags: Container[str], elements: Iterable[Element]) -> set[Element]:
    return {
        run for element in elements if element.tag in tags for run in element.children
    }


def _content_runs(
    element: Element, skip: Callable[[Element], bool] | None = None
) -> list[Element]:
    """Return the text runs outside boilerplate and link lists."""

    def is_skipped(node: Element) -> bool:
        return (
            node.left_out
            or (node.link_chars > 0 and _is_link_list(node))
            or (skip is not None and skip(node))
        )

    return _runs(element, is_skipped)


def _is_link_list(element: Element) -> bool:
    """Return whether a list or container has high link density and no link-free paragraph outside its lists."""
    is_container = element.tag in ("ul", "ol") or element.tag not in PROSE_TAGS
    if not is_container or element.link_chars <= _LINK_LIST_SHARE * element.chars:
        return False
    non_list_nodes = element.walk(
        lambda node: node.left_out or node.tag in ("ul", "ol")
    )
    return not any(node.tag == "p" and not node.link_chars for node in non_list_nodes)


def _count_non_link_chars(runs: Iterable[Element]) -> int:
    return sum(run.chars - run.link_chars for run in runs)


def _longest_run(runs: Iterable[Element]) -> Element | None:
    return max(runs, key=lambda run: (run.chars, run.text), default=None)


def _is_data_table(element: Element) -> bool:
    """Return whether the element is a data table, with multiple rows of several plain cells, and not a layout table."""
    if element.tag != "table" or any(
        node.tag not in _GRID_TAGS for node in element.walk()
    ):
        return False
    return (
        sum(node.tag == "tr" and len(node.children) > 1 for node in element.walk()) > 1
    )


def _include_whole_lists_and_tables(
    elements: list[Element], selected: set[Element]
) -> set[Element]:
    """Include any partly selected list or data table in full, even if its headers or values recur across pages."""
    expanded, visited = set(selected), set()
    for element in elements:
        if element not in visited and (
            element.tag in ("ul", "ol", "dl") or _is_data_table(element)
        ):
            visited |= (subtree := set(element.walk()))
            expanded |= set() if subtree.isdisjoint(selected) else subtree
    return expanded


def _include_subheadings(
    elements: list[Element], selected: set[Element]
) -> set[Element]:
    """Keep or drop subheadings based on whether the content below them is selected.

    A subheading common to many articles, such as "Results", is kept between selected runs. A trailing subheading
    is dropped if the content below it was excluded.
    """
    runs = [element for element in elements if element.tag == TEXT]
    subheadings = _runs_in(SUBHEADING_TAGS, elements)
    selected_indices = [i for i, run in enumerate(runs) if run in selected]
    end = max(
        (i + 1 for i in selected_indices if runs[i] not in subheadings), default=0
    )
    if not end:
        return selected
    result = set(selected) if runs[-1] in selected else selected.difference(runs[end:])
    for next_run, run in pairwise(reversed(runs[selected_indices[0] : end])):
        if run in subheadings and next_run in result:
            result.add(run)
    return result

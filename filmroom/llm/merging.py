"""Vectorised byte-pair encoding (BPE) merges over batches of words."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pandas as pd

from filmroom.llm import ragged

NO_MERGE_RANK = 1 << 22
WINDOW_SYMBOLS = 128

_PLACE_BITS = 32


class MergeTable:
    """BPE rules ``(left, right, rank, result)`` over symbol ids. The lowest rank merges first, the leftmost on a tie."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]) -> None:
        left, right, rank, result = np.array(rules, np.int32).reshape(-1, 4).T
        self._pairs = pd.Index(_pair_keys(left, right))
        self._ranks = np.append(rank, np.int64(NO_MERGE_RANK))
        self._results = np.append(result, np.int32(-1))
        # Group symbols into classes by their first and by their last base symbol. The final class covers ids with no rule.
        size = np.max([left, right, result], initial=0) + 2
        self._heads = _classes(size, result, left)
        self._tails = _classes(size, result, right)
        self._joints = pd.Index(
            np.unique(_pair_keys(self._tails[left], self._heads[right]))
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE_RANK`` if no rule applies."""
        return self._ranks[self._rules(left, right)]

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to each word, and return the resulting tokens with their word offsets.

        Words are split at boundaries that no token can span, and all parts are processed together, one merge each
        per pass. This is quadratic in part length, so long parts are merged in windows, then again in windows that
        straddle the first ones. A token sequence is a word's encoding if each adjacent pair is the encoding of its
        own symbols, so the second result is exact if both agree around its window boundaries. They disagree on long
        runs of one pattern, where each merge depends on the previous one; those parts fall back to sequential windows.
        """
        symbols = symbols.astype(np.int32, copy=False)
        bounds = self._part_offsets(symbols, offsets)
        merged = symbols.copy()
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        window_counts = -(-lengths // WINDOW_SYMBOLS)
        part_ids = ragged.owners(window_counts)
        window_indices = ragged.positions(np.zeros_like(window_counts), window_counts)
        window_starts, window_ends = (
            starts[part_ids]
            + lengths[part_ids] * (window_indices + shift) // window_counts[part_ids]
            for shift in (0, 1)
        )
        self._merge_in_lockstep(merged, window_starts, window_ends - window_starts)
        failed_parts = self._merge_across(
            merged,
            symbols,
            *(
                values[window_counts[part_ids] > 1]
                for values in (part_ids, window_starts, window_ends)
            ),
        )
        self._merge_from_the_left(
            merged, symbols, map(slice, bounds[failed_parts], bounds[failed_parts + 1])
        )
        is_token = merged >= 0
        return merged[is_token], ragged.lengths_to_offsets(is_token)[offsets]

    def _part_offsets(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets plus the boundaries within words that no sequence of merges can cross."""
        boundary_keys = _pair_keys(
            self._tails.take(symbols[:-1], mode="clip"),
            self._heads.take(symbols[1:], mode="clip"),
        )
        is_part_start = np.ones(len(symbols) + 1, bool)
        is_part_start[1:-1] = self._joints.get_indexer(boundary_keys) < 0
        is_part_start[offsets] = True
        return np.flatnonzero(is_part_start)

    def _merge_across(
        self,
        merged: np.ndarray,
        symbols: np.ndarray,
        part_ids: np.ndarray,
        window_starts: np.ndarray,
        window_ends: np.ndarray,
    ) -> np.ndarray:
        """Re-merge between the middle tokens of adjacent windows, and return the parts where the two passes disagree."""
        positions = ragged.positions(window_starts, window_ends - window_starts)
        token_starts = positions[merged[positions] >= 0]
        middle_indices = (
            np.searchsorted(token_starts, (window_starts + window_ends) // 2, "right")
            - 1
        )
        boundaries = token_starts[np.stack([middle_indices - 1, middle_indices])]
        expected, merged[positions] = merged[boundaries], symbols[positions]
        is_first_window = ragged.run_start_mask(part_ids)
        starts, stops = (
            np.sort(np.append(edges, boundaries[1]))
            for edges in (
                window_starts[is_first_window],
                window_ends[np.roll(is_first_window, -1)],
            )
        )
        self._merge_in_lockstep(
            merged, starts[starts < stops], (stops - starts)[starts < stops]
        )
        return np.unique(
            part_ids[
                (boundaries[1] == window_starts)
                | (merged[boundaries] != expected).any(axis=0)
            ]
        )

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left, right))

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, marking consumed symbols with -1. ``active`` holds the symbol positions of unfinished words."""
        active = ragged.positions(starts, lengths)
        rule_ids = self._rules(symbols[active], symbols[np.roll(active, -1)])
        rule_ids[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            word_starts = ragged.lengths_to_offsets(lengths)[:-1]
            best_merges = np.minimum.reduceat(
                self._ranks[rule_ids] << _PLACE_BITS | np.arange(len(active)),
                word_starts,
            )
            can_merge = best_merges >> _PLACE_BITS < NO_MERGE_RANK
            merge_indices = best_merges[can_merge] & ((1 << _PLACE_BITS) - 1)
            offsets_in_word = merge_indices - word_starts[can_merge]
            symbols[active[merge_indices]] = self._results[rule_ids[merge_indices]]
            symbols[active[merge_indices + 1]] = -1

            rule_ids[merge_indices] = -1
            with_previous = merge_indices[offsets_in_word > 0]
            with_next = merge_indices[offsets_in_word + 2 < lengths[can_merge]]
            rule_ids[with_previous - 1] = self._rules(
                symbols[active[with_previous - 1]], symbols[active[with_previous]]
            )
            rule_ids[with_next] = self._rules(
                symbols[active[with_next]], symbols[active[with_next + 2]]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_indices + 1] = False
            active = active[keep_mask]
            rule_ids = rule_ids[keep_mask]
            lengths = lengths[can_merge] - 1

    def _merge_from_the_left(
        self, merged: np.ndarray, symbols: np.ndarray, parts: Iterable[slice]
    ) -> None:
        """Merge each part's windows sequentially. Repeating patterns have few distinct windows, so results are cached."""
        cache = {}
        encoders = [
            _encode_incrementally(merged[part], symbols[part], cache) for part in parts
        ]
        while pending := {
            encoder: window for encoder in encoders if (window := next(encoder, None))
        }:
            encoders, windows = list(pending), list(set(pending.values()))
            batch = np.frombuffer(b"".join(windows), symbols.dtype).copy()
            offsets = ragged.lengths_to_offsets(
                [len(window) // symbols.itemsize for window in windows]
            )
            self._merge_in_lockstep(batch, offsets[:-1], np.diff(offsets))
            cache.update(zip(windows, np.split(batch, offsets[1:-1])))


def _encode_incrementally(
    merged: np.ndarray, symbols: np.ndarray, cache: Mapping[bytes, np.ndarray]
) -> Iterator[bytes]:
    """Encode successively longer prefixes of a word into ``merged``, yielding each window missing from ``cache``.

    Each window starts a few tokens back. If its first token is unchanged, so are all earlier ones; otherwise the
    window backtracks further.
    """
    token_starts = [0]
    for end in range(WINDOW_SYMBOLS, len(symbols) + WINDOW_SYMBOLS, WINDOW_SYMBOLS):
        for attempt in count(1):
            n_retained = max(len(token_starts) - 2**attempt, 0)
            start = token_starts[n_retained]
            if (window := symbols[start:end].tobytes()) not in cache:
                yield window
            if start == 0 or cache[window][0] == merged[start]:
                break
        merged[start:end] = cache[window]
        token_starts[n_retained:] = (
            start + np.flatnonzero(cache[window] >= 0)
        ).tolist()


def _classes(size: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Label ``size`` symbols with the smallest id in their connected component, given ``sources``-``targets`` edges."""
    labels = np.arange(size)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        np.minimum.at(labels, targets, labels[sources])
    return labels


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right

"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays."""

from itertools import pairwise

import numpy as np

from filmroom.llm import ragged

_COMPARISON_BATCH_SIZE = 1 << 16

# One vectorised step costs about as much as inserting this many suffixes in a Python loop.
_WORTH_A_STEP = 500


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, in linear time. The last symbol must be the only 0."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    run_offsets = ragged.run_offsets(symbols)
    run_symbols = symbols[run_offsets[:-1]]
    is_s_type = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_offsets)
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    partially_sorted = _induce(symbols, is_s_type, lms_positions)
    substring_order = (np.cumsum(is_lms) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    ranks = _name_substrings(symbols, lms_positions, substring_order)
    suffix_order = (
        substring_order if ranks.max() == len(ranks) - 1 else suffix_array(ranks)
    )
    return _induce(symbols, is_s_type, lms_positions[suffix_order])


def permuted_lcp(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the length of each suffix's longest common prefix (LCP) with its sorted predecessor.

    If both suffixes are preceded by the same symbol, the LCP is the previous value minus one. Only the remaining,
    irreducible values need direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    positions = np.arange(len(symbols))
    match_ends = positions.copy()
    pending = np.flatnonzero(
        (symbols[positions - 1] != symbols[predecessors - 1])
        & (symbols == symbols[predecessors])
    )
    while len(pending):
        indices = match_ends[pending, None] + np.arange(
            min(max(4, _COMPARISON_BATCH_SIZE // len(pending)), len(symbols))
        )
        predecessor_indices = indices + (predecessors[pending] - pending)[:, None]
        mismatches = symbols.take(indices, mode="clip") != symbols.take(
            predecessor_indices, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_ends[pending] += np.where(
            has_mismatch, mismatches.argmax(axis=1), indices.shape[1]
        )
        pending = pending[~has_mismatch]
    return np.maximum.accumulate(match_ends) - positions


def _induce(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at the ends of their buckets, then induce L-type suffixes forwards and S-type backwards."""
    bounds = ragged.lengths_to_offsets(np.bincount(symbols))
    lms_counts = np.bincount(symbols[lms_positions], minlength=len(bounds) - 1)
    # Empty slots hold 0, which is safe because suffix 0 has no predecessor to induce.
    suffixes = np.zeros(len(symbols), np.int32)
    suffixes[ragged.positions(bounds[1:] - lms_counts, lms_counts)] = lms_positions[
        np.argsort(symbols[lms_positions], kind="stable")
    ]
    # A bucket needs one vectorised step per symbol of its longest run.
    run_offsets = ragged.run_offsets(symbols)
    bucket_steps = np.zeros(len(lms_counts), np.int64)
    np.maximum.at(bucket_steps, symbols[run_offsets[:-1]], np.diff(run_offsets) + 1)
    scan = (
        _scan_by_bucket
        if bucket_steps.sum() * _WORTH_A_STEP < len(symbols)
        else _scan_by_suffix
    )
    scan(suffixes, np.roll(symbols * ~is_s_type, 1), bounds)
    # Run the backward pass as a forward scan of the reversed array, with the buckets renumbered to match.
    reversed_buckets = (len(lms_counts) - symbols) * (is_s_type & (symbols > 0))
    scan(
        suffixes[::-1],
        np.roll(reversed_buckets, 1),
        np.append(0, len(symbols) - bounds[::-1]),
    )
    return suffixes


def _scan_by_suffix(
    suffixes: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> None:
    """Insert each suffix's predecessor into the next free slot of bucket ``bucket_before[suffix]``, unless that is 0."""
    slots = suffixes.data
    buckets = bucket_before.data
    next_free = bounds.tolist()
    for suffix in slots:
        if bucket := buckets[suffix]:
            slot = next_free[bucket]
            slots[slot] = suffix - 1
            next_free[bucket] = slot + 1


def _scan_by_bucket(
    suffixes: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> None:
    """Vectorised :func:`_scan_by_suffix` for a few large buckets: process a bucket's current entries in one step."""
    next_free = bounds.copy()
    for bucket, (start, end) in enumerate(pairwise(bounds.tolist())):
        while start < end:
            stop = next_free[bucket] if start < next_free[bucket] else end
            sources = suffixes[start:stop]
            targets = bucket_before[sources]
            order = targets.argsort(kind="stable")[
                len(targets) - np.count_nonzero(targets) :
            ]
            run_offsets = ragged.run_offsets(targets[order])
            unique_targets = targets[order[run_offsets[:-1]]]
            counts = np.diff(run_offsets)
            suffixes[ragged.positions(next_free[unique_targets], counts)] = (
                sources[order] - 1
            )
            next_free[unique_targets] += counts
            start = stop


def _name_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left, right = (
        symbols[ragged.positions(starts[same_length + shift], lengths[same_length])]
        for shift in (0, 1)
    )
    differs = np.ones(len(order) - 1, bool)
    differs[same_length] = (
        ragged.totals(left != right, ragged.lengths_to_offsets(lengths[same_length]))
        > 0
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = ragged.lengths_to_offsets(differs)
    return ranks

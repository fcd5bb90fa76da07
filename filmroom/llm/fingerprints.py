"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding window of bytes is ranked by how rare its entropy is in the corpus. A window that is the rarest in
many overlapping neighbourhoods is selected as a feature. Features are inserted into a sequence of small Bloom
filters in text order, and similarity measures how many more bits two texts' filters share than expected by chance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.llm import ragged
from filmroom.llm.frames import (
    limit_arrow_batch_size,
    sanitize_text,
    with_arrow_columns,
)
from filmroom.operators.sizing import MEGABYTE, repartition_if_small

ENTROPY_LEVELS = 1001
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160

_BITS_PER_FEATURE = 5
_ADDRESS_BITS = 11
_FILTER_BITS = 8 * FILTER_BYTES
_NOISE_DEVIATIONS = 3
_PADDING = 0xFF
_CACHED_BYTES = 128 << 10


@dataclass(frozen=True)
class Fingerprinter:
    """Fitted model that fingerprints texts. Reuse it for new data: only digests from the same model are comparable.

    ``precedence`` ranks the entropy levels of ``window``-byte windows, with 0 for the rarest.
    """

    window: int
    precedence: tuple[int, ...]

    def digests(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated Bloom filters of each text."""
        return pa.concat_arrays(
            [self._digest(*chunk) for chunk in _padded_chunks(texts, self.window)]
        )

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return starts of windows that are rarest in at least a quarter of their neighbourhoods; one or more per text."""
        width = self.window
        ranks = np.array([*self.precedence, ENTROPY_LEVELS]) << 32
        levels = np.pad(
            entropy_levels(data, offsets, width),
            (width - 1, 0),
            constant_values=ENTROPY_LEVELS,
        )
        minima = ragged.sliding_min(ranks.take(levels) | np.arange(len(levels)), width)
        runs = ragged.run_offsets(minima)
        selected = minima[runs[:-1][np.diff(runs) >= width // 4]]
        return (selected & 0xFFFFFFFF) - (width - 1)

    def _digest(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        starts = self.features(data, offsets)
        counts = np.diff(np.searchsorted(starts, offsets))
        filter_offsets = ragged.lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
        filter_ids = (
            ragged.positions(filter_offsets[:-1] * FEATURES_PER_FILTER, counts)
            // FEATURES_PER_FILTER
        )
        hashes = ragged.window_hashes(data, starts, self.window).view(np.int64)
        bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
        for probe in range(_BITS_PER_FEATURE):
            bits[
                filter_ids, (hashes >> (probe * _ADDRESS_BITS)) & (_FILTER_BITS - 1)
            ] = True
        return ragged.pack(np.packbits(bits), filter_offsets * FILTER_BYTES)


def entropy_levels(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the window entropy at each byte in thousandths of the maximum, or ``ENTROPY_LEVELS`` past a text's end.

    Sliding the window changes only two byte counts, so the sum of ``count * log(count)`` is a running total.
    Integer arithmetic keeps a window's level independent of the preceding data.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, width):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    counts = np.arange(width + 1)
    entropy_terms = counts * np.log(np.maximum(counts, 1)) / (width * np.log(width))
    increments = np.diff(np.rint(entropy_terms * ((ENTROPY_LEVELS - 1) << 16))).astype(
        np.int32
    )
    deltas = increments.take(matches_before)
    deltas[width:] -= increments.take(matches_after[:-width])
    levels = np.roll(
        ENTROPY_LEVELS - 1 - (np.cumsum(deltas, dtype=np.int32) >> 16), 1 - width
    )
    levels[offsets[1:, None] - np.arange(1, width)] = ENTROPY_LEVELS
    return levels


def fingerprint_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return, for each pair of digests, the fraction of set bits matched in the other digest, corrected for chance.

    A moved passage can span two filters in the other digest, so each filter uses its best two consecutive matches.
    """
    (left_filters, left_offsets, left_bits), (
        right_filters,
        right_offsets,
        right_bits,
    ) = _unpack_bloom_filters(left), _unpack_bloom_filters(right)
    left_best, (right_best, prev_overlap) = np.zeros(len(left_filters)), np.zeros(
        (2, len(right_filters))
    )
    left_counts = np.diff(left_offsets)
    pair_ids = ragged.owners(np.diff(right_offsets))
    for position in range(left_counts.max(initial=0)):
        right_idx = np.flatnonzero(left_counts[pair_ids] > position)
        left_idx = left_offsets[pair_ids[right_idx]] + position
        expected = left_bits[left_idx] * right_bits[right_idx] / _FILTER_BITS
        max_overlap = np.minimum(left_bits[left_idx], right_bits[right_idx])
        excess = (
            np.bitwise_count(left_filters[left_idx] & right_filters[right_idx]).sum(
                axis=1
            )
            - expected
        )
        is_significant = excess > _NOISE_DEVIATIONS * np.sqrt(expected)
        overlap = max_overlap * np.divide(
            excess,
            max_overlap - expected,
            out=np.zeros(len(left_idx)),
            where=is_significant,
        )
        np.maximum.at(
            left_best,
            left_idx,
            overlap + np.roll(overlap, 1) * ~ragged.run_start_mask(left_idx),
        )
        np.maximum.at(right_best, right_idx, overlap + prev_overlap[right_idx])
        prev_overlap[right_idx] = overlap
    pair_ids = np.append(ragged.owners(left_counts), pair_ids)
    bits = np.append(left_bits, right_bits)
    matched_bits = np.bincount(
        pair_ids, np.minimum(np.append(left_best, right_best), bits), len(left)
    )
    return matched_bits / np.maximum(np.bincount(pair_ids, bits, len(left)), 1)


def fit_fingerprinter(docs: DataFrame, window: int = 16) -> Fingerprinter:
    """Rank entropy levels by their frequency across all windows of every ``text``. Each task emits one histogram.

    Two texts need a common passage of two or three windows to share a feature. The default suits single
    sentences; a wider window produces smaller fingerprints.
    """
    if not 8 <= window <= 256:
        raise ValueError("the window must have 8 to 256 bytes")

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
        for batch in batches:
            for chunk in _padded_chunks(batch.column(0), window):
                counts += np.bincount(
                    entropy_levels(*chunk, window), minlength=len(counts)
                )
        yield pa.record_batch(
            {"level": np.arange(ENTROPY_LEVELS), "windows": counts[:-1]}
        )

    texts = limit_arrow_batch_size(repartition_if_small(docs.select(sanitize_text())))
    partial_counts = texts.mapInArrow(build_histogram, "level bigint, windows bigint")
    counts = dict(partial_counts.groupBy("level").sum("windows").collect())
    rarest_first = np.argsort(
        [counts.get(level, 0) for level in range(ENTROPY_LEVELS)], kind="stable"
    )
    return Fingerprinter(window, tuple(np.argsort(rarest_first).tolist()))


def fingerprint(
    df: DataFrame, fingerprinter: Fingerprinter, compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``fingerprint``, the binary digest of the full ``text``, and compare it with other text columns of the row.

    Each column ``name`` in ``compare_cols`` adds ``name_fingerprint`` and ``near_name``, a similarity from 0 to 1.
    Identical texts have identical fingerprints and similarity 1. Null is treated as empty, and a text shorter than
    the window is a single feature. All rows, including duplicates, keep their other columns; existing output columns
    are replaced. Fingerprinting time is linear in text length. Comparison time is proportional to the product of
    both lengths, which comes to seconds for two 10 MB texts.
    """

    def compute_fingerprints(*columns: pa.Array) -> list:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        digests = fingerprinter.digests(encoded.dictionary).take(encoded.indices)
        n_rows = len(columns[0])
        text_digests, *other_digests = (
            digests.slice(i * n_rows, n_rows) for i in range(len(columns))
        )
        return [
            text_digests,
            *other_digests,
            *(fingerprint_similarity(text_digests, other) for other in other_digests),
        ]

    fields = ["fingerprint binary"]
    fields += [f"`{name}_fingerprint` binary" for name in compare_cols] + [
        f"`near_{name}` double" for name in compare_cols
    ]
    inputs = [sanitize_text(name) for name in ("text", *compare_cols)]
    return with_arrow_columns(
        df, inputs, compute_fingerprints, ", ".join(fields), 4 * MEGABYTE
    )


def compare_fingerprints(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add or replace ``likeness``, the similarity (0 to 1) of two fingerprint columns. It is 0 if either is null."""
    return with_arrow_columns(
        df,
        [F.col(left_col), F.col(right_col)],
        lambda *pair: [fingerprint_similarity(*pair)],
        "likeness double",
        MEGABYTE,
    )


def _padded_chunks(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the texts in chunks that fit the CPU cache, padding each text to at least one window."""
    lengths = pc.binary_length(texts).to_numpy()
    pad_lengths = np.maximum(width - lengths, 0)
    for chunk in ragged.slice_by_budget(lengths + pad_lengths, _CACHED_BYTES):
        data, offsets = ragged.unpack(texts[chunk])
        padded = np.insert(data, np.repeat(offsets[1:], pad_lengths[chunk]), _PADDING)
        yield padded, offsets + ragged.lengths_to_offsets(pad_lengths[chunk])


def _unpack_bloom_filters(
    digests: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one row of 64-bit words per filter, the row offsets of each digest, and each row's set-bit count."""
    data, offsets = ragged.unpack(digests)
    filters = data.view(np.uint64).reshape(-1, FILTER_BYTES // 8)
    return (
        filters,
        offsets // FILTER_BYTES,
        np.bitwise_count(filters).sum(axis=1, dtype=np.int64),
    )

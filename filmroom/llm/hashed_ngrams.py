"""Vectorized feature hashing of word n-grams, bucketed by CRC-32 checksum.

N-gram strings are never materialized. CRC-32 is affine in its initial value, so an n-gram's checksum can be derived
from the checksum of its (n-1)-gram prefix and the checksum and length of its last word.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filmroom.llm import ragged

# Byte lookup table that lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps delimiters to 0.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
)
_LOWERCASE_TABLE = np.frombuffer(_WORD_BYTES.lower(), np.uint8)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes all space-joined n-grams of up to ``longest`` words into a fixed number of ``buckets``."""

    longest: int = 3
    buckets: int = 10_000

    def within_lines(self, texts: pa.Array) -> list:
        """Return each text's word count and the packed bucket IDs of its single-line n-grams."""
        return self._packed(texts, crossing=False)

    def across_lines(self, texts: pa.Array) -> list:
        """Return word counts and packed bucket IDs for n-grams that span a newline, hashing only their words."""
        return self._packed(texts, crossing=True)

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a column into a flat array of bucket IDs and its row offsets."""
        data, offsets = ragged.unpack(packed)
        return data.view(self._bucket_type), offsets // self._bucket_type.itemsize

    @property
    def _bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def _packed(self, texts: pa.Array, crossing: bool) -> list:
        data, offsets = ragged.unpack(texts)
        normalized = _LOWERCASE_TABLE.take(data)
        starts, lengths = ragged.true_runs(normalized > 0, offsets)
        word_offsets = np.searchsorted(starts, offsets)
        text_ids = ragged.owners(np.diff(word_offsets))
        line_ends = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        line_ids = ragged.owners(np.diff(line_ends, prepend=0, append=len(starts)))

        # Row k of ngram_mask flags the words that start a selected (k+1)-gram.
        ngram_mask = np.zeros((self.longest, len(starts)), bool)
        word_mask = np.zeros(len(starts), bool)
        for k in range(min(self.longest, len(starts))):
            count = len(starts) - k
            ngram_mask[k, :count] = (text_ids[k:] == text_ids[:count]) & (
                (line_ids[k:] != line_ids[:count]) == crossing
            )
            for shift in range(k + 1):
                word_mask[shift : shift + count] |= ngram_mask[k, :count]

        word_bytes = (
            normalized[ragged.positions(starts[word_mask], lengths[word_mask])]
            if crossing
            else normalized[normalized > 0]
        )
        checksums = _ngram_checksums(
            word_bytes, ragged.lengths_to_offsets(lengths[word_mask]), self.longest
        )
        bucket_ids = (checksums.T[ngram_mask[:, word_mask].T] % self.buckets).astype(
            self._bucket_type
        )
        return [
            np.diff(word_offsets),
            ragged.pack(
                bucket_ids,
                ragged.lengths_to_offsets(ngram_mask.sum(axis=0))[word_offsets],
            ),
        ]


def _ngram_checksums(data: np.ndarray, offsets: np.ndarray, max_n: int) -> np.ndarray:
    """Return a matrix whose row k holds the checksum of the (k+1)-gram starting at each word, where one exists."""
    words = ragged.pack(data, offsets).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    lengths, length_codes = np.unique(
        np.diff(ragged.unpack(words.dictionary)[1]), return_inverse=True
    )
    tables = _checksum_shift_tables(lengths.tolist())
    table_offsets = 256 * length_codes[codes]

    checksums = np.zeros((max_n, len(codes)), "<u4")
    checksums[0] = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))[
        codes
    ]
    for k in range(1, min(max_n, len(codes))):
        checksums[k, :-k] = checksums[0, k:]
        for table, prefix_bytes in zip(
            tables, checksums[k - 1, :-k].view(np.uint8).reshape(-1, 4).T
        ):
            checksums[k, :-k] ^= table.take(table_offsets[k:] + prefix_bytes)
    return checksums


def _checksum_shift_tables(lengths: list[int]) -> np.ndarray:
    """Build lookup tables for combining a prefix's checksum with the next word's.

    Each entry is the XOR contribution of one prefix checksum byte, indexed by byte position, word length and value.
    """
    seeds = [0, *(1 << bit for bit in range(32))]
    zero_words = (b" " + bytes(length) for length in lengths)
    checksums = [
        [zlib.crc32(word[1:]), *(zlib.crc32(word, seed) for seed in seeds)]
        for word in zero_words
    ]
    word_crcs, spaced_crcs, *basis_crcs = (
        np.array(checksums, np.uint32).reshape(-1, len(seeds) + 1).T
    )
    tables = np.zeros((4, len(lengths), 256), np.uint32)
    for bit, bit_crcs in enumerate(basis_crcs):
        table, num_filled = tables[bit // 8], 1 << bit % 8
        table[:, num_filled : 2 * num_filled] = (
            table[:, :num_filled] ^ (bit_crcs ^ spaced_crcs)[:, None]
        )
    tables[0] ^= (spaced_crcs ^ word_crcs)[:, None]
    return tables

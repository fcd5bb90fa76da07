"""Compute word shingles for a block of texts, and their rarest-first prefixes for prefix filtering."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from filmroom.llm import ragged
from filmroom.llm.blocks import FeatureCounts

SIGNATURE_WORDS = 4
SIGNATURE_COLUMNS = [f"suffix_{word}" for word in range(SIGNATURE_WORDS)]

PROFILE_SCHEMA = f"""node bigint, digest binary, doc_id bigint, size bigint, shared array<bigint>,
    prefix array<struct<shingle: bigint, position: bigint, {", ".join(f"{name}: bigint" for name in SIGNATURE_COLUMNS)}>>"""


def shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, with their offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_ids = encoded.indices.to_numpy()
    is_non_empty = (vocabulary != b"")[token_ids]
    word_counts = ragged.totals(is_non_empty, tokens.offsets.to_numpy())

    # Zero-pad each text to complete short shingles and prevent shingles from spanning two texts.
    starts = ragged.lengths_to_offsets(word_counts + shingle_words)
    word_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes[ragged.positions(starts[:-1], word_counts)] = vocabulary_hashes[
        token_ids[is_non_empty]
    ]
    window_hashes = word_hashes[: starts[-1]]
    for step in range(1, shingle_words):
        window_hashes = (
            ragged.splitmix64(window_hashes) ^ word_hashes[step : step + starts[-1]]
        )

    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    hashes = window_hashes[ragged.positions(starts[:-1], n_shingles)]
    offsets = ragged.lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.append(ragged.run_start_mask(hashes), True)
    is_first_occurrence[offsets] = True
    return (
        hashes[is_first_occurrence[:-1]],
        ragged.lengths_to_offsets(is_first_occurrence)[offsets],
    )


def build_profiles(
    block: pa.Table,
    feature_counts: FeatureCounts,
    shingle_words: int,
    threshold: Fraction,
) -> pa.Table:
    """Build one ``PROFILE_SCHEMA`` row per text, with its shingle set size and the shingles it may share with others.

    Shingles are sorted by corpus frequency, then by hash. Singletons sort first and cannot match another text, so
    only their count matters. ``shared`` holds the remaining shingles, and ``prefix`` the subset within the first
    ``size - ceil(threshold * size) + 1``. Both are empty if no prefix shingle is shared, which is the common case.
    """
    hashes, offsets = shingle_sets(block["text"], shingle_words)
    sizes, (frequencies, _) = np.diff(offsets), feature_counts.of(hashes)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = ragged.totals(frequencies > 1, offsets)
    n_shared[n_shared < min_overlap] = 0

    shared_indices = np.flatnonzero((frequencies > 1) & np.repeat(n_shared > 0, sizes))
    frequency_order = np.argsort(
        ragged.owners(n_shared) << 32 | frequencies[shared_indices], kind="stable"
    )
    shared = hashes[shared_indices[frequency_order]].view(np.int64)
    shared_offsets = ragged.lengths_to_offsets(n_shared)

    n_prefix = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
    prefix_indices = ragged.positions(shared_offsets[:-1], n_prefix)
    ends = np.repeat(shared_offsets[1:], n_prefix)
    parities = _running_parities(shared)
    fields = [
        shared[prefix_indices],
        ragged.positions(sizes - n_shared, n_prefix),
        *(parities[:, ends] ^ parities[:, prefix_indices]),
    ]
    prefix = pa.StructArray.from_arrays(
        fields, ["shingle", "position", *SIGNATURE_COLUMNS]
    )
    return pa.table(
        {
            "node": block["block"].to_numpy().astype(np.int64) << 32
            | np.arange(len(block)),
            "digest": block["digest"],
            "doc_id": block["doc_id"],
            "size": sizes,
            "shared": ragged.to_list_array(shared, shared_offsets),
            "prefix": ragged.to_list_array(prefix, ragged.lengths_to_offsets(n_prefix)),
        }
    )


def _running_parities(hashes: np.ndarray) -> np.ndarray:
    """Return a prefix XOR bitmap per position, where each bit is the parity of the preceding shingles in one bucket."""
    bits = np.zeros((SIGNATURE_WORDS, len(hashes) + 1), np.int64)
    bits[(hashes >> 6) % SIGNATURE_WORDS, np.arange(1, len(hashes) + 1)] = 1 << (
        hashes & 63
    )
    return np.bitwise_xor.accumulate(bits, axis=1)

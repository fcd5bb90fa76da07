"""Check feature selection against a reference implementation, and similarity scores against text overlap."""

import math
from collections import Counter
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmroom.llm import fingerprints, ragged
from filmroom.llm.fingerprints import (
    Fingerprinter,
    compare_fingerprints,
    entropy_levels,
    fingerprint,
    fit_fingerprinter,
)
from tests.llm.brute_force import generate_text

PAIR_SCHEMA = "text string, other string"
SHUFFLED_RANK_DIGESTER = Fingerprinter(
    8, tuple(np.random.default_rng(0).permutation(fingerprints.ENTROPY_LEVELS).tolist())
)


@settings(deadline=None)
@given(st.lists(st.text("abcdé", min_size=8, max_size=60), min_size=1, max_size=4))
def test_features_are_selected_by_entropy_precedence_and_popularity(texts):
    data, offsets = ragged.unpack(pa.array(texts))
    levels = entropy_levels(data, offsets, 8)
    expected = []
    for text_start, text_end in zip(offsets, offsets[1:]):
        starts = range(text_start, text_end - 7)
        for start in starts:
            entropy = -sum(
                count / 8 * math.log2(count / 8)
                for count in Counter(data[start : start + 8]).values()
            )
            assert abs(levels[start] - 1000 * entropy / 3) <= 1.001
        popularity = Counter(
            min(
                (start for start in starts if low <= start < low + 8),
                key=lambda pos: SHUFFLED_RANK_DIGESTER.precedence[levels[pos]],
            )
            for low in range(text_start - 7, text_end - 7)
        )
        expected += [start for start in starts if popularity[start] >= 2]
    assert SHUFFLED_RANK_DIGESTER.features(data, offsets).tolist() == expected


def plain_chain(text: str) -> list[set[int]]:
    """Return the set bit positions of each Bloom filter, using five probes per feature and up to 160 features per filter."""
    data, offsets = ragged.unpack(pa.array([text]))
    hashes = ragged.window_hashes(
        data, SHUFFLED_RANK_DIGESTER.features(data, offsets), 8
    ).tolist()
    return [
        {
            feature_hash >> 11 * probe & 2047
            for feature_hash in batch
            for probe in range(5)
        }
        for batch in batched(hashes, 160)
    ]


def reference_similarity(left: list[set[int]], right: list[set[int]]) -> float:
    def estimate_overlap(a: set[int], b: set[int]) -> float:
        chance_overlap = len(a) * len(b) / 2048
        max_overlap = min(len(a), len(b))
        return (
            max_overlap * (len(a & b) - chance_overlap) / (max_overlap - chance_overlap)
            if len(a & b) > chance_overlap + 3 * math.sqrt(chance_overlap)
            else 0
        )

    def sum_matched_bits(chain: list[set[int]], other: list[set[int]]) -> float:
        return sum(
            min(
                len(a),
                max(map(sum, pairwise([0, *(estimate_overlap(a, b) for b in other)]))),
            )
            for a in chain
        )

    return (sum_matched_bits(left, right) + sum_matched_bits(right, left)) / sum(
        map(len, left + right)
    )


def test_bloom_filter_chains_and_similarity_match_set_based_reference():
    text = generate_text(0, 900)
    texts = [
        text,
        text[:4000] + generate_text(1, 300),
        generate_text(2, 70) + text,
        text[900:1000],
        generate_text(3, 900),
    ]
    digests = SHUFFLED_RANK_DIGESTER.digests(pa.array(texts))
    chains = list(map(plain_chain, texts))
    for index, chain in enumerate(chains):
        filters = np.unpackbits(
            np.frombuffer(digests[index].as_py(), np.uint8)
        ).reshape(-1, 2048)
        assert [set(np.flatnonzero(bits)) for bits in filters] == chain
        similarities = fingerprints.fingerprint_similarity(
            digests.take([index] * len(texts)), digests
        )
        assert similarities == pytest.approx(
            [reference_similarity(chain, other) for other in chains]
        )


def test_precedence_is_fitted_on_all_corpus_windows(frame):
    fingerprinter = fit_fingerprinter(
        frame([(1, "a" * 500), (2, "ab" * 100), (3, None)], "level"), window=8
    )
    assert fingerprinter.precedence[0] == 1000 and fingerprinter.precedence[334] == 999


def test_similarity_approximates_text_overlap(frame, sample_rows):
    texts = [text for _, text in sample_rows if len(text) > 3000]
    overlap_ratios = (0, 0.25, 0.5, 0.75, 1)
    rows = [
        (
            text,
            generate_text(seed, 9000)[: int(len(text) * (1 - ratio))]
            + text[: int(len(text) * ratio)],
            ratio,
        )
        for seed, text in enumerate(texts[:40])
        for ratio in overlap_ratios
    ]
    scored_df = fingerprint(
        frame(rows, schema=f"{PAIR_SCHEMA}, share double"),
        fit_fingerprinter(frame(sample_rows)),
        ["other"],
    )
    similarities = [
        row[1] for row in sorted(scored_df.groupBy("share").avg("near_other").collect())
    ]
    assert (
        similarities == pytest.approx(overlap_ratios, abs=0.15)
        and similarities[0] < 0.01
        and similarities[-1] == 1
    )


def test_similarity_is_robust_to_prepended_text(frame):
    text = generate_text(0, 20_000)
    pairs = frame(
        [
            (text, generate_text(1, 1000)[:shift] + text)
            for shift in range(0, 4000, 250)
        ],
        schema=PAIR_SCHEMA,
    )
    assert (
        min(
            row.near_other
            for row in fingerprint(pairs, fit_fingerprinter(pairs), ["other"]).collect()
        )
        > 0.85
    )


def test_matches_single_sentence_with_different_ending(frame, sample_rows):
    sentences = sorted({text[:60] for _, text in sample_rows if len(text) > 3000})
    rows = [
        (text, text[:40] + generate_text(seed, 20)[:20])
        for seed, text in enumerate(sentences)
    ]
    scored_df = fingerprint(
        frame(rows, schema=PAIR_SCHEMA),
        fit_fingerprinter(frame(sample_rows)),
        ["other"],
    )
    assert scored_df.filter("near_other > 0").count() >= 0.98 * len(rows)


def test_edge_case_rows(frame):
    long_text = generate_text(1, 150_000)
    cases = {
        (None, ""): 1,
        ("", "a"): 0,
        ("a", "a"): 1,
        ("a", "b"): 0,
        ("z" * 9000, "z" * 9000): 1,
        (long_text, long_text): 1,
    }
    cases[long_text, long_text[: len(long_text) // 2] + generate_text(2, 75_000)] = (
        pytest.approx(0.5, abs=0.1)
    )
    pairs = frame([*cases, *cases], "fingerprint", "near_other", schema=PAIR_SCHEMA)
    scored_df = fingerprint(pairs, fit_fingerprinter(pairs), ["other"])
    rows = compare_fingerprints(scored_df, "other_fingerprint", "fingerprint").collect()
    assert len(rows) == 2 * len(cases)
    assert [row.near_other for row in rows] == [
        cases[row.text, row.other] for row in rows
    ]
    assert [row.likeness for row in rows] == pytest.approx(
        [row.near_other for row in rows]
    )
    digests = {(row.text or "", row.fingerprint) for row in rows} | {
        (row.other, row.other_fingerprint) for row in rows
    }
    assert len(digests) == len(dict(digests)) == len(set(dict(digests).values()))


def test_null_fingerprints_have_zero_similarity(frame):
    df = frame(
        [(None, None), (None, b"\1" * 256), (b"\1" * 256, None)],
        schema="a binary, b binary",
    )
    assert [row.likeness for row in compare_fingerprints(df, "a", "b").collect()] == [
        0,
        0,
        0,
    ]


def test_empty_table(frame):
    assert fingerprint(frame([]), fit_fingerprinter(frame([]))).collect() == []

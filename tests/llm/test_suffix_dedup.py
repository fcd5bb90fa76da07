"""Compare suffix arrays with a naive sort, and substring deduplication with a brute-force set of all substrings."""

import os
import random
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmroom.llm import queries, suffix_dedup
from filmroom.llm.induced_sorting import permuted_lcp, suffix_array
from filmroom.llm.suffix_dedup import deduplicate_substrings
from tests.llm.brute_force import (
    to_multiset,
    generate_text,
    remove_duplicate_substrings,
)


@pytest.mark.parametrize("step_cost", [0, 10**6], ids=["by bucket", "by suffix"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=6), st.integers(1, 9)),
        max_size=8,
    )
)
def test_suffix_array_and_lcp_match_reference(step_cost, repeats):
    text = [symbol for pattern, count in repeats for symbol in pattern * count] + [0]
    order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [0] + [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    with patch("filmroom.llm.induced_sorting._WORTH_A_STEP", step_cost):
        suffixes = suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == order
    assert (
        permuted_lcp(np.array(text, np.uint16), suffixes)[suffixes].tolist()
        == expected_lcp
    )


def test_deduplication_handles_edge_case_rows(frame):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (4, passage),
        (None, passage),
        (None, f"<{passage}>"),
        (5, f"[{passage[:99]}]"),
        (6, f"({passage[:100]})"),
        (7, "é" * 200),
        (8, "short"),
        (9, "short"),
        (10, "q" * 60),
        (11, "q" * 61),
        (12, f"{long_text}|{long_text[70_000:170_000]}"),
        (-13, long_text[-150:]),
        (14, "\0" * 100_000),
    ]
    result_df = deduplicate_substrings(frame(rows, "digest", "kept", "removed"))
    assert to_multiset(result_df) == to_multiset(remove_duplicate_substrings(rows, 100))


def test_deduplicates_skewed_passages_split_across_shards(
    frame, monkeypatch, no_broadcasts
):
    for name, value in (
        ("SHARD_BYTES", 3000),
        ("HOME_BYTES", 400),
        ("STRETCH_STARTS", 64),
    ):
        monkeypatch.setattr(suffix_dedup, name, value)
    monkeypatch.setattr("filmroom.llm.blocks.BLOCK_BYTES", 4000)
    rng = random.Random(3)
    passages = [generate_text(seed, 12) for seed in range(3)]
    rows = [
        (
            doc_id,
            "".join(rng.choices("ab", k=rng.randint(0, 60)))
            + rng.choice(passages)[rng.randint(0, 30) :]
            + "!",
        )
        for doc_id in rng.sample(range(5000), 400)
    ]
    assert to_multiset(deduplicate_substrings(frame(rows), 16)) == to_multiset(
        remove_duplicate_substrings(rows, 16)
    )


def test_empty_input_returns_no_rows(frame):
    assert deduplicate_substrings(frame([])).isEmpty()


def test_suffix_dedup_query_matches_reference_on_sample_data(
    spark, sample_dir, sample_rows
):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed, deduplicated in remove_duplicate_substrings(
            sample_rows, 100
        )
    ]
    assert to_multiset(queries.suffix_dedup(spark, sample_dir)) == to_multiset(expected)

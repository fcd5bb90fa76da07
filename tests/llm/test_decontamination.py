"""Check benchmark n-gram matching against a brute-force scan of each document."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from filmroom.llm import queries
from filmroom.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import get_physical_plan
from tests.llm.brute_force import to_multiset, contamination, generate_text

ITEM = generate_text(1, 14)
ITEMS = [
    (2, ITEM),
    (10, ITEM),
    (10, "Two Words"),
    (3, "Été"),
    (4, "one two three four five"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
    (7, "ha " * 12),
    *((100 + seed, generate_text(seed, 11, 2)) for seed in range(20)),
]
ROWS = [
    (1, None),
    (2, ""),
    (3, ITEM.upper().replace(" ", ",\n")),
    (4, " ".join(ITEM.split()[:9])),
    (5, "before " + " ".join(ITEM.split()[4:]) + " two_words"),
    (6, "été ÉTÉ"),
    (7, "Été"),
    (7, "Été"),
    (7, "one two three four"),
    (None, "a nameless item, one two three four five"),
    (8, "ha " * 30),
    (9, f"{generate_text(2, 150_000)} {ITEM}"),
    (10, " ".join(reversed(ITEM.split()))),
    *((100 + seed, generate_text(seed + 50, 60, 2)) for seed in range(40)),
]


@pytest.fixture
def items(frame):
    return frame(
        ITEMS, "words", "window", "doc_id", schema="item_id bigint, text string"
    )


def assert_matches_definition(actual, rows, items):
    expanded = [
        (
            row.doc_id,
            row.n_words,
            [pos for start, end in row.hit_spans for pos in range(start, end)],
            row.item_ids,
        )
        for row in actual
    ]
    assert to_multiset(expanded) == to_multiset(contamination(rows, items))
    assert [row.n_hit for row in actual] == [
        len(positions) for _, _, positions, _ in expanded
    ]
    assert all(
        left.end < right.start
        for row in actual
        for left, right in zip(row.hit_spans, row.hit_spans[1:])
    )


def test_edge_case_rows_and_items(frame, items):
    assert_matches_definition(
        find_contamination(frame(ROWS, "key", "words", "n_hit"), items).collect(),
        ROWS,
        ITEMS,
    )


def test_matches_reference_when_benchmark_is_too_large_to_broadcast(
    frame, items, no_broadcasts
):
    assert_matches_definition(
        find_contamination(frame(ROWS), items).collect(), ROWS, ITEMS
    )


def test_empty_tables(frame, items):
    assert find_contamination(frame([]), items).isEmpty()
    assert_matches_definition(
        find_contamination(frame(ROWS[:6]), items.limit(0)).collect(), ROWS[:6], []
    )


def test_only_contaminated_rows_are_dropped(frame, items):
    rows = [
        (1, ITEM),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (None, ITEM),
        (None, None),
    ]
    clean_df = drop_contaminated(frame(rows, "key", "row"), items)
    assert to_multiset(clean_df) == to_multiset(
        (*row, "given", "given") for row in rows if row[1] != ITEM
    )


def test_query_matches_reference_on_sample_data_without_python_udfs(
    spark, sample_dir, sample_rows
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in contamination(sample_rows, items)
    ]
    result = queries.decontamination(spark, sample_dir)
    assert to_multiset(result) == to_multiset(expected) and any(
        row[-1] for row in expected
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))

"""Check sliding-window line deduplication against a single-pass reference that scans in corpus order."""

import pytest

from filmroom.llm import queries
from filmroom.llm.line_dedup import deduplicate_lines
from tests.llm.brute_force import to_multiset, generate_text, remove_duplicate_lines


def test_removes_duplicate_line_windows(frame):
    cases = {
        (1, "a\nb\nc\nd"): ("a\nb\nc\nd", 4, 0),
        (2, "x\na\nb\nc\nd\ny"): ("x\ny", 6, 4),
        (3, "a\nb"): ("a\nb", 2, 0),
        (4, "\nb\n \nc\nd\n"): ("\n", 6, 4),
        (5, "z\nz\nz\nz\nz"): ("z", 5, 4),
        (6, "a\nb\nc\nd"): ("", 4, 4),
        (6, "A\nb\nc"): ("A\nb\nc", 3, 0),
        (7, "\n\n\n\n\n"): ("\n\n\n\n\n", 6, 0),
        (8, None): (None, 0, 0),
        (9, ""): ("", 1, 0),
        (None, "b\nc\nd"): ("", 3, 3),
    }
    rows = [*cases, (1, "a\nb\nc\nd")]
    result = deduplicate_lines(frame(rows, "key", "row", "N_LINES"))
    assert result.columns == [
        "doc_id",
        "text",
        "key",
        "row",
        "n_lines",
        "n_lines_removed",
    ]
    assert to_multiset(result.drop("key", "row")) == to_multiset(
        (row[0], *cases[row]) for row in rows
    )


@pytest.mark.parametrize("large", [False, True])
def test_handles_frequent_windows_and_very_long_text(frame, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    rows = [
        (seed, generate_text(seed, seed % 12, 3).replace(" ", "\n"))
        for seed in range(300)
    ]
    rows.append((1000, generate_text(0, 100_000, 60).replace(" ", "\n")))
    assert to_multiset(deduplicate_lines(frame(rows))) == to_multiset(
        remove_duplicate_lines(rows)
    )


def test_empty_table(frame):
    assert deduplicate_lines(frame([])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    assert to_multiset(queries.line_dedup(spark, sample_dir)) == to_multiset(
        remove_duplicate_lines(sample_rows)
    )

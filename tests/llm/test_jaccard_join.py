"""Check near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from filmroom.llm import jaccard_join, queries
from filmroom.llm.components import connected_components
from filmroom.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.brute_force import (
    to_multiset,
    find_jaccard_components,
    generate_text,
    shingle_set,
)

LONG_TEXT = generate_text(1, 120_000)
WORDS = generate_text(2, 400).split()
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two words"),
    (5, "two\x0bWORDS "),
    (6, "two\xa0words"),
    (7, "É"),
    (8, "é"),
    (9, LONG_TEXT),
    (-10, f"{LONG_TEXT} end"),
    (None, "two words"),
    (None, "nobody knows"),
    (11, "twice"),
    (11, "twice"),
    (11, "another text"),
    # One pair exactly at the threshold (16 of 20 shingles shared), and one pair a shingle below it.
    (20, " ".join(WORDS[:24])),
    (21, " ".join(WORDS[:20])),
    (22, " ".join(WORDS[30:54])),
    (23, " ".join(WORDS[30:49])),
    # A transitive chain of near-duplicates whose endpoints share no shingles.
    *(
        (300 - step, " ".join(WORDS[100 + 4 * step : 150 + 4 * step]))
        for step in range(40)
    ),
]


def generate_near_duplicates(
    seed: int, count: int, n_words: int, max_edits: int, vocab_size: int
) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_text(seed, n_words).split()
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                f"edit{rng.randrange(vocab_size)}"
            ] * rng.randint(0, 1)
        texts.append(" ".join(words))
    return texts


def test_edge_case_rows(frame):
    groups = near_duplicate_groups(
        frame(EDGE_CASE_ROWS, "digest", "block", "component_id")
    )
    assert to_multiset(groups) == to_multiset(
        find_jaccard_components(EDGE_CASE_ROWS, 5, 0.8)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "meetings"), [(4, 0.85, 1000), (1, 0.7, 0)]
)
def test_groups_match_reference_near_similarity_threshold(
    frame, monkeypatch, no_broadcasts, width, threshold, meetings
):
    monkeypatch.setattr(jaccard_join, "MEETINGS_PER_ENTRY", meetings)
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 8)
    monkeypatch.setattr("filmroom.llm.blocks.BLOCK_BYTES", 8000)
    texts = [
        text
        for seed in range(4)
        for text in generate_near_duplicates(seed, 60, 12 * width, 9, 2)
    ]
    texts += [generate_text(seed, 7, 14) for seed in range(150)]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    assert to_multiset(
        near_duplicate_groups(frame(rows), width, threshold)
    ) == to_multiset(find_jaccard_components(rows, width, threshold))


def test_similar_pairs_returns_each_matching_pair_of_distinct_texts_once(
    frame, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 8)
    texts = [
        text
        for seed in range(3)
        for text in generate_near_duplicates(seed, 50, 90, 5, 2)
    ] + [""]
    result = similar_pairs(frame(list(enumerate([*texts, None]))))
    shingles = {texts.index(text): shingle_set(text, 5) for text in texts}
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(shingles, 2)
    }
    expected = [
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    ]
    assert to_multiset(
        (*sorted(row[:2]), row.similarity) for row in result.links.collect()
    ) == to_multiset(expected)
    assert (
        to_multiset(result.members)
        == to_multiset(enumerate(map(texts.index, [*texts, ""])))
        and len(expected) > 200
    )


def test_large_near_duplicate_group_verifies_few_pairs_once_each(frame, monkeypatch):
    verified_dfs = []
    original_verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda *args: verified_dfs.append(original_verify(*args)) or verified_dfs[-1],
    )
    rows = [
        (doc_id, f"{text} tail{doc_id}")
        for doc_id, text in enumerate(generate_near_duplicates(5, 1500, 150, 1, 10**6))
    ]
    assert {
        row.component_id for row in near_duplicate_groups(frame(rows)).collect()
    } == {0}
    pair_counts = to_multiset(verified_dfs[-1].select("left", "right"))
    assert len(pair_counts) < 5 * len(rows) and set(pair_counts.values()) == {1}


def test_keeps_one_row_per_group(frame):
    text = generate_text(3, 80)
    retained_rows = [
        (2, f"{text} more"),
        (7, "alone"),
        (7, "same id"),
        (8, None),
        (9, None),
        (11, "twice"),
        (None, "no id"),
    ]
    duplicate_rows = [
        (3, text),
        (4, text),
        (None, text),
        (11, "twice"),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(
        frame(retained_rows + duplicate_rows, "key", "stays", "row")
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*row, "given", "given", "given") for row in retained_rows
    )


def test_empty_table(frame):
    assert near_duplicate_groups(frame([])).isEmpty()


def test_connected_components_merges_long_paths_across_tasks(frame, monkeypatch):
    monkeypatch.setattr("filmroom.llm.components.EDGES_PER_TASK", 150)
    nodes = random.Random(1).sample(range(-5000, 5000), 1000)
    paths = nodes[:700], nodes[700:]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (9999, 9999),
        (nodes[1], nodes[0]),
    ]
    components_df = connected_components(
        frame(edges, schema="left bigint, right bigint")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    assert to_multiset(queries.jaccard_join(spark, sample_dir)) == to_multiset(
        find_jaccard_components(sample_rows, 4, 0.85)
    )

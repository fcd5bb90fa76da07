"""Compare tree contraction with a bottom-up traversal, and prefix tries with a sequentially built reference.

All chat turns are synthetic test data.
"""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from filmroom.llm import prefix_trie, queries
from filmroom.llm.contraction import contract, subtree_totals
from filmroom.llm.prefix_trie import build_trie
from filmroom.session import Scratch
from tests.llm.brute_force import to_multiset, trie_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_subtree_totals_match_bottom_up_traversal(frame, no_broadcasts):
    rng = random.Random(1)
    parents = [
        None,
        None,
        *(rng.choice([0, *[i - 1] * 3, rng.randrange(i)]) for i in range(2, 400)),
        None,
    ]
    values = [rng.randrange(-(2**50), 2**50) for _ in parents]
    child_counts = Counter(parents)
    leaf_counts = Counter()
    totals = Counter(dict(enumerate(values)))
    for node, parent in reversed(list(enumerate(parents))):
        leaf_counts[node] = leaf_counts[node] or 1
        leaf_counts[parent] += leaf_counts[node]
        totals[parent] += totals[node]
    forest_df = frame(
        zip(range(401), parents, values),
        schema="node bigint, parent bigint, value bigint",
    )
    expected = [
        (node, child_counts[node], leaf_counts[node], totals[node])
        for node in range(401)
    ]
    assert to_multiset(subtree_totals(forest_df, ["value"])) == to_multiset(expected)


def test_shared_folder_retains_only_totals_and_last_round(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("filmroom.session.shared_folder", lambda _: str(tmp_path))
    totals_df = subtree_totals(
        spark.range(6).selectExpr(
            "id AS node", "nullif(id, 0) - 1 AS parent", "1L AS n"
        ),
        ["n"],
    )
    assert len(list(tmp_path.iterdir())) == 2
    assert to_multiset(totals_df.select("node", "n")) == to_multiset(
        [(node, 6 - node) for node in range(6)]
    )


def test_contraction_shrinks_chain_geometrically(spark):
    rounds = contract(
        spark.range(300).selectExpr("id AS node", "nullif(id, 0) - 1 AS parent"),
        Scratch("chain"),
    )
    assert len(rounds) <= 16 and 80 < rounds[0].filter("fate = 'spliced'").count() < 120


def test_trie_handles_edge_case_conversations(frame, no_broadcasts, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 2)
    hello = ("user", "héllo 😀")
    reply = ("assistant", "x" * 500_000)
    conversations = {conv_id: [hello] for conv_id in range(-12, 40)}
    conversations |= {
        50: [hello, reply],
        51: [hello, reply, hello],
        52: [reply, hello],
        2**63 - 1: [hello, hello],
    }
    conversations |= {60: [("ab", "c")], 61: [("a", "bc")], 62: [("", ""), ("", "")]}
    rows = [
        (conv_id, i * 2**40, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns, -1)
    ]
    rows += [
        (70, 5, *reply),
        (70, None, *hello),
        (71, 1, *hello),
        (71, 1, *hello),
        (72, None, None, None),
    ]
    conversations |= {
        70: [hello, reply],
        71: [hello, hello],
        72: [("", "")],
        80: [],
        81: [],
    }
    turns_df = frame(
        [*rows, (None, 0, "user", "lost")],
        "depth",
        "content",
        "chars",
        "key",
        "high",
        schema=SCHEMA,
    )
    conv_ids_df = frame([(80,), (81,), (81,), (50,), (None,)], schema="conv_id bigint")
    assert to_multiset(queries.trie_report(turns_df, conv_ids_df)) == to_multiset(
        trie_nodes(conversations)
    )


def test_tied_turns_sort_deterministically_and_join_to_nodes(frame):
    df = frame(
        [
            (1, 0, "user", "a"),
            (1, 0, "user", "b"),
            (2, 7, "user", "b"),
            (2, 7, "user", "a"),
        ],
        schema=SCHEMA,
    )
    nodes_df = (
        build_trie(df).with_turns(df).select("conv_id", "n_convs", "role", "text")
    )
    assert to_multiset(nodes_df) == to_multiset(
        [(1, 2, None, None), (1, 2, "user", "a"), (1, 2, "user", "b")]
    )


def test_empty_input_has_no_root_node(frame):
    assert queries.trie_report(frame([], schema=SCHEMA)).isEmpty()


def test_trie_matches_reference_on_sample_data(spark, sample_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert to_multiset(
        queries.trie_report(queries.read_table(spark, sample_dir, "conversations"))
    ) == to_multiset(trie_nodes(conversations))

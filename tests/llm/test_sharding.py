"""Test that shards have exact sizes and contiguous slots, and that the shuffle is uniform and deterministic."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmroom.llm import queries
from filmroom.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from filmroom.session import create_small_dataframe
from tests.llm.brute_force import to_multiset


def assert_exact_shards(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize("shards", [1, 3, 200])
def test_edge_case_rows_get_unique_slots(frame, shards):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "x" * 2_000_000),
        *[(3, "copy")] * 50,
    ]
    df = frame(rows, "row", "draw", "source", "SHARD").withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    sharded = shuffle_into_shards(df, shards).collect()
    assert_exact_shards(sharded, shards)
    assert to_multiset(row[:5] for row in sharded) == to_multiset(
        (*row, "given", "given", "given") for row in rows
    )


def test_empty_input_returns_no_rows(frame):
    assert shuffle_into_shards(frame([]), 8).isEmpty()


def test_shuffle_permutes_splits_by_matrix_and_permutes_again(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS source", "explode(sequence(0L, 99L)) AS turn"
    )
    slot_sort_keys = {
        row[:2]: row[2]
        for row in grid_df.selectExpr("*", "xxhash64(7, source, turn)").collect()
    }
    hashed_df = spark.range(1000).selectExpr("id", "xxhash64(7, struct(id)) AS hash")
    permuted = sorted(
        hashed_df.selectExpr(
            "xxhash64(7, hash, 0L)", "pmod(xxhash64(hash, 0L), 64)", "id"
        ).collect()
    )

    partitions = [
        [row for _, key, row in permuted if key == source] for source in range(64)
    ]
    shards = [[], [], []]
    for source, quotas in enumerate(
        communication_matrix(list(map(len, partitions)), 3, 7)
    ):
        for position, (row, shard) in enumerate(
            zip(partitions[source], np.repeat(range(3), quotas), strict=True)
        ):
            shards[shard].append((slot_sort_keys[source, position], row))
    expected = [
        (row, shard, slot)
        for shard, rows in enumerate(shards)
        for slot, (_, row) in enumerate(sorted(rows))
    ]
    assert to_multiset(
        shuffle_into_shards(spark.range(1000), 3, seed=7)
    ) == to_multiset(expected)


def test_shuffle_is_uniform_and_depends_only_on_seed(spark, as_if_large):
    def get_assignments(num_partitions, seed):
        sharded = sorted(
            shuffle_into_shards(
                spark.range(0, 40_003, 1, num_partitions), 4, seed
            ).collect()
        )
        assert_exact_shards(sharded, 4)
        return np.array(sharded)

    baseline = get_assignments(1, 7)
    reseeded = get_assignments(2, 8)
    assert np.array_equal(baseline, get_assignments(5, 7))
    assert abs((baseline[:, 1] == reseeded[:, 1]).mean() - 0.25) < 0.01
    assert abs((baseline[1:, 1] == baseline[:-1, 1]).mean() - 0.25) < 0.01
    assert np.abs(np.corrcoef([*baseline.T, reseeded[:, 2]]) - np.eye(4)).max() < 0.02


def test_duplicate_rows_are_distributed_like_distinct_rows(spark, monkeypatch):
    monkeypatch.setattr("filmroom.llm.frames.COPIES_PER_PIECE", 64)
    df = spark.range(0, 12_000, 1, 3).selectExpr("if(id % 3 = 0, -1, id) AS doc_id")
    sharded = shuffle_into_shards(df, 200).collect()
    assert_exact_shards(sharded, 200)
    assert to_multiset(row[:1] for row in sharded) == to_multiset(df)
    duplicates_per_shard = np.bincount(
        [row.shard for row in sharded if row.doc_id == -1], minlength=200
    )
    assert duplicates_per_shard.std() == pytest.approx(math.sqrt(60 * 2 / 9), rel=0.2)


def test_duplicate_pairs_share_shard_at_chance_rate(spark):
    sharded = sorted(
        shuffle_into_shards(
            spark.range(0, 8000, 1, 3).selectExpr("id div 2 AS doc_id"), 4
        ).collect()
    )
    shard_ids = np.array([row.shard for row in sharded])
    assert (shard_ids[::2] == shard_ids[1::2]).mean() == pytest.approx(0.25, abs=0.03)


def test_hash_collisions_are_resolved_independently_of_input_order(spark):
    # Spark's hash functions skip nulls, so (None, word) and (word, None) collide.
    rows = [
        pair for word in "abcdef" for pair in ((None, word), (word, None), (word, None))
    ]
    df, reversed_df = (
        create_small_dataframe(spark, data, "a string, b string")
        for data in (rows, rows[::-1])
    )
    sharded = shuffle_into_shards(df, 3).collect()
    assert_exact_shards(sharded, 3)
    assert to_multiset(row[:2] for row in sharded) == to_multiset(rows)
    assert to_multiset(sharded) == to_multiset(shuffle_into_shards(reversed_df, 3))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = Counter(hypergeometric(rng, 7, 5, 8) for _ in range(20_000))
    for k in range(9):
        assert (
            abs(
                counts[k] / 20_000
                - math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8)
            )
            < 0.01
        )


def test_communication_matrix_has_exact_totals_and_expected_variance_at_scale():
    sizes = [100_000_000 + source for source in range(300)]
    matrix = communication_matrix(sizes, 8, 1)
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) <= 1
    assert matrix.std() == pytest.approx(math.sqrt(1e8 * 7 / 64), rel=0.06)


def test_written_shards_match_shuffled_rows(spark, frame, tmp_path):
    docs_df = frame([(doc_id, f"text {doc_id}") for doc_id in range(50)])
    write_shards(docs_df, f"{tmp_path}/shards", 4)
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "text", "shard", "slot"
    )
    assert to_multiset(written_df) == to_multiset(shuffle_into_shards(docs_df, 4))


def test_sharding_query_on_sample_data(spark, sample_dir, sample_rows):
    sharded = queries.sharding(spark, sample_dir).collect()
    assert_exact_shards(sharded, 8)
    contents = [(doc_id, text.encode()) for doc_id, text in sample_rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert to_multiset((*row[:4], row.grown_shard) for row in sharded) == to_multiset(
        expected
    )

"""Tests for row indexing, train/validation splits, shuffling and batching."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmroom.operators import ordering, sampling
from filmroom.operators.ordering import Order
from filmroom.operators.sampling import SplitRule
from filmroom.queries import manifests
from filmroom.session import create_small_dataframe
from tests.awkward_tables import BOUNDARY_INTEGERS
from tests.brute_force import digest
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows


def test_add_row_index_handles_multiple_ranges_extreme_values_and_null_group(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    numbers = sorted(
        {
            *BOUNDARY_INTEGERS,
            *rng.integers(-(2**63), 2**63, 300).tolist(),
            *range(65500, 65600),
        }
    )
    groups = {"a": numbers, None: numbers[::3], "": numbers[5:6]}
    df = create_small_dataframe(
        spark,
        [(name, n) for name, row_nos in groups.items() for n in row_nos],
        "name string, row_no bigint",
    )
    expected = [
        (name, n, index)
        for name, row_nos in groups.items()
        for index, n in enumerate(row_nos)
    ]
    assert_same_rows(ordering.add_row_index(df.repartition(5), by=["name"]), expected)


def test_add_row_index_distributes_single_group_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = ordering.add_row_index(spark.range(0, 3_000_000, 10).toDF("row_no"))
    stats = (
        indexed_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("every(row_idx * 10 = row_no)"))
        .collect()
    )
    assert all(is_correct for _, _, is_correct in stats)
    assert max(size for _, size, _ in stats) < 150_000


def test_add_preceding_min_propagates_across_ranges(spark, as_if_large):
    values = np.random.default_rng(1).normal(size=len(BOUNDARY_INTEGERS)).tolist()
    df = create_small_dataframe(
        spark, zip(BOUNDARY_INTEGERS, values), "row_no bigint, value double"
    )
    result_df = ordering.add_preceding_min(
        df, "value", Order.by_number("row_no"), [], "lowest"
    )
    assert_same_rows(
        result_df, zip(BOUNDARY_INTEGERS, values, [None, *accumulate(values, min)])
    )


def test_head_rows_truncates_within_range_and_keeps_small_groups(spark):
    df = spark.range(0, 400_000, 1000).selectExpr("id AS row_no", "id > 395000 AS late")
    early = [(1000 * index, False, index) for index in range(100)]
    late = [(396_000 + 1000 * index, True, index) for index in range(4)]
    assert_same_rows(ordering.head_rows(df, 100, by=["late"]), early + late)


@pytest.mark.parametrize(
    ("rows", "ratio", "training"),
    [
        (0, 0.9, 0),
        (1, 0.9, 0),
        (11, 0.9, 9),
        (100, 0.29, 29),
        (7, 0, 0),
        (300000, 0.9, 270000),
        (300000, 1, 300000),
    ],
)
def test_exact_split_takes_first_rows_in_digest_order(spark, rows, ratio, training):
    split_df = sampling.exact_split(spark.range(rows).toDF("row_no"), SplitRule(ratio))
    assert "Exchange" not in get_physical_plan(split_df)
    expected = set(sorted(range(rows), key=digest)[:training])
    assert {
        row_no for row_no, split in collect_rows(split_df) if split == "train"
    } == expected


def test_digest_boundaries_match_exact_ranks_within_shared_prefixes(spark):
    ranks = range(0, 100_000, 4999)
    rule = SplitRule(key="id")
    results = sampling.find_digest_boundaries(
        spark.range(200_000), ["true", "id % 2 = 0"], rule.digest, lambda _: ranks
    )
    for boundaries, step in zip(results, (1, 2)):
        assert boundaries.rows == 200_000 // step
        assert np.searchsorted(
            sorted(map(digest, range(0, 200_000, step))), boundaries.digests
        ).tolist() == list(ranks)


def test_assign_batches_keeps_final_partial_batch(spark):
    batches_df = sampling.assign_batches(spark.range(22_660).toDF("row_no")).select(
        "batch_no", "batch_size"
    )
    assert Counter(collect_rows(batches_df)) == {
        (batch_no, 512): 512 for batch_no in range(44)
    } | {(44, 132): 132}


def test_shuffle_epochs_permutes_each_split_independently_per_epoch(spark, data_dir):
    shuffled = manifests.shuffle_epochs(spark, data_dir).toArrow().to_pandas()
    samples = sorted(
        (row[0] for row in collect_rows(manifests.select_condition(spark, data_dir))),
        key=digest,
    )
    assert len(shuffled) == 25 * len(samples)
    assert (shuffled.batch_no == shuffled.row_idx // 128).all()
    assert set(shuffled.row_no[shuffled.split == "train"]) == set(
        samples[: len(samples) * 9 // 10]
    )
    for _, split in shuffled.groupby("split"):
        permutations = split.pivot(index="row_no", columns="epoch", values="row_idx")
        assert (np.sort(permutations, axis=0).T == np.arange(len(permutations))).all()
        if len(permutations) >= 100:
            assert (
                abs(permutations.reset_index().corr().to_numpy() - np.eye(26)).max()
                < 6 / len(permutations) ** 0.5
            )


def test_shuffle_epochs_is_independent_of_partitioning(spark):
    df = spark.range(300).toDF("row_no")
    assert_same_rows(
        sampling.shuffle_epochs(df, 2),
        collect_rows(sampling.shuffle_epochs(df.repartition(7), 2)),
    )


def test_permute_is_bijective_for_all_sizes_without_shuffle_or_sort(spark):
    df = spark.range(1, 300).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    permuted_df = sampling.permute(df, "place", "size", "7", "moved")
    assert "Exchange" not in get_physical_plan(
        permuted_df
    ) and "Sort" not in get_physical_plan(permuted_df)
    assert sorted(collect_rows(permuted_df.select("size", "moved"))) == sorted(
        collect_rows(df)
    )
    indices = (
        sampling.permute(spark.range(1000), "id", f"{2**61 + 1}L", "7", "moved")
        .toArrow()["moved"]
        .to_numpy()
    )
    assert (
        len(set(indices)) == 1000
        and indices.min() >= 0
        and 2**60 < indices.max() <= 2**61
    )


def test_permuted_index_is_uniformly_distributed_across_keys(spark):
    counts_df = (
        sampling.permute(spark.range(44_000), "10", "11", "id", "moved")
        .groupBy("moved")
        .count()
    )
    assert [abs(count - 4000) < 300 for _, count in collect_rows(counts_df)] == [
        True
    ] * 11


def test_epoch_permutations_are_uncorrelated_on_large_input(spark):
    shuffled = (
        sampling.shuffle_epochs(
            spark.range(20_011).toDF("row_no"), 25, SplitRule(ratio=1)
        )
        .toArrow()
        .to_pandas()
    )
    permutations = shuffled.pivot(
        index="row_no", columns="epoch", values="row_idx"
    ).reset_index()
    assert (
        abs(permutations.corr().to_numpy() - np.eye(26)).max()
        < 4.5 / len(permutations) ** 0.5
    )

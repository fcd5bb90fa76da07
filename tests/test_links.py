"""Tests for path resolution, image linking and the underlying joins."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from filmroom.operators import joins, links
from filmroom.operators.links import ArchiveLayout
from filmroom.session import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def listings(awkward):
    return links.locate(awkward["label_manifest"], ArchiveLayout().labels).select(
        "row_no", "archive_path"
    )


def test_resolve_paths_strips_leading_characters_not_prefix(spark):
    paths_df = create_small_dataframe(
        spark,
        [("solution/a",), ("test/a",), ("train/a",), ("",), (None,)],
        "path string",
    )
    resolved_df = links.resolve_paths(paths_df, ArchiveLayout("/d").ids).drop("path")
    assert collect_rows(resolved_df) == [
        ("/d//a", "/d/a"),
        *((path, path) for path in ("/d/test/a", "/d/rain/a", "/d/", None)),
    ]


def test_attach_images_raises_or_drops_unmatched_rows_by_mode(awkward, listings):
    images_df = awkward["xray_images"]
    with pytest.raises(
        SparkRuntimeException, match="row .* is (no_path|absent|unusable)"
    ):
        links.attach_images(listings, images_df, "fail").select("row_no").collect()
    linked_df = links.attach_images(listings, images_df, "flag").filter(links.IS_LINKED)
    assert_same_rows(
        links.attach_images(listings, images_df, "drop"),
        collect_rows(linked_df.drop("status")),
    )
    valid_df = create_small_dataframe(
        images_df.sparkSession,
        collect_rows(linked_df.select(*listings.columns)),
        listings.schema,
    )
    assert_same_rows(
        links.attach_images(valid_df, images_df, "fail"), collect_rows(linked_df)
    )


@pytest.mark.parametrize(
    ("capacity", "wanted"),
    [
        pytest.param(
            joins.FILTER_CAPACITY, ["own.png", "train/1.png"], id="Bloom filter"
        ),
        pytest.param(0, ["own.png", "train/9.png"], id="exact join"),
        pytest.param(0, ["own.png", "train/1.png"], id="most of the range is listed"),
    ],
)
def test_filters_out_unlisted_images(
    spark, awkward, as_if_large, monkeypatch, request, capacity, wanted
):
    if not capacity:
        request.getfixturevalue("saturated_filters")
    monkeypatch.setattr(joins, "FILTER_CAPACITY", capacity)
    paths = [(f"/archive/{name}",) for name in (*wanted, *wanted, "gone.png")]
    matched_df = links.filter_listed_images(
        awkward["xray_images"],
        create_small_dataframe(spark, [*paths, (None,)], "archive_path string"),
    )
    assert_same_rows(
        matched_df.select("path"), [(f"/archive/{name}",) for name in wanted]
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = joins.KeyFilter(spark.range(100_000))
    df = spark.range(300_000)
    match_counts = (
        key_filter.maybe_in(df, ["id"])
        .selectExpr("count_if(id < 100000)", "count(*)")
        .first()
    )
    assert match_counts[0] == 100_000 and match_counts[1] < 100_020
    assert key_filter.surely_out(df, ["id"]).count() == 300_000 - match_counts[1]


def test_skew_join_balances_hot_and_null_keys_across_partitions(
    spark, as_if_large, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(600_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(300_000).selectExpr("id AS key", "-id AS value")
    by_partition = joins.skew_join(skewed_df, lookup_df, "key", ["id"]).groupBy(
        F.spark_partition_id()
    )
    stats = by_partition.agg(
        F.count("*"), F.expr("every(value <=> if(key < 300000, -key, NULL))")
    ).collect()
    assert sum(size for _, size, _ in stats) == 600_000 and all(
        is_correct for _, _, is_correct in stats
    )
    assert max(size for _, size, _ in stats) < 2 * 600_000 / 16

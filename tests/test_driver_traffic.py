"""Test that task results sent to the driver stay small as the input grows. Samples and images are synthetic."""

from collections.abc import Callable
from uuid import uuid4

import pytest

from filmroom.conditions import CONDITIONS, SINGLE_CONDITION_TARGETS
from filmroom.operators import linear_fit, stepwise_fit
from filmroom.operators.linear_fit import SGDConfig
from filmroom.operators.links import usability
from filmroom.plans import ranges
from filmroom.sources.run_folder import RunFolder
from tests.helpers import assert_same_rows, collect_rows


def measure_driver_result_bytes(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return its total task result size in bytes, excluding a 10 kB metrics allowance per task."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return sum(
        max(0, stage.resultSize() - 10_000 * stage.numCompleteTasks())
        for stage in stages
    )


@pytest.fixture
def long_list(spark, tmp_path, monkeypatch, settings):
    """Return a manifest and an image table, with the range size set to 20,000.

    The manifest references 40,000 of the 50,000 one-pixel images and includes duplicate, unmatched and null paths.
    """
    monkeypatch.setattr(
        ranges, "IMAGES_PER_CORE", 20_000 // spark.sparkContext.defaultParallelism
    )
    # Shrink Spark's fixed-size range partitioning sample so it does not mask traffic that grows with the manifest.
    settings("spark.sql.execution.rangeExchange.sampleSizePerPartition", "10")
    image_exprs = "1 AS height", "1 AS width", "1 AS channels", "X'07' AS pixel_bytes"
    spark.range(50_000).selectExpr(
        "md5(string(id)) AS path", *image_exprs
    ).write.parquet(f"{tmp_path}/images")
    path_expr = "CASE id WHEN 41000 THEN NULL WHEN 41001 THEN 'gone' ELSE md5(string(id % 40000)) END AS archive_path"
    spark.range(41_002).selectExpr("id AS row_no", path_expr).write.parquet(
        f"{tmp_path}/list"
    )
    return spark.read.parquet(f"{tmp_path}/list"), spark.read.parquet(
        f"{tmp_path}/images"
    )


def test_range_filters_are_not_broadcast_for_many_small_images(
    spark, long_list, tmp_path, as_if_large
):
    def run_transform():
        return ranges.transform_in_ranges(
            RunFolder(spark, f"{tmp_path}/run"), images_df, usability, manifest_df
        )

    manifest_df, images_df = long_list
    assert measure_driver_result_bytes(spark, run_transform) < 100_000
    assert_same_rows(
        run_transform(),
        collect_rows(
            manifest_df.filter("row_no < 40000").selectExpr("archive_path", "true")
        ),
    )


def test_large_manifest_is_not_broadcast_despite_small_file_size(
    spark, long_list, tmp_path
):
    (manifest_df, images_df), run = long_list, RunFolder(spark, f"{tmp_path}/run")
    assert (
        measure_driver_result_bytes(
            spark,
            lambda: ranges.transform_in_ranges(run, images_df, usability, manifest_df),
        )
        < 100_000
    )
    assert run.read("ranges/keys").count() == 40_000


def test_range_results_are_joined_to_manifest_on_executors(spark, long_list, tmp_path):
    def run_join():
        return run.table(
            "linked", lambda: ranges.link_in_ranges(run, *long_list, usability)
        )

    run = RunFolder(spark, f"{tmp_path}/run")
    assert measure_driver_result_bytes(spark, run_join) < 100_000
    assert_same_rows(
        run_join().groupBy("status").count(),
        [("ok", 41_000), ("absent", 1), ("no_path", 1)],
    )


def test_reshuffled_fit_collects_one_matrix_per_epoch_regardless_of_chunk_count(
    spark, monkeypatch
):
    monkeypatch.setattr(stepwise_fit, "STRETCH_BYTES", 0)
    features_expr = "transform(sequence(1, 32), k -> cos(id * k)) AS features"
    samples_df = spark.range(4000).selectExpr(
        "id AS row_no", "sin(id) AS y", features_expr
    )
    matrix_bytes = 8 * 67 * 67
    assert (
        measure_driver_result_bytes(
            spark, lambda: stepwise_fit.fit_with_reshuffling(samples_df, SGDConfig(2))
        )
        < 6 * matrix_bytes
    )


def test_moments_are_aggregated_before_reaching_driver(spark):
    features_expr = "transform(sequence(1, 8), k -> cos(id * k)) AS features"
    label_exprs = (
        f"sin(id + {k}) AS {condition}" for k, condition in enumerate(CONDITIONS)
    )
    samples_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id AS row_no", features_expr, *label_exprs
    )
    fits = []
    result_bytes = measure_driver_result_bytes(
        spark,
        lambda: fits.extend(
            linear_fit.fit_heads(samples_df, SINGLE_CONDITION_TARGETS, width=8)
        ),
    )
    aggregate_bytes = SGDConfig().batches * sum(
        fit.moments.pack().nbytes for fit in fits
    )
    assert result_bytes < 2 * aggregate_bytes and [
        fit.moments.samples for fit in fits
    ] == [300_000] * len(CONDITIONS)

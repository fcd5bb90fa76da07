"""Tests for resuming an interrupted image job from its unfinished ranges. All images are synthetic."""

import numpy as np
import pytest

from filmroom.conditions import CONDITIONS
from filmroom.models.base import ImageNetwork
from filmroom.models.heads import linear_head
from filmroom.plans import ranges
from filmroom.plans.evaluation import compare_models, evaluate_classifiers
from filmroom.plans.fresh_batches import train_on_fresh_batches
from filmroom.plans.linear_training import train_heads
from filmroom.plans.samples import Archive
from filmroom.plans.submissions import make_submission
from filmroom.session import create_small_dataframe
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows

PIXEL_INTENSITIES = range(60)
HEADS = dict.fromkeys(CONDITIONS, linear_head(np.ones((1, 1)), np.zeros(1)))


@pytest.fixture
def counted(spark, monkeypatch):
    """Return a network that outputs each image's pixel intensity and an accumulator counting the images it scores.

    Also sets the range size to twenty images.
    """
    image_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        ranges, "IMAGES_PER_CORE", 20 // spark.sparkContext.defaultParallelism
    )
    return (
        ImageNetwork([], lambda batch: image_count.add(len(batch)) or batch.ravel(), 1),
        image_count,
    )


@pytest.fixture
def table(spark, tmp_path):
    rows = [
        (f"/archive/{intensity}.png", None, None, 1, 1, 1, bytes([intensity]))
        for intensity in PIXEL_INTENSITIES
    ]
    create_small_dataframe(spark, rows, SCHEMAS["xray_images"]).repartition(
        7
    ).write.parquet(f"{tmp_path}/table")
    return spark.read.parquet(f"{tmp_path}/table")


def interrupt_before_last_range(monkeypatch, job) -> None:
    def fail_on_last_range(run, name, build):
        if name == "ranges/2":
            raise TimeoutError
        return original_table(run, name, build)

    original_table = RunFolder.table
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(RunFolder, "table", fail_on_last_range)
        job()


@pytest.mark.parametrize("light", [True, False])
def test_single_file_range_uses_all_cores_only_for_small_images(
    spark, tmp_path, monkeypatch, light
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ranges, "IMAGES_PER_CORE", 25)
    if not light:
        monkeypatch.setattr(ranges, "source_bytes", lambda _: 1 << 40)
    rows = [
        (f"/archive/{index}.png", None, None, 1, 1, 1, b"\0")
        for index in range(50 * cores)
    ]
    create_small_dataframe(spark, rows, SCHEMAS["xray_images"]).write.parquet(
        f"{tmp_path}/table"
    )
    run = RunFolder(spark, f"{tmp_path}/run")
    images_df = spark.read.parquet(f"{tmp_path}/table")
    result_df = ranges.transform_in_ranges(
        run, images_df, lambda df: df.selectExpr("path", "spark_partition_id() AS task")
    )
    assert_same_rows(result_df.select("path"), [row[:1] for row in rows])
    for name in ("ranges/0", "ranges/1"):
        assert len({row.task for row in run.read(name).collect()}) == (
            cores if light else 1
        )

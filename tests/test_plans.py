"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from filmroom.operators import links
from filmroom.operators.inference import extract_features
from filmroom.operators.links import ArchiveLayout
from filmroom.operators.sizing import repartition_if_small
from filmroom.queries import images, manifests, runs, scoring
from filmroom.session import stored
from filmroom.sources import stored_models
from filmroom.sources.manifests import LABEL_COLUMNS, parse_csv
from tests.helpers import get_physical_plan


def find_shuffles(plan: str) -> list[str]:
    """Return the description of each Exchange node in the plan, including the shuffled columns."""
    return re.findall(r"^\(\d+\) Exchange\n(?:.+\n)+", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        manifests.label_mean,
        manifests.dense_index,
        manifests.assign_batches,
        runs.mse,
        runs.epoch_metrics,
        runs.improving_epochs,
        runs.restart_points,
        scoring.attach_ids,
        images.validate_image_links,
    ],
)
def test_relational_queries_run_in_jvm_and_use_equi_joins(
    spark, awkward_dir, as_if_large, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|BroadcastExchange",
        get_physical_plan(query(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [images.to_pixels, images.flip_horizontal, images.preprocess, images.augment],
)
def test_image_jobs_use_single_map_in_arrow_without_shuffle(
    spark, awkward_dir, as_if_large, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert len(
        re.findall(r"^\(\d+\) MapInArrow", plan, re.MULTILINE)
    ) == 1 and not find_shuffles(plan)


def test_link_images_pushes_down_path_filter_and_does_not_shuffle_pixels(
    awkward, as_if_large
):
    backbone = stored_models.backbone(awkward["model_params"])
    manifest_df = links.locate(awkward["label_manifest"], ArchiveLayout().labels)
    linked_df = links.link_images(
        manifest_df, awkward["xray_images"], lambda df: extract_features(df, backbone)
    )
    plan = get_physical_plan(linked_df)
    assert find_shuffles(plan) and not any(
        "pixel_bytes" in shuffle for shuffle in find_shuffles(plan)
    )
    assert "GreaterThanOrEqual(path,/archive/train/)" in plan


def test_small_rows_are_repartitioned_only_for_expensive_work(spark, as_if_large):
    df = spark.range(0, 1000, 1, 2)
    assert [
        repartition_if_small(df, max_rows).rdd.getNumPartitions()
        for max_rows in (None, 500, 10)
    ] == [2, 2, 100]


def test_epoch_metrics_does_not_shuffle_arrays(spark, awkward_dir):
    shuffles = find_shuffles(get_physical_plan(runs.epoch_metrics(spark, awkward_dir)))
    assert shuffles and not any(
        re.search("preds|targets", shuffle) for shuffle in shuffles
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(manifests.select_condition(spark, awkward_dir))
    assert "ReadSchema: struct<row_no:bigint,path:string,pneumonia:double>" in plan
    assert "IsNotNull(path)" in plan and "IsNotNull(pneumonia)" in plan


def test_parse_csv_splits_each_line_once(awkward, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "filmroom.sources.manifests.stored",
        lambda df, name: plans.append(get_physical_plan(df)) or stored(df, name),
    )
    parsed = parse_csv(awkward["manifest_lines"], LABEL_COLUMNS)
    combined_plans = "".join(
        [*plans, get_physical_plan(parsed.records), get_physical_plan(parsed.rejected)]
    )
    assert (
        combined_plans.count("split(")
        == combined_plans.count("manifest_lines.parquet")
        == 1
    )

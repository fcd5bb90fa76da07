"""Test distributed aggregation, gradient descent, and the selection and saving of fitted heads."""

import math
import re
import weakref

import numpy as np
import pytest
from pyspark import TaskContext

from filmroom.conditions import CONDITIONS, Target
from filmroom.models.heads import Linear
from filmroom.operators import linear_fit, reduction
from filmroom.operators.linear_fit import SGDConfig
from filmroom.plans import linear_training
from filmroom.plans.fine_tuning import fine_tune
from filmroom.plans.linear_training import TrainingConfig
from filmroom.plans.samples import Archive
from filmroom.session import create_small_dataframe
from filmroom.sources import stored_models
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import ModelStore
from tests import brute_force
from tests.helpers import assert_same_rows

PNEUMONIA = Target("pneumonia")


@pytest.mark.parametrize("collect_bytes", [reduction.COLLECT_BYTES, 0])
def test_sums_match_with_and_without_tree_aggregation(
    spark, monkeypatch, collect_bytes
):
    monkeypatch.setattr(reduction, "COLLECT_BYTES", collect_bytes)
    monkeypatch.setattr(reduction, "SLICE_VALUES", 1)
    totals = reduction.sum_arrays(
        spark.range(0, 1000, 1, 40),
        lambda batch: ((n % 3, np.array([1, n])) for n in batch["id"].to_pylist()),
        6,
    )
    expected = {
        key: [len(range(key, 1000, 3)), sum(range(key, 1000, 3))] for key in range(3)
    }
    assert {key: total.tolist() for key, total in totals.items()} == expected


def test_sgd_steps_and_learning_rate_schedule_match_hand_computed_values(spark):
    label_schema = ", ".join(f"{condition} double" for condition in CONDITIONS)
    rows = [(1, [1.0], *[1.0] * 9), (2, [2.0], *[-1.0] * 9)]
    samples_df = create_small_dataframe(
        spark, rows, f"row_no bigint, features array<float>, {label_schema}"
    )
    (fit,) = linear_fit.fit_heads(
        samples_df, [PNEUMONIA], SGDConfig(epochs=2, rate=0.1, batches=1), width=1
    )
    assert np.allclose(
        [epoch.parameters for epoch in fit.epochs], [[[-0.1, 0]], [[-0.24, 0.03]]]
    )
    assert [SGDConfig().rate_at(epoch) for epoch in (0, 6, 7, 14, 21)] == pytest.approx(
        [1e-3, 1e-3, 1e-4, 1e-5, 1e-6]
    )


def test_single_row_final_batch_does_not_bias_fit(spark):
    outlier = max(range(129), key=brute_force.digest)
    label_exprs = (f"double(id = {outlier}) AS {condition}" for condition in CONDITIONS)
    samples_df = spark.range(129).selectExpr(
        "id AS row_no", "array(0D) AS features", *label_exprs
    )
    sgd_config = SGDConfig(epochs=1000, step_size=1000, batch_size=128)
    (fit,) = linear_fit.fit_heads(samples_df, [PNEUMONIA], sgd_config, width=1)
    assert fit.epochs[-1].parameters[0, -1] == pytest.approx(1 / 129, rel=0.01)


def test_training_saves_lowest_loss_head_or_falls_back_to_initial_weights(
    spark, awkward, tmp_path
):
    inputs = (
        awkward["label_manifest"],
        Archive(awkward["xray_images"]),
        stored_models.backbone(awkward["model_params"]),
    )
    targets = [PNEUMONIA, Target("fracture")]
    epochs_df = linear_training.train_heads(
        *inputs, targets, str(tmp_path), TrainingConfig(metric="loss")
    )
    best = min(
        epochs_df.filter("target = 'pneumonia'").collect(),
        key=lambda row: (row.val_loss, row.epoch),
    )
    assert epochs_df.filter("selected").collect() == [best]
    store = ModelStore(spark, str(tmp_path / "models"))
    run = RunFolder(spark, str(tmp_path))
    assert store.load("pneumonia", Linear()).tensors["fc.weight"].tolist() == [
        best.weights
    ]
    assert not store.load("fracture", Linear()).tensors["fc.weight"].any()
    assert run.read("history").count() == 2 * 25 * 2
    assert_same_rows(
        run.read("summary").select("target", "epoch"),
        [("pneumonia", best.epoch), ("fracture", -1)],
    )


def test_sum_arrays_task_count_scales_with_input_size(spark, monkeypatch):
    def count_tasks() -> int:
        df = spark.range(0, 70, 1, 70)
        return len(
            reduction.sum_arrays(
                df, lambda _: [(TaskContext.get().partitionId(), np.ones(1))], 70
            )
        )

    assert count_tasks() == 64
    monkeypatch.setattr(reduction, "TASK_BYTES", 8)
    assert count_tasks() == 70


@pytest.mark.parametrize(
    "job", [linear_training.fit_each_condition, linear_training.fit_converged_heads]
)
def test_saved_linear_heads_match_reported_parameters(spark, awkward, tmp_path, job):
    store = ModelStore(spark, f"{tmp_path}/models")
    for row in (
        job(awkward["label_manifest"], awkward["image_features"], str(tmp_path))
        .filter("n > 0")
        .collect()
    ):
        tensors = store.load(CONDITIONS[row.k], Linear()).tensors
        assert (tensors["fc.weight"].tolist(), tensors["fc.bias"].tolist()) == (
            [row.weights],
            [row.bias],
        )

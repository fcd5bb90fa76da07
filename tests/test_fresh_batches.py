"""Compare SGD steps composed and replayed in parallel with a sequential reference implementation."""

from collections import defaultdict

import numpy as np

from filmroom.models.heads import Linear
from filmroom.operators import stepwise_fit
from filmroom.operators.linear_fit import SGDConfig
from filmroom.operators.metrics import epoch_metrics
from filmroom.plans.fresh_batches import train_on_fresh_batches
from filmroom.plans.samples import Archive
from filmroom.queries import training
from filmroom.session import create_small_dataframe
from filmroom.sources import stored_models
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import ModelStore
from filmroom.sources.tables import Tables
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows


def replay_gradient_descent(
    log_rows: list[tuple], samples: list[tuple], epochs: int, batch_size: int
) -> tuple[list, list]:
    """Run sequential SGD on the batches in ``log_rows`` and return the predictions and end-of-epoch parameters.

    Every batch except the last of each phase must be full.
    """
    batch_ids = {(epoch, row_no): batch for epoch, row_no, _, batch, *_ in log_rows}
    outputs = []
    epoch_parameters = []
    parameters, velocity = np.zeros(len(samples[0][1]) + 1 if samples else 1), 0
    for epoch in range(epochs):
        for phase, phase_samples in zip(("train", "val"), brute_force.split(samples)):
            batches = defaultdict(list)
            for sample in phase_samples:
                batches[batch_ids[epoch, sample[0]]].append(sample)
            for batch_id, batch in sorted(batches.items()):
                assert len(batch) == min(
                    batch_size, len(phase_samples) - batch_id * batch_size
                )
                x, y = brute_force.matrices(batch)
                x, y = np.column_stack([x, np.ones(len(x))]), y[:, 0]
                outputs += [
                    (epoch, row[0], phase, batch_id, *pair)
                    for row, *pair in zip(batch, y, x @ parameters)
                ]
                if phase == "train":
                    velocity = 0.9 * velocity + 2 * (x @ parameters - y) @ x / len(y)
                    parameters = parameters - 0.001 * 0.1 ** (epoch // 7) * velocity
        epoch_parameters.append(parameters)
    return outputs, epoch_parameters


def test_train_on_fresh_batches_matches_sequential_sgd(spark, data_dir, brute):
    log_rows = collect_rows(training.train_on_fresh_batches(spark, data_dir))
    outputs, _ = replay_gradient_descent(
        log_rows, brute.samples("pneumonia", brute.features), 25, 128
    )
    hit_epochs = [
        epoch
        for epoch, _, phase, _, y, pred in outputs
        if phase == "val" and abs(pred - y) < 0.02
    ]
    best_epoch = brute_force.earliest_best_epoch(
        [hit_epochs.count(epoch) for epoch in range(25)]
    )
    assert_same_rows(log_rows, [(*row, row[0] == best_epoch) for row in outputs])


def test_chunked_fit_matches_sequential_sgd_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(stepwise_fit, "STRETCH_BYTES", 1500)
    rng = np.random.default_rng(0)
    samples = [
        (n, rng.normal(size=3), rng.normal(size=1))
        for n in sorted(range(400), key=brute_force.digest)
    ]
    samples_df = create_small_dataframe(
        spark,
        [(n, x, y[0]) for n, x, y in samples],
        "row_no bigint, features array<double>, y double",
    )
    sgd_config = SGDConfig(epochs=9, batch_size=7)
    fit, refit = (
        stepwise_fit.fit_with_reshuffling(df, sgd_config, width=3)
        for df in (samples_df, samples_df.repartition(5))
    )
    log_rows = collect_rows(fit.outputs)
    outputs, epoch_parameters = replay_gradient_descent(log_rows, samples, 9, 7)
    assert_same_rows(log_rows, outputs, 1e-12)
    assert_same_rows(refit.outputs, log_rows, 0)
    assert np.allclose(
        [epoch.parameters[0] for epoch in fit.epochs], epoch_parameters, 0, 1e-12
    )


def test_logged_predictions_match_metrics_and_saved_head(spark, given_dir, tmp_path):
    tables = Tables(spark, str(given_dir / "sf0.01"))
    run = RunFolder(spark, str(tmp_path))
    manifest_df = tables["label_manifest"].selectExpr(
        "* EXCEPT (pneumonia)", "pneumonia / 30 AS pneumonia"
    )
    inputs = (
        manifest_df,
        Archive(tables["xray_images"]),
        stored_models.backbone(tables["model_params"]),
    )
    log_df = train_on_fresh_batches(*inputs, "pneumonia", run.path, SGDConfig(epochs=3))
    metrics_df = epoch_metrics(Tables(spark, run.path)["epoch_scores"]).select(
        "epoch", "phase", "n", "loss", "acc"
    )
    assert_same_rows(metrics_df, collect_rows(run.read("history")), 1e-6)

    rows = (
        log_df.filter("selected AND phase = 'val'")
        .join(run.read("samples"), "row_no")
        .collect()
    )
    head = ModelStore(spark, f"{tmp_path}/models").load("pneumonia", Linear())
    assert np.allclose(
        head(np.array([row.features for row in rows]))[:, 0],
        [row.pred for row in rows],
        0,
        1e-12,
    )

"""Test training queries against row-by-row reference gradient descent and model quality thresholds."""

import numpy as np
import pytest

from filmroom.conditions import CONDITIONS
from filmroom.queries import training
from tests import brute_force
from tests.brute_force import (
    sequential_batches,
    hash_batches,
    run_sgd,
    earliest_best_epoch,
    matrices,
    evaluate,
    split,
)
from tests.helpers import assert_same_rows, collect_rows


def test_fit_head(spark, data_dir, brute):
    samples = brute.samples("pneumonia", brute.vectors)
    expected = [
        (
            epoch,
            len(samples),
            lr,
            evaluate(samples, weights, bias)[0],
            weights[0],
            bias[0],
        )
        for epoch, (lr, weights, bias) in enumerate(
            run_sgd(hash_batches(samples), 1, 25)
        )
    ]
    assert_same_rows(training.fit_head(spark, data_dir), expected)


def test_resume_training(spark, data_dir, brute):
    samples = brute.samples("pneumonia", brute.vectors)
    expected = [
        (
            epoch,
            1 if epoch <= 9 else 2,
            lr,
            evaluate(samples, weights, bias)[0],
            weights[0],
            bias[0],
        )
        for epoch, (lr, weights, bias) in enumerate(
            run_sgd(hash_batches(samples), 1, 25)
        )
    ]
    assert_same_rows(training.resume_training(spark, data_dir), expected)


def test_fit_multi_head(spark, data_dir, brute):
    samples = brute.samples("all", brute.vectors)
    expected = [
        (
            epoch,
            k,
            len(samples),
            evaluate(samples, weights, bias, k)[0],
            weights[k],
            bias[k],
        )
        for epoch, (_, weights, bias) in enumerate(run_sgd(hash_batches(samples), 9, 2))
        for k in range(9)
    ]
    assert_same_rows(training.fit_multi_head(spark, data_dir), expected)


def test_fit_per_condition(spark, data_dir, brute):
    expected = []
    for k, name in enumerate(CONDITIONS):
        samples = brute.samples(name, brute.vectors)
        _, weights, bias = run_sgd(hash_batches(samples), 1, 25)[-1]
        expected.append(
            (k, len(samples), evaluate(samples, weights, bias)[0], weights[0], bias[0])
        )
    assert_same_rows(training.fit_per_condition(spark, data_dir), expected)


def test_fit_converged_heads(spark, data_dir, brute):
    result = sorted(collect_rows(training.fit_converged_heads(spark, data_dir)))
    assert [row[0] for row in result] == list(range(9))
    for k, n, loss, weights, bias in result:
        samples = brute.samples(CONDITIONS[k], brute.vectors)
        assert n == len(samples)
        if samples:
            assert loss == pytest.approx(
                evaluate(samples, np.array([weights]), bias)[0], abs=1e-9
            )
            assert loss == pytest.approx(
                brute_force.least_squares_loss(samples), abs=1e-7
            )
        else:
            assert (loss, weights, bias) == (None, None, None)


def test_fit_with_validation(spark, data_dir, brute):
    train, val = split(brute.samples("pneumonia", brute.vectors))
    heads = [head for _, *head in run_sgd(hash_batches(train), 1, 25)]
    losses, accuracies = zip(*(evaluate(val, *head) for head in heads))
    best_epoch = earliest_best_epoch(list(accuracies))
    improved = [
        bool(val) and losses[epoch] < min([1e9, *losses[:epoch]]) for epoch in range(25)
    ]
    expected = [
        (
            epoch,
            phase,
            len(samples),
            *evaluate(samples, *head),
            epoch == best_epoch,
            improved[epoch],
        )
        for epoch, head in enumerate(heads)
        for phase, samples in (("train", train), ("val", val))
    ]
    assert_same_rows(training.fit_with_validation(spark, data_dir), expected)


def test_fit_mlp_head(spark, data_dir, brute):
    samples = brute.samples("pneumonia", brute.vectors)
    losses = (
        brute_force.adam_losses(brute.models["feature_dense"], samples, 20)
        if samples
        else [None] * 21
    )
    expected = [(step, len(samples), loss) for step, loss in enumerate(losses)]
    assert_same_rows(training.fit_mlp_head(spark, data_dir), expected)


def expected_training_rows(brute, target: str, epochs: int) -> list[tuple]:
    """Return the expected rows for training on images, after checking the reference SGD run against loss thresholds."""
    train, val = split(brute.samples(target, brute.features))
    history = run_sgd(
        sequential_batches(train), 9 if target == "all" else 1, epochs, by_size=True
    )
    best_epoch = earliest_best_epoch(
        [evaluate(val, weights, bias)[1] for _, weights, bias in history]
    )
    rows = [
        (
            epoch,
            len(train),
            len(val),
            lr,
            *evaluate(train, *head),
            *evaluate(val, *head),
            epoch == best_epoch,
        )
        + ((head[0].ravel(), head[1]) if target == "all" else (head[0][0], head[1][0]))
        for epoch, (lr, *head) in enumerate(history)
    ]
    if len(train) >= 400:
        labels = matrices(train)[1]
        losses = [row[4] for row in rows]
        baseline_loss = (labels**2).mean()
        if target == "all":
            assert max(losses) <= baseline_loss and (
                len(train) < 4000 or losses[-1] < labels.var(axis=0).mean()
            )
        else:
            improvement_ratio = (baseline_loss - losses[-1]) / (
                baseline_loss - brute_force.least_squares_loss(train)
            )
            assert improvement_ratio >= (0.7 if len(train) < 4000 else 0.9)
    return rows


def test_train_condition_model(spark, data_dir, brute):
    assert_same_rows(
        training.train_condition_model(spark, data_dir),
        expected_training_rows(brute, "pneumonia", 25),
    )


def test_train_all_conditions_model(spark, data_dir, brute):
    assert_same_rows(
        training.train_all_conditions_model(spark, data_dir),
        expected_training_rows(brute, "all", 2),
    )


def test_train_each_condition(spark, data_dir, brute):
    expected = [
        (k, *row)
        for k, name in enumerate(CONDITIONS)
        for row in expected_training_rows(brute, name, 25)
    ]
    assert_same_rows(training.train_each_condition(spark, data_dir), expected)


def expected_submission_rows(brute, features: dict) -> list[tuple]:
    epoch, weights, bias = brute_force.fit_best_head(
        brute.samples("all", features), 9, 2
    )
    scores = {path: weights @ vector + bias for path, vector in features.items()}
    return [
        (
            row["row_no"],
            row["id_list"],
            row["id"],
            epoch,
            *scores.get(row["at"], [None] * 9),
        )
        for row in brute.ids()
    ]


def test_train_and_submit(spark, data_dir, brute):
    assert_same_rows(
        training.train_and_submit(spark, data_dir),
        expected_submission_rows(brute, brute.features),
    )


def test_train_and_submit_from_features(spark, data_dir, brute):
    ingested_features = {
        path: brute.backbone(row["image"])
        for path, row in brute.accepted_deliveries.items()
    }
    expected = expected_submission_rows(brute, brute.features | ingested_features)
    assert_same_rows(training.train_and_submit_from_features(spark, data_dir), expected)


def test_train_on_augmented_views(spark, data_dir, brute):
    def extract_features(view):
        means = np.broadcast_to(
            view.reshape(-1, 8, 32, 8, 32).mean(axis=(2, 4)) / 255, (3, 8, 8)
        )
        return np.maximum(
            0, model["proj.bias"] + (model["proj.weight"] * means).sum(axis=(1, 2, 3))
        )

    model = brute.models["backbone"]
    variants = ("plain", "flipped", "dull")
    train, val = ({variant: [] for variant in variants} for _ in range(2))
    for dataset, samples in zip(
        (train, val), split(brute.samples("cardiomegaly", brute.images))
    ):
        for row_no, image, y in samples:
            for variant, view in brute_force.augmented_views(image).items():
                dataset[variant].append((row_no, extract_features(view), y))
    heads = [head for _, *head in run_sgd(hash_batches(sum(train.values(), [])), 1, 25)]
    best_epoch = (
        np.argmin([evaluate(sum(val.values(), []), *head)[0] for head in heads])
        if val["plain"]
        else None
    )
    expected = [
        (epoch, variant, len(train[variant]), len(val[variant]))
        + (
            evaluate(train[variant], *head)[0],
            evaluate(val[variant], *head)[0],
            epoch == best_epoch,
            head[0][0],
            head[1][0],
        )
        for epoch, head in enumerate(heads)
        for variant in variants
    ]
    assert_same_rows(training.train_on_augmented_views(spark, data_dir), expected)


def test_train_dense_with_checkpoints_beats_mean_baseline_on_validation_set(
    spark, given_dir
):
    dataset_dir = str(given_dir / "sf0.01")
    brute = brute_force.BruteForce(dataset_dir)
    train, val = split(brute.samples("pneumonia", brute.vectors))
    history = sorted(
        training.train_dense_with_checkpoints(spark, dataset_dir).collect()
    )
    losses = [row.val_loss for row in history]
    assert [row[:3] for row in history] == [
        (epoch, len(train), len(val)) for epoch in range(100)
    ]
    assert [row.saved for row in history] == [
        loss < min([1e9, *losses[:epoch]]) for epoch, loss in enumerate(losses)
    ]
    assert (
        min(losses)
        < 0.85 * ((matrices(val)[1] - matrices(train)[1].mean()) ** 2).mean()
    )


def test_dense_checkpoint_submission_reproduces_val_loss_and_correlates_with_linear_head(
    spark, given_dir
):
    dataset_dir = str(given_dir / "sf0.01")
    brute = brute_force.BruteForce(dataset_dir)
    train, val = split(brute.samples("pneumonia", brute.vectors))
    rows = training.dense_checkpoint_submission(spark, dataset_dir).collect()
    scores = {(row.origin, row.row_no): row.pneumonia for row in rows}
    ((_, val_loss),) = {(row.epoch, row.val_loss) for row in rows}
    assert len(rows) == len(val) + len(brute.ids("solution"))
    assert val_loss == pytest.approx(
        np.mean([(scores["val", row_no] - y[0]) ** 2 for row_no, _, y in val])
    )

    x, y = matrices(train)
    linear_weights = np.linalg.lstsq(np.column_stack([x, np.ones(len(x))]), y)[0][
        :-1, 0
    ]
    scored_rows = [
        row for row in brute.ids("solution") if scores["ids", row["row_no"]] is not None
    ]
    assert scored_rows == [
        row for row in brute.ids("solution") if row["path"] in brute.vectors
    ]
    score_pairs = [
        (scores["ids", row["row_no"]], brute.vectors[row["path"]] @ linear_weights)
        for row in scored_rows
    ]
    assert np.corrcoef(np.transpose(score_pairs))[0, 1] > 0.6

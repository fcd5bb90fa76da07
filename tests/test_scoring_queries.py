"""Test scoring and evaluation queries against a brute-force reference implementation."""

from collections import defaultdict

import numpy as np
import pytest

from filmroom.conditions import CONDITIONS
from filmroom.queries import runs, scoring
from tests import brute_force
from tests.brute_force import is_finite
from tests.helpers import assert_same_rows, collect_rows


def test_make_submission(spark, data_dir, brute):
    expected = [
        (
            row["row_no"],
            row["id"],
            *brute.scores("image_all", brute.features.get(row["at"])),
        )
        for row in brute.ids("solution")
    ]
    assert_same_rows(scoring.make_submission(spark, data_dir), expected)


def test_make_condition_submission(spark, data_dir, brute):
    expected = [
        (
            row["row_no"],
            row["id"],
            *brute.scores("image_pleural_effusion", brute.features.get(row["at"])),
        )
        for row in brute.ids("solution")
    ]
    assert_same_rows(scoring.make_condition_submission(spark, data_dir), expected)


def test_make_conv_submission(spark, data_dir, brute):
    def score_image(image):
        pooled = brute_force.pool(brute_force.grey(image))
        return brute_force.conv_network(brute.models["conv_pneumonia"], pooled[None])[
            0, 0
        ]

    expected = [
        (
            row["row_no"],
            row["id"],
            score_image(brute.images[row["at"]]) if row["at"] in brute.images else None,
        )
        for row in brute.ids("solution")
    ]
    assert_same_rows(scoring.make_conv_submission(spark, data_dir), expected)


def test_resume_scoring(spark, data_dir, brute):
    saved = [
        row
        for row in brute.table("saved_scores")
        if (row["id_list"], row["score_set"]) == ("test", "all")
    ]
    saved.sort(key=lambda row: (row["batch_no"], row["slot"]))
    expected = []
    for position, row in enumerate(brute.ids("test")):
        if position < len(saved):
            origin, scores = "saved", (saved[position]["scores"] + [None] * 9)[:9]
        else:
            origin = "scored" if row["at"] in brute.features else "failed"
            scores = brute.scores("image_all", brute.features.get(row["at"]))
        expected.append(
            (
                row["row_no"],
                row["id"],
                origin,
                *(score if is_finite(score) else None for score in scores),
            )
        )
    assert_same_rows(scoring.resume_scoring(spark, data_dir), expected)


def test_score_dense_head(spark, data_dir, brute):
    scores = {
        path: brute_force.dense(brute.models["feature_dense"], x)[0]
        for path, x in brute.vectors.items()
    }
    expected = {
        row["path"]: scores.get(row["path"]) for row in brute.table("image_features")
    }
    assert_same_rows(scoring.score_dense_head(spark, data_dir), expected.items())


def test_evaluate_snapshots(spark, data_dir, brute):
    condition_by_run = {
        row["run_id"]: row["condition_k"] for row in brute.table("training_runs")
    }
    targets = {None: "all", **dict(enumerate(CONDITIONS))}
    samples = {
        k: brute_force.matrices(brute.samples(name, brute.vectors))
        for k, name in targets.items()
    }
    snapshots = defaultdict(dict)
    for row in brute.table("epoch_params"):
        if row["run_id"] in condition_by_run:
            snapshots[row["run_id"], row["epoch"]][row["tensor_name"]] = (
                row["shape"],
                row["weights"] or [],
            )

    expected = []
    for (run_id, epoch), tensors in snapshots.items():
        k = 9 if condition_by_run[run_id] is None else 1
        specs = {
            name: (shape, len(values), all(map(is_finite, values)))
            for name, (shape, values) in tensors.items()
        }
        if specs == {"fc.weight": ([k, 32], 32 * k, True), "fc.bias": ([k], k, True)}:
            x, y = samples.get(condition_by_run[run_id], ([], []))
            weight = np.reshape(tensors["fc.weight"][1], (k, 32))
            bias = tensors["fc.bias"][1]
            expected.append(
                (
                    run_id,
                    epoch,
                    len(x),
                    ((x @ weight.T + bias - y) ** 2).mean() if len(x) else None,
                )
            )
    assert_same_rows(scoring.evaluate_snapshots(spark, data_dir), expected)


def test_compare_models(spark, data_dir, brute):
    expected = []
    for k, name in enumerate(CONDITIONS):
        samples = brute.samples(name, brute.features)
        labels = np.array([y[0] for _, _, y in samples])
        predictions = {
            "all": [brute.scores("image_all", x)[k] for _, x, _ in samples],
            "single": [brute.scores(f"image_{name}", x)[0] for _, x, _ in samples],
            "mean": labels.mean() if samples else [],
        }
        for model, predicted in predictions.items():
            errors = predicted - labels
            expected.append(
                (
                    k,
                    model,
                    len(samples),
                    (errors**2).mean() if samples else None,
                    sum(abs(errors) < 0.02),
                )
            )
    assert_same_rows(scoring.compare_models(spark, data_dir), expected)


def test_approx_model_error(spark, data_dir, brute):
    result = sorted(collect_rows(scoring.approx_model_error(spark, data_dir)))
    assert [row[0] for row in result] == list(range(9))
    for k, n, n_scored, estimate in result:
        samples = brute.samples(CONDITIONS[k], brute.features)
        squared_errors = np.array(
            [(brute.scores("image_all", x)[k] - y[0]) ** 2 for _, x, y in samples]
        )
        assert (n, n_scored) == (len(samples), min(len(samples), 2000))
        if n == 0:
            assert estimate is None
        else:
            tolerance = (
                1e-9 if n == n_scored else 5 * squared_errors.std() / n_scored**0.5
            )
            assert estimate == pytest.approx(squared_errors.mean(), abs=tolerance)


def test_approx_error_quantiles(spark, data_dir, brute):
    errors = defaultdict(dict)
    for row in brute.table("epoch_scores"):
        preds = row["preds"] or []
        targets = row["targets"] or []
        if len(preds) == len(targets) > 0 and all(map(is_finite, preds + targets)):
            errors[row["run_id"], row["epoch"], row["phase"]][row["sample_no"]] = abs(
                np.subtract(preds, targets)
            )

    result = collect_rows(runs.approx_error_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(errors)
    for run_id, epoch, phase, n_values, *estimates in result:
        values = np.concatenate(list(errors[run_id, epoch, phase].values()))
        assert n_values == len(values)
        assert (
            values.min() <= estimates[0] <= estimates[1] <= estimates[2] <= values.max()
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values < estimate).sum() <= (quantile + 0.005) * n_values + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * n_values - 1

"""Test cross-validation against per-fold SGD, and classifier metrics against a pairwise reference."""

import numpy as np

from filmroom.conditions import CONDITIONS
from filmroom.models.heads import Linear
from filmroom.operators import curves
from filmroom.operators.linear_fit import SGDConfig
from filmroom.plans.cross_validation import LEARNING_RATES, cross_validate_heads
from filmroom.queries import scoring, training
from filmroom.session import create_small_dataframe
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import ModelStore
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows


def compute_classifier_metrics(scores: list[float], labels: list[float]) -> tuple:
    positive, negative = (
        np.round([s for s, y in zip(scores, labels) if y == sign], 9)
        for sign in (1, -1)
    )
    if not (len(positive) and len(negative)):
        return len(positive), len(negative), *[None] * 5
    tp_fp = {
        t: (int((positive >= t).sum()), int((negative >= t).sum()))
        for t in {*positive, *negative}
    }
    best_threshold = max(
        tp_fp,
        key=lambda t: (tp_fp[t][0] * len(negative) - tp_fp[t][1] * len(positive), t),
    )
    auc = (np.sign(positive[:, None] - negative) + 1).mean() / 2
    average_precision = np.mean([tp_fp[t][0] / sum(tp_fp[t]) for t in positive])
    return (
        len(positive),
        len(negative),
        auc,
        average_precision,
        best_threshold,
        *tp_fp[best_threshold],
    )


def test_evaluate_classifiers(spark, data_dir, brute):
    expected = []
    for k, name in enumerate(CONDITIONS):
        samples = brute.samples(name, brute.features)
        scores = [brute.scores(f"image_{name}", x)[0] for _, x, _ in samples]
        expected.append(
            (k, *compute_classifier_metrics(scores, [y[0] for _, _, y in samples]))
        )
    assert_same_rows(scoring.evaluate_classifiers(spark, data_dir), expected)


def test_metrics_handle_tied_nearly_equal_and_extreme_scores(spark, as_if_large):
    rng = np.random.default_rng(0)
    scores = rng.choice(
        [0.0, -0.0, 1e-10, 1e-9, 0.25, 0.25, -3.0, 1e30, *rng.normal(size=12)], (300, 9)
    )
    labels = rng.choice([1.0, -1.0, 0.0, 2.5, np.nan], (300, 9))
    labels[:, 0], scores[:, 1] = 1, 0.5
    schema = (
        f"scores array<double>, {', '.join(f'{name} double' for name in CONDITIONS)}"
    )
    counts_df = curves.count_scores(
        create_small_dataframe(spark, zip(scores, *labels.T), schema)
    )
    expected = [
        (k, *compute_classifier_metrics(scores[:, k], labels[:, k])) for k in range(9)
    ]
    assert_same_rows(curves.summarise_curves(curves.curves(counts_df)), expected)


def test_cross_validate_heads(spark, data_dir, brute):
    def fit(samples: list, rate: float) -> np.ndarray:
        batches = list(map(to_xy, brute_force.hash_batches(samples)))
        parameters = np.zeros(33)
        velocity = 0
        for epoch, (x, y) in (
            (epoch, batch) for epoch in range(25) for batch in batches
        ):
            velocity = 0.9 * velocity + 2 * (x @ parameters - y) @ x / len(y)
            parameters = parameters - rate * 0.1 ** (epoch // 7) * velocity
        return parameters

    def to_xy(samples: list) -> tuple[np.ndarray, np.ndarray]:
        return np.array([[*x, 1] for _, x, _ in samples]).reshape(-1, 33), np.array(
            [y[0] for _, _, y in samples]
        )

    patients = {
        row["row_no"]: row["patient_id"] for row in brute.table("label_manifest")
    }
    fold_by_row = {
        key: int(brute_force.digest("" if pid is None else pid)[:8], 16) % 5
        for key, pid in patients.items()
    }
    expected = []
    for k, name in enumerate(CONDITIONS):
        samples, losses = brute.samples(name, brute.vectors), []
        folds = [
            to_xy([sample for sample in samples if fold_by_row[sample[0]] == fold])
            for fold in range(5)
        ]
        for rate in LEARNING_RATES:
            heads = [
                fit(
                    [sample for sample in samples if fold_by_row[sample[0]] != fold],
                    rate,
                )
                for fold in range(5)
            ]
            errors = np.concatenate(
                [x @ head - y for (x, y), head in zip(folds, heads)]
            )
            losses.append((errors**2).mean() if samples else None)
        for index, (rate, loss) in enumerate(zip(LEARNING_RATES, losses)):
            selected = bool(samples) and index == losses.index(min(losses))
            *weights, bias = fit(samples, rate) if selected else [None]
            fold_sizes = [len(y) for _, y in folds]
            expected.append(
                (
                    k,
                    index,
                    rate,
                    len(samples),
                    fold_sizes,
                    loss,
                    selected,
                    weights or None,
                    bias,
                )
            )
    assert_same_rows(training.cross_validate_heads(spark, data_dir), expected, 1e-8)


def test_skips_diverging_learning_rate_and_stores_consistent_results(
    spark, awkward, tmp_path
):
    inputs = awkward["label_manifest"], awkward["image_features"], str(tmp_path)
    cv_df = cross_validate_heads(
        *inputs, rates=[1e9, 0.002, 0.002], folds=3, descent=SGDConfig(epochs=6)
    )
    assert cv_df.filter(
        "candidate = 0 AND cv_loss IS NOT NULL OR selected != (candidate = 1 AND n > 0)"
    ).isEmpty()
    errors_df = (
        RunFolder(spark, str(tmp_path))
        .read("predictions")
        .selectExpr("k", "pow(pred - y, 2) AS square")
    )
    assert_same_rows(
        errors_df.groupBy("k").avg("square"),
        collect_rows(cv_df.filter("selected").select("k", "cv_loss")),
    )
    head = ModelStore(spark, f"{tmp_path}/models").load("pneumonia", Linear())
    assert head.tensors["fc.weight"].tolist() == [
        cv_df.filter("selected AND k = 4").first().weights
    ]

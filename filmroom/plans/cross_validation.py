"""Select each head's learning rate using k-fold cross-validation grouped by patient.

A single pass aggregates moments by condition, fold and batch. Sums of these are enough to fit on any set of folds
and evaluate on any other, so additional candidates need no extra passes over the samples.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import CONDITIONS, SINGLE_CONDITION_TARGETS, Target
from filmroom.functions.expressions import seeded_digest
from filmroom.models.heads import FEATURE_WIDTH, stack_heads
from filmroom.operators.inference import score_head
from filmroom.operators.labels import labels_long
from filmroom.operators.linear_fit import SGDConfig, Epoch, run_sgd
from filmroom.operators.links import attach_vectors
from filmroom.operators.moments import Moments, numbered_moments, with_groups
from filmroom.plans.linear_training import model_store
from filmroom.plans.samples import store_samples
from filmroom.session import run_concurrently, create_small_dataframe
from filmroom.sources.run_folder import RunFolder

LEARNING_RATES = (0.0001, 0.001, 0.01)

_CANDIDATE_SCHEMA = """k int, candidate int, rate double, n bigint, fold_sizes array<bigint>, cv_loss double,
                selected boolean, weights array<double>, bias double"""


@dataclass(frozen=True)
class _FoldMoments:
    """One condition's moments, keyed by ``batch * count + fold``, where ``count`` is the number of folds."""

    target: Target
    moments: Mapping[int, Moments]
    count: int
    width: int

    def held_out(self, fold: int) -> Moments:
        fold_parts = [
            part
            for group_id, part in self.moments.items()
            if group_id % self.count == fold
        ]
        return Moments.total(fold_parts, self.target, self.width)

    def fit(self, descent: SGDConfig, held_out_fold: int | None = None) -> Epoch:
        moments_by_batch = defaultdict(list)
        initial_epoch = Epoch.initial(self.target, self.width)
        for group_id, part in self.moments.items():
            if group_id % self.count != held_out_fold:
                moments_by_batch[group_id // self.count].append(part)
        batches = [
            Moments.total(parts, self.target, self.width)
            for parts in moments_by_batch.values()
        ]
        return [initial_epoch, *run_sgd(batches, initial_epoch, descent)][-1]

    def loss(self, heads: Sequence[Epoch]) -> float | None:
        """Return the out-of-fold mean squared error, given one head per fold, or None if undefined or not finite."""
        pairs = [
            (moments, head)
            for moments, head in zip(map(self.held_out, range(self.count)), heads)
            if moments.samples
        ]
        squared_error = sum(
            moments.losses(head.parameters)[0] * moments.samples
            for moments, head in pairs
        )
        return (
            squared_error / sum(moments.samples for moments, _ in pairs)
            if pairs and math.isfinite(squared_error)
            else None
        )


def cross_validate_heads(
    manifest: DataFrame,
    vectors: DataFrame,
    output: str,
    rates: Sequence[float] = LEARNING_RATES,
    folds: int = 5,
    descent: SGDConfig = SGDConfig(),
    seed: int = 42,
    width: int = FEATURE_WIDTH,
    strict: bool = False,
) -> DataFrame:
    """Return one row per condition ``k`` and candidate learning rate, with its held-out loss (null if it diverges).

    The first candidate with the lowest loss is marked ``selected``, refitted on all samples and saved in ``models``
    under the condition's name. The job also writes ``samples``, ``rejected`` and the selected candidates'
    out-of-fold ``predictions`` to ``output``.
    """
    if folds < 2 or not rates:
        raise ValueError("cross-validation needs at least two folds and one rate")
    run = RunFolder(manifest.sparkSession, output).claim(
        rates=rates, folds=folds, descent=descent, seed=seed
    )
    patient_digest = seeded_digest("coalesce(string(patient_id), '')", seed)
    labelled_df = manifest.filter(
        " OR ".join(target.is_sample for target in SINGLE_CONDITION_TARGETS)
    ).selectExpr(
        "row_no",
        "path",
        f"{SGDConfig(batches=folds).dealt_batch(patient_digest)} AS fold",
        *CONDITIONS,
    )
    samples = store_samples(
        run, lambda: attach_vectors(labelled_df, vectors, width), strict
    )
    group_expr = (
        f"{descent.dealt_batch(seeded_digest('row_no', seed))} * {folds:d} + fold"
    )
    grouped_df = with_groups(
        samples, SINGLE_CONDITION_TARGETS, [group_expr] * len(CONDITIONS)
    )

    rows, refitted_heads, fold_heads = [], {}, []
    for k, moments in enumerate(
        numbered_moments(
            grouped_df, SINGLE_CONDITION_TARGETS, descent.batches * folds, width
        )
    ):
        fold_moments, candidates = _FoldMoments(
            SINGLE_CONDITION_TARGETS[k], moments, folds, width
        ), [replace(descent, rate=r) for r in rates]
        with np.errstate(over="ignore", invalid="ignore"):
            heads = [
                [fold_moments.fit(candidate, fold) for fold in range(folds)]
                for candidate in candidates
            ]
            losses = [fold_moments.loss(candidate_heads) for candidate_heads in heads]
        best_index = min(
            (index for index, loss in enumerate(losses) if loss is not None),
            key=losses.__getitem__,
            default=None,
        )
        fold_sizes = [fold_moments.held_out(fold).samples for fold in range(folds)]
        parameters = {}
        if best_index is not None:
            final_epoch = fold_moments.fit(candidates[best_index])
            refitted_heads[CONDITIONS[k]], parameters[best_index] = final_epoch.head, (
                final_epoch.parameters[0, :-1],
                final_epoch.parameters[0, -1],
            )
        fold_heads += [epoch.head for epoch in heads[best_index or 0]]
        for index, (rate, loss) in enumerate(zip(rates, losses)):
            rows.append(
                (
                    k,
                    index,
                    rate,
                    sum(fold_sizes),
                    fold_sizes,
                    loss,
                    index == best_index,
                    *parameters.get(index, (None, None)),
                )
            )

    scored_labels = labels_long(
        score_head(
            samples.select("row_no", "fold", "features", *CONDITIONS),
            stack_heads(fold_heads),
        )
    )
    predictions = scored_labels.filter(
        F.col("y").isNotNull() & F.col("condition_name").isin(list(refitted_heads))
    ).selectExpr(
        "k",
        "condition_name",
        "row_no",
        "fold",
        "y",
        f"scores[k * {folds:d} + fold] AS pred",
    )
    store = model_store(run)
    run_concurrently(
        run.spark,
        lambda: run.table("predictions", lambda: predictions),
        lambda: store.table.exists() or store.save(refitted_heads),
    )
    return create_small_dataframe(run.spark, rows, _CANDIDATE_SCHEMA)

"""Fit linear heads with squared error loss in one pass over the samples, regardless of the number of SGD steps.

A batch's gradient depends only on its moments: the sums of products of its features and labels. Spark
aggregates the moments for every target and batch at once, so the SGD steps do not read the data.
Samples are rows with a unique ``row_no``, the nine label columns and valid ``features``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmroom.conditions import Target
from filmroom.functions.expressions import array_of
from filmroom.models.base import Model
from filmroom.models.heads import FEATURE_WIDTH, linear_head
from filmroom.operators.history import INITIAL_EPOCH, INITIAL_BEST_LOSS
from filmroom.operators.metrics import TOLERANCE
from filmroom.operators.moments import (
    VALIDATION,
    Moments,
    by_target,
    group_moments,
    with_groups,
)
from filmroom.operators.reduction import sum_arrays
from filmroom.operators.sampling import SplitRule, find_digest_boundaries

Metric = Literal["acc", "loss"]


@dataclass(frozen=True)
class SGDConfig:
    """Settings for zero-initialised SGD with momentum. The rate is scaled by ``gamma`` every ``step_size`` epochs.

    If ``batch_size`` is None, rows are hashed into ``batches`` batches by digest. Otherwise, they are split in
    digest order into batches of exactly that size, which is increased if needed to cap the count at ``batches``.
    Those batches are weighted by size: the last, partial batch contains the same rows in every epoch, so a full
    step would bias the fit towards them.
    """

    epochs: int = 25
    rate: float = 0.001
    momentum: float = 0.9
    step_size: int = 7
    gamma: float = 0.1
    batches: int = 36
    batch_size: int | None = None

    def rate_at(self, epoch: int) -> float:
        """Return the learning rate for a zero-based epoch."""
        return self.rate * self.gamma ** (epoch // self.step_size)

    def dealt_batch(self, digest_expr: str) -> str:
        """Return a SQL expression that maps a row's digest to its batch index."""
        return f"int(bigint(conv(left({digest_expr}, 8), 16, 10)) % {self.batches:d})"


@dataclass(frozen=True, eq=False)
class Epoch:
    """The optimiser state needed to resume SGD after an epoch."""

    number: int
    rate: float
    parameters: np.ndarray
    velocity: np.ndarray

    @classmethod
    def initial(cls, target: Target, width: int) -> "Epoch":
        """Return the state before the first epoch, with zero parameters and zero velocity."""
        zeros = np.zeros((len(target.conditions), width + 1))
        return cls(INITIAL_EPOCH, 0.0, zeros, zeros)

    @property
    def head(self) -> Model:
        """The end-of-epoch parameters as a model that can be saved or applied."""
        return linear_head(self.parameters[:, :-1], self.parameters[:, -1])


@dataclass(frozen=True)
class FitResult:
    """The epoch history for one target, and the moments of all its samples."""

    target: Target
    moments: Moments
    epochs: list[Epoch]


@dataclass(frozen=True)
class SplitMetrics:
    """A split's sample count and per-epoch loss and accuracy. Metric values are None for an empty split."""

    samples: int
    loss: list[float | None]
    acc: list[float | None]


@dataclass(frozen=True)
class ValidatedFitResult:
    """The epoch history for one target, with training and validation metrics at the end of each epoch."""

    target: Target
    initial: Epoch
    epochs: list[Epoch]
    train: SplitMetrics
    val: SplitMetrics

    @property
    def improving(self) -> list[int]:
        """The epochs that reached a new lowest validation loss."""
        improved_epochs, best_loss = [], INITIAL_BEST_LOSS
        for epoch_no, loss in enumerate(self.val.loss):
            if loss is not None and loss < best_loss:
                improved_epochs.append(epoch_no)
                best_loss = loss
        return improved_epochs

    def selected(self, metric: Metric = "acc") -> Epoch:
        """Return the earliest epoch with the best validation metric, or the initial state if none qualifies."""
        if metric == "loss":
            return self.epochs[self.improving[-1]] if self.improving else self.initial
        if metric == "acc":
            return (
                self.epochs[int(np.argmax(self.val.acc))]
                if any(self.val.acc)
                else self.initial
            )
        raise ValueError(f"metric must be 'acc' or 'loss', not {metric!r}")


def compute_batch_moments(
    samples: DataFrame,
    targets: Sequence[Target],
    config: SGDConfig,
    seed: int = 42,
    width: int = FEATURE_WIDTH,
) -> Iterator[list[Moments]]:
    """Compute the moments of each target's non-empty batches, using all its samples for training."""
    grouped_df = _assign_groups(samples, targets, config, SplitRule(1, seed))
    return group_moments(grouped_df, targets, config.batches, width)


def run_sgd(
    batches: Sequence[Moments], last_epoch: Epoch, config: SGDConfig
) -> Iterator[Epoch]:
    """Resume SGD after ``last_epoch``, taking one step per batch and yielding the state after each epoch."""
    parameters = last_epoch.parameters
    velocity = last_epoch.velocity
    num_samples = sum(batch.samples for batch in batches)
    weights = [
        batch.samples * len(batches) / num_samples if config.batch_size else 1
        for batch in batches
    ]
    for epoch_no in range(last_epoch.number + 1, config.epochs):
        learning_rate = config.rate_at(epoch_no)
        for batch, weight in zip(batches, weights):
            velocity = config.momentum * velocity + weight * batch.gradient(parameters)
            parameters = parameters - learning_rate * velocity
        yield Epoch(epoch_no, learning_rate, parameters, velocity)


def fit_heads(
    samples: DataFrame,
    targets: Sequence[Target],
    config: SGDConfig = SGDConfig(),
    seed: int = 42,
    width: int = FEATURE_WIDTH,
) -> list[FitResult]:
    """Fit an independent head per target on all its samples. Only one wide head's batches are in memory at a time."""

    def fit_target(target: Target, batches: list[Moments]) -> FitResult:
        epochs = list(run_sgd(batches, Epoch.initial(target, width), config))
        return FitResult(target, Moments.total(batches, target, width), epochs)

    return list(
        map(
            fit_target,
            targets,
            compute_batch_moments(samples, targets, config, seed, width),
        )
    )


def fit_with_validation(
    samples: DataFrame,
    targets: Sequence[Target],
    config: SGDConfig = SGDConfig(),
    split_rule: SplitRule = SplitRule(),
    width: int = FEATURE_WIDTH,
) -> list[ValidatedFitResult]:
    """Split each target's samples, fit on the training split, and evaluate every epoch on both splits.

    The features are scanned twice and the keys up to twice more, so pass a materialised table.
    """
    grouped_df = _assign_groups(samples, targets, config, split_rule)
    initial_states = [Epoch.initial(target, width) for target in targets]
    target_batches = group_moments(grouped_df, targets, config.batches, width)
    histories = list(
        map(
            lambda batches, state: list(run_sgd(batches, state, config)),
            target_batches,
            initial_states,
        )
    )
    split_metrics = _evaluate_epochs(grouped_df, targets, histories, width)
    return [
        ValidatedFitResult(target, initial_state, epochs, train, val)
        for target, initial_state, epochs, (train, val) in zip(
            targets, initial_states, histories, split_metrics
        )
    ]


def _assign_groups(
    samples: DataFrame,
    targets: Sequence[Target],
    config: SGDConfig,
    split_rule: SplitRule,
) -> DataFrame:
    """Assign each sample to a training batch or to validation, per target. Comparing digests avoids a shuffle."""
    hashed_df = samples.selectExpr("*", f"{split_rule.digest} AS digest")
    hash_batch_expr = config.dealt_batch("digest")
    if config.batch_size is None and split_rule.ratio == 1:
        return with_groups(hashed_df, targets, [hash_batch_expr] * len(targets))

    def get_boundary_ranks(num_rows: int) -> list[int]:
        train_size = split_rule.training_rows(num_rows)
        if config.batch_size is None:
            return [train_size]
        batch_size = max(config.batch_size, math.ceil(train_size / config.batches))
        return [*range(batch_size, train_size, batch_size), train_size]

    group_exprs = []
    for boundaries in find_digest_boundaries(
        samples,
        [target.is_sample for target in targets],
        split_rule.digest,
        get_boundary_ranks,
    ):
        batch_ends = array_of(f"'{digest}'" for digest in boundaries.digests)
        batch_expr = (
            f"array_size(filter({batch_ends}, cut -> cut <= digest))"
            if config.batch_size
            else hash_batch_expr
        )
        group_exprs.append(
            f"if(digest < '{boundaries.digests[-1]}', {batch_expr}, {VALIDATION})"
        )
    return with_groups(hashed_df, targets, group_exprs)


def _evaluate_epochs(
    grouped_df: DataFrame,
    targets: Sequence[Target],
    histories: Sequence[list[Epoch]],
    width: int,
) -> list[tuple[SplitMetrics, SplitMetrics]]:
    """Evaluate every epoch of every target in one pass. Unlike loss, accuracy cannot be derived from moments."""
    positions = [target.positions for target in targets]
    stacked_params = [
        np.array([epoch.parameters for epoch in history]).reshape(-1, width + 1)
        for history in histories
    ]
    num_epochs = len(histories[0])

    def compute_metric_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for index, (row_groups, inputs, labels) in enumerate(
            by_target(batch, positions, width)
        ):
            errors = (inputs @ stacked_params[index].T).reshape(
                len(inputs), num_epochs, labels.shape[1]
            ) - labels[:, None]
            for split_index, split_errors in enumerate(
                (errors[row_groups != VALIDATION], errors[row_groups == VALIDATION])
            ):
                hits = (np.abs(split_errors) < TOLERANCE).sum(axis=(0, 2))
                yield 2 * index + split_index, np.concatenate(
                    [
                        [len(split_errors)],
                        (split_errors * split_errors).sum(axis=(0, 2)),
                        hits,
                    ]
                )

    totals = sum_arrays(
        grouped_df, compute_metric_sums, 2 * len(targets) * (2 * num_epochs + 1)
    )

    def build_split_metrics(key: int) -> SplitMetrics:
        count = int(totals[key][0]) if key in totals else 0
        if count == 0:
            return SplitMetrics(0, [None] * num_epochs, [None] * num_epochs)
        loss, acc = totals[key][1:].reshape(2, num_epochs) / (
            count * len(positions[key // 2])
        )
        return SplitMetrics(count, loss.tolist(), acc.tolist())

    return [
        (build_split_metrics(2 * index), build_split_metrics(2 * index + 1))
        for index in range(len(targets))
    ]

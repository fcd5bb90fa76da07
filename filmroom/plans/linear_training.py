"""Train linear heads, from images or from stored vectors, and save them."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmroom.conditions import SINGLE_CONDITION_TARGETS, Target
from filmroom.functions.expressions import duration
from filmroom.models.base import ImageNetwork
from filmroom.models.heads import FEATURE_WIDTH, linear_head
from filmroom.operators import fit_tables, linear_fit
from filmroom.operators.linear_fit import (
    SGDConfig,
    Epoch,
    FitResult,
    Metric,
    ValidatedFitResult,
)
from filmroom.operators.links import attach_vectors
from filmroom.operators.moments import Moments, sample_moments
from filmroom.operators.sampling import FIT_BATCH_SIZE, SplitRule
from filmroom.plans.journal import Attempt, record_epochs
from filmroom.plans.samples import (
    Archive,
    build_feature_samples,
    filter_labelled_for_targets,
)
from filmroom.session import run_concurrently, create_small_dataframe
from filmroom.sources.keyed_table import KeyedTable
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import ModelStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """SGD settings, the train/validation split rule, and the metric used to select the best epoch."""

    descent: SGDConfig = SGDConfig(batch_size=FIT_BATCH_SIZE)
    rule: SplitRule = SplitRule()
    metric: Metric = "acc"


def model_store(run: RunFolder) -> ModelStore:
    """Return the run's model store, in which heads are keyed by target name."""
    return ModelStore(run.spark, f"{run.path}/models")


def build_vector_samples(
    manifest: DataFrame,
    vectors: DataFrame,
    targets: Sequence[Target],
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Join the targets' manifest rows to their stored vectors, dropping rows without a usable vector."""
    return attach_vectors(
        filter_labelled_for_targets(manifest, targets), vectors, width, "drop"
    ).drop("path")


def train_heads(
    manifest: DataFrame,
    archive: Archive,
    backbone: ImageNetwork,
    targets: Sequence[Target],
    output: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train and select a head per target from the manifest and images, and return one row per target and epoch.

    Writes ``samples``, ``rejected`` and the tables of :func:`fit_and_record` to ``output``.
    """
    start_time = time.monotonic()
    run = RunFolder(manifest.sparkSession, output).claim(
        targets=targets,
        layout=archive.layout,
        backbone=backbone.fingerprint,
        training=config,
    )
    samples = build_feature_samples(run, manifest, targets, archive, backbone)
    return fit_and_record(run, samples, targets, config, backbone.outputs, start_time)


def fit_and_record(
    run: RunFolder,
    samples: DataFrame,
    targets: Sequence[Target],
    config: TrainingConfig,
    width: int,
    start_time: float,
) -> DataFrame:
    """Fit with validation, and write ``history``, ``summary`` and the selected ``models``, keyed by target name."""
    fits = linear_fit.fit_with_validation(
        samples, targets, config.descent, config.rule, width
    )
    epochs = fit_tables.validated_rows(run.spark, fits, config.metric)
    heads = {fit.target.name: fit.selected(config.metric).head for fit in fits}
    store = model_store(run)
    summary_rows = [
        (
            fit.target.name,
            fit.selected(config.metric).number,
            max(filter(None, fit.val.acc), default=0.0),
        )
        for fit in fits
    ]
    run_concurrently(
        run.spark,
        lambda: store.table.exists() or store.save(heads),
        lambda: run.table("history", lambda: fit_tables.phase_rows(epochs)),
        lambda: run.table(
            "summary",
            lambda: build_training_summary(
                run.spark, summary_rows, time.monotonic() - start_time
            ),
        ),
    )
    return epochs


def build_training_summary(
    spark: SparkSession, summary_rows: Sequence[tuple[str, int, float]], total_s: float
) -> DataFrame:
    """Log and return each target's selected epoch and best accuracy, along with the total run time."""
    for row in summary_rows:
        log.info("%s: kept epoch %d, best accuracy %.4f, %.1f s in all", *row, total_s)
    schema = "target string, epoch int, best_acc double, total_s double"
    summary = create_small_dataframe(
        spark, [(*row, total_s) for row in summary_rows], schema
    )
    return summary.withColumn("duration", F.expr(duration("total_s")))


def fit_validated(
    manifest: DataFrame,
    vectors: DataFrame,
    target: Target,
    output: str,
    descent: SGDConfig = SGDConfig(),
    split_rule: SplitRule = SplitRule(),
    width: int = FEATURE_WIDTH,
) -> ValidatedFitResult:
    """Materialise the target's ``samples`` and fit with validation. The result can select a head by either metric."""
    run = RunFolder(manifest.sparkSession, output).claim(target=target, width=width)
    samples = run.table(
        "samples", lambda: build_vector_samples(manifest, vectors, [target], width)
    )
    return linear_fit.fit_with_validation(
        samples, [target], descent, split_rule, width
    )[0]


def fit_each_condition(
    manifest: DataFrame,
    vectors: DataFrame,
    output: str,
    descent: SGDConfig = SGDConfig(),
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Fit nine independent heads in one pass, save them in ``models``, and return their last epochs."""
    run = RunFolder(manifest.sparkSession, output).claim(descent=descent)
    samples = build_vector_samples(manifest, vectors, SINGLE_CONDITION_TARGETS, width)
    fits = linear_fit.fit_heads(samples, SINGLE_CONDITION_TARGETS, descent, width=width)
    model_store(run).save(
        {fit.target.name: fit.epochs[-1].head for fit in fits}, overwrite=True
    )
    return fit_tables.fit_rows(
        run.spark, [FitResult(fit.target, fit.moments, fit.epochs[-1:]) for fit in fits]
    )


def fit_converged_heads(
    manifest: DataFrame, vectors: DataFrame, output: str, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Solve each condition's normal equations from a single pass over the data, and save the heads in ``models``.

    Their loss is a lower bound for gradient descent on the same features.
    """
    run = RunFolder(manifest.sparkSession, output)
    samples = build_vector_samples(manifest, vectors, SINGLE_CONDITION_TARGETS, width)
    heads, rows = {}, []
    for k, moments in enumerate(
        sample_moments(samples, SINGLE_CONDITION_TARGETS, width)
    ):
        if moments.samples:
            solution = moments.solve()
            heads[SINGLE_CONDITION_TARGETS[k].name] = linear_head(
                solution[:, :-1], solution[:, -1]
            )
            rows.append(
                (
                    k,
                    moments.samples,
                    moments.losses(solution)[0],
                    solution[0, :-1],
                    solution[0, -1],
                )
            )
        else:
            rows.append((k, 0, None, None, None))
    model_store(run).save(heads, overwrite=True)
    return create_small_dataframe(
        run.spark,
        rows,
        "k int, n bigint, loss double, weights array<double>, bias double",
    )


def fit_resumably(
    manifest: DataFrame,
    vectors: DataFrame,
    target: Target,
    output: str,
    descent: SGDConfig = SGDConfig(),
    attempt: Attempt = Attempt(),
    width: int = FEATURE_WIDTH,
) -> KeyedTable:
    """Start or resume a fit and return its ``epochs`` table. The result matches that of an uninterrupted fit.

    The aggregation over the samples is checkpointed as the ``moments`` stage. Each epoch's parameters, momentum and
    loss are committed together, with the number of the ``attempt`` that computed them.
    """
    run = RunFolder(manifest.sparkSession, output).claim(target=target, descent=descent)
    table = KeyedTable(run.spark, f"{run.path}/epochs", ["epoch"])

    def aggregate_moments() -> DataFrame:
        samples = build_vector_samples(manifest, vectors, [target], width)
        (batch_moments,) = linear_fit.compute_batch_moments(
            samples, [target], descent, width=width
        )
        return create_small_dataframe(
            run.spark,
            enumerate(batch.pack() for batch in batch_moments),
            "batch int, sums array<double>",
        )

    batch_moments = [
        Moments.unpack(np.array(row.sums), width)
        for row in sorted(run.table("moments", aggregate_moments).collect())
    ]
    total_moments = Moments.total(batch_moments, target, width)
    last_epoch, last_attempt = (
        _read_last_epoch(table) if table.exists() else (Epoch.initial(target, width), 0)
    )

    def upsert_epochs(epochs: list[Epoch]) -> None:
        epochs_df = fit_tables.fit_rows(
            run.spark, [FitResult(target, total_moments, epochs)]
        )
        table.upsert(epochs_df.withColumn("attempt", F.lit(last_attempt + 1)))

    record_epochs(
        (
            (epoch.number, epoch)
            for epoch in linear_fit.run_sgd(batch_moments, last_epoch, descent)
        ),
        upsert_epochs,
        attempt,
    )
    return table


def _read_last_epoch(table: KeyedTable) -> tuple[Epoch, int]:
    latest_rows = (
        table.read().orderBy(F.desc("epoch"), "k").take(len(SINGLE_CONDITION_TARGETS))
    )
    last_epoch_rows = [row for row in latest_rows if row.epoch == latest_rows[0].epoch]
    parameters = np.array([[*row.weights, row.bias] for row in last_epoch_rows])
    velocity = np.array([row.velocity for row in last_epoch_rows])
    return (
        Epoch(latest_rows[0].epoch, latest_rows[0].rate, parameters, velocity),
        latest_rows[0].attempt,
    )

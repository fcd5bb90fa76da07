"""Fine-tune the stored backbone together with a new head, with no frozen parameters."""

import time
from contextlib import closing
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmroom.conditions import Target
from filmroom.models.backbones import GridRegressor
from filmroom.models.base import ImageNetwork, Model
from filmroom.operators.linear_fit import SGDConfig
from filmroom.operators.network_fit import Progress, fit_network
from filmroom.operators.optimisers import FitState, Momentum
from filmroom.operators.sampling import TRAIN, VAL, SplitRule, exact_split
from filmroom.plans.journal import Attempt, record_epochs
from filmroom.plans.linear_training import model_store, build_training_summary
from filmroom.plans.samples import Archive, build_feature_samples
from filmroom.session import create_small_dataframe
from filmroom.sources.keyed_table import KeyedTable
from filmroom.sources.run_folder import RunFolder

_METRIC_COLUMNS = (
    "epoch",
    "n_train",
    "n_val",
    "train_loss",
    "train_acc",
    "val_loss",
    "val_acc",
)
_EPOCH_SCHEMA = """epoch int, n_train bigint, n_val bigint, train_loss double, train_acc double, val_loss double,
            val_acc double, drift double, weights array<double>, bias double,
            steps bigint, parameters array<double>, velocity array<double>"""


def fine_tune(
    manifest: DataFrame,
    archive: Archive,
    backbone: Model,
    condition: str,
    output: str,
    descent: SGDConfig = SGDConfig(),
    split_rule: SplitRule = SplitRule(),
    attempt: Attempt = Attempt(),
) -> DataFrame:
    """Train the projection of ``backbone`` and a zero-initialised head, and return one row per completed epoch.

    The grid pooling before the projection has no parameters, so each image is read once. ``drift`` is the L2 distance
    of the projection from its initial parameters. Each epoch is checkpointed to the ``epochs`` table; rerun the job to
    resume after an interruption. After the last epoch, the model with the best validation accuracy (earliest on ties,
    falling back to the initial state) is saved in ``models``: the body as ``backbone`` and the head under the
    condition's name. Also writes ``samples``, ``rejected``, ``history`` and ``summary`` to ``output``.
    """
    start_time = time.monotonic()
    run = RunFolder(manifest.sparkSession, output).claim(
        condition=condition,
        layout=archive.layout,
        backbone=backbone.fingerprint,
        descent=descent,
        rule=split_rule,
    )
    regressor = GridRegressor(backbone.architecture)
    pooling = ImageNetwork(regressor.body.steps, regressor.body.means, regressor.width)
    samples = build_feature_samples(
        run, manifest, [Target(condition)], archive, pooling
    ).withColumnRenamed(condition, "y")
    table = KeyedTable(
        run.spark, f"{run.path}/epochs", ["epoch"], StructType.fromDDL(_EPOCH_SCHEMA)
    )
    initial_state = FitState.start(regressor.on_top_of(backbone))

    def upsert_epochs(epochs: list[Progress]) -> None:
        table.upsert(
            create_small_dataframe(
                run.spark,
                (_epoch_to_row(epoch, regressor, backbone) for epoch in epochs),
                _EPOCH_SCHEMA,
            )
        )

    state = _row_to_state(table.read().orderBy(F.desc("epoch")).first(), initial_state)
    if state.epochs < descent.epochs:
        with closing(
            fit_network(
                exact_split(samples, split_rule),
                regressor,
                state,
                Momentum(descent, split_rule.seed),
            )
        ) as fit:
            record_epochs(
                ((epoch.state.epochs - 1, epoch) for epoch in islice(fit, 1, None)),
                upsert_epochs,
                attempt,
            )

    epochs = table.read()
    best_row = epochs.filter("val_acc > 0").orderBy(F.desc("val_acc"), "epoch").first()
    selected_state = _row_to_state(best_row, initial_state)
    if epochs.count() == descent.epochs:
        stack_args = ", ".join(
            f"'{phase}', n_{phase}, {phase}_loss, {phase}_acc" for phase in (TRAIN, VAL)
        )
        run.table(
            "history",
            lambda: epochs.selectExpr(
                "epoch", f"stack(2, {stack_args}) AS (phase, samples, loss, acc)"
            ),
        )
        if not model_store(run).table.exists():
            model_store(run).save(
                dict(
                    zip(
                        ("backbone", condition),
                        regressor.parts(selected_state.model(regressor).tensors),
                    )
                )
            )
        summary_rows = [
            (
                condition,
                selected_state.epochs - 1,
                best_row.val_acc if best_row else 0.0,
            )
        ]
        run.table(
            "summary",
            lambda: build_training_summary(
                run.spark, summary_rows, time.monotonic() - start_time
            ),
        )
    return epochs.selectExpr(
        *_METRIC_COLUMNS,
        f"epoch = {selected_state.epochs - 1} AS selected",
        "drift",
        "weights",
        "bias",
    )


def _epoch_to_row(epoch: Progress, regressor: GridRegressor, backbone: Model) -> tuple:
    state = epoch.state
    body, head = regressor.parts(state.model(regressor).tensors)
    drift = np.sqrt(
        sum(
            np.square(body.tensors[name] - backbone.tensors[name]).sum()
            for name in body.tensors
        )
    )
    metrics = (
        epoch.n_train,
        epoch.n_val,
        epoch.train_loss,
        epoch.train_acc,
        epoch.val_loss,
        epoch.val_acc,
    )
    head_params = head.tensors["fc.weight"][0], head.tensors["fc.bias"][0]
    return (
        state.epochs - 1,
        *metrics,
        drift,
        *head_params,
        state.steps,
        state.values,
        state.first_moment,
    )


def _row_to_state(row: Row | None, initial_state: FitState) -> FitState:
    if row is None:
        return initial_state
    return FitState(
        row.epoch + 1,
        row.steps,
        np.array(row.parameters),
        np.array(row.velocity),
        initial_state.second_moment,
    )

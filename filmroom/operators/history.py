"""Select the best epochs and runs from training history (``run_id``, ``epoch``, ``phase``, ``loss``, ``acc``).

Only validation rows are ranked. Non-finite values are ignored, and ties go to the earliest epoch.
Selection uses min/max over structs, so it aggregates map-side and is unaffected by duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.functions.expressions import (
    checkpoint_label,
    duration,
    is_finite,
    finite_or_null,
    run_stamp,
)
from filmroom.operators.metrics import epoch_metrics
from filmroom.operators.ordering import RANGE_BITS, Order, add_preceding_min
from filmroom.operators.sampling import TRAIN, VAL

# Sentinel epoch for a run's initial parameters, and the baseline loss that the first epoch must improve on.
INITIAL_EPOCH = -1
INITIAL_BEST_LOSS = 1e9

IS_VAL = f"phase = '{VAL}'"
HAS_ACCURACY = f"{IS_VAL} AND acc > 0 AND {is_finite('acc')}"
_HAS_LOSS = f"{IS_VAL} AND {is_finite('loss')}"
_BY_EPOCH = Order(("epoch",), ((f"shiftright(epoch, {RANGE_BITS})",),))


def best_epochs(history: DataFrame, loss_digits: int | None = None) -> DataFrame:
    """Return each run's highest-accuracy epoch and lowest-loss epoch. Also supports streaming DataFrames.

    ``best_epoch`` is ``INITIAL_EPOCH`` if no accuracy exceeds 0, and ``loss_at_best`` shows the trade-off of
    selecting by accuracy. If ``loss_digits`` is set, losses are compared to that many significant digits,
    so floating-point noise from distributed summation order does not break ties.
    """
    loss_key = (
        "loss"
        if loss_digits is None
        else f"double(format_string('%.{loss_digits - 1}e', loss))"
    )
    accuracy_key = f"struct(acc, -bigint(epoch) AS earliness, epoch, {finite_or_null('loss')} AS loss)"
    return (
        history.groupBy("run_id")
        .agg(
            F.expr(f"max(if({IS_VAL}, epoch, NULL)) AS last_epoch"),
            F.expr(f"max(if({HAS_ACCURACY}, {accuracy_key}, NULL)) AS by_acc"),
            F.expr(
                f"min(if({_HAS_LOSS}, struct({loss_key} AS rank, epoch, loss), NULL)) AS by_loss"
            ),
        )
        .selectExpr(
            "run_id",
            "last_epoch",
            f"coalesce(by_acc.epoch, {INITIAL_EPOCH}) AS best_epoch",
            "coalesce(by_acc.acc, 0D) AS best_acc",
            "by_acc.loss AS loss_at_best",
            "by_loss.epoch AS loss_epoch",
            "by_loss.loss AS best_loss",
        )
    )


def best_epochs_from_scores(scores: DataFrame) -> DataFrame:
    """Compute :func:`best_epochs` from per-sample outputs. Training rows contribute only their ``run_id``."""
    val_metrics = epoch_metrics(scores.filter(IS_VAL)).select(
        "run_id", "epoch", "phase", "loss", "acc"
    )
    history = val_metrics.unionByName(
        scores.select("run_id").distinct(), allowMissingColumns=True
    )
    return best_epochs(history, loss_digits=12).drop("last_epoch")


def improving_epochs(history: DataFrame) -> DataFrame:
    """Return epochs whose ``val_loss`` is strictly below ``previous_best``, the run's lowest earlier loss."""
    losses = (
        history.filter(_HAS_LOSS)
        .groupBy("run_id", "epoch")
        .agg(F.expr("min(loss) AS val_loss"))
    )
    return _filter_improving_epochs(losses)


def checkpoint_epochs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the improving epochs of each run in ``runs``, with their checkpoint ``run_stamp`` and ``label``."""
    losses = history.groupBy("run_id", "epoch").agg(
        F.expr(f"min(if({_HAS_LOSS}, loss, NULL)) AS val_loss"),
        F.expr(f"min(if(phase = '{TRAIN}', loss, NULL)) AS train_loss"),
    )
    return (
        _filter_improving_epochs(losses)
        .join(
            runs.selectExpr("run_id", f"{run_stamp('started_at')} AS run_stamp"),
            "run_id",
        )
        .selectExpr(
            "run_id",
            "epoch",
            "run_stamp",
            f"{checkpoint_label('epoch', 'val_loss', 'train_loss')} AS label",
        )
    )


def run_summary(history: DataFrame) -> DataFrame:
    """Summarise each run: number of validation ``epochs``, ``best_acc``, ``total_s`` and formatted ``duration``."""
    return (
        history.dropDuplicates(["run_id", "epoch", "phase"])
        .groupBy("run_id")
        .agg(
            F.expr(f"count_if({IS_VAL}) AS epochs"),
            F.expr(f"max(if({HAS_ACCURACY}, acc, 0D)) AS best_acc"),
            F.expr(
                f"sum(if(elapsed_s >= 0 AND {is_finite('elapsed_s')}, elapsed_s, 0D)) AS total_s"
            ),
        )
        .selectExpr("*", f"{duration('total_s')} AS duration")
    )


def best_run_per_condition(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each condition's most accurate epoch across ``runs``, with the number of runs compared.

    ``k`` is -1 for nine-output runs. Ties go to the lowest ``run_id``.
    """
    return (
        best_epochs(history.filter(HAS_ACCURACY))
        .join(runs.selectExpr("run_id", "coalesce(condition_k, -1) AS k"), "run_id")
        .groupBy("k")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr(
                "min_by(struct(run_id, best_epoch, best_acc, loss_at_best), struct(-best_acc, run_id)) AS best"
            ),
        )
        .select("k", "runs", "best.*")
        .toDF("k", "runs", "run_id", "epoch", "acc", "loss")
    )


def _filter_improving_epochs(losses: DataFrame) -> DataFrame:
    with_previous_best = add_preceding_min(
        losses, "val_loss", _BY_EPOCH, ["run_id"], "previous_best"
    )
    return with_previous_best.withColumn(
        "previous_best", F.expr(f"least(previous_best, {INITIAL_BEST_LOSS}D)")
    ).filter("val_loss < previous_best")

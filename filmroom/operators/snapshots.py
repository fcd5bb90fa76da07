"""Validate and select the linear head snapshots that training runs save after each epoch.

A snapshot is the tensor rows sharing a ``run_id`` and ``epoch``. It is valid (``sound``) if it would load into its
run's head in strict mode and has not diverged. Snapshot data grows with the number of runs, so it stays in DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import CONDITIONS
from filmroom.functions.expressions import all_finite
from filmroom.models.heads import FEATURE_WIDTH
from filmroom.operators.history import HAS_ACCURACY, INITIAL_EPOCH, best_epochs
from filmroom.operators.joins import skew_join

SNAPSHOT_KEY = ["run_id", "epoch"]


def validate_tensors(
    params: DataFrame, runs: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Join each tensor to its run and add a ``problem`` column.

    ``problem`` is ``unknown_run``, ``unexpected``, ``misshapen``, ``not_finite``, or null for a valid tensor.
    """
    heads = runs.selectExpr(
        "*", f"if(condition_k IS NULL, {len(CONDITIONS)}, 1) AS outputs"
    )
    problem_expr = f"""CASE
        WHEN outputs IS NULL THEN 'unknown_run'
        WHEN tensor_name NOT IN ('fc.weight', 'fc.bias') THEN 'unexpected'
        WHEN NOT if(tensor_name = 'fc.weight',
                    shape <=> array(outputs, {width:d}) AND array_size(weights) <=> outputs * {width:d},
                    shape <=> array(outputs) AND array_size(weights) <=> outputs) THEN 'misshapen'
        WHEN NOT {all_finite("weights")} THEN 'not_finite'
    END AS problem"""
    return skew_join(params, heads, "run_id", ["epoch", "tensor_name"]).selectExpr(
        "* EXCEPT (outputs)", problem_expr
    )


def audit_snapshots(
    params: DataFrame, runs: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return one row per snapshot of a known run, with error counts by type, ``sound``, ``weights`` and ``bias``.

    If the caller selects neither ``weights`` nor ``bias``, column pruning keeps them out of the shuffle.
    """
    return _aggregate_tensor_checks(validate_tensors(params, runs, width))


def get_valid_snapshots(
    params: DataFrame, runs: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return the ``condition_k``, ``weights`` and ``bias`` of every valid snapshot."""
    return (
        audit_snapshots(params, runs, width)
        .filter("sound")
        .select(*SNAPSHOT_KEY, "condition_k", "weights", "bias")
    )


def find_invalid_tensors(
    params: DataFrame, runs: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return the ``tensor_name`` and ``problem`` of each tensor that is invalid, ``missing`` or from an unknown run."""
    validated_df = validate_tensors(params, runs, width).select(
        *SNAPSHOT_KEY, "tensor_name", "problem"
    )
    missing_exprs = ", ".join(
        f"if(any(tensor_name = '{name}'), NULL, '{name}')"
        for name in ("fc.weight", "fc.bias")
    )
    missing_df = (
        params.groupBy(*SNAPSHOT_KEY)
        .agg(F.expr(f"array({missing_exprs}) AS absent"))
        .selectExpr(
            *SNAPSHOT_KEY, "explode(absent) AS tensor_name", "'missing' AS problem"
        )
    )
    return validated_df.filter("problem IS NOT NULL").unionByName(
        missing_df.filter("tensor_name IS NOT NULL")
    )


def to_tensor_rows(snapshots: DataFrame) -> DataFrame:
    """Unpivot the ``weights`` and ``bias`` of valid snapshots into one row per tensor."""
    num_outputs = "array_size(bias)"
    return snapshots.selectExpr(
        "* EXCEPT (weights, bias)",
        f"""stack(2, 'fc.weight', array({num_outputs}, int(array_size(weights) div {num_outputs})), weights,
                     'fc.bias', array({num_outputs}), bias) AS (tensor_name, shape, weights)""",
    )


def get_latest_snapshots(valid_snapshots: DataFrame) -> DataFrame:
    """Return the valid snapshot with the highest epoch for each run."""
    latest_df = valid_snapshots.groupBy("run_id").agg(
        F.expr("max_by(struct(epoch, weights, bias), epoch) AS latest")
    )
    return latest_df.select("run_id", "latest.*")


def get_best_snapshots(
    params: DataFrame, runs: DataFrame, history: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return each run's ``best_epoch`` with its tensors and ``status`` (``restored``, ``absent`` or ``unsound``).

    There is no fallback to another epoch if that snapshot is missing or invalid.
    """
    best_epoch_df = runs.join(best_epochs(history), "run_id", "left").selectExpr(
        "run_id", "condition_k", f"coalesce(best_epoch, {INITIAL_EPOCH}) AS best_epoch"
    )
    audited_df = _aggregate_tensor_checks(
        validate_tensors(params, best_epoch_df, width).filter("epoch = best_epoch")
    )
    return best_epoch_df.join(audited_df, "run_id", "left").selectExpr(
        "run_id",
        "best_epoch",
        "CASE WHEN sound THEN 'restored' WHEN sound IS NULL THEN 'absent' ELSE 'unsound' END AS status",
        "if(sound, weights, NULL) AS weights",
        "if(sound, bias, NULL) AS bias",
    )


def get_best_snapshot_per_condition(
    valid_snapshots: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the ``run_id``, ``epoch`` and ``acc`` of the most accurate valid snapshot for each single condition ``k``.

    Ties are broken by lowest ``run_id``, then by earliest epoch.
    """
    single_condition_df = valid_snapshots.filter(
        f"condition_k BETWEEN 0 AND {len(CONDITIONS) - 1}"
    )
    accuracies = (
        history.filter(HAS_ACCURACY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.expr("max(acc) AS acc"))
    )
    return (
        single_condition_df.join(accuracies, SNAPSHOT_KEY)
        .groupBy(F.expr("condition_k AS k"))
        .agg(
            F.expr(
                "min_by(struct(run_id, epoch, acc), struct(-acc, run_id, epoch)) AS best"
            )
        )
        .select("k", "best.*")
    )


def find_restart_points(
    params: DataFrame, runs: DataFrame, history: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return each unfinished run's resume point: its latest valid snapshot up to the last epoch in its history."""
    unfinished_runs = (
        runs.join(best_epochs(history), "run_id", "left")
        .selectExpr(
            "run_id",
            "condition_k",
            "planned_epochs",
            f"coalesce(last_epoch, {INITIAL_EPOCH}) AS last_epoch",
        )
        .filter("last_epoch + 1L < planned_epochs")
    )
    resumable_df = _aggregate_tensor_checks(
        validate_tensors(params, unfinished_runs, width).filter("epoch <= last_epoch")
    ).filter("sound")
    return (
        unfinished_runs.join(
            resumable_df.groupBy("run_id").agg(F.expr("max(epoch) AS resume_from")),
            "run_id",
            "left",
        )
        .selectExpr("*", "coalesce(resume_from + 1, 0) AS next_epoch")
        .selectExpr(
            "run_id",
            "last_epoch",
            "resume_from",
            "next_epoch",
            "planned_epochs - next_epoch AS epochs_left",
        )
    )


def _aggregate_tensor_checks(validated_df: DataFrame) -> DataFrame:
    error_types = ("unexpected", "misshapen", "not_finite")
    return (
        validated_df.filter("NOT problem <=> 'unknown_run'")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("min(condition_k) AS condition_k"),
            F.expr("int(2 - count_if(NOT problem <=> 'unexpected')) AS n_missing"),
            *(
                F.expr(f"int(count_if(problem = '{error_type}')) AS n_{error_type}")
                for error_type in error_types
            ),
            F.expr("count(*) = 2 AND count(problem) = 0 AS sound"),
            F.expr(
                "any_value(if(tensor_name = 'fc.weight', weights, NULL), true) AS weights"
            ),
            F.expr(
                "any_value(if(tensor_name = 'fc.bias', weights, NULL), true) AS bias"
            ),
        )
    )

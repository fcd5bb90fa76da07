"""Evaluate stored models against labels."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import ALL, CONDITIONS, SINGLE_CONDITION_TARGETS, Target
from filmroom.functions.arrays import to_matrix
from filmroom.models.heads import FEATURE_WIDTH
from filmroom.operators.labels import label, labels_long
from filmroom.operators.metrics import is_hit
from filmroom.operators.moments import sample_moments
from filmroom.operators.ordering import Order, head_rows


def evaluate_snapshots(
    valid_snapshots: DataFrame, samples: DataFrame, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Compute the ``mse`` of each valid snapshot over all ``n`` samples of its run's target.

    To avoid joining snapshots to samples, a single pass aggregates the samples into ten moment matrices
    whose size depends only on ``width``. Each head's loss is a quadratic form in those matrices.
    """
    *condition_moments, shared_moments = sample_moments(
        samples, [*SINGLE_CONDITION_TARGETS, Target(ALL)], width
    )
    moments_by_condition = {**dict(enumerate(condition_moments)), None: shared_moments}

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["condition_k"].unique().to_pylist():
                heads = batch.filter(
                    pc.is_in(batch["condition_k"], pa.array([k], pa.int32()))
                )
                n = moments_by_condition[k].samples if k in moments_by_condition else 0
                losses = pa.nulls(len(heads), pa.float64())
                if n:
                    num_outputs = len(CONDITIONS) if k is None else 1
                    weights = to_matrix(heads["weights"], num_outputs * width).reshape(
                        -1, num_outputs, width
                    )
                    parameters = np.dstack(
                        [weights, to_matrix(heads["bias"], num_outputs)]
                    )
                    losses = moments_by_condition[k].losses(parameters).mean(axis=1)
                counts = np.full(len(heads), n, np.int64)
                yield pa.record_batch(
                    {
                        "run_id": heads["run_id"],
                        "epoch": heads["epoch"],
                        "n": counts,
                        "mse": losses,
                    }
                )

    return valid_snapshots.mapInArrow(
        evaluate_batches, "run_id bigint, epoch int, n bigint, mse double"
    )


def error_by_patient(scored: DataFrame) -> DataFrame:
    """Compute ``samples``, ``cells`` (label count), ``mse`` and ``hits`` per patient.

    ``scored`` holds manifest rows with nine ``scores``.
    """
    errors = scored.filter("patient_id IS NOT NULL").selectExpr(
        "patient_id",
        *(
            f"scores[{k}] - {label(condition)} AS {condition}"
            for k, condition in enumerate(CONDITIONS)
        ),
    )
    row_metrics = errors.selectExpr(
        "patient_id",
        f"{' + '.join(f'int({error} IS NOT NULL)' for error in CONDITIONS)} AS cells",
        f"{' + '.join(f'coalesce({error} * {error}, 0)' for error in CONDITIONS)} AS squared_error",
        f"{' + '.join(f'if({is_hit(error)}, 1, 0)' for error in CONDITIONS)} AS hits",
    )
    patient_metrics = row_metrics.groupBy("patient_id").agg(
        F.expr("count_if(cells > 0) AS samples"),
        F.expr("sum(cells) AS cells"),
        F.expr("try_divide(sum(squared_error), sum(cells)) AS mse"),
        F.expr("sum(hits) AS hits"),
    )
    return patient_metrics.filter("cells > 0")


def compare_predictors(samples: DataFrame, predictors: Mapping[str, str]) -> DataFrame:
    """Compute ``n``, ``mse`` and ``hits`` per condition ``k`` and ``model`` in a single pass.

    ``predictors`` maps each model name to a SQL expression for an array of nine predictions.
    """
    long_df = labels_long(
        samples.selectExpr(
            *CONDITIONS, *(f"{sql} AS `_{name}`" for name, sql in predictors.items())
        )
    )
    stack_args = ", ".join(f"'{name}', `_{name}`[k] - y" for name in predictors)
    errors = long_df.filter("y IS NOT NULL").selectExpr(
        "k", f"stack({len(predictors)}, {stack_args}) AS (model, error)"
    )
    return _aggregate_errors(errors, list(predictors))


def sample_per_condition(
    samples: DataFrame, size: int, population: int, seed: int = 42
) -> DataFrame:
    """Uniformly sample ``size`` labelled rows per condition ``k`` from at most ``population`` rows.

    All conditions share one random ordering, so their samples overlap and fewer images need scoring.
    """
    labelled = labels_long(samples).filter("y IS NOT NULL").drop("condition_name")
    return head_rows(
        labelled, size, Order.at_random(seed, ["row_no"], population), ["k"]
    ).drop("row_idx")


def mse_per_condition(scored: DataFrame) -> DataFrame:
    """Compute ``n`` and ``mse`` for all nine conditions from rows with ``k``, a label ``y`` and nine ``scores``."""
    errors = scored.selectExpr("k", f"'{ALL}' AS model", "scores[k] - y AS error")
    return _aggregate_errors(errors, [ALL]).select("k", "n", "mse")


def _aggregate_errors(errors: DataFrame, models: list[str]) -> DataFrame:
    """Aggregate errors by condition and model. Null placeholders ensure that empty groups still produce a row."""
    placeholders = errors.sparkSession.range(0, len(CONDITIONS), 1, 1).select(
        F.expr("int(id) AS k"),
        F.explode(F.lit(models)).alias("model"),
        F.expr("double(NULL) AS error"),
    )
    agg_exprs = (
        "count(error) AS n",
        "avg(error * error) AS mse",
        f"count_if({is_hit('error')}) AS hits",
    )
    return (
        errors.unionByName(placeholders)
        .groupBy("k", "model")
        .agg(*map(F.expr, agg_exprs))
    )

"""Compute loss and accuracy from the per-sample outputs logged by training runs.

A logged row is usable if ``preds`` and ``targets`` have the same positive length and only finite values.
Logs are delivered at least once, so rows are deduplicated. Deduplication runs after projecting the columns
a metric needs and uses the sample key, which distributes even a single very large run across all tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import CONDITIONS
from filmroom.functions.expressions import all_finite, array_of, ceil_div
from filmroom.operators.sampling import FIT_BATCH_SIZE

# A prediction is a hit if its absolute error is strictly less than this.
TOLERANCE = 0.02

EPOCH_PHASE = ("run_id", "epoch", "phase")

_IS_USABLE = f"(array_size(preds) <=> array_size(targets) AND {all_finite('preds')} AND {all_finite('targets')})"
_ERRORS_EXPR = (
    "zip_with(preds, targets, (pred, target) -> double(pred) - double(target))"
)


def is_hit(error_expr: str, tolerance: float = TOLERANCE) -> str:
    """Return a SQL predicate that checks whether the absolute error is below ``tolerance``."""
    return f"(abs({error_expr}) < double('{tolerance}'))"


def compute_cell_errors(
    scores: DataFrame, by: Sequence[str] = EPOCH_PHASE
) -> DataFrame:
    """Compute the ``error`` at each ``output_idx`` of every distinct usable row."""
    errors_df = scores.filter(_IS_USABLE).selectExpr(
        *_key(by, "sample_no"), f"{_unroll_by_width(array_of, _ERRORS_EXPR)} AS errors"
    )
    # The arrays are never empty, but a non-outer explode makes Spark infer filters that evaluate them twice more.
    return errors_df.distinct().selectExpr(
        *by, "posexplode_outer(errors) AS (output_idx, error)"
    )


def compute_row_losses(
    scores: DataFrame, by: Sequence[str] = EPOCH_PHASE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute ``cells``, ``squared_error`` and ``hits`` per row, all null for unusable rows. Keeps duplicates."""

    def build_sum_expr(term_fn: Callable[[str], str], zero: str) -> str:
        fallback_expr = f"aggregate({_ERRORS_EXPR}, {zero}, (total, error) -> total + {term_fn('error')})"
        return f"if(usable, {_unroll_by_width(lambda errors: ' + '.join(map(term_fn, errors)), fallback_expr)}, NULL)"

    return scores.selectExpr("*", f"{_IS_USABLE} AS usable").selectExpr(
        *_key(by, "sample_no"),
        "if(usable, array_size(preds), NULL) AS cells",
        f"{build_sum_expr(lambda error: f'pow({error}, 2)', '0D')} AS squared_error",
        f"{build_sum_expr(lambda error: f'int({is_hit(error, tolerance)})', '0')} AS hits",
    )


def compute_distinct_row_losses(
    scores: DataFrame, by: Sequence[str] = EPOCH_PHASE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the output of :func:`compute_row_losses`, deduplicated by sample key."""
    return compute_row_losses(scores, by, tolerance).dropDuplicates(
        _key(by, "sample_no")
    )


def mse(scores: DataFrame, by: Sequence[str] = EPOCH_PHASE) -> DataFrame:
    """Compute the sample count ``n`` and mean squared error ``mse`` for each output."""
    return _aggregate(
        compute_cell_errors(scores, by),
        [*by, "output_idx"],
        "count(*) AS n",
        "avg(error * error) AS mse",
    )


def tolerance_accuracy(
    scores: DataFrame, tolerance: float = TOLERANCE, by: Sequence[str] = EPOCH_PHASE
) -> DataFrame:
    """Compute the sample count ``n``, ``hits`` and hit rate ``acc`` for each output."""
    hits_expr = f"count_if({is_hit('error', tolerance)}) AS hits"
    return _aggregate(
        compute_cell_errors(scores, by), [*by, "output_idx"], "count(*) AS n", hits_expr
    ).selectExpr("*", "hits / n AS acc")


def batch_mean_mse(scores: DataFrame, by: Sequence[str] = EPOCH_PHASE) -> DataFrame:
    """Compute ``loss`` as the unweighted mean of batch losses.

    A partial last batch gets full weight, so this depends on sample order; select models with :func:`epoch_metrics`.
    """
    batch_key = _key(by, "batch_no")
    row_losses = compute_distinct_row_losses(scores, batch_key).filter(
        "cells IS NOT NULL"
    )
    batch_losses = _aggregate(
        row_losses,
        batch_key,
        "count(*) AS n",
        "sum(squared_error) / sum(cells) AS loss",
    )
    return _aggregate(
        batch_losses, by, "count(*) AS batches", "sum(n) AS n", "avg(loss) AS loss"
    )


def epoch_metrics(
    scores: DataFrame,
    batch_size: int = FIT_BATCH_SIZE,
    tolerance: float = TOLERANCE,
    by: Sequence[str] = EPOCH_PHASE,
) -> DataFrame:
    """Compute the usable row count ``n``, the ``skipped`` row count, ``loss`` per row and ``acc`` per cell.

    ``logged_loss`` and ``logged_acc`` divide the same sums by the number of ``batches`` instead, to match
    the scale of older training logs; ``logged_acc`` is not a proportion and may exceed 1.
    """
    return aggregate_losses(
        compute_distinct_row_losses(scores, by, tolerance), batch_size, by
    )


def aggregate_losses(
    row_losses: DataFrame,
    batch_size: int = FIT_BATCH_SIZE,
    by: Sequence[str] = EPOCH_PHASE,
) -> DataFrame:
    """Aggregate deduplicated :func:`compute_row_losses` output into :func:`epoch_metrics`. Also supports streaming."""
    num_batches_expr = ceil_div("count(cells)", batch_size)
    return _aggregate(
        row_losses,
        by,
        "count(cells) AS n",
        "count(*) - count(cells) AS skipped",
        f"{num_batches_expr} AS batches",
        "try_divide(sum(squared_error / cells), count(cells)) AS loss",
        "try_divide(sum(hits), sum(cells)) AS acc",
        f"try_divide(sum(squared_error / cells), {num_batches_expr}) AS logged_loss",
        f"try_divide(sum(hits), {num_batches_expr}) AS logged_acc",
    )


def error_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 1000,
    by: Sequence[str] = EPOCH_PHASE,
) -> DataFrame:
    """Count ``cells`` and estimate absolute error percentiles (``p50``, ...) using mergeable sketches.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    quantiles_expr = array_of(f"{percentile / 100}D" for percentile in percentiles)
    estimates_expr = (
        f"percentile_approx(abs(error), {quantiles_expr}, {accuracy:d}) AS estimates"
    )
    return _aggregate(
        compute_cell_errors(scores, by), by, "count(*) AS cells", estimates_expr
    ).selectExpr(
        *by,
        "cells",
        *(
            f"estimates[{index}] AS p{percentile}"
            for index, percentile in enumerate(percentiles)
        ),
    )


def _key(by: Sequence[str], id_column: str) -> list[str]:
    """Return the key columns. Sample and batch numbers are scoped to a run, epoch and phase regardless of ``by``."""
    return list(dict.fromkeys([*by, *EPOCH_PHASE, id_column]))


def _unroll_by_width(combine_fn: Callable[[list[str]], str], fallback_expr: str) -> str:
    """Unroll the expression for known output widths, since Spark interprets lambdas but compiles plain arithmetic."""
    error_exprs = [
        f"(double(get(preds, {k})) - double(get(targets, {k})))"
        for k in range(len(CONDITIONS))
    ]
    cases = (
        f"WHEN {width} THEN {combine_fn(error_exprs[:width])}"
        for width in (1, len(CONDITIONS))
    )
    return f"CASE array_size(preds) {' '.join(cases)} ELSE {fallback_expr} END"


def _aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))

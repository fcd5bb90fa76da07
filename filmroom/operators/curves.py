"""Exact ROC and precision-recall metrics that scale to any number of samples.

Equal scores are aggregated map-side, and cumulative counts per threshold are computed over bounded score ranges,
so no condition is ever sorted in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import CONDITIONS
from filmroom.operators.labels import labels_long
from filmroom.operators.ordering import Order, add_preceding_aggregates

SCORE_DECIMALS = 9

# Rounded scores are discrete, so each of the finest ranges holds fewer than 4,096 distinct values.
_SCORE_DESC_ORDER = Order(
    ("-cut",), tuple((f"rint(cut * {-(2.0**bits)!r}D)",) for bits in (-9, 9, 18))
)


def count_scores(samples: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` per condition ``k`` and rounded score ``cut``.

    ``samples`` must have the nine labels and nine ``scores``. Labels other than 1 and -1 are ignored.
    """
    labelled = labels_long(samples.select(*CONDITIONS, "scores")).filter("y IN (1, -1)")
    count_exprs = F.expr("count_if(y = 1) AS positives"), F.expr(
        "count_if(y = -1) AS negatives"
    )
    return labelled.groupBy(
        "k", F.expr(f"round(scores[k], {SCORE_DECIMALS}) AS cut")
    ).agg(*count_exprs)


def curves(score_counts: DataFrame) -> DataFrame:
    """Extend :func:`count_scores` output with ``true_pos`` and ``false_pos`` counts at or above each ``cut``."""
    count_cols = {"true_pos": "positives", "false_pos": "negatives"}
    with_preceding = add_preceding_aggregates(
        score_counts, "sum", count_cols, _SCORE_DESC_ORDER, ["k"], "0L"
    )
    return with_preceding.withColumns(
        {total: F.col(total) + F.col(count) for total, count in count_cols.items()}
    )


def summarise_curves(curve: DataFrame) -> DataFrame:
    """Return ``n_pos``, ``n_neg``, ``auc``, ``average_precision`` and ``threshold`` for all nine conditions ``k``.

    ``threshold`` is the highest ``cut`` that maximises Youden's J (TPR - FPR), and is reported with its
    ``true_pos`` and ``false_pos``. The metrics are null for a condition that lacks either class.
    """
    conditions = curve.sparkSession.range(0, len(CONDITIONS), 1, 1).selectExpr(
        "int(id)", "0L", "0L"
    )
    count_exprs = F.sum("positives").alias("n_pos"), F.sum("negatives").alias("n_neg")
    class_counts = (
        curve.select("k", "positives", "negatives")
        .union(conditions)
        .groupBy("k")
        .agg(*count_exprs)
    )
    scaled_j = "cast(true_pos AS decimal(18)) * cast(n_neg AS decimal(18)) - cast(false_pos AS decimal(18)) * n_pos"
    agg_exprs = (
        "sum(negatives / n_neg * (true_pos - positives / 2) / n_pos) AS auc",
        "sum(positives / n_pos * true_pos / (true_pos + false_pos)) AS average_precision",
        f"max(struct({scaled_j} AS lead, cut AS threshold, true_pos, false_pos)) AS best",
    )
    metrics = (
        curve.join(class_counts.filter("n_pos > 0 AND n_neg > 0"), "k")
        .groupBy("k")
        .agg(*map(F.expr, agg_exprs))
    )
    return (
        class_counts.join(metrics, "k", "left")
        .select("*", "best.*")
        .drop("best", "lead")
    )

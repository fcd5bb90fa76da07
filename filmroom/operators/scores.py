"""Operators for saved scores that have no join key and are matched to ids by position.

A score set is the rows sharing an ``id_list`` and ``score_set``, ordered by ``batch_no`` and ``slot``. Its i-th row
corresponds to the list's i-th id. A set is named after a condition (one score per row) or ``all`` (nine per row).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import ALL, CONDITIONS
from filmroom.functions.expressions import all_finite, array_of, finite_or_null
from filmroom.operators.ordering import FILE_ORDER, Order, add_row_index

SCORE_SET_KEY = ["id_list", "score_set"]
_POSITION_KEY = ["id_list", "row_idx"]
_BATCH_ORDER = Order.by_numbers("batch_no", "slot")


def concat_predictions(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and add ``row_idx`` within each score set, ordered by input, then by batch and slot."""
    if len(dfs) == 1:
        return add_row_index(dfs[0], _BATCH_ORDER, SCORE_SET_KEY)
    tagged_dfs = (df.withColumn("_part", F.lit(index)) for index, df in enumerate(dfs))
    return add_row_index(
        reduce(DataFrame.unionByName, tagged_dfs),
        _BATCH_ORDER.within("_part"),
        SCORE_SET_KEY,
    ).drop("_part")


def join_by_position(ids: DataFrame, scores: DataFrame, how: str) -> DataFrame:
    """Join ``row_no`` and ``id`` to the scores on ``id_list`` and ``row_idx``, with ``ids`` as the left side.

    ``row_idx`` is added to the scores first if it is missing.
    """
    scores = scores if "row_idx" in scores.columns else concat_predictions(scores)
    return add_row_index(
        ids.select("id_list", "row_no", "id"), FILE_ORDER, ["id_list"]
    ).join(scores, _POSITION_KEY, how)


def attach_ids(scores: DataFrame, ids: DataFrame, strict: bool = False) -> DataFrame:
    """Add each score row's id. Rows past the end of the id list are flagged ``surplus``, or fail the job if ``strict``."""
    joined_df = join_by_position(ids, scores, "right").selectExpr(
        *SCORE_SET_KEY, "row_idx", "row_no", "id", "row_no IS NULL AS surplus", "scores"
    )
    error_expr = "raise_error(concat('score set ', id_list, '/', score_set, ' is longer than its id list'))"
    return joined_df.filter(f"if(surplus, {error_expr}, true)") if strict else joined_df


def name_outputs(df: DataFrame, conditions: Sequence[str] = CONDITIONS) -> DataFrame:
    """Replace ``scores`` with one column per condition, null where the score is missing or not finite."""
    score_exprs = (
        f"{_score(k)} AS {condition}" for k, condition in enumerate(conditions)
    )
    return df.selectExpr("* EXCEPT (scores)", *score_exprs)


def name_set_outputs(scores: DataFrame) -> DataFrame:
    """Like :func:`name_outputs`, for sets of either width. ``fits`` flags rows with their set's expected width."""
    names = ", ".join(f"'{condition}'" for condition in CONDITIONS)
    expected_width = f"CASE WHEN score_set = '{ALL}' THEN {len(CONDITIONS)} WHEN score_set IN ({names}) THEN 1 END"
    score_exprs = (
        f"if(fits, CASE score_set WHEN '{ALL}' THEN {_score(k)} WHEN '{name}' THEN {_score(0)} END, NULL) AS {name}"
        for k, name in enumerate(CONDITIONS)
    )
    validated_df = scores.selectExpr(
        "*", f"(array_size(scores) = {expected_width}) <=> true AS fits"
    )
    return validated_df.selectExpr("* EXCEPT (scores)", *score_exprs)


def validate_score_sets(scores: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each set's row count, id count, invalid row counts and a ``verdict`` on whether it can be submitted."""
    set_stats = scores.groupBy(*SCORE_SET_KEY).agg(
        F.expr("count(*) AS n_scores"),
        F.expr(
            f"count_if(array_size(scores) != if(score_set = '{ALL}', {len(CONDITIONS)}, 1)) AS n_wrong_width"
        ),
        F.expr(
            f"count_if(array_size(scores) > 0 AND NOT {all_finite('scores')}) AS n_not_finite"
        ),
    )
    id_counts = ids.groupBy("id_list").agg(F.expr("count(*) AS n_ids"))
    verdict_expr = """CASE WHEN n_scores > n_ids THEN 'surplus' WHEN n_wrong_width > 0 THEN 'wrong_width'
                      WHEN n_not_finite > 0 THEN 'not_finite' WHEN n_scores < n_ids THEN 'short' ELSE 'ok' END"""
    return (
        set_stats.join(id_counts, "id_list", "left")
        .selectExpr(
            *SCORE_SET_KEY,
            "n_scores",
            "coalesce(n_ids, 0) AS n_ids",
            "n_wrong_width",
            "n_not_finite",
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
    )


def pivot_score_sets(scores: DataFrame, ids: DataFrame) -> DataFrame:
    """Pivot to one row per id, with nine ``shared`` scores from the ``all`` set and nine ``single`` from the others.

    The arrays are kept separate so that the order in which sets arrive cannot affect :func:`coalesce_scores`.
    """
    shared_exprs = (
        f"max(if(score_set = '{ALL}', {_score(k)}, NULL))"
        for k in range(len(CONDITIONS))
    )
    single_exprs = (
        f"max(if(score_set = '{condition}', {_score(0)}, NULL))"
        for condition in CONDITIONS
    )
    pivoted_df = (
        concat_predictions(scores)
        .groupBy(*_POSITION_KEY)
        .agg(
            F.expr(f"{array_of(shared_exprs)} AS shared"),
            F.expr(f"{array_of(single_exprs)} AS single"),
        )
    )
    null_scores = f"array_repeat(double(NULL), {len(CONDITIONS)})"
    return join_by_position(ids, pivoted_df, "left").selectExpr(
        "row_no",
        "id",
        f"coalesce(shared, {null_scores}) AS shared",
        f"coalesce(single, {null_scores}) AS single",
    )


def compute_score_upserts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge non-null incoming scores over the existing ones and return only new or changed rows."""
    previous_df = existing_df.selectExpr(
        "row_no", "shared AS old_shared", "single AS old_single"
    )
    merge_exprs = (
        f"{array_of(f'coalesce({column}[{k}], old_{column}[{k}])' for k in range(len(CONDITIONS)))} AS {column}"
        for column in ("shared", "single")
    )
    return (
        incoming_df.join(previous_df, "row_no", "left")
        .selectExpr("* EXCEPT (shared, single)", *merge_exprs)
        .filter("NOT (shared <=> old_shared AND single <=> old_single)")
        .drop("old_shared", "old_single")
    )


def coalesce_scores(pivoted_df: DataFrame) -> DataFrame:
    """Build ``scores`` from ``single``, falling back to ``shared``. ``n_single`` counts the ``single`` scores used."""
    output_indices = range(len(CONDITIONS))
    return pivoted_df.selectExpr(
        "* EXCEPT (shared, single)",
        f"{' + '.join(f'int(single[{k}] IS NOT NULL)' for k in output_indices)} AS n_single",
        f"{array_of(f'coalesce(single[{k}], shared[{k}])' for k in output_indices)} AS scores",
    )


def _score(index: int) -> str:
    return finite_or_null(f"get(scores, {index})")

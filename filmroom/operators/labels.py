"""Select, fill, reshape and summarise labels. All operations run in the JVM and read no images.

A label is 1 (present), 0 (uncertain) or -1 (absent). Null and NaN both mean that it is missing.
"""

from pyspark.sql import DataFrame

from filmroom.conditions import CONDITIONS, Target
from filmroom.functions.expressions import array_of

_VALID_LABEL_PREDICATE = "IN (1, 0, -1)"
_LABEL_COUNT_PREDICATES = {
    "n_present": "= 1",
    "n_uncertain": "= 0",
    "n_absent": "= -1",
    "n_missing": "IS NULL",
    "n_invalid": f"NOT {_VALID_LABEL_PREDICATE}",
}


def label(condition: str) -> str:
    """Return a SQL expression for the condition's label, with NaN converted to null."""
    return f"nanvl({condition}, NULL)"


def filled_label_exprs(fill_value: float = 0.0) -> list[str]:
    """Return a SQL expression for each of the nine labels, replacing missing values with ``fill_value``."""
    return [
        f"coalesce({label(condition)}, double('{fill_value}'))"
        for condition in CONDITIONS
    ]


def select_condition(manifest: DataFrame, condition: str) -> DataFrame:
    """Select ``row_no``, ``path`` and the condition's label as ``y`` for rows with both a path and a label."""
    labelled_df = manifest.filter(f"path IS NOT NULL AND {Target(condition).is_sample}")
    return labelled_df.selectExpr("row_no", "path", f"{condition} AS y")


def label_vector(manifest: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Select ``row_no``, ``path`` and the nine labels as the vector ``y`` for every row."""
    return manifest.selectExpr(
        "row_no", "path", f"{array_of(filled_label_exprs(fill_value))} AS y"
    )


def rescale_labels(samples: DataFrame) -> DataFrame:
    """Rescale ``y`` (scalar or vector) from -1..1 to 0..1 for models with a sigmoid output."""
    is_vector = samples.schema["y"].dataType.typeName() == "array"
    rescale_expr = (
        "transform(y, value -> (value + 1) / 2)" if is_vector else "(y + 1) / 2"
    )
    return samples.selectExpr("* EXCEPT (y)", f"{rescale_expr} AS y")


def labels_long(manifest: DataFrame) -> DataFrame:
    """Unpivot the label columns into ``k``, ``condition_name`` and ``y``, one row per manifest row and condition."""
    stack_args = ", ".join(
        f"{k}, '{condition}', {label(condition)}"
        for k, condition in enumerate(CONDITIONS)
    )
    return manifest.selectExpr(
        f"* EXCEPT ({', '.join(CONDITIONS)})",
        f"stack({len(CONDITIONS)}, {stack_args}) AS (k, condition_name, y)",
    )


def select_labelled_rows(manifest: DataFrame) -> DataFrame:
    """Return the :func:`select_condition` rows for all nine conditions, in the format of :func:`labels_long`."""
    return labels_long(manifest.filter("path IS NOT NULL")).filter("y IS NOT NULL")


def aggregate_by_condition(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    """Return ``k``, ``condition_name`` and the named SQL aggregates per condition: nine rows, even for empty input.

    In each expression, ``{y}`` is a placeholder for the condition's label and ``{k}`` for its index. All aggregates
    are computed in a single pass, so each task emits one row. Also supports streaming DataFrames.
    """
    struct_exprs = []
    for k, condition in enumerate(CONDITIONS):
        fields = ", ".join(
            f"{sql.format(y=label(condition), k=k)} AS {name}"
            for name, sql in agg_exprs.items()
        )
        struct_exprs.append(
            f"struct({k} AS k, '{condition}' AS condition_name, {fields})"
        )
    return df.selectExpr(f"{array_of(struct_exprs)} AS records").selectExpr(
        "inline(records)"
    )


def label_mean(manifest: DataFrame) -> DataFrame:
    """Compute the count ``n`` and ``mean_label`` per condition over labelled rows that have a path."""
    return aggregate_by_condition(
        manifest.filter("path IS NOT NULL"),
        {"n": "count({y})", "mean_label": "avg({y})"},
    )


def compute_label_distribution(manifest: DataFrame) -> DataFrame:
    """For each condition, count the rows without a path and the remaining rows by label category."""
    count_exprs = {
        name: f"count_if(path IS NOT NULL AND {{y}} {predicate})"
        for name, predicate in _LABEL_COUNT_PREDICATES.items()
    }
    return aggregate_by_condition(
        manifest, {"n_no_path": "count_if(path IS NULL)", **count_exprs}
    )


def find_invalid_rows(manifest: DataFrame) -> DataFrame:
    """Return rows with a null path or a label other than 1, 0 or -1, with a ``reason`` column."""
    label_checks = [
        f"if({label(condition)} NOT {_VALID_LABEL_PREDICATE}, 'invalid_{condition}', NULL)"
        for condition in CONDITIONS
    ]
    reason_expr = (
        f"concat_ws(',', if(path IS NULL, 'no_path', NULL), {', '.join(label_checks)})"
    )
    return manifest.selectExpr("*", f"{reason_expr} AS reason").filter("reason != ''")

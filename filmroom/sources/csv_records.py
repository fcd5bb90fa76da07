"""Merge multiline CSV records (newlines inside quoted cells) without reading a whole file in a single task.

A line starts either outside or inside a quoted cell, and for each initial state its text determines the final state.
These state transitions compose, which allows a parallel prefix scan: evaluate each range of lines for both initial
states, scan the per-range summaries to find each range's actual initial state, then select the matching result per line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.functions.csv_cells import ends_in_open_cell, is_record
from filmroom.operators.joins import broadcast_or_skew_join
from filmroom.operators.ordering import RANGE_BITS
from filmroom.operators.sizing import MEGABYTE
from filmroom.session import stored

MAX_RECORD_BYTES = 64 * MEGABYTE

# Column name suffixes give the initial state: 0 for outside a quoted cell, 1 for inside.
_INITIAL_QUOTE_STATES = (0, 1)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` with one row per record, numbered by its first line.

    A stray quote affects only its own line: if the cell it opens is not closed properly, or not within
    ``MAX_RECORD_BYTES``, the lines are left unmerged and validated individually.
    """
    text = F.coalesce("line_text", F.lit(""))
    opens_quote = ends_in_open_cell(text)
    continuation_text = F.concat(F.lit('"'), text)
    if lines.filter(opens_quote).isEmpty():
        return lines
    continuation_state = F.when(ends_in_open_cell(continuation_text), 1).when(
        is_record(continuation_text), 0
    )
    transitions = lines.select(
        "*", opens_quote.cast("int").alias("step_0"), continuation_state.alias("onward")
    ).selectExpr(
        "*",
        "coalesce(onward, step_0) AS step_1",
        f"shiftright(line_no, {RANGE_BITS}) AS range",
    )
    record_lines = _assign_record_ids(transitions)
    record_status = record_lines.groupBy("record").agg(
        F.expr(f"max_by(open, line_no) = 1 OR sum(size) > {MAX_RECORD_BYTES} AS broken")
    )
    flagged_lines = broadcast_or_skew_join(
        record_lines, record_status.filter("broken"), "record", ["line_no"]
    )
    sorted_lines_sql = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    return (
        flagged_lines.groupBy(
            "file_name", F.expr("if(broken, line_no, record.first) AS first")
        )
        .agg(
            F.expr(
                f"if(count(line_text) > 0, array_join({sorted_lines_sql}, '\\n'), NULL) AS line_text"
            )
        )
        .withColumnRenamed("first", "line_no")
    )


def _assign_record_ids(transitions: DataFrame) -> DataFrame:
    """Add each line's ``record`` ID and ``open`` quote flag. A line that cannot continue a record starts a new one."""
    range_window = "PARTITION BY file_name, range ORDER BY line_no"
    record_start_exprs = (
        f"max(if(before_{state} = 0 OR onward IS NULL, line_no, NULL)) OVER ({range_window}) AS first_{state}"
        for state in _INITIAL_QUOTE_STATES
    )
    line_states = _propagate_quote_states(transitions, range_window).selectExpr(
        "*", *record_start_exprs, "octet_length(line_text) + 1 AS size"
    )
    line_states = stored(
        line_states.drop("onward", "before_0", "before_1"), "csv-lines"
    )

    final_state_exprs = (
        f"max_by(after_{state}, line_no) AS step_{state}"
        for state in _INITIAL_QUOTE_STATES
    )
    last_start_exprs = (
        f"max(first_{state}) AS first_{state}" for state in _INITIAL_QUOTE_STATES
    )
    file_window = "PARTITION BY file_name ORDER BY range"
    range_states = _propagate_quote_states(
        line_states.groupBy("file_name", "range").agg(
            *map(F.expr, (*final_state_exprs, *last_start_exprs))
        ),
        file_window,
    ).selectExpr(
        "file_name",
        "range",
        "before_0 = 1 AS inside",
        f"max(if(before_0 = 1, first_1, first_0)) OVER ({_preceding_rows_window(file_window)}) AS carried",
    )
    return line_states.join(range_states, ["file_name", "range"]).selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "size",
        "struct(file_name, coalesce(if(inside, first_1, first_0), carried) AS first) AS record",
        "if(inside, after_1, after_0) AS open",
    )


def _propagate_quote_states(df: DataFrame, window: str) -> DataFrame:
    """Replace each row's transition with its ``before`` and ``after`` states, for both initial states of its window.

    A transition preserves, toggles or sets the state, so the current state is the last value set XOR the parity of
    the toggles since then.
    """
    preceding_window = _preceding_rows_window(window)
    with_parity = df.selectExpr(
        "*",
        f"coalesce(bit_xor(int(step_0 > step_1)) OVER ({preceding_window}), 0) AS flips",
    )
    last_set_expr = f"last(if(step_0 = step_1, step_0 ^ flips, NULL), true) OVER ({preceding_window}) AS last_set"
    before_exprs = (
        f"coalesce(last_set, {state}) ^ flips AS before_{state}"
        for state in _INITIAL_QUOTE_STATES
    )
    after_exprs = (
        f"if(before_{state} = 1, step_1, step_0) AS after_{state}"
        for state in _INITIAL_QUOTE_STATES
    )
    with_states = (
        with_parity.selectExpr("*", last_set_expr)
        .selectExpr("*", *before_exprs)
        .selectExpr("*", *after_exprs)
    )
    return with_states.drop("flips", "last_set", "step_0", "step_1")


def _preceding_rows_window(window: str) -> str:
    return f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

"""Compute row numbers and running aggregates without sorting a whole group in one task.

The sort order is split into ranges of bounded size. Each range is reduced with map-side aggregation,
the running aggregate of those totals gives each range its offset, and every range is then processed
independently. Ranges depend only on the sort key, so results are deterministic across task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.operators.sizing import MEGABYTE, broadcast_if_fits, estimate_size_bytes

# The finest ranges hold 4,096 rows, matching the window operator's in-memory buffer.
RANGE_BITS = 12
ONE_LEVEL_BYTES = 8 * MEGABYTE


@dataclass(frozen=True)
class Order:
    """A sort order without ties, and its nested ranges from coarsest to finest.

    ``keys`` and each entry of ``ranges`` are SQL expressions. Each range must sort consistently with ``keys``.
    """

    keys: tuple[str, ...]
    ranges: tuple[tuple[str, ...], ...]

    @classmethod
    def by_number(cls, column: str) -> "Order":
        """Order by unique 64-bit integers, ascending. No window partition exceeds 2^18 rows, regardless of gaps."""
        return cls(
            (column,),
            tuple((f"shiftright({column}, {bits})",) for bits in (48, 30, RANGE_BITS)),
        )

    @classmethod
    def by_position(cls, column: str) -> "Order":
        """Order by consecutive integers, ascending. The ranges are dense, so no coarser levels are needed."""
        return cls((column,), cls.by_number(column).ranges[-1:])

    @classmethod
    def by_numbers(cls, major: str, minor: str) -> "Order":
        """Order by a 64-bit ``major`` key and then a 32-bit ``minor`` key, ascending."""
        return cls(
            (major, minor),
            (
                *cls.by_number(major).ranges,
                (major, f"shiftright({minor}, {RANGE_BITS})"),
            ),
        )

    @classmethod
    def at_random(cls, seed: int, keys: Sequence[str], max_group_size: int) -> "Order":
        """Order unique keys pseudo-randomly by a seeded hash, sizing the ranges for ``max_group_size`` rows."""
        hash_expr = f"xxhash64({seed:d}, {', '.join(keys)})"
        prefix_bits = max(4, (max_group_size >> RANGE_BITS).bit_length())
        return cls(
            (hash_expr, *keys),
            tuple(
                (f"shiftright({hash_expr}, {64 - bits})",)
                for bits in (prefix_bits // 2, prefix_bits)
            ),
        )

    def within(self, column: str) -> "Order":
        """Return this order with the low-cardinality ``column`` as its leading sort key."""
        return Order(
            (column, *self.keys), tuple((column, *level) for level in self.ranges)
        )


FILE_ORDER = Order.by_number("row_no")


def add_row_index(
    df: DataFrame,
    order: Order = FILE_ORDER,
    by: Sequence[str] = (),
    name: str = "row_idx",
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    return add_preceding_aggregates(df, "sum", {name: "1L"}, order, by, start="0L")


def add_preceding_min(
    df: DataFrame, value_expr: str, order: Order, by: Sequence[str], name: str
) -> DataFrame:
    """Add the minimum of ``value_expr`` over the group's preceding rows, or null for the first row."""
    return add_preceding_aggregates(df, "min", {name: value_expr}, order, by)


def add_preceding_aggregates(
    df: DataFrame,
    agg_name: str,
    value_exprs: Mapping[str, str],
    order: Order,
    by: Sequence[str] = (),
    start: str = "NULL",
) -> DataFrame:
    """Add a column per ``value_exprs`` entry, aggregated over the group's preceding rows and defaulting to ``start``.

    ``agg_name`` is a SQL aggregate that can merge its own partial results, such as ``sum``, ``min`` or ``bit_xor``.
    """
    running_df = _add_running_aggregates(
        *_add_range_columns(df, list(value_exprs.values()), order),
        agg_name,
        by,
        order.keys,
    )
    output_exprs = (
        f"coalesce(_before_{index}, {start}) AS {name}"
        for index, name in enumerate(value_exprs)
    )
    return running_df.selectExpr("*", *output_exprs).drop(
        *_get_helper_columns(running_df, df)
    )


def head_rows(
    df: DataFrame, limit: int, order: Order = FILE_ORDER, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``row_idx``.

    Only the ranges that begin within the first ``limit`` rows are shuffled.
    """
    ranged_df, levels, num_values = _add_range_columns(df, ["1L"], order)
    keys = [*by, *(column for level in levels for column in level)]
    leading_ranges = _compute_range_offsets(
        ranged_df, levels, num_values, "sum", by
    ).filter(f"coalesce(_value_0, 0) < {limit:d}")
    leading_ranges = broadcast_if_fits(
        leading_ranges.selectExpr(*(f"{key} AS _reached_{key}" for key in keys))
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _reached_{key}" for key in keys))
    candidates_df = ranged_df.join(leading_ranges, join_condition, "left_semi")
    indexed_df = candidates_df.selectExpr(
        "*", f"row_number() OVER ({_build_window_spec(by, order.keys)}) - 1L AS row_idx"
    )
    return indexed_df.filter(f"row_idx < {limit:d}").drop(
        *_get_helper_columns(ranged_df, df)
    )


def _add_range_columns(
    df: DataFrame, value_exprs: list[str], order: Order
) -> tuple[DataFrame, list[list[str]], int]:
    """Add the numbered value and range columns. A small input has few range totals, so it needs only one level."""
    ranges = (
        order.ranges[-1:]
        if len(order.ranges) > 1 and estimate_size_bytes(df) < ONE_LEVEL_BYTES
        else order.ranges
    )
    levels = [
        [f"_range_{depth}_{index}" for index in range(len(level))]
        for depth, level in enumerate(ranges)
    ]
    helper_exprs = [f"{sql} AS _value_{index}" for index, sql in enumerate(value_exprs)]
    helper_exprs += [
        f"{sql} AS {name}"
        for level, names in zip(ranges, levels)
        for sql, name in zip(level, names)
    ]
    return df.selectExpr("*", *helper_exprs), levels, len(value_exprs)


def _add_running_aggregates(
    df: DataFrame,
    levels: list[list[str]],
    num_values: int,
    agg_name: str,
    by: Sequence[str],
    sort_keys: Sequence[str],
) -> DataFrame:
    """Aggregate each value column over the preceding rows. Each range's offset is inserted as a temporary first row."""
    if levels:
        offsets_df = _compute_range_offsets(df, levels, num_values, agg_name, by)
        df = df.unionByName(offsets_df, allowMissingColumns=True)
        by = [*by, *(column for level in levels for column in level)]
        sort_keys = ["_carry NULLS LAST", *sort_keys]
    window_spec = f"{_build_window_spec(by, sort_keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_df = df.selectExpr(
        "*",
        *(
            f"{agg_name}(_value_{n}) OVER ({window_spec}) AS _before_{n}"
            for n in range(num_values)
        ),
    )
    return running_df.filter("_carry IS NULL") if levels else running_df


def _compute_range_offsets(
    df: DataFrame,
    levels: list[list[str]],
    num_values: int,
    agg_name: str,
    by: Sequence[str],
) -> DataFrame:
    """Return one row per finest-level range, with values aggregated over all preceding ranges in the group."""
    keys = [*by, *(column for level in levels for column in level)]
    totals_df = df.groupBy(*keys).agg(
        *(F.expr(f"{agg_name}(_value_{n}) AS _value_{n}") for n in range(num_values))
    )
    offset_exprs = (f"_before_{n} AS _value_{n}" for n in range(num_values))
    return _add_running_aggregates(
        totals_df, levels[:-1], num_values, agg_name, by, levels[-1]
    ).selectExpr(*keys, *offset_exprs, "true AS _carry")


def _build_window_spec(by: Sequence[str], sort_keys: Sequence[str]) -> str:
    return f"{'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY {', '.join(sort_keys)}"


def _get_helper_columns(extended_df: DataFrame, original_df: DataFrame) -> list[str]:
    return sorted(set(extended_df.columns) - set(original_df.columns))

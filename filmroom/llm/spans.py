"""Column expressions over arrays of 0-based, half-open spans ``(start, end)``. All run in linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. The optimiser would otherwise inline it into every lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast("array<struct<start: int, end: int>>")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` into sorted, disjoint spans. No span may be strictly inside another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda s, i: F.coalesce(
                F.get(sorted_spans, i - 1)["end"] < s["start"], F.lit(True)
            ),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda s, i: F.coalesce(
                s["end"] < F.get(sorted_spans, i + 1)["start"], F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return let(F.sort_array(spans), merge_sorted)


def covered_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must be disjoint."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def slice_uncovered(
    spans: Column,
    sequence: Column,
    length: Column,
    slice_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Slice ``sequence`` before, between and after ``spans``. ``slice_fn`` is ``F.slice`` or ``F.substring``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return let(
        sequence,
        lambda bound_value: F.zip_with(
            starts,
            ends,
            lambda start, end: slice_fn(bound_value, start + 1, end - start),
        ),
    )

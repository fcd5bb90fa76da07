"""SQL expression builders shared by the operators. Each takes and returns SQL strings, so they can be composed."""

from collections.abc import Iterable


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark sorts NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast a finite value to double; return null otherwise."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def all_finite(values: str) -> str:
    """Return true for a non-empty array of finite numbers, otherwise false.

    ``array_max`` detects NaN and infinity, and ``array_contains`` returns null on a null element.
    Unlike ``forall``, both support codegen.
    """
    return f"((array_max({values}) < float('inf') AND NOT array_contains({values}, float('-inf'))) <=> true)"


def array_of(values: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(values)})"


def ceil_div(count: str, size: int) -> str:
    """Divide ``count`` by ``size``, rounding up."""
    return f"(({count} + {size - 1}) div {size})"


def seeded_digest(key: str, seed: int) -> str:
    """Return the MD5 hex digest of ``<seed>:<key>``, a pseudorandom sort key that is reproducible outside Spark."""
    return f"md5(concat('{seed:d}:', string({key})))"


def uri_path(uri: str) -> str:
    """Extract the percent-decoded path from a file URI, preserving literal ``+`` characters."""
    return f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?', '')"


def six_decimals(value: str) -> str:
    """Format a value rounded to six decimal places, or as ``nan`` if it is not finite."""
    return f"if({is_finite(value)}, format_number({value}, '0.000000'), 'nan')"


def run_stamp(started_at: str) -> str:
    """Format a start time as ``03_09_2025_17:04:00``.

    Fields are formatted individually because ``date_format`` would apply the session time zone.
    """
    fields = ", ".join(
        f"{part}({started_at})"
        for part in ("month", "day", "year", "hour", "minute", "second")
    )
    return f"format_string('%02d_%02d_%04d_%02d:%02d:%02d', {fields})"


def checkpoint_label(epoch: str, val_loss: str, train_loss: str) -> str:
    """Build a checkpoint name, such as ``epoch_3-val_0.512000-train_0.498000``."""
    return f"concat('epoch_', {epoch}, '-val_', {six_decimals(val_loss)}, '-train_', {six_decimals(train_loss)})"


def duration(seconds: str) -> str:
    """Format a duration as ``31m 7s``. Seconds are rounded half to even and never carry into the minutes."""
    return f"format_string('%.0fm %.0fs', ({seconds} - {seconds} % 60) / 60, rint({seconds} % 60))"

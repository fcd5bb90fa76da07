"""Column expressions that parse CSV lines into typed cells.

Manifest columns can appear in any order, and records with malformed quoting must be rejected rather than
repaired. Spark's CSV reader supports neither, so lines are split with regular expressions. All
quantifiers are possessive, which keeps matching linear and avoids stack overflows on long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_CELL = r'"[^"]*+(?:""[^"]*+)*+'
_CELL = rf'{_OPEN_CELL}"|[^",]*+'
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"


def strip_line(line: Column) -> Column:
    """Strip a leading byte order mark and a trailing carriage return."""
    needs_strip = line.startswith("\ufeff") | line.endswith("\r")
    return F.when(needs_strip, F.regexp_replace(line, r"\A\ufeff|\r\z", "")).otherwise(
        line
    )


def split_cells(line: Column) -> Column:
    """Split a line into cells and unquote them. Return null if quotes do not enclose a whole cell."""
    prefixed = F.concat(F.lit(","), line)
    raw_cells = F.regexp_extract_all(prefixed, F.lit(f",({_CELL})"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        prefixed.rlike(rf"\A(?:,(?:{_CELL}))++\z"), F.transform(raw_cells, _unquote)
    )


def is_record(line: Column) -> Column:
    """Check whether the line is a complete CSV record, ignoring a trailing carriage return."""
    return line.rlike(rf"\A(?:(?:{_CELL}),)*+(?:{_CELL})\r?\z")


def ends_in_open_cell(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends in an unterminated quoted cell."""
    return line.contains('"') & line.rlike(
        rf"\A\ufeff?(?:(?:{_CELL}),)*+{_OPEN_CELL}\z"
    )


def decimal_cell(cell: str) -> str:
    """Build SQL to parse a decimal cell as a double. Special values a cast would accept, like ``NaN``, give null."""
    return f"if({cell} RLIKE r'{_DECIMAL}', try_cast({cell} AS double), NULL)"


def integer_cell(cell: str) -> str:
    """Build SQL to parse a cell as a bigint. Non-integers and values that overflow 64 bits give null."""
    return f"if({cell} RLIKE r'{_INTEGER}', try_cast({cell} AS bigint), NULL)"


def text_cell(cell: str) -> str:
    """Build SQL that returns the cell's untrimmed text, or null if it is empty."""
    return f"nullif({cell}, '')"


def _unquote(cell: Column) -> Column:
    return F.replace(F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))

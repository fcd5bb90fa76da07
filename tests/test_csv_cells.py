"""Compare the CSV expressions with a character-by-character parser on exhaustively generated short lines."""

from itertools import product

from pyspark.sql import functions as F

from filmroom.functions.csv_cells import decimal_cell, integer_cell, split_cells
from filmroom.session import create_small_dataframe
from tests.helpers import collect_rows


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_csv_line(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            cells[-1], state = cells[-1] + char, "quoted"
        elif char == ",":
            cells, state = [*cells, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char == '"':
            return None
        else:
            cells[-1], state = cells[-1] + char, "plain"
    return None if state == "quoted" else cells


def try_parse_number(number_type: type, text: str):
    try:
        return number_type(text)
    except ValueError:
        return None


def test_split_cells_matches_reference_parser(spark):
    lines = generate_all_strings('a,"\r', 7)
    split_df = create_small_dataframe(spark, zip(lines), "line string").select(
        split_cells(F.col("line"))
    )
    assert collect_rows(split_df) == [(parse_csv_line(line),) for line in lines]


def test_numeric_cell_parsing_matches_python(spark):
    cells = generate_all_strings("1.e-+ d", 5)
    parsed_df = create_small_dataframe(spark, zip(cells), "cell string").selectExpr(
        decimal_cell("cell"), integer_cell("cell")
    )
    assert collect_rows(parsed_df) == [
        (try_parse_number(float, cell), try_parse_number(int, cell)) for cell in cells
    ]

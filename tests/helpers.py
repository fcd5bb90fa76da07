"""Test helpers for comparing results, inspecting query plans and encoding PNG files."""

import contextlib
import io
import math
import struct
import zlib
from pathlib import Path

import numpy as np


def collect_rows(df) -> list[tuple]:
    """Return the rows of a DataFrame or an Arrow table as plain tuples."""
    table = df.toArrow() if hasattr(df, "toArrow") else df
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Rows are paired by their non-float scalars, which must identify them."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual, expected = (
        sorted((_to_python_values(row) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"


def get_physical_plan(df) -> str:
    """Return the physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_csv_files(folder) -> list[list[str]]:
    """Return the lines of each CSV file in a folder, ordered by file name."""
    return [
        file.read_text().splitlines() for file in sorted(Path(folder).glob("*.csv"))
    ]


def get_file_mtimes(folder) -> dict[str, int]:
    """Return the modification time of every file under a folder, recursively."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def png_predictor(filter_type: int, left: int, above: int, upper_left: int) -> int:
    """Return the predicted value that a PNG row filter subtracts from a sample."""
    if filter_type == 4:
        return min(
            (left, above, upper_left),
            key=lambda value: abs(left + above - upper_left - value),
        )
    return (0, left, above, (left + above) // 2)[filter_type]


def encode_png(
    pixels: np.ndarray, filters=(0, 1, 2, 3, 4), depth=8, colour_type=None, interlace=0
) -> bytes:
    """Encode (row, column, channel) pixels as a PNG with a tEXt chunk and the data split across two IDAT chunks."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0))).tolist()
    raw = bytearray()
    for row in range(height):
        filter_type = filters[row % len(filters)]
        prev_row = padded[row]
        curr_row = padded[row + 1]
        raw.append(filter_type)
        for x, c in np.ndindex(width, channels):
            raw.append(
                (
                    curr_row[x + 1][c]
                    - png_predictor(
                        filter_type, curr_row[x][c], prev_row[x + 1][c], prev_row[x][c]
                    )
                )
                % 256
            )
    colour_type = {1: 0, 3: 2, 4: 6}[channels] if colour_type is None else colour_type
    header = struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, interlace)
    data = zlib.compress(raw)
    chunks = [
        b"IHDR" + header,
        b"tEXtNote\0IDAT",
        b"IDAT" + data[:5],
        b"IDAT" + data[5:],
        b"IEND",
    ]
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def _to_python_values(row) -> list:
    return [
        value.tolist() if isinstance(value, (np.ndarray, np.generic)) else value
        for value in row
    ]


def _row_sort_key(row: list) -> str:
    return repr([None if isinstance(value, (float, list)) else value for value in row])


def _close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return False

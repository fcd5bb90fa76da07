"""Read label manifests and ID lists from raw CSV, preserving file order."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmroom.conditions import CONDITIONS, title
from filmroom.functions.csv_cells import (
    decimal_cell,
    integer_cell,
    split_cells,
    strip_line,
    text_cell,
)
from filmroom.functions.expressions import array_of, uri_path
from filmroom.operators.joins import broadcast_or_skew_join
from filmroom.operators.ordering import Order, add_row_index
from filmroom.operators.sizing import MEGABYTE, get_max_split_bytes
from filmroom.session import stored
from filmroom.sources.file_trees import FileTree, repartition_entries

# When selected at scan time, these give a row's position in its file: the split offset and its order within the split.
SCAN_POSITION = (
    "_metadata.file_block_start AS _split",
    "monotonically_increasing_id() AS _arrival",
)
_SCANNED_LINE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_text": pa.string(),
        "_split": pa.int64(),
        "_arrival": pa.int64(),
    }
)


@dataclass(frozen=True)
class CsvColumn:
    """A required CSV column and the function that builds the SQL expression to parse it."""

    heading: str
    name: str
    parse: Callable[[str], str]


_PATH_COLUMN = CsvColumn("Path", "path", text_cell)
LABEL_COLUMNS = (
    _PATH_COLUMN,
    *(CsvColumn(title(condition), condition, decimal_cell) for condition in CONDITIONS),
)
ID_COLUMNS = (CsvColumn("Id", "id", integer_cell), _PATH_COLUMN)


@dataclass(frozen=True)
class ParsedCsv:
    """The accepted ``records``, and the ``rejected`` lines with their ``reason``."""

    records: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from a CSV file or all ``.csv`` files under a folder.

    Files with supported names go through Spark's reader; executors open the rest directly. Either way, large files
    are read in splits. A zero-byte file produces one null line so that it can be reported.
    """
    tree = FileTree.at(spark, path)
    files = tree.files(spark).where("lower(path) LIKE '%.csv'")
    unsupported_files = files.where(
        _has_unsupported_name(F.col("path"), tree) | (F.col("size") == 0)
    )
    if not unsupported_files.where(F.col("path") == tree.root).isEmpty():
        scanned_lines = _read_by_name(unsupported_files, tree)
    else:
        file_name = F.expr(uri_path("_metadata.file_path"))
        raw_lines = spark.read.text(
            path,
            lineSep="\n",
            pathGlobFilter="*.[cC][sS][vV]",
            recursiveFileLookup=True,
        )
        scanned_lines = raw_lines.where(~_has_unsupported_name(file_name, tree)).select(
            file_name.alias("file_name"),
            F.col("value").alias("line_text"),
            *map(F.expr, SCAN_POSITION),
        )
        scanned_lines = (
            scanned_lines
            if unsupported_files.isEmpty()
            else scanned_lines.union(_read_by_name(unsupported_files, tree))
        )
    indexed_lines = add_row_index(
        scanned_lines, Order(("_arrival",), (("_split",),)), ["file_name"]
    )
    return indexed_lines.selectExpr("file_name", "row_idx + 1 AS line_no", "line_text")


def parse_csv(lines: DataFrame, columns: tuple[CsvColumn, ...]) -> ParsedCsv:
    """Parse CSV lines into typed records, using each file's first non-empty line as its header.

    Records contain ``row_idx`` (their index among the file's accepted records), the declared ``columns``, and an
    ``other`` map of the remaining cells by header name. For duplicate header names, the first is used. A file
    missing a declared column is rejected entirely, and a record is rejected for bad quoting or too many cells.
    Each line is split once and materialised in the shared folder, and both results are read from there.
    """
    stripped_lines = lines.select(
        "file_name", "line_no", strip_line(F.col("line_text")).alias("line_text")
    )
    non_empty_lines = stripped_lines.where("line_text != ''")
    with_headers = broadcast_or_skew_join(
        stripped_lines.where("NOT (line_text <=> '')"),
        _parse_headers(non_empty_lines, columns),
        "file_name",
        ["line_no"],
    )
    reason_sql = """coalesce(file_reason, CASE WHEN line_text IS NULL THEN 'empty_file'
                                           WHEN cells IS NULL THEN 'bad_quoting'
                                           WHEN array_size(cells) > width THEN 'too_many_cells' END)"""
    with_cells = with_headers.withColumn(
        "cells", split_cells(F.col("line_text"))
    ).selectExpr("*", f"{reason_sql} AS reason")
    typed_df = with_cells.selectExpr(
        "file_name",
        "line_no",
        *(
            f"{column.parse(f'get(cells, places[{index}])')} AS {column.name}"
            for index, column in enumerate(columns)
        ),
        f"transform_values(other_places, (heading, place) -> {text_cell('get(cells, place)')}) AS other",
        "reason IS NULL AND line_no > header_line AS accepted",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )
    validated_df = stored(typed_df, "csv-records")
    records = validated_df.where("accepted").drop("accepted", "line_text", "reason")
    return ParsedCsv(
        add_row_index(records, Order.by_number("line_no"), ["file_name"]),
        validated_df.where("reason IS NOT NULL").select(
            "file_name", "line_no", "line_text", "reason"
        ),
    )


def add_global_row_number(records: DataFrame) -> DataFrame:
    """Add ``row_no``, a row number across all files, ordered by file name and line number."""
    return add_row_index(
        records.drop("row_idx"),
        Order.by_number("line_no").within("file_name"),
        name="row_no",
    )


def _has_unsupported_name(path: Column, tree: FileTree) -> Column:
    """Check whether Spark would skip or fail on the file because of its name or a parent folder's within the tree."""
    relative_path = F.substring(path, len(tree.root) + 1, F.length(path))
    return F.concat(relative_path, F.lit("/"), F.substring_index(path, "/", -1)).rlike(
        r"/[_.]|:|\._COPYING_/"
    )


def _read_by_name(files: DataFrame, tree: FileTree) -> DataFrame:
    """Read lines and their ``SCAN_POSITION`` columns through PyArrow, using the same split size as Spark's reader."""
    split_bytes = get_max_split_bytes(files.sparkSession)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = tree.file_system()
        for split in (split for batch in batches for split in batch.to_pylist()):
            with io.BufferedReader(
                file_system.open_input_file(tree.locate(split["path"])), MEGABYTE
            ) as stream:
                lines = (
                    _read_split_lines(stream, split["start"], split_bytes)
                    if split["size"]
                    else [None]
                )
                for chunk in batched(enumerate(lines), 10_000):
                    line_indices, line_texts = zip(*chunk)
                    file_names, split_starts = (
                        pa.repeat(split[field], len(chunk))
                        for field in ("path", "start")
                    )
                    yield pa.record_batch(
                        [
                            file_names,
                            pa.array(line_texts, pa.string()),
                            split_starts,
                            pa.array(line_indices),
                        ],
                        _SCANNED_LINE_SCHEMA.names,
                    )

    offsets = files.selectExpr(
        "path",
        "size",
        f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes}L)) AS start",
    )
    splits = offsets.withColumn("size", F.expr(f"least(size - start, {split_bytes}L)"))
    return repartition_entries(splits, ["path", "start"]).mapInArrow(
        read_splits, from_arrow_schema(_SCANNED_LINE_SCHEMA)
    )


def _read_split_lines(
    stream: io.BufferedReader, start: int, split_bytes: int
) -> Iterator[str]:
    """Yield the complete lines that begin in the byte range ``[start, start + split_bytes)``."""
    position = stream.seek(start - 1) + len(stream.readline()) if start else 0
    while position < start + split_bytes and (line := stream.readline()):
        position += len(line)
        yield line.removesuffix(b"\n").decode(errors="replace")


def _parse_headers(lines: DataFrame, columns: tuple[CsvColumn, ...]) -> DataFrame:
    """Return each file's header line number, column count, column indices and rejection reason, if any."""
    required_headers = array_of(f"'{column.heading}'" for column in columns)
    missing_headers = (
        f"nullif(array_join(array_except({required_headers}, headings), ', '), '')"
    )
    header_lines = lines.groupBy("file_name").agg(
        F.expr("min(struct(line_no, line_text)) AS header")
    )
    return header_lines.withColumn(
        "headings", split_cells(F.col("header.line_text"))
    ).selectExpr(
        "file_name",
        "header.line_no AS header_line",
        "array_size(headings) AS width",
        f"transform({required_headers}, heading -> int(array_position(headings, heading)) - 1) AS places",
        f"""map_from_entries(transform(array_except(headings, {required_headers}),
                heading -> (heading, int(array_position(headings, heading)) - 1))) AS other_places""",
        f"if(headings IS NULL, 'bad_header', 'missing_column: ' || {missing_headers}) AS file_reason",
    )

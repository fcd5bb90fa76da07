"""Ingest raw manifests and validate them before training."""

from pyspark.sql import DataFrame

from filmroom.conditions import CONDITIONS
from filmroom.operators.labels import find_invalid_rows, compute_label_distribution
from filmroom.session import run_concurrently
from filmroom.sources.manifests import CsvColumn, parse_csv
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.tables import require_columns


def ingest_csv(
    lines: DataFrame, columns: tuple[CsvColumn, ...], output: str
) -> DataFrame:
    """Parse CSV lines into the typed ``records`` table, and write rejected lines to ``quarantine``.

    ``lines`` is a table of lines, or a folder read by :func:`filmroom.sources.manifests.read_lines`.
    """
    run = RunFolder(lines.sparkSession, output).claim(
        columns=[column.heading for column in columns]
    )
    parsed = parse_csv(lines, columns)
    records, _ = run_concurrently(
        run.spark,
        lambda: run.table("records", lambda: parsed.records),
        lambda: run.report("quarantine", parsed.rejected, "lines are rejected"),
    )
    return records


def validate_manifest(
    manifest: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write rows with a missing path or an invalid label to ``rejected``, and return the label distribution."""
    require_columns(manifest, ["path", *CONDITIONS])
    run = RunFolder(manifest.sparkSession, output)
    run.report(
        "rejected",
        find_invalid_rows(manifest),
        "rows have no path or an invalid label",
        strict,
    )
    return compute_label_distribution(manifest)

"""Schemas and readers for the jobs' input tables."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmroom.conditions import CONDITIONS
from filmroom.errors import SchemaError
from filmroom.session import new_scratch_path, create_small_dataframe
from filmroom.sources import folders, manifests
from filmroom.sources.bucketed import read_bucketed
from filmroom.sources.csv_records import join_quoted_lines
from filmroom.sources.keyed_table import AppendOnlyTable, KeyedTable
from filmroom.sources.run_folder import RunFolder

_TENSOR_SCHEMA = "tensor_name string, shape array<int>, weights array<float>"

SCHEMAS = {
    "label_manifest": "row_no bigint, patient_id bigint, path string, "
    + ", ".join(f"{condition} double" for condition in CONDITIONS),
    "id_manifest": "row_no bigint, id_list string, id bigint, path string",
    "manifest_lines": "file_name string, line_no bigint, kind string, line_text string",
    "xray_images": """path string, patient_id bigint, modified_at timestamp_ntz,
                      height int, width int, channels int, pixel_bytes binary""",
    "image_files": "delivery_id bigint, path string, patient_id bigint, modified_at timestamp_ntz, file_bytes binary",
    "image_features": "path string, features array<float>",
    "model_params": f"model_id string, {_TENSOR_SCHEMA}",
    "saved_scores": "id_list string, score_set string, batch_no bigint, slot int, scores array<float>",
    "epoch_scores": """run_id bigint, epoch int, phase string, batch_no bigint, sample_no bigint,
                       logged_at timestamp_ntz, preds array<float>, targets array<float>""",
    "training_runs": "run_id bigint, condition_k int, planned_epochs int, started_at timestamp_ntz",
    "run_history": """run_id bigint, epoch int, phase string, loss double, acc double, elapsed_s double,
                      logged_at timestamp_ntz""",
    "epoch_params": f"run_id bigint, epoch int, {_TENSOR_SCHEMA}",
}

# What may be quarantined without failing a job: nothing, individual records, or also whole files if at least one remains.
ErrorTolerance = Literal["nothing", "records", "files"]


def require_columns(df: DataFrame, required_columns: list[str]) -> None:
    """Raise ``SchemaError`` if a column is missing. Reading with an explicit schema would just fill it with nulls."""
    missing_columns = sorted(
        set(required_columns) - {column.lower() for column in df.columns}
    )
    if missing_columns:
        raise SchemaError(f"the input lacks the columns {', '.join(missing_columns)}")


def read_label_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the label manifest from a Parquet table, a CSV file or a folder of CSV files."""
    if _is_csv(spark, path):
        return read_label_csv(
            RunFolder(spark, new_scratch_path(spark, "manifest")), path
        ).drop("other")
    return _read_validated_parquet(
        spark, path, "label_manifest", ["row_no", "path", *CONDITIONS]
    )


def read_id_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ID lists from a Parquet table, a CSV file or a folder of CSV files."""
    if _is_csv(spark, path):
        return read_id_csv(RunFolder(spark, new_scratch_path(spark, "manifest")), path)
    return _read_validated_parquet(
        spark, path, "id_manifest", ["row_no", "id_list", "id", "path"]
    )


def read_label_csv(
    run: RunFolder, path: str, error_tolerance: ErrorTolerance = "records"
) -> DataFrame:
    """Read the label manifest from CSV files, with a zero-based ``row_no`` and an ``other`` map of the extra cells.

    Quoted cells may span lines. The records and the ``quarantine`` table are written to ``run``.
    """
    records = _read_csv(run, path, manifests.LABEL_COLUMNS, error_tolerance)
    patient_id_expr = "try_cast(other['Patient'] AS bigint) AS patient_id"
    return records.selectExpr("row_no", patient_id_expr, "path", *CONDITIONS, "other")


def read_id_csv(
    run: RunFolder, path: str, error_tolerance: ErrorTolerance = "records"
) -> DataFrame:
    """Read ID lists from CSV files, with the same parsing and quarantine handling as :func:`read_label_csv`.

    ``test.csv``, ``test_ids.csv`` and ``id_list=test/*.csv`` all map to the list ``test``.
    """
    name_from_folder = (
        "nullif(regexp_extract(file_name, '/id_list=([^/]+)/[^/]+$'), '')"
    )
    name_from_file = "regexp_extract(file_name, '([^/]*?)(_ids)?(?i)[.]csv$')"
    records = _read_csv(run, path, manifests.ID_COLUMNS, error_tolerance)
    return records.selectExpr(
        "row_no",
        f"coalesce({name_from_folder}, {name_from_file}) AS id_list",
        "id",
        "path",
    )


def open_image_changes_table(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> KeyedTable:
    """Open the keyed table in ``folder`` that overlays delivered images on a read-only archive table.

    The first call must pass ``archive_path``, which is saved in the table's metadata. Archive rows have the outcome
    ``kept`` and a null ``delivery_id``.
    """
    metadata = AppendOnlyTable(spark, folder).about
    if archive_path is not None:
        archive_path = folders.qualify_path(spark, archive_path)
        metadata.claim(archive=archive_path).table(
            "base",
            lambda: create_small_dataframe(spark, [(archive_path,)], "location string"),
        )
    base_df = read_image_table(spark, metadata.read("base").first().location)
    return KeyedTable(
        spark,
        folder,
        ["path"],
        base=base_df.selectExpr("*", "bigint(NULL) delivery_id", "'kept' outcome"),
    )


def read_image_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the image archive from a plain or bucketed Parquet table, or a keyed table of upserted deliveries."""
    if AppendOnlyTable(spark, path).about.location("base"):
        return (
            open_image_changes_table(spark, path).read().drop("delivery_id", "outcome")
        )
    return read_bucketed(spark, path, SCHEMAS["xray_images"])


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read usable ``path`` and ``features`` rows from a feature extraction run or an incrementally refreshed table."""
    incremental_table = KeyedTable(spark, folder, ["path"])
    features = (
        incremental_table.read()
        if incremental_table.exists()
        else RunFolder(spark, folder).read("features")
    )
    return features.filter("usable").select("path", "features")


_READERS = {
    "label_manifest": read_label_manifest,
    "id_manifest": read_id_manifest,
    "xray_images": read_image_table,
}


class Tables:
    """Reader for the tables in ``SCHEMAS``, stored at ``<folder>/<name>.parquet`` unless overridden in ``locations``.

    If ``folder`` is a job's output folder, a committed stage with the same name takes precedence over the default path.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in _READERS:
            return _READERS[name](self.spark, self.location(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def location(self, name: str) -> str:
        """Resolve the path of a table."""
        override_path = self._locations.get(name) or RunFolder(
            self.spark, self._folder
        ).location(name)
        return override_path or f"{self._folder}/{name}.parquet"

    def id_list(self, name: str) -> DataFrame:
        """Return the rows of one ID list."""
        return self["id_manifest"].filter(F.col("id_list") == name)

    def score_sets(self, id_list: str, *names: str) -> DataFrame:
        """Return the saved score sets for an ID list, filtered to ``names`` if given."""
        saved_scores = self["saved_scores"].filter(F.col("id_list") == id_list)
        return (
            saved_scores.filter(F.col("score_set").isin(*names))
            if names
            else saved_scores
        )

    def stream(self, name: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        # The file source requires a directory or a glob. This glob matches only the table, whether file or directory.
        parent, _, basename = self.location(name).rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(StructType.fromDDL(SCHEMAS[name]))
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
            f"{parent or '.'}/{{{basename}}}"
        )


def _is_csv(spark: SparkSession, path: str) -> bool:
    return path.lower().endswith(".csv") or folders.has_glob_match(
        spark, f"{path}/{{*,*/*}}.[cC][sS][vV]"
    )


def _read_validated_parquet(
    spark: SparkSession, path: str, name: str, required_columns: list[str]
) -> DataFrame:
    require_columns(spark.read.parquet(path), required_columns)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_csv(
    run: RunFolder,
    path: str,
    columns: tuple[manifests.CsvColumn, ...],
    error_tolerance: ErrorTolerance,
) -> DataFrame:
    """Parse CSV files, checkpoint the records in the run folder, and quarantine rejected lines."""
    lines = run.table("lines", lambda: manifests.read_lines(run.spark, path))
    parsed = manifests.parse_csv(join_quoted_lines(lines), columns)
    if run.report(
        "quarantine",
        parsed.rejected,
        f"lines of {path} are rejected",
        error_tolerance == "nothing",
    ):
        file_errors = run.read("quarantine").filter(
            "reason NOT IN ('bad_quoting', 'too_many_cells')"
        )
        header_error = file_errors.filter("reason != 'empty_file'").first()
        valid_files = (
            lines.select("file_name")
            .distinct()
            .subtract(file_errors.select("file_name").distinct())
        )
        if header_error and (error_tolerance != "files" or valid_files.isEmpty()):
            raise SchemaError(f"{header_error.file_name}: {header_error.reason}")
    return run.table("records", lambda: manifests.add_global_row_number(parsed.records))

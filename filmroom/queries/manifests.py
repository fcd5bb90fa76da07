"""Queries on label manifests and id lists."""

from pyspark.sql import DataFrame, SparkSession

from filmroom.conditions import CONDITIONS
from filmroom.operators import labels, links, ordering, sampling
from filmroom.operators.links import ArchiveLayout
from filmroom.plans import manifests
from filmroom.session import new_scratch_path
from filmroom.sources.manifests import ID_COLUMNS, LABEL_COLUMNS
from filmroom.sources.tables import Tables

TRIAL_ROWS = 2000


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw label CSV lines into a typed manifest, preserving file order."""
    lines = Tables(spark, data_dir)["manifest_lines"].filter("kind = 'labels'")
    records = manifests.ingest_csv(
        lines, LABEL_COLUMNS, new_scratch_path(spark, "read_manifest")
    )
    return records.select("file_name", "line_no", "row_idx", "path", *CONDITIONS)


def read_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw id CSV lines into a typed id list, preserving file order."""
    lines = Tables(spark, data_dir)["manifest_lines"].filter("kind = 'ids'")
    records = manifests.ingest_csv(
        lines, ID_COLUMNS, new_scratch_path(spark, "read_ids")
    )
    return records.select("file_name", "line_no", "row_idx", "id", "path")


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each condition's label distribution and its counts of missing and invalid labels."""
    manifest = Tables(spark, data_dir)["label_manifest"]
    return manifests.validate_manifest(
        manifest, new_scratch_path(spark, "validate_manifest")
    )


def label_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label for each condition."""
    return labels.label_mean(Tables(spark, data_dir)["label_manifest"])


def select_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rows that have both a path and a pneumonia label."""
    return labels.select_condition(
        Tables(spark, data_dir)["label_manifest"], "pneumonia"
    )


def label_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's nine labels into a vector, filling missing labels with 0."""
    return labels.label_vector(Tables(spark, data_dir)["label_manifest"])


def rescale_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the label vectors to [0, 1]."""
    return labels.rescale_labels(label_vector(spark, data_dir))


def labels_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the labels to one row per manifest row and condition."""
    unpivoted = labels.labels_long(Tables(spark, data_dir)["label_manifest"])
    return unpivoted.select("row_no", "k", "condition_name", "path", "y")


def resolve_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the paths in the label and id manifests to archive paths."""
    tables = Tables(spark, data_dir)
    layout = ArchiveLayout()
    columns = ("row_no", "resolved", "archive_path")
    labelled = links.resolve_paths(tables["label_manifest"], layout.labels).selectExpr(
        "'labels' AS origin", *columns
    )
    return labelled.union(
        links.resolve_paths(tables["id_manifest"], layout.ids).selectExpr(
            "'ids'", *columns
        )
    )


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive zero-based index to each condition's labelled rows, in file order."""
    labelled = labels.select_labelled_rows(Tables(spark, data_dir)["label_manifest"])
    return ordering.add_row_index(labelled.select("k", "row_no"), by=["k"])


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``TRIAL_ROWS`` labelled rows of each condition for a trial run."""
    labelled = labels.select_labelled_rows(Tables(spark, data_dir)["label_manifest"])
    return ordering.head_rows(labelled, TRIAL_ROWS, by=["k"]).select(
        "k", "row_no", "row_idx", "path", "y"
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 90% of the manifest rows to training and the rest to validation."""
    return sampling.exact_split(
        Tables(spark, data_dir)["label_manifest"].select("row_no")
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and batches in each dataset's training and validation splits."""
    return sampling.split_sizes(Tables(spark, data_dir)["label_manifest"])


def shuffle_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle and batch the pneumonia samples for each of 25 epochs."""
    shuffled = sampling.shuffle_epochs(select_condition(spark, data_dir), epochs=25)
    return shuffled.select("epoch", "row_no", "split", "row_idx", "batch_no")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each id list into consecutive scoring batches."""
    return sampling.assign_batches(
        Tables(spark, data_dir)["id_manifest"].select("row_no", "id_list"),
        by=["id_list"],
    )

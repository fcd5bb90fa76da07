"""Streaming queries that process all available rows of a source table and return the result table."""

from pyspark.sql import DataFrame, SparkSession

from filmroom.conditions import ALL, Target
from filmroom.session import new_scratch_path
from filmroom.sources import stored_models
from filmroom.sources.tables import Tables
from filmroom.streaming import monitors, scoring


def stream_label_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label count and mean for each condition."""
    manifest = Tables(spark, data_dir).stream("label_manifest")
    return monitors.follow_label_means(
        manifest, new_scratch_path(spark, "stream_label_mean")
    ).result()


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per run, epoch and phase, handling late and duplicate rows."""
    scores = Tables(spark, data_dir).stream("epoch_scores")
    return monitors.follow_epoch_metrics(
        scores, new_scratch_path(spark, "stream_epoch_metrics")
    ).result()


def stream_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's best epoch so far."""
    history = Tables(spark, data_dir).stream("run_history")
    return monitors.follow_best_epochs(
        history, new_scratch_path(spark, "stream_best_epoch")
    ).result()


def stream_score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest readable file for each delivered path with the nine-output model."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream_score_images")
    network = stored_models.load_image_scorer(tables["model_params"], Target(ALL))
    return scoring.stream_image_scores(
        tables.stream("image_files"), network, output_dir
    ).result()

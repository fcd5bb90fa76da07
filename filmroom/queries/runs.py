"""Queries on training run logs: per-sample outputs, histories and parameter snapshots."""

from pyspark.sql import DataFrame, SparkSession

from filmroom.operators import history, metrics, snapshots
from filmroom.plans import runs
from filmroom.session import new_scratch_path
from filmroom.sources.tables import Tables


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error of each output per run, epoch and phase."""
    return metrics.mse(Tables(spark, data_dir)["epoch_scores"])


def batch_mean_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's loss as the unweighted mean of its batch losses."""
    return metrics.batch_mean_mse(Tables(spark, data_dir)["epoch_scores"])


def tolerance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of predictions within 0.02 of their label for each output."""
    return metrics.tolerance_accuracy(Tables(spark, data_dir)["epoch_scores"])


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-averaged and batch-averaged loss and accuracy for each run, epoch and phase."""
    return metrics.epoch_metrics(Tables(spark, data_dir)["epoch_scores"])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute error."""
    return metrics.error_quantiles(Tables(spark, data_dir)["epoch_scores"])


def select_epoch_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best epochs directly from its per-sample validation outputs."""
    return history.best_epochs_from_scores(Tables(spark, data_dir)["epoch_scores"])


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best validation accuracy and total duration."""
    return history.run_summary(Tables(spark, data_dir)["run_history"])


def improving_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs at which a run's validation loss reached a new minimum."""
    return history.improving_epochs(Tables(spark, data_dir)["run_history"])


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch by validation accuracy and by validation loss."""
    return history.best_epochs(Tables(spark, data_dir)["run_history"]).drop(
        "last_epoch", "loss_at_best"
    )


def best_run_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate run for each condition."""
    tables = Tables(spark, data_dir)
    return history.best_run_per_condition(
        tables["run_history"], tables["training_runs"]
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of strict load validation for each snapshot."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "validate_snapshots")
    return runs.validate_snapshots(
        tables["epoch_params"], tables["training_runs"], output_dir
    )


def restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unfinished runs and the point from which each can resume."""
    tables = Tables(spark, data_dir)
    return snapshots.find_restart_points(
        tables["epoch_params"], tables["training_runs"], tables["run_history"]
    )


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each run's latest valid parameters and reload them with strict validation."""
    tables = Tables(spark, data_dir)
    store = runs.RunModels(
        tables["training_runs"], new_scratch_path(spark, "model_store")
    )
    store.save_latest(tables["epoch_params"])
    return store.load().select("run_id", "tensor_name", "epoch", "shape", "weights")


def restore_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the parameters from each run's most accurate epoch as its final model."""
    tables = Tables(spark, data_dir)
    store = runs.RunModels(
        tables["training_runs"], new_scratch_path(spark, "restore_best_models")
    )
    return store.save_best(tables["epoch_params"], tables["run_history"])


def write_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a labelled checkpoint under the run's stamp for each epoch that improved validation loss."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "write_checkpoints")
    return runs.write_checkpoints(
        tables["epoch_params"],
        tables["training_runs"],
        tables["run_history"],
        output_dir,
    )

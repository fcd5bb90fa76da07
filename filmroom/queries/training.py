"""Queries for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmroom.conditions import ALL, CONDITIONS, SINGLE_CONDITION_TARGETS, Target
from filmroom.functions.expressions import array_of
from filmroom.models.backbones import GridProjection
from filmroom.models.heads import DenseTanh
from filmroom.operators import fit_tables, linear_fit
from filmroom.operators.linear_fit import SGDConfig
from filmroom.operators.sampling import FIT_BATCH_SIZE
from filmroom.plans import (
    cross_validation,
    end_to_end,
    fine_tuning,
    fresh_batches,
    linear_training,
    network_training,
    submissions,
    view_training,
)
from filmroom.plans.archive import refresh_features
from filmroom.plans.journal import Attempt
from filmroom.plans.linear_training import TrainingConfig
from filmroom.plans.samples import Archive
from filmroom.session import new_scratch_path
from filmroom.sources import stored_models
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import ModelStore, load_model
from filmroom.sources.tables import Tables, read_feature_table

_PNEUMONIA = Target("pneumonia")
_METRIC_COLUMNS = (
    "epoch",
    "n_train",
    "n_val",
    "rate",
    "train_loss",
    "train_acc",
    "val_loss",
    "val_acc",
    "selected",
)


def fit_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pneumonia head on the stored feature vectors by gradient descent and return per-epoch results."""
    fits = linear_fit.fit_heads(
        _load_vector_samples(spark, data_dir, _PNEUMONIA), [_PNEUMONIA]
    )
    return fit_tables.fit_rows(spark, fits).select(
        "epoch", "n", "rate", "loss", "weights", "bias"
    )


def fit_multi_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the nine-output head on the stored feature vectors for two epochs and return per-epoch results."""
    fits = linear_fit.fit_heads(
        _load_vector_samples(spark, data_dir, Target(ALL)),
        [Target(ALL)],
        SGDConfig(epochs=2),
    )
    return fit_tables.fit_rows(spark, fits).select(
        "epoch", "k", "n", "loss", "weights", "bias"
    )


def fit_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine independent heads, each on the feature vectors labelled for its condition."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "fit_per_condition")
    heads = linear_training.fit_each_condition(
        tables["label_manifest"], tables["image_features"], output_dir
    )
    return heads.select("k", "n", "loss", "weights", "bias")


def fit_converged_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal linear head for each condition on the stored feature vectors."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "fit_converged_heads")
    return linear_training.fit_converged_heads(
        tables["label_manifest"], tables["image_features"], output_dir
    )


def cross_validate_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three learning rates per condition using five-fold cross-validation grouped by patient.

    The result includes the head trained with the best rate.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "cross_validate_heads")
    return cross_validation.cross_validate_heads(
        tables["label_manifest"], tables["image_features"], output_dir
    )


def fit_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pneumonia head's training and validation history, flagging the epochs each selection rule picks."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "fit_with_validation")
    fit = linear_training.fit_validated(
        tables["label_manifest"], tables["image_features"], _PNEUMONIA, output_dir
    )
    return fit_tables.phase_rows(fit_tables.validated_rows(spark, [fit])).selectExpr(
        "epoch",
        "phase",
        "samples",
        "loss",
        "acc",
        "selected AS best_by_acc",
        "improved",
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a pneumonia training run after epoch 9, resume it in a second attempt and return the stored history."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "resume_training")
    inputs = tables["label_manifest"], tables["image_features"], _PNEUMONIA, output_dir
    linear_training.fit_resumably(*inputs, attempt=Attempt(last_epoch=9))
    return (
        linear_training.fit_resumably(*inputs)
        .read()
        .select("epoch", "attempt", "rate", "loss", "weights", "bias")
    )


def fit_mlp_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the stored dense head for 20 Adam steps and return the loss history."""
    tables = Tables(spark, data_dir)
    store = ModelStore(spark, new_scratch_path(spark, "fit_mlp_head"))
    initial_model = load_model(tables["model_params"], "feature_dense", DenseTanh())
    return network_training.tune_dense(
        tables["label_manifest"],
        tables["image_features"],
        "pneumonia",
        initial_model,
        20,
        store,
        "feature_dense_tuned",
    )


def train_condition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pneumonia head from the images."""
    return _train(spark, data_dir, [_PNEUMONIA], TrainingConfig()).selectExpr(
        *_METRIC_COLUMNS, "weights", "bias[0] AS bias"
    )


def train_all_conditions_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the nine-output head from the images for two epochs."""
    config = TrainingConfig(SGDConfig(epochs=2, batch_size=FIT_BATCH_SIZE))
    return _train(spark, data_dir, [Target(ALL)], config).select(
        *_METRIC_COLUMNS, "weights", "bias"
    )


def train_each_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train nine independent heads from a single pass over the images."""
    condition_index_expr = (
        f"int(array_position({array_of(map(repr, CONDITIONS))}, target)) - 1 AS k"
    )
    return _train(
        spark, data_dir, SINGLE_CONDITION_TARGETS, TrainingConfig()
    ).selectExpr(condition_index_expr, *_METRIC_COLUMNS, "weights", "bias[0] AS bias")


def train_and_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a nine-output head from the images, then score every id list with it."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "train_and_submit")
    archive = Archive(tables["xray_images"])
    backbone = stored_models.backbone(tables["model_params"])
    return end_to_end.train_and_submit(
        tables["label_manifest"], tables["id_manifest"], archive, backbone, output_dir
    )


def train_and_submit_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a nine-output head from the feature table, then score every id list with it.

    The feature table is first written and refreshed with the delivered images.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "from_features")
    backbone = stored_models.backbone(tables["model_params"])
    refresh_features(
        tables["xray_images"],
        tables["image_files"],
        backbone,
        f"{output_dir}/features",
        f"{output_dir}/delivery",
    )
    inputs = (
        tables["label_manifest"],
        tables["id_manifest"],
        read_feature_table(spark, f"{output_dir}/features"),
    )
    return end_to_end.train_and_submit_from_features(*inputs, f"{output_dir}/run")


def train_on_augmented_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cardiomegaly head on three augmented views of each image and evaluate it on each view."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "train_on_augmented_views")
    archive = Archive(tables["xray_images"])
    backbone = stored_models.backbone(tables["model_params"])
    return view_training.train_on_views(
        tables["label_manifest"], archive, backbone, "cardiomegaly", output_dir
    )


def train_on_fresh_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pneumonia head on reshuffled batches and return its output for each sample and epoch."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "train_on_fresh_batches")
    archive = Archive(tables["xray_images"])
    backbone = stored_models.backbone(tables["model_params"])
    return fresh_batches.train_on_fresh_batches(
        tables["label_manifest"], archive, backbone, "pneumonia", output_dir
    )


def fine_tune_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pneumonia head jointly with the stored backbone and return the training history."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "fine_tune_network")
    archive = Archive(tables["xray_images"])
    backbone = load_model(tables["model_params"], "backbone", GridProjection())
    return fine_tuning.fine_tune(
        tables["label_manifest"], archive, backbone, "pneumonia", output_dir
    )


def train_dense_with_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a randomly initialised dense pneumonia head for 100 epochs and return the training history."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "train_dense_with_checkpoints")
    return network_training.train_dense(
        tables["label_manifest"], tables["image_features"], "pneumonia", output_dir
    )


def dense_checkpoint_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the dense pneumonia head, reload its best checkpoint and score the solution list and validation set."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "dense_checkpoint_submission")
    network_training.train_dense(
        tables["label_manifest"],
        tables["image_features"],
        "pneumonia",
        f"{output_dir}/fit",
    )
    run = network_training.CheckpointedRun(
        RunFolder(spark, f"{output_dir}/fit"), DenseTanh()
    )
    best, ids = run.load(), tables.id_list("solution")
    submission = submissions.submit_vectors(
        ids, tables["image_features"], best.model, _PNEUMONIA, f"{output_dir}/entry"
    )
    val_scores = run.validation_scores(best.model, "pneumonia").withColumn(
        "origin", F.lit("val")
    )
    combined = submission.withColumn("origin", F.lit("ids")).unionByName(
        val_scores, allowMissingColumns=True
    )
    checkpoint_cols = F.lit(best.epoch).cast("int").alias("epoch"), F.lit(
        best.val_loss
    ).cast("double").alias("val_loss")
    return combined.select("origin", "row_no", "id", *checkpoint_cols, "pneumonia")


def _load_vector_samples(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return linear_training.build_vector_samples(
        tables["label_manifest"], tables["image_features"], [target]
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[Target],
    config: TrainingConfig,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "train_heads")
    archive = Archive(tables["xray_images"])
    backbone = stored_models.backbone(tables["model_params"])
    return linear_training.train_heads(
        tables["label_manifest"], archive, backbone, targets, output_dir, config
    )

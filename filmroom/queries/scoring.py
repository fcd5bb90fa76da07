"""Queries for scoring, model evaluation and submissions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from filmroom.conditions import ALL, CONDITIONS, SINGLE_CONDITION_TARGETS, Target
from filmroom.errors import SurplusScoresError
from filmroom.models.base import ImageNetwork, Model
from filmroom.models.convnet import ConvNet
from filmroom.models.heads import DenseTanh, Linear, stack_heads
from filmroom.operators import evaluation, inference, links, scores, snapshots
from filmroom.plans import evaluation as evaluation_jobs
from filmroom.plans import submissions
from filmroom.plans.linear_training import build_vector_samples
from filmroom.plans.samples import Archive
from filmroom.session import new_scratch_path, create_small_dataframe
from filmroom.sources import stored_models
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import PredictionStore, load_model
from filmroom.sources.submissions import read_submission
from filmroom.sources.tables import Tables

log = logging.getLogger(__name__)


def concat_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the batches of each score set in order."""
    predictions = scores.concat_predictions(Tables(spark, data_dir)["saved_scores"])
    return predictions.select(
        *scores.SCORE_SET_KEY, "row_idx", "batch_no", "slot", "scores"
    )


def attach_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved scores to their ids by row position."""
    tables = Tables(spark, data_dir)
    return scores.attach_ids(tables["saved_scores"], tables["id_manifest"])


def name_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the saved scores into one named column per condition."""
    return scores.name_set_outputs(Tables(spark, data_dir)["saved_scores"])


def validate_score_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved score set against its id list."""
    tables = Tables(spark, data_dir)
    return scores.validate_score_sets(tables["saved_scores"], tables["id_manifest"])


def prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all score sets to a prediction store and reload them."""
    store = PredictionStore(spark, new_scratch_path(spark, "prediction_store"))
    store.save(Tables(spark, data_dir)["saved_scores"])
    return store.load().selectExpr(
        *scores.SCORE_SET_KEY, "row_idx", "array_size(scores) AS width", "scores"
    )


def score_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature vector with the stored nine-output head."""
    tables = Tables(spark, data_dir)
    vectors = links.deduplicate_vectors(tables["image_features"])
    return scores.name_outputs(
        inference.score_head(vectors, _load_feature_head(tables))
    )


def score_dense_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature vector with the stored dense pneumonia head."""
    tables = Tables(spark, data_dir)
    head = load_model(tables["model_params"], "feature_dense", DenseTanh())
    vectors = links.deduplicate_vectors(tables["image_features"])
    return scores.name_outputs(inference.score_head(vectors, head), ["pneumonia"])


def error_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the nine-output head's loss and correct predictions by patient."""
    tables = Tables(spark, data_dir)
    samples = links.attach_vectors(
        tables["label_manifest"], tables["image_features"], on_missing="drop"
    )
    return evaluation.error_by_patient(
        inference.score_head(samples, _load_feature_head(tables))
    )


def evaluate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss of each valid snapshot on all labelled feature vectors."""
    tables = Tables(spark, data_dir)
    valid_snapshots = snapshots.get_valid_snapshots(
        tables["epoch_params"], tables["training_runs"]
    )
    samples = build_vector_samples(
        tables["label_manifest"], tables["image_features"], [Target(ALL)]
    )
    return evaluation.evaluate_snapshots(valid_snapshots, samples)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nine-output model, single-condition models and mean-label baseline on all labelled images."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "compare_models")
    backbone, heads = stored_models.load_image_models(
        tables["model_params"], [Target(ALL), *SINGLE_CONDITION_TARGETS]
    )
    candidates = {
        "all": heads[ALL],
        "single": stack_heads([heads[condition] for condition in CONDITIONS]),
    }
    archive = Archive(tables["xray_images"])
    return evaluation_jobs.compare_models(
        tables["label_manifest"], archive, backbone, candidates, output_dir
    )


def evaluate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, average precision and the best threshold for each single-condition model."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "evaluate_classifiers")
    models = stored_models.load_image_models(
        tables["model_params"], SINGLE_CONDITION_TARGETS
    )
    archive = Archive(tables["xray_images"])
    return evaluation_jobs.evaluate_classifiers(
        tables["label_manifest"], archive, *models, output_dir
    )


def approx_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine-output model's error per condition from a random sample of the images."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "approx_model_error")
    network = stored_models.load_image_scorer(tables["model_params"], Target(ALL))
    return evaluation_jobs.approx_model_error(
        tables["label_manifest"], Archive(tables["xray_images"]), network, output_dir
    )


def make_submission(
    spark: SparkSession, data_dir: str, target: str = ALL, id_list: str = "solution"
) -> DataFrame:
    """Score an id list with a stored image model (the nine-output model by default)."""
    tables = Tables(spark, data_dir)
    return _score_id_list(
        tables,
        stored_models.load_image_scorer(tables["model_params"], Target(target)),
        target,
        id_list,
    )


def make_condition_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the solution list with the pleural effusion model."""
    return make_submission(spark, data_dir, "pleural_effusion")


def make_conv_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the solution list with the convolutional pneumonia network."""
    tables = Tables(spark, data_dir)
    network = ImageNetwork.of(
        load_model(tables["model_params"], "conv_pneumonia", ConvNet())
    )
    return _score_id_list(tables, network, "pneumonia", "solution")


def rebuild_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the test list's support devices submission from saved scores.

    If the score set is rejected for having surplus scores, log the error and return an empty DataFrame.
    """
    tables = Tables(spark, data_dir)
    target = Target("support_devices")
    ids = tables.id_list("test")
    saved_scores = tables.score_sets("test", target.name)
    try:
        return submissions.submit_saved_scores(
            ids, saved_scores, target, new_scratch_path(spark, "rebuild_submission")
        )
    except SurplusScoresError as exc:
        log.error("no submission was written: %s", exc)
        return create_small_dataframe(
            spark, [], f"row_no bigint, id bigint, {target.name} double"
        )


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the solution list's saved nine-output scores to CSV and read them back."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "write_submission")
    ids = tables.id_list("solution")
    saved_scores = tables.score_sets("solution", ALL)
    submissions.submit_saved_scores(
        ids, saved_scores, Target(ALL), output_dir, drop_surplus=True
    )
    return read_submission(
        spark, RunFolder(spark, output_dir).location(submissions.SUBMISSION)
    )


def merge_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the solution list's score sets, preferring single-condition scores over nine-output scores."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "merge_submissions")
    ids = tables.id_list("solution")
    saved_scores = tables.score_sets("solution")
    return submissions.merge_submissions(
        ids, saved_scores, f"{output_dir}/merged", output_dir
    )


def resume_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the test list's interrupted nine-output job, scoring only the remaining ids."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "resume_scoring")
    ids = tables.id_list("test")
    saved_scores = tables.score_sets("test", ALL)
    network = stored_models.load_image_scorer(tables["model_params"], Target(ALL))
    return submissions.resume_scoring(
        ids,
        saved_scores,
        Archive(tables["xray_images"]),
        network,
        f"{output_dir}/kept",
        output_dir,
    )


def mean_baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a baseline submission for the solution list that predicts each condition's mean label."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "mean_baseline_submission")
    return submissions.mean_baseline_submission(
        tables.id_list("solution"), tables["label_manifest"], output_dir
    )


def best_models_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test list with each condition's most accurate snapshot across all runs."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "best_models_submission")
    run_tables = tables["epoch_params"], tables["training_runs"], tables["run_history"]
    return submissions.best_models_submission(
        tables.id_list("test"), tables["image_features"], *run_tables, output_dir
    )


def _load_feature_head(tables: Tables) -> Model:
    return load_model(tables["model_params"], "feature_all", Linear(len(CONDITIONS)))


def _score_id_list(
    tables: Tables, network: ImageNetwork, target: str, id_list: str
) -> DataFrame:
    archive = Archive(tables["xray_images"])
    output_dir = new_scratch_path(tables.spark, "make_submission")
    return submissions.make_submission(
        tables.id_list(id_list), archive, network, Target(target), output_dir
    )

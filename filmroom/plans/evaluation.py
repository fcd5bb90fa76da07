"""Evaluate saved image models on the labelled archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from filmroom.conditions import CONDITIONS, SINGLE_CONDITION_TARGETS
from filmroom.functions.expressions import array_of
from filmroom.models.base import ImageNetwork, Model
from filmroom.models.heads import stack_heads
from filmroom.operators import curves, evaluation
from filmroom.operators.inference import score_images
from filmroom.operators.labels import aggregate_by_condition
from filmroom.operators.links import link_images, locate, usability
from filmroom.plans.samples import (
    Archive,
    build_image_samples,
    filter_labelled_for_targets,
)
from filmroom.sources.run_folder import RunFolder


def compare_models(
    manifest: DataFrame,
    archive: Archive,
    backbone: ImageNetwork,
    heads: Mapping[str, Model],
    output: str,
) -> DataFrame:
    """Evaluate named nine-output heads and a ``mean`` baseline, which predicts the mean label, on the same samples."""
    network = backbone.then(stack_heads(list(heads.values())))
    run = RunFolder(manifest.sparkSession, output).claim(
        network=network.fingerprint, layout=archive.layout
    )
    samples = _score_samples(run, manifest, archive, network)
    num_outputs = len(CONDITIONS)
    predictors = {
        name: f"slice(scores, {1 + index * num_outputs}, {num_outputs})"
        for index, name in enumerate(heads)
    }
    label_means = sorted(
        aggregate_by_condition(samples, {"mean": "coalesce(avg({y}), 0)"}).collect()
    )
    predictors["mean"] = array_of(f"double('{row.mean}')" for row in label_means)
    return evaluation.compare_predictors(samples, predictors)


def evaluate_classifiers(
    manifest: DataFrame,
    archive: Archive,
    backbone: ImageNetwork,
    heads: Mapping[str, Model],
    output: str,
) -> DataFrame:
    """Evaluate each condition's head as a binary classifier (labels 1 and -1), writing every threshold to ``curves``."""
    network = backbone.then(stack_heads([heads[condition] for condition in CONDITIONS]))
    run = RunFolder(manifest.sparkSession, output).claim(
        network=network.fingerprint, layout=archive.layout
    )
    score_counts = run.table(
        "counts",
        lambda: curves.count_scores(_score_samples(run, manifest, archive, network)),
    )
    return curves.summarise_curves(
        run.table("curves", lambda: curves.curves(score_counts))
    )


def approx_model_error(
    manifest: DataFrame,
    archive: Archive,
    network: ImageNetwork,
    output: str,
    size: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Estimate a nine-output network's error from ``size`` samples per condition.

    Only the sampled rows are scored, and they are recorded in the ``drawn`` table.
    """
    run = RunFolder(manifest.sparkSession, output).claim(
        layout=archive.layout, size=size, seed=seed
    )
    listings = _build_listings(manifest, archive)
    samples = run.table(
        "samples", lambda: link_images(listings, archive.images, usability, "drop")
    )
    counts = [
        row.n
        for row in sorted(
            aggregate_by_condition(samples, {"n": "count({y})"}).collect()
        )
    ]
    sampled_df = run.table(
        "drawn",
        lambda: evaluation.sample_per_condition(samples, size, max(counts), seed),
    )
    scored_df = link_images(
        sampled_df,
        archive.images,
        lambda images: score_images(images, network),
        "drop",
        exact=True,
    )
    return evaluation.mse_per_condition(scored_df).selectExpr(
        "k",
        f"{array_of(f'{count}L' for count in counts)}[k] AS n",
        "n AS n_scored",
        "mse AS mse_estimate",
    )


def _score_samples(
    run: RunFolder, manifest: DataFrame, archive: Archive, network: ImageNetwork
) -> DataFrame:
    return build_image_samples(
        run,
        _build_listings(manifest, archive),
        archive,
        lambda images: score_images(images, network),
    )


def _build_listings(manifest: DataFrame, archive: Archive) -> DataFrame:
    return locate(
        filter_labelled_for_targets(manifest, SINGLE_CONDITION_TARGETS),
        archive.layout.labels,
    ).drop("path")

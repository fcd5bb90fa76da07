"""Train a linear head on the augmented views (plain, flipped and dull) of a condition's images."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from filmroom.conditions import Target
from filmroom.models.base import ImageNetwork
from filmroom.operators.images import VARIANTS, unpivot_views
from filmroom.operators.inference import extract_view_features
from filmroom.operators.linear_fit import SGDConfig, Epoch, fit_heads
from filmroom.operators.links import locate
from filmroom.operators.moments import VALIDATION, Moments, group_moments, with_groups
from filmroom.operators.sampling import TRAIN, VAL, SplitRule, exact_split
from filmroom.plans.linear_training import model_store
from filmroom.plans.samples import (
    Archive,
    build_image_samples,
    filter_labelled_for_targets,
)
from filmroom.session import create_small_dataframe
from filmroom.sources.run_folder import RunFolder

_EPOCH_SCHEMA = """epoch int, variant string, n_train bigint, n_val bigint, train_loss double, val_loss double,
            selected boolean, weights array<double>, bias double"""


def train_on_views(
    manifest: DataFrame,
    archive: Archive,
    backbone: ImageNetwork,
    condition: str,
    output: str,
    descent: SGDConfig = SGDConfig(),
    split_rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Fit one head on all three views of the training samples, and return its losses per epoch and ``variant``.

    All views of a sample share the same split and batch. The epoch with the lowest mean validation loss (earliest on
    ties) is marked ``selected`` and saved in ``models``; without validation samples, the initial head is saved.
    Also writes ``samples``, ``rejected`` and ``history`` to ``output``.
    """
    target = Target(condition)
    width = backbone.outputs
    run = RunFolder(manifest.sparkSession, output).claim(
        target=target,
        layout=archive.layout,
        backbone=backbone.fingerprint,
        descent=descent,
        rule=split_rule,
    )
    listings = locate(
        filter_labelled_for_targets(manifest, [target]), archive.layout.labels
    ).drop("path")
    samples = build_image_samples(
        run, listings, archive, lambda images: extract_view_features(images, backbone)
    )
    views = unpivot_views(exact_split(samples, split_rule), "features")
    (fit,) = fit_heads(
        views.filter(f"split = '{TRAIN}'"), [target], descent, split_rule.seed, width
    )
    moments = _compute_moments_by_view(views, target, width)

    def compute_loss(epoch: Epoch, split: str, variant: str) -> float | None:
        return (
            moments[split, variant].losses(epoch.parameters)[0]
            if moments[split, variant].samples
            else None
        )

    selected_epoch = Epoch.initial(target, width)
    if moments[VAL, VARIANTS[0]].samples:
        selected_epoch = min(
            fit.epochs,
            key=lambda epoch: np.mean(
                [compute_loss(epoch, VAL, variant) for variant in VARIANTS]
            ),
        )
    split_sizes = [moments[split, VARIANTS[0]].samples for split in (TRAIN, VAL)]
    rows = (
        (
            epoch.number,
            variant,
            *split_sizes,
            compute_loss(epoch, TRAIN, variant),
            compute_loss(epoch, VAL, variant),
            epoch is selected_epoch,
        )
        + (epoch.parameters[0, :-1], epoch.parameters[0, -1])
        for epoch, variant in product(fit.epochs, VARIANTS)
    )
    epochs = create_small_dataframe(run.spark, rows, _EPOCH_SCHEMA)
    unpivot_expr = f"stack(2, '{TRAIN}', n_train, train_loss, '{VAL}', n_val, val_loss) AS (phase, samples, loss)"
    run.table(
        "history",
        lambda: epochs.selectExpr("epoch", "variant", unpivot_expr, "selected"),
    )
    if not model_store(run).table.exists():
        model_store(run).save({condition: selected_epoch.head})
    return epochs


def _compute_moments_by_view(
    views: DataFrame, target: Target, width: int
) -> dict[tuple[str, str], Moments]:
    """Compute moments per split and variant in one pass, so any head's loss can be evaluated without the samples."""
    group_keys = list(product((TRAIN, VAL), VARIANTS))
    group_exprs = [
        f"if(split = '{split}' AND variant = '{variant}', 0, {VALIDATION})"
        for split, variant in group_keys
    ]
    targets = [target] * len(group_keys)
    moments_by_group = group_moments(
        with_groups(views, targets, group_exprs), targets, 1, width
    )
    return {
        key: Moments.total(moments, target, width)
        for key, moments in zip(group_keys, moments_by_group)
    }

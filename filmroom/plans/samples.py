"""Build and store samples from a manifest, and report rejected rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from filmroom.conditions import CONDITIONS, Target
from filmroom.functions.transforms import INPUT_SIDE
from filmroom.models.base import ImageNetwork
from filmroom.operators import images as image_ops
from filmroom.operators.inference import extract_features
from filmroom.operators.links import (
    IS_LINKED,
    ArchiveLayout,
    ImageTransform,
    Images,
    attach_images,
    locate,
)
from filmroom.operators.sampling import SplitRule, exact_split
from filmroom.plans.ranges import link_in_ranges
from filmroom.sources.run_folder import RunFolder


@dataclass(frozen=True)
class Archive:
    """An image table or folder and its manifest path layout. If ``strict``, a row with no usable image fails the job."""

    images: Images
    layout: ArchiveLayout = ArchiveLayout()
    strict: bool = False


@dataclass(frozen=True)
class AugmentedSamples:
    """Three rows per sample, as full ``tensors`` or as their ``summaries``. Both are evaluated lazily."""

    tensors: DataFrame
    summaries: DataFrame


def filter_labelled_for_targets(
    manifest: DataFrame, targets: Sequence[Target]
) -> DataFrame:
    """Filter to rows labelled for at least one target, to avoid reading the images of other rows."""
    return manifest.filter(" OR ".join(target.is_sample for target in targets)).select(
        "row_no", "path", *CONDITIONS
    )


def report_unlinked(
    run: RunFolder, linked: DataFrame, strict: bool, name: str = "rejected"
) -> None:
    """Report rows whose ``status`` is not ``ok``. In ``strict`` mode, fail if there are any."""
    id_columns = [
        column
        for column in ("row_no", "id_list", "id", "path", "archive_path")
        if column in linked.columns
    ]
    run.report(
        name,
        linked.filter(f"NOT {IS_LINKED}").select(*id_columns, "status"),
        "rows have no usable input",
        strict,
    )


def store_samples(
    run: RunFolder, link_inputs: Callable[[], DataFrame], strict: bool
) -> DataFrame:
    """Write the linked rows once as ``samples``, report those without a usable input, and return the valid rows."""
    linked = run.table("samples", link_inputs)
    report_unlinked(run, linked, strict)
    return linked.filter(IS_LINKED)


def build_image_samples(
    run: RunFolder, listings: DataFrame, archive: Archive, transform: ImageTransform
) -> DataFrame:
    """Transform each row's image and save the results via :func:`store_samples`, checkpointing long passes by range."""
    return store_samples(
        run,
        lambda: link_in_ranges(run, listings, archive.images, transform),
        archive.strict,
    )


def build_feature_samples(
    run: RunFolder,
    manifest: DataFrame,
    targets: Sequence[Target],
    archive: Archive,
    backbone: ImageNetwork,
) -> DataFrame:
    """Return the targets' samples with their image ``features``. The frozen backbone runs once, not once per epoch."""
    listings = locate(
        filter_labelled_for_targets(manifest, targets), archive.layout.labels
    ).drop("path")
    return build_image_samples(
        run, listings, archive, partial(extract_features, backbone=backbone)
    )


def augment_samples(
    manifest: DataFrame,
    archive: Archive,
    condition: str,
    output: str,
    split_rule: SplitRule = SplitRule(),
    size: image_ops.Size = (INPUT_SIDE, INPUT_SIDE),
) -> AugmentedSamples:
    """Expand a condition's samples into plain, flipped and dull views that share their label ``y`` and ``split``."""
    run = RunFolder(manifest.sparkSession, output).claim(
        condition=condition, layout=archive.layout, size=size
    )
    labelled = filter_labelled_for_targets(manifest, [Target(condition)]).selectExpr(
        "row_no", "path", f"{condition} AS y"
    )
    listings = locate(labelled, archive.layout.labels).drop("path")
    view_summaries = build_image_samples(
        run, listings, archive, lambda images: image_ops.summarise_views(images, size)
    )
    samples = exact_split(view_summaries.drop("status"), split_rule)
    with_images = attach_images(
        samples.select("row_no", "archive_path", "y", "split"), archive.images, "drop"
    )
    return AugmentedSamples(
        image_ops.augment(with_images, size), image_ops.unpivot_view_summaries(samples)
    )

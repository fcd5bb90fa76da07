"""Join manifest rows to their images and feature vectors.

Each join adds a ``status``: ``ok``, ``no_path``, ``absent`` or ``unusable``. The archive is by far the
largest table, so values derived from an image are computed in the scan stage and only those are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.errors import SchemaError
from filmroom.functions.arrays import IMAGE_COLUMNS
from filmroom.functions.expressions import all_finite
from filmroom.models.heads import FEATURE_WIDTH
from filmroom.operators import joins
from filmroom.operators.images import IS_VALID_IMAGE
from filmroom.operators.sizing import MEGABYTE, broadcast_if_fits, estimate_size_bytes

IS_LINKED = "status = 'ok'"
# Jobs that read image files report 'unusable' as 'unreadable'.
FILE_STATUS = "if(status = 'unusable', 'unreadable', status)"

# Below this size, scanning the archive is faster than computing path statistics to prune it.
PRUNED_ARCHIVE_BYTES = 128 * MEGABYTE

OnMissing = Literal["flag", "drop", "fail"]
ImageTransform = Callable[[DataFrame], DataFrame]


class ImageFiles(Protocol):
    """An archive of individual image files that are read on demand."""

    def find(self, paths: DataFrame) -> DataFrame:
        """Return one ``path`` row for each of ``paths`` that refers to an existing file."""

    def read(self, files: DataFrame, transform: ImageTransform) -> DataFrame:
        """Load the files returned by :meth:`find` as an image table and apply ``transform``."""


Images = DataFrame | ImageFiles


@dataclass(frozen=True)
class PathRule:
    """A rule that maps a manifest's relative paths to archive paths.

    If a path contains ``train`` or ``solution``, all leading characters that occur in ``stripped`` are
    trimmed. This is a set of characters and not a prefix, to match the layout of existing
    archives. Then ``root`` is prepended.
    """

    root: str
    stripped: str


@dataclass(frozen=True)
class ArchiveLayout:
    """The locations of labelled and unlabelled images in the archive."""

    root: str = "/archive"

    @property
    def labels(self) -> PathRule:
        """The path rule for label manifests."""
        return PathRule(f"{self.root}/train/", "train")

    @property
    def ids(self) -> PathRule:
        """The path rule for ID lists."""
        return PathRule(f"{self.root}/", "solution")


def resolve_paths(manifest: DataFrame, rule: PathRule) -> DataFrame:
    """Add the ``resolved`` path, and ``archive_path``, the same path with repeated slashes collapsed."""
    resolved_path = F.concat(
        F.lit(rule.root),
        F.when(
            F.expr("contains(path, 'solution') OR contains(path, 'train')"),
            F.ltrim("path", F.lit(rule.stripped)),
        ).otherwise(F.col("path")),
    )
    return manifest.withColumn("resolved", resolved_path).selectExpr(
        "*", "regexp_replace(resolved, '//+', '/') AS archive_path"
    )


def locate(manifest: DataFrame, rule: PathRule) -> DataFrame:
    """Add only the ``archive_path`` join key to the manifest."""
    return resolve_paths(manifest, rule).drop("resolved")


def filter_listed_images(
    images: DataFrame, manifest: DataFrame, exact: bool = False
) -> DataFrame:
    """Filter images to those listed in ``manifest``. False positives are possible unless ``exact`` is set.

    The range of listed paths is pushed down to the scan, so an archive clustered by path skips whole files. A
    Bloom filter is applied to the rest without shuffling pixel data. A semi join follows if ``exact`` is set or the
    number of paths exceeds the filter's capacity.
    """
    paths = manifest.selectExpr("archive_path AS path")
    pruned_df, num_paths = _filter_by_path_range(images, paths)
    candidates_df = joins.KeyFilter(paths).maybe_in(pruned_df, ["path"])
    if exact or num_paths > joins.FILTER_CAPACITY:
        return candidates_df.join(
            broadcast_if_fits(paths.distinct()), "path", "left_semi"
        )
    return candidates_df


def repartition_listed_images(
    images: DataFrame, manifest: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the exact :func:`filter_listed_images` result in ``num_partitions`` partitions.

    Suits images that are cheap to shuffle. Paths are co-partitioned with the images, so none go through the driver.
    """
    paths = manifest.selectExpr("archive_path AS path")
    partitioned_df = _filter_by_path_range(images, paths)[0].repartition(
        num_partitions, "path"
    )
    return partitioned_df.join(
        paths.repartition(num_partitions, "path").hint("shuffle_hash"),
        "path",
        "left_semi",
    )


def transform_listed_images(
    images: Images, manifest: DataFrame, transform: ImageTransform, exact: bool = False
) -> DataFrame:
    """Apply ``transform`` to a table after :func:`filter_listed_images`, or to only the listed files of a directory."""
    if isinstance(images, DataFrame):
        return transform(filter_listed_images(images, manifest, exact))
    files = images.find(manifest.selectExpr("archive_path AS path"))
    return images.read(files, lambda df: transform(df.select("path", *IMAGE_COLUMNS)))


def link_images(
    manifest: DataFrame,
    images: Images,
    transform: ImageTransform,
    on_missing: OnMissing = "flag",
    exact: bool = False,
) -> DataFrame:
    """Join the output of ``transform`` to the manifest, computing it once per image even if listed repeatedly.

    ``transform`` must return one row per image, with ``path``, ``usable`` and any other columns. If ``exact`` is
    set, it receives only listed images.
    """
    return link_results(
        manifest,
        transform_listed_images(images, manifest, transform, exact),
        on_missing,
    )


def link_results(
    manifest: DataFrame, results_df: DataFrame, on_missing: OnMissing = "flag"
) -> DataFrame:
    """Join ``results_df``, which has one row per image with ``path`` and ``usable`` columns, to the manifest."""
    return _skew_join_with_status(
        manifest,
        results_df.withColumnRenamed("path", "archive_path"),
        "archive_path",
        on_missing,
    )


def usability(images: DataFrame) -> DataFrame:
    """Return each image's ``path`` and a ``usable`` flag."""
    return images.selectExpr("path", f"{IS_VALID_IMAGE} AS usable")


def attach_images(
    manifest: DataFrame, images: Images, on_missing: OnMissing = "fail"
) -> DataFrame:
    """Join the full image to each manifest row. Prefer :func:`link_images` if a smaller derived value is enough.

    Pixel data is not shuffled as long as the archive is bucketed by path or the manifest can be broadcast; see
    :func:`filmroom.operators.joins.join_bulky`. Both inputs are scanned more than once, so pass materialised tables.
    """

    def mask_invalid_images(df: DataFrame) -> DataFrame:
        masked_exprs = (
            f"if({IS_VALID_IMAGE}, {column}, NULL) AS {column}"
            for column in IMAGE_COLUMNS
        )
        return df.selectExpr(
            "path AS archive_path", f"{IS_VALID_IMAGE} AS usable", *masked_exprs
        )

    paths = manifest.selectExpr("archive_path AS path")
    if isinstance(images, DataFrame):
        candidates_df, _ = _filter_by_path_range(images, paths)
        masked_df = mask_invalid_images(candidates_df)
    else:
        candidates_df = images.find(paths)
        masked_df = images.read(candidates_df, mask_invalid_images)
    join_fn = partial(
        joins.join_bulky,
        manifest,
        masked_df,
        candidates_df.selectExpr("path AS archive_path"),
        ["row_no"],
    )
    return _join_with_status(join_fn, "archive_path", on_missing)


def broken_links(labels: DataFrame, ids: DataFrame, images: DataFrame) -> DataFrame:
    """Find manifest rows whose image cannot be loaded, and unlisted images. Both manifests need ``archive_path``."""
    manifest = labels.selectExpr(
        "'labels' AS origin", "row_no", "archive_path"
    ).unionByName(ids.selectExpr("'ids' AS origin", "row_no", "archive_path"))
    failed_df = link_results(manifest, usability(images)).filter(f"NOT {IS_LINKED}")
    unlisted_df = images.select("path").join(
        manifest.selectExpr("archive_path AS path").distinct(), "path", "left_anti"
    )
    return failed_df.selectExpr(
        "origin", "row_no", "archive_path", "status AS problem"
    ).union(unlisted_df.selectExpr("'images'", "bigint(NULL)", "path", "'unlisted'"))


def deduplicate_vectors(vectors: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Deduplicate by ``path``, setting ``features`` to null unless it has exactly ``width`` values, all finite."""
    is_usable = f"array_size(features) = {width:d} AND {all_finite('features')}"
    return vectors.selectExpr(
        "path", f"if({is_usable}, features, NULL) AS features"
    ).dropDuplicates(["path"])


def attach_vectors(
    manifest: DataFrame,
    vectors: DataFrame,
    width: int = FEATURE_WIDTH,
    on_missing: OnMissing = "flag",
) -> DataFrame:
    """Join ``features`` to the manifest on its raw, unresolved ``path``."""
    flagged_df = deduplicate_vectors(vectors, width).selectExpr(
        "*", "features IS NOT NULL AS usable"
    )
    return _skew_join_with_status(manifest, flagged_df, "path", on_missing)


def infer_feature_width(features: DataFrame) -> int:
    """Return the length that all ``features`` vectors must share, or ``FEATURE_WIDTH`` if there are none."""
    min_width, max_width = features.selectExpr(
        "min(array_size(features))", "max(array_size(features))"
    ).first()
    if min_width != max_width:
        raise SchemaError(
            f"the stored vectors have {min_width} to {max_width} values, so they are not of one network"
        )
    return max_width or FEATURE_WIDTH


def link_stored_features(
    manifest: DataFrame, features: DataFrame, on_missing: OnMissing = "flag"
) -> DataFrame:
    """Join precomputed image ``features`` to the manifest from a table with one row per archive ``path``."""
    is_usable = all_finite("features")
    flagged_df = features.selectExpr(
        "path", f"{is_usable} AS usable", f"if({is_usable}, features, NULL) AS features"
    )
    return link_results(manifest, flagged_df, on_missing)


def _filter_by_path_range(images: DataFrame, paths: DataFrame) -> tuple[DataFrame, int]:
    """Return the images within the min/max of ``paths`` and the approximate distinct path count.

    A small archive is returned unfiltered, with a count of 0.
    """
    images = images.select("path", *IMAGE_COLUMNS)
    if estimate_size_bytes(images) < PRUNED_ARCHIVE_BYTES:
        return images, 0
    bound_exprs = ("try_validate_utf8(min(path))", "try_validate_utf8(max(path))")
    num_paths, min_path, max_path = paths.selectExpr(
        "approx_count_distinct(path)", *bound_exprs
    ).first()
    return (
        images
        if min_path is None or max_path is None
        else images.filter(F.col("path").between(min_path, max_path))
    ), num_paths


def _skew_join_with_status(
    df: DataFrame, lookup_df: DataFrame, join_key: str, on_missing: OnMissing
) -> DataFrame:
    return _join_with_status(
        lambda how: joins.skew_join(df, lookup_df, join_key, ["row_no"], how),
        join_key,
        on_missing,
    )


def _join_with_status(
    join_fn: Callable[[str], DataFrame], join_key: str, on_missing: OnMissing
) -> DataFrame:
    if on_missing not in ("flag", "drop", "fail"):
        raise ValueError(
            f"on_missing must be 'flag', 'drop' or 'fail', not {on_missing!r}"
        )
    status_expr = f"""CASE WHEN {join_key} IS NULL THEN 'no_path' WHEN usable IS NULL THEN 'absent'
                      WHEN usable THEN 'ok' ELSE 'unusable' END AS status"""
    if on_missing == "drop":
        return join_fn("inner").filter("usable").drop("usable")
    joined_df = join_fn("left").selectExpr("* EXCEPT (usable)", status_expr)
    if on_missing == "flag":
        return joined_df
    # Raise from a filter so that column pruning cannot remove the check. Including spark_partition_id() stops
    # Spark from pushing the filter below a join, where it would run on rows that have not been matched yet.
    message_expr = f"concat_ws(' ', 'row', row_no, 'is', status, {join_key}, 'in task', spark_partition_id())"
    return joined_df.filter(f"if({IS_LINKED}, true, raise_error({message_expr}))")

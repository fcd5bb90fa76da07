"""Checkpoint a long pass over images by key range, so that an interruption loses only the range in progress.

Images are ordered by source file, if any, and then by path. Each range therefore reads only its own files, regardless
of the archive layout, and its bounds are pushed down to the scan. A range of small images spans fewer input splits than
there are cores, often just one, so it is repartitioned before processing. A long path list is shuffled along with the
images. The list is broadcast as a per-range filter only if it is short or the images are large.
"""

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filmroom.functions.arrays import IMAGE_COLUMNS
from filmroom.operators.links import (
    ImageTransform,
    Images,
    repartition_listed_images,
    transform_listed_images,
    link_results,
)
from filmroom.operators.sizing import source_bytes, get_max_split_bytes
from filmroom.session import create_small_dataframe
from filmroom.sources.run_folder import RunFolder

# Roughly ten minutes of work for a full-size network on full-size images.
IMAGES_PER_CORE = 5000
MAX_RANGES = 1000
# Broadcasting filters for this many paths sends about a megabyte through the driver.
SHORT_LIST_THRESHOLD = 1 << 15

_SAMPLES_PER_RANGE = 100


def link_in_ranges(
    run: RunFolder,
    listings: DataFrame,
    images: Images,
    transform: ImageTransform,
    exact: bool = False,
) -> DataFrame:
    """Run a resumable version of :func:`filmroom.operators.links.link_images`. A run supports only one such pass.

    Results that were computed in ranges are never broadcast, regardless of their file size.
    """
    transformed = transform_in_ranges(run, images, transform, listings, exact)
    return link_results(
        listings,
        transformed.hint("merge") if run.location("ranges/starts") else transformed,
    )


def transform_in_ranges(
    run: RunFolder,
    images: Images,
    transform: ImageTransform,
    listings: DataFrame | None = None,
    exact: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to all images in a table, or to those in ``listings`` as in :func:`transform_listed_images`.

    Without ``listings``, ``transform`` also receives the table's ``extra_columns``.

    Inputs with more than ``IMAGES_PER_CORE`` images per core are split into ranges, which are committed sequentially
    under ``ranges``. The range boundaries are stored too, so the pass can resume on a different cluster. The listings
    are matched against the archive once, and each range looks up only the paths within its bounds.
    """

    def apply_transform(
        source_images: Images,
        source_listings: DataFrame | None,
        transform: ImageTransform,
    ) -> DataFrame:
        if listings is None:
            return transform(
                source_images.select("path", *extra_columns, *IMAGE_COLUMNS)
            )
        return transform_listed_images(source_images, source_listings, transform, exact)

    def transform_range(first: Row | None, end: Row | None) -> DataFrame:
        in_range = partial(
            _build_range_predicate, path=F.col("path"), first=first, end=end
        )
        range_images = (
            images.filter(in_range(_source_file_column(images)))
            if isinstance(images, DataFrame)
            else images
        )
        range_listings = keys.filter(in_range(F.col("file"))).selectExpr(
            "path AS archive_path"
        )
        if not needs_repartition:
            return apply_transform(range_images, range_listings, transform)
        if listings is not None and key_count > SHORT_LIST_THRESHOLD:
            return transform(
                repartition_listed_images(range_images, range_listings, num_cores)
            )
        return apply_transform(
            range_images,
            range_listings,
            lambda df: transform(df.repartition(num_cores, F.xxhash64("path"))),
        )

    num_cores = run.spark.sparkContext.defaultParallelism
    range_size = IMAGES_PER_CORE * num_cores
    if (
        not run.location("ranges/starts")
        and (images if listings is None else listings).count() <= range_size
    ):
        return apply_transform(images, listings, transform)
    if isinstance(images, DataFrame):
        run.claim(
            "archive_files",
            digest=hashlib.sha256(
                "\n".join(sorted(images.inputFiles())).encode()
            ).hexdigest(),
        )

    keys = run.table("ranges/keys", lambda: _select_image_keys(images, listings))
    key_count = keys.count()
    committed_paths = []
    boundaries = sorted(
        run.table(
            "ranges/starts",
            lambda: _sample_range_boundaries(keys, key_count, range_size),
        ).collect()
    )
    needs_repartition = _should_repartition(images, len(boundaries) + 1, num_cores)
    for range_index, bounds in enumerate(pairwise([None, *boundaries, None])):
        run.table(
            stage_name := f"ranges/{range_index}", partial(transform_range, *bounds)
        )
        committed_paths.append(run.location(stage_name))
    return run.spark.read.parquet(*committed_paths)


def _should_repartition(images: Images, num_ranges: int, num_cores: int) -> bool:
    """Return whether a range's input splits would leave most cores idle. Large images are not shuffled."""
    if not isinstance(images, DataFrame):
        return False
    return 2 * source_bytes(images) <= num_ranges * num_cores * get_max_split_bytes(
        images.sparkSession
    )


def _select_image_keys(images: Images, listings: DataFrame | None) -> DataFrame:
    """Select the ``file`` and ``path`` of the images to process, without reading pixel data.

    With ``listings``, the keys are sorted so that each range can skip the stored keys of other ranges. Paths compress
    so well that Spark treats a million of them as a small table, so a merge hint prevents it from broadcasting them.
    """
    if not isinstance(images, DataFrame):
        return (
            listings.selectExpr("'' AS file", "archive_path AS path")
            .na.drop()
            .distinct()
            .orderBy("path")
        )
    keys = images.select(_source_file_column(images).alias("file"), "path").na.drop()
    if listings is None:
        return keys
    listed_keys = keys.join(
        listings.selectExpr("archive_path AS path").distinct().hint("merge"),
        "path",
        "left_semi",
    )
    return listed_keys.select(keys.columns).orderBy(keys.columns)


def _sample_range_boundaries(keys: DataFrame, key_count: int, size: int) -> DataFrame:
    """Choose the start key of every range except the first, using a bounded sample of the keys."""
    num_ranges = min(max(1, -(-key_count // size)), MAX_RANGES)
    sample = sorted(
        keys.filter(
            f"xxhash64(path) % {max(1, key_count // (num_ranges * _SAMPLES_PER_RANGE))} = 0"
        ).collect()
    )
    boundaries = (
        {
            sample[len(sample) * range_index // num_ranges]
            for range_index in range(1, num_ranges)
        }
        if sample
        else ()
    )
    return create_small_dataframe(
        keys.sparkSession, boundaries, "file string, path string"
    )


def _source_file_column(images: DataFrame) -> Column:
    """Return a column with each row's source file, or an empty string if the table is not read directly from files."""
    try:
        images.select("_metadata.file_path")
    except AnalysisException:
        return F.lit("")
    return F.col("_metadata.file_path")


def _build_range_predicate(
    file: Column, path: Column, first: Row | None, end: Row | None
) -> Column:
    """Build a ``[first, end)`` predicate that lets Spark prune files by name and a single file's row groups by path."""
    if first and end and first.file == end.file:
        return (file == first.file) & (path >= first.path) & (path < end.path)
    meets_lower_bound = (
        (file >= first.file) & ((file > first.file) | (path >= first.path))
        if first
        else F.lit(True)
    )
    return (
        meets_lower_bound & (file <= end.file) & ((file < end.file) | (path < end.path))
        if end
        else meets_lower_bound
    )

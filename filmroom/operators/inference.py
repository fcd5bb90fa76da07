"""Apply frozen networks to image tables, and heads to feature vectors. Key columns are preserved."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from filmroom.functions.arrays import to_matrix, to_vectors
from filmroom.functions.transforms import INPUT_SIDE
from filmroom.models.base import ImageNetwork, Model
from filmroom.operators.images import map_images, map_views
from filmroom.operators.sizing import repartition_if_small


def extract_features(images: DataFrame, backbone: ImageNetwork) -> DataFrame:
    """Replace the image columns with a ``usable`` flag and ``features``, which are null for invalid images."""
    return _run_network(images, backbone, "features")


def extract_view_features(images: DataFrame, backbone: ImageNetwork) -> DataFrame:
    """Replace the image columns with ``usable`` and features for the ``plain``, ``flipped`` and ``dull`` views."""
    network = replace(backbone, steps=backbone.view_steps)
    size = (INPUT_SIDE, INPUT_SIDE)
    return map_views(
        images, size, lambda view: next(network.run([view])), pa.list_(pa.float64())
    ).drop("channels")


def score_images(images: DataFrame, network: ImageNetwork) -> DataFrame:
    """Replace the image columns with a ``usable`` flag and ``scores``, which are null for invalid images."""
    return _run_network(images, network, "scores")


def score_head(df: DataFrame, head: Model) -> DataFrame:
    """Replace ``features``, which must be valid or null, with the head's ``scores``.

    One matrix multiplication per Arrow batch is several times faster than dot products in SQL, even for a
    linear head.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def score_batch(features: pa.Array) -> pa.Array:
        inputs = to_matrix(features, head.architecture.width)
        return to_vectors(
            head(inputs), features.is_valid().to_numpy(zero_copy_only=False)
        )

    return df.withColumn("scores", score_batch("features")).drop("features")


def _run_network(
    images: DataFrame, network: ImageNetwork, output_col: str
) -> DataFrame:
    repartitioned = repartition_if_small(images, network.images_per_task)
    return map_images(
        repartitioned,
        lambda arrays: zip(network.run(arrays)),
        [(output_col, pa.list_(pa.float64()))],
    )

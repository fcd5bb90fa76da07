"""Queries on the image archive and incoming image deliveries."""

from pyspark.sql import DataFrame, SparkSession

from filmroom.conditions import SINGLE_CONDITION_TARGETS
from filmroom.errors import ModelError
from filmroom.functions.arrays import IMAGE_COLUMNS
from filmroom.functions.transforms import NETWORK_INPUT, AveragePool, Resize
from filmroom.models.backbones import onnx_backbone
from filmroom.operators import images, links
from filmroom.operators.links import ArchiveLayout
from filmroom.plans import archive, samples
from filmroom.session import new_scratch_path
from filmroom.sources import stored_models
from filmroom.sources.tables import Tables

PRETRAINED_NETWORK_CONF = "spark.filmroom.pretrainedNetwork"
PRETRAINED_FEATURES_CONF = "spark.filmroom.pretrainedFeatures"


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the delivered image files and flag any that are unreadable."""
    decoded = archive.decode_deliveries(
        Tables(spark, data_dir)["image_files"], new_scratch_path(spark, "read_images")
    )
    return decoded.selectExpr(
        "delivery_id", "path", "reason IS NULL AS readable", *IMAGE_COLUMNS
    )


def upsert_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered images into the archive and return the result with an MD5 digest per image."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "upsert_images")
    merged = archive.upsert_images(
        tables.location("xray_images"),
        tables["image_files"],
        f"{output_dir}/images",
        output_dir,
    )
    return merged.selectExpr(
        "path",
        "outcome",
        "delivery_id",
        "height",
        "width",
        "channels",
        "md5(pixel_bytes) AS digest",
    )


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label manifest row to its image, with a status that explains any missing image."""
    tables = Tables(spark, data_dir)
    manifest_paths = links.locate(
        tables["label_manifest"], ArchiveLayout().labels
    ).select("row_no", "archive_path")
    joined = links.attach_images(manifest_paths, tables["xray_images"], "flag")
    return joined.select("row_no", "archive_path", "status", *IMAGE_COLUMNS)


def validate_image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest rows whose image cannot be loaded, and images that no manifest references."""
    tables = Tables(spark, data_dir)
    layout = ArchiveLayout()
    labelled = links.locate(tables["label_manifest"], layout.labels)
    return links.broken_links(
        labelled, links.locate(tables["id_manifest"], layout.ids), tables["xray_images"]
    )


def to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to an unscaled channel-first tensor."""
    return images.to_pixels(_read_images(spark, data_dir))


def to_unit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a channel-first tensor scaled to [0, 1]."""
    return images.to_unit_range(_read_images(spark, data_dir))


def scale_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the intensity of each image."""
    return images.scale_intensity(_read_images(spark, data_dir))


def flip_horizontal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip each image horizontally."""
    return images.flip_horizontal(_read_images(spark, data_dir))


def to_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to grayscale with three identical channels."""
    return images.to_grayscale(_read_images(spark, data_dir))


def resize_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a digest of each image resized to 256x256. The operator of the same name returns the images."""
    return images.digest_images(_read_images(spark, data_dir), [Resize()])


def adaptive_avg_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-channel moments after pooling to 256x256. The operator of the same name returns the tensors."""
    return images.summarise_channels(_read_images(spark, data_dir), [AveragePool()])


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moments of each preprocessed network input. The operator of the same name returns the tensors."""
    return images.summarise_tensors(_read_images(spark, data_dir), NETWORK_INPUT)


def augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moments of each image's original, flipped and dimmed views.

    The operator of the same name returns the tensors.
    """
    views = images.unpivot_view_summaries(
        images.summarise_views(_read_images(spark, data_dir)).filter("usable")
    )
    return views.select("path", "variant", "channels", *images.MOMENTS)


def augment_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the three augmented views of each cardiomegaly sample, with its label and split."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "augment_samples")
    inputs = tables["label_manifest"], samples.Archive(tables["xray_images"])
    views = samples.augment_samples(*inputs, "cardiomegaly", output_dir)
    return views.summaries.select(
        "row_no", "variant", "split", "y", "channels", *images.MOMENTS
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from each usable image with the stored backbone."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "extract_features")
    return archive.store_features(
        tables["xray_images"],
        stored_models.backbone(tables["model_params"]),
        output_dir,
    )


def extract_pretrained_features(
    spark: SparkSession, data_dir: str, network_file: str | None = None
) -> DataFrame:
    """Extract 512 features from each usable image with a pretrained ONNX network.

    ``network_file`` defaults to the ``PRETRAINED_NETWORK_CONF`` setting. If ``PRETRAINED_FEATURES_CONF`` is set to a
    directory, the features are persisted there and later runs process only new and replaced images.
    """
    network_file = network_file or spark.conf.get(PRETRAINED_NETWORK_CONF, None)
    if network_file is None:
        raise ModelError(
            f"set {PRETRAINED_NETWORK_CONF} to a pretrained network without its last layer, as an ONNX file"
        )
    backbone = onnx_backbone(spark, network_file)
    output_dir = new_scratch_path(spark, "extract_pretrained_features")
    features_dir = (
        spark.conf.get(PRETRAINED_FEATURES_CONF, None) or f"{output_dir}/features"
    )
    return archive.update_features(
        Tables(spark, data_dir)["xray_images"], backbone, features_dir, output_dir
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the feature table from the deliveries, recomputing only new and replaced images."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "refresh_features")
    inputs = (
        tables["xray_images"],
        tables["image_files"],
        stored_models.backbone(tables["model_params"]),
    )
    features = archive.refresh_features(*inputs, f"{output_dir}/features", output_dir)
    return features.selectExpr(
        "path", "delivery_id IS NOT NULL AS refreshed", "features"
    )


def score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the entire archive with the nine single-condition models."""
    tables = Tables(spark, data_dir)
    backbone, heads = stored_models.load_image_models(
        tables["model_params"], SINGLE_CONDITION_TARGETS
    )
    return archive.score_archive(
        tables["xray_images"], backbone, heads, new_scratch_path(spark, "score_images")
    )


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["xray_images"].select("path", *IMAGE_COLUMNS)

"""Import a CSV label manifest and a folder of image files into the tables that training jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmroom.functions.arrays import IMAGE_COLUMNS
from filmroom.operators.images import IS_VALID_IMAGE
from filmroom.operators.links import FILE_STATUS, ArchiveLayout, link_results, locate
from filmroom.plans.samples import report_unlinked
from filmroom.sources.bucketed import choose_bucket_count, write_bucketed
from filmroom.sources.image_files import ImageFolder
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.tables import read_label_csv


def import_dataset(
    spark: SparkSession,
    label_csv: str,
    image_root: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Write ``label_manifest`` and ``xray_images`` to ``output``, which other jobs can use as their input folder.

    Each listed image is read once, directly by path, and stored under the default archive root, bucketed by
    path. Rejected CSV files and records go to ``labels/quarantine``, unreadable images to ``quarantine``, and
    records without an image to ``rejected``. A ``strict`` import fails on any of these.

    Returns the manifest with each record's ``status`` (``ok``, ``no_path``, ``absent`` or ``unreadable``) and the
    shape and MD5 ``digest`` of its image. Extra CSV columns are kept in the ``other`` map column.
    """
    folder = ImageFolder(spark, image_root)
    layout = ArchiveLayout()
    run = RunFolder(spark, output).claim(inputs=[label_csv, image_root])
    records = read_label_csv(
        RunFolder(spark, f"{run.path}/labels"),
        label_csv,
        "nothing" if strict else "files",
    )
    listings = locate(run.table("label_manifest", lambda: records), layout.labels)
    images = spark.read.parquet(
        run.stage(
            "xray_images",
            lambda target_path: _write_image_table(
                folder, listings, layout, target_path
            ),
        )
    )

    unreadable_df = images.filter("reason IS NOT NULL").select("path", "reason")
    run.report("quarantine", unreadable_df, "files are unreadable")
    image_metadata = images.selectExpr(
        "path", "reason IS NULL AS usable", *IMAGE_COLUMNS[:3], "digest"
    )
    joined_df = run.table(
        "records",
        lambda: link_results(listings, image_metadata).withColumn(
            "status", F.expr(FILE_STATUS)
        ),
    )
    report_unlinked(run, joined_df, strict)
    return joined_df


def _write_image_table(
    folder: ImageFolder, listings: DataFrame, layout: ArchiveLayout, target_path: str
) -> None:
    def replace_path_root(df: DataFrame, old_root: str, new_root: str) -> DataFrame:
        return df.withColumn(
            "path",
            F.concat(F.lit(new_root), F.substr("path", F.lit(len(old_root) + 1))),
        )

    def to_archive_schema(images: DataFrame) -> DataFrame:
        return replace_path_root(images, source_root, layout.root).selectExpr(
            "path",
            "bigint(NULL) AS patient_id",
            "modified_at",
            *(
                f"if({IS_VALID_IMAGE}, {column}, NULL) AS {column}"
                for column in IMAGE_COLUMNS
            ),
            f"if({IS_VALID_IMAGE}, md5(pixel_bytes), NULL) AS digest",
            f"if({IS_VALID_IMAGE}, NULL, coalesce(reason, 'unsupported_format')) AS reason",
        )

    source_root = folder.tree.root.rstrip("/")
    files = folder.find(
        replace_path_root(
            listings.selectExpr("archive_path AS path"), layout.root, source_root
        )
    )
    total_bytes = files.selectExpr("coalesce(sum(size), 0)").first()[0]
    write_bucketed(
        folder.read(files, to_archive_schema),
        target_path,
        choose_bucket_count(folder.spark, total_bytes),
    )

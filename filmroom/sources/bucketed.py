"""Parquet tables hash-bucketed by ``path``, so a join on that key shuffles only the other side.

Spark reads bucketing metadata only from its catalog. Each table is registered there as an external table just while
it is written or opened, and its bucket count is stored in the table directory. Other readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from filmroom.errors import StoreError
from filmroom.operators.sizing import MEGABYTE
from filmroom.sources import folders

# Target bucket size. Each bucket is read by a single task.
BUCKET_BYTES = 512 * MEGABYTE

_BUCKET_METADATA_FILE = "_buckets"


def choose_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of buckets to use for a table of the given size."""
    num_buckets = max(
        spark.sparkContext.defaultParallelism, -(-size_bytes // BUCKET_BYTES)
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_bucketed(df: DataFrame, table_dir: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory with a single shuffle, producing one file per bucket sorted by ``path``."""
    spark = df.sparkSession
    if folders.exists(spark, table_dir):
        raise StoreError(f"{table_dir} already exists")
    writer = (
        folders.writer_with_success_marker(df.repartition(num_buckets, "path"))
        .bucketBy(num_buckets, "path")
        .sortBy("path")
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=folders.qualify_path(spark, table_dir)
        )
    folders.write_file(spark, f"{table_dir}/{_BUCKET_METADATA_FILE}/{num_buckets}", b"")


def read_bucketed(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Read a Parquet table, preserving its bucketing if it was written by :func:`write_bucketed`."""
    bucket_metadata = folders.list_child_names(
        spark, f"{table_dir}/{_BUCKET_METADATA_FILE}"
    )
    if not bucket_metadata:
        return spark.read.schema(schema).parquet(table_dir)
    bucket_spec = (
        f"CLUSTERED BY (path) SORTED BY (path) INTO {int(bucket_metadata[0])} BUCKETS"
    )
    location = (
        folders.qualify_path(spark, table_dir).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping it does not affect its files or any DataFrames already created from it.
    """
    table_name = f"filmroom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

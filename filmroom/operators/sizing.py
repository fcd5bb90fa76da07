"""Size checks for choosing between a cheap plan for small inputs and one that scales to any size."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmroom.session import materialise

MEGABYTE = 1 << 20
SMALL_INPUT_BYTES = 2 * MEGABYTE
BROADCAST_BYTES = 64 * MEGABYTE

# By default, Spark's file splits fall between these sizes.
SMALLEST_SPLIT_BYTES = 4 * MEGABYTE
_DEFAULT_SPLIT_BYTES = 128 * MEGABYTE

_ROW_OVERHEAD_BYTES = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df`` without running a job. Do not use it to justify a broadcast."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the files and cached tables that ``df`` reads. Joins do not inflate this figure."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_hash_partition_count(df: DataFrame, key: str) -> int | None:
    """Return the partition count if ``df`` is already hash-partitioned by ``key`` (e.g. a bucketed table), else None."""
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    match = re.fullmatch(
        rf"hashpartitioning\({re.escape(key)}#\d+L?, (\d+)\)", partitioning
    )
    return int(match[1]) if match else None


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is too small for skew handling to be worth the overhead."""
    return estimate_size_bytes(df) < SMALL_INPUT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is small enough to broadcast."""
    size_bytes = df.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (size_bytes or 0) < BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Materialise a derived table and add a broadcast hint if its measured size is below the threshold.

    Spark overestimates the size of aggregates and would shuffle the large side of a join before learning the actual size.
    """
    if is_small(df):
        return df
    materialised_df = materialise(df)
    return (
        F.broadcast(materialised_df)
        if fits_broadcast(materialised_df)
        else materialised_df
    )


def repartition_if_small(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Repartition before expensive per-row work, but only if the rows are few or narrow enough to shuffle cheaply.

    This applies when the input is too small to give every core a split, or when each split would hold far more
    than ``rows_per_task`` rows and keep a task busy for hours. Other inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes < num_cores * SMALLEST_SPLIT_BYTES:
        return df.repartition(num_cores)
    num_tasks = df.count() // rows_per_task if rows_per_task else 0
    return (
        df.repartition(num_tasks)
        if num_tasks > 4 * max(num_cores, size_bytes // _DEFAULT_SPLIT_BYTES)
        else df
    )

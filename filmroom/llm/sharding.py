"""Uniformly shuffle rows into exact-size shards using a hypergeometric communication matrix (Gustedt, 2003).

Rows are hash-partitioned into source partitions. The number of rows each partition sends to each shard is sampled
from the distribution that a uniform permutation of all rows would produce. Each partition is permuted and split by
those counts, the splits are exchanged, and each shard is permuted again. Rows pass through DataFrame functions only,
and their random values are seeded hashes of the row and its duplicate index, so task retries are deterministic.
Partitions and shards are permuted in ranges of a few thousand rows, so no task holds an entire partition or shard.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmroom.llm.frames import explode_counts, with_count_below
from filmroom.operators.joins import KeyFilter
from filmroom.operators.ordering import Order, add_row_index
from filmroom.session import stored
from filmroom.sources import folders

MAX_SHARDS = 1 << 16
MAX_MATRIX_CELLS = 1 << 20

_PARTITIONS = 64
_TAIL_DEVIATIONS = 12


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, a contiguous row index within it. Shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on input order or partitioning. Nulls are treated as ordinary
    values, and duplicate rows are assigned independently. Existing ``shard`` and ``slot`` columns are overwritten;
    others are preserved. The matrix has at most ``MAX_MATRIX_CELLS`` entries, which bounds the data collected and
    broadcast. Shards are balanced by row count regardless of text length, so their byte sizes may differ.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards")
    n_partitions = min(_PARTITIONS, MAX_MATRIX_CELLS // n_shards)
    hashed_df = df.select(F.struct("*").alias("row"))
    hashed_df = hashed_df.withColumn(
        "hash", F.xxhash64(F.lit(seed), _to_hashable(hashed_df))
    )
    hash_counts = stored(hashed_df.groupBy("hash").count(), "row-hashes")
    source_partition = F.pmod(F.xxhash64("hash", "copy"), F.lit(n_partitions)).alias(
        "source"
    )
    partitioned_df = _add_duplicate_index(
        hashed_df, hash_counts.filter("count > 1").select("hash")
    ).select("*", source_partition)

    partition_sizes = dict(
        explode_counts(hash_counts.withColumn("end", F.col("count")))
        .groupBy(source_partition)
        .count()
        .collect()
    )
    matrix = communication_matrix(
        [partition_sizes.get(partition, 0) for partition in range(n_partitions)],
        n_shards,
        seed,
    )
    bounds = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    bounds_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(bounds).alias("source", "bounds")
    )

    n_rows = sum(partition_sizes.values())
    permuted_df = add_row_index(
        partitioned_df,
        Order.at_random(seed, ["hash", "copy"], n_rows // n_partitions),
        ["source"],
        "turn",
    )
    joined_df = permuted_df.join(F.broadcast(bounds_df), "source")
    sharded_df = with_count_below(
        joined_df, "shard", F.col("bounds"), F.col("turn") + 1, n_shards
    ).drop("bounds")
    indexed_df = add_row_index(
        sharded_df,
        Order.at_random(seed, ["source", "turn"], n_rows // n_shards),
        ["shard"],
        "slot",
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return indexed_df.select(output_row.alias("result")).select("result.*")


def write_shards(df: DataFrame, output_dir: str, n_shards: int, seed: int = 0) -> None:
    """Write the shuffled rows as Parquet under ``output_dir/shard=N``, with each file sorted by ``slot``."""
    sorted_df = shuffle_into_shards(df, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    folders.writer_with_success_marker(sorted_df).partitionBy("shard").parquet(
        output_dir
    )


def communication_matrix(
    partition_sizes: list[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample a partition-by-shard matrix of counts, with row sums ``partition_sizes`` and near-equal column sums."""
    rng = np.random.default_rng(seed % 2**64)
    capacity = [
        sum(partition_sizes) // n_shards + (shard < sum(partition_sizes) % n_shards)
        for shard in range(n_shards)
    ]
    matrix = np.zeros((len(partition_sizes), n_shards), np.int64)
    for partition, n_unassigned in enumerate(partition_sizes):
        later_shards_capacity = sum(capacity)
        for shard in range(n_shards):
            later_shards_capacity -= capacity[shard]
            matrix[partition, shard] = n_assigned = hypergeometric(
                rng, capacity[shard], later_shards_capacity, n_unassigned
            )
            capacity[shard] -= n_assigned
            n_unassigned -= n_assigned
    return matrix


def hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items in ``n_draws`` draws without replacement. Unlike NumPy, supports over 10^9 items.

    Uses inverse transform sampling around the mean, truncating the tails where they are negligible in double precision.
    """
    min_count = max(0, n_draws - n_bad)
    max_count = min(n_draws, n_good)
    if min_count == max_count:
        return min_count
    mean = n_draws * n_good // (n_good + n_bad)
    half_width = _TAIL_DEVIATIONS * (math.isqrt(mean) + 3)
    counts = np.arange(
        max(min_count, mean - half_width),
        min(max_count, mean + half_width),
        dtype=float,
    )
    pmf_ratios = (
        (n_good - counts)
        * (n_draws - counts)
        / ((counts + 1) * (n_bad - n_draws + counts + 1))
    )
    log_weights = np.append(0, np.log(pmf_ratios).cumsum())
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    return int(counts[0]) + int(
        cumulative_weights.searchsorted(rng.random() * cumulative_weights[-1])
    )


def _add_duplicate_index(
    hashed_df: DataFrame, duplicate_hashes: DataFrame
) -> DataFrame:
    """Add ``copy``, a 0-based row index within each ``hash``. Only rows matching ``duplicate_hashes`` are shuffled.

    Identical rows are counted map-side and then regenerated, so heavily duplicated rows do not cause task skew.
    """
    default_index = F.lit(0).cast("long").alias("copy")
    if duplicate_hashes.isEmpty():
        return hashed_df.select("*", default_index)
    key_filter = KeyFilter(duplicate_hashes)
    row_counts = key_filter.maybe_in(hashed_df, ["hash"]).groupBy("row", "hash").count()
    cumulative_window = (
        Window.partitionBy("hash")
        .orderBy(_to_hashable(hashed_df))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicates_df = explode_counts(
        row_counts.withColumn("end", F.sum("count").over(cumulative_window))
    )
    return (
        key_filter.surely_out(hashed_df, ["hash"])
        .select("*", default_index)
        .unionByName(duplicates_df)
    )


def _to_hashable(df: DataFrame) -> Column:
    """Return the ``row`` column, serialized to JSON if it contains a map, because Spark cannot hash maps."""
    return F.to_json("row") if "map<" in df.schema.simpleString() else F.col("row")

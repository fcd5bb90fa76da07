"""Joins that handle key skew and avoid shuffling large rows."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.operators.sizing import (
    BROADCAST_BYTES,
    fits_broadcast,
    get_hash_partition_count,
    is_small,
    estimate_size_bytes,
)
from filmroom.session import materialise

HOT_KEY_ROWS = 25_000
_MAX_HOT_KEYS = 1000
_MAX_TRACKED_KEYS = 10_000
_SALT_BUCKETS_PER_PARTITION = 16

# Target limit on how many times a single task replicates a large row.
LARGE_ROW_FANOUT_THRESHOLD = 1000

_FILTER_WORD_BITS = 21
# With this many keys, the Bloom filter still rejects 90% of non-matching keys.
FILTER_CAPACITY = 12 << _FILTER_WORD_BITS


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` many-to-one to ``table`` on ``key``, handling skew in any key, including null.

    A fixed-size sketch detects hot keys. Their rows are salted using ``spread_by``, columns that vary
    within a key, and only the matching table rows are replicated. Broadcasting is left to Spark's threshold.
    """
    hot_keys = {} if is_small(rows) else _find_hot_keys(rows, key)
    if not hot_keys:
        return rows.join(table, key, how)
    cases = (
        f"WHEN xxhash64({key}) IN ({', '.join(hashes)}) THEN {num_salts}L"
        for num_salts, hashes in hot_keys.items()
    )
    num_salts = f"CASE {' '.join(cases)} ELSE 1L END"
    salted = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(spread_by)}), {num_salts}) AS _salt"
    )
    replicated = table.selectExpr(
        "*", f"explode(sequence(0L, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def broadcast_or_skew_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Materialise ``table`` and broadcast join it if its measured size allows; otherwise use :func:`skew_join`."""
    table = materialise(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    return skew_join(rows, table, key, spread_by, how)


def join_bulky(
    rows: DataFrame,
    table: DataFrame,
    keys: DataFrame,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join like :func:`skew_join`, for a ``table`` whose rows are much larger than those in ``rows``.

    ``keys`` holds only the table's key column and should be cheap to read.

    To avoid shuffling the table, ``rows`` is repartitioned to match it if it is bucketed by the join key, or else
    broadcast if its measured size allows. The required table rows are shuffled only if neither applies. Keys with
    a fan-out above ``LARGE_ROW_FANOUT_THRESHOLD`` are salted across multiple tasks.
    """
    (key,) = keys.columns
    non_null_rows = rows.filter(F.col(key).isNotNull())
    hot_key_counts = {}
    if not is_small(rows):
        high_fanout_keys = (
            non_null_rows.groupBy(key)
            .count()
            .filter(f"count > {LARGE_ROW_FANOUT_THRESHOLD}")
        )
        hot_key_counts = dict(
            high_fanout_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        )
    is_hot = F.col(key).isin(list(hot_key_counts))
    joined = _join_without_shuffle(non_null_rows.filter(~is_hot), table, keys, how)
    if hot_key_counts:
        hot_joined = _join_high_fanout_keys(
            non_null_rows.filter(is_hot),
            table.filter(is_hot),
            key,
            hot_key_counts,
            spread_by,
            how,
        )
        joined = joined.unionByName(hot_joined)
    return (
        joined.unionByName(rows.filter(F.col(key).isNull()), allowMissingColumns=True)
        if how == "left"
        else joined
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join large ``rows`` to the derived table ``keys``, which is materialised once. The result is exact.

    No shuffle is needed if the keys fit in a broadcast. Otherwise, only rows that pass a Bloom filter are shuffled.
    """
    keys = materialise(keys)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return (
        KeyFilter(keys)
        .maybe_in(rows, keys.columns)
        .join(keys, keys.columns, "left_semi")
    )


class KeyFilter:
    """A Bloom filter built from ``keys``, used to pre-filter a large table without shuffling it.

    It is stored as a table of at most 2^21 words regardless of key count, which bounds the broadcast size.
    """

    def __init__(self, keys: DataFrame) -> None:
        word_index, bitmask = self._probe(keys.columns)
        self._words = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )

    def maybe_in(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return all rows whose key is in the filter, plus occasional false positives."""
        return self._join(rows, key, "left_semi")

    def surely_out(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return rows whose key is definitely not in the filter, the exact complement of :meth:`maybe_in`."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        word_index, bitmask = self._probe(key)
        return rows.join(
            F.broadcast(self._words),
            F.expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
            how,
        )

    @staticmethod
    def _probe(key: Sequence[str]) -> tuple[str, str]:
        key_hash = f"xxhash64({', '.join(key)})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        return f"shiftrightunsigned({key_hash}, {64 - _FILTER_WORD_BITS})", bitmask


def _join_without_shuffle(
    rows: DataFrame, table: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    (key,) = keys.columns
    if num_buckets := get_hash_partition_count(table, key):
        # A shuffle hash join streams each bucket against a hash table of its partition of rows, avoiding a sort.
        strategy = (
            "shuffle_hash"
            if estimate_size_bytes(rows) < num_buckets * BROADCAST_BYTES // 8
            else "merge"
        )
        return rows.repartition(num_buckets, key).hint(strategy).join(table, key, how)
    if not fits_broadcast(rows):
        # File size is a poor estimate for large rows, so force a sort-merge join to stop Spark broadcasting them.
        return rows.join(
            KeyFilter(rows.select(key)).maybe_in(table, [key]).hint("merge"), key, how
        )
    matched = F.broadcast(rows).join(table, key)
    unmatched = rows.join(
        keys.join(F.broadcast(rows), key, "left_semi"), key, "left_anti"
    )
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else matched
    )


def _join_high_fanout_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    key_counts: dict,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a salted join with a fixed partition count, as Spark would otherwise size tasks by the small input."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = (
        (
            value,
            min(
                -(-count // LARGE_ROW_FANOUT_THRESHOLD),
                _SALT_BUCKETS_PER_PARTITION * num_partitions,
            ),
        )
        for value, count in key_counts.items()
    )
    num_salts = F.create_map(*map(F.lit, chain.from_iterable(salt_counts)))[
        F.col(key)
    ].cast("long")
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    ).repartition(num_partitions, key, "_salt")
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: str) -> dict[int, list[str]]:
    """Return hot key hashes grouped by the salt count that keeps each bucket well below shuffle partition size."""
    sketch = f"approx_top_k(xxhash64({key}), {_MAX_HOT_KEYS}, {_MAX_TRACKED_KEYS})"
    total_rows, top_keys = rows.selectExpr("count(*)", sketch).first()
    num_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in top_keys:
        if count >= HOT_KEY_ROWS and count * num_buckets > total_rows:
            hashes_by_salt_count[
                4 ** math.ceil(math.log(count * num_buckets / total_rows, 4))
            ].append(f"{key_hash}L")
    return hashes_by_salt_count

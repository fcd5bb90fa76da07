"""Deduplicate and sum a stream of numbered rows, with no lateness limit and about one bit of state per row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filmroom.sources.keyed_table import BATCH_COLUMN, AppendOnlyTable

_WORD_BITS, _RANGE_BITS = 6, 12


class DeliveryLedger:
    """An append-only log of each micro-batch's new rows, per ``by`` group and range of 4,096 ``sequence_col`` values.

    Each entry holds a bitmap of the new sequence numbers, stored as its non-zero 64-bit words, and the sums of the
    SQL expressions in ``sum_exprs`` over those rows. Both are committed atomically, so replaying a micro-batch after
    a restart is idempotent. Large groups are distributed across tasks by bitmap word. Key comparisons are null-safe.

    The ledger caches min/max statistics of the first ``by`` column for each stored batch. A micro-batch scans only
    the batches that overlap its own key range, which skips the data of runs that finished long ago.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by: Sequence[str],
        sequence_col: str,
        sum_exprs: Mapping[str, str],
    ) -> None:
        self._table = AppendOnlyTable(spark, folder)
        self._by = list(by)
        self._number = sequence_col
        self._sums = sum_exprs
        self._span = (
            F.min(by[0]).alias("least"),
            F.max(by[0]).alias("most"),
            F.bool_or(F.isnull(by[0])).alias("null"),
        )
        self._spans: dict[str, Row | None] = {}

    def enter(self, batch_df: DataFrame) -> DataFrame:
        """Record previously unseen rows and return the running totals of every group in ``batch_df``."""
        by, sequence_col = self._by, self._number
        row_bits_df = batch_df.dropDuplicates([*by, sequence_col]).selectExpr(
            *by,
            f"shiftright({sequence_col}, {_RANGE_BITS}) AS range",
            f"int(shiftright(coalesce({sequence_col}, 0) & {(1 << _RANGE_BITS) - 1}, {_WORD_BITS})) AS word",
            f"shiftleft(1L, int(coalesce({sequence_col}, 0) & {(1 << _WORD_BITS) - 1})) AS bit",
            *(f"{sql} AS {name}" for name, sql in self._sums.items()),
        )
        key_range = batch_df.select(*self._span).first()
        range_filter = (
            F.col(by[0]).between(key_range.least, key_range.most)
            | F.col(by[0]).isNull()
        )
        keys_df = batch_df.select(F.struct(*by).alias("touched")).distinct()

        def read_entries(batches: list[str]) -> DataFrame:
            return (
                self._table.scan(batches)
                .filter(range_filter)
                .join(keys_df, F.struct(*by) == F.col("touched"), "left_semi")
            )

        if prior_batches := self._batches_meeting(key_range):
            join_key = F.struct(*by, "range", "word")
            words_df = read_entries(prior_batches).select(
                *by, "range", F.inline("words")
            )
            seen_df = words_df.groupBy(join_key.alias("place")).agg(
                F.bit_or("bits").alias("seen")
            )
            row_bits_df = row_bits_df.join(
                seen_df, join_key == F.col("place"), "left"
            ).filter("coalesce(seen, 0) & bit = 0")
        sum_aggs = [F.sum(name).alias(name) for name in self._sums]
        words_df = row_bits_df.groupBy(*by, "range", "word").agg(
            F.bit_or("bit").alias("bits"), *sum_aggs
        )
        bitmap = F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")
        self._table.append(words_df.groupBy(*by, "range").agg(bitmap, *sum_aggs))
        self._spans[new_batch := self._table.batches()[-1]] = key_range
        return read_entries([*prior_batches, new_batch]).groupBy(*by).agg(*sum_aggs)

    def _batches_meeting(self, key_range: Row) -> list[str]:
        """Return the batches overlapping ``key_range``, reloading statistics after a restart. Empty batches have none."""
        if uncached := [
            batch for batch in self._table.batches() if batch not in self._spans
        ]:
            stats = {
                row[BATCH_COLUMN]: row
                for row in self._table.scan(uncached)
                .groupBy(BATCH_COLUMN)
                .agg(*self._span)
                .collect()
            }
            self._spans |= {
                batch: stats.get(int(batch.rpartition("=")[2])) for batch in uncached
            }
        return [
            batch
            for batch, bounds in self._spans.items()
            if bounds and _ranges_overlap(bounds, key_range)
        ]


def _ranges_overlap(left: Row, right: Row) -> bool:
    if left.null and right.null:
        return True
    return (
        None not in (left.least, right.least)
        and left.least <= right.most
        and right.least <= left.most
    )

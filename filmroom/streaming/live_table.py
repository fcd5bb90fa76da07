"""Write a streaming aggregation to a keyed table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmroom.session import unless_set
from filmroom.sources.keyed_table import KeyedTable

# There is no watermark, so state is never evicted. Keep it on disk in RocksDB, with changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table it updates."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start_query(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's updated rows to ``write_batch``, with offsets and state in ``<folder>/checkpoint``.

    Without a trigger ``interval``, such as ``"1 minute"``, the query stops after processing all available data. A batch
    replayed after a restart has the same rows, so a ``write_batch`` that upserts neither loses nor duplicates any.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        updates_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(lambda df, _: write_batch(df))
    )
    # A query copies the session config on start, so these settings only need to apply during that call.
    with unless_set(updates_df.sparkSession, _STATE_STORE_CONF):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def start_streaming_upsert(
    updates_df: DataFrame, key_cols: list[str], folder: str, interval: str | None
) -> LiveTable:
    """Upsert a streaming aggregation into ``<folder>/table``."""
    table = KeyedTable(
        updates_df.sparkSession, f"{folder}/table", key_cols, updates_df.schema
    )
    return LiveTable(start_query(updates_df, table.upsert, folder, interval), table)

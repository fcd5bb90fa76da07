"""Streaming monitors for labels and training runs. Each final table matches the batch operator's output."""

from pyspark.sql import DataFrame

from filmroom.operators.history import IS_VAL, best_epochs
from filmroom.operators.labels import label_mean
from filmroom.operators.metrics import EPOCH_PHASE, compute_row_losses, aggregate_losses
from filmroom.session import cached
from filmroom.sources.keyed_table import KeyedTable
from filmroom.streaming.arrivals import DeliveryLedger
from filmroom.streaming.live_table import LiveTable, start_streaming_upsert, start_query

_SAMPLE_SUM_EXPRS = {
    "n": "int(cells IS NOT NULL)",
    "skipped": "int(cells IS NULL)",
    "losses": "squared_error / cells",
    "hits": "hits",
    "cells": "cells",
}


def follow_label_means(
    manifest: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the label count and mean for each labelled condition. The streaming state is a single row."""
    return start_streaming_upsert(
        label_mean(manifest).filter("n > 0"), ["k"], folder, interval
    )


def follow_epoch_metrics(
    scores: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain loss and accuracy per run, epoch and phase, deduplicating with one ``ledger`` bit per sample."""
    spark = scores.sparkSession
    losses_df = compute_row_losses(scores)
    ledger = DeliveryLedger(
        spark, f"{folder}/ledger", EPOCH_PHASE, "sample_no", _SAMPLE_SUM_EXPRS
    )
    schema = (
        aggregate_losses(losses_df)
        .select(*EPOCH_PHASE, "n", "skipped", "loss", "acc")
        .schema
    )
    table = KeyedTable(spark, f"{folder}/table", EPOCH_PHASE, schema)

    def write_batch(batch_df: DataFrame) -> None:
        metric_exprs = "try_divide(losses, n) AS loss", "try_divide(hits, cells) AS acc"
        with cached(batch_df) as cached_df:
            table.upsert(
                ledger.enter(cached_df).selectExpr(
                    *EPOCH_PHASE, "n", "skipped", *metric_exprs
                )
            )

    return LiveTable(start_query(losses_df, write_batch, folder, interval), table)


def follow_best_epochs(
    history: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each run's latest validation epoch, its most accurate epoch so far and its lowest loss."""
    best_df = best_epochs(history.filter(IS_VAL)).select(
        "run_id", "last_epoch", "best_epoch", "best_acc", "best_loss"
    )
    return start_streaming_upsert(best_df, ["run_id"], folder, interval)

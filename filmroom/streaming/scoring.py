"""Score image files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.models.base import ImageNetwork
from filmroom.operators.deliveries import newest
from filmroom.operators.images import decode_images
from filmroom.operators.inference import score_images
from filmroom.operators.scores import name_outputs
from filmroom.sources.keyed_table import KeyedTable
from filmroom.sources.run_folder import RunFolder
from filmroom.streaming.live_table import LiveTable, start_query


def stream_image_scores(
    files_df: DataFrame, network: ImageNetwork, folder: str, interval: str | None = None
) -> LiveTable:
    """Upsert the nine scores of each path's latest readable file, and record unreadable files in ``quarantine``.

    Files are decoded and scored map-side, so only scores are shuffled and stored as state.
    Each unreadable file gets its own grouping key, which lets one query write to both tables.
    """
    RunFolder(files_df.sparkSession, folder).claim(network=network.fingerprint)
    scored_df = score_images(
        decode_images(
            files_df.select("delivery_id", "path", "modified_at", "file_bytes")
        ),
        network,
    )
    updates_df = (
        scored_df.groupBy(
            "path", F.expr("if(reason IS NULL, NULL, delivery_id) AS unreadable")
        )
        .agg(newest(["delivery_id", "modified_at", "reason", "scores"]))
        .select("path", "newest.*")
    )

    def select_valid_scores(df: DataFrame) -> DataFrame:
        return name_outputs(
            df.filter("reason IS NULL").select("path", "delivery_id", "scores")
        )

    scores_table = KeyedTable(
        files_df.sparkSession,
        f"{folder}/table",
        ["path"],
        select_valid_scores(updates_df).schema,
    )
    quarantine_table = KeyedTable(
        files_df.sparkSession, f"{folder}/quarantine", ["delivery_id"]
    )

    def write_batch(batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            invalid_df = batch_df.filter("reason IS NOT NULL").drop("scores")
            counts = batch_df.selectExpr(
                "count_if(reason IS NULL)", "count(reason)"
            ).first()
            for table, df, count in zip(
                (scores_table, quarantine_table),
                (select_valid_scores(batch_df), invalid_df),
                counts,
            ):
                if count or not table.exists():
                    table.upsert(df)
        finally:
            batch_df.unpersist()

    return LiveTable(
        start_query(updates_df, write_batch, folder, interval), scores_table
    )

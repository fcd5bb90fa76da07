"""Select the delivered files to upsert into the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest(columns: list[str]) -> Column:
    """Build an aggregate that takes ``columns`` from the last modified delivery, breaking ties by latest arrival."""
    return F.expr(
        f"max_by(struct({', '.join(columns)}), struct(modified_at, delivery_id)) AS newest"
    )


def accepted_deliveries(decoded: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the latest readable delivery per path if it is new (``inserted``) or strictly newer (``updated``).

    Deliveries are deduplicated map-side, and only paths and timestamps are read from the archive.
    """
    columns = [column for column in decoded.columns if column not in ("path", "reason")]
    candidates = (
        decoded.filter("reason IS NULL")
        .groupBy("path")
        .agg(newest(columns))
        .select("path", "newest.*")
    )
    return (
        candidates.join(
            archive.selectExpr("path", "modified_at AS stored_at"), "path", "left"
        )
        .filter("stored_at IS NULL OR modified_at > stored_at")
        .selectExpr(
            "* EXCEPT (stored_at)",
            "if(stored_at IS NULL, 'inserted', 'updated') AS outcome",
        )
    )

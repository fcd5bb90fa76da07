"""Append-only Parquet tables that add one partition per write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmroom.errors import StoreError
from filmroom.operators.joins import KeyFilter
from filmroom.operators.sizing import fits_broadcast, is_small
from filmroom.session import create_small_dataframe
from filmroom.sources import folders
from filmroom.sources.run_folder import RunFolder

BATCH_COLUMN = "batch_number"


class AppendOnlyTable:
    """A plain Parquet table partitioned by ``batch_number``, readable with ``spark.read.parquet``.

    A batch becomes visible only once Spark has marked it as committed, so an interrupted write leaves the table
    unchanged. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schema = schema
        self._committed: set[str] = set()

    @property
    def about(self) -> RunFolder:
        """The metadata folder where jobs record the table's lineage. Parquet readers skip it."""
        return RunFolder(self.spark, f"{self.folder}/_about")

    def batches(self) -> list[str]:
        """Return the paths of the committed batches, oldest first."""
        batch_paths = folders.partitions(self.spark, self.folder, BATCH_COLUMN).values()
        self._committed |= {
            path
            for path in set(batch_paths) - self._committed
            if folders.is_committed(self.spark, path)
        }
        return [folder for folder in batch_paths if folder in self._committed]

    def append(self, df: DataFrame) -> DataFrame:
        """Cast the rows to the table's schema, write them as the next batch, and return the written batch."""
        if schema := self._known_schema():
            df = df.selectExpr(
                *(
                    f"cast({field.name} AS {field.dataType.simpleString()})"
                    for field in schema
                )
            )
        batch_number = (
            max(folders.partitions(self.spark, self.folder, BATCH_COLUMN), default=0)
            + 1
        )
        folders.writer_with_success_marker(df).parquet(
            folder := f"{self.folder}/{BATCH_COLUMN}={batch_number}"
        )
        self._schema = df.schema
        return self.spark.read.schema(df.schema).parquet(folder)

    def scan(self, batch_paths: Sequence[str]) -> DataFrame:
        """Read all rows of the given batches, including their ``batch_number``."""
        if self._known_schema() is None:
            raise StoreError(f"{self.folder} holds no table")
        schema = StructType(list(self._schema)).add(BATCH_COLUMN, "integer")
        if not batch_paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*batch_paths)
        )

    def _known_schema(self) -> StructType | None:
        if self._schema is None and (batch_paths := self.batches()):
            self._schema = self.spark.read.parquet(batch_paths[0]).schema
        return self._schema


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table that returns each key's rows from its latest batch. A key may have multiple rows.

    The base data, which makes up most of the table, is the first batch or an external ``base`` treated as batch 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | None = None,
        base: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder, schema if base is None else base.schema)
        self.key = list(key)
        self._base = base

    def exists(self) -> bool:
        """Return whether the table has a base or any committed batch."""
        return self._base is not None or bool(self.batches())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        base_df, delta_paths = self._bulk()
        if not delta_paths:
            return base_df.drop(BATCH_COLUMN)
        delta_df = self.scan(delta_paths)
        key_exprs = (F.expr(f"{name} AS _key_{name}") for name in self.key)
        return self._current(
            base_df.union(delta_df),
            delta_df.groupBy(*key_exprs).agg(F.max(BATCH_COLUMN).alias("_newest")),
        ).drop(BATCH_COLUMN)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Write the rows, superseding any with the same keys, and return the written batch."""
        return self.append(df)

    def insert(self, df: DataFrame, overwrite: bool = False) -> DataFrame:
        """Like :meth:`upsert`, but raise ``StoreError`` on existing keys unless ``overwrite`` is set."""
        if not overwrite and self.exists():
            conflicting_keys = self._by_stored_keys(
                df.select(*self.key).distinct(), "left_semi"
            ).take(5)
            if conflicting_keys:
                raise StoreError(
                    f"{self.folder} already holds {[tuple(key) for key in conflicting_keys]}"
                )
        return self.upsert(df)

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table. Upserting only these makes reruns idempotent."""
        return self._by_stored_keys(df, "left_anti") if self.exists() else df

    def _bulk(self) -> tuple[DataFrame, list[str]]:
        """Return the base data and the paths of the subsequent delta batches."""
        batch_paths = self.batches()
        if self._base is None:
            return self.scan(batch_paths[:1]), batch_paths[1:]
        return self._base.withColumn(BATCH_COLUMN, F.lit(0)), batch_paths

    def _current(self, df: DataFrame, latest_batches: DataFrame) -> DataFrame:
        """Drop superseded rows without shuffling the unchanged bulk of the table, however large the delta."""

        def drop_superseded(
            candidates: DataFrame, key_versions: DataFrame
        ) -> DataFrame:
            joined = candidates.join(key_versions, self._same_key(), "left")
            return joined.filter(f"_newest IS NULL OR {BATCH_COLUMN} = _newest").drop(
                *latest_batches.columns
            )

        if is_small(latest_batches):
            return drop_superseded(df, latest_batches)
        if fits_broadcast(latest_batches):
            return drop_superseded(df, F.broadcast(latest_batches))
        changed_keys = KeyFilter(latest_batches.drop("_newest"))
        return changed_keys.surely_out(df, self.key).union(
            drop_superseded(changed_keys.maybe_in(df, self.key), latest_batches)
        )

    def _by_stored_keys(self, df: DataFrame, how: str) -> DataFrame:
        base_df, delta_paths = self._bulk()
        stored_keys = base_df.union(self.scan(delta_paths)).selectExpr(
            *(f"{name} AS _key_{name}" for name in self.key)
        )
        return df.join(stored_keys.distinct(), self._same_key(), how)

    def _same_key(self) -> Column:
        return F.expr(" AND ".join(f"{name} <=> _key_{name}" for name in self.key))

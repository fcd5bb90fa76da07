"""A job's output folder, which also serves as its checkpoint for restarts."""

import hashlib
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filmroom.errors import RejectedRowsError, StoreError
from filmroom.sources import folders

log = logging.getLogger(__name__)


class RunFolder:
    """A folder of named stages, each written to ``<name>/attempt-<number>``.

    Committed stages are reused when the job reruns. A partially written attempt is ignored, and the stage
    is written to a new attempt folder. A run folder is tied to one set of inputs; use a new one for new data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def claim(self, name: str = "settings", /, **settings: object) -> "RunFolder":
        """Record the run's settings, or raise ``StoreError`` if the folder already has different ones."""
        settings_json = json.dumps(settings, default=repr, indent=2, sort_keys=True)
        file_name = f"{hashlib.sha256(settings_json.encode()).hexdigest()[:16]}.json"
        existing_files = folders.list_child_names(self.spark, f"{self.path}/{name}")
        if not existing_files:
            folders.write_file(
                self.spark, f"{self.path}/{name}/{file_name}", settings_json.encode()
            )
        elif existing_files != [file_name]:
            raise StoreError(
                f"{self.path} belongs to a run with other {name}; see {name}/{existing_files[0]}"
            )
        return self

    def location(self, name: str) -> str | None:
        """Return the path of the stage's committed attempt, or ``None`` if there is none."""
        attempts, _ = folders.list_numbered_paths(
            self.spark, f"{self.path}/{name}", "attempt"
        )
        return next(
            (
                attempt
                for attempt in attempts
                if folders.is_committed(self.spark, attempt)
            ),
            None,
        )

    def read(self, name: str) -> DataFrame:
        """Read the Parquet output of a committed stage."""
        location = self.location(name)
        if location is None:
            raise StoreError(f"{self.path} has no finished stage {name!r}")
        return self.spark.read.parquet(location)

    def stage(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` with a new attempt path unless the stage is already committed, and return its location."""
        location = self.location(name)
        if location is None:
            location = self._next_attempt(name)
            write(location)
        return location

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's Parquet table, calling ``build`` to create it only if the stage is not yet committed."""
        if self.location(name):
            return self.read(name)
        df, location = build(), self._next_attempt(name)
        folders.writer_with_success_marker(df).parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def report(
        self, name: str, df: DataFrame, description: str, strict: bool = False
    ) -> int:
        """Write rows that need review and return their count. If there are any, warn, or raise if ``strict``."""
        count = self.table(name, lambda: df).count()
        message = f"{count} {description}; see {self.path}/{name}"
        if count and strict:
            raise RejectedRowsError(message)
        if count:
            log.warning(message)
        return count

    def _next_attempt(self, name: str) -> str:
        return folders.list_numbered_paths(
            self.spark, f"{self.path}/{name}", "attempt"
        )[1]

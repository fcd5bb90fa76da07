"""List and open files on executors, including files with names that Spark does not support.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, fail on a colon, and open every
file they list. This module lists a directory tree breadth-first into a DataFrame, which can be joined and filtered
before any file is opened. Known paths are looked up directly, without listing. Works with any file system that
PyArrow supports.
"""

import errno
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmroom.session import materialise, create_small_dataframe
from filmroom.sources import folders

# Approximate per-task limits. Task startup costs as much as opening thousands of files on a mounted disk, while
# opening this many in an object store takes minutes.
TASK_BYTES = 256 << 20
FILES_PER_TASK = 10_000

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_ENTRY_SPARK_SCHEMA = from_arrow_schema(_ENTRY_ARROW_SCHEMA, prefer_timestamp_ntz=True)


@dataclass(frozen=True)
class FileTree:
    """A file or directory tree, identified by its file system URI (``address``) and absolute ``root`` path."""

    address: str
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "FileTree":
        """Create a tree from a path or URI, resolved the same way Spark resolves it."""
        return cls(
            folders.file_system_uri(spark, location),
            folders.absolute_path(spark, location),
        )

    def file_system(self) -> fs.FileSystem:
        """Create a PyArrow file system client for the calling process."""
        return fs.FileSystem.from_uri(self.address.replace("s3a://", "s3://"))[0]

    def locate(self, path: str) -> str:
        """Convert an absolute path to a PyArrow path, prefixed with the bucket for object stores."""
        scheme, _, host = self.address.partition("://")
        return host.rstrip("/") + path if scheme in ("s3", "s3a", "gs") else path

    def spark_name(self, path: str) -> str:
        """Convert an absolute path to a fully qualified URI for Spark."""
        return self.address.removesuffix("/") + path

    def find(self, paths: DataFrame) -> DataFrame:
        """Look up each distinct path on the executors and return the files found, with the schema of :meth:`files`.

        Paths outside the tree or with ``.`` or ``..`` segments are ignored.
        """
        path_with_slash = F.concat("path", F.lit("/"))
        is_valid_path = path_with_slash.startswith(
            f"{self.root.rstrip('/')}/"
        ) & ~path_with_slash.rlike(r"/\.{0,2}/|\x00")
        lookup_paths = (
            paths.select("path")
            .where(is_valid_path & F.is_valid_utf8("path"))
            .distinct()
            .withColumn("size", F.lit(0))
        )
        return materialise(
            repartition_entries(lookup_paths)
            .mapInArrow(self._look_up, _ENTRY_SPARK_SCHEMA)
            .where("is_file")
            .drop("is_file")
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List ``path``, ``size`` and ``modified_at`` of all files recursively. Empty if the root does not exist."""
        root_entries = self._entries(
            [self.file_system().get_file_info(self.locate(self.root))]
        )
        all_entries = level = create_small_dataframe(
            spark, root_entries, _ENTRY_SPARK_SCHEMA
        )
        has_directories = any(not is_file for _, is_file, _, _ in root_entries)
        while has_directories:
            level = materialise(
                repartition_entries(level.where("NOT is_file")).mapInArrow(
                    self._children, level.schema
                )
            )
            all_entries = all_entries.union(level)
            has_directories = not level.where("NOT is_file").isEmpty()
        return all_entries.where("is_file").drop("is_file")

    def _children(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = self.file_system()
        selectors = (
            fs.FileSelector(self.locate(path))
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        return self._batches(
            info
            for selector in selectors
            for info in file_system.get_file_info(selector)
        )

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_file_infos() -> Iterator[fs.FileInfo]:
            file_system = self.file_system()
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                try:
                    yield file_system.get_file_info(self.locate(path))
                except OSError as error:
                    if error.errno != errno.ENAMETOOLONG:
                        raise

        return self._batches(iter_file_infos())

    def _batches(self, file_infos: Iterator[fs.FileInfo]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(file_infos, 10_000):
            yield pa.RecordBatch.from_struct_array(
                pa.array(self._entries(chunk), pa.struct(_ENTRY_ARROW_SCHEMA))
            )

    def _entries(self, file_infos) -> list[tuple]:
        existing = (
            info
            for info in file_infos
            if info.type in (fs.FileType.File, fs.FileType.Directory)
        )
        return [
            (
                info.path.removeprefix(self.locate("")),
                info.is_file,
                info.size or 0,
                info.mtime,
            )
            for info in existing
        ]


def repartition_entries(
    entries: DataFrame, key_columns: Sequence[str] = ("path",)
) -> DataFrame:
    """Repartition file entries by their count and total ``size`` before opening them."""
    entry_count, total_bytes = entries.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(entry_count, parallelism),
        total_bytes // TASK_BYTES,
        -(-entry_count // FILES_PER_TASK),
        1,
    )
    # Hash the key, or Spark could reuse an earlier shuffle with the same partition count and coalesce it to one partition.
    return entries.repartition(num_partitions, F.xxhash64(*key_columns))

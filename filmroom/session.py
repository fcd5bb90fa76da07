"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmroom.errors import StoreError
from filmroom.sources import folders

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("filmroom").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may fall back to a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise StoreError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="filmroom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path inside the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, using Parquet for compression and column pruning."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, prefix), codec)


class Scratch:
    """Like :func:`stored`, but with cleanup, so loops do not accumulate tables in the shared directory.

    A table is deleted when it is replaced or when the enclosing ``with`` block, if any, exits. DataFrames that still
    read from it will then fail. Only directories written by this instance are deleted.
    """

    def __init__(self, prefix: str) -> None:
        self._purpose = prefix
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._release(list(self._folders))

    def store(self, rows: DataFrame, replacing: Iterable[DataFrame] = ()) -> DataFrame:
        """Store ``rows`` and, on success, delete any tables in ``replacing`` that this instance wrote."""
        scratch_dir = new_scratch_path(rows.sparkSession, self._purpose)
        table = _write_and_read(rows, scratch_dir)
        self._folders[table] = scratch_dir
        self._release(replacing)
        return table

    def _release(self, tables: Iterable[DataFrame]) -> None:
        for table in tables:
            if scratch_dir := self._folders.pop(table, None):
                _delete_scratch_folder(table.sparkSession, scratch_dir)


@contextmanager
def stored_in_parts(rows: DataFrame, part: str) -> Iterator[Iterator[DataFrame]]:
    """Write ``rows`` to temporary storage, partitioned by the numeric SQL expression ``part``.

    Yield an iterator with one DataFrame per partition value, in ascending order. The files are deleted on exit.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(rows.sparkSession, "parts")
    rows.selectExpr("*", f"{part} AS part").repartition("part").write.partitionBy(
        "part"
    ).parquet(scratch_dir)
    try:
        yield map(
            spark.read.schema(rows.schema).parquet,
            folders.partitions(spark, scratch_dir, "part").values(),
        )
    finally:
        _delete_scratch_folder(spark, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from small local data, such as model parameters.

    The data is transferred through Arrow, so reading it does not start a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, since small sequential writes would underutilise the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def _write_and_read(
    rows: DataFrame, output_dir: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(output_dir, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def _delete_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a directory. Use only on paths from :func:`new_scratch_path` that this module wrote."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

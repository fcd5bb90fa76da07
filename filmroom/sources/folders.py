"""Hadoop file system helpers that work on any storage Spark can write to."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path, without scheme or host."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def file_system_uri(spark: SparkSession, location: str) -> str:
    """Return the URI (scheme and host) of the location's file system."""
    uri = _resolve_hadoop_path(spark, location)[0].getUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}/"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at this exact path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including scheme and host, so later jobs resolve it to the same location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in file_system.listStatus(path))
        if file_system.exists(path)
        else []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_numbered_paths(
    spark: SparkSession, folder: str, prefix: str
) -> tuple[list[str], str]:
    """Return the existing ``<folder>/<prefix>-<number>`` paths in order, and the next unused path."""
    name_parts = (name.partition("-") for name in list_child_names(spark, folder))
    numbers = sorted(
        int(number)
        for name_prefix, _, number in name_parts
        if name_prefix == prefix and number.isdigit()
    )
    *existing_paths, next_path = (
        f"{folder}/{prefix}-{number:05d}"
        for number in (*numbers, max(numbers, default=0) + 1)
    )
    return existing_paths, next_path


def partitions(spark: SparkSession, folder: str, column: str) -> dict[int, str]:
    """Return the existing ``<folder>/<column>=<number>`` partition paths, keyed by number in ascending order."""
    name_parts = (name.partition("=") for name in list_child_names(spark, folder))
    numbers = sorted(
        int(number)
        for name_prefix, _, number in name_parts
        if name_prefix == column and number.isdigit()
    )
    return {number: f"{folder}/{column}={number}" for number in numbers}


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a write using :func:`writer_with_success_marker` was committed in this folder."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the path exists and writes a ``_SUCCESS`` marker once all files are committed."""
    return df.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

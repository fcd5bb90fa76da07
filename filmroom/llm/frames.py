"""DataFrame helpers shared by the text operators."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmroom.llm import ragged

COPIES_PER_PIECE = 4096

_ROW_OVERHEAD = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, enough to make collisions negligible."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return a join key that distinguishes documents even when ids are null or shared by different texts."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless the user has configured a batch size.

    Each batch is held twice off-heap in the JVM and twice in Python. At Spark's default size, long texts would use
    over 100 MB per task of the executors' limited memory overhead.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model together with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def with_count_below(
    df: DataFrame,
    output_col: str,
    sorted_values: Column,
    value: Column,
    max_length: int,
) -> DataFrame:
    """Add the count of ``sorted_values`` (ascending, at most ``max_length``) below ``value``, using binary search."""
    df = df.withColumn(output_col, F.lit(0))
    count = F.col(output_col)
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        df = df.withColumn(
            output_col,
            F.when(
                F.get(sorted_values, count + step - 1) < value, count + step
            ).otherwise(count),
        )
    return df


def explode_counts(df: DataFrame) -> DataFrame:
    """Explode each row into one per ``copy`` in ``[end - count, end)``, in chunks partitioned by ``hash`` and start."""
    chunk_starts = F.sequence(
        F.col("end") - F.col("count"), F.col("end") - 1, F.lit(COPIES_PER_PIECE)
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.withColumn("first", F.explode(chunk_starts)).repartition(
        n_partitions, "hash", "first"
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + COPIES_PER_PIECE, "end") - 1
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop(
        "count", "end", "first"
    )


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    chunk_size: int,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``inputs`` as Arrow arrays.

    Inputs must be string, binary or array columns. To bound memory use, ``compute`` receives about ``chunk_size``
    bytes or elements at a time, or a single larger row. Existing columns with the same names are replaced.
    """
    output_schema = StructType.fromDDL(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in ragged.slice_by_budget(
                sum(map(_lengths, columns)) + _ROW_OVERHEAD, chunk_size
            ):
                yield pa.StructArray.from_arrays(
                    compute(*(column[chunk] for column in columns)), output_schema.names
                )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(evaluate, output_schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    arguments = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    computed = limit_arrow_batch_size(df).withColumn(temp_col, compute_udf(arguments))
    return computed.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


class _PickleByValue:
    """Wrapper that unpickles as the model. Broadcasts use plain pickle, which stores classes only by reference."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _lengths(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).cast(pa.int64()).to_numpy()

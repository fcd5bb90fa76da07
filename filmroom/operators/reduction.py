"""Sum model-sized arrays over a DataFrame. Model fitting accesses its samples only through these reductions."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.taskcontext import TaskContext

from filmroom.operators.sizing import source_bytes
from filmroom.session import stored

COLLECT_BYTES = 128 << 20
TASK_BYTES = 128 << 20
SLICE_VALUES = 1 << 19
_FAN_IN = 32
_TASKS_PER_CORE = 4
_MIN_TASKS = 64
_MAX_SHARDS = 1024

_PARTIALS_SCHEMA = pa.schema(
    {"key": pa.int32(), "start": pa.int64(), "task": pa.int32(), "total": pa.binary()}
)

BatchTermsFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
PartitionTermsFn = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]
]


def sum_arrays(
    df: DataFrame,
    terms: BatchTermsFn,
    result_size: int,
    num_tasks: int | None = None,
    force_merge: bool = False,
) -> dict[int, np.ndarray]:
    """Sum, by key, the flat arrays that ``terms`` yields for each Arrow batch of ``df``.

    Each task keeps one partial sum per key. The partial sums are tree-reduced on the executors until they
    fit in ``COLLECT_BYTES``; ``result_size`` is an upper bound on the result's element count. Long arrays are
    merged in slices, so every group fits in a task. Additions follow task order, so identical partitions give
    bitwise-identical results. Unless ``num_tasks`` is given, small partitions are coalesced, up to about
    ``TASK_BYTES`` per task. ``force_merge`` runs at least one merge level even if the partial sums already fit.
    """
    if num_tasks is None:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            max(
                _MIN_TASKS,
                _TASKS_PER_CORE * num_cores,
                source_bytes(df) // TASK_BYTES + 1,
            ),
            2**31 - 1,
        )
    return sum_partitions(
        df.coalesce(num_tasks),
        _to_partition_terms(terms),
        result_size,
        num_tasks,
        force_merge,
    )


def sum_partitions(
    df: DataFrame,
    terms: PartitionTermsFn,
    result_size: int,
    num_tasks: int,
    force_merge: bool = False,
) -> dict[int, np.ndarray]:
    """Like :func:`sum_arrays`, but ``terms`` receives a whole partition. ``df`` must have ``num_tasks`` partitions."""
    partials = _compute_partial_sums(df, terms, num_tasks)
    if force_merge:
        partials = _merge_partials(partials)
        num_tasks = math.ceil(num_tasks / _FAN_IN)
    while num_tasks > 1 and num_tasks * result_size * 8 > COLLECT_BYTES:
        partials = _merge_partials(partials)
        num_tasks = math.ceil(num_tasks / _FAN_IN)
    return _collect_totals(partials)


def sum_arrays_by_key(
    df: DataFrame,
    term_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_keys: int,
    values_per_key: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Like :func:`sum_arrays`, for totals too large to fit in one task together. Yields in ascending key order.

    Each row has a ``key`` below ``num_keys`` and is shuffled to a task that sums only that key, with up to
    ``values_per_key`` elements. As the input grows, each key is sharded across more tasks by ``row_no``. The sums
    are materialised, then collected in chunks of ``COLLECT_BYTES``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        max(num_cores, source_bytes(df) // TASK_BYTES) // num_keys + 1, _MAX_SHARDS
    )
    sharded_df = df.repartitionById(
        num_keys * num_shards,
        F.expr(f"int(key * {num_shards} + pmod(xxhash64(row_no), {num_shards}))"),
    )
    partials = _compute_partial_sums(
        sharded_df,
        _to_partition_terms(lambda batch: [(batch["key"][0].as_py(), term_fn(batch))]),
        num_shards,
    )
    while num_shards > 1:
        partials = _merge_partials(partials)
        num_shards = math.ceil(num_shards / _FAN_IN)
    sums_df = stored(partials, "sums")
    keys_per_chunk = max(1, COLLECT_BYTES // (8 * values_per_key))
    for first_key in range(0, num_keys, keys_per_chunk):
        yield from _collect_totals(
            sums_df.where(
                F.col("key").between(first_key, first_key + keys_per_chunk - 1)
            )
        ).items()


def sum_on_executors(partials: RDD, result_size: int) -> RDD:
    """Tree-reduce one ``(partition, arrays by key)`` pair per partition into a single-dict RDD for downstream stages.

    As in :func:`sum_arrays`, additions follow task order and each task processes at most about ``TASK_BYTES``.
    """
    num_tasks = partials.getNumPartitions()
    fan_in = max(2, min(_FAN_IN, TASK_BYTES // (8 * result_size)))

    def merge_partition(
        partition_id: int, task_sums: Iterable[tuple[int, dict]]
    ) -> Iterator[tuple[int, dict]]:
        yield partition_id, sum_terms_by_key(
            term
            for _, sums in sorted(task_sums, key=itemgetter(0))
            for term in sums.items()
        )

    while num_tasks > fan_in:
        num_tasks = math.ceil(num_tasks / fan_in)
        partials = partials.partitionBy(
            num_tasks, lambda task: task // fan_in
        ).mapPartitionsWithIndex(merge_partition)
    return partials.repartition(1).mapPartitionsWithIndex(merge_partition).values()


def _to_partition_terms(terms: BatchTermsFn) -> PartitionTermsFn:
    return lambda batches: (term for batch in batches for term in terms(batch))


def _compute_partial_sums(
    df: DataFrame, terms: PartitionTermsFn, tasks_per_key: int
) -> DataFrame:
    """Compute each task's partial sums, in slices. ``tasks_per_key`` is the number of tasks that sum the same keys."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() % tasks_per_key
        for key, total in sum_terms_by_key(terms(batches)).items():
            for start in range(0, len(total), SLICE_VALUES):
                yield _encode_partial(
                    key, start, task, total[start : start + SLICE_VALUES]
                )

    return df.mapInArrow(sum_batches, from_arrow_schema(_PARTIALS_SCHEMA))


def _merge_partials(partials: DataFrame) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        (((key, start), total),) = sum_terms_by_key(_decode_partials(group)).items()
        return pa.Table.from_batches(
            [_encode_partial(key, start, group["branch"][0].as_py(), total)]
        )

    branches_df = partials.withColumn("branch", F.expr(f"task div {_FAN_IN}"))
    return branches_df.groupBy("key", "start", "branch").applyInArrow(
        merge_group, from_arrow_schema(_PARTIALS_SCHEMA)
    )


def _collect_totals(partials: DataFrame) -> dict[int, np.ndarray]:
    slices_by_key = defaultdict(list)
    for (key, _), total in sorted(
        sum_terms_by_key(_decode_partials(partials.toArrow())).items()
    ):
        slices_by_key[key].append(total)
    return {key: np.concatenate(slices) for key, slices in slices_by_key.items()}


def sum_terms_by_key(terms: Iterable[tuple[Hashable, np.ndarray]]) -> dict:
    """Return the element-wise sum of the arrays for each key."""
    totals = {}
    for key, values in terms:
        if key in totals:
            totals[key] += values
        else:
            totals[key] = np.array(values, np.float64)
    return totals


def _encode_partial(
    key: int, start: int, task: int, total: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[key], [start], [task], [total.tobytes()]], schema=_PARTIALS_SCHEMA
    )


def _decode_partials(
    partials: pa.Table,
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    slice_keys = list(zip(partials["key"].to_pylist(), partials["start"].to_pylist()))
    totals = partials["total"]
    for row_index in np.argsort(partials["task"].to_numpy(), kind="stable").tolist():
        yield slice_keys[row_index], np.frombuffer(
            totals[row_index].as_buffer(), np.float64
        )

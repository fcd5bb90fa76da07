"""Train a linear head with any number of mini-batch SGD steps, computed in parallel rather than sequentially.

A momentum step is an affine map of the parameters and their velocity, and affine maps compose. Each epoch's batches
are therefore split into segments (the ``stretch`` column) of bounded size, and one job reduces each segment to a single
matrix. The executors multiply these into one matrix per epoch, which is all the driver needs to compute each epoch's
initial state. The executors then derive the initial state of every segment and replay all segments in parallel to log
each sample's prediction. Each matrix has roughly ``4 * width ** 2`` entries, so this suits heads with few features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from filmroom.functions.arrays import to_matrix
from filmroom.models.heads import FEATURE_WIDTH
from filmroom.operators.linear_fit import SGDConfig, Epoch
from filmroom.operators.sampling import (
    FIT_BATCH_SIZE,
    TRAIN,
    VAL,
    SplitRule,
    assign_epoch_batches,
    assign_split_positions,
)
from filmroom.operators.sizing import MEGABYTE
from filmroom.session import create_small_dataframe, stored

STRETCH_BYTES = 16 * MEGABYTE

_SEGMENT_KEY = ["epoch", "phase", "stretch"]
_SEGMENT_KEY_SCHEMA = "epoch int, phase string, stretch bigint"
_OUTPUT_SCHEMA = (
    "epoch int, row_no bigint, phase string, batch_no bigint, y double, pred double"
)


@dataclass(frozen=True)
class LoggedFitResult:
    """The final state of each epoch (``epochs``) and the prediction for every sample in each epoch (``outputs``)."""

    epochs: list[Epoch]
    outputs: DataFrame


def fit_with_reshuffling(
    samples: DataFrame,
    descent: SGDConfig = SGDConfig(),
    rule: SplitRule = SplitRule(),
    width: int = FEATURE_WIDTH,
) -> LoggedFitResult:
    """Fit ``samples(row_no, y, features)`` using the exact configured batch size (default 128), reshuffling every epoch.

    The output columns are ``epoch``, ``row_no``, ``phase``, ``batch_no``, ``y`` and ``pred``. For a training sample,
    ``pred`` is computed just before its batch's update. For a validation sample, it comes from the epoch's final head.
    """
    spark = samples.sparkSession
    batch_size = descent.batch_size or FIT_BATCH_SIZE
    side = 2 * (width + 1) + 1
    rows_per_segment = (
        max(1, STRETCH_BYTES // (8 * (width + 4) * batch_size)) * batch_size
    )
    indexed_df = stored(
        assign_split_positions(samples.select("row_no", "y", "features"), rule),
        "placed-samples",
    )
    segment_counts = {
        phase: -(-size // rows_per_segment)
        for phase, size in indexed_df.groupBy("split").count().collect()
    }
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        descent.epochs * (sum(segment_counts.values()) - len(segment_counts)) // 4,
    )
    batched_df = assign_epoch_batches(
        indexed_df, descent.epochs, rule.seed, batch_size
    ).selectExpr(
        "epoch",
        "split AS phase",
        f"row_idx div {rows_per_segment} AS stretch",
        "batch_no",
        "row_no",
        "y",
        "features",
    )

    def group_by_segment(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, *_SEGMENT_KEY).groupBy(*_SEGMENT_KEY)

    def compose_steps(segment: pa.Table) -> pa.Table:
        matrix, _ = _run_segment_steps(
            _sort_by_batch(segment), np.eye(side), descent, batch_size
        )
        return (
            segment.select(_SEGMENT_KEY)
            .slice(0, 1)
            .append_column("matrix", [[matrix.tobytes()]])
        )

    def replay_segment(segment: pa.Table, start_state: pa.Table) -> pa.Table:
        segment = _sort_by_batch(segment)
        _, preds = _run_segment_steps(
            segment,
            np.array(start_state["state"][0].as_py())[:, None],
            descent,
            batch_size,
        )
        return segment.select(
            ["epoch", "row_no", "phase", "batch_no", "y"]
        ).append_column("pred", [preds])

    composed_df = group_by_segment(
        batched_df.filter(F.col("phase") == TRAIN)
    ).applyInArrow(compose_steps, f"{_SEGMENT_KEY_SCHEMA}, matrix binary")
    matrices = (
        stored(composed_df, "stretches")
        .repartition("epoch")
        .sortWithinPartitions(*_SEGMENT_KEY)
    )
    states = [np.eye(side)[-1]]
    epoch_matrices = _multiply_epoch_matrices(matrices, side)
    for epoch in range(descent.epochs):
        states.append(
            epoch_matrices[epoch] @ states[-1] if epoch_matrices else states[-1]
        )
    end_states = list(enumerate(states[1:]))
    epochs = [
        Epoch(epoch, descent.rate_at(epoch), *state[:-1].reshape(2, 1, -1))
        for epoch, state in end_states
    ]
    num_val_segments = segment_counts.get(VAL, 0)
    val_start_states = create_small_dataframe(
        spark, end_states, "epoch int, state array<double>"
    ).selectExpr(
        "*",
        f"'{VAL}' AS phase",
        f"explode(slice(sequence(0L, {num_val_segments}L), 1, {num_val_segments})) AS stretch",
    )
    start_states = group_by_segment(
        _compute_segment_start_states(matrices, states).unionByName(val_start_states)
    )
    return LoggedFitResult(
        epochs,
        group_by_segment(batched_df)
        .cogroup(start_states)
        .applyInArrow(replay_segment, _OUTPUT_SCHEMA),
    )


def _multiply_epoch_matrices(matrices: DataFrame, side: int) -> dict[int, np.ndarray]:
    """Return the product of each epoch's ``side`` x ``side`` matrices, which must be sorted within one partition."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for epoch, segment_matrices in _group_matrices_by_epoch(batches, side):
            product = reduce(lambda acc, matrix: matrix @ acc, segment_matrices)
            yield pa.record_batch({"epoch": [epoch], "matrix": [product.tobytes()]})

    products = matrices.mapInArrow(
        multiply_partition, "epoch bigint, matrix binary"
    ).collect()
    return {
        epoch: np.frombuffer(matrix).reshape(side, side) for epoch, matrix in products
    }


def _compute_segment_start_states(
    matrices: DataFrame, epoch_start_states: list[np.ndarray]
) -> DataFrame:
    """Compute the initial ``state`` of every training segment from the initial state of its epoch."""

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for epoch, segment_matrices in _group_matrices_by_epoch(
            batches, len(epoch_start_states[0])
        ):
            state = epoch_start_states[epoch]
            for segment_index, matrix in enumerate(segment_matrices):
                key = {
                    "epoch": pa.array([epoch], pa.int32()),
                    "phase": [TRAIN],
                    "stretch": [segment_index],
                }
                yield pa.record_batch(key | {"state": [state]})
                state = matrix @ state

    return matrices.mapInArrow(
        propagate_states, f"{_SEGMENT_KEY_SCHEMA}, state array<double>"
    )


def _group_matrices_by_epoch(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["epoch"].to_pylist(), batch["matrix"])
    )
    for epoch, epoch_rows in groupby(rows, itemgetter(0)):
        yield epoch, (
            np.frombuffer(matrix.as_py()).reshape(side, side)
            for _, matrix in epoch_rows
        )


def _sort_by_batch(table: pa.Table) -> pa.Table:
    return table.sort_by([("batch_no", "ascending"), ("row_no", "ascending")])


def _run_segment_steps(
    segment: pa.Table, states: np.ndarray, descent: SGDConfig, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply a segment's SGD steps to each column of ``states`` (parameters, velocity and a constant).

    Returns the updated states and the predictions for the first column.
    """
    (parameters, velocity), constant = np.split(states[:-1], 2), states[-1]
    inputs = np.column_stack(
        [
            to_matrix(segment["features"].combine_chunks(), len(parameters) - 1),
            np.ones(len(segment)),
        ]
    )
    if segment["phase"][0].as_py() != TRAIN:
        return states, inputs @ parameters[:, 0]
    y = segment["y"].to_numpy()
    preds = np.empty(len(segment))
    learning_rate = descent.rate_at(segment["epoch"][0].as_py())
    for start in range(0, len(segment), batch_size):
        batch = slice(start, start + batch_size)
        outputs = inputs[batch] @ parameters
        preds[batch] = outputs[:, 0]
        gradient = (
            inputs[batch].T
            @ (outputs - np.outer(y[batch], constant))
            * (2 / len(outputs))
        )
        velocity = descent.momentum * velocity + gradient
        parameters = parameters - learning_rate * velocity
    return np.vstack([parameters, velocity, constant]), preds

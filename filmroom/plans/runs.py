"""Select and save model parameters from the snapshots of multiple training runs."""

from pyspark.sql import DataFrame

from filmroom.errors import ModelError
from filmroom.models.heads import FEATURE_WIDTH
from filmroom.operators import snapshots
from filmroom.operators.history import checkpoint_epochs
from filmroom.operators.snapshots import SNAPSHOT_KEY
from filmroom.session import materialise
from filmroom.sources.keyed_table import KeyedTable
from filmroom.sources.run_folder import RunFolder

_MAX_REPORTED_ERRORS = 20


class RunModels:
    """One final model per run, stored as one row per tensor."""

    def __init__(
        self, runs: DataFrame, folder: str, width: int = FEATURE_WIDTH
    ) -> None:
        self.table = KeyedTable(runs.sparkSession, folder, ["run_id"])
        self._runs = runs
        self._width = width

    def save_latest(self, params: DataFrame, overwrite: bool = False) -> None:
        """Save each run's latest valid snapshot. Fails if a run is already stored, unless ``overwrite`` is set."""
        latest_snapshots = snapshots.get_latest_snapshots(
            snapshots.get_valid_snapshots(params, self._runs, self._width)
        )
        self.table.insert(snapshots.to_tensor_rows(latest_snapshots), overwrite)

    def save_best(
        self, params: DataFrame, history: DataFrame, overwrite: bool = False
    ) -> DataFrame:
        """Save each run's most accurate epoch if its snapshot is valid, and return every run's outcome."""
        best_snapshots = materialise(
            snapshots.get_best_snapshots(params, self._runs, history, self._width)
        )
        restored = best_snapshots.filter("status = 'restored'").selectExpr(
            "run_id", "best_epoch AS epoch", "weights", "bias"
        )
        self.table.insert(snapshots.to_tensor_rows(restored), overwrite)
        return best_snapshots

    def load(self, run_id: int | None = None) -> DataFrame:
        """Load the tensors of one run or all runs. Raises ``ModelError`` naming those invalid for their run's head."""
        tensors = (
            self.table.read()
            if run_id is None
            else self.table.read().filter(f"run_id = {run_id:d}")
        )
        if run_id is not None and tensors.isEmpty():
            raise ModelError(f"run {run_id} has no stored model")
        invalid_tensors = snapshots.find_invalid_tensors(
            tensors, self._runs, self._width
        ).take(_MAX_REPORTED_ERRORS)
        if invalid_tensors:
            raise ModelError(
                "; ".join(
                    f"run {row.run_id}: {row.problem} {row.tensor_name}"
                    for row in sorted(invalid_tensors)
                )
            )
        return tensors


def validate_snapshots(
    params: DataFrame, runs: DataFrame, output: str, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return error counts per snapshot, and report invalid tensors and those of unknown runs in ``offending``."""
    invalid_tensors = snapshots.find_invalid_tensors(params, runs, width)
    RunFolder(params.sparkSession, output).report(
        "offending", invalid_tensors, "tensors would not load"
    )
    return snapshots.audit_snapshots(params, runs, width).drop(
        "condition_k", "weights", "bias"
    )


def write_checkpoints(
    params: DataFrame,
    runs: DataFrame,
    history: DataFrame,
    folder: str,
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Add the tensors of every improving epoch to the table in ``folder``, keyed by run and epoch.

    Returns all improving epochs; ``stored`` is false for those without a valid snapshot.
    """
    valid_snapshots = snapshots.get_valid_snapshots(params, runs, width).drop(
        "condition_k"
    )
    epochs = materialise(
        checkpoint_epochs(history, runs).join(valid_snapshots, SNAPSHOT_KEY, "left")
    )
    table = KeyedTable(params.sparkSession, folder, SNAPSHOT_KEY)
    table.upsert(
        snapshots.to_tensor_rows(table.unstored(epochs.filter("weights IS NOT NULL")))
    )
    return epochs.selectExpr(
        *SNAPSHOT_KEY, "run_stamp", "label", "weights IS NOT NULL AS stored"
    )

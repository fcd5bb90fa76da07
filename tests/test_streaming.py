"""Test that streams produce the same table as a single run despite micro-batching, failures and replays."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from filmroom.conditions import ALL, Target
from filmroom.session import create_small_dataframe
from filmroom.sources import stored_models
from filmroom.sources.keyed_table import AppendOnlyTable, KeyedTable
from filmroom.sources.tables import Tables
from filmroom.streaming import monitors, scoring
from filmroom.streaming.arrivals import DeliveryLedger
from tests.helpers import assert_same_rows, collect_rows


def assert_stream_recovers(
    spark, awkward_dir, tmp_path, monkeypatch, table_name, start_stream
) -> None:
    """Stream the table in three batches and assert recovery from a failure just after the second is written."""
    table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    source_dir = tmp_path / f"{table_name}.parquet"
    source_dir.mkdir()
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(self, df):
        original_upsert(self, df)
        raise ConnectionError("stopped")

    def process_batch(batch_index: int):
        pq.write_table(
            table.take(list(range(batch_index, len(table), 3))),
            source_dir / f"{batch_index}.parquet",
        )
        return start_stream(
            Tables(spark, str(tmp_path)).stream(table_name), str(tmp_path / "cut")
        ).result()

    process_batch(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        process_batch(1)
    expected_df = start_stream(
        Tables(spark, awkward_dir).stream(table_name), str(tmp_path / "whole")
    ).result()
    assert_same_rows(process_batch(2), collect_rows(expected_df))


@pytest.mark.parametrize(
    ("name", "follow"),
    [
        ("label_manifest", monitors.follow_label_means),
        ("epoch_scores", monitors.follow_epoch_metrics),
        ("run_history", monitors.follow_best_epochs),
    ],
)
def test_monitors_recover_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch, name, follow
):
    assert_stream_recovers(spark, awkward_dir, tmp_path, monkeypatch, name, follow)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ledger_deduplicates_rows_and_keeps_state_compact(spark, tmp_path):
    boundary_ids = [
        None,
        -(2**63),
        -65_537,
        -1,
        0,
        63,
        64,
        65_535,
        65_536,
        2**53 + 1,
        2**53 + 3,
        2**63 - 1,
    ]
    edge_rows = [
        (phase, sample_no, 10**i)
        for phase in ("val", None)
        for i, sample_no in enumerate(boundary_ids)
    ]
    dense_rows = [("train", sample_no, 1) for sample_no in range(70_000)]
    totals = {}
    for batch in (
        edge_rows[::2] * 3 + dense_rows[:40_000],
        edge_rows + dense_rows[30_000:],
        edge_rows[-2:],
    ):
        ledger = DeliveryLedger(
            spark, str(tmp_path), ["phase"], "sample_no", {"total": "value"}
        )
        batch_df = create_small_dataframe(
            spark, batch, "phase string, sample_no bigint, value bigint"
        ).repartition(3)
        totals |= dict(collect_rows(affected_df := ledger.enter(batch_df)))
    assert (
        totals == {"val": int("1" * 12), None: int("1" * 12), "train": 70_000}
        and affected_df.count() == 1
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < len(dense_rows) // 8
    )


def test_ledger_prunes_batch_partitions_by_run_id(spark, tmp_path):
    def ingest_batch(ledger, *rows):
        df = ledger.enter(
            create_small_dataframe(spark, rows, "run_id bigint, sample_no bigint")
        )
        return dict(collect_rows(df)), {
            int(re.search(r"batch_number=(\d+)", file)[1]) for file in df.inputFiles()
        }

    running, restarted = (
        DeliveryLedger(spark, str(tmp_path), ["run_id"], "sample_no", {"n": "1"})
        for _ in range(2)
    )
    assert ingest_batch(running, (1, 0), (None, 0)) == ({1: 1, None: 1}, {1})
    assert ingest_batch(running)[0] == {}
    assert ingest_batch(running, (2, 0)) == ({2: 1}, {3})
    assert ingest_batch(running, (2, 0), (2, 1)) == ({2: 2}, {3, 4})
    assert ingest_batch(restarted, (1, 0), (1, 5)) == ({1: 2}, {1, 5})
    assert ingest_batch(restarted, (None, 0), (None, 1)) == ({None: 2}, {1, 6})


def test_epoch_metrics_avoid_python_udfs_and_keep_correctness_check_enabled(
    spark, awkward, tmp_path, monkeypatch
):
    def append_spy(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        check_settings.add(
            df.sparkSession.conf.get(
                "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
            )
        )
        return original_append(table, df)

    plans = []
    check_settings = set()
    original_append = AppendOnlyTable.append
    monkeypatch.setattr(AppendOnlyTable, "append", append_spy)
    monitors.follow_epoch_metrics(
        awkward.stream("epoch_scores"), str(tmp_path)
    ).result()
    assert (
        len(plans) == 2
        and not re.search("Python|Arrow|Pandas", "".join(plans))
        and check_settings == {"true"}
    )


def test_image_scoring_recovers_after_failure(
    spark, awkward, awkward_dir, tmp_path, monkeypatch
):
    scorer = stored_models.load_image_scorer(awkward["model_params"], Target(ALL))

    def start_stream(files_df, output_dir):
        return scoring.stream_image_scores(files_df, scorer, output_dir)

    assert_stream_recovers(
        spark, awkward_dir, tmp_path, monkeypatch, "image_files", start_stream
    )
    assert (
        KeyedTable(spark, str(tmp_path / "cut/quarantine"), ["delivery_id"])
        .read()
        .count()
        == 9
    )

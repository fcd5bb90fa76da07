"""Test keyed tables, run folders, and manifest and submission file I/O. All file contents are synthetic."""

import pytest

from filmroom.conditions import CONDITIONS, title
from filmroom.errors import RejectedRowsError, SchemaError, StoreError
from filmroom.plans.manifests import ingest_csv, validate_manifest
from filmroom.session import create_small_dataframe
from filmroom.sources.keyed_table import KeyedTable
from filmroom.sources.manifests import ID_COLUMNS, LABEL_COLUMNS, read_lines
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import PredictionStore
from filmroom.sources.tables import read_id_manifest, read_label_manifest
from tests.helpers import assert_same_rows, get_file_mtimes, collect_rows

CONDITION_HEADERS = ",".join(map(title, CONDITIONS))


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "name string, value int")


@pytest.mark.parametrize("change", ["small", "broadcast", "huge"])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, request, monkeypatch, change
):
    if change != "small":
        request.getfixturevalue("as_if_large")
    if change == "huge":
        monkeypatch.setattr("filmroom.operators.sizing.BROADCAST_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.upsert(pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(pairs(spark, ("a", 5), ("c", 6), (None, 7)))
    table.upsert(pairs(spark, ("c", 8), ("c", 9)).select("value", "name"))
    reopened = KeyedTable(spark, str(tmp_path), ["name"])
    assert_same_rows(
        reopened.read(), [("a", 5), ("b", 3), ("c", 8), ("c", 9), (None, 7)]
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    failing_df = spark.range(1).selectExpr("'a' AS name", "int(1 div id) AS value")
    for expected in ([("a", 1)], [("a", 1), ("b", 2)]):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            table.upsert(failing_df)
        assert table.exists() == (len(expected) == 2)
        table.upsert(pairs(spark, expected[-1]))
        assert_same_rows(table.read(), expected)


def test_keyed_table_is_plain_parquet_and_upsert_preserves_existing_files(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.about.claim(source="made up")
    table.upsert(pairs(spark, ("a", 1), ("b", 1)))
    snapshot_df = table.read()
    original_mtimes = get_file_mtimes(tmp_path)
    for value in (2, 3, 4):
        table.upsert(pairs(spark, ("a", value)))
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        [("b", 1, 1), *(("a", value, value) for value in range(1, 5))],
    )
    assert_same_rows(table.read(), [("a", 4), ("b", 1)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 1)])


def test_run_reuses_completed_stages_and_ignores_partial_writes(spark, tmp_path):
    (tmp_path / "stage/attempt-00001").mkdir(parents=True)
    (tmp_path / "stage/attempt-00001/part-0.parquet").write_bytes(b"cut")
    RunFolder(spark, str(tmp_path)).claim(rate=1).table(
        "stage", lambda: pairs(spark, ("a", 1))
    )
    resumed_run = RunFolder(spark, str(tmp_path)).claim(rate=1)
    assert collect_rows(
        resumed_run.table("stage", lambda: pytest.fail("the stage ran again"))
    ) == [("a", 1)]
    with pytest.raises(StoreError, match="other settings"):
        RunFolder(spark, str(tmp_path)).claim(rate=2)


def test_strict_report_raises_on_every_run_with_rejected_rows(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    assert run.report("none", pairs(spark), "rows are odd", strict=True) == 0
    for _ in range(2):
        with pytest.raises(RejectedRowsError, match="1 rows are odd"):
            run.report("some", pairs(spark, ("a", 1)), "rows are odd", strict=True)


def test_score_sets_load_by_name_and_require_explicit_overwrite(
    spark, awkward, tmp_path
):
    store = PredictionStore(spark, str(tmp_path))
    store.save(awkward["saved_scores"])
    truncated_df = (
        awkward.score_sets("test", "all").orderBy("batch_no", "slot").limit(2)
    )
    with pytest.raises(StoreError, match="'test', 'all'"):
        store.save(truncated_df)
    store.save(truncated_df, overwrite=True)
    expected_counts = {("test", "all"): 2, ("solution", "all"): 25, ("", "a/b=007"): 3}
    assert {key: store.load(*key).count() for key in expected_counts} == expected_counts


def test_label_directory_preserves_row_order_across_input_splits(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "3000")
    lines = [f'{index},"train/{index},.png",{index % 3 - 1}' for index in range(900)]
    (tmp_path / "b.csv").write_text(
        "\n".join([f"Patient,Path,{CONDITION_HEADERS}", *lines[800:], '1,bad"quote'])
    )
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join([f"Patient,Path,{CONDITION_HEADERS}", *lines[:800], ""]).encode(
            "utf-8-sig"
        )
    )
    expected = [
        (index, index, f"train/{index},.png", index % 3 - 1.0, *[None] * 8)
        for index in range(900)
    ]
    assert_same_rows(read_label_manifest(spark, str(tmp_path)), expected)


def test_every_csv_file_is_ingested_or_quarantined(spark, tmp_path):
    names = [
        "a.csv",
        "B.CSV",
        "_c.csv",
        ".d.csv",
        "_e/f.csv",
        "10:30.csv",
        "_k=1/g.csv",
        "1:2/h.csv",
    ]
    for index, name in enumerate([*names, "empty.csv"]):
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(
            f"Id,Path\r\n{index},é\n" if name in names else ""
        )
    records_df = ingest_csv(
        read_lines(spark, f"{tmp_path}/in"), ID_COLUMNS, f"{tmp_path}/out"
    )
    expected = [
        (f"{tmp_path}/in/{name}", 2, index, "é") for index, name in enumerate(names)
    ]
    assert_same_rows(records_df.select("file_name", "line_no", "id", "path"), expected)
    quarantine_df = RunFolder(spark, f"{tmp_path}/out").read("quarantine")
    assert_same_rows(
        quarantine_df, [(f"{tmp_path}/in/empty.csv", 1, None, "empty_file")]
    )
    assert (
        read_id_manifest(spark, f"{tmp_path}/in/10:30.csv").first().id_list == "10:30"
    )


def test_id_list_name_is_derived_from_file_name(spark, tmp_path):
    (tmp_path / "late +1_ids.csv").write_text("Id,Path\n30,a\n10,b\n")
    ids_df = read_id_manifest(spark, str(tmp_path / "late +1_ids.csv"))
    assert_same_rows(ids_df, [(0, "late +1", 30, "a"), (1, "late +1", 10, "b")])


def test_manifest_with_missing_column_raises_schema_error(spark, awkward, tmp_path):
    missing_column_df = awkward["label_manifest"].drop("fracture")
    missing_column_df.write.parquet(str(tmp_path / "table"))
    (tmp_path / "labels.csv").write_text(f"{CONDITION_HEADERS}\n1\n")
    with pytest.raises(SchemaError, match="fracture"):
        read_label_manifest(spark, str(tmp_path / "table"))
    with pytest.raises(SchemaError, match="fracture"):
        validate_manifest(missing_column_df, str(tmp_path / "run"))
    with pytest.raises(SchemaError, match="missing_column: Path"):
        read_label_manifest(spark, str(tmp_path / "labels.csv"))


def test_rejected_lines_are_quarantined_and_extra_columns_pass_through(
    spark, awkward, tmp_path
):
    records_df = ingest_csv(
        awkward["manifest_lines"].filter("kind = 'labels'"),
        LABEL_COLUMNS,
        str(tmp_path),
    )
    assert records_df.filter("row_idx = 0").first().other == {"": "0", "Sex": "F"}
    reasons_df = (
        RunFolder(spark, str(tmp_path)).read("quarantine").groupBy("reason").count()
    )
    assert dict(collect_rows(reasons_df)) == {
        "bad_quoting": 4,
        "too_many_cells": 1,
        "missing_column: Path": 2,
        "bad_header": 2,
    }


def test_invalid_manifest_rows_are_written_with_rejection_reason(
    spark, awkward, tmp_path
):
    rows = [
        (1, 1, None, 2.0, *[None] * 8),
        (2, 1, "", *[0.0] * 8, float("inf")),
        (3, 1, "a", *[float("nan")] * 9),
    ]
    validate_manifest(
        create_small_dataframe(spark, rows, awkward["label_manifest"].schema),
        str(tmp_path),
    )
    rejected_df = (
        RunFolder(spark, str(tmp_path)).read("rejected").select("row_no", "reason")
    )
    assert_same_rows(
        rejected_df, [(1, "no_path,invalid_no_finding"), (2, "invalid_support_devices")]
    )

"""Tests for job outputs and rerun behaviour."""

from dataclasses import replace

import numpy as np
import pytest

from filmroom.conditions import ALL, Target, title
from filmroom.errors import (
    ModelError,
    RejectedRowsError,
    StoreError,
    SurplusScoresError,
)
from filmroom.models.base import ImageNetwork
from filmroom.operators.scores import attach_ids
from filmroom.plans import evaluation, runs, submissions
from filmroom.plans.samples import Archive
from filmroom.sources import stored_models
from filmroom.sources.keyed_table import KeyedTable
from filmroom.sources.run_folder import RunFolder
from tests.brute_force import BruteForce
from tests.helpers import (
    assert_same_rows,
    read_csv_files,
    get_file_mtimes,
    collect_rows,
)


@pytest.fixture
def counted(spark):
    """Return a nine-output network and an accumulator counting the images it scores."""
    image_count = spark.sparkContext.accumulator(0)

    def predict(batch):
        image_count.add(len(batch))
        return np.full((len(batch), 9), batch.mean())

    return ImageNetwork([], predict, 9), image_count


def test_submission_writes_header_ordered_rows_and_rejection_report(
    spark, awkward, tmp_path
):
    target = Target("pleural_effusion")
    ids_df = awkward.id_list("solution")
    network = stored_models.load_image_scorer(awkward["model_params"], target)
    archive = Archive(awkward["xray_images"])
    result = sorted(
        collect_rows(
            submissions.make_submission(ids_df, archive, network, target, str(tmp_path))
        )
    )
    run = RunFolder(spark, str(tmp_path))
    ((header, *lines),) = read_csv_files(run.location("submission"))
    assert header == "Id,Pleural Effusion"
    csv_rows = [line.split(",") for line in lines]
    assert [(int(a) if a else None, float(b) if b else None) for a, b in csv_rows] == [
        row[1:] for row in result
    ]
    assert sorted(row.row_no for row in run.read("rejected").collect()) == [
        row[0] for row in result if row[2] is None
    ]


def test_submission_writes_no_csv_on_model_mismatch_or_strict_rejection(
    awkward, counted, tmp_path
):
    inputs = (
        awkward.id_list("solution"),
        Archive(awkward["xray_images"], strict=True),
        counted[0],
    )
    with pytest.raises(ModelError, match="needs 1 outputs"):
        submissions.make_submission(*inputs, Target("fracture"), str(tmp_path))
    with pytest.raises(RejectedRowsError):
        submissions.make_submission(*inputs, Target(ALL), str(tmp_path))
    assert not list(tmp_path.rglob("*.csv"))


def test_rejects_more_scores_than_ids(awkward, tmp_path):
    ids_df = awkward.id_list("solution")
    oversized_scores_df = awkward.score_sets("solution", ALL)
    with pytest.raises(SurplusScoresError):
        submissions.submit_saved_scores(
            ids_df, oversized_scores_df, Target(ALL), str(tmp_path)
        )
    assert not list(tmp_path.rglob("*.csv"))
    with pytest.raises(Exception, match="solution/all is longer than its id list"):
        attach_ids(oversized_scores_df, ids_df, strict=True).count()
    assert (
        attach_ids(
            awkward.score_sets("test"), awkward["id_manifest"], strict=True
        ).count()
        == 21
    )


def test_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    def merge(table: str, output: str, *names: str):
        inputs = awkward.id_list("solution"), awkward.score_sets("solution", *names)
        return collect_rows(
            submissions.merge_submissions(
                *inputs, str(tmp_path / table), str(tmp_path / output)
            )
        )

    expected = merge("once", "1")
    merge("stepwise", "2", "pneumonia")
    assert_same_rows(merge("stepwise", "3", ALL, "fracture"), expected)
    assert_same_rows(merge("stepwise", "4", ALL), expected)
    assert len(list(tmp_path.glob("stepwise/batch_number=*"))) == 2


def test_merge_rejects_stale_submission_output(awkward, tmp_path):
    def merge(output: str, name: str):
        inputs = awkward.id_list("solution"), awkward.score_sets("solution", name)
        return collect_rows(
            submissions.merge_submissions(
                *inputs, f"{tmp_path}/table", f"{tmp_path}/{output}"
            )
        )

    first_result = merge("1", "pneumonia")
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(merge("1", "pneumonia"), first_result)
    with pytest.raises(StoreError, match="earlier merge"):
        merge("1", "fracture")
    assert get_file_mtimes(tmp_path) == mtimes_before
    merge("2", "fracture")
    with pytest.raises(StoreError, match="other settings"):
        merge("1", "pneumonia")


@pytest.mark.usefixtures("as_if_large", "saturated_filters")
def test_resume_scoring_skips_already_scored_rows(
    awkward, awkward_dir, counted, tmp_path
):
    network, image_count = counted
    brute = BruteForce(awkward_dir)
    inputs = (
        awkward.id_list("test"),
        awkward.score_sets("test", ALL),
        Archive(awkward["xray_images"]),
        network,
    )
    first_result = collect_rows(
        submissions.resume_scoring(
            *inputs, str(tmp_path / "table"), str(tmp_path / "1")
        )
    )
    assert_same_rows(
        submissions.resume_scoring(
            *inputs, str(tmp_path / "table"), str(tmp_path / "2")
        ),
        first_result,
    )
    assert image_count.value == len(
        {row["at"] for row in brute.ids("test")[6:]} & brute.images.keys()
    )


def test_resume_scoring_rejects_different_network_or_wrong_output_count(
    awkward, counted, tmp_path
):
    def resume(network, output):
        inputs = (
            awkward.id_list("test"),
            awkward.score_sets("test", ALL),
            Archive(awkward["xray_images"]),
            network,
        )
        submissions.resume_scoring(*inputs, f"{tmp_path}/table", f"{tmp_path}/{output}")

    with pytest.raises(ModelError, match="needs 9 outputs"):
        resume(replace(counted[0], outputs=1), "1")
    resume(counted[0], "1")
    with pytest.raises(StoreError, match="other network"):
        resume(replace(counted[0], fingerprint="another"), "2")


def test_reports_unmatched_ids_and_scores(spark, awkward, awkward_dir, tmp_path):
    def submit_and_read_unmatched(id_list: str, name: str):
        inputs = (
            awkward.id_list(id_list),
            awkward.score_sets(id_list, name),
            Target(name),
            f"{tmp_path}/{id_list}",
        )
        submissions.submit_saved_scores(*inputs, drop_surplus=True)
        return RunFolder(spark, f"{tmp_path}/{id_list}").read("unpaired")

    brute = BruteForce(awkward_dir)
    unscored = [
        (index, row["row_no"], row["id"], "no_score")
        for index, row in enumerate(brute.ids("test"))
    ][15:]
    assert_same_rows(submit_and_read_unmatched("test", "support_devices"), unscored)
    surplus = [
        (index, None, None, "no_id") for index in range(len(brute.ids("solution")), 25)
    ]
    assert_same_rows(submit_and_read_unmatched("solution", ALL), surplus)


@pytest.mark.usefixtures("saturated_filters")
def test_approx_model_error_scores_only_sampled_images_and_is_deterministic(
    awkward, counted, tmp_path
):
    network, image_count = counted
    inputs = awkward["label_manifest"], Archive(awkward["xray_images"]), network
    estimates = collect_rows(
        evaluation.approx_model_error(*inputs, str(tmp_path / "1"), size=1)
    )
    assert 1 <= image_count.value <= 8 and [row[2] for row in estimates] == [
        min(row[1], 1) for row in estimates
    ]
    assert_same_rows(
        evaluation.approx_model_error(*inputs, str(tmp_path / "2"), size=1), estimates
    )


def test_run_models_reject_overwrite_and_validate_on_load(awkward, tmp_path):
    store = runs.RunModels(awkward["training_runs"], str(tmp_path))
    store.save_latest(awkward["epoch_params"])
    with pytest.raises(StoreError):
        store.save_best(awkward["epoch_params"], awkward["run_history"])
    renamed_df = store.load(0).selectExpr(
        "* EXCEPT (tensor_name)", "replace(tensor_name, 'bias', 'shift') AS tensor_name"
    )
    store.table.upsert(renamed_df)
    assert store.load(1).count() == 2
    with pytest.raises(ModelError, match="run 8 has no stored model"):
        store.load(8)
    with pytest.raises(
        ModelError, match="run 0: missing fc.bias; run 0: unexpected fc.shift"
    ):
        store.load()


def test_snapshot_report_matches_audit_counts(spark, awkward, tmp_path):
    audit = runs.validate_snapshots(
        awkward["epoch_params"], awkward["training_runs"], str(tmp_path)
    ).toArrow()
    report = RunFolder(spark, str(tmp_path)).read("offending").collect()
    assert {row.run_id for row in report if row.problem == "unknown_run"} == {99}
    for problem in ("missing", "unexpected", "misshapen", "not_finite"):
        reported_rows = [
            row for row in report if row.problem == problem and row.run_id != 99
        ]
        assert len(reported_rows) == sum(audit[f"n_{problem}"].to_pylist()) > 0


def test_write_checkpoints_is_idempotent(spark, awkward, tmp_path):
    inputs = awkward["epoch_params"], awkward["training_runs"], awkward["run_history"]
    for _ in range(2):
        epochs_df = runs.write_checkpoints(*inputs, str(tmp_path))
    expected = collect_rows(epochs_df.filter("stored").drop("stored")) * 2
    stored_df = KeyedTable(spark, str(tmp_path), ["run_id", "epoch"]).read()
    assert_same_rows(
        stored_df.select("run_id", "epoch", "run_stamp", "label"), expected
    )
    assert spark.read.parquet(f"{tmp_path}/*/*").count() == len(expected) > 0

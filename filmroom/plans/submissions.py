"""Jobs that write a submission as CSV files to the ``submission`` stage of their output folder.

Each takes the rows of one id list and returns ``row_no``, ``id`` and one column per condition.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmroom.conditions import ALL, CONDITIONS, Target
from filmroom.errors import ModelError, StoreError, SurplusScoresError
from filmroom.models.base import ImageNetwork, Model
from filmroom.models.heads import FEATURE_WIDTH, Linear, linear_head, stack_heads
from filmroom.operators import scores as score_ops
from filmroom.operators.inference import score_head, score_images
from filmroom.operators.labels import label_mean
from filmroom.operators.links import IS_LINKED, attach_vectors, locate
from filmroom.operators.snapshots import (
    get_best_snapshot_per_condition,
    get_valid_snapshots,
)
from filmroom.plans.ranges import link_in_ranges
from filmroom.plans.samples import Archive, report_unlinked
from filmroom.session import materialise
from filmroom.sources.keyed_table import KeyedTable
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import load_models
from filmroom.sources.submissions import write_submission

SUBMISSION = "submission"


def make_submission(
    ids: DataFrame,
    archive: Archive,
    network: ImageNetwork,
    target: Target,
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Score the images for ``ids``, store the raw ``scores``, and report rows without a usable image in ``rejected``.

    A long id list is scored in ranges; rerun the job after an interruption to resume with the unfinished ranges.
    """
    _validate_output_count(network, target)
    run = RunFolder(ids.sparkSession, output).claim(
        target=target,
        layout=archive.layout,
        network=network.fingerprint,
        single_file=single_file,
    )
    scored = run.table("scores", lambda: _score_ids(run, ids, archive, network))
    report_unlinked(run, scored, archive.strict)
    return _write_submission(
        run, scored.select("row_no", "id", "scores"), target.conditions, single_file
    )


def submit_vectors(
    ids: DataFrame,
    vectors: DataFrame,
    head: Model,
    target: Target,
    output: str,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write a submission like :func:`make_submission`, but by scoring the stored vectors for ``ids`` with ``head``."""
    run = RunFolder(ids.sparkSession, output).claim(
        target=target, head=head.fingerprint, single_file=single_file
    )
    listings = ids.select("row_no", "id", "path")
    width = head.architecture.width
    scored = run.table(
        "scores", lambda: score_head(attach_vectors(listings, vectors, width), head)
    )
    report_unlinked(run, scored, strict)
    return _write_submission(
        run, scored.select("row_no", "id", "scores"), target.conditions, single_file
    )


def submit_saved_scores(
    ids: DataFrame,
    scores: DataFrame,
    target: Target,
    output: str,
    drop_surplus: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Join one saved score set to its ids by position, and report unmatched rows in ``unpaired``.

    Ids beyond the last score are dropped. Having more scores than ids means the scores belong to a different id list,
    so ``SurplusScoresError`` is raised before any submission is written, unless ``drop_surplus`` is set.
    """
    run = RunFolder(ids.sparkSession, output).claim(
        target=target, single_file=single_file
    )
    joined = run.table("pairs", lambda: score_ops.join_by_position(ids, scores, "full"))
    unmatched = joined.filter("row_no IS NULL OR scores IS NULL").selectExpr(
        "row_idx", "row_no", "id", "if(row_no IS NULL, 'no_id', 'no_score') AS reason"
    )
    unmatched_count = run.report("unpaired", unmatched, "ids or scores have no partner")
    if (
        unmatched_count
        and not drop_surplus
        and not unmatched.filter("row_no IS NULL").isEmpty()
    ):
        raise SurplusScoresError(
            f"there are more scores than ids; see {run.path}/unpaired"
        )
    matched = joined.filter("row_no IS NOT NULL AND scores IS NOT NULL").select(
        "row_no", "id", "scores"
    )
    return _write_submission(run, matched, target.conditions, single_file)


def merge_submissions(
    ids: DataFrame, scores: DataFrame, table_folder: str, output: str
) -> DataFrame:
    """Upsert score sets into the table in ``table_folder``, keyed by ``row_no``, and submit the full table.

    A single-condition set takes precedence over the nine-output set. Sets may arrive in any order, in one run or across
    several runs with separate ``output`` folders, and merging a set is idempotent. If ``output`` already holds a
    submission for a different version of the table, the job fails and nothing is merged.
    """
    run = RunFolder(ids.sparkSession, output)
    table = KeyedTable(run.spark, table_folder, ["row_no"])
    pivoted = score_ops.pivot_score_sets(scores, ids)
    changes = (
        materialise(score_ops.compute_score_upserts(pivoted, table.read()))
        if table.exists()
        else pivoted
    )
    if not table.exists() or not changes.isEmpty():
        if run.location(SUBMISSION):
            raise StoreError(
                f"{run.path} holds the submission of an earlier merge; give this one its own folder"
            )
        table.upsert(changes)
    run.claim(table=table.batches()[-1])
    return _write_submission(run, score_ops.coalesce_scores(table.read()))


def resume_scoring(
    ids: DataFrame,
    saved_scores: DataFrame,
    archive: Archive,
    network: ImageNetwork,
    table_folder: str,
    output: str,
) -> DataFrame:
    """Resume an interrupted nine-output scoring job from ``saved_scores``.

    The saved scores initialise the table in ``table_folder``, keyed by ``row_no``. Only ids missing from the table are
    scored, so failed ids are retried on every run. ``origin`` is ``saved``, ``scored`` or ``failed``. The job fails if
    ``network`` differs from the one the table was created with.
    """
    _validate_output_count(network, Target(ALL))
    run = RunFolder(ids.sparkSession, output).claim(
        table=table_folder, layout=archive.layout
    )
    table = KeyedTable(run.spark, table_folder, ["row_no"])
    table.about.claim("network", network=network.fingerprint)
    if not table.exists():
        matched = score_ops.join_by_position(ids, saved_scores, "inner")
        table.upsert(
            matched.selectExpr(
                "row_no", "id", "'saved' AS origin", "cast(scores AS array<double>)"
            )
        )
    scoring_results = run.table(
        "scores",
        lambda: _score_ids(run, table.unstored(ids), archive, network, exact=True),
    )
    report_unlinked(run, scoring_results, archive.strict)
    existing_rows = table.read()
    new_rows = table.unstored(scoring_results).selectExpr(
        "row_no", "id", f"if({IS_LINKED}, 'scored', 'failed') AS origin", "scores"
    )
    inserted_rows = table.upsert(new_rows.filter("origin = 'scored'"))
    return _write_submission(
        run,
        existing_rows.union(inserted_rows).union(new_rows.filter("origin = 'failed'")),
    )


def mean_baseline_submission(
    ids: DataFrame, manifest: DataFrame, output: str
) -> DataFrame:
    """Write a baseline submission that predicts each condition's mean label for every id."""
    means = [
        F.lit(row.mean_label).cast("double")
        for row in sorted(label_mean(manifest).collect())
    ]
    return _write_submission(
        RunFolder(ids.sparkSession, output),
        ids.select("row_no", "id", F.array(*means).alias("scores")),
    )


def best_models_submission(
    ids: DataFrame,
    vectors: DataFrame,
    params: DataFrame,
    runs: DataFrame,
    history: DataFrame,
    output: str,
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Score the vectors for ``ids`` with each condition's most accurate valid snapshot, as recorded in ``chosen``.

    Conditions without a valid snapshot get no scores.
    """
    run = RunFolder(ids.sparkSession, output)
    best_snapshots = run.table(
        "chosen",
        lambda: get_best_snapshot_per_condition(
            get_valid_snapshots(params, runs, width), history
        ),
    )

    def score_vectors() -> DataFrame:
        linked = attach_vectors(ids.select("row_no", "id", "path"), vectors, width)
        return score_head(
            linked, _combine_selected_heads(params, best_snapshots.collect(), width)
        )

    return _write_submission(
        run, run.table("scores", score_vectors).select("row_no", "id", "scores")
    )


def _combine_selected_heads(
    params: DataFrame, best_snapshots: list[Row], width: int
) -> Model:
    """Stack up to nine selected snapshots into one head, which outputs NaN for conditions without a snapshot."""
    heads = [linear_head(np.full((1, width), np.nan), np.full(1, np.nan))] * len(
        CONDITIONS
    )
    if best_snapshots:
        selected_params = params.filter(
            " OR ".join(
                f"run_id = {row.run_id} AND epoch = {row.epoch}"
                for row in best_snapshots
            )
        )
        with_model_id = selected_params.selectExpr("*", "string(run_id) AS model_id")
        models = load_models(
            with_model_id, {str(row.run_id): Linear(1, width) for row in best_snapshots}
        )
        for row in best_snapshots:
            heads[row.k] = models[str(row.run_id)]
    return stack_heads(heads)


def _validate_output_count(network: ImageNetwork, target: Target) -> None:
    if network.outputs != len(target.conditions):
        raise ModelError(
            f"{target.name} needs {len(target.conditions)} outputs, but the network has {network.outputs}"
        )


def _score_ids(
    run: RunFolder,
    ids: DataFrame,
    archive: Archive,
    network: ImageNetwork,
    exact: bool = False,
) -> DataFrame:
    listings = locate(ids.select("row_no", "id", "path"), archive.layout.ids).drop(
        "path"
    )
    return link_in_ranges(
        run,
        listings,
        archive.images,
        lambda images: score_images(images, network),
        exact,
    )


def _write_submission(
    run: RunFolder,
    scored: DataFrame,
    conditions: Sequence[str] = CONDITIONS,
    single_file: bool = False,
) -> DataFrame:
    submission = score_ops.name_outputs(scored, conditions)
    run.stage(
        SUBMISSION,
        lambda folder: write_submission(submission, folder, conditions, single_file),
    )
    return submission

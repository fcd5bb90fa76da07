"""Train a linear head on batches reshuffled every epoch, and store the per-sample predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import Target
from filmroom.models.base import ImageNetwork
from filmroom.operators.history import IS_VAL
from filmroom.operators.linear_fit import SGDConfig, Epoch
from filmroom.operators.metrics import is_hit
from filmroom.operators.sampling import SplitRule
from filmroom.operators.stepwise_fit import fit_with_reshuffling
from filmroom.plans.linear_training import model_store
from filmroom.plans.samples import Archive, build_feature_samples
from filmroom.sources.run_folder import RunFolder


def train_on_fresh_batches(
    manifest: DataFrame,
    archive: Archive,
    backbone: ImageNetwork,
    condition: str,
    output: str,
    descent: SGDConfig = SGDConfig(),
    split_rule: SplitRule = SplitRule(),
    run_id: int = 0,
) -> DataFrame:
    """Return one row per sample and epoch, with the prediction made during training and a ``selected`` epoch flag.

    Writes ``samples``, ``rejected``, ``epoch_scores`` (predictions tagged with ``run_id``, used for metrics) and
    ``history`` to ``output``. The head with the best validation accuracy (earliest on ties, falling back to the
    initial head) is saved in ``models``.
    """
    target = Target(condition)
    run = RunFolder(manifest.sparkSession, output).claim(
        target=target,
        layout=archive.layout,
        backbone=backbone.fingerprint,
        descent=descent,
        rule=split_rule,
        run_id=run_id,
    )
    samples = build_feature_samples(
        run, manifest, [target], archive, backbone
    ).withColumnRenamed(condition, "y")
    fit = fit_with_reshuffling(samples, descent, split_rule, backbone.outputs)
    epoch_scores = run.table(
        "epoch_scores", lambda: _to_epoch_scores(fit.outputs, run_id)
    )
    metric_exprs = (
        "count(*) AS samples",
        "avg(pow(pred - y, 2)) AS loss",
        f"avg(int({is_hit('pred - y')})) AS acc",
    )
    history = run.table(
        "history",
        lambda: epoch_scores.groupBy("epoch", "phase").agg(*map(F.expr, metric_exprs)),
    )

    best_row = (
        history.filter(f"{IS_VAL} AND acc > 0").orderBy(F.desc("acc"), "epoch").first()
    )
    selected_epoch = (
        fit.epochs[best_row.epoch]
        if best_row
        else Epoch.initial(target, backbone.outputs)
    )
    if not model_store(run).table.exists():
        model_store(run).save({condition: selected_epoch.head})
    selected_expr = f"epoch = {selected_epoch.number} AS selected"
    return epoch_scores.selectExpr(
        "epoch", "sample_no AS row_no", "phase", "batch_no", "y", "pred", selected_expr
    )


def _to_epoch_scores(predictions: DataFrame, run_id: int) -> DataFrame:
    """Convert predictions to the ``epoch_scores`` schema, also keeping ``y`` and ``pred`` at full precision."""
    return predictions.withColumnRenamed("row_no", "sample_no").selectExpr(
        f"{run_id:d}L AS run_id",
        "*",
        "convert_timezone('UTC', localtimestamp()) AS logged_at",
        "array(float(pred)) AS preds",
        "array(float(y)) AS targets",
    )

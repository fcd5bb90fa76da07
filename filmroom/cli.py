"""Run a job on a folder of tables."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from filmroom.conditions import ALL, CONDITIONS, Target
from filmroom.errors import FilmroomError
from filmroom.models.backbones import GridProjection, onnx_backbone
from filmroom.models.base import ImageNetwork
from filmroom.models.convnet import ConvNet
from filmroom.models.heads import FEATURE_WIDTH, DenseTanh, Linear
from filmroom.operators.labels import label_mean
from filmroom.operators.linear_fit import SGDConfig
from filmroom.operators.links import (
    ArchiveLayout,
    PathRule,
    broken_links,
    locate,
    infer_feature_width,
)
from filmroom.operators.optimisers import Adam
from filmroom.operators.sampling import FIT_BATCH_SIZE, SplitRule
from filmroom.plans import (
    archive,
    end_to_end,
    linear_training,
    manifests,
    network_training,
    submissions,
)
from filmroom.plans.cross_validation import LEARNING_RATES, cross_validate_heads
from filmroom.plans.dataset_import import import_dataset
from filmroom.plans.evaluation import evaluate_classifiers
from filmroom.plans.fine_tuning import fine_tune
from filmroom.plans.fresh_batches import train_on_fresh_batches
from filmroom.plans.journal import Attempt
from filmroom.plans.linear_training import TrainingConfig
from filmroom.plans.samples import Archive
from filmroom.plans.view_training import train_on_views
from filmroom.queries import catalogue
from filmroom.session import build_session
from filmroom.sources import stored_models
from filmroom.sources.folders import absolute_path
from filmroom.sources.image_files import ImageFolder
from filmroom.sources.manifests import ID_COLUMNS, LABEL_COLUMNS, read_lines
from filmroom.sources.run_folder import RunFolder
from filmroom.sources.stores import load_model, load_models
from filmroom.sources.tables import SCHEMAS, Tables, read_feature_table
from filmroom.streaming.scoring import stream_image_scores

Job = Callable[[Tables, Namespace], DataFrame]

_OPTIONS = {
    "output": {
        "required": True,
        "help": "folder for this run's results; give it again to continue after a stop",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on rows that would otherwise only be reported",
    },
    "archive-root": {
        "help": f"where the archive's paths start; defaults to --images, or else {ArchiveLayout().root}"
    },
    "images": {
        "help": "a folder tree of JPEG or PNG files to use as the archive instead of the table xray_images"
    },
    "name": {
        "required": True,
        "choices": sorted(catalogue()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "csv": {"required": True, "help": "a CSV file, or a folder of them"},
    "kind": {"choices": ["labels", "ids"], "default": "labels"},
    "files": {
        "help": "a folder tree of PNG files to use instead of the table image_files"
    },
    "into": {
        "required": True,
        "help": "folder of the table that is kept current across runs",
    },
    "buckets": {"type": int, "help": "defaults to one for about every half gigabyte"},
    "onnx": {
        "help": "a pretrained network with 512 outputs to use instead of the stored backbone"
    },
    "features": {
        "help": "output of extract-features, or table of refresh-features, to use instead of other inputs"
    },
    "width": {
        "type": int,
        "default": FEATURE_WIDTH,
        "help": "length of the vectors in the table image_features",
    },
    "labels": {
        "required": True,
        "help": "the label manifest: a CSV file, or a folder of them",
    },
    "ids": {"required": True, "help": "the id lists: a CSV file, or a folder of them"},
    "epoch": {
        "type": int,
        "help": "a saved epoch to use instead of the one of lowest validation loss",
    },
    "targets": {
        "nargs": "+",
        "choices": [ALL, *CONDITIONS],
        "default": list(CONDITIONS),
        "metavar": "TARGET",
    },
    "target": {"choices": [ALL, *CONDITIONS], "default": ALL, "metavar": "TARGET"},
    "condition": {
        "choices": CONDITIONS,
        "default": "pneumonia",
        "metavar": "CONDITION",
    },
    "epochs": {"type": int, "help": "defaults to the job's usual number"},
    "rate": {"type": float, "default": SGDConfig().rate},
    "rates": {
        "nargs": "+",
        "type": float,
        "default": LEARNING_RATES,
        "help": "the learning rates to choose from",
    },
    "folds": {"type": int, "default": 5},
    "seed": {"type": int, "default": SplitRule().seed},
    "select-by": {"choices": ["acc", "loss"], "default": "acc"},
    "batch-size": {
        "type": int,
        "default": Adam().batch_size,
        "help": "samples per step",
    },
    "replicas": {
        "type": int,
        "default": Adam().replicas,
        "help": "average at least so many fits after each epoch",
    },
    "time-limit": {
        "type": float,
        "help": "stop after the epoch in which so many seconds have passed",
    },
    "id-list": {"default": "solution"},
    "trained": {
        "help": "output folder of a training run whose model is used instead of the stored one"
    },
    "single-file": {
        "action": "store_true",
        "help": "write one CSV file instead of one per task",
    },
    "interval": {
        "help": "such as '1 minute'; without it, the stream stops once it has caught up"
    },
}
_IMAGE_OPTIONS = ("output", "strict", "images", "archive-root")
_VECTOR_OPTIONS = ("output", "strict", "features", "archive-root", "width")
_GRADIENT_DESCENT_OPTIONS = ("onnx", "epochs", "rate", "seed", "select-by")
_ADAM_OPTIONS = (
    "condition",
    "epochs",
    "rate",
    "seed",
    "batch-size",
    "replicas",
    "time-limit",
)
_INPUT_OPTIONS = (
    "job",
    "data",
    "table",
    "csv",
    "files",
    "images",
    "features",
    "onnx",
    "trained",
    "id_list",
)

_JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


@_register_job("label-mean")
def _label_mean(tables: Tables, _: Namespace) -> DataFrame:
    """Show the mean label for each condition."""
    return label_mean(tables["label_manifest"])


@_register_job("query", "output", "name")
def _query(tables: Tables, options: Namespace) -> DataFrame:
    """Run a predefined query on the tables in --data and save the result."""
    if options.table:
        raise FilmroomError("a ready-made query reads all its tables from --data")
    run_folder = RunFolder(tables.spark, options.output)
    return run_folder.table(
        options.name, lambda: catalogue()[options.name](tables.spark, options.data)
    )


@_register_job("read-csv", "output", "csv", "kind")
def _read_csv(tables: Tables, options: Namespace) -> DataFrame:
    """Parse CSV manifests into typed columns and quarantine malformed records."""
    columns = LABEL_COLUMNS if options.kind == "labels" else ID_COLUMNS
    return manifests.ingest_csv(
        read_lines(tables.spark, options.csv), columns, options.output
    )


@_register_job("import-dataset", "output", "strict", "labels", "images")
def _import_dataset(tables: Tables, options: Namespace) -> DataFrame:
    """Import a CSV manifest and its image files as tables; the output folder can then be used as --data."""
    inputs = options.labels, _get_image_folder(options), options.output
    return (
        import_dataset(tables.spark, *inputs, options.strict).groupBy("status").count()
    )


@_register_job("bucket-archive", "output", "buckets")
def _bucket_archive(tables: Tables, options: Namespace) -> DataFrame:
    """Bucket the archive by path so that joins avoid shuffling pixel data."""
    return archive.bucket_archive(
        tables["xray_images"], options.output, options.buckets
    ).select("path")


@_register_job("validate", *_IMAGE_OPTIONS)
def _validate(tables: Tables, options: Namespace) -> DataFrame:
    """Validate the labels and the links from both manifests to the archive."""
    manifest_df = tables["label_manifest"]
    source = _load_archive(tables, options)
    resolved_dfs = locate(manifest_df, source.layout.labels), locate(
        tables["id_manifest"], source.layout.ids
    )
    broken_df = broken_links(*resolved_dfs, _load_images(tables, options))
    RunFolder(tables.spark, options.output).report(
        "broken_links", broken_df, "links are broken", options.strict
    )
    return manifests.validate_manifest(manifest_df, options.output, options.strict)


@_register_job("upsert-images", "output", "into", "files")
def _upsert_images(tables: Tables, options: Namespace) -> DataFrame:
    """Upsert incoming files into an image table."""
    inputs = tables.location("xray_images"), _load_incoming_files(tables, options)
    return (
        archive.upsert_images(*inputs, options.into, options.output)
        .groupBy("outcome")
        .count()
    )


@_register_job("extract-features", "output", "strict", "images", "onnx")
def _extract_features(tables: Tables, options: Namespace) -> DataFrame:
    """Extract and save features for every image using a frozen backbone."""
    return archive.store_features(
        _load_images(tables, options),
        _load_backbone(tables, options),
        options.output,
        options.strict,
    )


@_register_job("refresh-features", "output", "into", "files", "onnx")
def _refresh_features(tables: Tables, options: Namespace) -> DataFrame:
    """Update a feature table from incoming files."""
    files_df = _load_incoming_files(tables, options)
    backbone = _load_backbone(tables, options)
    return archive.refresh_features(
        tables["xray_images"], files_df, backbone, options.into, options.output
    )


@_register_job("train", *_IMAGE_OPTIONS, *_GRADIENT_DESCENT_OPTIONS, "targets")
def _train(tables: Tables, options: Namespace) -> DataFrame:
    """Train a linear head on frozen image features for each target."""
    inputs = (
        tables["label_manifest"],
        _load_archive(tables, options),
        _load_backbone(tables, options),
    )
    targets = [Target(name) for name in options.targets]
    config = _build_training_config(options, 25, FIT_BATCH_SIZE)
    return linear_training.train_heads(*inputs, targets, options.output, config).filter(
        "selected"
    )


@_register_job(
    "train-views", *_IMAGE_OPTIONS, "onnx", "condition", "epochs", "rate", "seed"
)
def _train_views(tables: Tables, options: Namespace) -> DataFrame:
    """Train a linear head with data augmentation: original, flipped and dimmed views of the images."""
    inputs = (
        tables["label_manifest"],
        _load_archive(tables, options),
        _load_backbone(tables, options),
        options.condition,
    )
    return train_on_views(
        *inputs, options.output, *_build_descent_config(options)
    ).filter("selected")


@_register_job(
    "train-logged", *_IMAGE_OPTIONS, "onnx", "condition", "epochs", "rate", "seed"
)
def _train_logged(tables: Tables, options: Namespace) -> DataFrame:
    """Train a linear head on reshuffled batches of 128 and log its output for every sample and epoch."""
    inputs = (
        tables["label_manifest"],
        _load_archive(tables, options),
        _load_backbone(tables, options),
        options.condition,
    )
    return train_on_fresh_batches(
        *inputs, options.output, *_build_descent_config(options)
    ).filter("selected")


@_register_job(
    "fine-tune", *_IMAGE_OPTIONS, "condition", "epochs", "rate", "seed", "time-limit"
)
def _fine_tune(tables: Tables, options: Namespace) -> DataFrame:
    """Fine-tune the stored backbone with a new head."""
    backbone = load_model(tables["model_params"], "backbone", GridProjection())
    inputs = (
        tables["label_manifest"],
        _load_archive(tables, options),
        backbone,
        options.condition,
    )
    attempt = Attempt(time_limit_s=options.time_limit)
    return fine_tune(
        *inputs, options.output, *_build_descent_config(options), attempt
    ).filter("selected")


@_register_job("cross-validate", *_VECTOR_OPTIONS, "rates", "folds", "epochs", "seed")
def _cross_validate(tables: Tables, options: Namespace) -> DataFrame:
    """Tune each condition's learning rate with patient-grouped cross-validation and save its head."""
    manifest_df, features_df, head = _prepare_dense_inputs(
        tables,
        options,
        tables["label_manifest"],
        _build_archive_layout(tables, options).labels,
    )
    settings = (
        options.rates,
        options.folds,
        SGDConfig(options.epochs or SGDConfig.epochs),
        options.seed,
        head.width,
    )
    return cross_validate_heads(
        manifest_df, features_df, options.output, *settings, options.strict
    ).drop("weights", "bias")


@_register_job("evaluate", *_IMAGE_OPTIONS, "onnx", "trained")
def _evaluate(tables: Tables, options: Namespace) -> DataFrame:
    """Evaluate the nine single-condition heads as classifiers."""
    if options.trained:
        params, prefix = (
            linear_training.model_store(
                RunFolder(tables.spark, options.trained)
            ).table.read(),
            "",
        )
    else:
        params, prefix = tables["model_params"], "image_"
    backbone = _load_backbone(tables, options)
    heads = load_models(
        params,
        {prefix + condition: Linear(1, backbone.outputs) for condition in CONDITIONS},
    )
    inputs = (
        tables["label_manifest"],
        _load_archive(tables, options),
        backbone,
        dict(zip(CONDITIONS, heads.values())),
    )
    return evaluate_classifiers(*inputs, options.output)


@_register_job("train-dense", *_VECTOR_OPTIONS, *_ADAM_OPTIONS)
def _train_dense(tables: Tables, options: Namespace) -> DataFrame:
    """Train the dense tanh head on stored feature vectors."""
    manifest_df, features_df, head = _prepare_dense_inputs(
        tables,
        options,
        tables["label_manifest"],
        _build_archive_layout(tables, options).labels,
    )
    inputs = manifest_df, features_df, options.condition, options.output, head
    return network_training.train_dense(
        *inputs, **_build_adam_kwargs(options), strict=options.strict
    ).filter("saved")


@_register_job(
    "submit-dense",
    *_VECTOR_OPTIONS,
    "condition",
    "id-list",
    "trained",
    "epoch",
    "single-file",
)
def _submit_dense(tables: Tables, options: Namespace) -> DataFrame:
    """Score an id list with a checkpoint of the dense head."""
    ids_df, features_df, head = _prepare_dense_inputs(
        tables,
        options,
        tables.id_list(options.id_list),
        _build_archive_layout(tables, options).ids,
    )
    if options.trained:
        checkpoint = network_training.CheckpointedRun(
            RunFolder(tables.spark, options.trained), head
        ).load(options.epoch)
        if checkpoint.epoch is None:
            raise FilmroomError(f"{options.trained} has saved no checkpoint")
        model = checkpoint.model
    else:
        model = load_model(tables["model_params"], "feature_dense", head)
    inputs = ids_df, features_df, model, Target(options.condition), options.output
    return submissions.submit_vectors(*inputs, options.strict, options.single_file)


@_register_job(
    "submit", *_IMAGE_OPTIONS, "onnx", "target", "id-list", "trained", "single-file"
)
def _submit(tables: Tables, options: Namespace) -> DataFrame:
    """Score an id list with a frozen or fine-tuned backbone and a linear head."""
    target = Target(options.target)
    model_id = f"image_{options.target}"
    is_fine_tuned = False
    if options.trained:
        params = linear_training.model_store(
            RunFolder(tables.spark, options.trained)
        ).table.read()
        model_id = target.name
        is_fine_tuned = not params.filter("model_id = 'backbone'").isEmpty()
    else:
        params = tables["model_params"]
    backbone = (
        stored_models.backbone(params)
        if is_fine_tuned
        else _load_backbone(tables, options)
    )
    head = load_model(
        params, model_id, Linear(len(target.conditions), backbone.outputs)
    )
    return _score_id_list(tables, options, backbone.then(head), target)


@_register_job("submit-conv", *_IMAGE_OPTIONS, "condition", "id-list", "single-file")
def _submit_conv(tables: Tables, options: Namespace) -> DataFrame:
    """Score an id list with the stored convolutional network."""
    model = load_model(tables["model_params"], f"conv_{options.condition}", ConvNet())
    return _score_id_list(
        tables, options, ImageNetwork.of(model), Target(options.condition)
    )


@_register_job("rebuild", "output", "target", "id-list", "single-file")
def _rebuild_submission(tables: Tables, options: Namespace) -> DataFrame:
    """Write a submission from saved scores without rerunning inference."""
    ids_df = tables.id_list(options.id_list)
    saved_scores = tables.score_sets(options.id_list, options.target)
    target = Target(options.target)
    return submissions.submit_saved_scores(
        ids_df, saved_scores, target, options.output, single_file=options.single_file
    )


@_register_job(
    "train-and-submit", *_IMAGE_OPTIONS, *_GRADIENT_DESCENT_OPTIONS, "features"
)
def _train_and_submit(tables: Tables, options: Namespace) -> DataFrame:
    """Train the nine-output head and write a submission for every id list."""
    manifest_dfs = (tables["label_manifest"], tables["id_manifest"])
    config = _build_training_config(options, 2, None)
    if options.features:
        inputs = (
            *manifest_dfs,
            read_feature_table(tables.spark, options.features),
            options.output,
            _build_archive_layout(tables, options),
        )
        return end_to_end.train_and_submit_from_features(
            *inputs, config, options.strict
        )
    inputs = (
        *manifest_dfs,
        _load_archive(tables, options),
        _load_backbone(tables, options),
        options.output,
    )
    return end_to_end.train_and_submit(*inputs, config)


@_register_job(
    "from-files",
    "output",
    "strict",
    "labels",
    "ids",
    "images",
    *_GRADIENT_DESCENT_OPTIONS,
)
def _run_from_files(tables: Tables, options: Namespace) -> DataFrame:
    """Train a head per condition from CSV manifests and image files, then write a submission for every id list."""
    inputs = (
        options.labels,
        options.ids,
        _get_image_folder(options),
        _load_backbone(tables, options),
        options.output,
    )
    return end_to_end.train_and_submit_from_files(
        tables.spark, *inputs, _build_training_config(options, 25, None), options.strict
    )


@_register_job("follow-images", "output", "interval")
def _score_image_stream(tables: Tables, options: Namespace) -> DataFrame:
    """Score a stream of incoming image files."""
    network = stored_models.load_image_scorer(tables["model_params"], Target(ALL))
    return stream_image_scores(
        tables.stream("image_files"), network, options.output, options.interval
    ).result()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("filmroom").setLevel(logging.INFO)
    spark = build_session()
    try:
        if "output" in options:
            RunFolder(spark, options.output).claim(
                "inputs", **{name: vars(options).get(name) for name in _INPUT_OPTIONS}
            )
        _JOBS[options.job][0](
            Tables(spark, options.data, dict(options.table)), options
        ).show()
    except FilmroomError as error:
        raise SystemExit(f"filmroom: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmroom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--data", default=".", help="folder that holds each table as NAME.parquet"
        )
        command.add_argument(
            "--table",
            type=_parse_table_location,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a table kept elsewhere",
        )
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, where NAME is one of {', '.join(SCHEMAS)}"
        )
    return name, path


def _get_image_folder(options: Namespace) -> str:
    if not options.images:
        raise FilmroomError("--images must name the folder of image files")
    return options.images


def _load_images(tables: Tables, options: Namespace) -> DataFrame:
    return (
        ImageFolder(tables.spark, options.images).images()
        if options.images
        else tables["xray_images"]
    )


def _build_archive_layout(tables: Tables, options: Namespace) -> ArchiveLayout:
    folder = vars(options).get("images")
    default_root = (
        absolute_path(tables.spark, folder) if folder else ArchiveLayout().root
    )
    return ArchiveLayout(options.archive_root or default_root)


def _load_archive(tables: Tables, options: Namespace) -> Archive:
    images = (
        ImageFolder(tables.spark, options.images)
        if options.images
        else tables["xray_images"]
    )
    return Archive(images, _build_archive_layout(tables, options), options.strict)


def _load_incoming_files(tables: Tables, options: Namespace) -> DataFrame:
    return (
        ImageFolder(tables.spark, options.files).deliveries()
        if options.files
        else tables["image_files"]
    )


def _prepare_dense_inputs(
    tables: Tables, options: Namespace, manifest_df: DataFrame, path_rule: PathRule
) -> tuple[DataFrame, DataFrame, DenseTanh]:
    """Return the manifest keyed by the feature table's paths, the features, and a dense head of matching width."""
    if not options.features:
        return manifest_df, tables["image_features"], DenseTanh(options.width)
    features_df = read_feature_table(tables.spark, options.features)
    resolved_df = (
        locate(manifest_df, path_rule)
        .drop("path")
        .withColumnRenamed("archive_path", "path")
    )
    return resolved_df, features_df, DenseTanh(infer_feature_width(features_df))


def _build_descent_config(options: Namespace) -> tuple[SGDConfig, SplitRule]:
    return SGDConfig(options.epochs or SGDConfig.epochs, options.rate), SplitRule(
        seed=options.seed
    )


def _load_backbone(tables: Tables, options: Namespace) -> ImageNetwork:
    return (
        onnx_backbone(tables.spark, options.onnx)
        if options.onnx
        else stored_models.backbone(tables["model_params"])
    )


def _build_training_config(
    options: Namespace, default_epochs: int, batch_size: int | None
) -> TrainingConfig:
    sgd_config = SGDConfig(
        options.epochs or default_epochs, options.rate, batch_size=batch_size
    )
    return TrainingConfig(sgd_config, SplitRule(seed=options.seed), options.select_by)


def _build_adam_kwargs(options: Namespace) -> dict:
    batching_kwargs = {
        name: getattr(options, name) for name in ("batch_size", "seed", "replicas")
    }
    adam = Adam(options.epochs or Adam().epochs, options.rate, **batching_kwargs)
    return {
        "adam": adam,
        "rule": SplitRule(seed=options.seed),
        "attempt": Attempt(time_limit_s=options.time_limit),
    }


def _score_id_list(
    tables: Tables, options: Namespace, network: ImageNetwork, target: Target
) -> DataFrame:
    ids_df = tables.id_list(options.id_list)
    images = _load_archive(tables, options)
    return submissions.make_submission(
        ids_df, images, network, target, options.output, options.single_file
    )

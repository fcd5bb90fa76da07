"""End-to-end CLI tests, from CSV manifests and image files to a submission. All files are synthetic."""

import numpy as np
import pytest

from filmroom.cli import main
from filmroom.conditions import CONDITIONS, title
from filmroom.sources.tables import read_image_table
from tests.brute_force import BruteForce
from tests.helpers import read_csv_files, encode_png


def test_head_trained_from_csv_manifests_scores_id_list(spark, awkward_dir, tmp_path):
    records = [f"train/{i}.png,,,,,{(-1) ** i}" for i in range(20)]
    (tmp_path / "labels.csv").write_text(
        "\n".join([",".join(["Path", *map(title, CONDITIONS)]), *records])
    )
    (tmp_path / "solution_ids.csv").write_text(
        "Id,Path\n9,solution/own.png\n4,solution/gone.png\n"
    )
    data_args = [
        "--data",
        awkward_dir,
        "--table",
        f"label_manifest={tmp_path}/labels.csv",
    ]
    data_args += ["--table", f"id_manifest={tmp_path}/solution_ids.csv"]

    main(
        [
            "train",
            *data_args,
            "--output",
            f"{tmp_path}/run",
            "--targets",
            "pneumonia",
            "--select-by",
            "loss",
        ]
    )
    main(
        [
            "submit",
            *data_args,
            "--output",
            f"{tmp_path}/out",
            "--target",
            "pneumonia",
            "--trained",
            f"{tmp_path}/run",
        ]
    )
    ((header, scored, missing),) = read_csv_files(
        tmp_path / "out/submission/attempt-00001"
    )
    assert (header, missing) == ("Id,Pneumonia", "4,") and float(
        scored.removeprefix("9,")
    ) != 0
    with pytest.raises(SystemExit, match="other inputs"):
        main(["train", "--data", awkward_dir, "--output", f"{tmp_path}/run"])


def test_submit_scores_image_directory_directly(spark, awkward_dir, tmp_path):
    image = np.arange(20, dtype=np.uint8).reshape(4, 5, 1)
    (tmp_path / "xrays/test").mkdir(parents=True)
    (tmp_path / "xrays/test/a b.png").write_bytes(encode_png(image))
    (tmp_path / "test.csv").write_text("Id,Path\n1,test/a b.png\n")
    data_args = [
        "--data",
        awkward_dir,
        f"--images={tmp_path}/xrays",
        f"--table=id_manifest={tmp_path}/test.csv",
    ]
    main(
        ["submit", *data_args, "--id-list=test", "--strict", f"--output={tmp_path}/out"]
    )
    ((_, record),), reference = read_csv_files(
        tmp_path / "out/submission/attempt-00001"
    ), BruteForce(awkward_dir)
    expected = [1, *reference.scores("image_all", reference.backbone(image))]
    assert [float(cell) for cell in record.split(",")] == pytest.approx(expected)


def test_upsert_images_adds_files_to_archive(spark, awkward, awkward_dir, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/new.png").write_bytes(encode_png(np.ones((2, 3, 1), np.uint8)))
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("files", "into", "output")]
    main(["upsert-images", "--data", awkward_dir, *path_args])
    (inserted,) = (
        read_image_table(spark, f"{tmp_path}/into")
        .exceptAll(awkward["xray_images"])
        .collect()
    )
    assert (inserted.path, inserted.pixel_bytes) == (
        f"{tmp_path}/files/new.png",
        bytes([1] * 6),
    )


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        ("query --name best_epoch", "best_epoch"),
        ("validate", "broken_links"),
        ("read-csv --kind ids --csv {folder}/ids.csv", "records"),
        ("extract-features", "features"),
        ("refresh-features --into {folder}/out/table", "table"),
        ("train-dense --epochs 2", "checkpoints"),
        ("train-dense --epochs 2 --batch-size 8 --replicas 3", "checkpoints"),
        ("train-views --epochs 2", "models"),
        ("train-logged --epochs 2", "epoch_scores"),
        ("bucket-archive --buckets 2", "xray_images"),
        ("cross-validate --folds 2 --rates 0.01 --epochs 2", "predictions"),
        ("evaluate", "curves"),
        ("submit-conv --single-file", "submission"),
        ("rebuild --id-list test --target support_devices", "submission"),
        ("follow-images", "table"),
    ],
)
def test_each_command_writes_output(spark, awkward_dir, tmp_path, arguments, written):
    (tmp_path / "ids.csv").write_text("Id,Path\n1,a.png\n")
    main(
        [
            *arguments.format(folder=tmp_path).split(),
            "--data",
            awkward_dir,
            f"--output={tmp_path}/out",
        ]
    )
    assert list((tmp_path / "out" / written).rglob("_SUCCESS"))


@pytest.mark.parametrize(
    "commands",
    [
        [
            "extract-features",
            "train-dense --epochs 2 --features {0}",
            "submit-dense --features {0} --trained {1}",
        ],
        ["fine-tune --epochs 1", "submit --target pneumonia --trained {0}"],
    ],
)
def test_trained_network_scores_id_list_in_downstream_job(
    spark, awkward_dir, tmp_path, commands
):
    output_dirs = [tmp_path / str(i) for i in range(len(commands))]
    for command, output_dir in zip(commands, output_dirs):
        main(
            [
                *command.format(*output_dirs).split(),
                "--data",
                awkward_dir,
                f"--output={output_dir}",
            ]
        )
    ((header, *records),) = read_csv_files(output_dirs[-1] / "submission/attempt-00001")
    reference = BruteForce(awkward_dir)
    has_usable_image = [
        row["at"] in reference.images for row in reference.ids("solution")
    ]
    assert (
        header == "Id,Pneumonia"
        and [not record.endswith(",") for record in records] == has_usable_image
    )


def test_strict_mode_exits_with_message_on_unusable_images(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(SystemExit, match="5 images are unusable"):
        main(
            [
                "extract-features",
                "--strict",
                "--data",
                awkward_dir,
                f"--output={tmp_path}",
            ]
        )

"""Tests for model architectures, gradients and strict loading."""

import math
from datetime import datetime

import numpy as np
import pytest

from filmroom.errors import ModelError, StoreError
from filmroom.models.backbones import GridProjection, GridRegressor, onnx_backbone
from filmroom.models.convnet import ConvNet
from filmroom.models.heads import DenseTanh, Linear, linear_head, init_uniform
from filmroom.operators.inference import extract_features
from filmroom.plans.samples import Archive
from filmroom.queries.images import extract_pretrained_features
from filmroom.session import create_small_dataframe
from filmroom.sources.stores import ModelStore, load_model
from tests import brute_force
from tests.helpers import assert_same_rows


def assert_matches_finite_differences(architecture, inputs, forward) -> None:
    rng = np.random.default_rng(3)
    initial_tensors = init_uniform(architecture.shapes(), 1)
    tensors = {
        name: value + rng.normal(0, 0.05, value.shape)
        for name, value in initial_tensors.items()
    }
    y = rng.choice([-1.0, 1.0], len(inputs))
    gradient, _ = architecture.gradient(tensors, inputs, y)
    assert {
        name: value.shape for name, value in gradient.items()
    } == architecture.shapes()
    for name in tensors:
        delta = rng.normal(0, 1e-8, tensors[name].shape)
        perturbed = (tensors | {name: tensors[name] + sign * delta} for sign in (1, -1))
        loss_plus, loss_minus = (
            ((forward(model, inputs)[:, 0] - y) ** 2).sum() for model in perturbed
        )
        assert (gradient[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-3, abs=1e-14
        ), name


def test_dense_gradient_matches_finite_differences():
    inputs = np.random.default_rng(0).normal(size=(7, 5))
    assert_matches_finite_differences(DenseTanh(5, (8, 4)), inputs, brute_force.dense)


def test_fine_tuning_gradient_matches_finite_differences():
    architecture = GridRegressor(GridProjection(6, 2))
    assert_matches_finite_differences(
        architecture, np.random.default_rng(0).random((7, 4)), architecture.predict
    )


def test_wide_convnet_parameter_count():
    shapes = ConvNet(stem=16, channels=32, hidden=(1024, 64)).shapes()
    assert (
        sum(
            math.prod(shape)
            for name, shape in shapes.items()
            if ".running_" not in name
        )
        == 13_281_057
    )


def test_convnet_rejects_input_too_small_for_four_blocks():
    with pytest.raises(ValueError, match="97-pixel"):
        ConvNet(side=97)


def build_onnx_pooling_model(
    pool_op: str, batch_dim: int | str, **attributes: list[int]
) -> bytes:
    """Build an ONNX pooling model by encoding its protobuf fields directly.

    The model pools each channel separately, or pools the mean across channels if attributes are given.
    """

    def varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + varint(value >> 7)
        )

    def field(number: int, value: int | str | bytes) -> bytes:
        value = value.encode() if isinstance(value, str) else value
        if isinstance(value, int):
            return varint(number << 3) + varint(value)
        return varint(number << 3 | 2) + varint(len(value)) + value

    def encode_value_info(name: str, *dims: int | str) -> bytes:
        shape = b"".join(
            field(1, field(1 if isinstance(dim, int) else 2, dim)) for dim in dims
        )
        return field(1, name) + field(2, field(1, field(1, 1) + field(2, shape)))

    def encode_node(
        op_type: str, input_name: str, output_name: str, **attrs: list[int]
    ) -> bytes:
        entries = (
            field(1, name) + b"".join(field(8, item) for item in items)
            for name, items in attrs.items()
        )
        encoded_attrs = b"".join(field(5, entry + field(20, 7)) for entry in entries)
        return field(
            1,
            field(1, input_name)
            + field(2, output_name)
            + field(4, op_type)
            + encoded_attrs,
        )

    nodes = encode_node(pool_op, "x", "y")
    if attributes:
        nodes = encode_node("ReduceMean", "x", "grey", axes=[1]) + encode_node(
            pool_op, "grey", "y", **attributes
        )
    graph_io = field(11, encode_value_info("x", batch_dim, 3, "h", "w")) + field(
        12, encode_value_info("y", batch_dim, "c", "rows", "columns")
    )
    return (
        field(1, 8)
        + field(7, nodes + field(2, "g") + graph_io)
        + field(8, field(2, 13))
    )


def test_pretrained_network_scores_only_new_and_updated_images(
    spark, awkward, tmp_path, request
):
    model_path = tmp_path / "blocks.onnx"
    model_path.write_bytes(
        build_onnx_pooling_model(
            "AveragePool", "n", kernel_shape=[8, 16], strides=[8, 16]
        )
    )
    spark.conf.set("spark.filmroom.pretrainedFeatures", f"{tmp_path}/table")
    request.addfinalizer(lambda: spark.conf.unset("spark.filmroom.pretrainedFeatures"))

    def check_features(folder: str, **intensities: int) -> None:
        # Synthetic single-pixel images. Higher intensities get later timestamps.
        rows = [
            (path, 1, datetime(2000 + value, 1, 1), 1, 1, 1, bytes([value]))
            for path, value in intensities.items()
        ]
        data_dir = f"{tmp_path}/{folder}"
        create_small_dataframe(
            spark, rows, awkward["xray_images"].schema
        ).write.parquet(f"{data_dir}/xray_images.parquet")
        expected = [(path, [value / 255] * 512) for path, value in intensities.items()]
        assert_same_rows(
            extract_pretrained_features(spark, data_dir, str(model_path)),
            expected,
            1e-5,
        )

    check_features("before", kept=10, replaced=20, gone=30)
    check_features("after", kept=10, replaced=40, new=50)
    counts_df = spark.read.parquet(f"{tmp_path}/table").groupBy("path").count()
    assert_same_rows(counts_df, [("kept", 1), ("replaced", 2), ("gone", 1), ("new", 1)])


@pytest.mark.parametrize("batch", [1, "n"])
def test_onnx_backbone_runs_on_preprocessed_images(
    spark, awkward, awkward_dir, tmp_path, batch
):
    path = tmp_path / "means.onnx"
    path.write_bytes(build_onnx_pooling_model("GlobalAveragePool", batch))
    with pytest.raises(ModelError, match="3 values per image, not 512"):
        onnx_backbone(spark, str(path))
    features_df = extract_features(
        awkward["xray_images"], onnx_backbone(spark, str(path), outputs=3)
    ).filter("usable")
    images = brute_force.BruteForce(awkward_dir).images
    expected = [
        (name, brute_force.network_input(image).mean(axis=(1, 2)))
        for name, image in images.items()
    ]
    assert_same_rows(features_df.select("path", "features"), expected, 1e-3)


def test_load_model_reports_all_mismatched_tensors(awkward):
    params_df = awkward["model_params"]
    with pytest.raises(
        ModelError, match="missing fc.bias.*missing fc.weight.*unexpected mlp.0.bias"
    ):
        load_model(params_df, "feature_dense", Linear(9))
    with pytest.raises(
        ModelError, match=r"misshapen fc.bias, expected \[1\].*misshapen fc.weight"
    ):
        load_model(params_df, "image_all", Linear(1))
    with pytest.raises(ModelError, match="misshapen fc.weight"):
        load_model(
            params_df.selectExpr(
                "* EXCEPT (weights)", "slice(weights, 1, 9) AS weights"
            ),
            "image_all",
            Linear(9),
        )
    with pytest.raises(ModelError, match="repeated fc.bias"):
        load_model(params_df.union(params_df), "image_all", Linear(9))
    with pytest.raises(ModelError, match="unknown: missing"):
        load_model(params_df, "unknown", Linear(9))


def test_model_store_is_lossless_and_requires_explicit_overwrite(spark, tmp_path):
    first, second = (
        linear_head(np.full((1, 2), value), np.array([value]))
        for value in (1 / 3, math.pi)
    )
    ModelStore(spark, str(tmp_path)).save({"a": first, "b": first})
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(StoreError, match="already holds"):
        store.save({"a": second, "c": second})
    store.save({"a": second}, overwrite=True)
    assert [store.load(name, Linear(1, 2)).tensors["fc.bias"][0] for name in "ab"] == [
        math.pi,
        1 / 3,
    ]

"""Tests for image transforms, decoding, and jobs that return full tensors."""

import hypothesis
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from filmroom.functions.transforms import (
    AveragePool,
    Flip,
    Grayscale,
    Resize,
    apply_steps,
)
from filmroom.operators import images
from filmroom.plans.samples import Archive, augment_samples
from tests import brute_force
from tests.helpers import assert_same_rows

PROPERTY_TEST_SETTINGS = hypothesis.settings(
    deadline=None, database=None, derandomize=True
)


@st.composite
def pictures(draw, longest: int):
    shape = (
        draw(st.integers(1, longest)),
        draw(st.integers(1, longest)),
        draw(st.sampled_from([1, 3])),
    )
    intensities = draw(st.sampled_from([range(256), (0, 255), (254, 255)]))
    return (
        np.random.default_rng(draw(st.integers(0, 99)))
        .choice(intensities, shape)
        .astype(np.uint8)
    )


@pytest.fixture(scope="module")
def stored(awkward_dir):
    return brute_force.BruteForce(awkward_dir).images


def test_transforms_match_known_values():
    assert AveragePool(2, 2)(np.arange(25).reshape(1, 5, 5)).ravel() == pytest.approx(
        [6, 8, 16, 18]
    )
    assert Grayscale(1)(255 * np.eye(3, dtype=np.uint8)[:, None]).tolist() == [
        [[76, 150, 29]]
    ]
    assert Resize(1, 2)(np.array([[[0, 100, 200, 40]]])).tolist() == [[[71, 117]]]
    assert Resize(1, 4)(np.array([[[0, 100]]])).tolist() == [[[0, 25, 75, 100]]]


@PROPERTY_TEST_SETTINGS
@given(pictures(600), st.integers(1, 300), st.integers(1, 300))
def test_resize_and_average_pool_match_reference(image, height, width):
    planes = image.transpose(2, 0, 1)
    assert np.array_equal(
        Resize(height, width)(planes).transpose(1, 2, 0),
        brute_force.resize(image, height, width),
    )
    assert np.allclose(
        AveragePool(height, width)(planes[::-1]),
        brute_force.pool(image, height, width),
        0,
        1e-10,
    )


def test_resize_to_model_input_width_is_exact_for_all_source_widths():
    resize = Resize(8, 256)
    rng = np.random.default_rng(0)
    for width in range(1, 2001):
        image = rng.choice([0, 1, 254, 255], (8, width, 1)).astype(np.uint8)
        assert np.array_equal(
            resize(image.transpose(2, 0, 1))[0],
            brute_force.resize(image, 8, 256)[:, :, 0],
        )


@PROPERTY_TEST_SETTINGS
@given(pictures(20))
def test_double_flip_is_identity_and_grayscale_is_idempotent(image):
    planes = image.transpose(2, 0, 1)
    assert np.array_equal(apply_steps(planes, [Flip(), Flip()]), planes)
    assert np.array_equal(
        apply_steps(planes, [Grayscale(), Grayscale()]), Grayscale()(planes)
    )


@pytest.mark.parametrize("rows_per_batch", ["10000", "3"])
def test_preprocess_returns_full_tensors(awkward, stored, settings, rows_per_batch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    result = images.preprocess(awkward["xray_images"]).toArrow()
    assert_same_rows(
        result.select(["path", "height", "width", "channels"]),
        [(path, 256, 256, 3) for path in stored],
    )
    for path, pixels in zip(result["path"].to_pylist(), result["pixels"]):
        assert np.array_equal(
            pixels.values,
            brute_force.network_input(stored[path]).astype(np.float32).ravel(),
        )


def test_sliced_output_batches_preserve_row_keys(awkward, stored, monkeypatch):
    monkeypatch.setattr(images, "_SLICE_VALUES", 40)
    result_df = images.resize_bilinear(awkward["xray_images"], (3, 5)).select(
        "path", "height", "width", "pixel_bytes"
    )
    resized = {
        path: brute_force.resize(image, 3, 5).astype(np.uint8)
        for path, image in stored.items()
    }
    assert_same_rows(
        result_df, [(path, 3, 5, image.tobytes()) for path, image in resized.items()]
    )


def test_preprocess_accepts_any_callable_as_transform(awkward, stored):
    result_df = images.preprocess(
        awkward["xray_images"], [AveragePool(2, 3), lambda planes: planes - 1]
    )
    expected = [
        (path, brute_force.pool(image, 2, 3).ravel() - 1)
        for path, image in stored.items()
    ]
    assert_same_rows(result_df.select("path", "pixels"), expected, 1e-6)
    pooled_df = images.adaptive_avg_pool(awkward["xray_images"], (2, 3))
    assert_same_rows(
        pooled_df.select("path", "pixels"),
        [(path, pixels + 1) for path, pixels in expected],
        1e-6,
    )


def test_augment_samples_exposes_tensors(awkward, awkward_dir, tmp_path):
    brute = brute_force.BruteForce(awkward_dir)
    archive = Archive(awkward["xray_images"])
    tensors_df = augment_samples(
        awkward["label_manifest"], archive, "pneumonia", str(tmp_path), size=(2, 3)
    ).tensors
    expected = [
        (row_no, variant, split, y[0], 2, 3, len(view), view.ravel())
        for split, samples in zip(
            ("train", "val"),
            brute_force.split(brute.samples("pneumonia", brute.images)),
        )
        for row_no, image, y in samples
        for variant, view in brute_force.augmented_views(image, 2, 3).items()
    ]
    columns = (
        "row_no",
        "variant",
        "split",
        "y",
        "height",
        "width",
        "channels",
        "pixels",
    )
    assert_same_rows(tensors_df.select(*columns), expected, 1e-6)

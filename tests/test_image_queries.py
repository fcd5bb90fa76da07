"""Test image queries against brute-force reference implementations."""

from hashlib import md5

from filmroom.conditions import CONDITIONS
from filmroom.queries import images, streams
from tests import brute_force
from tests.brute_force import moments
from tests.helpers import assert_same_rows


def test_read_images(spark, data_dir, brute):
    expected = []
    for row in brute.table("image_files"):
        image = brute_force.decode_png(row["file_bytes"])
        decoded = (
            (False, None, None, None, None)
            if image is None
            else (True, *image.shape, image.tobytes())
        )
        expected.append((row["delivery_id"], row["path"], *decoded))
    assert_same_rows(images.read_images(spark, data_dir), expected)


def test_upsert_images(spark, data_dir, brute):
    merged = {}
    for row in brute.table("xray_images"):
        digest = (
            None if row["pixel_bytes"] is None else md5(row["pixel_bytes"]).hexdigest()
        )
        merged[row["path"]] = (
            "kept",
            None,
            row["height"],
            row["width"],
            row["channels"],
            digest,
        )
    for path, row in brute.accepted_deliveries.items():
        outcome = "updated" if path in merged else "inserted"
        merged[path] = (
            outcome,
            row["delivery_id"],
            *row["image"].shape,
            md5(row["image"].tobytes()).hexdigest(),
        )
    assert_same_rows(
        images.upsert_images(spark, data_dir),
        [(path, *row) for path, row in merged.items()],
    )


def test_resize_bilinear(spark, data_dir, brute):
    resized = (
        (path, brute_force.resize(image).astype("uint8"))
        for path, image in brute.images.items()
    )
    expected = [
        (path, image.shape[2], md5(image.tobytes()).hexdigest(), image.sum())
        for path, image in resized
    ]
    assert_same_rows(images.resize_bilinear(spark, data_dir), expected)


def test_adaptive_avg_pool(spark, data_dir, brute):
    expected = [
        (path, channel, *moments(plane))
        for path, image in brute.images.items()
        for channel, plane in enumerate(brute_force.pool(image))
    ]
    assert_same_rows(images.adaptive_avg_pool(spark, data_dir), expected)


def test_preprocess(spark, data_dir, brute):
    expected = [
        (path, *moments(brute_force.network_input(image)))
        for path, image in brute.images.items()
    ]
    assert_same_rows(images.preprocess(spark, data_dir), expected)


def test_augment(spark, data_dir, brute):
    expected = [
        (path, variant, image.shape[2], *moments(view))
        for path, image in brute.images.items()
        for variant, view in brute_force.augmented_views(image).items()
    ]
    assert_same_rows(images.augment(spark, data_dir), expected)


def test_augment_samples(spark, data_dir, brute):
    expected = [
        (row_no, variant, split, y[0], image.shape[2], *moments(view))
        for split, samples in zip(
            ("train", "val"),
            brute_force.split(brute.samples("cardiomegaly", brute.images)),
        )
        for row_no, image, y in samples
        for variant, view in brute_force.augmented_views(image).items()
    ]
    assert_same_rows(images.augment_samples(spark, data_dir), expected)


def test_extract_features(spark, data_dir, brute):
    assert_same_rows(images.extract_features(spark, data_dir), brute.features.items())


def test_refresh_features(spark, data_dir, brute):
    merged = {path: (False, features) for path, features in brute.features.items()}
    merged |= {
        path: (True, brute.backbone(row["image"]))
        for path, row in brute.accepted_deliveries.items()
    }
    assert_same_rows(
        images.refresh_features(spark, data_dir),
        [(path, *row) for path, row in merged.items()],
    )


def test_score_images(spark, data_dir, brute):
    expected = [
        (
            row["path"],
            *(
                brute.scores(f"image_{name}", brute.features.get(row["path"]))[0]
                for name in CONDITIONS
            ),
        )
        for row in brute.table("xray_images")
    ]
    assert_same_rows(images.score_images(spark, data_dir), expected)


def test_stream_score_images(spark, data_dir, brute):
    expected = [
        (
            path,
            row["delivery_id"],
            *brute.scores("image_all", brute.backbone(row["image"])),
        )
        for path, row in brute.newest_deliveries.items()
    ]
    assert_same_rows(streams.stream_score_images(spark, data_dir), expected)

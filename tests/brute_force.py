"""Naive reference implementations of the image and model computations. They share no code with the library."""

import hashlib
import math
import re
import struct
import zlib
from collections import defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from filmroom.conditions import CONDITIONS
from tests.helpers import png_predictor


class BruteForce:
    """Loads a folder of tables into memory and computes expected results for the queries."""

    def __init__(self, folder: str) -> None:
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def models(self) -> dict:
        models = defaultdict(dict)
        for row in self.table("model_params"):
            models[row["model_id"]][row["tensor_name"]] = np.array(
                row["weights"]
            ).reshape(row["shape"])
        return models

    @cached_property
    def images(self) -> dict:
        """Valid images keyed by path, in their stored layout: (row, column, channel), with BGR channel order."""
        images = {}
        for row in self.table("xray_images"):
            shape = (row["height"], row["width"], row["channels"])
            data = row["pixel_bytes"]
            if (
                None not in (*shape, data)
                and min(shape) > 0
                and shape[2] in (1, 3)
                and math.prod(shape) == len(data)
            ):
                images[row["path"]] = np.frombuffer(data, np.uint8).reshape(shape)
        return images

    @cached_property
    def features(self) -> dict:
        return {path: self.backbone(image) for path, image in self.images.items()}

    @cached_property
    def vectors(self) -> dict:
        rows = [
            row
            for row in self.table("image_features")
            if len(row["features"] or []) == 32
        ]
        return {
            row["path"]: np.array(row["features"])
            for row in rows
            if all(map(is_finite, row["features"]))
        }

    @cached_property
    def newest_deliveries(self) -> dict:
        """The latest readable delivery for each path, with its decoded ``image``."""
        sorted_rows = sorted(
            self.table("image_files"),
            key=lambda row: (row["modified_at"], row["delivery_id"]),
        )
        decoded_rows = [
            row | {"image": decode_png(row["file_bytes"])} for row in sorted_rows
        ]
        return {row["path"]: row for row in decoded_rows if row["image"] is not None}

    @cached_property
    def accepted_deliveries(self) -> dict:
        stored_mtimes = {
            row["path"]: row["modified_at"] for row in self.table("xray_images")
        }
        latest = self.newest_deliveries.items()
        return {
            path: row
            for path, row in latest
            if path not in stored_mtimes or row["modified_at"] > stored_mtimes[path]
        }

    def backbone(self, image: np.ndarray) -> np.ndarray:
        means = network_input(image).reshape(3, 8, 32, 8, 32).mean(axis=(2, 4))
        model = self.models["backbone"]
        return np.maximum(
            0, model["proj.bias"] + (model["proj.weight"] * means).sum(axis=(1, 2, 3))
        )

    def scores(self, model_id: str, features: np.ndarray | None) -> list:
        model = self.models[model_id]
        if features is None:
            return [None] * len(model["fc.bias"])
        return (model["fc.weight"] @ features + model["fc.bias"]).tolist()

    def ids(self, id_list: str | None = None) -> list[dict]:
        """Return the ID manifest rows sorted by ``row_no``, with the resolved archive path in ``at``."""
        rows = [
            row
            for row in self.table("id_manifest")
            if id_list in (None, row["id_list"])
        ]
        resolved_rows = [
            row | {"at": archive_path(row["path"], "/archive/", "solution")}
            for row in rows
        ]
        return sorted(resolved_rows, key=lambda row: row["row_no"])

    def samples(self, target: str, inputs: dict) -> list[tuple]:
        """Return (row_no, input, labels) for each sample of a target, sorted by digest."""
        samples = []
        for row in sorted(
            self.table("label_manifest"), key=lambda row: digest(row["row_no"])
        ):
            key = (
                row["path"]
                if inputs is self.vectors
                else archive_path(row["path"], "/archive/train/", "train")
            )
            labels = np.array(
                [row[name] for name in CONDITIONS if target in ("all", name)], float
            )
            if key in inputs and (target == "all" or not np.isnan(labels[0])):
                samples.append((row["row_no"], inputs[key], np.nan_to_num(labels)))
        return samples


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def digest(row_no: int) -> str:
    return hashlib.md5(f"42:{row_no}".encode()).hexdigest()


def split(samples: list) -> tuple[list, list]:
    return samples[: len(samples) * 9 // 10], samples[len(samples) * 9 // 10 :]


def archive_path(path: str | None, root: str, strip_chars: str) -> str | None:
    if path is None:
        return None
    return re.sub(
        "/+",
        "/",
        root + re.sub(f"(?s)^(?=.*(solution|train))[{strip_chars}]*", "", path),
    )


def decode_png(data: bytes | None) -> np.ndarray | None:
    if len(data or b"") < 29 or data[1:4] != b"PNG":
        return None
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", data[16:29]
    )
    if (depth, interlace) != (8, 0) or colour_type not in (0, 2):
        return None
    idat = b""
    rest = data[8:]
    channels = 1 + colour_type
    while rest:
        length = int.from_bytes(rest[:4])
        idat = idat + (rest[8 : 8 + length] if rest[4:8] == b"IDAT" else b"")
        rest = rest[length + 12 :]
    try:
        raw = iter(zlib.decompress(idat))
    except zlib.error:
        return None
    rows = [[0] * (width + 1) * channels]
    for _ in range(height):
        filter_type = next(raw)
        prev_row = rows[-1]
        curr_row = [0] * channels
        for i in range(width * channels):
            curr_row.append(
                (
                    next(raw)
                    + png_predictor(
                        filter_type, curr_row[i], prev_row[i + channels], prev_row[i]
                    )
                )
                % 256
            )
        rows.append(curr_row)
    return np.array(rows, np.uint8).reshape(height + 1, width + 1, channels)[
        1:, 1:, ::-1
    ]


def grey(image: np.ndarray) -> np.ndarray:
    return (
        image.astype(int)
        if image.shape[2] == 1
        else (image.astype(int) @ [[114], [587], [299]] + 500) // 1000
    )


def resize(image: np.ndarray, height: int = 256, width: int = 256) -> np.ndarray:
    """Resize bilinearly using integer values, which doubles represent exactly at these sizes."""
    for axis, size in ((1, width), (0, height)):
        n = image.shape[axis]
        j, i = np.ogrid[:n, :size]
        weights = np.maximum(
            0, 2 * max(n, size) - abs(size * (2 * j + 1) - n * (2 * i + 1))
        )
        sums = np.tensordot(
            image.astype(float), weights.astype(float), (axis, 0)
        ).astype(np.int64)
        image = np.moveaxis(
            (2 * sums + weights.sum(axis=0)) // (2 * weights.sum(axis=0)), -1, axis
        )
    return image


def pool(image: np.ndarray, height: int = 256, width: int = 256) -> np.ndarray:
    """Apply adaptive average pooling using a summed-area table. The output is channels-first RGB."""
    sums = np.pad(
        image.astype(np.int64).cumsum(0).cumsum(1), ((1, 0), (1, 0), (0, 0))
    ).transpose(2, 0, 1)[::-1]
    (top, bottom), (left, right) = (
        (np.arange(size) * n // size, -(-np.arange(1, size + 1) * n // size))
        for n, size in zip(image.shape, (height, width))
    )
    band_sums = sums[:, bottom] - sums[:, top]
    return (band_sums[:, :, right] - band_sums[:, :, left]) / np.outer(
        bottom - top, right - left
    )


def network_input(image: np.ndarray) -> np.ndarray:
    return np.stack([resize(grey(image))[:, :, 0] / 255] * 3)


def augmented_views(image: np.ndarray, *size: int) -> dict:
    flipped = pool(image[:, ::-1], *size)
    return {"plain": pool(image, *size), "flipped": flipped, "dull": flipped / 2}


def moments(tensor: np.ndarray) -> tuple:
    row, column = np.ogrid[1 : tensor.shape[-2] + 1, 1 : tensor.shape[-1] + 1]
    return (
        tensor.sum(),
        (tensor**2).sum(),
        (tensor * row).sum(),
        (tensor * column).sum(),
    )


def dense(model: dict, x: np.ndarray) -> np.ndarray:
    x = np.maximum(0, x @ model["mlp.0.weight"].T + model["mlp.0.bias"])
    x = np.maximum(0, x @ model["mlp.2.weight"].T + model["mlp.2.bias"])
    return np.tanh(x @ model["mlp.4.weight"].T + model["mlp.4.bias"])


def conv_network(model: dict, x: np.ndarray) -> np.ndarray:
    """Return the scores for an image batch of shape (batch, 1, height, width)."""

    def convolve(x, layer):
        kernel = model[f"{layer}.weight"]
        windows = np.lib.stride_tricks.sliding_window_view(
            x, kernel.shape[2:], axis=(2, 3)
        )
        return (
            np.einsum("ncrxij,ocij->norx", windows, kernel, optimize=True)
            + model[f"{layer}.bias"][:, None, None]
        )

    x = convolve(x, "input")
    for block in range(1, 5):
        for stage in range(1, 4):
            x = convolve(x, f"block{block}.conv{stage}")
            norm_params = ("running_mean", "running_var", "weight", "bias")
            mean, variance, weight, bias = (
                model[f"block{block}.norm{stage}.{name}"][:, None, None]
                for name in norm_params
            )
            x = (x - mean) / np.sqrt(variance + 0.00001) * weight + bias
        x = np.maximum(x, 0)
        if block < 4:
            half = x.shape[2] // 2
            x = (
                x[:, :, : 2 * half, : 2 * half]
                .reshape(*x.shape[:2], half, 2, half, 2)
                .max(axis=(3, 5))
            )
    return dense(model, x.reshape(len(x), -1))


def hash_batches(samples: list) -> list[list]:
    buckets = [int(digest(row_no)[:8], 16) % 36 for row_no, _, _ in samples]
    return [
        [sample for sample, bucket in zip(samples, buckets) if bucket == batch_id]
        for batch_id in sorted(set(buckets))
    ]


def sequential_batches(samples: list) -> list[list]:
    batch_size = max(128, math.ceil(len(samples) / 36))
    return [
        samples[start : start + batch_size]
        for start in range(0, len(samples), batch_size)
    ]


def matrices(samples: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([x for _, x, _ in samples]), np.array([y for _, _, y in samples])


def run_sgd(
    batches: list[list],
    num_outputs: int,
    epochs: int,
    by_size: bool = False,
    width: int = 32,
) -> list[tuple]:
    """Return (learning rate, weights, bias) after each epoch. ``by_size`` divides by the mean, not actual, batch size."""
    weights = np.zeros((num_outputs, width))
    bias = np.zeros(num_outputs)
    weight_velocity = 0
    bias_velocity = 0
    history = []
    for epoch in range(epochs):
        lr = 0.001 * 0.1 ** (epoch // 7)
        for x, y in map(matrices, batches):
            batch_size = sum(map(len, batches)) / len(batches) if by_size else len(y)
            grad = 2 * (x @ weights.T + bias - y) / (batch_size * num_outputs)
            weight_velocity = 0.9 * weight_velocity + grad.T @ x
            bias_velocity = 0.9 * bias_velocity + grad.sum(axis=0)
            weights = weights - lr * weight_velocity
            bias = bias - lr * bias_velocity
        history.append((lr, weights, bias))
    return history


def evaluate(
    samples: list, weights: np.ndarray, bias: np.ndarray, outputs=slice(None)
) -> tuple:
    """Return (loss, accuracy), or (None, None) if there are no samples."""
    if not samples:
        return None, None
    x, y = matrices(samples)
    errors = (x @ weights.T + bias - y)[:, outputs]
    return (errors**2).mean(), (abs(errors) < 0.02).mean()


def least_squares_loss(samples: list) -> float:
    x, y = matrices(samples)
    x = np.column_stack([x, np.ones(len(x))])
    return ((x @ np.linalg.lstsq(x, y)[0] - y) ** 2).mean()


def earliest_best_epoch(accuracies: list) -> int:
    return accuracies.index(max(accuracies)) if any(accuracies) else -1


def fit_best_head(
    samples: list, num_outputs: int, epochs: int, width: int = 32
) -> tuple:
    """Return (epoch, weights, bias) of the head with the best validation accuracy, falling back to an all-zero head."""
    train, val = split(samples)
    heads = [
        head
        for _, *head in run_sgd(hash_batches(train), num_outputs, epochs, width=width)
    ]
    epoch = earliest_best_epoch([evaluate(val, *head)[1] for head in heads])
    return epoch, *(
        heads[epoch]
        if epoch >= 0
        else (np.zeros((num_outputs, width)), np.zeros(num_outputs))
    )


def fine_tune(backbone: dict, batches: list[list], epochs: int) -> list[list]:
    """Return [proj_weight, proj_bias, weights, bias] after each epoch. Each sample's input is 192 grid means."""
    params = [
        backbone["proj.weight"].reshape(32, -1),
        backbone["proj.bias"],
        np.zeros((1, 32)),
        np.zeros(1),
    ]
    velocities, history = [0] * 4, []
    for epoch in range(epochs):
        for x, y in map(matrices, batches):
            proj_weight, proj_bias, weights, bias = params
            hidden = np.maximum(0, x @ proj_weight.T + proj_bias)
            grad_out = 2 * (hidden @ weights.T + bias - y) / len(y)
            grad_hidden = grad_out @ weights * (hidden > 0)
            gradients = (
                grad_hidden.T @ x,
                grad_hidden.sum(axis=0),
                grad_out.T @ hidden,
                grad_out.sum(axis=0),
            )
            velocities = [
                0.9 * velocity + gradient
                for velocity, gradient in zip(velocities, gradients)
            ]
            params = [
                param - 0.001 * 0.1 ** (epoch // 7) * velocity
                for param, velocity in zip(params, velocities)
            ]
        history.append(params)
    return history


def adam_losses(model: dict, samples: list, steps: int) -> list[float]:
    """Return the dense head's initial loss and its loss after each full-batch Adam step."""
    x, y = matrices(samples)
    model = dict(model)
    first_moment = defaultdict(float)
    second_moment = defaultdict(float)
    losses = []
    for step in range(1, steps + 2):
        hidden1 = np.maximum(0, x @ model["mlp.0.weight"].T + model["mlp.0.bias"])
        hidden2 = np.maximum(0, hidden1 @ model["mlp.2.weight"].T + model["mlp.2.bias"])
        out = dense(model, x)
        losses.append(((out - y) ** 2).mean())
        grad_out = 2 * (out - y) * (1 - out**2) / len(y)
        grad_hidden2 = grad_out @ model["mlp.4.weight"] * (hidden2 > 0)
        grad_hidden1 = grad_hidden2 @ model["mlp.2.weight"] * (hidden1 > 0)
        for layer, delta, inputs in (
            ("mlp.4", grad_out, hidden2),
            ("mlp.2", grad_hidden2, hidden1),
            ("mlp.0", grad_hidden1, x),
        ):
            for name, gradient in (
                (f"{layer}.weight", delta.T @ inputs),
                (f"{layer}.bias", delta.sum(axis=0)),
            ):
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                denom = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                model[name] = (
                    model[name] - 0.001 * first_moment[name] / (1 - 0.9**step) / denom
                )
    return losses

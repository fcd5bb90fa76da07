"""Four-block convolutional network that scores a single condition from raw pixels.

Activations use an (image, row, channel, column) layout. Adjacent rows and all their channels then form
one contiguous matrix, so a convolution is a matrix multiplication over zero-copy windows.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from filmroom.functions.transforms import INPUT_SIDE, AveragePool, Grayscale, Step
from filmroom.models.base import Shapes, Tensors
from filmroom.models.heads import DenseTanh

_BLOCKS = (1, 2, 3, 4)
_STAGES = (1, 2, 3)
_FIRST_WEIGHT = "block1.conv1.weight"
_FIRST_BIAS = "block1.conv1.bias"
_NORM_EPSILON = 1e-5
_NORM_PARTS = ("weight", "bias", "running_mean", "running_var")


@dataclass(frozen=True)
class ConvNet:
    """A 1x1 convolution, four blocks and a dense tanh head, for single-channel grayscale input in [0, 255].

    Each block has three unpadded 3x3 convolutions with batch normalisation, followed by one ReLU. All blocks
    except the last end with 2x2 max pooling. The defaults match the stored ``conv_pneumonia`` model; the
    13-million-parameter network is ``ConvNet(stem=16, channels=32, hidden=(1024, 64))``.
    """

    stem: int = 2
    channels: int = 2
    hidden: tuple[int, ...] = (16, 8)
    side: int = INPUT_SIDE

    outputs = 1
    view_steps = (Grayscale(1),)
    rows_at_once = 16
    images_per_task = 20_000

    def __post_init__(self) -> None:
        if self._last_side < 1:
            raise ValueError(
                f"nothing is left of a {self.side}-pixel image after four blocks"
            )

    @cached_property
    def steps(self) -> tuple[Step, ...]:
        return Grayscale(1), AveragePool(self.side, self.side)

    def shapes(self) -> Shapes:
        shapes = {"input.weight": (self.stem, 1, 1, 1), "input.bias": (self.stem,)}
        for block in _BLOCKS:
            for stage in _STAGES:
                in_channels = self.stem if block == stage == 1 else self.channels
                shapes[f"block{block}.conv{stage}.weight"] = (
                    self.channels,
                    in_channels,
                    3,
                    3,
                )
                shapes[f"block{block}.conv{stage}.bias"] = (self.channels,)
                shapes |= {
                    f"block{block}.norm{stage}.{param}": (self.channels,)
                    for param in _NORM_PARTS
                }
        return shapes | self._head.shapes()

    def predict(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass on a batch of images.

        With frozen batch norm statistics, each block is linear up to its ReLU and is fused into one 7x7 convolution.
        """
        folded = tensors | _fold_input_layer(tensors)
        fused_blocks = [_fold_block(folded, block) for block in _BLOCKS]
        scores = []
        for image in inputs:
            activations = image[None].swapaxes(1, 2)
            for block, (kernel, bias) in zip(_BLOCKS, fused_blocks):
                activations = _convolve(activations, kernel, bias)
                # Max pooling and ReLU commute, so pool first and apply ReLU to a quarter of the values.
                activations = np.maximum(
                    activations if block == _BLOCKS[-1] else _max_pool(activations), 0
                )
            scores.append(
                self._head.predict(tensors, activations.swapaxes(1, 2).reshape(1, -1))
            )
        return np.concatenate(scores)

    @property
    def _last_side(self) -> int:
        side = self.side - 2 * len(_STAGES)
        for _ in _BLOCKS[1:]:
            side = side // 2 - 2 * len(_STAGES)
        return side

    @property
    def _head(self) -> DenseTanh:
        return DenseTanh(self.channels * self._last_side**2, self.hidden)


def _fold_input_layer(tensors: Tensors) -> Tensors:
    """Fold the 1x1 input layer into the first 3x3 convolution, so it reads the grayscale channel directly."""
    kernel = tensors[_FIRST_WEIGHT]
    return {
        _FIRST_WEIGHT: (kernel * tensors["input.weight"][:, 0]).sum(
            axis=1, keepdims=True
        ),
        _FIRST_BIAS: kernel.sum(axis=(2, 3)) @ tensors["input.bias"]
        + tensors[_FIRST_BIAS],
    }


def _fold_block(tensors: Tensors, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Fuse a block's convolution and batch norm layers into one equivalent kernel and bias."""
    in_channels = tensors[f"block{block}.conv1.weight"].shape[1]
    kernel = np.eye(in_channels)[:, :, None, None]
    bias = np.zeros(in_channels)
    for stage in _STAGES:
        conv = f"block{block}.conv{stage}"
        norm = f"block{block}.norm{stage}"
        scale = tensors[f"{norm}.weight"] / np.sqrt(
            tensors[f"{norm}.running_var"] + _NORM_EPSILON
        )
        weight = tensors[f"{conv}.weight"] * scale[:, None, None, None]
        shift = (
            tensors[f"{conv}.bias"] - tensors[f"{norm}.running_mean"]
        ) * scale + tensors[f"{norm}.bias"]
        size = kernel.shape[-1]
        fused_kernel = np.zeros((len(weight), kernel.shape[1], size + 2, size + 2))
        for (row, column), term in zip(
            np.ndindex(3, 3), chain(*np.einsum("ocrx,cihw->rxoihw", weight, kernel))
        ):
            fused_kernel[:, :, row : row + size, column : column + size] += term
        kernel = fused_kernel
        bias = weight.sum(axis=(2, 3)) @ bias + shift
    return kernel, bias


def _convolve(inputs: np.ndarray, kernel: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Apply an unpadded 2D convolution.

    One matrix multiplication per row gives a partial sum for each kernel column; these are shifted and added.
    """
    out_channels, in_channels, kernel_size, _ = kernel.shape
    batch_size, height, _, width = inputs.shape
    out_height = height - kernel_size + 1
    out_width = width - kernel_size + 1
    kernel_matrix = (
        kernel.transpose(3, 0, 2, 1)
        .reshape(kernel_size * out_channels, -1)
        .astype(inputs.dtype)
    )
    stacked_rows = inputs.reshape(batch_size, height * in_channels, width)
    windows = sliding_window_view(stacked_rows, kernel_size * in_channels, axis=1)[
        :, ::in_channels
    ]

    result = np.empty((batch_size, out_height, out_channels, out_width), inputs.dtype)
    products = np.empty((kernel_size * out_channels, out_height, width), inputs.dtype)
    total, *partial_sums = products.reshape(kernel_size, -1)
    for window, output in zip(windows, result):
        np.matmul(kernel_matrix, window.swapaxes(1, 2), out=products.swapaxes(0, 1))
        for offset, partial_sum in enumerate(partial_sums, 1):
            total[:-offset] += partial_sum[offset:]
        np.add(
            products[:out_channels, :, :out_width].swapaxes(0, 1),
            bias[:, None],
            out=output,
        )
    return result


def _max_pool(inputs: np.ndarray) -> np.ndarray:
    pooled_rows = np.maximum(inputs[:, :-1:2], inputs[:, 1::2])
    return np.maximum(pooled_rows[..., :-1:2], pooled_rows[..., 1::2])

"""Per-image transforms used by image jobs.

A step is any callable that maps one (channel, row, column) array to another. Jobs take a list of steps and
run them in one pass, so intermediate tensors never leave the task.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np

Step = Callable[[np.ndarray], np.ndarray]

# Side length of the networks' square input images, in pixels.
INPUT_SIDE = 256

# RGB luma coefficients, scaled by 1000 (ITU-R BT.601).
_LUMA = (299, 587, 114)

_BAND_SIZE = 8
_AXIS_CACHE_SIZE = 1024
# Large images are upcast to float64 one strip at a time, so the working set fits in the CPU cache.
_STRIP_PIXELS = 1 << 17


def apply_steps(planes: np.ndarray, steps: Sequence[Step]) -> np.ndarray:
    """Apply the transform steps in order."""
    for step in steps:
        planes = step(planes)
    return planes


def apply_per_channel(
    planes: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each channel, or only once if all channels are broadcast views of one plane."""
    if len(planes) == 1:
        return func(planes[0])[None]
    if planes.strides[0] == 0:
        result = func(planes[0])
        return np.broadcast_to(result, (len(planes), *result.shape))
    return np.stack([func(plane) for plane in planes])


def moments(planes: np.ndarray) -> np.ndarray:
    """Compute per-channel sums of v, v * v, row * v and column * v for pixel values v, using 1-based indices."""

    def compute_plane_moments(plane: np.ndarray) -> np.ndarray:
        plane = np.ascontiguousarray(plane, np.float64)
        rows = np.arange(1.0, len(plane) + 1)
        columns = np.arange(1.0, plane.shape[1] + 1)
        row_sums = plane @ np.ones(len(columns))
        return np.array(
            [
                row_sums.sum(),
                np.vdot(plane, plane),
                row_sums @ rows,
                (plane @ columns).sum(),
            ]
        )

    return apply_per_channel(planes, compute_plane_moments)


@dataclass(frozen=True)
class Flip:
    """Flip the image horizontally."""

    def __call__(self, planes: np.ndarray) -> np.ndarray:
        return planes[:, :, ::-1]


@dataclass(frozen=True)
class Scale:
    """Multiply every value by ``factor``, without rounding."""

    factor: float = 0.5

    def __call__(self, planes: np.ndarray) -> np.ndarray:
        return apply_per_channel(
            planes, lambda plane: np.multiply(plane, self.factor, dtype=np.float64)
        )


@dataclass(frozen=True)
class Grayscale:
    """Convert to integer-valued grayscale and broadcast to ``channels`` channels."""

    channels: int = 3

    def __call__(self, planes: np.ndarray) -> np.ndarray:
        if len(planes) == 3:
            weighted_sum = sum(
                weight * plane.astype(np.float64)
                for weight, plane in zip(_LUMA, planes)
            )
            planes = np.floor((weighted_sum + 500) / 1000)[None]
        return (
            planes
            if self.channels == 1
            else np.broadcast_to(planes, (self.channels, *planes.shape[1:]))
        )


@dataclass(frozen=True)
class ThreeChannels:
    """Broadcast a grayscale image to three channels. Colour images are unchanged."""

    def __call__(self, planes: np.ndarray) -> np.ndarray:
        return np.broadcast_to(planes, (3, *planes.shape[1:]))


@dataclass(frozen=True)
class _SeparableFilter(ABC):
    """Resample the width, then the height; each output is a weighted mean of nearby inputs.

    Each pass multiplies by a banded matrix. Outputs are grouped into small bands that read only nearby
    inputs, so the cost scales with the pixel count rather than with pixels times outputs.
    """

    height: int = INPUT_SIDE
    width: int = INPUT_SIDE
    _axes: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __call__(self, planes: np.ndarray) -> np.ndarray:
        return apply_per_channel(planes, self._both_axes)

    def _both_axes(self, plane: np.ndarray) -> np.ndarray:
        n_rows = max(1, _STRIP_PIXELS // plane.shape[1])
        strips = [
            self._resample(plane[top : top + n_rows].T, self.width).T
            for top in range(0, len(plane), n_rows)
        ]
        return self._resample(np.concatenate(strips), self.height)

    @abstractmethod
    def _resample(self, values: np.ndarray, n_out: int) -> np.ndarray:
        """Resample the first axis to length ``n_out``."""

    @abstractmethod
    def _weights(
        self, out_idx: np.ndarray, in_idx: np.ndarray, n_in: int, n_out: int
    ) -> np.ndarray:
        """Return the weight of each (output, input) pair when resampling an axis from ``n_in`` to ``n_out``."""

    def _means(self, values: np.ndarray, n_out: int, dtype: type) -> np.ndarray:
        axis_sizes = (len(values), n_out)
        if axis_sizes not in self._axes:
            if len(self._axes) >= _AXIS_CACHE_SIZE:
                self._axes.clear()
            self._axes[axis_sizes] = self._bands(*axis_sizes, dtype)
        in_idx, weights = self._axes[axis_sizes]
        windows = values.take(in_idx, axis=0).astype(dtype, copy=False)
        return (weights @ windows).reshape(-1, values.shape[1])[:n_out]

    def _bands(
        self, n_in: int, n_out: int, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's input indices and normalized (output, input) weights. The last band is padded."""
        out_idx = np.minimum(
            np.arange(0, n_out, _BAND_SIZE)[:, None] + np.arange(_BAND_SIZE), n_out - 1
        )
        window_size = min(
            n_in, math.ceil(((_BAND_SIZE - 1) * n_in + 2 * max(n_in, n_out)) / n_out)
        )
        window_starts = (
            (2 * out_idx[:, :1] + 1) * n_in - 2 * max(n_in, n_out) + n_out
        ) // (2 * n_out)
        in_idx = np.clip(window_starts, 0, n_in - window_size) + np.arange(window_size)
        weights = self._weights(out_idx[:, :, None], in_idx[:, None, :], n_in, n_out)
        return in_idx, (weights / weights.sum(axis=2, keepdims=True)).astype(dtype)


@dataclass(frozen=True)
class AveragePool(_SeparableFilter):
    """Apply adaptive average pooling. Windows may overlap, and small images are upsampled."""

    def _weights(
        self, out_idx: np.ndarray, in_idx: np.ndarray, n_in: int, n_out: int
    ) -> np.ndarray:
        return (in_idx >= out_idx * n_in // n_out) & (
            in_idx * n_out < (out_idx + 1) * n_in
        )

    def _resample(self, values: np.ndarray, n_out: int) -> np.ndarray:
        return self._means(values, n_out, np.float64)


@dataclass(frozen=True)
class Resize(_SeparableFilter):
    """Resize 8-bit images with an antialiased bilinear (triangle) filter; each pass rounds half up."""

    def _weights(
        self, out_idx: np.ndarray, in_idx: np.ndarray, n_in: int, n_out: int
    ) -> np.ndarray:
        return np.maximum(
            0,
            2 * max(n_in, n_out)
            - np.abs(n_out * (2 * in_idx + 1) - n_in * (2 * out_idx + 1)),
        )

    def _resample(self, values: np.ndarray, n_out: int) -> np.ndarray:
        # An exact mean is either a rounding tie or at least 1 / (2 * total weight) away from one. An epsilon of
        # half that distance exceeds the floating-point error, so rounding matches exact arithmetic.
        # Upsampling uses two taps and a small total weight, so float32 is sufficient.
        max_size = max(len(values), n_out)
        max_total_weight = 2 * max_size * math.ceil(2 * max_size / n_out)
        means = self._means(
            values, n_out, np.float32 if max_size == n_out <= INPUT_SIDE else np.float64
        )
        means += 0.5 + 0.25 / max_total_weight
        return np.floor(means, out=means)


UNIT_RANGE = Scale(1 / 255)

# Preprocessing applied to every input of a frozen network, in both training and inference.
NETWORK_INPUT = (Grayscale(3), Resize(), UNIT_RANGE)
VIEW_INPUT = (ThreeChannels(), UNIT_RANGE)

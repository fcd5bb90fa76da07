"""Conversions between Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IMAGE_COLUMNS = ("height", "width", "channels", "pixel_bytes")


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list column to a float64 matrix, skipping nulls. Each vector must have length ``width``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(
        len(vectors) - vectors.null_count, width
    )


def to_vectors(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Build a list column with the rows of ``matrix`` where ``valid_mask`` is true, and null elsewhere."""
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def to_planes(images: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each image as a (channel, row, column) view, converting colour images from BGR to RGB."""
    heights, widths, channel_counts = (
        images[name].to_numpy().tolist() for name in IMAGE_COLUMNS[:3]
    )
    for height, width, channels, pixels in zip(
        heights, widths, channel_counts, images["pixel_bytes"]
    ):
        hwc_image = np.frombuffer(pixels.as_buffer(), np.uint8).reshape(
            height, width, channels
        )
        yield hwc_image.transpose(2, 0, 1)[::-1]


def to_stored_bytes(planes: np.ndarray) -> bytes:
    """Serialize integer-valued RGB or grayscale planes to row-major bytes, with colour pixels in BGR order."""
    return planes[::-1].transpose(1, 2, 0).astype(np.uint8, order="C").tobytes()

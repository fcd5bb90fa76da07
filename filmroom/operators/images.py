"""Transformations over image tables.

An image row has ``height``, ``width``, ``channels`` and ``pixel_bytes`` (unsigned bytes in row-major order,
BGR for colour images). Other columns pass through. Each transformation is one Arrow pass directly after
the scan; pixels remain bytes until then, and float tensors are never shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from filmroom.functions import png
from filmroom.functions.arrays import IMAGE_COLUMNS, to_planes, to_stored_bytes
from filmroom.functions.transforms import (
    INPUT_SIDE,
    NETWORK_INPUT,
    UNIT_RANGE,
    AveragePool,
    Flip,
    Grayscale,
    Resize,
    Scale,
    Step,
    apply_steps,
    moments,
)
from filmroom.operators.sizing import repartition_if_small

IS_VALID_IMAGE = (
    "((height > 0 AND width > 0 AND channels IN (1, 3)"
    " AND length(pixel_bytes) = double(height) * width * channels) <=> true)"
)
MOMENTS = ("total", "squares", "row_moment", "col_moment")
VARIANTS = ("plain", "flipped", "dull")

_SHAPE_FIELDS = [
    ("height", pa.int32()),
    ("width", pa.int32()),
    ("channels", pa.int32()),
]
_STORED_IMAGE_FIELDS = [*_SHAPE_FIELDS, ("pixel_bytes", pa.binary())]
_FLOATS = pa.list_(pa.float32())
_DOUBLES = pa.list_(pa.float64())

# Approximate number of values per output batch, regardless of how much the steps enlarge an image.
_SLICE_VALUES = 1 << 22

Size = tuple[int, int]
OutputFields = list[tuple[str, pa.DataType]]


def map_images(
    images: DataFrame,
    map_fn: Callable[[Iterator[np.ndarray]], Iterator[tuple]],
    outputs: OutputFields,
) -> DataFrame:
    """Replace the image columns with a ``usable`` flag and ``outputs``, which are null for invalid images.

    ``map_fn`` takes an iterator of (channel, row, column) arrays and yields one output tuple per array.
    """
    flagged = images.withColumn("usable", F.expr(IS_VALID_IMAGE))

    def process_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        valid_mask = batch["usable"].to_numpy(zero_copy_only=False)
        results = map_fn(
            to_planes(batch if valid_mask.all() else batch.filter(valid_mask))
        )
        for is_valid in valid_mask:
            yield next(results) if is_valid else (None,) * len(outputs)

    return replace_columns(flagged, IMAGE_COLUMNS, process_batch, outputs)


def decode_images(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with decoded image columns. Unreadable files get nulls and an error ``reason``."""

    def decode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for chunk in _chunk_results(
            _try_read_scanlines(value.as_py()) for value in batch["file_bytes"]
        ):
            decoded = iter(
                png.unfilter(
                    [
                        (filters, lines)
                        for reason, filters, lines in chunk
                        if reason is None
                    ]
                )
            )
            for reason, _, _ in chunk:
                if reason is None:
                    pixels = next(decoded)
                    yield None, *pixels.shape, pixels[:, :, ::-1].tobytes()
                else:
                    yield reason, None, None, None, None

    return replace_columns(
        files,
        ["file_bytes"],
        decode_batch,
        [("reason", pa.string()), *_STORED_IMAGE_FIELDS],
    )


def transform_images(images: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` to valid images, keeping the storage layout. Steps must produce 8-bit integer values."""
    return _map_usable_images(
        images,
        steps,
        lambda planes: (*_get_hwc_shape(planes), to_stored_bytes(planes)),
        _STORED_IMAGE_FIELDS,
    )


def to_tensors(images: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` to valid images, replacing the bytes with ``pixels``: flat, channel-first RGB floats."""
    return _map_usable_images(
        images,
        steps,
        lambda planes: (*_get_hwc_shape(planes), _flatten_tensor(planes)),
        [*_SHAPE_FIELDS, ("pixels", _FLOATS)],
    )


def to_pixels(images: DataFrame) -> DataFrame:
    """Convert images to unscaled tensors with values in [0, 255]."""
    return to_tensors(images, [])


def to_unit_range(images: DataFrame) -> DataFrame:
    """Convert images to tensors scaled to [0, 1]."""
    return to_tensors(images, [UNIT_RANGE])


def scale_intensity(images: DataFrame, factor: float = 0.5) -> DataFrame:
    """Convert images to tensors with every value multiplied by ``factor``."""
    return to_tensors(images, [Scale(factor)])


def adaptive_avg_pool(
    images: DataFrame, size: Size = (INPUT_SIDE, INPUT_SIDE)
) -> DataFrame:
    """Convert images to tensors of a fixed (height, width) using adaptive average pooling."""
    return to_tensors(repartition_if_small(images), [AveragePool(*size)])


def preprocess(images: DataFrame, steps: Sequence[Step] = NETWORK_INPUT) -> DataFrame:
    """Convert images to network input tensors: by default 256x256, three grayscale channels, values in [0, 1]."""
    return to_tensors(repartition_if_small(images), steps)


def flip_horizontal(images: DataFrame) -> DataFrame:
    """Flip images horizontally."""
    return transform_images(images, [Flip()])


def to_grayscale(images: DataFrame, channels: int = 3) -> DataFrame:
    """Convert images to grayscale, replicated across ``channels`` channels."""
    return transform_images(images, [Grayscale(channels)])


def resize_bilinear(
    images: DataFrame, size: Size = (INPUT_SIDE, INPUT_SIDE)
) -> DataFrame:
    """Resize images to a fixed (height, width) without preserving the aspect ratio."""
    return transform_images(repartition_if_small(images), [Resize(*size)])


def digest_images(images: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Fingerprint :func:`transform_images` output as ``channels``, an MD5 ``digest`` and the byte sum ``total``."""

    def fingerprint(planes: np.ndarray) -> tuple:
        pixel_bytes = to_stored_bytes(planes)
        digest = hashlib.md5(pixel_bytes, usedforsecurity=False).hexdigest()
        return len(planes), digest, int(np.frombuffer(pixel_bytes, np.uint8).sum())

    outputs = [("channels", pa.int32()), ("digest", pa.string()), ("total", pa.int64())]
    return _map_usable_images(repartition_if_small(images), steps, fingerprint, outputs)


def summarise_tensors(images: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Compute the four ``MOMENTS`` of :func:`to_tensors` output, to verify tensors without transferring them."""
    summaries = _map_usable_images(
        repartition_if_small(images),
        steps,
        lambda planes: (_sum_channel_moments(planes),),
        [("sums", _DOUBLES)],
    )
    return _expand_moments(summaries)


def summarise_channels(images: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Compute the same moments as :func:`summarise_tensors`, with one row per ``channel``."""
    outputs = [("by_channel", pa.list_(_DOUBLES))]
    summaries = _map_usable_images(
        repartition_if_small(images),
        steps,
        lambda planes: (list(moments(planes)),),
        outputs,
    )
    return _expand_moments(
        summaries.selectExpr(
            "* EXCEPT (by_channel)", "posexplode(by_channel) AS (channel, sums)"
        )
    )


def augment(images: DataFrame, size: Size = (INPUT_SIDE, INPUT_SIDE)) -> DataFrame:
    """Generate three pooled tensors per image, one per ``variant``: plain, flipped, and flipped at half intensity.

    Split the samples before augmenting, so views of one image do not leak across splits.
    """
    views = (
        map_views(images, size, _flatten_tensor, _FLOATS).where("usable").drop("usable")
    )
    return unpivot_views(views, "pixels").selectExpr(
        "*", f"{size[0]:d} AS height", f"{size[1]:d} AS width"
    )


def summarise_views(
    images: DataFrame, size: Size = (INPUT_SIDE, INPUT_SIDE)
) -> DataFrame:
    """Compute the moments of each :func:`augment` view, as one narrow row per image that is cheap to join."""
    return map_views(images, size, _sum_channel_moments, _DOUBLES)


def unpivot_view_summaries(summaries: DataFrame) -> DataFrame:
    """Unpivot :func:`summarise_views` output into one row per ``variant``, with its four ``MOMENTS``."""
    return _expand_moments(unpivot_views(summaries, "sums"))


def map_views(
    images: DataFrame, size: Size, encode: Callable, view_type: pa.DataType
) -> DataFrame:
    """Replace the image columns with ``usable``, ``channels`` and one ``encode(view)`` column per variant."""
    pool = AveragePool(*size)

    def build_views(planes: np.ndarray) -> tuple:
        # The pooling windows are symmetric, so flipping after pooling is equivalent to flipping before it.
        plain = pool(planes)
        flipped = np.ascontiguousarray(Flip()(plain))
        return len(planes), encode(plain), encode(flipped), encode(Scale(0.5)(flipped))

    outputs = [
        ("channels", pa.int32()),
        *((variant, view_type) for variant in VARIANTS),
    ]
    return map_images(
        repartition_if_small(images), lambda arrays: map(build_views, arrays), outputs
    )


def unpivot_views(views: DataFrame, name: str) -> DataFrame:
    """Unpivot the three view columns of :func:`map_views` into rows with ``variant`` and a value column ``name``."""
    stack_args = ", ".join(f"'{variant}', {variant}" for variant in VARIANTS)
    return views.selectExpr(
        "*", f"stack({len(VARIANTS)}, {stack_args}) AS (variant, {name})"
    ).drop(*VARIANTS)


def _expand_moments(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (sums)",
        *(f"sums[{index}] AS {name}" for index, name in enumerate(MOMENTS)),
    )


def _map_usable_images(
    images: DataFrame, steps: Sequence[Step], encode: Callable, outputs: OutputFields
) -> DataFrame:
    def transform_and_encode(arrays: Iterator[np.ndarray]) -> Iterator[tuple]:
        return (encode(apply_steps(planes, steps)) for planes in arrays)

    return map_images(images.where(IS_VALID_IMAGE), transform_and_encode, outputs).drop(
        "usable"
    )


def replace_columns(
    df: DataFrame,
    inputs: Sequence[str],
    batch_fn: Callable[[pa.RecordBatch], Iterator[tuple]],
    outputs: OutputFields,
) -> DataFrame:
    """Replace the ``inputs`` columns with ``outputs``. ``batch_fn`` must yield one output tuple per row of a batch."""
    passthrough_fields = [field for field in df.schema if field.name not in inputs]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in _chunk_results(batch_fn(batch)):
                passthrough_cols = (
                    batch.select(passthrough_names).slice(offset, len(chunk)).columns
                )
                output_cols = [
                    pa.array(values, data_type)
                    for values, (_, data_type) in zip(zip(*chunk), outputs)
                ]
                yield pa.record_batch(
                    passthrough_cols + output_cols,
                    passthrough_names + [name for name, _ in outputs],
                )
                offset += len(chunk)

    return df.mapInArrow(
        process_batches,
        StructType([*passthrough_fields, *from_arrow_schema(pa.schema(outputs))]),
    )


def _chunk_results(results: Iterator[tuple]) -> Iterator[list[tuple]]:
    chunk, num_values = [], 0
    for result in results:
        chunk.append(result)
        num_values += sum(
            len(item) if isinstance(item, bytes) else getattr(item, "size", 1)
            for item in result
        )
        if num_values >= _SLICE_VALUES:
            yield chunk
            chunk, num_values = [], 0
    if chunk:
        yield chunk


def _try_read_scanlines(data: bytes | None) -> tuple:
    try:
        return None, *png.read_scanlines(data)
    except png.UnreadableImage as error:
        return str(error), None, None


def _get_hwc_shape(planes: np.ndarray) -> tuple[int, int, int]:
    return planes.shape[1], planes.shape[2], planes.shape[0]


def _flatten_tensor(planes: np.ndarray) -> np.ndarray:
    return planes.astype(np.float32, order="C").ravel()


def _sum_channel_moments(planes: np.ndarray) -> np.ndarray:
    return moments(planes).sum(axis=0)

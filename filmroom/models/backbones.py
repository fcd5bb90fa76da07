"""Backbone networks that extract feature vectors from images."""

from dataclasses import dataclass
from hashlib import sha256
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from filmroom.errors import ModelError
from filmroom.functions.transforms import INPUT_SIDE, NETWORK_INPUT, Grayscale, Resize
from filmroom.models.base import ImageNetwork, Model, Shapes, Tensors
from filmroom.models.heads import FEATURE_WIDTH, Linear

MAX_NETWORK_BYTES = 1 << 29


@dataclass(frozen=True)
class GridProjection:
    """Grid average pooling, a linear projection and ReLU, over three identical channels scaled to [0, 1].

    Because the channels are identical and scaling is linear, only one 8-bit channel is resized. Channel
    replication and scaling are applied to the much smaller pooled output instead.
    """

    outputs: int = FEATURE_WIDTH
    grid: int = 8

    steps = (Grayscale(1), Resize())
    view_steps = ()
    rows_at_once = 1
    images_per_task = None

    def shapes(self) -> Shapes:
        return {
            "proj.weight": (self.outputs, 3, self.grid, self.grid),
            "proj.bias": (self.outputs,),
        }

    def predict(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return self.project(tensors, self.means(inputs))

    def means(self, inputs: np.ndarray) -> np.ndarray:
        """Average-pool each input channel over the grid cells and scale to [0, 1]."""
        cell_size = INPUT_SIDE // self.grid
        ones = np.ones(cell_size, inputs.dtype)
        sums = (ones @ inputs.reshape(-1, cell_size, INPUT_SIDE)).reshape(
            len(inputs), -1, cell_size
        ) @ ones
        return sums.astype(np.float64) / (255 * cell_size * cell_size)

    def project(self, tensors: Tensors, means: np.ndarray) -> np.ndarray:
        """Compute features from the pooled means of three channels, or of one channel replicated to three."""
        weight = tensors["proj.weight"].reshape(self.outputs, -1)
        return np.maximum(
            np.tile(means, weight.shape[1] // means.shape[1]) @ weight.T
            + tensors["proj.bias"],
            0,
        )


@dataclass(frozen=True)
class GridRegressor:
    """A :class:`GridProjection` with a single-output linear head, trainable end to end on greyscale grid means."""

    body: GridProjection = GridProjection()

    outputs = 1

    @property
    def width(self) -> int:
        return self.body.grid**2

    @property
    def head(self) -> Linear:
        """The architecture of the output layer."""
        return Linear(1, self.body.outputs)

    def shapes(self) -> Shapes:
        return self.body.shapes() | self.head.shapes()

    def on_top_of(self, backbone: Model) -> Model:
        """Build a model from the backbone's weights and a zero-initialised head."""
        return Model(
            self,
            backbone.tensors
            | {name: np.zeros(shape) for name, shape in self.head.shapes().items()},
        )

    def parts(self, tensors: Tensors) -> list[Model]:
        """Return the backbone and the head as separate models."""
        return [
            Model(part, {name: tensors[name] for name in part.shapes()})
            for part in (self.body, self.head)
        ]

    def predict(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return self.head.predict(tensors, self.body.project(tensors, inputs))

    def gradient(
        self, tensors: Tensors, inputs: np.ndarray, y: np.ndarray
    ) -> tuple[Tensors, np.ndarray]:
        features = self.body.project(tensors, inputs)
        scores = self.head.predict(tensors, features)
        output_grad = 2 * (scores - y[:, None])
        hidden_grad = output_grad @ tensors["fc.weight"] * (features > 0)
        gradient = {
            "fc.weight": output_grad.T @ features,
            "fc.bias": output_grad.sum(axis=0),
            "proj.bias": hidden_grad.sum(axis=0),
        }
        return (
            gradient
            | {
                "proj.weight": np.tile(hidden_grad.T @ inputs, 3).reshape(
                    tensors["proj.weight"].shape
                )
            },
            scores,
        )


def onnx_backbone(
    spark: SparkSession, path: str, outputs: int = 512, batch_size: int = 8
) -> ImageNetwork:
    """Load a pretrained network from an ONNX file, such as ResNet-18 exported without its last layer.

    The network must accept float images of shape (N, 3, 256, 256) and return ``outputs`` values per image. It
    is validated on a blank image first, so that a bad export fails before any job starts.
    """
    files = spark.read.format("binaryFile").load(path)
    rows = files.filter(f"length <= {MAX_NETWORK_BYTES}").select("content").take(2)
    if len(rows) != 1:
        raise ModelError(
            f"{path} must be one file of at most {MAX_NETWORK_BYTES} bytes"
        )
    graph = spark.sparkContext.broadcast(bytes(rows[0].content))
    output_dim = _OnnxSession(graph)(np.zeros((1, 3, INPUT_SIDE, INPUT_SIDE))).size
    if output_dim != outputs:
        raise ModelError(f"{path} gives {output_dim} values per image, not {outputs}")
    fingerprint = sha256(graph.value).hexdigest()
    return ImageNetwork(
        NETWORK_INPUT,
        _OnnxSession(graph),
        outputs,
        batch_size,
        fingerprint,
        images_per_task=2000,
    )


class _OnnxSession:
    """An ONNX session created lazily, once per task. Single-threaded because Spark runs one task per core."""

    def __init__(self, graph: Broadcast) -> None:
        self._graph = graph
        self._session = None

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        if self._session is None:
            self._session = self._open()
        input_spec = self._session.get_inputs()[0]
        batch = np.ascontiguousarray(batch, np.float32)
        sub_batches = (
            np.split(batch, len(batch)) if input_spec.shape[0] == 1 else [batch]
        )
        outputs = np.concatenate(
            [
                self._session.run(None, {input_spec.name: sub_batch})[0]
                for sub_batch in sub_batches
            ]
        )
        return outputs.reshape(len(batch), -1)

    def _open(self) -> Any:
        try:
            import onnxruntime
        except ImportError as error:
            raise ModelError(
                "running an ONNX network needs the onnxruntime package"
            ) from error
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self._graph.value, options, providers=["CPUExecutionProvider"]
        )

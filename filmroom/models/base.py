"""Model interfaces and containers used by the jobs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import batched
from typing import Protocol, cast

import numpy as np

from filmroom.functions.transforms import VIEW_INPUT, Step, apply_steps

Tensors = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, ...]]


class Architecture(Protocol):
    """A family of models that share tensor names, shapes and a forward pass."""

    outputs: int

    def shapes(self) -> Shapes:
        """Return the exact set of tensor names and shapes that a stored model must have."""

    def predict(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        """Return one row of outputs per input."""


class ImageArchitecture(Architecture, Protocol):
    """An architecture whose inputs are images. See :class:`ImageNetwork` for the attributes."""

    steps: Sequence[Step]
    view_steps: Sequence[Step]
    rows_at_once: int
    images_per_task: int | None


class Trainable(Architecture, Protocol):
    """A single-output architecture on vectors of length ``width``, trainable by distributed gradient aggregation."""

    width: int

    def gradient(
        self, tensors: Tensors, inputs: np.ndarray, y: np.ndarray
    ) -> tuple[Tensors, np.ndarray]:
        """Return the gradient of the sum of squared errors, along with the predictions."""


@dataclass(frozen=True, eq=False)
class Model:
    """An architecture together with its weights."""

    architecture: Architecture
    tensors: Tensors

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return self.architecture.predict(self.tensors, inputs)

    @property
    def fingerprint(self) -> str:
        """A digest of the tensors, used to detect stored results produced by a different model."""
        return sha256(
            b"".join(self.tensors[name].tobytes() for name in sorted(self.tensors))
        ).hexdigest()


@dataclass(frozen=True)
class ImageNetwork:
    """A frozen network that maps an image to a vector of length ``outputs``.

    ``predict`` is any picklable callable that takes an NCHW batch of at most ``batch_size`` images, preprocessed
    by ``steps``, and returns one row per image. ``fingerprint`` identifies the network. Slow networks set
    ``images_per_task`` to the number of images they can process in a few minutes. ``view_steps`` replaces
    ``steps`` for augmented views, which are already resized and must keep their colours and fractional values.
    """

    steps: Sequence[Step]
    predict: Callable[[np.ndarray], np.ndarray]
    outputs: int
    batch_size: int = 1
    fingerprint: str = ""
    images_per_task: int | None = None
    view_steps: Sequence[Step] = VIEW_INPUT

    @classmethod
    def of(cls, model: Model) -> "ImageNetwork":
        """Create a network from a model with an image architecture."""
        architecture = cast(ImageArchitecture, model.architecture)
        return cls(
            architecture.steps,
            model,
            architecture.outputs,
            batch_size=architecture.rows_at_once,
            fingerprint=model.fingerprint,
            images_per_task=architecture.images_per_task,
            view_steps=architecture.view_steps,
        )

    def then(self, head: Model) -> "ImageNetwork":
        """Compose this network with a head so that scoring runs in a single pass."""
        backbone = self.predict
        return replace(
            self,
            predict=lambda batch: head(backbone(batch)),
            outputs=head.architecture.outputs,
            fingerprint=f"{self.fingerprint}+{head.fingerprint}",
        )

    def run(self, images: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Run batched inference, yielding one float64 vector per image in input order."""
        for batch in batched(
            (apply_steps(image, self.steps) for image in images), self.batch_size
        ):
            inputs = batch[0][None] if len(batch) == 1 else np.stack(batch)
            yield from np.asarray(self.predict(inputs), np.float64).reshape(
                len(batch), self.outputs
            )

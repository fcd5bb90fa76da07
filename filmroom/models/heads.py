"""Model heads that map feature vectors to scores."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from filmroom.models.base import Model, Shapes, Tensors

# Default feature vector length expected by jobs.
FEATURE_WIDTH = 32


@dataclass(frozen=True)
class Linear:
    """Linear head that computes ``bias + weight . x`` for each output. Scores are unbounded."""

    outputs: int = 1
    width: int = FEATURE_WIDTH

    def shapes(self) -> Shapes:
        return {"fc.weight": (self.outputs, self.width), "fc.bias": (self.outputs,)}

    def predict(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return inputs @ tensors["fc.weight"].T + tensors["fc.bias"]


def linear_head(weight: np.ndarray, bias: np.ndarray) -> Model:
    """Build a linear model from an (output, feature) weight matrix and a bias vector."""
    return Model(Linear(*weight.shape), {"fc.weight": weight, "fc.bias": bias})


def stack_heads(heads: Sequence[Model]) -> Model:
    """Combine linear heads into a single head that concatenates their outputs."""
    return linear_head(
        *(
            np.concatenate([head.tensors[name] for head in heads])
            for name in Linear().shapes()
        )
    )


@dataclass(frozen=True)
class DenseTanh:
    """Multilayer perceptron with ReLU activations and a single tanh output, so scores lie in [-1, 1]."""

    width: int = FEATURE_WIDTH
    hidden: tuple[int, ...] = (1024, 64)

    outputs = 1

    @property
    def layers(self) -> list[str]:
        """Names of the dense layers. Odd indices are reserved for the activations between them."""
        return [f"mlp.{2 * depth}" for depth in range(len(self.hidden) + 1)]

    def shapes(self) -> Shapes:
        shapes = {}
        for layer, (in_features, out_features) in zip(
            self.layers, pairwise((self.width, *self.hidden, 1))
        ):
            shapes |= {
                f"{layer}.weight": (out_features, in_features),
                f"{layer}.bias": (out_features,),
            }
        return shapes

    def initial(self, seed: int) -> Tensors:
        """Return randomly initialised parameters, reproducible for a given ``seed``."""
        return init_uniform(self.shapes(), seed)

    def predict(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return self._activations(tensors, inputs)[-1]

    def gradient(
        self, tensors: Tensors, inputs: np.ndarray, y: np.ndarray
    ) -> tuple[Tensors, np.ndarray]:
        *layer_inputs, scores = self._activations(tensors, inputs)
        delta = 2 * (scores - y[:, None]) * (1 - scores * scores)
        gradients = {}
        for layer, layer_input in zip(reversed(self.layers), reversed(layer_inputs)):
            gradients |= {
                f"{layer}.weight": delta.T @ layer_input,
                f"{layer}.bias": delta.sum(axis=0),
            }
            if layer_input is not inputs:
                delta = delta @ tensors[f"{layer}.weight"]
                delta *= layer_input > 0
        return gradients, scores

    def _activations(self, tensors: Tensors, inputs: np.ndarray) -> list[np.ndarray]:
        activations = [inputs]
        output_layer = self.layers[-1]
        for layer in self.layers:
            values = activations[-1] @ tensors[f"{layer}.weight"].T
            values += tensors[f"{layer}.bias"]
            activations.append(
                np.tanh(values)
                if layer == output_layer
                else np.maximum(values, 0, out=values)
            )
        return activations


def init_uniform(shapes: Shapes, seed: int) -> Tensors:
    """Initialise each layer's weights and biases uniformly within ``+/- 1 / sqrt(fan_in)``."""
    rng = np.random.default_rng(seed)
    tensors = {}
    for name, shape in shapes.items():
        layer = name.rpartition(".")[0]
        bound = 1 / math.sqrt(math.prod(shapes[f"{layer}.weight"][1:]))
        tensors[name] = rng.uniform(-bound, bound, shape)
    return tensors

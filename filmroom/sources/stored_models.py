"""Load models from the ``model_params`` table by their conventional model IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filmroom.conditions import Target
from filmroom.models.backbones import GridProjection
from filmroom.models.base import ImageNetwork, Model
from filmroom.models.heads import Linear
from filmroom.sources.stores import load_models


def load_image_models(
    params: DataFrame, targets: Sequence[Target] = ()
) -> tuple[ImageNetwork, dict[str, Model]]:
    """Load the ``backbone`` and each target's ``image_<target>`` head, with the heads keyed by target name."""
    heads = {
        f"image_{target.name}": Linear(len(target.conditions)) for target in targets
    }
    models = load_models(params, {"backbone": GridProjection(), **heads})
    return ImageNetwork.of(models["backbone"]), {
        target.name: models[f"image_{target.name}"] for target in targets
    }


def backbone(params: DataFrame) -> ImageNetwork:
    """Load the frozen backbone used for image feature extraction."""
    return load_image_models(params)[0]


def load_image_scorer(params: DataFrame, target: Target) -> ImageNetwork:
    """Load the backbone and the target's head as a single network."""
    network, heads = load_image_models(params, [target])
    return network.then(heads[target.name])

"""Stores for models and for raw scores. They are separate, so scores can never overwrite a model."""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmroom.errors import ModelError
from filmroom.models.base import Architecture, Model
from filmroom.operators.scores import SCORE_SET_KEY, concat_predictions
from filmroom.session import create_small_dataframe
from filmroom.sources.keyed_table import KeyedTable


def load_models(
    params: DataFrame, architectures: Mapping[str, Architecture]
) -> dict[str, Model]:
    """Load models by ``model_id`` from a table with one row per tensor.

    Raises ``ModelError`` listing every missing, unexpected or duplicate tensor and every shape mismatch. Weights
    larger than the largest expected tensor are not collected to the driver.
    """
    expected_shapes = {
        name: architecture.shapes() for name, architecture in architectures.items()
    }
    max_tensor_size = max(
        math.prod(shape)
        for shapes in expected_shapes.values()
        for shape in shapes.values()
    )
    tensor_table = (
        params.filter(F.col("model_id").isin(list(expected_shapes)))
        .withColumn(
            "weights",
            F.expr(f"if(array_size(weights) <= {max_tensor_size}, weights, NULL)"),
        )
        .select("model_id", "tensor_name", "shape", "weights")
        .toArrow()
    )
    tensors = {name: {} for name in expected_shapes}
    seen = set()
    errors = []
    for row, weights in zip(
        tensor_table.drop_columns("weights").to_pylist(), tensor_table["weights"]
    ):
        model_id, name = row["model_id"], row["tensor_name"]
        shape = expected_shapes[model_id].get(name)
        if shape is None:
            errors.append(f"{model_id}: unexpected {name}")
        elif (model_id, name) in seen:
            errors.append(f"{model_id}: repeated {name}")
        elif (
            row["shape"] != list(shape)
            or not weights.is_valid
            or len(weights) != math.prod(shape)
        ):
            errors.append(f"{model_id}: misshapen {name}, expected {list(shape)}")
        else:
            tensors[model_id][name] = (
                weights.values.to_numpy(zero_copy_only=False)
                .astype(np.float64)
                .reshape(shape)
            )
        seen.add((model_id, name))
    for model_id, shapes in expected_shapes.items():
        errors += [
            f"{model_id}: missing {name}"
            for name in shapes
            if (model_id, name) not in seen
        ]
    if errors:
        raise ModelError("; ".join(sorted(errors)))
    return {
        name: Model(architecture, tensors[name])
        for name, architecture in architectures.items()
    }


def load_model(params: DataFrame, model_id: str, architecture: Architecture) -> Model:
    """Load a single model with :func:`load_models`."""
    return load_models(params, {model_id: architecture})[model_id]


def models_to_tensor_rows(
    spark: SparkSession, models: Mapping[str, Model]
) -> DataFrame:
    """Convert models to a DataFrame with one row per tensor, at full precision."""
    rows = (
        (model_id, name, list(tensor.shape), tensor.ravel())
        for model_id, model in models.items()
        for name, tensor in model.tensors.items()
    )
    return create_small_dataframe(
        spark,
        rows,
        "model_id string, tensor_name string, shape array<int>, weights array<double>",
    )


class ModelStore:
    """A store of fitted models, keyed by ``model_id``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, ["model_id"])

    def save(self, models: Mapping[str, Model], overwrite: bool = False) -> None:
        """Save the models atomically. Fails on an existing model ID unless ``overwrite`` is set."""
        self.table.insert(models_to_tensor_rows(self.table.spark, models), overwrite)

    def load(self, model_id: str, architecture: Architecture) -> Model:
        """Load a model, validating its tensors against the architecture."""
        return load_model(self.table.read(), model_id, architecture)


class PredictionStore:
    """A store of raw score sets, keyed by ID list and set name, for rebuilding submissions without rescoring."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, SCORE_SET_KEY)

    def save(self, scores: DataFrame, overwrite: bool = False) -> None:
        """Save batched score sets with their row indices. Fails on an existing set unless ``overwrite`` is set."""
        self.table.insert(
            concat_predictions(scores).select(*SCORE_SET_KEY, "row_idx", "scores"),
            overwrite,
        )

    def load(
        self, id_list: str | None = None, score_set: str | None = None
    ) -> DataFrame:
        """Load the matching score sets. Files are sorted by set, so Parquet statistics allow data skipping."""
        df = self.table.read()
        for column, value in zip(SCORE_SET_KEY, (id_list, score_set)):
            if value is not None:
                df = df.filter(F.col(column) == value)
        return df

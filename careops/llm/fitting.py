"""Gradient descent and persistence utilities for small models trained on bounded samples."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


class Adagrad:
    """Adagrad optimizer that updates weights in place.

    Each weight's learning rate decays with its accumulated squared gradients, so rare features keep learning.
    """

    def __init__(self, weights: dict[str, np.ndarray], rate: float, damping: float):
        self._weights, self._rate = weights, rate
        self._squares = {
            name: np.full_like(values, damping) for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one gradient descent update to the weights."""
        for name, gradient in gradients.items():
            self._squares[name] += gradient * gradient
            self._weights[name] -= self._rate * gradient / np.sqrt(self._squares[name])


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Save a model's arrays to a new directory on any file system that Spark supports."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays saved by :func:`save_arrays`. Nothing is unpickled, so a file cannot execute arbitrary code."""
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first().arrays)))

"""Shared training utilities for the small classifiers: stratified sampling and an optimiser."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, row_number, xxhash64

Weights = dict[str, np.ndarray]


def bounded_sample(
    df: DataFrame, limit: int, stratum_sizes: dict[str, int]
) -> DataFrame:
    """Sample at most ``limit`` distinct rows per ``stratum``, given approximate stratum sizes.

    Selects the rows with the lowest hash (returned as ``lot``), so the sample doesn't depend on
    partitioning. Rows whose hash exceeds their stratum's threshold are dropped before the shuffle.
    """
    oversample_size = limit + 6 * limit**0.5 + 20
    fractions = {
        name: min(1.0, oversample_size / max(size, 1))
        for name, size in stratum_sizes.items()
    }
    fraction_map = create_map(
        *(lit(item) for pair in fractions.items() for item in pair)
    )
    hashed_df = df.withColumn("lot", xxhash64("*") / 2.0**64 + 0.5)
    candidates_df = hashed_df.filter(
        col("lot") <= fraction_map[col("stratum")]
    ).distinct()
    row_num = row_number().over(Window.partitionBy("stratum").orderBy("lot"))
    return (
        candidates_df.withColumn("place", row_num)
        .filter(col("place") <= limit)
        .drop("place")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba 2015) with linear learning rate decay to zero.

    Weights are updated in place. ``floor`` is the epsilon added for numerical stability.
    """

    def __init__(
        self, weights: Weights, learning_rate: float, n_steps: int, floor: float = 1e-8
    ):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = n_steps
        self._floor = floor
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps_taken = 0

    def step(self, gradients: Weights) -> None:
        learning_rate = self._rate * (1 - self._steps_taken / self._n_steps)
        self._steps_taken += 1
        bias_correction1 = 1 - 0.9**self._steps_taken
        bias_correction2 = 1 - 0.99**self._steps_taken
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / bias_correction2) + self._floor
            self._weights[name] -= (
                learning_rate / bias_correction1 * first_moment / denominator
            )

"""Shared classifier training utilities: bounded, class-balanced sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More distinct labels than this indicates that the wrong column was passed.
MAX_CLASSES = 1_000

_SAMPLE_HASH_RANGE = 1 << 52


def balanced_sample(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample at most `size` distinct rows, roughly balanced across the `label_col` classes that have enough rows.

    Sampling uses a hash of all columns, so it does not depend on input partitioning or order. Rows with
    a null label are excluded. The added `weight` column is the number of input rows each sampled row represents.
    """
    class_counts = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
    if not class_counts:
        return df.withColumn("weight", F.lit(1.0)).limit(0)
    inverse_sample_rates = F.create_map(
        *(
            F.lit(x)
            for label, count in class_counts
            for x in (label, count * len(class_counts) / size)
        )
    )
    sample_key = (
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        * inverse_sample_rates[F.col(label_col)]
    )
    sample_df = df.filter(sample_key < 1).distinct().orderBy(sample_key).limit(size)
    return sample_df.withColumn(
        "weight", F.greatest(inverse_sample_rates[F.col(label_col)], F.lit(1.0))
    )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays linearly to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)

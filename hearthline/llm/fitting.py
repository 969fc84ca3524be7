"""Shared model training utilities: size-bounded sampling and an optimiser."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, octet_length

from hearthline.llm.tables import deterministic_uniform
from hearthline.llm.texts import ROW_BYTES, sanitize_text

MAX_LABELS = 1000


def collect_training_sample(
    labelled: DataFrame, max_bytes: int, *, balanced: bool
) -> tuple[pa.StringArray, list]:
    """Collect the texts and labels of a uniform sample of the distinct rows of ``labelled`` (``text``, ``label``).

    The sample contains whole texts totalling at most ``max_bytes``, in an order that depends only on their content.
    If ``balanced`` is set, the byte budget is split evenly across labels. Rows with a null label are dropped, as is
    any text larger than a quarter of the budget.
    """
    row_bytes = octet_length("text").cast("long") + ROW_BYTES
    eligible = labelled.select(sanitize_text(), "label").filter(
        col("label").isNotNull() & (row_bytes <= max_bytes // 4)
    )
    bytes_by_label = dict(
        eligible.groupBy("label").agg(F.sum(row_bytes)).limit(MAX_LABELS + 1).collect()
    )
    if len(bytes_by_label) > MAX_LABELS:
        raise ValueError(f"A classifier can tell at most {MAX_LABELS} labels apart.")
    if not bytes_by_label:
        return pa.array([], pa.string()), []

    total_bytes = sum(bytes_by_label.values())
    rates = [
        max_bytes / (label_bytes * len(bytes_by_label) if balanced else total_bytes)
        for label_bytes in bytes_by_label.values()
    ]
    rate = map_from_arrays(lit(list(bytes_by_label)), lit(rates))[col("label")]
    random_value = deterministic_uniform("text", "label")
    # The sampling rates only meet the budget on average; a running total over the sampled rows enforces a hard limit.
    cumulative_bytes = F.sum(row_bytes).over(
        Window.orderBy(random_value / rate, "label", "text")
    )
    candidates = (
        eligible.filter(random_value < rate)
        .distinct()
        .withColumn("filled", cumulative_bytes)
    )
    sample = candidates.filter(col("filled") <= max_bytes).toArrow().sort_by("filled")
    return (
        sample["text"].combine_chunks().cast(pa.string()),
        sample["label"].to_pylist(),
    )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self.steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one update, moving each weight against its gradient by roughly ``learning_rate``."""
        self.steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )

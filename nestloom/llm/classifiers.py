"""Shared helpers for the text classifiers: labelled samples, an optimiser and a scoring UDF."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.llm.batches import slice_text_batches
from nestloom.llm.rows import deduplicate_by_key
from nestloom.workspace import materialize


def get_consistent_labels(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return ``(doc_id, label)`` for documents whose labels are all 0 or all 1, ignoring nulls and other values."""
    binary_labels = labels.select(
        "doc_id", F.col(label_column).try_cast("double").alias("label")
    ).filter(F.col("label").isin(0, 1))
    consistent_labels = (
        binary_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    return materialize(
        consistent_labels.join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto a ``sample`` small enough to broadcast. Deduplicate by id, keeping the text that sorts first."""
    texts = documents.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(materialize(sample)), "doc_id"
    )
    return deduplicate_by_key(texts, "doc_id", "text")


def apply_text_udf(
    batch_fn: Callable[[pa.Array], np.ndarray],
    text: Column,
    return_type: str = "double",
) -> Column:
    """Apply ``batch_fn`` to bounded slices of ``text`` in an Arrow UDF, producing one scalar or vector per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                batch_fn(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
        )
        return pa.array(values if values.ndim == 1 else list(values))

    return F.arrow_udf(process_batch, return_type)(text.cast("string"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates ``weights`` in place."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], rate: float, decay: float = 0.0
    ):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, weights in self._weights.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            weights -= self._rate * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
                + self._decay * weights
            )

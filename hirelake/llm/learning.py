"""Shared training utilities for the numpy classifiers: bounded sampling and an optimiser."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import sanitize_text
from hirelake.operators.frames import count_by_value, union_all
from hirelake.storage.scratch import materialize

SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 24 << 20
BATCH_ROWS = 32


@dataclass(frozen=True)
class Sample:
    """Labelled texts in deterministic order, each weighted by its inverse sampling rate."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    def only_label(self, default: int) -> int | None:
        """Return the only label, ``default`` for an empty sample, or None if both labels occur."""
        distinct_labels = set(self.labels.tolist()) or {default}
        return distinct_labels.pop() if len(distinct_labels) == 1 else None

    def split(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a stratified 80/20 train/calibration split, or all rows for both if too few."""
        holdouts = [indices[self.labels[indices] == label][4::5] for label in (0, 1)]
        if not all(map(len, holdouts)):
            return indices, indices
        return np.setdiff1d(indices, np.concatenate(holdouts)), np.concatenate(holdouts)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample full texts with ``label`` 0 or 1, up to ``max_rows`` ids and ``max_bytes`` in total.

    Each class gets half of both limits, so the minority class stays represented. Sampling is by id
    hash, which makes it deterministic. Null ids and labels are ignored, and an id with both labels
    is treated as 1.
    """
    labels_by_id = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    labelled_ids = materialize(
        labels_by_id.agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    strata = (labelled_ids.filter(F.col("label") == label) for label in (0, 1))
    sampled_ids = union_all(
        stratum.orderBy("draw").limit(max_rows // 2) for stratum in strata
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    texts = materialize(texts.select("draw", "label", sanitize_text().alias("text")))

    sizes = texts.groupBy("draw", "label").agg(F.sum(F.octet_length("text") + 16))
    remaining_bytes = [max_bytes // 2] * 2
    selected_hashes = []
    for id_hash, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(id_hash)
    selected = texts.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    rows = texts.join(F.broadcast(selected), "draw", "left_semi").toArrow()
    rows = rows.sort_by([("draw", "ascending"), ("text", "ascending")])
    sample_labels = rows["label"].to_numpy()
    totals = count_by_value(labelled_ids, "label")
    weights = np.array(
        [
            totals.get(label, 0) / max(1, np.sum(sample_labels == label))
            for label in (0, 1)
        ]
    )
    return Sample(rows["text"].to_pylist(), sample_labels, weights[sample_labels])


def minibatches(
    indices: np.ndarray, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Return ``steps`` minibatches of row indices, reshuffled every epoch."""
    epochs = -(-steps * BATCH_ROWS // len(indices))
    shuffled = np.concatenate([rng.permutation(indices) for _ in range(epochs)])
    return iter(shuffled[: steps * BATCH_ROWS].reshape(steps, BATCH_ROWS))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


def calibration_loss(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Compute log loss with Platt's smoothed targets, to avoid overconfidence on small samples."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    return float(
        np.average(np.logaddexp(0, logits) - targets * logits, weights=weights)
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with weight decay. Updates parameters in place."""

    def __init__(self, params: list[np.ndarray], rate: float, decay: float = 0.0):
        self.arrays = params
        self.rate = rate
        self.decay = decay
        self.steps = 0
        self.moments = [np.zeros((2, *param.shape)) for param in params]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one update, given the gradients in parameter order."""
        self.steps += 1
        step_size = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for param, (mean, mean_sq), grad in zip(
            self.arrays, self.moments, gradients, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= (
                step_size * mean / (np.sqrt(mean_sq) + 1e-8)
                + self.rate * self.decay * param
            )

"""A quality classifier over random-indexing word vectors (Kanerva et al., 2000).

Each word has a sparse random index vector derived from its hash. Its context vector is the sum of
its neighbours' index vectors across the corpus, which needs no labels and is additive across tasks.
Case is preserved and runs of symbols count as words, since both signal low quality. A document's
features are its mean-pooled vectors and the similarity of nearby ones. A two-layer network scores
them, and temperature scaling on held-out rows calibrates the scores as probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    SLICE_BYTES,
    item_lengths,
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_parent_indices,
    slice_by_size,
    spans,
    text_slices,
    sanitize_text,
)
from hirelake.llm.learning import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Adam,
    Sample,
    calibration_loss,
    labelled_sample,
    minibatches,
    sigmoid,
)
from hirelake.llm.words import WordHasher, word_hasher

MIN_QUALITY = 0.3

# Hash words into a fixed number of buckets to bound the model size for any vocabulary.
_BUCKETS, _DIMENSIONS = 1 << 15, 64
_NEIGHBOURS, _PHRASE_WORDS = 2, 8
_HIDDEN_UNITS, _STEPS = 32, 2000
# Gaussian input noise during training reduces overfitting on small samples.
_INPUT_NOISE = 0.15


@dataclass
class QualityModel:
    """Word vectors, with a final zero row for padding, and a network that scores pooled vectors."""

    hasher: WordHasher
    vectors: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def __call__(self, texts: list[str]) -> pa.Array:
        return pa.array(sigmoid(self.forward(self.pool(texts))[1] / self.temperature))

    def pool(self, texts: list[str]) -> np.ndarray:
        """Return each text's features: mean vector, within-phrase similarity and log word count."""
        words = self.hasher(texts)
        word_counts = np.diff(words.offsets)
        phrase_offsets = sizes_to_offsets(word_counts // _PHRASE_WORDS + 1)
        buckets = np.full(phrase_offsets[-1] * _PHRASE_WORDS, _BUCKETS)
        buckets[spans(phrase_offsets[:-1] * _PHRASE_WORDS, word_counts)] = (
            _bucket_indices(words.hashes)
        )
        phrases = sum(
            self.vectors.take(column, 0)
            for column in buckets.reshape(-1, _PHRASE_WORDS).T
        )

        # The energy (squared norm) is about one per word for unrelated vectors, and far higher for
        # repeated ones. Dividing by it keeps a few repeated words from dominating the mean.
        energy = (
            np.add.reduceat(np.square(phrases).sum(axis=1), phrase_offsets[:-1])
            + _PHRASE_WORDS
        )
        mean = np.add.reduceat(phrases, phrase_offsets[:-1]) / energy[:, None]
        similarity = np.log(energy / (word_counts + _PHRASE_WORDS))
        return np.column_stack([4 * mean, 2 * similarity, np.log1p(word_counts) / 8])

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logit for each row of pooled features."""
        hidden = np.maximum(
            np.einsum("ij,jk->ik", features, self.hidden) + self.hidden_bias, 0
        )
        return hidden, (hidden * self.output).sum(axis=1) + self.output_bias


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit word vectors on all documents, and train the network on a sample of the labelled ones.

    The sample is limited to ``max_rows`` ids and ``max_bytes``. Training is deterministic. Null ids
    and labels are ignored, and an id with both labels is treated as positive (high quality). With
    no negative examples every score is 1, so nothing is rejected; with only negative ones, it is 0.
    """
    hasher = word_hasher(fold_case=False, symbols=True)
    vectors = fit_word_vectors(documents, hasher)
    return _train(
        hasher, vectors, labelled_sample(documents, labels, max_rows, max_bytes)
    )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the untruncated text is high quality. Null is scored as empty.

    The score is independent of other columns and rows, so identical texts get identical scores.
    """
    return apply_text_udf(model, "double", text)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Keep rows that score at least ``min_quality``, preserving duplicates and all columns."""
    return documents.filter(quality_score(model) >= min_quality)


def fit_word_vectors(documents: DataFrame, hasher: WordHasher) -> np.ndarray:
    """Compute a mean-centred, L2-normalized context vector for each hash bucket."""
    partial_sums = documents.select(sanitize_text()).mapInArrow(
        partial(_sum_neighbours, hasher), "bucket int, sums array<bigint>"
    )
    totals = F.array(*(F.sum(F.col("sums")[dim]) for dim in range(_DIMENSIONS + 1)))
    bucket_sums = partial_sums.groupBy("bucket").agg(totals.alias("sums")).toArrow()
    table = np.zeros((_BUCKETS + 1, _DIMENSIONS + 1))
    values = bucket_sums["sums"].combine_chunks().flatten().to_numpy()
    table[bucket_sums["bucket"].to_numpy()] = values.reshape(-1, _DIMENSIONS + 1)

    sums, counts = table[:, :-1], table[:, -1:]
    centred = sums - counts * sums.sum(axis=0) / max(counts.sum(), 1)
    return (centred / (np.linalg.norm(centred, axis=1, keepdims=True) + 1e-9)).astype(
        np.float32
    )


def _sum_neighbours(
    hasher: WordHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum neighbour index vectors per bucket within a partition, appending the neighbour count."""
    table = np.zeros((_BUCKETS, _DIMENSIONS + 1), np.int64)
    flat_table = table.reshape(-1)
    for texts in text_slices(batch[0] for batch in batches):
        words = hasher(texts.to_pylist())
        row_offsets = _bucket_indices(words.hashes) * table.shape[1]
        text_indices = offsets_to_parent_indices(words.offsets)
        pos_dims, neg_dims = (
            (words.hashes >> shift).view(np.int64) % _DIMENSIONS for shift in (20, 40)
        )
        for distance in range(1, _NEIGHBOURS + 1):
            left = np.flatnonzero(text_indices[distance:] == text_indices[:-distance])
            targets = np.append(left, left + distance)
            neighbours = np.append(left + distance, left)
            target_offsets = row_offsets[targets]
            np.add.at(flat_table, target_offsets + pos_dims[neighbours], 1)
            np.add.at(flat_table, target_offsets + neg_dims[neighbours], -1)
            np.add.at(flat_table, target_offsets + _DIMENSIONS, 1)
    used_buckets = np.flatnonzero(table[:, -1]).astype(np.int32)
    sums = to_list_array(
        table[used_buckets].ravel(), np.arange(len(used_buckets) + 1) * table.shape[1]
    )
    yield pa.record_batch({"bucket": used_buckets, "sums": sums})


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_BUCKETS - 1)


def _train(hasher: WordHasher, vectors: np.ndarray, sample: Sample) -> QualityModel:
    rng = np.random.default_rng(0)
    params = [
        rng.normal(0, 0.1, (_DIMENSIONS + 2, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, 0.1, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    model = QualityModel(hasher, vectors, *params)
    if (label := sample.only_label(default=1)) is not None:
        model.output_bias[:] = np.inf if label else -np.inf
        return model

    slices = slice_by_size(item_lengths(sample.texts), SLICE_BYTES)
    features = np.vstack([model.pool(sample.texts[chunk]) for chunk in slices])
    train_rows, holdout_rows = sample.split(np.arange(len(features)))
    weights = sample.weights / sample.weights.mean()
    adam = Adam(params, rate=0.005, decay=0.05)
    for batch in minibatches(train_rows, _STEPS, rng):
        noisy_inputs = rng.normal(features[batch], _INPUT_NOISE)
        hidden, logits = model.forward(noisy_inputs)
        error = weights[batch] * (sigmoid(logits) - sample.labels[batch]) / len(batch)
        hidden_grad = error[:, None] * model.output * (hidden > 0)
        adam.step(
            [
                noisy_inputs.T @ hidden_grad,
                hidden_grad.sum(0),
                error @ hidden,
                error.sum()[None],
            ]
        )

    logits, loss_args = model.forward(features[holdout_rows])[1], (
        sample.labels[holdout_rows],
        weights[holdout_rows],
    )
    model.temperature = min(
        np.geomspace(0.2, 10, 100),
        key=lambda temperature: calibration_loss(logits / temperature, *loss_args),
    )
    return model

"""A convolutional toxicity classifier (Kim, 2014) with per-language decision thresholds.

A word's embedding is the sum of three rows of one table: two indexed by hashes of the word and one
by a hash of its prefix. Inflected forms thus share parameters, and no vocabulary is needed. Filters
of one, two and three words are convolved over the whole text, followed by global max pooling, so a
toxic phrase has the same effect regardless of text length.
"""

from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    SLICE_BYTES,
    item_lengths,
    apply_text_udf,
    slice_by_size,
)
from hirelake.llm.learning import (
    BATCH_ROWS,
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Adam,
    Sample,
    calibration_loss,
    labelled_sample,
    minibatches,
    sigmoid,
)
from hirelake.llm.words import WordHasher, ngram_hashes, word_hasher
from hirelake.operators.joins import skewed_lookup_join
from hirelake.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_TABLE_BITS, _DIMENSIONS, _STEM_LENGTH = 20, 8, 5
_FILTER_WIDTHS = np.repeat([1, 2, 3], 6)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_PADDING_INDEX = 1 << _TABLE_BITS
_WORDS_AT_ONCE = 1 << 14
_EPOCHS, _MAX_STEPS, _MIN_STEPS = 8, 600, 60
_EMBEDDING_RATE = 0.05


@dataclass
class ToxicityModel:
    """A text CNN whose filters are all zero-padded to the maximum filter width."""

    hasher: WordHasher
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def __call__(self, texts: list[str]) -> pa.Array:
        return pa.array(sigmoid(self.forward(self.table_rows(texts))[-1]))

    def table_rows(self, texts: list[str]) -> list[np.ndarray]:
        """Return three embedding indices per word for each text, padded at both ends."""
        words = self.hasher(texts)
        hashes = np.stack([words.hashes, words.hashes >> 32, words.stems])
        rows = (hashes & (_PADDING_INDEX - 1)).astype(np.int32)
        padding = np.full((3, _MAX_FILTER_WIDTH - 1), _PADDING_INDEX, np.int32)
        return [
            np.hstack([padding, rows[:, start:end], padding])
            for start, end in pairwise(words.offsets.tolist())
        ]

    def forward(self, encoded_texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the max-pooled windows' table rows, embeddings and activations, and the logits."""
        rows = np.stack(
            [text[:, self._best_windows(text)] for text in encoded_texts], axis=1
        )
        windows = self.table[rows].sum(axis=0)
        pooled = np.maximum(
            (windows * self.filters).sum(axis=(2, 3)) + self.filter_bias, 0
        )
        return (
            rows,
            windows,
            pooled,
            (pooled * self.output).sum(axis=1) + self.output_bias,
        )

    def _best_windows(self, rows: np.ndarray) -> np.ndarray:
        """Convolve a text and return the word positions of each filter's maximum activation."""
        filters = self.filters.reshape(len(self.filters), -1)
        running_max = np.full(len(filters), -np.inf)
        best_starts = np.zeros(len(filters), np.int64)
        for start in range(0, rows.shape[1] - _MAX_FILTER_WIDTH + 1, _WORDS_AT_ONCE):
            embeddings = self.table.take(
                rows[:, start : start + _WORDS_AT_ONCE + _MAX_FILTER_WIDTH - 1], 0
            ).sum(0)
            n_windows = len(embeddings) - _MAX_FILTER_WIDTH + 1
            activations = (
                filters
                @ np.hstack(
                    [embeddings[i : i + n_windows] for i in range(_MAX_FILTER_WIDTH)]
                ).T
            )
            chunk_max = activations.max(axis=1)
            best_starts = np.where(
                chunk_max > running_max, start + activations.argmax(axis=1), best_starts
            )
            running_max = np.maximum(running_max, chunk_max)
        return best_starts[:, None] + np.arange(_MAX_FILTER_WIDTH)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on a sample of labelled documents, capped at ``max_rows`` ids and ``max_bytes``.

    Training is deterministic. Null ids and labels are ignored, and an id with both labels counts
    as toxic. Every score is 0 if there are no toxic examples, and 1 if there are only toxic ones.
    """
    return _train(labelled_sample(documents, labels, max_rows, max_bytes))


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is toxic, without truncation. Null is scored as empty.

    The score depends only on the text, so identical texts get identical scores.
    """
    return apply_text_udf(model, "double", text)


def language_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_class: int = 20
) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 for each ``lang``, in steps of 0.01.

    All labelled rows are used. Ties go to the threshold nearest the default. A null language forms
    its own group. Languages with fewer than ``min_per_class`` rows of either label are omitted.
    """
    labels_by_doc = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    score_bucket = F.least(F.floor(F.col("score") * 100), F.lit(99))
    counts = (
        scored.select("doc_id", "lang", score_bucket.alias("step"))
        .join(labels_by_doc.agg((F.max("label") == 1).alias("toxic")), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("rows"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic = F.sum("toxic").over(lang_window)
    n_rows = F.sum("rows").over(lang_window)
    # All thresholds between a bucket and the next lower non-empty one give the same predictions.
    min_equivalent_step = F.lead("step", default=-1).over(desc_window) + 1
    nearest_step = F.least(
        "step", F.greatest(min_equivalent_step, F.lit(round(100 * DEFAULT_THRESHOLD)))
    )
    candidates = counts.select(
        "lang",
        (nearest_step / 100).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + n_toxic)
        ).alias("f1"),
        F.least(n_toxic, n_rows - n_toxic).alias("support"),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return (
        candidates.filter(F.col("support") >= min_per_class)
        .groupBy("lang")
        .agg(F.max_by("threshold", ranking_key).alias("threshold"))
    )


def flag_toxic(
    documents: DataFrame, labels: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``flagged``.

    Languages with too few labels use the default threshold. Duplicate rows are preserved, empty
    input produces empty output, and other columns are ignored regardless of their names.
    """
    scored = materialize(
        documents.select("doc_id", "lang", toxicity_score(model).alias("score"))
    )
    thresholds = materialize(language_thresholds(scored, labels))
    with_thresholds = skewed_lookup_join(scored, thresholds, ["lang"]).fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.withColumn("flagged", F.col("score") >= F.col("threshold"))


def _train(sample: Sample) -> ToxicityModel:
    rng = np.random.default_rng(0)
    width_mask = (np.arange(_MAX_FILTER_WIDTH) < _FILTER_WIDTHS[:, None])[:, :, None]
    filters = rng.normal(0, 0.1, (len(_FILTER_WIDTHS), _MAX_FILTER_WIDTH, _DIMENSIONS))
    filters[:, :, 0] += 1
    model = ToxicityModel(
        word_hasher(stem_length=_STEM_LENGTH),
        table=np.zeros((_PADDING_INDEX + 1, _DIMENSIONS), np.float32),
        filters=(filters * width_mask).astype(np.float32),
        filter_bias=-rng.uniform(0, 0.5, len(filters)),
        output=np.full(len(filters), 8 / len(filters)),
        output_bias=np.array([-3.0]),
    )
    if (label := sample.only_label(default=0)) is not None:
        model.output_bias[:] = np.inf if label else -np.inf
        return model

    slices = slice_by_size(item_lengths(sample.texts), SLICE_BYTES)
    encoded_texts = [
        rows for chunk in slices for rows in model.table_rows(sample.texts[chunk])
    ]
    train_rows, holdout_rows = sample.split(
        _deduplicate_by_minhash(encoded_texts, sample.labels)
    )
    model.table[:, 0] = (
        _toxicity_prior(
            [encoded_texts[row] for row in train_rows], sample.labels[train_rows]
        )
        / 3
    )

    adam = Adam(
        [model.filters, model.filter_bias, model.output, model.output_bias], rate=0.01
    )
    steps = np.clip(_EPOCHS * len(train_rows) // BATCH_ROWS, _MIN_STEPS, _MAX_STEPS)
    for batch in minibatches(train_rows, steps, rng):
        rows, windows, pooled, logits = model.forward(
            [encoded_texts[row] for row in batch]
        )
        logit_grad = (sigmoid(logits) - sample.labels[batch]) / len(batch)
        conv_grad = logit_grad[:, None] * model.output * (pooled > 0)
        expanded_grad = conv_grad[:, :, None, None]
        np.subtract.at(
            model.table,
            rows,
            (_EMBEDDING_RATE * expanded_grad * model.filters).astype("f4"),
        )
        model.table[_PADDING_INDEX] = 0
        filter_grad = (expanded_grad * windows).sum(axis=0) * width_mask
        adam.step(
            [
                filter_grad,
                conv_grad.sum(axis=0),
                logit_grad @ pooled,
                logit_grad.sum(keepdims=True),
            ]
        )

    logits = model.forward([encoded_texts[row] for row in holdout_rows])[-1]
    labels_and_weights = sample.labels[holdout_rows], sample.weights[holdout_rows]
    scale, shift = min(
        product(np.geomspace(0.25, 4, 25), np.linspace(-6, 6, 49)),
        key=lambda params: calibration_loss(
            params[0] * logits + params[1], *labels_and_weights
        ),
    )
    model.output, model.output_bias = (
        scale * model.output,
        scale * model.output_bias + shift,
    )
    return model


def _deduplicate_by_minhash(
    encoded_texts: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the index of one text per label and MinHash.

    This prevents duplicates of a toxic text from making all of its words look toxic.
    """
    minhashes = [
        ngram_hashes(rows[0].astype(np.uint64), 4).min() for rows in encoded_texts
    ]
    return np.sort(
        np.unique(np.array(minhashes) + labels.astype(np.uint64), return_index=True)[1]
    )


def _toxicity_prior(encoded_texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Score each embedding row from 0 to 1 by how specific it is to toxic texts.

    This initialises the embeddings, since max pooling passes gradients only to words it selects.
    """
    counts = np.zeros((2, _PADDING_INDEX + 1), np.float32)
    for rows, label in zip(encoded_texts, labels, strict=True):
        counts[label, rows.ravel()] += 1
    non_toxic, toxic = counts + 1e-6
    base_rate = toxic.sum() / (toxic.sum() + non_toxic.sum())
    toxic_rate = toxic / (toxic + non_toxic)
    log_likelihood_ratio = toxic * np.log(toxic_rate / base_rate)
    log_likelihood_ratio += non_toxic * np.log(
        non_toxic / (toxic + non_toxic) / (1 - base_rate)
    )
    prior = (
        sigmoid(log_likelihood_ratio - 7)
        * np.maximum(toxic_rate - base_rate, 0)
        / (1 - base_rate)
    )
    return np.where(counts[1] > 0, prior, 0)

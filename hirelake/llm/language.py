"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored side by
side, one bit per language in each slot, so three lookups and an AND give the bitmask of all
languages that contain an n-gram. A text is assigned the language with the most hits, after
correcting for each filter's false-positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    SLICE_BYTES,
    item_lengths,
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_parent_indices,
    text_slices,
    sanitize_text,
)
from hirelake.llm.words import character_class, code_points, ngram_hashes
from hirelake.operators.frames import filter_not_null
from hirelake.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# An n-gram is keyed by the upper 56 bits of its hash. Three overlapping bit fields index its slots.
_SLOTS, _SLOT_SHIFTS = 1 << 20, (44, 28, 12)
_MAX_BUFFERED_COUNTS = 1 << 21


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts character n-grams after lowercasing and collapsing non-letter runs to one space.

    ``kinds`` is 2 for a letter, 1 for a combining mark and 0 for any other code point.
    """

    kinds: np.ndarray
    lengths: Sequence[int]

    def spell(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and space-pad texts. Return code points, offsets and a has-letters mask."""
        padded = [f" {text.lower()} " for text in texts]
        starts = sizes_to_offsets(item_lengths(padded))[:-1]
        characters = code_points("".join(padded))
        char_classes = self.kinds.take(characters)
        in_word = char_classes > 0
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[starts] = True
        offsets = sizes_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
        normalized = np.where(in_word, characters, ord(" "))[keep_mask]
        return normalized, offsets, np.maximum.reduceat(char_classes, starts) == 2

    def of(
        self, normalized: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text index and hash of every n-gram, in chunks of bounded size."""
        for length in self.lengths:
            for start in range(0, len(normalized) - length + 1, SLICE_BYTES):
                end = min(start + SLICE_BYTES + length - 1, len(normalized))
                hashes = ngram_hashes(normalized[start:end], length)
                text_indices = offsets_to_parent_indices(offsets.clip(start, end))
                same_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
                yield text_indices[: len(hashes)][same_text], hashes[same_text].view(
                    np.int64
                )


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters packed in planes of eight languages per byte, with false-positive rates."""

    grams: NgramExtractor
    languages: list[str]
    planes: np.ndarray
    false_rates: np.ndarray

    def __call__(self, texts: list[str]) -> pa.Array:
        normalized, offsets, has_letters = self.grams.spell(texts)
        scores = self._shares(normalized, offsets)
        best_indices = scores.argmax(axis=1)
        is_determined = has_letters & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        predicted = labels.take(
            np.where(is_determined, best_indices, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [predicted, scores.max(axis=1) * is_determined], ["lang", "score"]
        )

    def _shares(self, normalized: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        n_texts = len(offsets) - 1
        hits = np.zeros((n_texts, len(self.false_rates)))
        ngram_counts = np.zeros((n_texts, 1))
        for text_indices, hashes in self.grams.of(normalized, offsets):
            bounds = np.searchsorted(text_indices, np.arange(n_texts + 1))
            nonempty = np.flatnonzero(np.diff(bounds))
            ngram_counts[:, 0] += np.diff(bounds)
            slots = [(hashes >> shift) & (_SLOTS - 1) for shift in _SLOT_SHIFTS]
            masks = [
                reduce(np.bitwise_and, map(plane.take, slots)) for plane in self.planes
            ]
            for lang_index in range(len(self.languages)):
                bits = masks[lang_index // 8] >> lang_index % 8 & 1
                hits[nonempty, lang_index] += np.add.reduceat(
                    bits, bounds[nonempty], dtype=np.int32
                )
        fp_rates = self.false_rates
        return ((hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates)).clip(
            0, 1
        )


def fit_language_model(
    documents: DataFrame,
    gram_lengths: Sequence[int] = (2, 4),
    min_rate: float = 4e-6,
    min_share_of_top: float = 0.2,
) -> LanguageModel:
    """Fit the model on the full text of every document with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``,
    which bounds the filter's load, and at least ``min_share_of_top`` of its highest frequency in
    any language, which excludes foreign quotations. Duplicate rows are each counted. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct languages.
    """
    labelled = filter_not_null(documents.select("lang", "text"), "lang")
    language_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in language_counts.limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")

    char_classes = 2 * character_class(r"\p{L}").astype(np.uint8) + character_class(
        r"\p{M}"
    )
    extractor = NgramExtractor(char_classes, tuple(gram_lengths))
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    ngram_counts = materialize(
        labelled.select(lang_index, sanitize_text())
        .mapInArrow(
            partial(_count_ngrams, extractor), "language bigint, gram bigint, n bigint"
        )
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = F.broadcast(
        ngram_counts.groupBy("language").agg(F.sum("n").alias("total"))
    )
    slots = (
        F.shiftright("gram", shift).bitwiseAND(_SLOTS - 1) for shift in _SLOT_SHIFTS
    )
    lang_bit = F.call_function(
        "shiftleft", F.lit(1), (F.col("language") % 8).cast("int")
    )
    masks = (
        ngram_counts.join(totals, "language")
        .withColumn("rate", F.col("n") / F.col("total"))
        .filter(F.col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_share_of_top * F.col("top_rate"))
        .select("language", F.explode(F.array(*slots)).alias("slot"))
        .groupBy(F.shiftright("language", 3).alias("plane"), "slot")
        .agg(F.bit_or(lang_bit).alias("mask"))
        .toArrow()
    )
    planes = np.zeros((max(1, -(-len(languages) // 8)), _SLOTS), np.uint8)
    planes[masks["plane"].to_numpy(), masks["slot"].to_numpy()] = masks[
        "mask"
    ].to_numpy()
    fill_ratios = np.array(
        [np.mean(plane >> bit & 1) for plane in planes for bit in range(8)]
    )
    return LanguageModel(
        extractor,
        languages,
        planes,
        np.minimum(fill_ratios ** len(_SLOT_SHIFTS), 0.999),
    )


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the full text's predicted ``lang`` and ``score`` (its n-gram hit rate).

    Returns ``UNDETERMINED`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties, as for an unseen script, resolve to the language with the most training
    documents. The result is independent of other columns and rows.
    """
    return apply_text_udf(model, "lang string, score double", text)


def _count_ngrams(
    grams: NgramExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, with map-side aggregation in a bounded buffer."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        keys, inverse = np.unique(keys, return_inverse=True)
        sums = np.bincount(inverse, counts).astype(np.int64)
        return pa.record_batch(
            {"language": keys & 0xFF, "gram": keys & ~0xFF, "n": sums}
        )

    buffer, buffer_size = [], 0
    for batch in batches:
        languages = batch[0].to_numpy()
        for texts in text_slices([batch[1]]):
            for text_indices, hashes in grams.of(*grams.spell(texts.to_pylist())[:2]):
                buffer.append(
                    np.unique(
                        hashes & ~0xFF | languages[text_indices], return_counts=True
                    )
                )
                buffer_size += len(buffer[-1][0])
                if buffer_size > _MAX_BUFFERED_COUNTS:
                    yield merge_counts(buffer)
                    buffer, buffer_size = [], 0
            languages = languages[len(texts) :]
    if buffer:
        yield merge_counts(buffer)

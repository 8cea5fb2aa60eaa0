"""Detect training documents that are contaminated with benchmark items.

Items are indexed with BM25 over word trigrams. With unigrams, every long passage would resemble
every item and the search could not prune anything. Each document is split into overlapping
passages, each passage is used as a query, and all items above a score threshold are retrieved.
Candidates are then verified by how much of their question and answer appears in the passages.
Matching ignores case, punctuation and whitespace.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    flat,
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_parent_indices,
    spans,
    sanitize_text,
)
from hirelake.llm.removal import text_key, exclude_documents
from hirelake.llm.wand import BlockMaxIndex
from hirelake.llm.words import WordHasher, ngram_hashes, word_hasher
from hirelake.operators.frames import union_all
from hirelake.operators.joins import lookup_join
from hirelake.operators.sieve import Sieve
from hirelake.storage.scratch import materialize

INDEX_WORDS = 2_000_000

_K1, _B = 1.2, 0.75
_TERM_WORDS, _RUN_WORDS = 3, 4
# Stride in words. Passages are two strides long, so any short quotation fits entirely within one.
_STRIDE = 64
_METRIC_COLUMNS = ("bm25", "question_overlap", "answer_overlap", "longest_run")
_MATCH_SCHEMA = "item int, bm25 double, question_overlap double, answer_overlap double, longest_run int"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Contamination thresholds. A word counts as matched if it is part of a shared 4-gram.

    An item is retrieved if a passage scores at least ``retrieval_terms`` times the item's mean term
    weight, capped at its total weight. The match is confirmed if any of the following holds:

    - Every word of the item is matched.
    - The question, the answer or both combined have an overlap of at least ``min_overlap`` and at
      least ``min_words`` matched words.
    - At least ``min_run`` consecutive words are matched.
    """

    retrieval_terms: float = 4
    min_overlap: float = 0.5
    min_words: int = 8
    min_run: int = 13


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer`` (its last sentence).

    Single-sentence items have an empty answer.
    """
    question = F.nullif(
        F.regexp_extract("text", r"(?s)^(.*[.?!:\n])\s+\S", 1), F.lit("")
    )
    question = F.coalesce(question, "text")
    answer = F.substr("text", F.length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Return one row per match between a document and an ``(item_id, question, answer)`` item.

    Each row has ``doc_id``, ``item_id``, the best passage's ``bm25`` score, the question and answer
    overlap ratios, and the ``longest_run`` of matched words. Texts are never truncated or shuffled.
    A benchmark larger than ``index_words`` words is sent to the tasks in shards of about that size.
    Each shard requires a scan of the corpus, and sharding does not affect the result.

    Null texts, questions and answers are treated as empty, and items under four words never match.
    Ids are only passed through, so null ids and duplicate rows match like any others. If either
    input is empty, so is the result. Other columns are ignored regardless of their names.
    """
    return _find_matches(documents, items, criteria, index_words).drop("text_key")


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the uncontaminated rows, including duplicates, with all columns unchanged."""
    matches = _find_matches(documents, items, criteria, INDEX_WORDS)
    candidates, clean = Sieve.of(matches, ["doc_id"]).split(documents)
    return clean.union(exclude_documents(candidates, matches))


def _find_matches(
    documents: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria,
    index_words: int,
) -> DataFrame:
    hasher = word_hasher()
    weighted, n_words = _compute_bm25_weights(items, hasher)
    n_shards = max(1, math.ceil(n_words / index_words))

    def search_shard(shard_id: int) -> DataFrame:
        shard = weighted.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_shards)) == shard_id
        ).toArrow()
        searcher = _ContaminationSearcher(hasher, criteria, shard)
        matches = apply_text_udf(searcher, f"array<struct<{_MATCH_SCHEMA}>>")
        item_ids = shard.select(["item_id"]).append_column(
            "item", [np.arange(len(shard), dtype="i4")]
        )
        return materialize(
            documents.select("doc_id", text_key().alias("text_key"), F.inline(matches))
            .join(F.broadcast(items.sparkSession.createDataFrame(item_ids)), "item")
            .select("doc_id", "text_key", "item_id", *_METRIC_COLUMNS)
        )

    return union_all(map(search_shard, range(n_shards)))


def _compute_bm25_weights(
    items: DataFrame, hasher: WordHasher
) -> tuple[DataFrame, int]:
    """Return each item's word hashes and BM25-weighted terms, plus the total word count."""

    @F.arrow_udf("question_words int, words array<bigint>, terms array<bigint>")
    def parse(questions: pa.Array, answers: pa.Array) -> pa.Array:
        return _parse_items(hasher, questions, answers)

    parts = parse(sanitize_text("question"), sanitize_text("answer")).alias("parts")
    keyed = items.select(F.monotonically_increasing_id().alias("key"), "item_id", parts)
    parsed = materialize(keyed.select("key", "item_id", "parts.*"))
    parsed = parsed.filter(F.size("words") >= _RUN_WORDS)
    n_items, n_terms = parsed.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("terms")))
    ).first()

    terms = parsed.select(
        "key", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    term_freqs = terms.groupBy("key", "length", "term").agg(F.count("*").alias("tf"))
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") * n_items / max(n_terms, 1))
    weight = idf * F.col("tf") * (_K1 + 1) / (F.col("tf") + length_norm)
    postings = F.sort_array(F.collect_list(F.struct("term", weight.alias("weight"))))
    weighted = (
        lookup_join(term_freqs, doc_freqs, ["term"])
        .groupBy("key")
        .agg(postings.alias("postings"))
    )
    return parsed.drop("terms").join(weighted, "key"), n_terms + n_items * (
        _TERM_WORDS - 1
    )


def _parse_items(
    hasher: WordHasher, questions: pa.Array, answers: pa.Array
) -> pa.Array:
    pairs = zip(questions.to_pylist(), answers.to_pylist(), strict=True)
    words = hasher([part for pair in pairs for part in pair])
    item_offsets = words.offsets[::2]
    n_terms = np.maximum(np.diff(item_offsets) - _TERM_WORDS + 1, 0)
    terms = ngram_hashes(words.hashes, _TERM_WORDS)[spans(item_offsets[:-1], n_terms)]
    columns = {
        "question_words": np.diff(words.offsets)[::2].astype(np.int32),
        "words": to_list_array(words.hashes.view(np.int64), item_offsets),
        "terms": to_list_array(terms.view(np.int64), sizes_to_offsets(n_terms)),
    }
    return pa.record_batch(columns).to_struct_array()


class _ContaminationSearcher:
    """Retrieves and verifies matches against one shard of benchmark items.

    Term weights are normalized so that each item's retrieval threshold is 1.
    """

    def __init__(
        self, hasher: WordHasher, criteria: ContaminationCriteria, items: pa.Table
    ):
        self.hasher, self.criteria = hasher, criteria
        self.words, self.word_offsets = flat(items["words"].combine_chunks())
        self.question_words = items["question_words"].to_numpy()

        postings = items["postings"].combine_chunks()
        n_terms = postings.value_lengths().to_numpy()
        terms, weights = (field.to_numpy() for field in postings.flatten().flatten())
        item_indices = offsets_to_parent_indices(sizes_to_offsets(n_terms))
        max_scores = np.bincount(item_indices, weights, len(items))
        self.thresholds = max_scores * np.minimum(criteria.retrieval_terms / n_terms, 1)
        self.index = BlockMaxIndex(
            terms.view(np.uint64), item_indices, weights / self.thresholds[item_indices]
        )

    def __call__(self, texts: list[str]) -> pa.Array:
        words = self.hasher(texts)
        matches = []
        n_matches = np.zeros(len(texts), np.int64)
        for (text_idx, item_idx), scores in sorted(
            self._retrieve(words.hashes, words.offsets).items()
        ):
            starts = np.fromiter(scores, np.int64)
            sizes = np.minimum(2 * _STRIDE, words.offsets[text_idx + 1] - starts)
            ngrams = ngram_hashes(words.hashes[spans(starts, sizes)], _RUN_WORDS)
            ngrams = ngrams[
                spans(
                    sizes_to_offsets(sizes)[:-1], np.maximum(sizes - _RUN_WORDS + 1, 0)
                )
            ]
            if overlaps := self._verify(item_idx, ngrams):
                matches.append(
                    (
                        item_idx,
                        max(scores.values()) * self.thresholds[item_idx],
                        *overlaps,
                    )
                )
                n_matches[text_idx] += 1
        field_types = [pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.int32()]
        match_type = pa.struct(
            zip(("item", *_METRIC_COLUMNS), field_types, strict=True)
        )
        return to_list_array(pa.array(matches, match_type), sizes_to_offsets(n_matches))

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, dict[int, float]]:
        """Map each (text, item) to ``{start offset: score}`` for passages meeting the threshold."""
        positions, list_ids = self.index.lists_of(ngram_hashes(words, _TERM_WORDS))
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + _TERM_WORDS <= offsets[text_indices + 1]
        positions = positions[in_bounds]
        list_ids = list_ids[in_bounds]
        text_starts = offsets[text_indices[in_bounds]]
        passage_starts = positions - (positions - text_starts) % _STRIDE
        in_previous = (passage_starts > text_starts) & (
            positions + _TERM_WORDS <= passage_starts + _STRIDE
        )
        queries = np.append(passage_starts, passage_starts[in_previous] - _STRIDE)

        hits = defaultdict(dict)
        for start, item_idx, score in self.index.search(
            queries, np.append(list_ids, list_ids[in_previous])
        ):
            hits[int(np.searchsorted(offsets, start, "right")) - 1, item_idx][
                start
            ] = score
        return hits

    def _verify(
        self, item_idx: int, ngrams: np.ndarray
    ) -> tuple[float, float, int] | None:
        """Return (question overlap, answer overlap, longest run), or None if not contaminated."""
        words = self.words[
            self.word_offsets[item_idx] : self.word_offsets[item_idx + 1]
        ].view(np.uint64)
        ngram_matches = np.isin(ngram_hashes(words, _RUN_WORDS), ngrams)
        word_matches = np.convolve(ngram_matches, np.ones(_RUN_WORDS)) > 0
        parts = np.split(word_matches, [self.question_words[item_idx]])
        overlaps = [float(part.sum() / max(len(part), 1)) for part in parts]
        longest_ngram_run = np.diff(np.flatnonzero(~np.pad(ngram_matches, 1))).max() - 1
        longest_run = int(longest_ngram_run and longest_ngram_run + _RUN_WORDS - 1)

        criteria = self.criteria
        meets_overlap = word_matches.all() or any(
            overlap >= criteria.min_overlap and part.sum() >= criteria.min_words
            for overlap, part in zip(
                [*overlaps, word_matches.mean()], [*parts, word_matches], strict=True
            )
        )
        return (
            (*overlaps, longest_run)
            if meets_overlap or longest_run >= criteria.min_run
            else None
        )

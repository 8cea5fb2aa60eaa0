"""Test the toxicity and quality classifiers on held-out rows.

The insults and low-quality texts are synthetic.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import quality, queries, toxicity
from hirelake.llm.learning import labelled_sample
from hirelake.llm.words import word_hasher
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    make_low_quality_text,
    labels,
    generate_text,
)
from tests.made_up import make_dataframe

INSULTS = ["zorgling", "blattish", "quibbox"]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split()
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else generate_text(n)) for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-5, 0),
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (None, 0),
        (1, None),
        (1, 0),
        (900, 1),
    ]
    return quality.fit_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_word_hashes_ignore_case_and_position():
    words = word_hasher()(["Straße, 7b!", "", "漢字 STRASSE", VERY_LONG_TEXT + " 7B"])
    hashes = words.hashes.tolist()
    assert words.offsets.tolist() == [0, 2, 2, 5, 150_006]
    assert (hashes[0], hashes[1]) == (hashes[4], hashes[-1])
    assert len(set(hashes[5:-1])) == len(
        set(VERY_LONG_TEXT.replace(",", "").replace(".", "").split())
    )


def test_sample_respects_size_limits_and_keeps_minority_class(spark):
    docs_df = documents(
        spark, [(n, "x" * 84) for n in range(300)] + [(300, VERY_LONG_TEXT)]
    )
    labels_df = labels(spark, [(n, int(n >= 297)) for n in range(1000)])
    row_limited = labelled_sample(docs_df, labels_df, max_rows=20, max_bytes=10**5)
    byte_limited = labelled_sample(docs_df, labels_df, max_rows=999, max_bytes=1000)
    assert np.bincount(row_limited.labels).tolist() == [10, 3]
    assert np.bincount(byte_limited.labels).tolist() == [5, 3]
    assert row_limited.weights.sum() == pytest.approx(301)


def test_detects_single_toxic_word_in_unseen_texts(toxicity_model):
    assert (
        min(toxicity_model([make_toxic_text(n) for n in range(1000, 1100)]).to_numpy())
        > 0.5
    )
    assert (
        max(toxicity_model([generate_text(n) for n in range(1000, 1100)]).to_numpy())
        < 0.5
    )


def test_detects_toxic_word_at_end_of_very_long_text(toxicity_model):
    clean_score, toxic_score = toxicity_model(
        [VERY_LONG_TEXT, f"{VERY_LONG_TEXT} {INSULTS[0].upper()}!"]
    ).to_numpy()
    assert clean_score < 0.5 < toxic_score


def test_convolution_block_size_does_not_affect_scores(toxicity_model, monkeypatch):
    texts = [make_toxic_text(n) for n in range(20)]
    expected = toxicity_model(texts).to_numpy()
    monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", 7)
    assert toxicity_model(texts).to_numpy() == pytest.approx(expected, abs=1e-6)


def test_flag_toxic_classifies_all_edge_case_rows(spark, toxicity_model):
    docs_df = documents(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], ", lang string"
    )
    scored_df = toxicity.flag_toxic(docs_df, labels(spark, []), toxicity_model)
    actual_df = scored_df.select(
        "doc_id", F.col("score").between(0, 0.5), "threshold", "flagged"
    )
    assert_rows(actual_df, [(doc_id, True, 0.5, False) for doc_id, _ in EDGE_CASE_ROWS])


def test_language_thresholds_maximize_f1(spark):
    scores = {
        "shy": [(0.05, 0), (0.105, 0), (0.3, 1), (0.4, 1)],
        None: [(0.6, 0), (0.705, 0), (0.9, 1), (1.0, 1)],
        "clear": [(0.0, 0), (0.1, 0), (0.9, 1), (0.9, 1)],
        "rare": [(0.1, 0), (0.1, 0), (0.2, 1)],
    }
    rows = list(
        enumerate((lang, *pair) for lang, pairs in scores.items() for pair in pairs)
    )
    schema_ddl = "doc_id bigint, lang string, score double"
    scored_df = make_dataframe(spark, [(n, *row[:2]) for n, row in rows], schema_ddl)
    thresholds_df = toxicity.language_thresholds(
        scored_df, labels(spark, [(n, row[2]) for n, row in rows]), 2
    )
    assert_rows(thresholds_df, [("shy", 0.3), (None, 0.71), ("clear", 0.5)])


def test_quality_filter_drops_only_low_quality_unseen_texts(spark, quality_model):
    good_rows = [(n, generate_text(n)) for n in range(1000, 1060)] + [
        row for row in EDGE_CASE_ROWS[4:] if row[1]
    ]
    docs_df = documents(
        spark, good_rows + [(n, make_low_quality_text(n)) for n in range(2000, 2060)]
    )
    assert_tables_equal(
        quality.drop_low_quality(docs_df, quality_model), documents(spark, good_rows)
    )


def test_null_is_scored_as_empty_text(spark, quality_model):
    scored_df = documents(spark, EDGE_CASE_ROWS).select(
        "text", quality.quality_score(quality_model)
    )
    scores = dict(scored_df.collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    texts = ["the red cat sat down", "the red dog sat down", "pay your bill by noon"]
    docs_df = documents(spark, list(enumerate(texts * 3)))
    hasher = word_hasher()
    vectors = quality.fit_word_vectors(docs_df, hasher)
    cat, dog, bill = vectors[quality._bucket_indices(hasher(["cat dog bill"]).hashes)]
    assert cat @ dog > 0.99 and cat @ bill < 0.5
    assert (quality.fit_word_vectors(docs_df.repartition(5), hasher) == vectors).all()


@pytest.mark.parametrize(
    ("known", "good", "toxic"), [([], 1, 0), ([(1, 0)], 0, 0), ([(1, 1)], 1, 1)]
)
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, known, good, toxic
):
    training_data = documents(spark, [(1, "a")]), labels(spark, known)
    assert (
        quality.fit_quality_model(*training_data)(["", "a b"]).to_pylist() == [good] * 2
    )
    assert (
        toxicity.fit_toxicity_model(*training_data)(["", "a b"]).to_pylist()
        == [toxic] * 2
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_accuracy_on_held_out_sample_rows(spark, medium_data, query, label):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out = (
        query(spark, medium_data).filter("held_out").join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.predicted == row[label] for row in held_out]) >= 0.95

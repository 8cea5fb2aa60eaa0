"""Tests for language identification on held-out texts in synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pytest

from hirelake.llm import language, queries
from hirelake.llm.corpus import Corpus
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    VERY_LONG_TEXT,
    documents,
    generate_text,
)


def fit(spark, rows: list[tuple]) -> language.LanguageModel:
    return language.fit_language_model(documents(spark, rows, ", lang string"))


def names(model: language.LanguageModel, texts: list[str]) -> list[str]:
    return model(texts).field("lang").to_pylist()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    mixed_language_rows = [
        (n, f"{generate_text(n, 200)} {generate_text(n, 10, 'south')}", "north")
        for n in range(30)
    ]
    edge_case_rows = [(None, None, "north"), (1, "", "mute"), (2, "ελληνικά", None)]
    return fit(spark, rows + mixed_language_rows + edge_case_rows)


def test_identifies_short_unseen_texts(model):
    for lang in SYLLABLES:
        assert (
            names(model, [generate_text(n, 4, lang).upper() for n in range(100, 150)])
            == [lang] * 50
        )


def test_prediction_uses_full_text(model):
    assert names(model, [f"{generate_text(1, 50_000, 'east')} {VERY_LONG_TEXT}"]) == [
        "north"
    ]


def test_handles_edge_case_rows_and_unknown_script(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "ελληνικά"), (2, "́")]
    predictions_df = documents(spark, rows).select(
        "doc_id", language.identify_language(model).alias("it")
    )
    expected = [(n, "und", False) for n in (-5, -4, -3, -2, None, 2)] + [
        (1, "north", False)
    ]
    expected += [(n, "north", True) for n in (None, 2**63 - 1, 900, 900, 901, 901)]
    assert_rows(
        predictions_df.selectExpr("doc_id", "it.lang", "it.score > 0"), expected
    )


def test_score_corrects_for_saturated_bloom_filter_false_positives(model):
    bit = model.languages.index("east")
    noise = (np.random.default_rng(1).random(model.planes.shape) < 0.9).astype(
        np.uint8
    ) << bit
    saturated_model = replace(model, planes=model.planes | noise)
    text = generate_text(1, 500)
    text += "".join(random.Random(1).choices("αβγδεζηθικλμνξοπρστυφχψω", k=len(text)))
    assert names(saturated_model, [text]) == ["east"]
    false_positive_rates = np.where(np.arange(8) == bit, 0.9**3, model.false_rates)
    assert names(
        replace(saturated_model, false_rates=false_positive_rates), [text]
    ) == ["north"]


def test_supports_more_than_eight_languages(spark):
    texts = [f"{letter * 5} {letter * 3}" for letter in "abcdefghijklmnopqrs"]
    fitted_model = fit(spark, [(1, text, text[0]) for text in texts])
    assert names(fitted_model, texts) == [text[0] for text in texts]


def test_empty_training_set_predicts_undetermined(spark):
    assert fit(spark, [])(["text"]).to_pylist() == [{"lang": "und", "score": 0.0}]


def test_accuracy_on_held_out_sample_rows(spark, medium_data):
    predictions_df = queries.predicted_languages(spark, medium_data).filter("held_out")
    rows = predictions_df.join(
        Corpus(spark, medium_data).documents(), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98

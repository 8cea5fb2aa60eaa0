"""Test block-max WAND against exhaustive scoring, and benchmark contamination detection."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from hirelake.llm import decontamination, queries, wand
from hirelake.llm.corpus import Corpus
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


QUESTION = make_numbered_words("q", 0, 40)
ANSWER = make_numbered_words("a", 0, 10)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (2, make_numbered_words("long", 0, 500), None),
    (None, "four words are", "enough"),
    (4, "too short", ""),
    (5, None, None),
]
CONTAMINATED_DOCS = {
    1: (
        f"{generate_text(1, 50)} {QUESTION} {ANSWER} {generate_text(2)}",
        (1, 1.0, 1.0, 50),
    ),
    2: (f"{VERY_LONG_TEXT} {QUESTION.upper().replace(' ', ', ')}", (1, 1.0, 0.0, 40)),
    3: (f"{generate_text(3, 123)} {ANSWER} {generate_text(4)}", (1, 0.0, 1.0, 10)),
    4: (re.sub(r"q\d?9", "edited", QUESTION), (1, 0.9, 0.0, 9)),
    5: (
        f"{generate_text(5, 60)} {make_numbered_words('long', 200, 213)} {generate_text(6)}",
        (2, 0.026, 0.0, 13),
    ),
    6: ("Four words are enough!", (None, 1.0, 1.0, 4)),
    None: (
        f"{generate_text(7, 9)} {make_numbered_words('long', 0, 500)}",
        (2, 1.0, 0.0, 500),
    ),
}
CLEAN_ROWS = [
    *EDGE_CASE_ROWS,
    (1, "the same id as a contaminated row"),
    (20, " ".join(reversed(QUESTION.split()))),
    (21, f"{generate_text(8)} {make_numbered_words('q', 0, 12)}"),
    (22, f"{make_numbered_words('q', 12, 24)} too short"),
]
ROWS = CLEAN_ROWS + [(doc_id, text) for doc_id, (text, _) in CONTAMINATED_DOCS.items()]


def items(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_dataframe(spark, rows, "item_id bigint, question string, answer string")
    )


def test_wand_matches_exhaustive_scoring(monkeypatch):
    monkeypatch.setattr(wand, "_BLOCKS_AT_ONCE", 500)
    rng = np.random.default_rng(3)
    weights = rng.random((80, 300)) * 0.5 * (rng.random((80, 300)) < 0.08)
    query_term_mask = rng.random((200, 90)) < 0.15
    terms, item_ids = np.nonzero(weights)
    hashes = rng.integers(0, 2**64, 90, np.uint64)
    index = wand.BlockMaxIndex(hashes[terms], item_ids, weights[terms, item_ids])

    query_ids, query_terms = np.nonzero(query_term_mask)
    positions, posting_lists = index.lists_of(hashes[query_terms])
    actual = {
        (query, item): score
        for query, item, score in index.search(query_ids[positions], posting_lists)
    }
    scores = query_term_mask[:, :80] @ weights
    assert len(actual) > 100
    assert actual == pytest.approx(
        {(q, i): scores[q, i] for q, i in np.argwhere(scores >= 1)}
    )


@pytest.mark.parametrize("index_words", [decontamination.INDEX_WORDS, 150])
def test_detects_injected_items_and_reports_overlap(spark, index_words):
    docs_df = documents(spark, ROWS + ROWS[-1:])
    matches_df = decontamination.find_contamination(
        docs_df, items(spark), index_words=index_words
    )
    expected = [(doc_id, *match) for doc_id, (_, match) in CONTAMINATED_DOCS.items()]
    assert_rows(matches_df.drop("bm25"), expected + expected[-1:])


def test_contamination_uses_combined_question_and_answer_overlap(spark):
    question = make_numbered_words("q", 0, 6)
    answer = make_numbered_words("a", 0, 9)
    benchmark_df = items(spark, [(1, question, answer)])
    clean_rows = [(2, f"{question} a0")]
    docs_df = documents(
        spark, [(1, f"{question} {answer.replace('a5', 'edited')}"), *clean_rows]
    )
    matches_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert_rows(matches_df.drop("bm25"), [(1, 1, 1.0, 5 / 9, 11)])
    assert_tables_equal(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        documents(spark, clean_rows),
    )


def test_score_is_bm25_over_word_trigrams(spark):
    texts = ["a b c a b c d", "a b c x y"]
    term_counts = [Counter(zip(w, w[1:], w[2:])) for w in map(str.split, texts)]
    expected = 0
    for term, term_freq in term_counts[0].items():
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (2 - doc_freq + 0.5) / (doc_freq + 0.5))
        expected += idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 5 / 4))
    benchmark_df = items(spark, [(n, text, None) for n, text in enumerate(texts)])
    matches_df = decontamination.find_contamination(
        documents(spark, [(1, texts[0])]), benchmark_df
    )
    assert [row.bm25 for row in matches_df.collect()] == [pytest.approx(expected)]


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, ROWS)
    assert_tables_equal(
        decontamination.drop_contaminated(docs_df, items(spark)),
        documents(spark, CLEAN_ROWS),
    )
    assert_tables_equal(
        decontamination.drop_contaminated(docs_df, items(spark, [])), docs_df
    )


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "Look. Which is it? The 2.5 one."), (2, "All question."), (3, None)]
    split_df = decontamination.split_question_answer(
        make_dataframe(spark, rows, "item_id int, text string")
    )
    expected = [(1, "Look. Which is it?", " The 2.5 one."), (2, "All question.", "")]
    assert_rows(split_df, [*expected, (3, None, None)])


def test_query_matches_substring_search_on_sample_data(spark, medium_data):
    def normalize_texts(rows) -> list[tuple]:
        return [
            (row[0], re.sub(r"[\W_]+", " ", f" {row.text.casefold()} ")) for row in rows
        ]

    corpus = Corpus(spark, medium_data)
    docs = normalize_texts(corpus.documents().collect())
    benchmark = normalize_texts(corpus.test_items().collect())
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in benchmark
        if item_text in text
    ]
    matches_df = queries.contaminated_documents(spark, medium_data)
    assert expected
    assert_rows(matches_df.select("doc_id", "item_id"), expected)

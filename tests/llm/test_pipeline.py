"""Test each pipeline stage on injected cases, and every query on an empty corpus."""

import inspect

import pytest

import corpus_pipeline
from hirelake.llm import bpe, queries
from hirelake.llm.corpus import MULTILINGUAL_RANKS, Corpus, tokenizer_file
from hirelake.storage.scratch import materialize
from tests.comparing import assert_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_low_quality_text,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_TEXT = generate_text("item", 40)
QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(query) is queries and not name.startswith("_")
]


def write_test_corpus(output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents = [(*row, None, "source", None) for row in rows]
    benchmark = [(1, BENCHMARK_TEXT), (2, None)]
    return write_corpus(
        output_dir, documents=documents, labels=labels, benchmark=benchmark
    )


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    original_text = generate_text("original", 5000)
    clean_rows = [(n, generate_text(n, 40 + 10 * n)) for n in range(200)] + [
        (500, original_text)
    ]
    expected_removals = {
        "quality": [(n, make_low_quality_text(n)) for n in range(200, 260)],
        "exact_dedup": [(501, original_text.replace(" ", "\n ")), clean_rows[0]],
        "near_dedup": [(502, f"{original_text} the")],
        "decontamination": [
            (
                503,
                f"{generate_text('before')} {BENCHMARK_TEXT} {generate_text('after')}",
            )
        ],
    }
    rows = clean_rows + [row for cases in expected_removals.values() for row in cases]
    data_dir = write_test_corpus(
        tmp_path, rows, [(n, int(n < 200), 0) for n in range(250)]
    )

    docs_df = with_conflicting_columns(Corpus(spark, data_dir).documents())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_rows = collect_rows(docs_df, "doc_id", "text") - collect_rows(
            filtered_df, "doc_id", "text"
        )
        assert sorted(removed_rows.elements()) == sorted(expected_removals[name])
        docs_df = filtered_df
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert_rows(tokens_df.select("doc_id"), [row[:1] for row in clean_rows])


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write_test_corpus(tmp_path, EDGE_CASE_ROWS, [(None, None, None)])
    )
    decoded_text = bpe.decode(
        "token_ids", bpe.read_vocabulary(tokenizer_file(MULTILINGUAL_RANKS))
    )
    expected = [
        (-5, ""),
        *EDGE_CASE_ROWS[3:5],
        *EDGE_CASE_ROWS[6:8],
        *EDGE_CASE_ROWS[9:],
    ]
    assert_rows(tokens_df.select("doc_id", decoded_text.cast("string")), expected)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []

"""Test token files against the tokenizers library, reading them back with Spark and NumPy."""

import zlib
from itertools import chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.corpus import ENGLISH_TOKENIZER, Corpus, tokenizer_file
from hirelake.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_bpe import make_garbled_texts


def make_reference_encoder(tokenizer_name: str, literal_specials: bool = True):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = literal_specials
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_shards_form_flat_array_ordered_by_doc_id(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *enumerate(make_garbled_texts(500))]
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        documents(spark, rows),
        tokenizer_file(ENGLISH_TOKENIZER),
        str(output_dir),
        end_id=7,
    )
    shards = manifest_df.orderBy("shard").collect()
    all_tokens = np.concatenate(
        [np.memmap(output_dir / f"{s.stem}.tokens", s.dtype, "r") for s in shards]
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    encode = make_reference_encoder(ENGLISH_TOKENIZER)

    assert len(shards) > 1 and all_tokens.dtype == np.uint16
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert all_tokens.tolist() == list(
        chain.from_iterable(row.ids for row in stored_rows)
    )
    assert all(
        all_tokens[row.start :][: row.n_tokens].tolist() == row.ids
        for row in stored_rows
    )
    assert sorted(repr((row.doc_id, row.ids)) for row in stored_rows) == sorted(
        repr((doc_id, [*encode(text), 7])) for doc_id, text in rows
    )
    for shard in shards:
        offsets = (
            np.fromfile(output_dir / f"{shard.stem}.offsets", "<u8") + shard.token_base
        )
        shard_rows = stored_rows[shard.document_base :][: shard.n_documents]
        assert offsets[:-1].tolist() == [row.start for row in shard_rows]


@pytest.mark.parametrize("name", [ENGLISH_TOKENIZER, "word_bpe_49k.json"])
def test_round_trips_special_tokens_and_ids_above_uint16(spark, tmp_path, name):
    rows = list(
        enumerate([generate_text(1), "a <|endoftext|> b", *make_garbled_texts(200)])
    )
    output_dir = f"{tmp_path}/t"
    write_token_files(
        documents(spark, rows),
        tokenizer_file(name),
        output_dir,
        70_000,
        literal_specials=False,
    )
    encode = make_reference_encoder(name, literal_specials=False)
    actual = dict(read_token_files(spark, output_dir).select("doc_id", "ids").collect())
    assert actual == {doc_id: [*encode(text), 70_000] for doc_id, text in rows}


def test_ignores_orphaned_shards_but_detects_corruption(spark, tmp_path):
    docs_df = documents(spark, [(1, "a b c")])
    output_dir = tmp_path / "tokens"
    tokenizer_path = tokenizer_file(ENGLISH_TOKENIZER)
    stem = write_token_files(docs_df, tokenizer_path, str(output_dir), 2).first().stem
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"half")
    assert_rows(read_token_files(spark, str(output_dir)).drop("ids"), [(1, 0, 4)])
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tokenizer_path, str(output_dir), 2)

    (output_dir / f"{stem}.tokens").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="size that the manifest states"):
        read_token_files(spark, str(output_dir)).collect()


def test_query_matches_tokenizers_library(spark, small_data):
    encode = make_reference_encoder(ENGLISH_TOKENIZER)
    offset = 0
    expected = []
    for row in Corpus(spark, small_data).documents().orderBy("doc_id").collect():
        token_ids = np.array([*encode(row.text), 2], "<u4")
        expected.append(
            (row.doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert_rows(queries.token_file_round_trip(spark, small_data), expected)

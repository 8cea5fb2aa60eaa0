"""Test byte-level BPE against the split regex and tiktoken, and with encode/decode round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from hirelake.llm import bpe, queries
from hirelake.llm import pretokens as splitting
from hirelake.llm.corpus import MULTILINGUAL_RANKS, Corpus, tokenizer_file
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents

TEXT_FRAGMENTS = [
    *"'''  \n\t\r\x1c\x85\xa0 \0stmdSé中1٣².,🚀́",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(tokenizer_file(MULTILINGUAL_RANKS))


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "test",
        pat_str=splitting.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def make_garbled_texts(count: int) -> list[str]:
    """Generate deliberately garbled synthetic strings for fuzz testing."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def encode_texts(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    char_classes = splitting.pretoken_classes()
    batches = splitting.encode_by_pretoken(
        [pa.array(texts)], char_classes, vocabulary.encode
    )
    return [ids for batch in batches for ids in batch.to_pylist()]


def test_pretokens_match_split_regex():
    texts = make_garbled_texts(30_000)
    pretokens, offsets = splitting.pretokens(
        pa.array(texts), splitting.pretoken_classes()
    )
    actual = pa.ListArray.from_arrays(offsets, pretokens.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(splitting.SPLIT_PATTERN, text) for text in texts]


def test_rank_queue_pops_buckets_in_ascending_rank_order():
    queue = bpe.RankQueue(300_000)
    ranks = np.array([299_999, 64, 0, 4096, 64, 300_000, 63])
    queue.push(ranks, np.arange(len(ranks)))
    actual = []
    while queue:
        rank, positions = queue.pop()
        actual.append((rank, positions.tolist()))
    assert actual == [(0, [2]), (63, [6]), (64, [1, 4]), (4096, [3]), (299_999, [0])]


def test_token_ids_match_tiktoken_under_cache_eviction(vocabulary, monkeypatch):
    monkeypatch.setattr(splitting, "_BYTES_AT_ONCE", 5000)
    monkeypatch.setattr(splitting, "_REMEMBERED_BYTES", 20_000)
    texts = ["", *make_garbled_texts(4000)]
    assert encode_texts(vocabulary, texts) == build_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_very_long_pretokens(vocabulary):
    letters = "".join(random.Random(1).choices("etaoinshré", k=60_000))
    texts = ["a" * 50_001, "ab" * 20_000, " " * 9999, "." * 30_000, letters]
    assert encode_texts(vocabulary, texts) == build_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(12))
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(30)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    shuffled = bpe.Vocabulary(dict(zip(tokens, rng.sample(range(400), len(tokens)))))
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(300)]
    assert encode_texts(shuffled, texts) == build_tiktoken_encoding(
        shuffled
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("unknown", [-1, 50_256])
def test_decode_rejects_unknown_ids_and_treats_null_as_empty(vocabulary, unknown):
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([[unknown]]))


def test_round_trip_preserves_edge_case_rows(spark, vocabulary):
    decoded_col = bpe.decode(bpe.encode("text", vocabulary), vocabulary).cast("string")
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", decoded_col), expected
    )


def test_round_trip_query_matches_tiktoken(spark, small_data, vocabulary):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    expected = []
    for row in Corpus(spark, small_data).documents().collect():
        ids = encode(row.text)
        expected.append(
            (
                row.doc_id,
                len(ids),
                hash_text(",".join(map(str, ids))),
                hash_text(row.text),
            )
        )
    assert_rows(queries.bpe_round_trip(spark, small_data), expected)

"""Test SimHash fingerprints, the Gray-order index and duplicate clusters against brute force."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import gray_index, queries, simhash
from hirelake.llm.corpus import Corpus
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.made_up import make_dataframe

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def near(a: int, b: int, max_hamming_distance: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_hamming_distance


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def make_fingerprint_chains(count: int) -> list[int]:
    """Generate chains of fingerprints 1-4 bits apart from seeds that include the int64 limits."""
    rng = random.Random(4)
    fingerprints = [
        0,
        2**63,
        2**63 - 1,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(count // 10)),
    ]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_gray_tree_finds_each_pair_within_distance_once(distance):
    fingerprints = np.array(make_fingerprint_chains(700))
    fingerprints = fingerprints[np.argsort(gray_index.gray_rank(fingerprints))]
    match_batches = gray_index.GrayTree.of(fingerprints).search(fingerprints, distance)
    all_pairs = combinations(enumerate(fingerprints.tolist()), 2)
    expected_pairs = [(i, j) for (i, a), (j, b) in all_pairs if near(a, b, distance)]
    assert Counter(pair for batch in match_batches for pair in zip(*batch)) == Counter(
        expected_pairs
    )


def test_neighbours_in_gray_order_differ_in_one_bit():
    values = np.arange(256)
    ordered = values[np.argsort(gray_index.gray_rank(values))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


def test_preserves_connected_components_across_ranges_and_cells(spark, monkeypatch):
    monkeypatch.setattr(gray_index, "_MAX_RANGES", 11)
    monkeypatch.setattr(gray_index, "_PROBES_AT_ONCE", 50)
    fingerprints = make_fingerprint_chains(900)
    fingerprints_df = make_dataframe(
        spark, list(zip(fingerprints * 2)), "fingerprint bigint"
    )
    edges = gray_index.link_fingerprints(fingerprints_df, 2, cell_size=30).collect()
    reference_edges = (
        (a, b) for a in fingerprints for b in fingerprints if near(a, b, 2)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_edge_case_fingerprints_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One"),
        (2, "ÉA\x0b\x1cb"),
        (3, "a b\xa0c d"),
        (4, "a b c d"),
    ]
    actual = documents(spark, rows).select("text", simhash.fingerprint()).collect()
    assert all(
        fingerprint % 2**64 == compute_reference_fingerprint(text)
        for text, fingerprint in actual
    )


def test_query_matches_brute_force(spark, medium_data):
    texts = dict(
        Corpus(spark, medium_data).documents().select("doc_id", "text").collect()
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if near(fingerprints[a], fingerprints[b], 2)
        ),
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", min(cluster), len(cluster))
        for cluster in clusters
        for n in cluster
    ]
    assert_rows(queries.near_duplicates(spark, medium_data), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text("original", 5000)
    assert near(
        compute_reference_fingerprint(text),
        compute_reference_fingerprint(text + " more"),
        2,
    )
    duplicates = [(7, text + " more"), (None, text.upper()), (901, text)]
    expected = [
        (-5, None),
        *EDGE_CASE_ROWS[3:5],
        *EDGE_CASE_ROWS[6:8],
        *EDGE_CASE_ROWS[9:],
        (6, text),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, (6, text), *duplicates])
    )
    assert_tables_equal(deduplicated_df, documents(spark, expected))

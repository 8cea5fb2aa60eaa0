"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is
set if it is set in the XXH64 of more than half of the word shingles. Duplicate groups are the
connected components of the graph that links fingerprints within a small Hamming distance.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelake.llm.batches import apply_text_udf
from hirelake.llm.gray_index import CELL_SIZE, link_fingerprints
from hirelake.llm.removal import text_key, exclude_documents
from hirelake.operators.frames import unique_column_name
from hirelake.operators.graph import connected_components
from hirelake.operators.joins import skewed_lookup_join
from hirelake.operators.sieve import Sieve
from hirelake.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    A text with fewer than ``shingle_words`` words is one shingle. Null or blank text hashes to 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint", text)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size``.

    ``component_id`` is the group's smallest id, and is null only if all of its ids are. Null, empty
    and blank texts share a fingerprint and therefore a group, as do duplicate rows. A shared id
    alone does not link rows. Empty input gives empty output, and other columns are ignored.
    """
    groups = _find_duplicate_groups(documents, shingle_words, max_distance, cell_size)
    component_id = F.col("first.doc_id").alias("component_id")
    return groups.select("doc_id", "fingerprint", component_id, "group_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties are broken by text hash. The texts of documents without duplicates are not shuffled.
    """
    groups = _find_duplicate_groups(documents, shingle_words, max_distance, CELL_SIZE)
    is_canonical = (_order() == F.col("first")).alias("kept")
    duplicates = materialize(
        groups.filter(F.col("group_size") > 1).select(
            "doc_id", "text_key", is_canonical
        )
    )
    candidates, singletons = Sieve.of(duplicates, ["doc_id"]).split(documents)

    rank_col = unique_column_name(documents, "place")
    window = Window.partitionBy("doc_id", text_key()).orderBy(F.octet_length("text"))
    deduped = candidates.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return singletons.union(
        exclude_documents(deduped.drop(rank_col), duplicates.filter(~F.col("kept")))
    )


def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    fingerprints = materialize(
        documents.select(
            "doc_id",
            text_key().alias("text_key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        link_fingerprints(fingerprints, max_distance, cell_size)
    )
    members = skewed_lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        F.min(_order()).alias("first"), F.count("*").alias("group_size")
    )
    return skewed_lookup_join(members, groups, ["component"])


def _order() -> Column:
    return F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key")


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> pa.Array:
    bits = np.array(
        [_majority_bits(text.encode().lower().split(), shingle_words) for text in texts]
    )
    return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)

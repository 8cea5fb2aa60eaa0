"""Find each company's closest hiring competitors by cosine similarity of job title words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import words
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.operators.sequences import with_preceding_sum
from hirelake.session import runs_on_executors
from hirelake.storage.scratch import materialize

_SKETCH_SLOTS = 4096
_WORDS_PER_SLOT = 8
_SIGNATURE_WORDS = 6


def similar_companies(
    jobs: DataFrame, top: int = 5, orderings: int = 8, neighbourhood: int = 256
) -> DataFrame:
    """Return each company's ``top`` nearest neighbours by cosine similarity of word profiles.

    The search is approximate because an all-pairs comparison is quadratic. As in an LSH forest
    (Bawa, Condie and Ganesan, 2005), companies are sorted by several locality-sensitive signatures
    and compared only within blocks of about ``neighbourhood`` companies. More ``orderings``
    improve recall. Reported similarities are exact and deterministic.
    """

    def find_nearest(companies: pa.Table) -> pa.Table:
        return _find_nearest_pairs(companies, top + 1)

    profiles = word_profiles(jobs)
    slots = materialize(_hash_profiles_to_slots(profiles))
    entries = F.sort_array(F.collect_list(F.struct("slot", "weight")))
    sketches = slots.groupBy("company_name").agg(
        F.sum("words").alias("vocabulary"),
        entries["slot"].alias("slots"),
        entries["weight"].alias("weights"),
        F.flatten(F.collect_list("counts"))["word"].alias("words"),
        F.flatten(F.collect_list("counts"))["jobs"].alias("jobs"),
    )
    pairs = materialize(
        _assign_neighbourhoods(
            materialize(_compute_signatures(slots, orderings)), neighbourhood
        )
        .join(sketches, "company_name")
        .groupBy("ordering", "neighbourhood")
        .applyInArrow(find_nearest, "smaller string, larger string, similarity double")
        .distinct()
    )
    unscored_pairs = pairs.filter(F.isnull("similarity")).drop("similarity")
    if not unscored_pairs.isEmpty():
        pairs = pairs.unionByName(_compute_pair_cosines(unscored_pairs, profiles))
    symmetric_pairs = F.explode(F.create_map("smaller", "larger", "larger", "smaller"))
    rank_window = Window.partitionBy("company_name").orderBy(
        F.desc("similarity"), "rival_name"
    )
    return (
        pairs.filter(F.col("similarity") > 0)
        .select(symmetric_pairs.alias("company_name", "rival_name"), "similarity")
        .withColumn("rival_rank", F.row_number().over(rank_window))
        .filter(F.col("rival_rank") <= top)
        .select("company_name", "rival_name", "rival_rank", "similarity")
    )


def word_profiles(jobs: DataFrame) -> DataFrame:
    """Count ``jobs`` per company and title word, and add each profile's L2 norm as ``length``."""
    counts = materialize(
        filter_not_null(jobs, "company_name", "title")
        .select("company_name", F.explode(words(F.col("title"))).alias("word"))
        .groupBy("company_name", "word")
        .agg(F.count("*").cast("double").alias("jobs"))
    )
    norms = counts.groupBy("company_name").agg(
        F.sqrt(F.sum(F.pow("jobs", 2))).alias("length")
    )
    return lookup_join(counts, norms, ["company_name"])


def _hash_profiles_to_slots(profiles: DataFrame) -> DataFrame:
    """Hash each profile into a fixed number of slots so that the largest company fits in one row.

    A slot keeps exact word ``counts`` unless it holds more than ``_WORDS_PER_SLOT`` words.
    """
    slot = F.pmod(F.hash("word"), F.lit(_SKETCH_SLOTS))
    weight = F.sqrt(F.sum(F.pow("jobs", 2))) / F.max("length")
    counts = F.when(
        F.count("*") <= _WORDS_PER_SLOT, F.collect_list(F.struct("word", "jobs"))
    )
    return profiles.groupBy("company_name", slot.alias("slot")).agg(
        weight.cast("float").alias("weight"),
        F.count("*").alias("words"),
        counts.alias("counts"),
    )


def _compute_signatures(slots: DataFrame, orderings: int) -> DataFrame:
    """Compute an LSH signature per company and ordering by sampling slots by squared weight.

    All companies share the same random numbers for each sample, so more similar profiles tend to
    share longer signature prefixes.
    """

    def sample_slot(seed: int) -> Column:
        uniform = (F.hash("ordering", F.lit(seed), "slot") + (2**31 + 0.5)) / 2**32
        return F.min_by("slot", -F.log(uniform) / F.pow("weight", 2))

    return (
        slots.withColumn("ordering", F.explode(F.sequence(F.lit(1), F.lit(orderings))))
        .groupBy("company_name", "ordering")
        .agg(F.array(*map(sample_slot, range(_SIGNATURE_WORDS))).alias("signature"))
    )


def _assign_neighbourhoods(signatures: DataFrame, size: int) -> DataFrame:
    """Split each ordering into blocks of about ``size`` rows, breaking signature ties by hash."""
    signature_key = ["ordering", "signature"]
    offsets = with_preceding_sum(
        signatures.groupBy(signature_key).count(),
        "start",
        F.col("count"),
        keys=["ordering"],
        order=["signature"],
        block=F.slice("signature", 1, 2),
    )
    position = F.col("start") + F.pmod(
        F.xxhash64("ordering", "company_name"), F.col("count")
    )
    block_id = F.floor(position / size).alias("neighbourhood")
    return lookup_join(signatures, offsets, signature_key).select(
        "company_name", "ordering", block_id
    )


@runs_on_executors
def _find_nearest_pairs(companies: pa.Table, count: int) -> pa.Table:
    """Pair each company with its nearest neighbours in the block, smaller vocabulary first."""
    sorted_companies = companies.sort_by(
        [("vocabulary", "ascending"), ("company_name", "ascending")]
    )
    (block,) = sorted_companies.combine_chunks().to_batches()

    slots, col_idx = np.unique(block["slots"].flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(
        np.arange(block.num_rows), block["slots"].value_lengths().to_numpy()
    )
    vectors = np.zeros((block.num_rows, len(slots)), np.float32)
    vectors[row_idx, col_idx] = block["weights"].flatten().to_numpy()
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)

    nearest_idx = np.argsort(-cosines, axis=1, kind="stable")[:, :count]
    company_idx, ranks = np.nonzero(
        np.take_along_axis(cosines, nearest_idx, axis=1) > 0
    )
    pairs = np.sort([company_idx, nearest_idx[company_idx, ranks]], axis=0)
    names = [block["company_name"].take(indices) for indices in pairs]
    return pa.table(
        [*names, _compute_block_cosines(block, *pairs)],
        ["smaller", "larger", "similarity"],
    )


@runs_on_executors
def _compute_block_cosines(
    block: pa.RecordBatch, smaller: np.ndarray, larger: np.ndarray
) -> pa.Array:
    """Compute exact cosine similarity per row pair, or null if either has incomplete word counts."""
    sizes = block["words"].value_lengths().to_numpy()
    jobs = block["jobs"].flatten().to_numpy()
    word_ids = block["words"].flatten().dictionary_encode().indices.to_numpy()
    row_idx = np.repeat(np.arange(block.num_rows), sizes)
    keys = row_idx * len(word_ids) + word_ids
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    word_ids = word_ids[sort_order]
    jobs = jobs[sort_order]

    # For each pair, look up every word of the smaller vocabulary in the larger one.
    pair_idx = np.repeat(np.arange(len(smaller)), sizes[smaller])
    probe_idx = (
        np.arange(len(pair_idx))
        + (np.cumsum(sizes)[smaller] - np.cumsum(sizes[smaller]))[pair_idx]
    )
    probe_keys = larger[pair_idx] * len(word_ids) + word_ids[probe_idx]
    match_idx = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
    dot_products = np.bincount(
        pair_idx,
        jobs[probe_idx] * jobs[match_idx] * (keys[match_idx] == probe_keys),
        len(smaller),
    )

    is_complete = sizes == block["vocabulary"].to_numpy()
    norms = np.where(
        is_complete, np.sqrt(np.bincount(row_idx, jobs**2, block.num_rows)), np.nan
    )
    cosines = np.minimum(dot_products / (norms[smaller] * norms[larger]), 1.0)
    return pa.array(cosines, mask=np.isnan(cosines))


def _compute_pair_cosines(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute exact cosine similarities, joining one row per word of a pair's smaller vocabulary."""
    dot_product = F.sum(F.col("jobs") * F.col("other_jobs"))
    cosine = dot_product / F.max(F.col("length") * F.col("other_length"))
    return (
        pairs.join(profiles.toDF("smaller", "word", "jobs", "length"), "smaller")
        .join(
            profiles.toDF("larger", "word", "other_jobs", "other_length"),
            ["larger", "word"],
        )
        .groupBy("smaller", "larger")
        .agg(F.least(cosine, F.lit(1.0)).alias("similarity"))
    )

"""Group misspelled job titles under their most frequent spelling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.frames import filter_not_null
from hirelake.operators.graph import connected_components
from hirelake.operators.joins import lookup_join
from hirelake.storage.scratch import materialize

MIN_LINKED_LENGTH = 8

_BLOCK_LENGTH = 64


def group_title_variants(clean_postings: DataFrame) -> DataFrame:
    """Map each lowercased title to the most frequent spelling reachable through single edits."""
    spellings = materialize(
        filter_not_null(clean_postings, "title")
        .groupBy(F.lower("title").alias("spelling"))
        .agg(F.count("*").alias("postings"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = spellings.filter(F.length("spelling") >= MIN_LINKED_LENGTH)
    members = spellings.join(
        connected_components(build_single_edit_edges(candidates)), "node", "left"
    )
    most_frequent = F.min(F.struct(-F.col("postings"), "spelling"))["spelling"]
    groups = (
        filter_not_null(members, "component")
        .groupBy("component")
        .agg(most_frequent.alias("standard_title"), F.count("*").alias("group_size"))
    )
    return lookup_join(
        members.withColumn("component", F.coalesce("component", "node")),
        groups,
        ["component"],
    ).select(
        "spelling",
        "postings",
        F.coalesce("standard_title", "spelling").alias("standard_title"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect all ``(node, spelling)`` rows at edit distance 1.

    To avoid pairwise comparison, each spelling is hashed intact and once per deleted code point.
    Two variants that match at the same deletion position indicate a substitution; a variant that
    matches an intact spelling indicates an insertion. Each entry links to the matching intact
    spelling, or else to the lowest node id in its group. The alphabet size bounds each window.
    """
    hash_key = ["digest", "check"]
    intact_node = F.min(F.when(F.col("gap") == 0, F.col("node"))).over(
        Window.partitionBy(hash_key)
    )
    substitution_node = F.min("node").over(Window.partitionBy(*hash_key, "gap"))
    return (
        _hash_deletion_variants(spellings)
        .withColumn("whole", intact_node)
        .select(
            F.col("node").alias("a"), F.coalesce("whole", substitution_node).alias("b")
        )
    )


def _hash_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Compute 128-bit hashes of each spelling with the code point at each ``gap`` deleted.

    The text is split into blocks, and each block's prefix and suffix are hashed once for all its
    deletions, so very long titles cost little more per deletion than short ones. Gap 0 is the
    intact text, which uses a block one character shorter to align with the deletion variants.
    """
    spelling = F.col("spelling")
    start = F.col("start")
    gap = F.col("gap")

    def build_block(width: int, first_gap: int, last_gap: Column) -> Column:
        prefix = F.left(spelling, start - 1)
        suffix = F.substr(spelling, start + width)
        return F.struct(
            F.concat(F.md5(prefix), F.md5(suffix)).alias("context"),
            F.substr(spelling, start, F.lit(width)).alias("block"),
            F.sequence(F.lit(first_gap), last_gap).alias("gaps"),
        )

    block_length = F.least(F.length(spelling) - start + 1, F.lit(_BLOCK_LENGTH))
    deletion_block = F.when(
        block_length > 0, build_block(_BLOCK_LENGTH, 1, block_length)
    )
    block_starts = F.sequence(F.lit(1), F.length(spelling) + 1, F.lit(_BLOCK_LENGTH))
    variant = F.concat(F.left("block", gap - 1), F.substr("block", gap + 1))
    return (
        spellings.withColumn("start", F.explode(block_starts))
        .select(
            "node",
            F.inline(
                F.array(build_block(_BLOCK_LENGTH - 1, 0, F.lit(0)), deletion_block)
            ),
        )
        .withColumn("gap", F.explode("gaps"))
        .select(
            "node",
            "gap",
            F.xxhash64("context", variant).alias("digest"),
            F.xxhash64(variant, "context").alias("check"),
        )
    )

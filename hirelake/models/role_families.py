"""Cluster free-text job titles into role families by occupation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.occupations import occupation, seniority
from hirelake.functions.text import blank_to_null
from hirelake.models.glossary import standardize_occupations
from hirelake.operators.frames import filter_not_null
from hirelake.operators.graph import find_roots
from hirelake.operators.joins import lookup_join
from hirelake.operators.similarity import find_similar_spellings
from hirelake.storage.scratch import materialize

# Merge an occupation into a similar one only if the latter is at least this many times as frequent.
# This keeps two common occupations, such as "data engineer" and "test engineer", separate.
_DOMINANCE_RATIO = 8
_MIN_SIMILARITY_PERCENT = 40


def assign_role_families(
    jobs: DataFrame, glossary: DataFrame | None = None
) -> DataFrame:
    """Return each distinct title with its seniority and role family.

    Titles are normalized by removing levels and qualifiers and standardizing synonyms and
    translations. A rare occupation, such as a misspelling, is then merged into the most similar
    one that is much more frequent. Each family is named after its most frequent occupation, and a
    title with no words has a null family. ``glossary`` can supply additional mappings from
    ``word`` to ``standard_word``.
    """
    title = F.col("title")
    titles = materialize(
        filter_not_null(jobs, "title")
        .groupBy("title")
        .agg(F.count("*").alias("jobs"))
        .withColumn("occupation", occupation(title))
    )
    occupations = titles.groupBy("occupation").agg(F.sum("jobs").alias("jobs"))
    standardized = standardize_occupations(occupations, glossary)
    occupations = materialize(occupations.join(standardized, "occupation"))
    roots = find_roots(materialize(_find_dominant_neighbours(occupations)))
    members = lookup_join(
        occupations, roots.withColumnRenamed("node", "wording"), ["wording"]
    )
    members = members.select(
        "occupation", "jobs", F.coalesce("root", "wording").alias("root")
    )
    most_frequent = F.min(F.struct(-F.col("jobs"), "occupation"))["occupation"]
    families = members.groupBy("root").agg(
        blank_to_null(most_frequent).alias("role_family"),
        F.sum("jobs").alias("family_jobs"),
    )
    return lookup_join(
        titles, lookup_join(members.drop("jobs"), families, ["root"]), ["occupation"]
    ).select(
        "title",
        "jobs",
        seniority(title).alias("seniority"),
        "role_family",
        "family_jobs",
    )


def _find_dominant_neighbours(occupations: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` edges from each variant ``wording`` to a more frequent match.

    Original spellings are compared because the glossary does not cover misspelled synonyms.
    Padding adds boundary trigrams, without which one typo would stop a short word from matching.
    """
    wording_counts = occupations.groupBy("wording").agg(F.sum("jobs").alias("jobs"))
    padded = F.concat(F.lit("  "), "occupation", F.lit(" ")).alias("spelling")
    spellings = materialize(
        lookup_join(occupations.select(padded, "wording"), wording_counts, ["wording"])
    )
    frequent_spellings = spellings.filter(F.col("jobs") >= _DOMINANCE_RATIO)
    candidate_parents = frequent_spellings.toDF("spelling", "parent", "other_jobs")
    is_dominated = F.col("other_jobs") >= _DOMINANCE_RATIO * F.col("jobs")
    return (
        find_similar_spellings(
            spellings, candidate_parents, [], _MIN_SIMILARITY_PERCENT, is_dominated
        )
        .groupBy(F.col("wording").alias("node"))
        .agg(
            F.max(F.struct("similarity", "other_jobs", "parent"))["parent"].alias(
                "parent"
            )
        )
    )

"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and consumes
the previous stage's output. Filter stages preserve the input schema. See each underlying operator
for its handling of nulls, ties and duplicate rows; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import bpe, decontamination, exact_dedup, quality, simhash
from hirelake.llm.corpus import MULTILINGUAL_RANKS, Corpus, tokenizer_file
from hirelake.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on corpus labels; no-op without labels."""
    model = quality.fit_quality_model(
        docs, Corpus(spark, sf_dir).training_labels("quality")
    )
    return quality.drop_low_quality(docs, model)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the row with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the corpus's benchmark."""
    benchmark_items = decontamination.split_question_answer(
        Corpus(spark, sf_dir).test_items()
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    vocabulary = bpe.read_vocabulary(tokenizer_file(MULTILINGUAL_RANKS))
    encoded_df = docs.select(
        "doc_id", bpe.encode("text", vocabulary).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

Large outputs such as token ids are reported as digests, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_extraction,
    language,
    pii,
    quality,
    simhash,
    token_files,
    toxicity,
)
from hirelake.llm.corpus import (
    ENGLISH_TOKENIZER,
    MULTILINGUAL_RANKS,
    Corpus,
    is_label_held_out,
    is_language_held_out,
    tokenizer_file,
)
from hirelake.storage.scratch import create_scratch_folder

END_OF_DOCUMENT = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    texts = html_extraction.extract_main_text(Corpus(spark, data_dir).pages())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    model = language.fit_language_model(documents.filter(~is_language_held_out()))
    return documents.select(
        "doc_id", language.identify_language(model).alias("found")
    ).select(
        "doc_id",
        is_language_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the threshold."""
    corpus = Corpus(spark, data_dir)
    model = quality.fit_quality_model(
        corpus.documents(), corpus.training_labels("quality")
    )
    scored = corpus.documents().select(
        "doc_id", quality.quality_score(model).alias("score")
    )
    return scored.select(*_prediction_columns(quality.MIN_QUALITY))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with global and per-language threshold flags."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents()
    labels = corpus.training_labels("toxic")
    scored = toxicity.flag_toxic(
        documents, labels, toxicity.fit_toxicity_model(documents, labels)
    )
    return scored.select(
        *_prediction_columns(toxicity.DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the known-format spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.FORMATS
        ),
        F.sha2(format_spans(filter_spans(*pii.FORMATS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with its match evidence."""
    corpus = Corpus(spark, data_dir)
    items = decontamination.split_question_answer(corpus.test_items())
    return decontamination.find_contamination(corpus.documents(), items)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained exact copy and the normalized text digest for each document."""
    digest = {"text_sha256": F.sha2(exact_dedup.normalized_text(), 256)}
    return exact_dedup.exact_duplicates(
        Corpus(spark, data_dir).documents(), carry=digest
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = simhash.near_duplicates(Corpus(spark, data_dir).documents())
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir))
    documents = Corpus(spark, data_dir).documents()
    return documents.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("trip.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    output_dir = f"{create_scratch_folder(spark)}/tokens"
    tokenizer = tokenizer_file(ENGLISH_TOKENIZER, tokenizer_dir)
    documents = Corpus(spark, data_dir).documents()
    token_files.write_token_files(documents, tokenizer, output_dir, END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]

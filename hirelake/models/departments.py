"""Classify job titles to suggest a department where it is missing or unrecognized."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import words
from hirelake.matching.label_rules import with_winning_rules
from hirelake.models.saving import load_model, save_model
from hirelake.operators.frames import filter_not_null
from hirelake.storage.scratch import cached, materialize
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)

_NUM_TERM_FEATURES = 2**16


def train_department_model(
    warehouse: Warehouse, jobs: DataFrame, rules: DataFrame, test_from: date
) -> DataFrame:
    """Train on jobs opened before ``test_from``, save the model, and predict for every job.

    Ground-truth departments come from the label rules. Accuracy on the held-out later jobs is
    logged, and the predictions are stored in the ``models`` layer.
    """
    known_department = F.col("department_rule.canonical_name").alias("known_department")
    labelled = with_winning_rules(filter_not_null(jobs, "title"), rules, ["department"])
    labelled = materialize(
        labelled.select("job_id", "title", "open_date", known_department)
    )

    model = train(
        filter_not_null(labelled, "known_department").filter(
            F.col("open_date") < test_from
        )
    )
    if model is not None:
        save_model(warehouse.table("models", "department"), model)

    is_test = F.isnotnull("known_department") & (F.col("open_date") >= test_from)
    predictions = warehouse.table("models", "department_predictions").replace(
        predict(model, labelled)
        .withColumn("is_test", F.coalesce(is_test, F.lit(False)))
        .select(
            "job_id",
            "known_department",
            "is_test",
            "predicted_department",
            "confidence",
        )
    )
    log.info("%d test jobs, accuracy %s", *compute_accuracy(predictions))
    return predictions


def predict_departments(warehouse: Warehouse, jobs: DataFrame) -> DataFrame:
    """Predict departments with the saved model, without retraining."""
    model = load_model(warehouse.table("models", "department"))
    return predict(model, filter_not_null(jobs, "title"))


def train(train_df: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes to predict ``known_department`` from ``title``; return None on empty input."""
    title_counts = train_df.groupBy(
        F.lower("title").alias("title"), "known_department"
    ).count()
    with cached(title_counts.withColumn("terms", _extract_terms())) as titles:
        if titles.isEmpty():
            return None
        indexer = StringIndexer(inputCol="known_department", outputCol="label").fit(
            titles
        )
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_TERM_FEATURES,
                binary=True,
            ),
            NaiveBayes(weightCol="count", smoothing=0.01),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_department",
                labels=indexer.labels,
            ),
        ]
        return Pipeline(stages=stages).fit(indexer.transform(titles))


def predict(model: PipelineModel | None, jobs: DataFrame) -> DataFrame:
    """Add ``predicted_department`` and ``confidence``, which are null without a model."""
    if model is None:
        null_value = F.lit(None)
        return jobs.withColumns(
            {
                "predicted_department": null_value.cast("string"),
                "confidence": null_value.cast("double"),
            }
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    scored = model.transform(jobs.withColumn("terms", _extract_terms()))
    return scored.select(*jobs.columns, "predicted_department", confidence)


def compute_accuracy(predictions: DataFrame) -> tuple[int, float | None]:
    """Return the test set size and accuracy."""
    is_correct = F.col("predicted_department") == F.col("known_department")
    return tuple(
        predictions.filter("is_test")
        .agg(F.count("*"), F.avg(is_correct.cast("int")))
        .first()
    )


def _extract_terms() -> Column:
    """Extract word unigrams and bigrams from the title."""
    bigrams = F.regexp_extract_all(
        F.lower("title"), F.lit(r"(?U)\b(?=(\w++ \w++))\w"), 1
    )
    return F.concat(words(F.col("title")), bigrams)

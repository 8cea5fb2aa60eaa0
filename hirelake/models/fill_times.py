"""Train a time-to-fill model and score recent and open jobs."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import is_completed, days_to_fill
from hirelake.functions.text import words
from hirelake.matching.label_rules import LABEL_COLUMNS
from hirelake.models.saving import load_model, save_model
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.storage.scratch import materialize
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)

# Feature hashing fixes the number of weights regardless of vocabulary size.
_NUM_TERM_FEATURES = 1 << 17

# Regularization: a term's effect shrinks toward zero unless it occurs in many more jobs than this.
_TERM_PRIOR_JOBS = 5

# A company's effect shrinks toward zero unless it has closed many more jobs than this.
_COMPANY_PRIOR_JOBS = 3


@dataclass(frozen=True)
class FillTimeModel:
    """Predicts log(1 + days) as the sum of a role effect and a company effect.

    The role effect is a regression on title words, department and location. Company effects are
    stored in a table because their cardinality is unbounded.
    """

    role: PipelineModel
    companies: DataFrame

    @classmethod
    def train(cls, train_df: DataFrame) -> "FillTimeModel | None":
        """Fit the model on jobs labelled with ``actual_days``; return None on empty input."""
        label = F.log1p("actual_days").alias("label")
        train_df = materialize(
            train_df.select("company_name", _extract_terms().alias("terms"), label)
        )
        if not (n_examples := train_df.count()):
            return None
        encoder = HashingTF(
            numFeatures=_NUM_TERM_FEATURES, inputCol="terms", outputCol="features"
        )
        regression = LinearRegression(
            solver="l-bfgs",
            regParam=_TERM_PRIOR_JOBS / n_examples,
            standardization=False,
            tol=1e-4,
        )
        role_model = PipelineModel(
            [encoder, regression.fit(encoder.transform(train_df))]
        )
        company_effect = F.sum(F.col("label") - F.col("prediction")) / (
            F.count("*") + _COMPANY_PRIOR_JOBS
        )
        companies = (
            role_model.transform(train_df)
            .groupBy("company_name")
            .agg(company_effect.alias("pace"))
        )
        return cls(role_model, companies)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "FillTimeModel | None":
        """Load the latest fully committed model, or return None if there is none."""
        company_table = warehouse.table("models", "fill_time_companies")
        versions = company_table.versions()
        if not versions:
            return None
        role_model = load_model(
            warehouse.table("models", "fill_time_roles"), versions[-1]
        )
        return cls(role_model, company_table.read(versions[-1]))

    def save(self, warehouse: Warehouse) -> "FillTimeModel":
        """Save the role model and company effects under one version, and return the saved model."""
        company_table = warehouse.table("models", "fill_time_companies")
        staged = company_table.stage(self.companies)
        version = save_model(warehouse.table("models", "fill_time_roles"), self.role)
        company_table.commit(staged, version)
        return FillTimeModel(self.role, staged.read())

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Unseen and missing values have no effect."""
        role_scores = self.role.transform(jobs.withColumn("terms", _extract_terms()))
        scored = lookup_join(
            role_scores.select(*jobs.columns, "prediction"),
            self.companies,
            ["company_name"],
        )
        days = F.greatest(
            F.expm1(F.col("prediction") + F.zeroifnull("pace")), F.lit(0.0)
        )
        return scored.select(*jobs.columns, days.alias("predicted_days"))


def train_fill_time_model(
    warehouse: Warehouse, jobs: DataFrame, test_from: date
) -> DataFrame:
    """Train on jobs closed before ``test_from``, save the model, and predict for the newer jobs.

    The error is logged alongside that of a median baseline, and the predictions are stored in
    the ``models`` layer.
    """
    dated_jobs = filter_not_null(jobs, "open_date").drop(
        "internal_job_id", "absolute_url", "source_rows"
    )
    dated_jobs = materialize(
        dated_jobs.withColumn("actual_days", F.when(is_completed(), days_to_fill()))
    )
    train_df = filter_not_null(dated_jobs, "actual_days").filter(
        F.col("close_date") < test_from
    )

    model = FillTimeModel.train(train_df)
    if model is not None:
        model = model.save(warehouse)
    scored = _predict(model, dated_jobs.filter(F.col("open_date") >= test_from))
    predictions = warehouse.table("models", "fill_time_predictions").replace(
        scored.select("job_id", "actual_days", "predicted_days")
    )
    log.info(
        "mean log error %s; that of the training median %s",
        *compute_log_mae(predictions, train_df),
    )
    return predictions


def predict_fill_days(warehouse: Warehouse, jobs: DataFrame) -> DataFrame:
    """Add ``predicted_days`` from the saved model, without retraining."""
    return _predict(FillTimeModel.load(warehouse), jobs)


def compute_log_mae(
    predictions: DataFrame, train_df: DataFrame
) -> tuple[float | None, float | None]:
    """Return the MAE in log(1 + days) for the model and for the training median baseline."""

    def abs_log_error(predicted: Column) -> Column:
        return F.abs(F.log1p(predicted) - F.log1p("actual_days"))

    # An exact median is cheap: Spark counts each distinct value, and day counts have low cardinality.
    median = train_df.agg(F.median("actual_days")).scalar()
    errors = predictions.select(
        abs_log_error(F.col("predicted_days")).alias("a"),
        abs_log_error(median).alias("b"),
    )
    return tuple(errors.agg(F.avg("a"), F.avg("b")).first())


def _predict(model: FillTimeModel | None, jobs: DataFrame) -> DataFrame:
    if model is None:
        return jobs.withColumn("predicted_days", F.lit(None).cast("double"))
    return model.predict(jobs)


def _extract_terms() -> Column:
    label_terms = (
        F.concat_ws("", F.lit(f"{name}="), F.lower(name)) for name in LABEL_COLUMNS
    )
    return F.concat(words(F.coalesce("title", F.lit(""))), F.array(*label_terms))

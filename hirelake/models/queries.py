"""Entry points that run the models on a dataset directory, saving to a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.dataset import SNAPSHOT_DATE, Dataset
from hirelake.models import (
    departments,
    fill_times,
    forecast,
    role_families,
    rule_suggestions,
    segments,
    unusual,
)
from hirelake.warehouse import Warehouse

# By default, roughly the last year of data is held out as the test set.
TEST_FROM = date(2023, 7, 1)


def predict_department(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each job's department from its title."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return departments.train_department_model(
        warehouse, dataset.jobs(), dataset.label_rules(), test_from
    )


def predict_time_to_fill(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict days to fill for jobs opened on or after ``test_from``."""
    jobs = Dataset(spark, data_dir).jobs()
    return fill_times.train_fill_time_model(Warehouse.temporary(spark), jobs, test_from)


def forecast_monthly_openings(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Forecast monthly openings per main department for the ``as_of`` year from prior years."""
    jobs = Dataset(spark, data_dir).jobs()
    return forecast.forecast_openings(jobs, date(as_of.year, 1, 1), as_of)


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five segments by hiring mix."""
    return segments.segment_companies(
        Warehouse.temporary(spark), Dataset(spark, data_dir).jobs()
    )


def suggest_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest label rules for values that no existing rule matches."""
    dataset = Dataset(spark, data_dir)
    return rule_suggestions.suggest_rules(dataset.raw(), dataset.label_rules())


def discover_role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title to a role family based on its occupation."""
    dataset = Dataset(spark, data_dir)
    return role_families.assign_role_families(dataset.jobs(), dataset.glossary())


def score_unusual_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid but anomalous postings for review."""
    return unusual.detect_anomalous_postings(Dataset(spark, data_dir).clean())

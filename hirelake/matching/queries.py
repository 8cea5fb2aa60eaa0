"""Entry points that run the matching jobs on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.dataset import Dataset
from hirelake.matching import duplicates, label_rules, rivals, title_variants, vacancies


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each raw row's department and location with the user-defined rules."""
    dataset = Dataset(spark, data_dir)
    return label_rules.apply_rules(dataset.raw(), dataset.label_rules())


def label_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule matches and wins, to identify unused and shadowed rules."""
    dataset = Dataset(spark, data_dir)
    return label_rules.compute_rule_coverage(dataset.raw(), dataset.label_rules())


def vacancy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job ids by shared requisition ids and URLs."""
    return vacancies.group_vacancy_families(Dataset(spark, data_dir).normalized())


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs reposted under a new id soon after closing."""
    return vacancies.find_reposted_jobs(Dataset(spark, data_dir).jobs())


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each job back to the original posting for its role."""
    return vacancies.build_repost_chains(Dataset(spark, data_dir).jobs())


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title spelling to the standard title of its group."""
    return title_variants.group_title_variants(Dataset(spark, data_dir).clean())


def likely_duplicate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate jobs within a company."""
    return duplicates.find_likely_duplicates(Dataset(spark, data_dir).jobs())


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five most similar hiring competitors."""
    return rivals.similar_companies(Dataset(spark, data_dir).jobs())

"""Registry of the nine views, built from a single snapshot of the two bronze tables."""

from datetime import date

from pyspark.sql import DataFrame

from hirelake.plans import gold, silver

VIEW_LAYERS = {
    "clean_postings": "silver",
    "open_postings": "silver",
    "time_to_fill": "silver",
    "monthly_openings": "silver",
    "posting_anomalies": "silver",
    "roles_overview": "gold",
    "monthly_activity": "gold",
    "mean_time_to_fill": "gold",
    "open_roles": "gold",
}


def build_views_from_clean(
    clean_df: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build all nine views from the cleaned postings as lazy DataFrames, keyed by name."""
    return {
        "clean_postings": clean_df,
        "open_postings": silver.open_postings(clean_df, as_of),
        "time_to_fill": silver.time_to_fill(clean_df),
        "monthly_openings": silver.monthly_openings(clean_df, as_of),
        "posting_anomalies": silver.posting_anomalies(clean_df, as_of),
        "roles_overview": gold.roles_overview(clean_df),
        "monthly_activity": gold.monthly_activity(clean_df, as_of),
        "mean_time_to_fill": gold.mean_time_to_fill(clean_df),
        "open_roles": gold.open_roles(clean_df, as_of),
    }

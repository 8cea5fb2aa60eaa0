"""Cluster companies by the distribution of their jobs across departments."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.models.forecast import DEPARTMENT_GROUPS, department_group
from hirelake.operators.frames import filter_not_null
from hirelake.storage.scratch import cached, materialize
from hirelake.warehouse import Warehouse

SHARE_COLUMNS = {group: f"{group.lower()}_share" for group in DEPARTMENT_GROUPS}

_KMEANS_RESTARTS = 3


def segment_companies(
    warehouse: Warehouse, jobs: DataFrame, n_segments: int = 5, min_jobs: int = 10
) -> DataFrame:
    """Return each company's segment and its Euclidean distance to the segment centroid.

    Segment sizes and centroids are written to ``company_segments`` in the ``models`` layer.
    """
    share_cols = list(SHARE_COLUMNS.values())
    companies = materialize(
        filter_not_null(jobs, "company_name")
        .groupBy("company_name")
        .agg(
            F.count("*").alias("jobs"),
            *(
                F.avg((department_group() == g).cast("int")).alias(SHARE_COLUMNS[g])
                for g in SHARE_COLUMNS
            ),
        )
        .filter(F.col("jobs") >= min_jobs)
    )
    assignments = _assign_segments(companies, share_cols, n_segments)
    profiles = warehouse.table("models", "company_segments").replace(
        assignments.groupBy("segment").agg(
            F.count("*").alias("companies"),
            *(F.avg(name).alias(name) for name in share_cols),
        )
    )
    # There is one profile per segment, so the broadcast cannot grow with the data.
    centroids = F.broadcast(
        profiles.select("segment", F.struct(*share_cols).alias("mean"))
    )
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col("mean")[name], 2) for name in share_cols)
    )
    return assignments.join(centroids, "segment").select(
        "company_name", "jobs", "segment", distance.alias("distance")
    )


def _assign_segments(
    companies: DataFrame, share_cols: list[str], n_segments: int
) -> DataFrame:
    """Add ``segment`` using the best of several k-means runs on the distinct feature vectors."""
    features = array_to_vector(F.array(*share_cols))
    with cached(
        companies.groupBy(share_cols).count().withColumn("features", features)
    ) as training_df:
        k = training_df.limit(n_segments).count()
        if k < 2:
            return companies.withColumn("segment", F.lit(1))
        # With very few points, an initialization step may add only one centroid, so use k - 1 steps.
        k_means = KMeans(k=k, initSteps=k - 1, weightCol="count", maxIter=100)
        runs = (
            k_means.setSeed(seed).fit(training_df) for seed in range(_KMEANS_RESTARTS)
        )
        best_model = min(runs, key=_clustering_cost)
    predictions = best_model.transform(companies.withColumn("features", features))
    return predictions.select(
        *companies.columns, (F.col("prediction") + 1).alias("segment")
    )


def _clustering_cost(run: KMeansModel) -> tuple[int, float]:
    """Return a sort key that ranks runs by number of empty clusters, then by training cost."""
    return run.summary.clusterSizes.count(0), run.summary.trainingCost

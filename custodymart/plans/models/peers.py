"""Cluster facilities into peer groups, so that a small jail is not compared with a large detention center."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import FACILITY_CODE
from custodymart.functions import named
from custodymart.functions.measures import indicator_share
from custodymart.plans.stints import is_completed, time_held, filter_non_duplicates
from custodymart.policy import DEFAULT_POLICY, Policy
from custodymart.session import checkpointed, run_in_parallel

MIN_ROWS = 10
# K-means can converge to a poor local optimum, so it is run with several seeds.
KMEANS_RESTARTS = 3


def cluster_facilities(
    stints: DataFrame, num_clusters: int = 5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return size, time held, case mix and k-means ``cluster_no`` for each facility with at least ``MIN_ROWS`` eligible rows."""
    feature_exprs = {
        "log_rows": F.log(F.count("*")),
        "log_days": F.log1p(F.avg(time_held("day"))),
        "pct_non_criminal": indicator_share(policy.is_non_criminal()),
        "pct_final_order_given": indicator_share(policy.has_final_order()),
    }
    facilities = checkpointed(
        filter_non_duplicates(stints, FACILITY_CODE)
        .filter(is_completed())
        .groupBy(FACILITY_CODE)
        .agg(F.count("*").alias("rows"), *named(feature_exprs))
        .filter(F.col("rows") >= MIN_ROWS)
        .drop("rows")
    )
    feature_stats = facilities.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_exprs)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_exprs, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return facilities.withColumn("cluster_no", F.lit(0))
    features_df = facilities.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, predictionCol="cluster_no", seed=seed, maxIter=100, tol=0.01
        ).fit(features_df)

    best_model = min(
        run_in_parallel(stints.sparkSession, fit_kmeans, range(KMEANS_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")

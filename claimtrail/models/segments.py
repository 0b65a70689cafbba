"""Cluster plans by the rejection and unfilled rates of patients starting a product."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from claimtrail.reports.access import rejected_first
from claimtrail.session import checkpointed, run_concurrently

_RATE_COLUMNS = ("reject_rate", "unfilled_rate")


def plan_rates(journey: DataFrame, min_attempts: int = 10) -> DataFrame:
    """Compute the rejection rate and approved-but-unfilled rate of each plan with at least `min_attempts` attempts."""
    unfilled = col("first_appr_date").isNotNull() & col("first_fill_date").isNull()
    plans = journey.groupBy(col("first_rx_prim_plan_key").alias("prim_plan_key")).agg(
        count("*").alias("attempts"),
        (count_if(rejected_first()) / count("*")).alias("reject_rate"),
        (count_if(unfilled) / count("*")).alias("unfilled_rate"),
    )
    return plans.filter(
        col("prim_plan_key").isNotNull() & (col("attempts") >= min_attempts)
    )


def segment_plans(
    rates: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each plan a `segment` by running k-means on the two unscaled rates.

    K-means can converge to a poor local optimum, so it is run with several seeds. The run with the fewest empty
    clusters is kept, with ties broken by lowest training cost.
    """
    plans = checkpointed(rates, "plan-rates").withColumn(
        "features", array_to_vector(array(*_RATE_COLUMNS))
    )
    if plans.isEmpty():
        return plans.select(*rates.columns, lit(0).alias("segment"))

    def fit_kmeans(seed: int) -> tuple[int, float, int, KMeansModel]:
        # One initialisation step per additional centroid finds them all, even with very few distinct points.
        model = KMeans(
            k=num_segments,
            initSteps=num_segments - 1,
            seed=seed,
            predictionCol="segment",
        ).fit(plans)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost, seed, model

    *_, best_model = min(
        run_concurrently(plans.sparkSession, fit_kmeans, range(num_runs))
    )
    return best_model.transform(plans).drop("features")

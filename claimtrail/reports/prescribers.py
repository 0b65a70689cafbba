"""New patient starts by prescriber. Each journey is attributed to the prescriber of its first attempt, if known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    when,
)

from claimtrail.functions.dates import milestone_month, milestone_year
from claimtrail.operators.components import connected_components
from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed
from claimtrail.study import ATTEMPT, MILESTONES, PATIENT, PRODUCT

PROVIDER = "provider_id"


def _attribute_to_prescriber(journey: DataFrame) -> DataFrame:
    return journey.withColumn(PROVIDER, col(ATTEMPT.column(PROVIDER))).dropna(
        subset=[PROVIDER]
    )


def top_prescribers(journey: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` prescribers by attempts for each product and year, with their share of the total.

    The product-year subtotal is ranked with the prescriber rows and sorts first. This lets each task emit only its
    local top rows, and avoids a window over all prescribers to compute the share.
    """
    group_keys = [PRODUCT, "attempt_year"]
    volumes = (
        _attribute_to_prescriber(journey)
        .withColumn("attempt_year", milestone_year(ATTEMPT))
        .groupingSets([group_keys, [*group_keys, PROVIDER]], *group_keys, PROVIDER)
        .agg(F.count("*").alias("attempts"), F.count("first_fill_date").alias("filled"))
    )
    sort_order = [desc("attempts"), desc("filled"), asc_nulls_first(PROVIDER)]
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(*sort_order)
    )
    top_rows = volumes.withColumn("position", row_number).filter(
        col("position") <= count + 1
    )
    share = col("attempts") / F.max("attempts").over(Window.partitionBy(*group_keys))
    rank = (col("position") - 1).alias("rank_no")
    return top_rows.select(
        *group_keys, rank, PROVIDER, "attempts", "filled", share.alias("share")
    ).filter("rank_no > 0")


def compute_prescriber_deciles(journey: DataFrame) -> DataFrame:
    """Assign prescribers to deciles of roughly equal attempt volume, with 10 the highest. Ties share a decile.

    Deciles are computed over distinct attempt counts, of which there are at most sqrt(2n) for n journeys. This bounds
    the unpartitioned window and the broadcast: ten billion journeys produce fewer than 150,000 rows.
    """
    prescribers = (
        _attribute_to_prescriber(journey)
        .groupBy(PROVIDER, PRODUCT)
        .count()
        .groupBy(PROVIDER)
        .agg(F.sum("count").alias("attempts"), F.count("*").alias("product_count"))
    )
    volumes = prescribers.groupBy("attempts").agg(F.sum("attempts").alias("volume"))
    cumulative_window = Window.orderBy(desc("attempts"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiers = volumes.select(
        "attempts",
        (F.sum("volume").over(cumulative_window) - col("volume")).alias("volume_above"),
        F.sum("volume").over(total_window).alias("total"),
    )
    decile = expr("10 - (10 * volume_above) DIV total").cast("int").alias("decile")
    return prescribers.join(broadcast(tiers), "attempts").select(
        *prescribers.columns, "volume_above", decile
    )


def compute_prescriber_adoption(journey: DataFrame) -> DataFrame:
    """Count attempts and active, first-time and cumulative prescribers by product and month."""
    attempt_counts = (
        _attribute_to_prescriber(journey)
        .groupBy(PRODUCT, PROVIDER, milestone_month(ATTEMPT).alias("month_start"))
        .count()
    )
    first_month = F.min("month_start").over(Window.partitionBy(PRODUCT, PROVIDER))
    monthly_counts = (
        attempt_counts.withColumn("is_new", col("month_start") == first_month)
        .groupBy(PRODUCT, "month_start")
        .agg(
            F.sum("count").alias("attempts"),
            F.count("*").alias("writers"),
            count_if("is_new").alias("new_writers"),
        )
    )
    cumulative_window = Window.partitionBy(PRODUCT).orderBy("month_start")
    return monthly_counts.withColumn(
        "total_writers", F.sum("new_writers").over(cumulative_window)
    )


def find_prescriber_networks(journey: DataFrame) -> DataFrame:
    """Group prescribers into connected components, linking those that appear on the same patient's milestones.

    Each of a patient's prescribers (at most three per basket product) gets an edge to the one with the lowest ID. This
    yields the same components as linking all pairs, and attributes each patient to one prescriber for counting.
    """
    providers = array(*[milestone.column(PROVIDER) for milestone in MILESTONES])
    patient_providers = journey.select(
        PATIENT, explode(providers).alias(PROVIDER)
    ).dropna()
    care_teams = patient_providers.groupBy(PATIENT).agg(
        collect_set(PROVIDER).alias("team")
    )
    edges = care_teams.select(
        array_min("team").alias("anchor"), explode("team").alias(PROVIDER)
    )
    edges = checkpointed(edges.groupBy("anchor", PROVIDER).count(), "links")

    components = connected_components(
        edges.select("anchor", PROVIDER)
    ).withColumnRenamed("node", PROVIDER)
    patient_count = when(col("anchor") == col(PROVIDER), col("count")).otherwise(0)
    members = (
        edges.groupBy(PROVIDER)
        .agg(F.sum(patient_count).alias("patients"))
        .join(components, PROVIDER, "left")
    )
    members = members.withColumn("component", coalesce("component", PROVIDER))
    networks = members.groupBy("component").agg(
        F.min(PROVIDER).alias("network_id"),
        F.count("*").alias("network_size"),
        F.sum("patients").alias("network_patients"),
    )
    labelled_members = lookup_join(
        members, checkpointed(networks, "networks"), ["component"]
    )
    return labelled_members.drop("component", "patients")

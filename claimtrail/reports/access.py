"""Reports on access barriers between a prescription and a fill: plan rejections, cost and pharmacy channel.

Functions that take a `journey` accept either a stored journey table or an outline with the required columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from claimtrail.functions.claims import has_status, is_final
from claimtrail.functions.measures import holds
from claimtrail.operators.basket import deduplicate_claims
from claimtrail.operators.outline import first_date, first_status
from claimtrail.study import JOURNEY_KEY, PAID, PRODUCT, REJECTED, REVERSED

# An approval without a fill within this many days counts as abandoned.
ABANDONMENT_DAYS = 30


def rejected_first() -> Column:
    """Return whether the journey's first attempt was rejected."""
    return col("first_rx_status") == REJECTED


def abandoned() -> Column:
    """Return whether an approved journey has no fill within `ABANDONMENT_DAYS`, even if the data ends sooner."""
    return ~holds(col("days_appr_to_fill") <= ABANDONMENT_DAYS)


def plan_scorecard(journey: DataFrame) -> DataFrame:
    """Compute the first-attempt rejection rate and the outcomes of rejected patients for each product and plan."""
    is_rejected = rejected_first()
    plan_changed = col("first_appr_prim_plan_key") != col("first_rx_prim_plan_key")
    plan_counts = journey.groupBy(
        PRODUCT, col("first_rx_prim_plan_key").alias("prim_plan_key")
    ).agg(
        count("*").alias("attempts"),
        count_if(is_rejected).alias("rejected"),
        count_if(is_rejected & (col("days_rx_to_appr") <= 30)).alias("overturned_30"),
        count_if(is_rejected & plan_changed).alias("changed_plan"),
        count_if(is_rejected & col("first_appr_date").isNull()).alias("never_approved"),
    )
    product_window = Window.partitionBy(PRODUCT)
    return plan_counts.withColumns(
        {
            "reject_rate": col("rejected") / col("attempts"),
            "group_reject_rate": F.sum("rejected").over(product_window)
            / F.sum("attempts").over(product_window),
        }
    )


def compute_reject_recovery(journey: DataFrame) -> DataFrame:
    """Count rejected first attempts by resolved reject code, with later fills and the mean days to fill.

    Also requires the attempt's raw code, `first_rx_reject_cd`, which is only available in an outline.
    """
    resolved_code = col("first_rx_rej_code")
    return (
        journey.filter(rejected_first())
        .groupBy(PRODUCT, resolved_code.alias("rej_code"))
        .agg(
            count("*").alias("rejected"),
            count_if(resolved_code != col("first_rx_reject_cd")).alias("recoded"),
            count("first_fill_date").alias("filled"),
            count_if(col("days_rx_to_fill") == 0).alias("filled_same_day"),
            avg("days_rx_to_fill").alias("mean_days_to_fill"),
        )
    )


def compute_abandonment_by_cost(journey: DataFrame) -> DataFrame:
    """Compute the abandonment rate of approved journeys by quoted 30-day out-of-pocket cost band."""
    # Summing exactly and dividing as a double avoids the rounding of a decimal average.
    mean_cost = try_divide(
        F.sum("first_appr_opc_30").cast("double"), count("first_appr_opc_30")
    )
    return (
        journey.dropna(subset=["first_appr_date"])
        .groupBy(PRODUCT, col("first_appr_opc_30_index").alias("cost_band"))
        .agg(
            count("*").alias("approvals"),
            count_if(col("first_appr_status") == REVERSED).alias("reversed_first"),
            count_if(abandoned()).alias("abandoned"),
            (count_if(abandoned()) / count("*")).alias("abandonment_rate"),
            mean_cost.alias("mean_opc_30"),
        )
    )


def secondary_savings(journey: DataFrame) -> DataFrame:
    """Compute first-fill savings per secondary plan, split by whether the source reports secondary plans."""
    primary_copay = col("first_fill_prim_copay")
    final_cost = col("first_fill_opc")
    has_costs = primary_copay.isNotNull() & final_cost.isNotNull()
    total_copay = F.sum(when(has_costs, primary_copay))
    total_final_cost = F.sum(when(has_costs, final_cost))
    return (
        journey.dropna(subset=["first_fill_date"])
        .withColumnsRenamed(
            {"first_fill_cob_yn": "cob_yn", "first_fill_sec_plan_key": "sec_plan_key"}
        )
        .groupBy(PRODUCT, "cob_yn", "sec_plan_key")
        .agg(
            count("*").alias("fills"),
            count_if(has_costs).alias("priced"),
            count_if(final_cost < primary_copay).alias("reduced"),
            total_copay.alias("total_prim_copay"),
            total_final_cost.alias("total_opc"),
            (total_copay - total_final_cost)
            .cast("decimal(28,2)")
            .alias("total_saving"),
        )
    )


def compute_channel_shift(journey: DataFrame) -> DataFrame:
    """Count filled journeys by attempt channel and fill channel.

    Also requires `first_rx_pharmacy_id` and `first_fill_pharmacy_id`, which are only available in an outline.
    """
    pharmacy_changed = col("first_rx_pharmacy_id") != col("first_fill_pharmacy_id")
    return (
        journey.dropna(subset=["first_fill_date"])
        .withColumnsRenamed(
            {"first_rx_chnl_cd": "rx_chnl_cd", "first_fill_chnl_cd": "fill_chnl_cd"}
        )
        .groupBy(PRODUCT, "rx_chnl_cd", "fill_chnl_cd")
        .agg(
            count("*").alias("journeys"),
            count_if(pharmacy_changed).alias("changed_pharmacy"),
            avg("days_rx_to_fill").alias("mean_days_to_fill"),
        )
    )


def hidden_rejection_impact(basket_claims: DataFrame) -> DataFrame:
    """Compare first attempts derived from all claims with those from final claims only, in a single pass."""
    include_all = lit(True)
    journeys = basket_claims.groupBy(*JOURNEY_KEY).agg(
        first_date(include_all).alias("date"),
        (first_status(include_all) == REJECTED).alias("rejected"),
        first_date(is_final()).alias("final_date"),
        (first_status(is_final()) == REJECTED).alias("final_rejected"),
    )
    product_counts = journeys.groupBy(PRODUCT).agg(
        count("*").alias("journeys"),
        count_if("rejected").alias("rejected_all"),
        count("final_date").alias("journeys_final"),
        count_if("final_rejected").alias("rejected_final"),
        count_if(col("rejected") & ~col("final_rejected")).alias("hidden_only"),
        count_if(col("final_date") > col("date")).alias("date_moved"),
    )
    return product_counts.withColumns(
        {
            "reject_rate_all": try_divide("rejected_all", "journeys"),
            "reject_rate_final": try_divide("rejected_final", "journeys_final"),
        }
    )


def compute_effort_before_fill(basket_claims: DataFrame) -> DataFrame:
    """Count each journey's rejections and reversals before its first fill, and the days, plans and pharmacies tried.

    Joining the fill date back to the claims would cause skew, sending all claims of a placeholder patient ID to one
    task. Instead, claims are aggregated to one row per day, per plan and per pharmacy of the journey, each with its
    first failure date. Paid claims sort last within a day, so a failure on the fill date counts as before the fill.
    """
    dimensions = {
        "days_tried": "svc_dt",
        "plans_tried": "prim_plan_key",
        "pharmacies_tried": "pharmacy_id",
    }
    failed_claims = deduplicate_claims(
        basket_claims.filter(has_status(REJECTED, REVERSED)),
        PRODUCT,
        "seq",
        "reject_cd",
        *dimensions.values(),
    )
    failures = (
        failed_claims.withColumn("failed_on", col("svc_dt"))
        .groupingSets(
            [[*JOURNEY_KEY, column] for column in dimensions.values()],
            *JOURNEY_KEY,
            *dimensions.values(),
        )
        .agg(
            F.min("failed_on").alias("failed_on"),
            count_if(has_status(REJECTED)).alias("rejections"),
            count_if(has_status(REVERSED)).alias("reversals"),
            F.max(when(has_status(REJECTED), struct("seq", "reject_cd"))).alias(
                "last_rejection"
            ),
        )
    )
    fills = (
        basket_claims.filter(has_status(PAID))
        .groupBy(*JOURNEY_KEY)
        .agg(F.min("svc_dt").alias("filled_on"))
    )
    fill_date = F.min("filled_on").over(Window.partitionBy(*JOURNEY_KEY))
    events = failures.unionByName(fills, allowMissingColumns=True).withColumn(
        "first_fill_date", fill_date
    )

    is_before_fill = col("failed_on") <= coalesce("first_fill_date", "failed_on")
    is_failure_day = is_before_fill & col("svc_dt").isNotNull()
    return events.groupBy(*JOURNEY_KEY, "first_fill_date").agg(
        *[
            F.sum(when(is_failure_day, col(name)).otherwise(0)).alias(name)
            for name in ("rejections", "reversals")
        ],
        *[
            count(when(is_before_fill, col(column))).alias(name)
            for name, column in dimensions.items()
        ],
        F.max(when(is_failure_day, col("last_rejection")))["reject_cd"].alias(
            "last_reject_cd"
        ),
    )

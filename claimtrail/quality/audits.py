"""Input data quality audits: excluded rows, duplicates, late-arriving claims and coverage gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    to_json,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from claimtrail.functions.claims import (
    CLAIM_KEY,
    in_encounter,
    missing_key_reason,
    unknown_status_reason,
)
from claimtrail.functions.dates import service_period
from claimtrail.functions.matching import collate_code_columns, collate_for_study
from claimtrail.functions.measures import holds
from claimtrail.operators.basket import deduplicate_claims
from claimtrail.operators.dimensions import with_data_grade
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.winners import reached, count_products_sharing_claim
from claimtrail.sources.inputs import Inputs
from claimtrail.sources.schemas import require_columns
from claimtrail.study import ATTEMPT, JOURNEY_KEY, MILESTONES, PATIENT, Study

USABLE = "usable"
OUTSIDE_BASKET = "outside_basket"

# The lifecycle status of a source that reports all its rejections and reversals.
FULL_LIFECYCLE = "FULL"


def with_exclusion_reason(
    claims: DataFrame, products: DataFrame, study: Study
) -> DataFrame:
    """Add a `reason` column with the first rule that excludes each claim row from the journey, or `usable`."""
    require_columns(products, [study.group_col], "products")
    in_basket = bool_or(
        holds(collate_for_study(col(study.group_col), study).isin(*study.basket))
    )
    codes = products.groupBy(collate_for_study(col("ndc"), study).alias("ndc_cd")).agg(
        in_basket.alias("_studied")
    )
    reason = coalesce(
        when(col("_studied").isNull(), "unknown_ndc").when(
            ~col("_studied"), OUTSIDE_BASKET
        ),
        unknown_status_reason(),
        when(~in_encounter(), "null_final_flag"),
        missing_key_reason(),
        lit(USABLE),
    )
    joined = lookup_join(collate_code_columns(claims, study), codes, ["ndc_cd"], "left")
    return joined.select(*claims.columns, reason.alias("reason"))


def get_invalid_claims(classified_claims: DataFrame) -> DataFrame:
    """Return the rows whose `reason` is a data quality error rather than a study filter."""
    return classified_claims.filter(~col("reason").isin(USABLE, OUTSIDE_BASKET))


def count_exclusions_by_supplier(classified_claims: DataFrame) -> DataFrame:
    """Return the row count, distinct claim count and service date range for each supplier and `reason`."""
    claim_counts = classified_claims.groupBy(
        "supplier_id", "reason", *CLAIM_KEY
    ).count()
    return claim_counts.groupBy("supplier_id", "reason").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("claim_count"),
        F.min("svc_dt").alias("min_svc_dt"),
        F.max("svc_dt").alias("max_svc_dt"),
    )


def count_duplicates_by_supplier(claims: DataFrame) -> DataFrame:
    """Count duplicate claims per supplier and check whether they are exact duplicates.

    The jobs assume that rows with the same claim key are identical. `conflicting_claims` counts the keys that
    violate this; a journey keeps one of those rows, while a count may include several. Each key is attributed to
    its minimum `supplier_id`. Rows are compared by hash to avoid shuffling full rows.
    """
    row_hash = xxhash64(to_json(struct(*claims.columns)))
    key_stats = claims.groupBy(*CLAIM_KEY).agg(
        F.min("supplier_id").alias("supplier_id"),
        F.count("*").alias("copies"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
    )
    return key_stats.groupBy("supplier_id").agg(
        F.count("*").alias("claims"),
        count_if(col("copies") > 1).alias("repeated_claims"),
        count_if("conflicting").alias("conflicting_claims"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
        F.max("copies").alias("most_copies"),
    )


def audit_dimension_keys(inputs: Inputs, group_col: str) -> DataFrame:
    """Find dimension keys that are `missing`, `conflicting` (a drug code mapped to several products) or `repeated`.

    The claims are scanned once for all three dimensions and aggregated by key before the join.
    """
    require_columns(inputs.products, [group_col], "products")
    # Dimension name -> (table, dimension key, foreign key in the claims, attribute that the key must determine).
    dimensions = {
        "products": (inputs.products, "ndc", "ndc_cd", col(group_col)),
        "pharmacies": (inputs.pharmacies, "pharmacy_id", "pharmacy_id", lit(None)),
        "data_grades": (inputs.data_grades, "data_grade", "data_grade", lit(None)),
    }
    keys = ["dimension_nm", "key_txt"]
    dim_dfs, claim_refs = [], []
    for name, (table, dim_key, foreign_key, attribute) in dimensions.items():
        dim_df = table.select(
            lit(name), col(dim_key).cast("string"), attribute.cast("string")
        )
        dim_dfs.append(dim_df.toDF(*keys, "meaning"))
        claim_refs.append(
            struct(
                lit(name).alias(keys[0]), col(foreign_key).cast("string").alias(keys[1])
            )
        )

    by_value = reduce(DataFrame.union, dim_dfs).groupBy(*keys, "meaning").count()
    dim_counts = by_value.groupBy(*keys).agg(
        F.sum("count").alias("dimension_rows"), F.count("*").alias("meanings")
    )
    usage = (
        inputs.claims.select(inline(array(*claim_refs)))
        .groupBy(*keys)
        .agg(F.count("*").alias("claim_rows"))
    )
    joined = dim_counts.join(usage, keys, "full").dropna(subset=keys).fillna(0)
    problem = (
        when(col("dimension_rows") == 0, "missing")
        .when(col("meanings") > 1, "conflicting")
        .when(col("dimension_rows") > 1, "repeated")
    )
    return joined.select(
        *keys, problem.alias("problem"), "dimension_rows", "claim_rows"
    ).dropna(subset=["problem"])


def find_duplication_causes(multiplicities: DataFrame) -> DataFrame:
    """Find the milestone claims that would duplicate journey rows, with the three counts that explain the fan-out."""
    causes = [
        when(
            reached(milestone),
            struct(
                lit(milestone.tag).alias("milestone"),
                col(f"{milestone.tag}.prim_claim_id").alias("prim_claim_id"),
                col(f"{milestone.tag}.copies").alias("claim_copies"),
                coalesce(f"{milestone.tag}.pharmacy_rows", lit(0)).alias(
                    "pharmacy_rows"
                ),
                count_products_sharing_claim(milestone).alias("sharing_groups"),
            ),
        )
        for milestone in MILESTONES
    ]
    unpivoted = multiplicities.filter(reached(ATTEMPT)).select(
        *JOURNEY_KEY, inline(array(*causes))
    )
    return unpivoted.filter(
        greatest("claim_copies", "pharmacy_rows", "sharing_groups") > 1
    )


def find_late_claim_changes(basket_claims: DataFrame) -> DataFrame:
    """Find milestones whose first reported date was moved earlier by a late-arriving claim. Requires `loaded_ts`."""
    by_load_time = struct(
        col("loaded_ts").alias("reported_ts"), col("svc_dt").alias("reported_date")
    )
    by_service_date = struct(
        col("svc_dt").alias("final_date"), col("loaded_ts").alias("settled_ts")
    )
    histories = [
        struct(
            lit(milestone.tag).alias("milestone"),
            F.min(when(col(milestone.qualifier), by_load_time)).alias("reported"),
            F.min(when(col(milestone.qualifier), by_service_date)).alias("settled"),
        )
        for milestone in MILESTONES
    ]
    return (
        basket_claims.groupBy(*JOURNEY_KEY)
        .agg(array(*histories).alias("histories"))
        .select(*JOURNEY_KEY, inline("histories"))
        .select(
            *JOURNEY_KEY,
            "milestone",
            "reported.*",
            "settled.settled_ts",
            "settled.final_date",
        )
        .withColumn("days_moved", datediff("reported_date", "final_date"))
        .filter(col("days_moved") > 0)
    )


def compute_supplier_coverage(
    claims: DataFrame, data_grades: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Count claims, patients, full-lifecycle claims and late claims by supplier and month, including empty months.

    An existing patient looks new when their supplier resumes after a gap, so gaps here indicate false first claims.
    """
    deduplicated = deduplicate_claims(
        claims.dropna(subset=["svc_dt"]), "supplier_id", "data_grade", "loaded_ts"
    )
    counts = {
        "claims": F.count("*"),
        "patients": count_distinct(PATIENT),
        "full_lifecycle": count_if(col("lifecycle_status") == FULL_LIFECYCLE),
        "late_claims": count_if(
            datediff(to_date("loaded_ts"), "svc_dt") > late_after_days
        ),
    }
    active_months = (
        with_data_grade(deduplicated, data_grades)
        .groupBy("supplier_id", trunc("svc_dt", "month").alias("month"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumn("period", service_period(claims))
    )

    # Fill gaps: each active month generates the empty months after it, and a supplier's first also those before it.
    month_window = Window.partitionBy("supplier_id").orderBy("month")
    is_first = lag("month").over(month_window).isNull()
    ranges = active_months.withColumns(
        {
            "since": when(is_first, trunc("period.first", "month")).otherwise(
                col("month")
            ),
            "until": coalesce(
                date_sub(lead("month").over(month_window), 1), "period.last"
            ),
        }
    )
    months = ranges.withColumn(
        "month_start", explode(sequence("since", "until", expr("INTERVAL 1 MONTH")))
    )
    is_active = col("month_start") == col("month")
    coverage = months.select(
        "supplier_id",
        "month_start",
        *[when(is_active, col(name)).otherwise(0).alias(name) for name in counts],
    )
    previous_count = lag("claims").over(
        Window.partitionBy("supplier_id").orderBy("month_start")
    )
    return coverage.withColumn("change_rate", try_divide("claims", previous_count) - 1)

"""New-to-brand volume, market share, source of business and product switching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    grouping,
    grouping_id,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zip_with,
)

from claimtrail.functions.claims import has_status, product_type
from claimtrail.functions.dates import milestone_month, milestone_year, month_number
from claimtrail.functions.measures import share
from claimtrail.operators.basket import deduplicate_claims
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.sequencing import with_next_value
from claimtrail.reports.access import rejected_first
from claimtrail.sources.schemas import require_columns
from claimtrail.study import (
    APPROVAL,
    ATTEMPT,
    FILL,
    JOURNEY_KEY,
    PAID,
    PATIENT,
    PRODUCT,
)

_TYPE_CODE = "mkted_prod_typ_cd"


def compute_funnel(journey: DataFrame) -> DataFrame:
    """Count attempts, approvals and fills by product and attempt year (level 0), by product (1) and overall (2)."""
    # Patients are unique within a product. For the overall distinct count, flag one journey per patient.
    is_representative = col(PRODUCT) == F.min(PRODUCT).over(Window.partitionBy(PATIENT))
    flagged = journey.withColumns(
        {
            "attempt_year": milestone_year(ATTEMPT),
            "stands_for_patient": is_representative,
        }
    )
    grouped = flagged.rollup(PRODUCT, "attempt_year")
    count_exprs = {
        "attempts": count("*"),
        "rejected_first": count_if(rejected_first()),
        "approved": count("first_appr_date"),
        "filled": count("first_fill_date"),
        "patients": when(
            grouping(PRODUCT) == 1, count_if("stands_for_patient")
        ).otherwise(count("*")),
    }
    total_level = bit_count(grouping_id()).alias("total_level")
    totals = grouped.agg(
        total_level, *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return totals.select(
        "total_level",
        PRODUCT,
        "attempt_year",
        *count_exprs,
        try_divide("approved", "attempts").alias("approval_rate"),
        try_divide("filled", "attempts").alias("fill_rate"),
    )


def compute_monthly_share(journey: DataFrame) -> DataFrame:
    """Count milestones by product and month of occurrence, with first-fill share and a rolling three-month fill sum."""
    measures = {"attempts": ATTEMPT, "approvals": APPROVAL, "fills": FILL}
    events = [
        struct(
            lit(name).alias("measure"), milestone_month(milestone).alias("month_start")
        )
        for name, milestone in measures.items()
    ]
    monthly_counts = (
        journey.select(PRODUCT, inline(array(*events)))
        .dropna(subset=["month_start"])
        .groupBy(PRODUCT, "month_start")
        .agg(*[count_if(col("measure") == name).alias(name) for name in measures])
    )
    rolling_window = (
        Window.partitionBy(PRODUCT)
        .orderBy(month_number("month_start"))
        .rangeBetween(-2, 0)
    )
    return monthly_counts.withColumns(
        {
            "fill_share": share("fills", "month_start"),
            "fills_3m": F.sum("fills").over(rolling_window),
        }
    )


def classify_product_types(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Return each NDC's marketed name, brand or generic label and distinct paid claim count."""
    require_columns(products, ["mkted_prod_nm", _TYPE_CODE], "products")
    paid_claims = deduplicate_claims(claims.filter(has_status(PAID)), "ndc_cd")
    claim_counts = paid_claims.groupBy(col("ndc_cd").alias("ndc")).agg(
        count("*").alias("paid_claims")
    )
    codes = products.select("ndc", "mkted_prod_nm", _TYPE_CODE).distinct()
    labelled_codes = codes.withColumn("product_type", product_type(col(_TYPE_CODE)))
    return labelled_codes.join(claim_counts, "ndc", "left").fillna({"paid_claims": 0})


def brand_generic_conversion(journey: DataFrame, products: DataFrame) -> DataFrame:
    """Count journeys by attempted and filled product type.

    Reads `first_rx_ndc_cd` and `first_fill_ndc_cd` from an outline. An NDC with multiple type codes uses the minimum.
    """
    require_columns(products, [_TYPE_CODE], "products")
    ndc = col("ndc").cast(journey.schema[ATTEMPT.column("ndc_cd")].dataType)
    type_lookup = products.groupBy(ndc).agg(
        coalesce(product_type(F.min(_TYPE_CODE)), lit("UNKNOWN"))
    )
    for milestone in (ATTEMPT, FILL):
        join_key = milestone.column("ndc_cd")
        journey = lookup_join(
            journey,
            type_lookup.toDF(join_key, f"{milestone.tag}_type"),
            [join_key],
            "left",
        )
    grouped = journey.fillna({"fill_type": "NOT FILLED"}).groupBy(
        PRODUCT, "rx_type", "fill_type"
    )
    return grouped.agg(count("*").alias("journeys")).withColumn(
        "share", share("journeys", PRODUCT, "rx_type")
    )


def class_flow(journey: DataFrame) -> DataFrame:
    """Count patients by their first attempted product in the basket and their first filled product, if any."""

    def get_earliest_milestone(seq_col: str, *extra_cols: str) -> Column:
        return F.min(
            when(col(seq_col).isNotNull(), struct(seq_col, PRODUCT, *extra_cols))
        )

    patients = journey.groupBy(PATIENT).agg(
        get_earliest_milestone(
            "first_rx_seq", "first_rx_status", "first_rx_date"
        ).alias("tried"),
        get_earliest_milestone("first_fill_seq", "first_fill_date").alias("filled"),
    )
    flows = patients.groupBy(
        col(f"tried.{PRODUCT}").alias("rx_group"),
        col("tried.first_rx_status").alias("rx_status"),
        col(f"filled.{PRODUCT}").alias("fill_group"),
    ).agg(
        count("*").alias("patients"),
        avg(datediff("filled.first_fill_date", "tried.first_rx_date")).alias(
            "mean_days_to_fill"
        ),
    )
    patient_share = share("patients", "rx_group", "rx_status").alias("share")
    return flows.select(
        "rx_group",
        "rx_status",
        "fill_group",
        "patients",
        patient_share,
        "mean_days_to_fill",
    )


def classify_source_of_business(basket_claims: DataFrame) -> DataFrame:
    """Classify each first fill as `new`, a `switch` from the previously filled product, or an `add_on` to it.

    The windows run over a patient's distinct fill dates, so their size is bounded by the date range, not claim volume.
    """
    fill_dates = (
        basket_claims.filter(FILL.qualifier)
        .select(*JOURNEY_KEY, "svc_dt")
        .distinct()
        .repartition(PATIENT)
    )
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    fill_dates = fill_dates.withColumns(
        {
            "first_fill_date": F.min("svc_dt").over(journey_window),
            "last_date": F.max("svc_dt").over(journey_window),
        }
    )
    epoch_day = unix_date("svc_dt")
    prior_days_window = (
        Window.partitionBy(PATIENT)
        .orderBy(epoch_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # Fills before a product's first fill belong to other products. The min struct picks the latest date, then min name.
    prior_fill = F.min(
        struct((-epoch_day).alias("age"), PRODUCT, "svc_dt", "last_date")
    ).over(prior_days_window)
    first_fills = fill_dates.withColumn("prior", prior_fill).filter(
        col("svc_dt") == col("first_fill_date")
    )
    source = (
        when(col("prior").isNull(), "new")
        .when(col("prior.last_date") > col("first_fill_date"), "add_on")
        .otherwise("switch")
    )
    return first_fills.select(
        *JOURNEY_KEY,
        "first_fill_date",
        col(f"prior.{PRODUCT}").alias("prior_group"),
        col("prior.svc_dt").alias("prior_fill_date"),
        source.alias("source_nm"),
    )


def count_fill_transitions(basket_claims: DataFrame) -> DataFrame:
    """Count product transitions between consecutive fills. A null `next_group` marks a patient's last fill."""
    fills = basket_claims.filter(FILL.qualifier).select(*JOURNEY_KEY, "seq").distinct()
    transitions = with_next_value(
        fills, [PATIENT], ["seq", PRODUCT], PRODUCT, "next_group"
    )
    return transitions.groupBy(PRODUCT, "next_group").agg(count("*").alias("moves"))


def forecast_patient_share(transitions: DataFrame, steps: int = 24) -> DataFrame:
    """Forecast patient share after each of the next `steps` fills from the output of `count_fill_transitions`.

    Uses a Markov chain initialised from each patient's last filled product. The transition matrix has only one entry
    per pair of basket products, so it is aggregated into a single row and iterated there.
    """
    has_next_fill = col("next_group").isNotNull()
    product_states = transitions.groupBy(PRODUCT).agg(
        F.sum(when(has_next_fill, 0).otherwise(col("moves"))).alias("patients"),
        F.sum(when(has_next_fill, col("moves"))).alias("leaving"),
        map_from_entries(
            collect_list(when(has_next_fill, struct("next_group", "moves")))
        ).alias("to"),
    )
    chain = product_states.agg(
        collect_list(struct("*")).alias("states"), F.sum("patients").alias("patients")
    )

    def get_transition_probability(source: Column, target: Column) -> Column:
        identity_prob = (source[PRODUCT] == target[PRODUCT]).cast("double")
        observed_prob = (
            coalesce(try_element_at(source["to"], target[PRODUCT]), lit(0))
            / source["leaving"]
        )
        return coalesce(observed_prob, identity_prob)

    def compute_next_share(shares: Column, target: Column) -> Column:
        terms = zip_with(
            "states",
            shares,
            lambda source, weight: weight * get_transition_probability(source, target),
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    def append_next_step(history: Column, _: Column) -> Column:
        current_shares = element_at(history, -1)
        return array_append(
            history,
            transform(
                "states", lambda target: compute_next_share(current_shares, target)
            ),
        )

    initial_shares = transform(
        "states", lambda state: state["patients"] / col("patients")
    )
    history = aggregate(
        array_repeat(lit(0), steps),
        array(initial_shares).cast("array<array<double>>"),
        append_next_step,
    )
    forecast = chain.select("states", posexplode(history).alias("step_no", "shares"))
    share_map = map_from_arrays(col("states")[PRODUCT], "shares")
    return forecast.select(
        "step_no", explode(share_map).alias(PRODUCT, "share")
    ).select(PRODUCT, "step_no", "share")

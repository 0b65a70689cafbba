"""Post-build checks (step counts, grain and distribution) and comparisons between builds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from claimtrail.functions.dates import milestone_year
from claimtrail.operators.repeats import deduplicate_with_counts
from claimtrail.operators.steps import STEPS
from claimtrail.operators.winners import journey_multiplicity, reached
from claimtrail.study import (
    APPROVAL,
    ATTEMPT,
    FILL,
    JOURNEY_KEY,
    MILESTONES,
    PATIENT,
    PRODUCT,
    Milestone,
    Study,
)

# Category labels of the distribution report.
CATEGORIES = {ATTEMPT: "1-FIRST RX", APPROVAL: "2-FIRST APPR", FILL: "3-FIRST FILL"}


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))


def _build_step_report(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """Evaluate each step's count aggregate and return one row per step, with the change from its upstream step."""
    step_structs = [
        struct(
            lit(row_no).alias("row_no"),
            lit(step.label).alias("step"),
            col(step.label).alias("row_count"),
            (col(step.label) - (col(step.follows) if step.follows else None)).alias(
                "row_change"
            ),
        )
        for row_no, step in enumerate(STEPS, start=1)
    ]
    totals = df.agg(*[count.alias(label) for label, count in counts.items()])
    return totals.select(inline(array(*step_structs))).dropna(subset=["row_count"])


def get_tracked_step_counts(entries: DataFrame) -> DataFrame:
    """Return one build's step row counts from its tracker entries. Increases mean duplicates, decreases lost rows."""
    counts = {
        step.label: F.max(when(col("step") == step.label, col("row_count")))
        for step in STEPS
    }
    return _build_step_report(entries, counts)


def compute_projected_step_counts(multiplicities: DataFrame) -> DataFrame:
    """Compute the step row counts of a build that keeps duplicates, without materializing its rows."""
    return _build_step_report(
        multiplicities,
        {step.label: _sum_or_zero(step.rows_per_winner()) for step in STEPS},
    )


def grain(
    df: DataFrame, key_cols: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Compare the row count with the distinct key count, treating null as a key value.

    Returns one row per `tie_mode` in `weights`, which maps each mode to the number of rows an input row represents.
    """
    key_counts = df.groupBy(*key_cols).agg(
        *[F.sum(weight).alias(mode) for mode, weight in weights.items()]
    )
    mode_structs = [
        struct(
            lit(mode).alias("tie_mode"),
            _sum_or_zero(col(mode)).alias("row_count"),
            F.count("*").alias("key_count"),
        )
        for mode in weights
    ]
    report = key_counts.agg(array(*mode_structs).alias("lines")).select(inline("lines"))
    return report.withColumn("is_unique", col("row_count") == col("key_count"))


def check_journey_grain(journey: DataFrame, study: Study) -> DataFrame:
    """Check whether a journey table has exactly one row per patient and product."""
    return grain(
        journey,
        [PATIENT, study.group_col],
        {"all" if study.keep_repeats else "one": lit(1)},
    )


def check_projected_grain(multiplicities: DataFrame) -> DataFrame:
    """Check the projected journey grain with duplicates removed (`one`) and with duplicates kept (`all`)."""
    journeys = multiplicities.filter(reached(ATTEMPT))
    return grain(journeys, JOURNEY_KEY, {"one": lit(1), "all": journey_multiplicity()})


def count_milestones(
    journey: DataFrame, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Count journeys by milestone, year and source lifecycle status. Unreached milestones have null year and status."""
    milestone_structs = [
        struct(
            lit(CATEGORIES[milestone]).alias("category"),
            milestone_year(milestone).alias("first_rx_year"),
            col(milestone.column("lifecycle_status")).alias(
                "first_rx_lifecycle_status"
            ),
        )
        for milestone in milestones
    ]
    unpivoted = journey.select(inline(array(*milestone_structs)))
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("count_nbrxs"))


def sort_and_number_report(report: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort a small, aggregated report ascending with nulls first, and number its rows in `row_no`."""
    return report.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    ).orderBy("row_no")


def build_distribution_report(journey: DataFrame) -> DataFrame:
    """Build the numbered distribution report. Unusual volume for a year or status suggests a gap in the source."""
    return sort_and_number_report(
        count_milestones(journey),
        "category",
        "first_rx_year",
        "first_rx_lifecycle_status",
    )


def diff_journeys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize milestone changes by product between two journey tables with one row per patient and product.

    Matching row counts can hide many changes. A milestone is `gained`, `lost`, moved `earlier` or `later`, or
    `replaced` by another claim on the same day; all others are `unchanged`.
    """

    def classify_change(milestone: Milestone) -> Column:
        old_seq, new_seq = (
            col(f"{side}.{milestone.column('seq')}") for side in ("old", "new")
        )
        days_moved = datediff(
            *(f"{side}.{milestone.column('date')}" for side in ("new", "old"))
        )
        change = (
            when(old_seq == new_seq, "unchanged")
            .when(days_moved < 0, "earlier")
            .when(days_moved > 0, "later")
            .when(days_moved == 0, "replaced")
            .when(new_seq.isNotNull(), "gained")
            .when(old_seq.isNotNull(), "lost")
        )
        return struct(
            lit(milestone.tag).alias("milestone"),
            change.alias("change"),
            days_moved.alias("moved"),
        )

    joined = before.alias("old").join(after.alias("new"), list(JOURNEY_KEY), "full")
    changes = joined.select(
        PRODUCT, inline(array(*map(classify_change, MILESTONES)))
    ).dropna(subset=["change"])
    return changes.groupBy(PRODUCT, "milestone", "change").agg(
        F.count("*").alias("journeys"), avg("moved").alias("mean_days_moved")
    )


def build_tracker_history(tracker: DataFrame) -> DataFrame:
    """Deduplicate the tracker rows, number them in step order and add the change from each step's previous run."""
    run_window = Window.partitionBy("step").orderBy(
        "completed_time", "row_count", "table_name"
    )
    offset_window = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    entries = deduplicate_with_counts(tracker)
    offsets = (
        entries.groupBy("step")
        .count()
        .select("step", F.sum("count").over(offset_window).alias("offset"))
    )
    history = entries.join(offsets, "step").select(
        (coalesce("offset", lit(0)) + row_number().over(run_window)).alias("row_no"),
        *entries.columns,
        lag("row_count").over(run_window).alias("previous_count"),
    )
    change = col("row_count") - col("previous_count")
    return history.withColumns(
        {"row_change": change, "change_rate": try_divide(change, "previous_count")}
    )

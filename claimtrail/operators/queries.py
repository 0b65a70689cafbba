"""Queries that build the milestone tables, or run their individual operators, on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimtrail.functions import dates
from claimtrail.functions.claims import CLAIM_KEY, has_required_keys
from claimtrail.functions.matching import collate_code_columns
from claimtrail.functions.measures import yes_no_flag
from claimtrail.operators import assembly, dimensions, journey, milestones
from claimtrail.operators.basket import basket_claims, select_class_candidates
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.outline import journey_outline
from claimtrail.operators.steps import STEPS, DetailStep
from claimtrail.operators.timeline import first_seq
from claimtrail.operators.winners import select_milestone_claims
from claimtrail.session import checkpointed
from claimtrail.sources import schemas
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.study import (
    APPROVAL,
    ATTEMPT,
    DEFAULT_STUDY,
    FILL,
    JOURNEY_KEY,
    MILESTONES,
    PATIENT,
    PRODUCT,
    Study,
)


def first_attempt(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the sequence key of each patient's first rejected, reversed or paid claim for each product."""
    return milestones.milestone_keys(Inputs(spark, data_dir), study, ATTEMPT)


def first_approval(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the sequence key of each patient's first reversed or paid claim for each product."""
    return milestones.milestone_keys(Inputs(spark, data_dir), study, APPROVAL)


def first_fill(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the sequence key of each patient's first paid claim for each product."""
    return milestones.milestone_keys(Inputs(spark, data_dir), study, FILL)


def first_attempt_detail(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the plan, cost, grade, channel and resolved reject code of each first attempt."""
    return milestones.build_milestone_detail(Inputs(spark, data_dir), study, ATTEMPT)


def first_approval_detail(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the plan, cost, grade and channel of each first approval."""
    return milestones.build_milestone_detail(Inputs(spark, data_dir), study, APPROVAL)


def first_fill_detail(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the plan, cost, grade and channel of each first fill."""
    return milestones.build_milestone_detail(Inputs(spark, data_dir), study, FILL)


def new_to_class_attempt(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag whether each first attempt of a product was also the patient's first in the drug class."""
    return milestones.new_to_class(Inputs(spark, data_dir), study, ATTEMPT)


def new_to_class_approval(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag whether each first approval of a product was also the patient's first in the drug class."""
    return milestones.new_to_class(Inputs(spark, data_dir), study, APPROVAL)


def new_to_class_fill(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag whether each first fill of a product was also the patient's first in the drug class."""
    return milestones.new_to_class(Inputs(spark, data_dir), study, FILL)


def filter_basket(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the claim rows whose drug code is in the basket, without fanning out by product."""
    inputs = Inputs(spark, data_dir)
    codes = dimensions.get_study_codes(inputs.products, study)
    return lookup_join(
        collate_code_columns(inputs.claims, study), codes, ["ndc_cd"], "left_semi"
    ).select(*CLAIM_KEY, "ndc_cd")


def join_product(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join claim rows to basket products on drug code, giving one row per matching product."""
    inputs = Inputs(spark, data_dir)
    codes = dimensions.get_study_codes(inputs.products, study)
    return dimensions.with_product(
        collate_code_columns(inputs.claims, study), codes
    ).select(*CLAIM_KEY, "ndc_cd", PRODUCT)


def lookup_data_grade(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return every claim row with its data grade attributes."""
    inputs = Inputs(spark, data_dir)
    enriched = dimensions.with_data_grade(inputs.claims, inputs.data_grades)
    return enriched.select(*CLAIM_KEY, *schemas.DATA_GRADES.names)


def lookup_pharmacy(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return every claim row with its pharmacy channel."""
    inputs = Inputs(spark, data_dir)
    return dimensions.with_channel(inputs.claims, inputs.pharmacies).select(
        *CLAIM_KEY, *schemas.PHARMACIES.names
    )


def project_milestone(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Project every claim row that qualifies as an attempt onto the attempt detail table's columns."""
    inputs = Inputs(spark, data_dir)
    claims = basket_claims(inputs.claims, inputs.products, study).filter(
        ATTEMPT.qualifier
    )
    return milestones.to_detail_table(
        milestones.enrich_claims(claims, inputs), ATTEMPT, study
    )


def earliest_per_product(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the minimum attempt key for each non-null patient and product that has one."""
    inputs = Inputs(spark, data_dir)
    return milestones.get_first_sequence_key(
        basket_claims(inputs.claims, inputs.products, study), ATTEMPT
    )


def earliest_per_patient(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the minimum attempt key for each non-null patient across the whole basket."""
    inputs = Inputs(spark, data_dir)
    return milestones.get_first_sequence_key(
        basket_claims(inputs.claims, inputs.products, study), ATTEMPT, by=[PATIENT]
    )


def mark_class_first(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each attempt key, with `class_first_seq` set on the patient's first in the basket and null elsewhere."""
    seq = col(ATTEMPT.column("seq"))
    class_first_seq = when(
        seq == milestones.min_class_sequence_key(seq, milestones.in_basket(study)), seq
    )
    return earliest_per_product(spark, data_dir, study).withColumn(
        "class_first_seq", class_first_seq
    )


def join_winning_claim(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the claim rows that match each first-attempt key, including duplicates."""
    inputs = Inputs(spark, data_dir)
    keys = checkpointed(
        milestones.milestone_keys(inputs, study, ATTEMPT), "attempt-keys"
    )
    codes = dimensions.get_study_codes(inputs.products, study)
    return assembly.claims_for_keys(
        keys, collate_code_columns(inputs.claims, study), codes, ATTEMPT.column("seq")
    )


def join_milestones(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Left join the approval and fill details onto the attempt details."""
    inputs = Inputs(spark, data_dir)
    milestone_claims = select_milestone_claims(
        basket_claims(inputs.claims, inputs.products, study), inputs, study
    )
    milestone_claims = checkpointed(
        milestone_claims.drop(*[m.class_flag for m in MILESTONES]), "winners"
    )
    steps = [step for step in STEPS if isinstance(step, DetailStep)]
    details = {
        step.milestone: step.rows(milestone_claims, inputs, study) for step in steps
    }
    return assembly.join_milestone_details(details, study.group_col)


def join_class_flags(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join the class tables onto each journey's three keys. A claim shared by several products causes fan-out."""
    inputs = Inputs(spark, data_dir)
    claims = select_class_candidates(
        inputs.claims.filter(has_required_keys()), inputs.products, study
    )
    keys = claims.groupBy(*JOURNEY_KEY).agg(*map(first_seq, MILESTONES))
    flagged = keys.withColumns(
        {m.class_flag: milestones.class_flag(m, study) for m in MILESTONES}
    )
    flagged = checkpointed(flagged.filter(milestones.in_basket(study)), "class-flags")
    flags = {
        m: flagged.select(PATIENT, m.column("seq"), m.class_flag) for m in MILESTONES
    }
    journeys = flagged.select(*keys.columns).dropna(subset=[ATTEMPT.column("seq")])
    return assembly.with_class_flags(journeys, flags).select(*flagged.columns)


def fact_date_bounds(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each first-attempt key with the first and last service dates of the whole fact table."""
    inputs = Inputs(spark, data_dir)
    return journey.with_fact_dates(
        milestones.milestone_keys(inputs, study, ATTEMPT), inputs.service_period
    )


def milestone_day_gaps(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each journey's three milestone dates and the number of days between them."""
    return journey_outline(Inputs(spark, data_dir), study)


def milestone_year(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the year in which each journey reached each milestone."""
    years = [
        dates.milestone_year(milestone).alias(milestone.column("year"))
        for milestone in MILESTONES
    ]
    return journey_outline(Inputs(spark, data_dir), study).select(*JOURNEY_KEY, *years)


def match_flag(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return `Y`/`N` flags for whether each attempt has a matching approval and a matching fill."""
    flags = [
        yes_no_flag(col(milestone.column("date")).isNotNull()).alias(
            f"{milestone.tag}_flag"
        )
        for milestone in (APPROVAL, FILL)
    ]
    return journey_outline(Inputs(spark, data_dir), study).select(*JOURNEY_KEY, *flags)


def sort_journey(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the full 88-column journey table sorted by patient and product, without persisting it."""
    return journey.sort_by_patient_and_product(
        journey.patient_journey(Inputs(spark, data_dir), study), study
    )

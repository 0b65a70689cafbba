"""Impact of the drug class definition on new-to-class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)

from claimtrail.functions.claims import has_required_keys
from claimtrail.operators.basket import select_candidate_claims
from claimtrail.operators.dimensions import get_market_lookups
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.milestones import min_class_sequence_key, in_basket
from claimtrail.operators.timeline import first_seq
from claimtrail.session import checkpointed
from claimtrail.sources.inputs import Inputs
from claimtrail.study import ATTEMPT, JOURNEY_KEY, MILESTONES, PATIENT, PRODUCT, Study


def listed_products(market_baskets: DataFrame, basket_name: str) -> list[str]:
    """Return a market basket's products for use in a study config, or an empty list if the basket is unknown."""
    return (
        market_baskets.filter(col("basket_nm") == basket_name)
        .agg(collect_set(PRODUCT))
        .first()[0]
    )


def compute_class_impact(inputs: Inputs, study: Study) -> DataFrame:
    """Evaluate each market basket as the drug class for the study's journeys, in a single pass over the claims.

    For each `class_nm`, `milestone` and product, count the journeys that `reached` the milestone, those that would be
    `new_to_class`, and those that would have `gained` or `lost` that flag compared with using the study basket.
    """
    codes, class_members = get_market_lookups(
        inputs.products, inputs.market_baskets, study
    )
    class_members = class_members.withColumnRenamed("basket_nm", "class_nm")
    codes = codes.filter(in_basket(study)).union(
        codes.join(class_members, PRODUCT, "left_semi").select(*codes.columns)
    )
    claims = select_candidate_claims(
        inputs.claims.filter(has_required_keys()), codes.distinct(), study
    )
    sequence_keys = claims.groupBy(*JOURNEY_KEY).agg(*map(first_seq, MILESTONES))

    structs = [
        struct(lit(m.tag).alias("milestone"), col(m.column("seq")).alias("seq"))
        for m in MILESTONES
    ]
    is_journey = (in_basket(study) & isnotnull(ATTEMPT.column("seq"))).alias(
        "is_journey"
    )
    milestones = sequence_keys.select(
        *JOURNEY_KEY, is_journey, inline(array(*structs))
    ).dropna(subset=["seq"])
    is_new_to_basket = col("seq") == min_class_sequence_key(
        col("seq"), in_basket(study), within=["milestone"]
    )
    milestones = checkpointed(
        milestones.withColumn("was_new", is_new_to_basket), "milestones"
    )

    journeys = milestones.filter("is_journey")
    group_keys = ["class_nm", "milestone", PRODUCT]
    class_groups = lookup_join(milestones, class_members, [PRODUCT]).groupBy(
        PATIENT, "milestone", "class_nm"
    )
    new_to_class = journeys.join(
        class_groups.agg(F.min("seq").alias("seq")), [PATIENT, "milestone", "seq"]
    )
    new_to_class = new_to_class.groupBy(*group_keys).agg(
        count("*").alias("new_to_class"), count_if("was_new").alias("stayed")
    )
    totals = journeys.groupBy("milestone", PRODUCT)
    totals = totals.agg(
        count("*").alias("reached"), count_if("was_new").alias("were_new")
    )
    totals = totals.withColumn(
        "class_nm", class_members.agg(collect_set("class_nm")).scalar()
    )
    impact = (
        totals.withColumn("class_nm", explode("class_nm"))
        .join(new_to_class, group_keys, "left")
        .fillna(0)
    )
    delta_exprs = ["new_to_class - stayed AS gained", "were_new - stayed AS lost"]
    return impact.selectExpr(*group_keys, "reached", "new_to_class", *delta_exprs)

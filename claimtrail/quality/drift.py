"""Detect distribution drift between the milestones added by a refresh and those of the previous build.

Two full builds share nearly all their journeys, which masks drift and invalidates a statistical test. So a milestone's
*old* sample is every earlier journey that reached it, and its *new* sample is only the later journeys whose patient and
product had not reached it before. One join finds these, and one aggregation counts all attributes of all milestones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from claimtrail.functions.distributions import chi_square_tail
from claimtrail.functions.measures import holds
from claimtrail.session import checkpointed
from claimtrail.sources.schemas import require_columns
from claimtrail.study import MILESTONES, PATIENT, PRODUCT, Milestone

CLASS_FLAG = "new_to_class_flag"
ATTRIBUTES = (
    PRODUCT,
    "lifecycle_status",
    "chnl_cd",
    "prim_plan_key",
    "supplier_id",
    "opc_30_index",
    CLASS_FLAG,
)

_TEST_KEY = ["milestone", "attribute_nm"]


def _has_milestone(milestone: Milestone) -> Column:
    return col(milestone.column("seq")).isNotNull()


class DriftDetector:
    """Detects drift between two journey tables without modifying them or reading any other data.

    An attribute is the product, the class flag, or any field that the journey has for all three milestones. Null is
    treated as its own category, and strings are compared exactly.
    """

    def __init__(
        self,
        earlier: DataFrame,
        later: DataFrame,
        group_col: str = PRODUCT,
        attributes: Sequence[str] = ATTRIBUTES,
    ) -> None:
        self.earlier, self.later = earlier, later
        self._key = [PATIENT, group_col]
        self._columns = {
            (milestone, name): {
                PRODUCT: group_col,
                CLASS_FLAG: milestone.class_flag,
            }.get(name, milestone.column(name))
            for milestone in MILESTONES
            for name in attributes
        }
        for name, journey in (
            ("the earlier journey", earlier),
            ("the later journey", later),
        ):
            require_columns(journey, [*self._key, *self._columns.values()], name)

    def tests(self, significance: float = 0.001) -> DataFrame:
        """Return one chi-square test result per milestone and attribute, even if no journey reached the milestone.

        `chi_square` is Pearson's statistic for the two samples, and `drifted` is true when its `p_value` is below
        `significance`. In large samples even a small change is significant, so also check `distance` (total variation
        distance): the share of one sample that would have to change value to match the other. All three metrics are
        null if either sample is empty or there is only one distinct value.
        """
        share_diff = col("new_share") - col("old_share")
        stats = (
            self.values()
            .groupBy(*_TEST_KEY)
            .agg(
                F.sum("old_journeys").alias("old_journeys"),
                F.sum("new_journeys").alias("new_journeys"),
                count("*").alias("distinct_values"),
                when(count("*") > 1, F.sum("contribution")).alias("chi_square"),
                when(count("*") > 1, F.sum(F.abs(share_diff)) / 2).alias("distance"),
            )
        )
        labels = [
            struct(lit(milestone.tag), lit(name)) for milestone, name in self._columns
        ]
        all_tests = (
            self.later.sparkSession.range(1)
            .select(inline(array(*labels)))
            .toDF(*_TEST_KEY)
        )
        report = all_tests.join(stats, _TEST_KEY, "left").fillna(
            0, ["old_journeys", "new_journeys", "distinct_values"]
        )
        report = report.withColumn(
            "p_value", chi_square_tail(col("chi_square"), col("distinct_values") - 1)
        )
        return report.withColumn("drifted", holds(col("p_value") < significance))

    def values(self) -> DataFrame:
        """Break down drift by `value` (cast to string), with its journey count and share in each sample.

        `contribution` is the value's term in the chi-square statistic. `residual` is the increase in its share in
        standard errors, so an absolute value above about 3 is unlikely to be due to chance.
        """
        old, new, old_total, new_total = map(
            col, ("old_journeys", "new_journeys", "all_old", "all_new")
        )
        totals = self._counts.groupBy(*_TEST_KEY).agg(
            F.sum(old).alias("all_old"), F.sum(new).alias("all_new")
        )
        old_share = try_divide(old, old_total)
        new_share = try_divide(new, new_total)
        share_diff = new_share - old_share
        pooled = (old + new) / (old_total + new_total)
        variance = (
            pooled
            * (1 - pooled)
            * (try_divide(lit(1), old_total) + try_divide(lit(1), new_total))
        )
        metrics = {
            "old_share": old_share,
            "new_share": new_share,
            "contribution": share_diff
            * share_diff
            * old_total
            * new_total
            / (old + new),
            "residual": try_divide(share_diff, sqrt(variance)),
        }
        # Safe to broadcast: the totals have one row per test regardless of data volume.
        return (
            self._counts.join(broadcast(totals), _TEST_KEY)
            .withColumns(metrics)
            .drop("all_old", "all_new")
        )

    @cached_property
    def _counts(self) -> DataFrame:
        prior = self.earlier.groupBy(*self._key).agg(
            *[bool_or(_has_milestone(m)).alias(f"_had_{m.tag}") for m in MILESTONES]
        )
        later = self.later.join(prior.hint("merge"), self._key, "left")
        old_sample = self._side(
            self.earlier, {m: _has_milestone(m) for m in MILESTONES}
        )
        new_sample = self._side(
            later,
            {m: _has_milestone(m) & ~holds(col(f"_had_{m.tag}")) for m in MILESTONES},
        )
        samples = old_sample.withColumn("is_new", lit(False)).union(
            new_sample.withColumn("is_new", lit(True))
        )
        counts = count_if(~col("is_new")).alias("old_journeys"), count_if(
            "is_new"
        ).alias("new_journeys")
        return checkpointed(
            samples.groupBy(*_TEST_KEY, "value").agg(*counts), "drift-counts"
        )

    def _side(
        self, journeys: DataFrame, conditions: Mapping[Milestone, Column]
    ) -> DataFrame:
        """Unpivot each journey to one row per milestone and attribute, keeping milestones that meet their condition."""
        structs = [
            struct(
                conditions[milestone],
                lit(milestone.tag),
                lit(name),
                col(f"`{column}`").cast("string"),
            )
            for (milestone, name), column in self._columns.items()
        ]
        return (
            journeys.select(inline(array(*structs)))
            .toDF("counts", *_TEST_KEY, "value")
            .filter("counts")
        )

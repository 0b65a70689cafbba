"""Tests for drift detection between two journey tables, using synthetic data with an injected shift."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, pmod, when, xxhash64

from claimtrail.cli import main
from claimtrail.functions.distributions import chi_square_tail
from claimtrail.quality.drift import DriftDetector
from claimtrail.sources.schemas import SchemaError
from claimtrail.study import MILESTONES
from tests.support import collect_sorted_rows

OLD, ALL = 6000, 9000
FIELD_VALUES = {
    "seq": 9,
    "lifecycle_status": 1,
    "chnl_cd": 4,
    "prim_plan_key": 40,
    "supplier_id": 5,
    "opc_30_index": 9,
}


def journeys(spark, num_rows: int):
    """Generate journeys with independent pseudo-random attributes, so any two samples share the same distribution."""

    def make_random_column(name: str, cardinality: int):
        return nullif(pmod(xxhash64("id", lit(name)), cardinality), lit(0)).alias(name)

    columns = [
        col("id").alias("patient_id"),
        pmod(F.hash("id"), 3).cast("string").alias("product_group"),
    ]
    for milestone in MILESTONES:
        columns += [
            make_random_column(milestone.column(field), cardinality)
            for field, cardinality in FIELD_VALUES.items()
        ]
        columns.append(make_random_column(milestone.class_flag, 2))
    return spark.range(num_rows).select(*columns)


def with_new_supplier(df):
    is_shifted = (col("patient_id") >= OLD) & (col("patient_id") % 20 == 0)
    return df.withColumn(
        "first_fill_supplier_id",
        when(is_shifted, 99).otherwise(col("first_fill_supplier_id")),
    )


def exact_chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square upper-tail probability using the finite series for integer degrees of freedom."""
    half = statistic / 2
    terms = [
        math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
        for k in range(dof % 2, dof, 2)
    ]
    return math.fsum(terms) + dof % 2 * math.erfc(math.sqrt(half))


def test_chi_square_tail_matches_exact_values_across_degrees_of_freedom(spark):
    cases = [
        (max(dof + z_score * math.sqrt(2 * dof), 0.01), dof)
        for dof in (1, 2, 3, 4, 11, 100, 999, 50_000)
        for z_score in (-3, -0.5, 0, 0.01, 0.5, 1.5, 3.09, 4, 7, 20)
    ]
    df = spark.sql(
        f"VALUES {', '.join(f'({x}D, {k}L)' for x, k in cases)}, (0D, 3L), (1D, 0L), (NULL, -1L)"
    )
    p_values = [
        row[0] for row in df.select(chi_square_tail(df.col1, df.col2)).collect()
    ]
    assert p_values[:-3] == pytest.approx(
        [exact_chi_square_tail(*case) for case in cases], rel=1e-8, abs=0
    )
    assert p_values[-3:] == [1.0, None, None]


def test_detects_only_injected_drift_and_reports_pearson_chi_square(spark):
    earlier_df = journeys(spark, OLD)
    later_df = with_new_supplier(journeys(spark, ALL))
    detector = DriftDetector(earlier_df, later_df)
    results = detector.tests().collect()
    [drifted] = [result for result in results if result.drifted]
    assert len(results) == 21
    assert (drifted.milestone, drifted.attribute_nm, drifted.distinct_values) == (
        "fill",
        "supplier_id",
        6,
    )
    assert {result.attribute_nm for result in results if result.chi_square is None} == {
        "lifecycle_status"
    }

    fills = collect_sorted_rows(
        later_df.dropna(subset=["first_fill_seq"]),
        "patient_id",
        "first_fill_supplier_id",
    )
    old, new = (
        Counter(supplier for patient, supplier in fills if (patient >= OLD) == is_new)
        for is_new in (False, True)
    )
    cells = [
        (cohort[v], cohort.total() * total / len(fills))
        for v, total in (old + new).items()
        for cohort in (old, new)
    ]
    assert (drifted.old_journeys, drifted.new_journeys) == (old.total(), new.total())
    assert drifted.chi_square == pytest.approx(
        sum((observed - expected) ** 2 / expected for observed, expected in cells)
    )
    assert drifted.distance == pytest.approx(
        sum(abs(old[v] / old.total() - new[v] / new.total()) for v in old + new) / 2
    )
    assert detector.values().orderBy(desc("residual")).first().value == "99"


def test_milestone_is_new_only_if_absent_from_earlier_journey(spark):
    earlier_df = journeys(spark, 900).withColumnRenamed("product_group", "brand")
    later_df = earlier_df.fillna(1, ["first_fill_seq"]).withColumn(
        "first_rx_chnl_cd", lit(7)
    )
    unfilled_count = earlier_df.filter("first_fill_seq IS NULL").count()
    results_df = DriftDetector(
        earlier_df.union(earlier_df), later_df, "brand", ["chnl_cd"]
    ).tests()
    assert collect_sorted_rows(results_df, "milestone", "new_journeys", "drifted") == [
        ("appr", 0, False),
        ("fill", unfilled_count, False),
        ("rx", 0, False),
    ]
    with pytest.raises(
        SchemaError, match="the earlier journey has no column product_group"
    ):
        DriftDetector(earlier_df, later_df)


def test_drift_command_fails_when_distance_exceeds_threshold(spark, tmp_path, capsys):
    journeys(spark, OLD).write.parquet(str(tmp_path / "earlier"))
    with_new_supplier(journeys(spark, ALL)).write.parquet(str(tmp_path / "later"))
    command = [
        "drift",
        "--earlier",
        str(tmp_path / "earlier"),
        "--later",
        str(tmp_path / "later"),
    ]
    main([*command, "--min-distance", "0.2"])
    with pytest.raises(SystemExit, match="has drifted"):
        main(command)
    assert "|99 " in capsys.readouterr().out.partition("The values that moved most:")[2]

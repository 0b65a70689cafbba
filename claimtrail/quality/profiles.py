"""Profile each step's table as it is written, and reconcile row counts between steps.

A row count shows that a detail table has fewer rows than its key table, but not whether that is expected. A *profile*
also counts the rows that cannot have details, so the steps of a build reconcile exactly. Its checksum detects later
changes to a table, even if the row count stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from claimtrail.operators.steps import STEPS, ClassStep, Step
from claimtrail.study import PATIENT

PROFILE_SCHEMA = (
    "row_count long, unknown_patient_rows long, unsequenced_rows long, first_seq string, last_seq string, "
    "checksum string"
)


def content_checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate. Hashes are summed so that duplicate rows do not cancel out."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    return zeroifnull(F.sum(expr(f"xxhash64({hash_args})").cast("decimal(38,0)"))).cast(
        "string"
    )


def build_profile_aggregates(step: Step, df: DataFrame) -> list[Column]:
    """Build the `PROFILE_SCHEMA` aggregates for a step's table. Unsequenced rows have a patient but no sequence key."""
    patient = col(PATIENT)
    seq = col(step.milestone.column("seq"))
    return [
        count("*").alias("row_count"),
        count_if(patient.isNull()).alias("unknown_patient_rows"),
        count_if(patient.isNotNull() & seq.isNull()).alias("unsequenced_rows"),
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
        content_checksum(df).alias("checksum"),
    ]


def reconcile_row_counts(profiles: DataFrame) -> DataFrame:
    """Add `expected_rows` and `surplus_rows` (actual minus expected) to the profile of each `step` in a build.

    A class table should have one row per key. Any other should have one per upstream row with a known patient and a
    sequence key. Both columns are null for key tables and for steps whose upstream table has no profile.
    """
    valid_count = (
        col("row_count") - col("unknown_patient_rows") - col("unsequenced_rows")
    )
    expected_structs = [
        struct(
            lit(step.label).alias("step"),
            when(
                col("step") == step.follows,
                col("row_count") if isinstance(step, ClassStep) else valid_count,
            ),
        )
        for step in STEPS
        if step.follows
    ]
    expected = (
        profiles.select(inline(array(*expected_structs)))
        .toDF("step", "expected_rows")
        .dropna()
    )
    return profiles.join(expected, "step", "left").withColumn(
        "surplus_rows", expr("row_count - expected_rows")
    )

"""Measure the impact of ignoring case and trailing spaces in codes, and find the spelling variants that cause it.

Teams migrating from a database with such a collation need both reports to explain differences from legacy results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when

from claimtrail.functions import claims as rules
from claimtrail.functions.matching import CODE_COLUMNS, collate_loose
from claimtrail.operators.dimensions import get_product_codes
from claimtrail.operators.joins import unsalted_lookup_join
from claimtrail.session import checkpointed
from claimtrail.sources.inputs import Inputs
from claimtrail.study import MILESTONES, PATIENT, PRODUCT, Milestone, Study


def diff_exact_and_loose_journeys(
    exact: DataFrame, loose: DataFrame, group_col: str = PRODUCT
) -> DataFrame:
    """Return the milestones whose sequence key or class flag differs between the exact and loose journey tables.

    Both tables must have one row per patient and product. A milestone is `added` if only the loose journey reaches it,
    `moved` if it resolves to a different claim, and otherwise `reflagged`. It can be `removed` only in a study that
    excludes reject codes, because those codes match more claims under loose matching.
    """

    def build_comparison(milestone: Milestone) -> Column:
        fields = {"seq": milestone.column("seq"), "flag": milestone.class_flag}
        values = [
            col(f"{side}.{column}").alias(f"{side}_{name}")
            for side in ("exact", "loose")
            for name, column in fields.items()
        ]
        return struct(lit(milestone.tag).alias("milestone"), *values)

    exact_seq = col("exact_seq")
    loose_seq = col("loose_seq")
    change = (
        when(
            exact_seq.eqNullSafe(loose_seq),
            when(col("exact_flag") != col("loose_flag"), "reflagged"),
        )
        .when(exact_seq.isNull(), "added")
        .when(loose_seq.isNull(), "removed")
        .otherwise("moved")
    )
    joined = exact.alias("exact").join(
        loose.alias("loose").hint("merge"), [PATIENT, group_col], "full"
    )
    milestones = joined.select(
        PATIENT, group_col, inline(array(*map(build_comparison, MILESTONES)))
    )
    return milestones.withColumn("change_nm", change).dropna(subset=["change_nm"])


def _get_known_codes(inputs: Inputs, study: Study) -> DataFrame:
    """Return a lookup table of the known `code` values for each `column_nm`."""
    codes_by_column = {
        "claim_typ": rules.STATUS_ORDER,
        rules.FINAL_FLAG: rules.FINALITY_ORDER,
        PRODUCT: study.basket_and_class,
        **dict.fromkeys(
            rules.REJECT_REASONS,
            (*rules.REPLACEABLE_REJECT_CODES, *study.exclude_reject_codes),
        ),
    }
    pairs = [
        struct(lit(column), lit(code))
        for column, codes in codes_by_column.items()
        for code in codes
    ]
    tables = [
        inputs.spark.range(1).select(inline(array(*pairs))),
        inputs.products.select(lit("ndc_cd"), "ndc"),
        inputs.data_grades.select(lit("data_grade"), "data_grade"),
    ]
    return reduce(DataFrame.union, tables).toDF("column_nm", "code")


def find_misspelled_codes(inputs: Inputs, study: Study) -> DataFrame:
    """Find each `spelling` that matches a known `code` of its column loosely but not exactly, with its claim row count.

    Known codes are the statuses, final flags, reject codes used in rules, drug codes and grades in the dimensions, and
    the study's products. A claim's product names are looked up by drug code. The claims fact table is scanned once.
    """
    structs = [
        struct(lit(name).alias("column_nm"), col(name).alias("spelling"))
        for name in CODE_COLUMNS
    ]
    counts = (
        inputs.claims.select(inline(array(*structs)))
        .dropna()
        .groupBy("column_nm", "spelling")
        .count()
    )
    counts = checkpointed(counts, "spellings")

    ndc_counts = counts.filter("column_nm = 'ndc_cd'").select(
        collate_loose("spelling").alias("ndc_cd"), "count"
    )
    ndc_lookup = (
        get_product_codes(inputs.products, study.group_col)
        .withColumn("ndc_cd", collate_loose("ndc_cd"))
        .distinct()
    )
    names = (
        unsalted_lookup_join(ndc_counts, ndc_lookup, ["ndc_cd"])
        .groupBy(PRODUCT)
        .agg(F.sum("count").alias("count"))
    )
    variants = counts.union(names.select(lit(PRODUCT), PRODUCT, "count")).withColumn(
        "key", collate_loose("spelling")
    )

    known_codes = _get_known_codes(inputs, study).withColumn(
        "key", collate_loose("code")
    )
    matches = unsalted_lookup_join(variants, known_codes, ["column_nm", "key"]).groupBy(
        "column_nm", "spelling"
    )
    is_known = bool_or(col("code") == col("spelling")).alias("is_known")
    report = matches.agg(
        F.min("code").alias("code"), F.max("count").alias("claim_rows"), is_known
    )
    return report.filter("NOT is_known").drop("is_known")

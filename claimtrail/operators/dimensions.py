"""Enrich claims with products, data grades and pharmacy channels.

Each dimension is first deduplicated by key, so duplicate dimension rows never fan out the claims.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from claimtrail.functions.matching import (
    collate_code_columns,
    collate_loose,
    canonicalize_name,
)
from claimtrail.operators.joins import lookup_join
from claimtrail.sources.schemas import require_columns
from claimtrail.study import PRODUCT, Study


def get_product_codes(
    products: DataFrame, group_col: str = PRODUCT, names: Collection[str] | None = None
) -> DataFrame:
    """Return distinct (drug code, product) pairs for the products in `names`, or for all products by default."""
    require_columns(products, [group_col], "products")
    codes = products.select(
        col("ndc").alias("ndc_cd"), col(f"`{group_col}`").alias(PRODUCT)
    )
    product_filter = (
        col(PRODUCT).isNotNull() if names is None else col(PRODUCT).isin(*names)
    )
    return codes.filter(product_filter).distinct()


def get_study_codes(
    products: DataFrame, study: Study, names: Collection[str] | None = None
) -> DataFrame:
    """Return the product codes for `names` (default: the basket), using the study's matching rules and spelling."""
    names = study.basket if names is None else names
    if not study.loose_matching:
        return get_product_codes(products, study.group_col, names)
    codes = collate_code_columns(get_product_codes(products, study.group_col), study)
    return (
        codes.withColumn(PRODUCT, canonicalize_name(names, col(PRODUCT)))
        .dropna(subset=[PRODUCT])
        .distinct()
    )


def get_market_lookups(
    products: DataFrame, market_baskets: DataFrame, study: Study
) -> tuple[DataFrame, DataFrame]:
    """Return all product codes and the distinct rows of `market_baskets`, using the study's matching rules.

    Loosely matching names get one canonical spelling in both tables: the one in the study's basket, or else the minimum
    among those in the market baskets. Downstream joins and aggregations can then use binary comparison on the product.
    """
    codes = get_product_codes(products, study.group_col)
    members = market_baskets.distinct()
    if not study.loose_matching:
        return codes, members
    name_lookup = members.groupBy(collate_loose(PRODUCT).alias("name")).agg(
        F.min(PRODUCT).alias("listed_as")
    )
    canonical_name = coalesce(
        canonicalize_name(study.basket, col(PRODUCT)), "listed_as", PRODUCT
    )

    def canonicalize_products(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df.withColumn("name", collate_loose(PRODUCT)), name_lookup, ["name"], "left"
        )
        return joined.withColumn(PRODUCT, canonical_name).select(*df.columns).distinct()

    return canonicalize_products(
        collate_code_columns(codes, study)
    ), canonicalize_products(members)


def with_product(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Join claims to `codes` on drug code, giving one row per matching product. Unmatched claims are dropped."""
    return lookup_join(claims, codes, ["ndc_cd"])


def _deduplicate_dimension(dimension: DataFrame, key: str, count_col: str) -> DataFrame:
    attributes = struct(*[column for column in dimension.columns if column != key])
    deduplicated = dimension.groupBy(key).agg(
        F.min(attributes).alias("row"), count("*").alias(count_col)
    )
    return deduplicated.select(key, "row.*", count_col)


def with_data_grade(
    df: DataFrame, data_grades: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add the data grade's attributes and its dimension row count, `grade_rows`; null if unmatched.

    `prefix` applies to the join key in `df` and to every added column. Grades are matched using that key's collation.
    """
    key_type = df.schema[f"{prefix}data_grade"].dataType
    data_grades = data_grades.withColumn("data_grade", col("data_grade").cast(key_type))
    return _join_dimension(
        df, _deduplicate_dimension(data_grades, "data_grade", "grade_rows"), prefix
    )


def with_channel(df: DataFrame, pharmacies: DataFrame, prefix: str = "") -> DataFrame:
    """Add the pharmacy's `chnl_cd` and its dimension row count, `pharmacy_rows`; null if unmatched.

    `prefix` applies to the join key in `df` and to every added column.
    """
    return _join_dimension(
        df, _deduplicate_dimension(pharmacies, "pharmacy_id", "pharmacy_rows"), prefix
    )


def _join_dimension(df: DataFrame, dimension: DataFrame, prefix: str) -> DataFrame:
    prefixed_cols = [prefix + column for column in dimension.columns]
    return lookup_join(df, dimension.toDF(*prefixed_cols), prefixed_cols[:1], "left")

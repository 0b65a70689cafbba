"""Schema evolution: read deliveries with renamed, added, reordered or widened columns as a single table.

Spark's schema merging does not handle renames and rejects any type mismatch, while a plain union can coerce a long to
a double or a number to a string. This module reads each file with its stored schema and aligns it to a common schema
using only lossless casts. Schemas are resolved from footers before any rows are read, and the combined table is a
union of projections that requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from claimtrail.session import run_concurrently
from claimtrail.sources.file_layouts import read_by_layout
from claimtrail.sources.inputs import Source, is_path, read_source
from claimtrail.sources.schemas import SchemaError, create_empty_table
from claimtrail.sources.widening import find_widest_type

DELIVERY = "delivery_nm"


class LayoutChange(NamedTuple):
    """A column-level difference between a delivery and the common schema: `renamed`, `widened` or `missing`."""

    delivery: str
    column: str
    change: str
    delivered_as: str | None


def _resolve_column_name(name: str, renames: Mapping[str, str]) -> str:
    """Follow a chain of renames to the column's current name."""
    chain = [name.lower()]
    while (next_name := renames.get(chain[-1], chain[-1])) != chain[-1]:
        if next_name in chain:
            raise SchemaError(
                f"the renames run in a circle: {' -> '.join([*chain, next_name])}"
            )
        chain.append(next_name)
    return chain[-1]


class _DeliveryPart(NamedTuple):
    """The `rows` of a delivery that share a schema, with their source `fields` keyed by current column name."""

    delivery: str
    rows: DataFrame
    fields: dict[str, StructField]

    def aligned(self, field: StructField) -> Column:
        source = self.fields.get(field.name)
        return (
            col(f"`{source.name.replace('`', '``')}`") if source else lit(None)
        ).cast(field.dataType)


def _open(spark: SparkSession, source: Source) -> list[DataFrame]:
    return (
        read_by_layout(spark, source)
        if is_path(source)
        else [read_source(spark, source)]
    )


class Deliveries:
    """Named deliveries of one table, each a Parquet path, a catalog table or a DataFrame.

    Files under the same path may also have different schemas. The constructor raises `SchemaError` if the schemas
    cannot be merged losslessly. The result does not depend on input order.

    Args:
        renames: Case-insensitive mapping from each old column name to the name that replaced it.
        declared: Columns to place first, in this order. A column missing from every delivery is null, with its
            declared type. All other delivered columns follow, sorted by name.
        required: Columns that every delivery must have, so that a missing rename cannot produce null keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source],
        renames: Mapping[str, str] | None = None,
        declared: StructType | None = None,
        required: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self._renames = {
            old.lower(): new.lower() for old, new in (renames or {}).items()
        }
        names = sorted(sources)
        delivery_dfs = run_concurrently(
            spark, lambda name: _open(spark, sources[name]), names
        )
        self._parts = [
            self._part(name, df, required)
            for name, dfs in zip(names, delivery_dfs)
            for df in dfs
        ]
        fallbacks = {field.name: field.dataType for field in declared or ()}
        extras = sorted(
            {name for part in self._parts for name in part.fields} - fallbacks.keys()
        )
        self.schema = StructType(
            [
                self._common_field(name, fallbacks.get(name))
                for name in [*fallbacks, *extras]
            ]
        )

    def read(self) -> DataFrame:
        """Union all deliveries in the common schema, with `delivery_nm` as the first column. Duplicates are kept."""
        empty_df = create_empty_table(
            self.spark, StructType([StructField(DELIVERY, StringType()), *self.schema])
        )
        aligned_dfs = [
            part.rows.select(lit(part.delivery), *map(part.aligned, self.schema))
            for part in self._parts
        ]
        return reduce(DataFrame.union, aligned_dfs, empty_df)

    def changes(self) -> list[LayoutChange]:
        """List the schema changes that `read` applies to the deliveries, for manual review."""
        changes = []
        for delivery, _, source_fields in self._parts:
            for field in self.schema:
                if (source_field := source_fields.get(field.name)) is None:
                    changes.append(LayoutChange(delivery, field.name, "missing", None))
                    continue
                if source_field.name.lower() != field.name:
                    changes.append(
                        LayoutChange(delivery, field.name, "renamed", source_field.name)
                    )
                if (
                    source_type := source_field.dataType.simpleString()
                ) != field.dataType.simpleString():
                    changes.append(
                        LayoutChange(delivery, field.name, "widened", source_type)
                    )
        return list(dict.fromkeys(changes))

    def _part(
        self, delivery: str, df: DataFrame, required: Collection[str]
    ) -> _DeliveryPart:
        names = [_resolve_column_name(field.name, self._renames) for field in df.schema]
        if duplicates := [
            name for name, count in Counter([DELIVERY, *names]).items() if count > 1
        ]:
            raise SchemaError(
                f"delivery {delivery} would have two columns named {', '.join(duplicates)}"
            )
        if missing := [name for name in required if name not in names]:
            raise SchemaError(
                f"delivery {delivery} has no column {', '.join(missing)}; is a rename missing?"
            )
        return _DeliveryPart(delivery, df, dict(zip(names, df.schema)))

    def _common_field(self, column: str, fallback_type: DataType | None) -> StructField:
        source_types = [
            (part.delivery, part.fields[column].dataType)
            for part in self._parts
            if column in part.fields
        ]
        if (
            common_type := find_widest_type(dtype for _, dtype in source_types)
        ) is None:
            details = ", ".join(
                f"{dtype.simpleString()} in {name}"
                for name, dtype in dict.fromkeys(source_types)
            )
            raise SchemaError(
                f"no type holds every value of {column}, which is {details}"
            )
        return StructField(
            column,
            (
                (fallback_type or StringType())
                if common_type == NullType()
                else common_type
            ),
        )

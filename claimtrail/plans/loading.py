"""Ingest claims into the fact table: load text extracts, unify schemas and merge update batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.functions.claims import CLAIM_KEY
from claimtrail.operators.sizing import deduplicate_wide_rows, with_sized_shuffles
from claimtrail.operators.updates import (
    CLAIM_ID,
    UPSERT,
    get_upserted_claims,
    latest_updates,
    get_newer_updates,
    get_unchanged_claims,
    get_invalid_updates,
)
from claimtrail.session import cached, checkpointed
from claimtrail.sources import schemas
from claimtrail.sources.extract import OK, parse_extract
from claimtrail.sources.inputs import Inputs, Source
from claimtrail.sources.layouts import Deliveries
from claimtrail.sources.versioned import VersionedTable
from claimtrail.sources.warehouse import Warehouse

FACT_TABLE = "rx_claims"
EXTRACT_CLAIMS_TABLE = "extract_claims"
EXTRACT_QUARANTINE_TABLE = "extract_quarantine"


def load_extract(
    lines: DataFrame, warehouse: Warehouse, overwrite: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed claims and quarantine invalid lines with their raw text and rejection reason.

    Returns the claims and quarantine tables, read back from the warehouse. Both keep the line id and source file.
    """
    warehouse.check_writable(
        [EXTRACT_CLAIMS_TABLE, EXTRACT_QUARANTINE_TABLE], overwrite
    )
    with cached(parse_extract(lines)) as parsed_df:
        valid_df = parsed_df.filter(col("outcome") == OK).drop(
            "line_txt", "outcome", "bad_column"
        )
        invalid_df = parsed_df.filter(col("outcome") != OK).drop(*schemas.CLAIMS.names)
        claims = warehouse.write(EXTRACT_CLAIMS_TABLE, valid_df, overwrite=overwrite)
        quarantine = warehouse.write(
            EXTRACT_QUARANTINE_TABLE, invalid_df, overwrite=overwrite
        )
    return claims, quarantine


def read_claim_deliveries(
    spark: SparkSession,
    sources: Mapping[str, Source],
    column_mapping: Mapping[str, str] | None = None,
) -> Deliveries:
    """Read claim deliveries with varying schemas. Each must include the claim, patient and drug identifiers."""
    return Deliveries(
        spark,
        sources,
        column_mapping,
        declared=schemas.LOADED_CLAIMS,
        required=(*CLAIM_KEY, "ndc_cd"),
    )


def with_mixed_layouts(
    inputs: Inputs, column_mapping: Mapping[str, str] | None = None
) -> Inputs:
    """Return `inputs` with the fact files' schemas unified, so any batch job can read them in place as one table."""
    deliveries = read_claim_deliveries(
        inputs.spark, {FACT_TABLE: inputs.source(FACT_TABLE)}, column_mapping
    )
    return Inputs(inputs.spark, inputs, rx_claims=deliveries.read())


def consolidate(
    deliveries: Deliveries, warehouse: Warehouse, overwrite: bool = False
) -> DataFrame:
    """Write all `deliveries` to a single `rx_claims` fact table and read it back. Any job can use its path as input."""
    return warehouse.write(FACT_TABLE, deliveries.read(), overwrite=overwrite)


class StoredFact:
    """A claims fact table that merges update batches atomically, so readers never see a partial merge.

    Merges are copy-on-write: the whole table is rewritten so that every read is a plain scan. Each row keeps the id
    of the update that wrote it, and withdrawals are kept as tombstones hidden from readers. Batches can therefore
    arrive in any order: an older update never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.table = VersionedTable(spark, f"{base_path}/rx_claims", [CLAIM_ID])
        self.quarantine = VersionedTable(
            spark, f"{base_path}/update_quarantine", ["update_id"]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the claims as of `version`, defaulting to the latest."""
        return get_upserted_claims(self.table.read(version))

    def store(self, claims: DataFrame) -> None:
        """Overwrite the fact table with the distinct rows of `claims`."""
        change_exprs = ["bigint(NULL) AS update_id", f"'{UPSERT}' AS change_cd"]
        self.table.replace(
            deduplicate_wide_rows(claims, CLAIM_KEY).selectExpr("*", *change_exprs)
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge an update batch and quarantine its invalid updates. This operation is idempotent."""
        self.quarantine.upsert(get_invalid_updates(updates).distinct())
        target_df = self.table.read()
        newer_updates = checkpointed(
            with_sized_shuffles(get_newer_updates(latest_updates(updates), target_df)),
            "fresh-updates",
        )
        if not newer_updates.isEmpty():
            self.table.replace(
                with_sized_shuffles(
                    get_unchanged_claims(target_df, newer_updates).unionByName(
                        newer_updates
                    )
                )
            )

"""Incrementally update first fills as claims are restated or withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from claimtrail.operators.basket import basket_claims
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.updates import CLAIM_ID, UPSERT, get_valid_updates
from claimtrail.session import run_concurrently, checkpoint_to_parquet
from claimtrail.sources.files import HadoopPath, write_schema_file, read_folder
from claimtrail.sources.versioned import DELETED
from claimtrail.streaming.monitors import BasketMonitor
from claimtrail.study import FILL, JOURNEY_KEY, PATIENT

# Approximate limit on paid claims per state row, for one journey or one claim ID in the seed.
_STATE_ROW_CLAIMS = 1024
# Terminates the sequence key in a fill's ID (`name`). Sorts before any character that could extend the key.
_END_MARKER = "\0"


class FirstFillCorrections(BasketMonitor):
    """Maintain each journey's first fill and paid claim count from a stream of claim updates.

    A min aggregate does not support retractions, so the basket's paid claims are kept in two stateful aggregations:

    1. By claim ID: every fill from the seed or an update, plus the highest update ID. Only fills from that update
       are active. This maps a withdrawal, which identifies only the claim, to the affected journeys.
    2. By journey: all fills seen and those that are superseded. The earliest remaining fill is the first fill.

    Both grow monotonically, so the result is independent of update order. The seed is loaded in the first batch, and
    later batches read no stored table. Table version 0 is the seed, and batch n writes version n + 1.

    Journeys are salted by `section` in both the state and the table, and `read` merges the sections. Seed claims share
    one section unless the patient is a hot key. Each range of update IDs gets its own section, which bounds section
    size even if a placeholder patient ID first appears in the stream.
    """

    key = (*JOURNEY_KEY, "section")
    first_version = 1

    def seed(self, claims: DataFrame) -> None:
        """Initialize from the `claims` fact table. Call before the first batch; later calls are no-ops."""
        if self.table.version() is not None:
            return
        seed_dir = self._seed_folder(new=True)
        paid_claims = checkpoint_to_parquet(
            self._paid_claims(claims).distinct(), f"{seed_dir}/paid"
        )
        write_schema_file(f"{seed_dir}/paid", paid_claims)

        def write_hot_keys(column: str) -> None:
            salt_counts = paid_claims.groupBy(column).agg(
                ceil(count("*") / _STATE_ROW_CLAIMS).alias("parts")
            )
            checkpoint_to_parquet(
                salt_counts.filter("parts > 1"), f"{seed_dir}/crowded_{column}"
            )

        run_concurrently(self.spark, write_hot_keys, [PATIENT, CLAIM_ID])
        sections = self._in_sections(paid_claims).groupBy(*self.key)
        self.table.replace(
            sections.agg(F.min("seq").alias("seq"), count("*").alias("paid_claims"))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        fill_id = concat_ws(_END_MARKER, "seq", "update_id").alias("name")
        fill = when(col("seq").isNotNull(), struct(*self.key, fill_id, "update_id"))
        claims = self._events(stream).groupBy(CLAIM_ID, "part")
        claims = claims.agg(
            collect_set(fill).alias("fills"), F.max("update_id").alias("latest")
        )

        fills = claims.select("latest", inline("fills"))
        superseded_id = when(~col("update_id").eqNullSafe(col("latest")), col("name"))
        active_ids = array_except(
            collect_set("name"), collect_set(superseded_id)
        ).alias("holding")
        sections = fills.groupBy(*self.key).agg(
            active_ids, F.max("latest").alias("latest")
        )
        return sections.filter("latest IS NOT NULL").select(
            *self.key,
            substring_index(array_min("holding"), _END_MARKER, 1).alias("seq"),
            size("holding").cast("long").alias("paid_claims"),
            (size("holding") == 0).alias(DELETED),
        )

    def read(self) -> DataFrame:
        sections = self.table.read().groupBy(*JOURNEY_KEY)
        journeys = sections.agg(
            F.min("seq").alias("seq"), F.sum("paid_claims").alias("paid_claims")
        )
        id_type = (
            read_folder(self.spark, f"{self._seed_folder()}/paid")
            .schema[CLAIM_ID]
            .dataType
        )
        return journeys.select(
            *JOURNEY_KEY,
            substring_index("seq", "-", 3).cast("date").alias("first_fill_date"),
            regexp_replace("seq", "^([^-]*-){4}", "").cast(id_type).alias(CLAIM_ID),
            "paid_claims",
        )

    def _events(self, stream: DataFrame) -> DataFrame:
        """Union seed and restated fills with update markers, replicated to every salt (`part`) of their claim ID."""
        updates = get_valid_updates(stream)
        seed_path = f"{self._seed_folder()}/paid"
        seed_stream = self.spark.readStream.schema(
            read_folder(self.spark, seed_path).schema
        ).parquet(seed_path)
        restated = self._paid_claims(
            updates.filter(col("change_cd") == UPSERT), "update_id"
        )
        restated = restated.withColumn(
            "section", -1 - F.abs(expr(f"update_id div {_STATE_ROW_CLAIMS}"))
        )
        fills = restated.unionByName(
            self._in_sections(seed_stream), allowMissingColumns=True
        )
        events = fills.unionByName(
            updates.select(CLAIM_ID, "update_id"), allowMissingColumns=True
        )
        row_salt = pmod(xxhash64(PATIENT, "seq"), "parts")
        all_salts = sequence(lit(0), col("parts") - 1)
        salt = explode(when(col("seq").isNull(), all_salts).otherwise(array(row_salt)))
        return (
            self._with_parts(events, CLAIM_ID)
            .fillna(1, ["parts"])
            .withColumn("part", salt)
        )

    def _in_sections(self, paid_claims: DataFrame) -> DataFrame:
        """Add `section` to each seed claim: a 1-based salt if the patient is a hot key, otherwise 0."""
        section = zeroifnull(pmod(xxhash64("seq"), "parts") + 1)
        return (
            self._with_parts(paid_claims, PATIENT)
            .withColumn("section", section)
            .drop("parts")
        )

    def _with_parts(self, df: DataFrame, column: str) -> DataFrame:
        """Add the salt count (`parts`) for values of `column` that are hot keys in the seed; null otherwise."""
        return lookup_join(
            df,
            self.spark.read.parquet(f"{self._seed_folder()}/crowded_{column}"),
            [column],
            "left",
        )

    def _seed_folder(self, new: bool = False) -> str:
        """Return the seed directory. Each attempt gets its own, so a failed attempt is never reused or overwritten."""
        return f"{self.folder}/seed/{len(HadoopPath(self.spark, f'{self.folder}/seed').children()) + new}"

    def _paid_claims(self, claims: DataFrame, *extra_columns: str) -> DataFrame:
        paid_claims = basket_claims(claims, self.products, self.study).filter(
            FILL.qualifier
        )
        return paid_claims.select(*JOURNEY_KEY, CLAIM_ID, "seq", *extra_columns)

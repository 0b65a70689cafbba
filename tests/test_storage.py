"""Tests for warehouses, versioned tables, and incremental updates to the fact and journey tables."""

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, input_file_name, month, pmod, year

from claimtrail import Inputs, Warehouse, patient_journey
from claimtrail.catalogue import load_sql_statement
from claimtrail.plans import queries, tables
from claimtrail.plans.history import ClaimHistory
from claimtrail.plans.loading import StoredFact, load_extract
from claimtrail.plans.refresh import IncrementalJourney
from claimtrail.session import CHECKPOINT_DIR_KEY, checkpointed
from claimtrail.sources.versioned import DELETED, VersionedTable
from claimtrail.sources.warehouse import TableExistsError
from claimtrail.study import DEFAULT_STUDY
from tests.support import (
    assert_matches_statement,
    claim,
    collect_sorted_rows,
    run_sql,
    update,
    write_tables,
)


def create_key_value_df(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(key, value)")


def test_checkpoint_is_written_to_shared_checkpoint_dir(spark):
    files = checkpointed(spark.range(5), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_replacing_table_requires_overwrite_flag(spark):
    warehouse = Warehouse(spark, database="replacing")
    warehouse.write("numbers", spark.range(5), cluster_by=["id"])
    with pytest.raises(TableExistsError):
        warehouse.write("numbers", spark.range(2))
    assert collect_sorted_rows(
        warehouse.write("numbers", spark.range(2), overwrite=True)
    ) == [(0,), (1,)]
    assert warehouse.drop("numbers")


def test_externally_written_tables_are_not_overwritten_or_dropped(spark):
    warehouse = Warehouse.at(spark, None)
    spark.range(3).write.parquet(warehouse.path("a_folder"))
    spark.range(3).write.saveAsTable(f"{warehouse.database}.a_table")
    for name in ("a_folder", "a_table"):
        with pytest.raises(TableExistsError, match="something else wrote"):
            warehouse.write(name, spark.range(1), overwrite=True)
        assert not warehouse.drop(name)
        assert warehouse.read(name).count() == 3


def test_warehouse_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path)).write(
            "../elsewhere", spark.range(1), overwrite=True
        )


def test_warehouse_rejects_conflicting_database_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "claimed")
    with pytest.raises(ValueError, match="is stored at"):
        Warehouse(spark, str(tmp_path / "other"), "claimed")


@pytest.mark.parametrize("compact_after", [2, 8])
def test_upserts_replace_and_delete_by_key(spark, tmp_path, compact_after):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_after)
    table.replace(
        create_key_value_df(
            spark, "(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e')"
        )
    )
    table.replace_keys(
        create_key_value_df(spark, "(1, ''), (2, ''), (9, '')"),
        create_key_value_df(spark, "(1, 'f')"),
    )
    table.upsert(create_key_value_df(spark, "(2, 'g'), (4, 'h')"))
    table.upsert(
        create_key_value_df(spark, "(5, 'i'), (4, '')").withColumn(
            DELETED, col("key") == 4
        )
    )
    table.upsert(create_key_value_df(spark, "(5, 'replayed')"), version=3)
    assert table.version() == 3
    assert collect_sorted_rows(table.read()) == [
        (None, "e"),
        (1, "f"),
        (2, "g"),
        (3, "d"),
        (5, "i"),
    ]
    assert collect_sorted_rows(table.read(version=1)) == [
        (None, "e"),
        (1, "f"),
        (3, "d"),
    ]
    assert len(table.superseded_folders()) == (3 if compact_after == 2 else 0)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.range(100).filter("assert_true(id < 99, 'stopped') IS NULL"))
    assert (table.version(), table.read().count()) == (0, 3)
    table.upsert(spark.range(100))
    assert (table.version(), table.read().count()) == (1, 100)


def test_fact_merge_is_idempotent(spark, tmp_path):
    existing_claims = [
        claim(1, 1, "2023-01-01"),
        claim(1, 1, "2023-01-02", "RV"),
        claim(2, 1, "2023-02-01"),
    ]
    existing_claims += [claim(None, 3, "2023-03-01")] * 2
    updates = [
        update(12, "U", claim(1, 2, "2022-12-01")),
        update(11, "D", {"prim_claim_id": 1}),
        update(13, "D", {"prim_claim_id": 2}),
        update(14, "u", claim(2, 1, "2023-02-01")),
        update(15, "U", claim(None, 4, "2023-02-01")),
        update(16, "D", {"prim_claim_id": 99}),
    ]
    inputs = Inputs(
        spark,
        write_tables(tmp_path, rx_claims=existing_claims, claim_updates=updates * 2),
    )
    fact = StoredFact(spark, str(tmp_path / "fact"))
    fact.store(inputs.loaded_claims)
    for _ in range(2):
        fact.merge(inputs.claim_updates)
        assert collect_sorted_rows(fact.read(), "prim_claim_id", "patient_id") == [
            (None, 3),
            (1, 2),
        ]
        quarantined_rows = collect_sorted_rows(
            fact.quarantine.read(), "update_id", "reason"
        )
        assert quarantined_rows == [(14, "unknown_change_code"), (15, "null_claim_id")]


def test_incremental_refresh_matches_full_rebuild(spark, awkward_data, tmp_path):
    study = replace(
        DEFAULT_STUDY, class_basket=["QUORVEX", "PELDRUZA"], exclude_reject_codes=["70"]
    )
    inputs = Inputs(spark, awkward_data)
    fact = StoredFact(spark, str(tmp_path))
    journey = IncrementalJourney(spark, str(tmp_path), study)
    fact.store(inputs.loaded_claims)
    journey.build(inputs)
    journey.refresh(inputs, inputs.claim_updates)
    fact.merge(inputs.claim_updates)
    merged_inputs = Inputs(spark, awkward_data, rx_claims=fact.read())
    rebuilt_rows = collect_sorted_rows(patient_journey(merged_inputs, study))
    assert (
        collect_sorted_rows(journey.read())
        == rebuilt_rows
        != collect_sorted_rows(journey.read(version=0))
    )
    journey.refresh(merged_inputs, inputs.claim_updates)
    assert collect_sorted_rows(journey.read()) == rebuilt_rows


def test_refresh_changing_fact_date_range_writes_only_affected_patients(
    spark, tmp_path
):
    claims = [claim(n, n, f"2023-0{n}-01") for n in (1, 2, 3)]
    updates = [
        update(1, "D", {"prim_claim_id": 1}),
        update(2, "U", claim(2, 4, "2024-06-01")),
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path, rx_claims=claims, claim_updates=updates)
    )
    journey = IncrementalJourney(spark, str(tmp_path), DEFAULT_STUDY)
    journey.build(inputs)
    journey.refresh(inputs, inputs.claim_updates)
    result_df = journey.read().select(
        "patient_id", month("min_fact_date"), year("max_fact_date")
    )
    assert collect_sorted_rows(result_df) == [(3, 3, 2024), (4, 3, 2024)]
    (changes_dir,) = tmp_path.glob("patient_journey/0000000001-*")
    assert set(
        collect_sorted_rows(spark.read.parquet(str(changes_dir)), "patient_id")
    ) == {(1,), (2,), (4,)}


def test_out_of_order_update_does_not_restore_deleted_claim(spark, tmp_path):
    claims = [claim(n, n, f"2023-0{n}-01") for n in (1, 2, 3)]
    updates = [
        update(9, "D", {"prim_claim_id": 2}),
        update(5, "U", claim(2, 2, "2022-01-01")),
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path, rx_claims=claims, claim_updates=updates)
    )
    fact = StoredFact(spark, str(tmp_path))
    journey = IncrementalJourney(spark, str(tmp_path), DEFAULT_STUDY)
    fact.store(inputs.loaded_claims)
    journey.build(inputs)
    inputs_without_fact = Inputs(spark, inputs, rx_claims=str(tmp_path / "nowhere"))
    for update_id in (9, 5):
        updates_df = inputs.claim_updates.filter(col("update_id") == update_id)
        fact.merge(updates_df)
        journey.refresh(inputs_without_fact, updates_df)
        for table in (fact.table, journey.applied, journey.claims):
            table.compact()
        assert (
            collect_sorted_rows(fact.read(), "patient_id")
            == collect_sorted_rows(journey.read(), "patient_id")
            == [(1,), (3,)]
        )


def test_next_refresh_completes_interrupted_refresh(spark, tmp_path, monkeypatch):
    updates = [update(n, "U", claim(n, n, "2023-02-01")) for n in (5, 6)]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, rx_claims=[claim(5, 1, "2023-01-01")], claim_updates=updates
        ),
    )
    failing_journey = IncrementalJourney(spark, str(tmp_path), DEFAULT_STUDY)
    failing_journey.build(inputs)
    monkeypatch.setattr(
        failing_journey.table, "replace_keys", Mock(side_effect=OSError)
    )
    with pytest.raises(OSError):
        failing_journey.refresh(inputs, inputs.claim_updates.filter("update_id = 5"))
    journey = IncrementalJourney(spark, str(tmp_path), DEFAULT_STUDY)
    assert collect_sorted_rows(journey.read()) == collect_sorted_rows(
        patient_journey(inputs, DEFAULT_STUDY)
    )
    journey.refresh(inputs, inputs.claim_updates.filter("update_id = 6"))
    assert collect_sorted_rows(journey.read(), "patient_id") == [(5,), (6,)]


def test_merged_fact_is_read_without_shuffle_or_join(
    spark, awkward_data, without_broadcasts, capsys
):
    queries.claims_merge_updates(spark, awkward_data).explain()
    assert not re.search("Exchange|Join", capsys.readouterr().out)


def test_history_ignores_batch_order_and_supports_as_of_reads(
    spark, sample_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimtrail.plans.history._SECTION_BITS", 2)
    inputs = Inputs(spark, sample_data)
    history = ClaimHistory(spark, str(tmp_path))
    history.start(inputs.loaded_claims)
    for remainder in (1, 0, 1):
        history.apply(inputs.claim_updates.filter(pmod("update_id", 2) == remainder))
    columns = [
        name
        for name, *_ in run_sql(
            f"DESCRIBE {load_sql_statement('claim_version_history')}", sample_data
        )
    ]
    assert_matches_statement(
        history.versions().select(*columns), "claim_version_history", sample_data
    )
    assert_matches_statement(
        history.as_of("9999-01-01"), "claims_merge_updates", sample_data
    )
    expected_df = inputs.loaded_claims.filter(
        "loaded_ts <= TIMESTAMP_NTZ '2022-01-01'"
    ).distinct()
    assert collect_sorted_rows(
        Inputs(spark, rx_claims=history.as_of("2022-01-01")).loaded_claims
    ) == collect_sorted_rows(expected_df)


def test_refresh_within_fact_date_range_writes_only_affected_patients(spark, tmp_path):
    claims = [claim(n, n, f"2023-0{n}-01") for n in (1, 2, 3, 4)]
    updates = [
        update(1, "D", {"prim_claim_id": 2}),
        update(2, "U", claim(9, 3, "2023-01-15", "RJ")),
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path, rx_claims=claims, claim_updates=updates)
    )
    journey = IncrementalJourney(spark, str(tmp_path), DEFAULT_STUDY)
    journey.build(inputs)
    journey.refresh(inputs, inputs.claim_updates)
    assert collect_sorted_rows(journey.read(), "patient_id", "days_rx_to_fill") == [
        (1, 0),
        (3, 45),
        (4, 0),
    ]
    (changes_dir,) = tmp_path.glob("patient_journey/*-changes-*")
    assert set(
        collect_sorted_rows(spark.read.parquet(str(changes_dir)), "patient_id")
    ) == {(2,), (3,)}


def test_quarantined_lines_preserve_raw_text(spark, tmp_path):
    # Synthetic test data: every line but the first is deliberately malformed.
    raw_lines = [
        "7|8|Q1|2023-01-04" + "|" * 23,
        "7|8|Q1|2023-02-30" + "|" * 22 + "|x",
        "7|8|Q1",
        None,
    ]
    rows = [
        {"line_id": n, "file_nm": "a.txt", "line_txt": line}
        for n, line in enumerate(raw_lines)
    ]
    extract_df = Inputs(spark, write_tables(tmp_path, claim_extract=rows)).claim_extract
    claims_df, quarantine_df = load_extract(extract_df, Warehouse.at(spark, None))
    assert collect_sorted_rows(
        Inputs(spark, rx_claims=claims_df).claims, "prim_claim_id", "claim_typ"
    ) == [(7, None)]
    assert collect_sorted_rows(quarantine_df.drop("file_nm")) == [
        (1, raw_lines[1], "bad_value", "svc_dt"),
        (2, raw_lines[2], "field_count", None),
        (3, None, "field_count", None),
    ]


def test_each_basket_is_read_from_its_own_partition(spark, awkward_data):
    warehouse = Warehouse.at(spark, None)
    stored_rows = collect_sorted_rows(
        tables.write_basket_journeys(
            Inputs(spark, awkward_data), DEFAULT_STUDY, warehouse
        )
    )
    partition_dirs = []
    for name in ("core", "Core", ""):
        basket_df = tables.read_basket_journeys(warehouse, name)
        assert (
            collect_sorted_rows(basket_df)
            == [row for row in stored_rows if row[0] == name]
            != []
        )
        partition_dirs += {
            file.split("/")[-2]
            for (file,) in collect_sorted_rows(basket_df.select(input_file_name()))
        }
    assert len(partition_dirs) == len(set(partition_dirs)) == 3

"""Test schema enforcement, storage backends, versioned tables and scratch storage."""

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aeromart import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    Tables,
    jobs,
    open_tables,
)
from aeromart.catalog import queries
from aeromart.cli import main
from aeromart.plans.exploration import airport_directory
from aeromart.plans.mart.combined import MART_INPUTS
from aeromart.sources import SCHEMAS, SchemaError, ScratchTable, VersionedTable, scratch
from aeromart.sources.schemas import conform_to_schema
from tests.support import SQL, assert_same_rows, parse_time, to_tuples, run_sql


@pytest.fixture
def shared_folder(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared" / "aeromart"


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def numbers(spark, *partition_values: int):
    return spark.range(2).withColumn("part", F.explode(F.lit(list(partition_values))))


def test_narrower_types_and_timestamps_are_cast_losslessly(spark):
    utc_timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
    source_df = spark.createDataFrame(
        [(Decimal("1.5"), "extra", utc_timestamp, "BOOK01")],
        "total_amount decimal(5,1), note string, book_date timestamp, book_ref string",
    )
    expected = [("BOOK01", parse_time("2024-03-10 02:30"), Decimal("1.50"))]
    assert to_tuples(conform_to_schema(source_df, "bookings")) == expected


def test_range_column_is_accepted_as_alias_for_range_km(spark):
    source_df = spark.createDataFrame(
        [("S04", "{}", 9)], ["aircraft_code", "model", "range"]
    )
    assert Tables(spark, aircrafts_data=source_df).aircrafts_data.first().range_km == 9


def test_schema_error_lists_all_invalid_columns(spark):
    source_df = spark.createDataFrame([], "book_ref long, total_amount decimal(12,4)")
    with pytest.raises(SchemaError) as exc_info:
        conform_to_schema(source_df, "bookings")
    assert str(exc_info.value) == (
        "table bookings: book_ref is bigint, not string; book_date is missing; "
        "total_amount is decimal(12,4), not decimal(10,2)"
    )


def test_lenient_mode_accepts_spark_inferred_types(spark, awkward):
    segments = spark.createDataFrame(
        [("01", 1, "Economy", 0.1)], SCHEMAS["ticket_flights"].names
    )
    point = (-0.00001, 55.123456789012344)
    airports = spark.createDataFrame(
        [("AAA", "", "", point, "")], SCHEMAS["airports_data"].names
    )
    with pytest.raises(SchemaError, match="amount is double"):
        Tables(spark, ticket_flights=segments)

    inferred_dfs = {"ticket_flights": segments, "airports_data": airports}
    tables = Tables(spark, FolderStore(awkward), lenient=True).with_tables(
        **inferred_dfs
    )
    assert tables.ticket_flights.first().amount == Decimal("0.10")
    assert airport_directory(spark, tables).select("long", "lat").first() == point


@pytest.mark.parametrize("amount", [0.125, 1e9, float("nan")])
def test_lenient_mode_rejects_lossy_casts(spark, amount):
    segments = spark.createDataFrame(
        [("01", 1, "Economy", amount)], SCHEMAS["ticket_flights"].names
    )
    with pytest.raises(Exception, match=r"amount \S+ does not fit decimal"):
        Tables(spark, lenient=True, ticket_flights=segments).ticket_flights.collect()


def test_csv_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "aircrafts_data.csv").write_text(
        "aircraft_code,model,range_km\n007,{},far\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        open_tables(spark, FolderStore(tmp_path, "csv")).aircrafts_data.collect()


@pytest.mark.parametrize("kind", ["catalog", "connector"])
def test_mart_supports_catalog_and_connector_stores(
    spark, awkward, database, tmp_path, kind
):
    names = {"ticket_flights": "segments"}
    store = {
        "catalog": CatalogStore(database, names=names),
        "connector": ConnectorStore("orc", f"{tmp_path}/", "path", names=names),
    }[kind]
    for name in MART_INPUTS:
        store.write(open_tables(spark, awkward)[name], name)
    expected = run_sql(SQL["daily_airport_mart"], awkward)
    assert_same_rows(jobs.daily_airport_mart(spark, store, store), expected)


def test_stores_reject_unsafe_writes(spark, awkward, tmp_path):
    store = FolderStore(tmp_path)
    store.table(spark, "numbers").replace(spark.range(1))
    with pytest.raises(ValueError, match="mode must be"):
        store.write(spark.range(1), "other", "overwrite")
    with pytest.raises(ValueError, match="cannot be appended to"):
        store.write(spark.range(1), "numbers")
    with pytest.raises(TypeError, match="must be a folder"):
        jobs.flight_facts(spark, awkward, ConnectorStore("orc", f"{tmp_path}/", "path"))
    with pytest.raises(TypeError, match="must be a folder"):
        jobs.flights_upsert(spark, awkward, CatalogStore("default"))


def test_direct_parquet_read_fails_instead_of_combining_versions(spark, tmp_path):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_reader_keeps_snapshot_after_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)


def test_every_file_is_either_current_or_superseded(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "part")
    table.replace(numbers(spark, 9))
    table.replace(numbers(spark, 1, 2, 3))
    table.replace_partitions(numbers(spark, 2, 4), clear=[3])
    assert_same_rows(table.read().collect(), numbers(spark, 1, 2, 4).collect())

    def list_files(folders) -> set[Path]:
        return {file for folder in folders for file in Path(folder).rglob("*.parquet")}

    current = list_files(table.current_paths())
    superseded = list_files(table.superseded_paths())
    assert current == {Path(urlparse(file).path) for file in table.read().inputFiles()}
    assert superseded == list_files([tmp_path]) - current


def test_in_progress_write_is_not_superseded(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    superseded = []
    table.replace(spark.range(1))
    table.replace(
        spark.range(2), audit=lambda df: superseded.extend(table.superseded_paths())
    )
    assert not superseded


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="another job"):
        table.replace(spark.range(1), audit=lambda df: table.replace(spark.range(2)))
    assert table.read().count() == 2


def test_cluster_requires_configured_shared_folder():
    configured_session = make_fake_session(
        "yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="all executors share"):
            scratch.shared_folder(make_fake_session(master, {}))


def test_scratch_table_deletes_only_its_own_files_on_error(spark, shared_folder):
    other_table = ScratchTable(spark.range(3), "numbers")
    with pytest.raises(KeyError), ScratchTable(spark.range(5), "numbers"):
        raise KeyError
    assert len(list(shared_folder.iterdir())) == 1 and other_table.rows.count() == 3


@pytest.mark.parametrize("name", ["airport_fewest_legs", "travel_companion_groups"])
def test_iterative_query_cleans_up_intermediate_tables(
    spark, small, shared_folder, name
):
    queries()[name](spark, small)
    assert len(list(shared_folder.iterdir())) == 1


@pytest.mark.parametrize(
    "name",
    [
        "backfill_mart",
        "mart_backfill_with_restart",
        "mart_incremental_refresh",
        "stream_corrected_departure_delay",
    ],
)
def test_job_with_target_cleans_up_scratch_files(
    spark, awkward, tmp_path, shared_folder, name
):
    queries()[name](spark, awkward, tmp_path / "out")
    assert not list(shared_folder.iterdir())


@pytest.mark.parametrize(
    "name", ["double_booked_passengers", "tickets_with_recovered_passengers"]
)
def test_cli_cleans_up_scratch_files(spark, awkward, tmp_path, shared_folder, name):
    assert main([name, "--source", awkward, "--target", str(tmp_path / "out")]) == 0
    assert not list(shared_folder.iterdir())


@pytest.mark.parametrize("name", ["flights_per_model", "occupied_seats_per_connection"])
def test_ranking_query_uses_no_scratch_at_scale(
    spark, small, as_if_huge, shared_folder, name
):
    assert_same_rows(queries()[name](spark, small), run_sql(SQL[name], small))
    assert not shared_folder.exists()

"""Test that the CLI exposes every job and query and forwards source and target options."""

import inspect
from pathlib import Path

import pytest

from aeromart import FolderStore, open_tables
from aeromart.catalog import queries
from aeromart.cli import main
from aeromart.jobs.mart import open_dated_mart
from tests.support import (
    SQL,
    assert_same_rows,
    read_tables,
    to_tuples,
    run_sql,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(command: str, source, *args) -> int:
    return main([command, "--source", str(source), *map(str, args)])


def test_mart_reads_source_and_writes_target(spark, awkward, tmp_path):
    assert run_cli("daily_airport_mart", awkward, "--target", tmp_path) == 0
    result = spark.read.parquet(str(tmp_path / "aggregates"))
    assert_same_rows(result, run_sql(SQL["daily_airport_mart"], awkward))


def test_backfill_accepts_date_range(spark, awkward, tmp_path):
    date_range_args = ["--first", "2024-01-01", "--last", "2024-01-05"]
    run_cli("backfill_mart", awkward, "--target", tmp_path, *date_range_args)
    assert sorted(open_dated_mart(spark, tmp_path).partitions()) == [
        "2024-01-01",
        "2024-01-02",
    ]


def test_query_prints_result_and_writes_it_to_target(spark, awkward, tmp_path, capsys):
    name = "top_airports_by_departures"
    run_cli(name, awkward, "--count", 1, "--target", tmp_path)
    assert "Alder Field" in capsys.readouterr().out
    assert to_tuples(FolderStore(tmp_path).read(spark, name)) == [
        (1, "Alder Field", 12)
    ]


def test_format_table_names_and_options_are_passed_to_reader(spark, awkward, tmp_path):
    csv_store = FolderStore(tmp_path, "csv", options={"sep": ";"})
    csv_store.write(open_tables(spark, awkward).flights, "legs")
    name, target = "flights_per_day", tmp_path / "out"
    csv_args = [
        "--source-format",
        "csv",
        "--source-option",
        "sep=;",
        "--source-table",
        "flights=legs",
    ]
    run_cli(name, tmp_path, *csv_args, "--target", target)
    assert_same_rows(FolderStore(target).read(spark, name), run_sql(SQL[name], awkward))


def test_schema_error_is_reported_in_one_line(awkward, tmp_path, capsys):
    source = write_tables(
        tmp_path, flights=read_tables(awkward)["flights"].drop("status")
    )
    assert run_cli("flights_per_day", source) == 2
    assert capsys.readouterr().err == "aeromart: table flights: status is missing\n"


@pytest.mark.parametrize(
    "command", ["flights_per_day", "flight_validation", "stream_flight_board"]
)
def test_missing_table_is_reported_in_one_line(tmp_path, capsys, command):
    assert run_cli(command, tmp_path, "--target", tmp_path / "out") == 2
    [line] = capsys.readouterr().err.splitlines()
    assert line.startswith("aeromart: table flight") and f"{tmp_path}/flight" in line
    assert not (tmp_path / "out").exists()


def test_job_requires_target(awkward, capsys):
    with pytest.raises(SystemExit):
        run_cli("daily_airport_mart", awkward)
    assert "required: --target" in capsys.readouterr().err


def test_every_command_parameter_has_a_flag(capsys):
    for name, function in queries().items():
        with pytest.raises(SystemExit):
            main([name, "--help"])
        usage = capsys.readouterr().out
        for parameter in inspect.signature(function).parameters.keys() - {
            "spark",
            "pace",
        }:
            assert f"--{parameter.replace('_', '-')}" in usage, name


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in queries() if f"- `{name}`" not in readme] == []

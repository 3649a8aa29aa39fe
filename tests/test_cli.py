"""Tests for the command-line interface."""

import shutil
import uuid
from pathlib import Path

import pytest

from sojourn.cli import STREAMS, main
from sojourn.jobs import JOBS
from tests.comparing import query_rows


@pytest.fixture
def database(cluster) -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def storage(database, tmp_path) -> list[str]:
    return ["--output", str(tmp_path / "tables"), "--database", database]


def test_run_prints_all_reports_in_full(awkward_dir, storage, capsys):
    assert main(["run", "--input", awkward_dir, "--table-format", "orc", *storage]) == 0
    stdout = capsys.readouterr().out
    assert "top_temperature_ranges" in stdout and "extended_stay_preview" in stdout
    [(last_month,)] = query_rows(
        awkward_dir, "SELECT max(month_visited) FROM visit_ranks"
    )
    assert f"|{last_month} " in stdout


def test_sql_queries_tables_from_run_with_custom_input_paths(
    awkward_dir, storage, tmp_path, capsys
):
    bookings_path = shutil.copy(
        f"{awkward_dir}/bookings.parquet", str(tmp_path / "stays")
    )
    weather_path = shutil.copy(
        f"{awkward_dir}/hotel_weather.parquet", str(tmp_path / "weather")
    )
    assert main(["run", "--bookings", bookings_path, *storage]) == 1
    assert (
        main(["run", "--bookings", bookings_path, "--weather", weather_path, *storage])
        == 0
    )

    query = """
        SELECT concat(count(*), ' visits')
        FROM (SELECT stay_months(srch_ci, srch_co) AS months FROM bookings)
        LATERAL VIEW explode(months) AS month"""
    assert main(["sql", query, *storage, "--database", f"test_{uuid.uuid4().hex}"]) == 0
    [(visit_count,)] = query_rows(awkward_dir, "SELECT count(*) FROM visits")
    assert f"|{visit_count} visits" in capsys.readouterr().out


def test_table_ingested_from_custom_path_can_be_converted_and_queried(
    awkward_dir, storage, capsys
):
    source_setting = f"source={awkward_dir}/bookings.parquet"
    assert (
        main(
            [
                "job",
                "ingest_bookings",
                "--input",
                "nowhere",
                "--set",
                source_setting,
                *storage,
            ]
        )
        == 0
    )
    assert main(["convert", "orc", *storage]) == 0
    query = "SELECT count(*) || ' visits' FROM bookings, LATERAL visited_months(srch_ci, srch_co)"
    assert main(["sql", query, *storage]) == 0
    stdout = capsys.readouterr().out
    [(visit_count,)] = query_rows(awkward_dir, "SELECT count(*) FROM visits")
    assert "Converted to orc: bookings" in stdout and f"|{visit_count} visits" in stdout
    assert main(["sql", query, "--strict", *storage]) == 1


def test_failed_stage_returns_nonzero_exit_code(awkward_dir, storage, tmp_path):
    assert main(["run", "--input", str(tmp_path / "nothing"), *storage]) == 1
    assert main(["run", "--input", awkward_dir, "--strict", *storage]) == 1


def test_job_accepts_settings_and_saves_result(spark, awkward_dir, storage, database):
    command = [
        "job",
        "extended_stays",
        "--input",
        awkward_dir,
        "--save-as",
        "long",
        *storage,
    ]
    assert main([*command, "--set", "longer_than=4000"]) == 0
    assert {row.srch_co for row in spark.table(f"{database}.long").collect()} == {
        "2036-01-05"
    }
    assert main([*command, "--set", "shorter_than=3"]) == 1


def test_stream_processes_backlog_and_rerun_is_idempotent(
    spark, awkward_dir, storage, database, tmp_path
):
    (tmp_path / "bookings").mkdir()
    shutil.copy(f"{awkward_dir}/bookings.parquet", tmp_path / "bookings")
    for _ in range(2):
        assert (
            main(["stream", "streamed_bookings", "--inbox", str(tmp_path), *storage])
            == 0
        )
    row_count = spark.table(f"{database}.streamed_bookings").count()
    assert [(row_count,)] == query_rows(
        awkward_dir, "SELECT count(DISTINCT booking_id) FROM bookings"
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_list_shows_description_and_settings_for_single_job(capsys):
    assert main(["list", "heat_spell_stays"]) == 0
    stdout = capsys.readouterr().out
    assert "consecutive days" in stdout and "--set 'degrees=25.0'" in stdout


def test_readme_lists_every_job_and_stream():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in [*JOBS, *STREAMS] if f"`{name}`" not in readme] == []

"""Tests for the main pipeline and its three reports, using examples verifiable by hand."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sojourn.plans.reports.ingest import ingest_bookings, ingest_hotel_weather
from sojourn.plans.reports.recovery import (
    FaultInjectingWarehouse,
    InjectedFailureError,
    restart_stopped_run,
)
from sojourn.plans.reports.run import build_tables
from sojourn.plans.reports.temperatures import compute_monthly_extremes, widest_ranges
from sojourn.plans.reports.trends import compute_stay_trends
from sojourn.plans.reports.visits import (
    MALFORMED_TABLE,
    RANK_TABLE,
    MalformedDatesError,
    busiest_hotels,
    busiest_hotels_from_feed,
    store_visit_ranks,
)
from sojourn.sources.feeds import SchemaMismatchError, resolve_provider, read_feed
from sojourn.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_of
from tests.inspecting import get_physical_plan
from tests.made_up import make_booking, make_feed_df, make_feed_table, make_reading


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", s))
        for s in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_avro_ingest_preserves_new_booking_columns(
    spark, warehouse, awkward_dir, tmp_path
):
    ingest_bookings(spark, awkward_dir, warehouse)
    source_df = read_feed(spark, awkward_dir, "bookings").withColumn(
        "voucher", lit("none")
    )
    source_df.write.format(resolve_provider("avro")).save(
        str(tmp_path / "bookings.avro")
    )
    ingested_df = ingest_bookings(spark, str(tmp_path), warehouse, file_format="avro")
    assert ingested_df.dtypes == source_df.dtypes
    assert_same_rows(ingested_df, rows_of(source_df))


def test_ingest_accepts_explicit_source_path(spark, warehouse, awkward_dir, tmp_path):
    for ingest, feed in (
        (ingest_bookings, "bookings"),
        (ingest_hotel_weather, "hotel_weather"),
    ):
        source_df = read_feed(spark, awkward_dir, feed)
        path = str(tmp_path / f"any-{feed}.avro")
        source_df.write.format(resolve_provider("avro")).save(path)
        assert_same_rows(
            ingest(spark, "nowhere", warehouse, source=path), rows_of(source_df)
        )


def test_ingest_merges_schemas_across_files(spark, warehouse, tmp_path):
    base_table = make_feed_table(
        "hotel_weather", [make_reading("1", "2023-01-01", 4.0)]
    )
    feed_dir = tmp_path / "hotel_weather.parquet"
    feed_dir.mkdir()
    pq.write_table(base_table, feed_dir / "day-1.parquet")
    pq.write_table(
        base_table.append_column("wind", [[3.5]]), feed_dir / "day-2.parquet"
    )
    ingested_df = ingest_hotel_weather(spark, str(tmp_path), warehouse)
    assert_same_rows(ingested_df.select("wind"), [(None,), (3.5,)])


def test_widest_ranges_sort_nan_first_null_last_and_break_ties_by_id(spark):
    temperatures = {
        "b": [1.0, 4.0],
        "a": [-3.0, 0.0],
        "c": [2.0, float("nan")],
        "d": [None],
    }
    rows = [
        make_reading(hotel, "2023-1-5", t)
        for hotel, values in temperatures.items()
        for t in values
    ]
    report_df = widest_ranges(
        compute_monthly_extremes(make_feed_df(spark, "hotel_weather", rows))
    )
    assert [row[0] for row in rows_of(report_df)] == ["c", "a", "b", "d"]


def test_ranking_counts_stays_in_each_month_and_quarantines_malformed_dates(
    spark, warehouse
):
    rows = [
        make_booking(1, 7, "2023-01-31", "2023-02-01"),
        make_booking(1, 7, "2023-01-31", "2023-02-01"),
        make_booking(2, 5, "2023-02-31", "2023-02-01"),
        make_booking(3, None, "2023-02-10", "2023-02-12"),
        make_booking(4, 5, "2023-03-01", "2023-02-28"),
        make_booking(5, 5, "", "soon"),
        make_booking(6, 5, "2023-2-1", "2023-02-03"),
    ]
    ranks_df = store_visit_ranks(warehouse, make_feed_df(spark, "bookings", rows))
    assert rows_of(busiest_hotels(ranks_df)) == [
        (7, "2023-01", 2, 1),
        (7, "2023-02", 2, 1),
        (None, "2023-02", 1, 2),
        (5, "2023-02", 1, 3),
    ]
    assert rows_of(warehouse.table(MALFORMED_TABLE)) == [
        (6, "2023-2-1", "2023-02-03", 5, 1)
    ]


def test_strict_ranking_fails_on_malformed_date_and_preserves_existing_table(
    spark, warehouse
):
    rows = [
        make_booking(1, 7, "2023-01-01", "2023-01-02"),
        make_booking(2, 7, " ", "soon"),
    ]
    store_visit_ranks(warehouse, make_feed_df(spark, "bookings", rows), strict=True)
    rows.append(make_booking(3, 8, "2023-01-01", "soon"))
    with pytest.raises(MalformedDatesError, match="soon"):
        store_visit_ranks(warehouse, make_feed_df(spark, "bookings", rows), strict=True)
    assert rows_of(warehouse.table(RANK_TABLE)) == [(7, "2023-01", 1, 1)]


def test_stay_trends_apply_filtering_and_precision_rules(spark):
    readings_by_hotel = {
        1: {1: [5.0, 3.0], 5: [None, 1.0, 1.0], 9: [2.0], 10: [50.0]},
        2: {1: [9.0], 9: [-9.0]},
        3: {1: [10.0], 9: [10.0]},
        4: {1: [1.0], 8: [1.0], 9: [None]},
        5: {1: [1.0], 5: [float("nan")], 9: [1.0]},
    }
    readings = [
        make_reading(f"{hotel}.0", f"2023-01-{day:02}", temperature)
        for hotel, readings_by_day in readings_by_hotel.items()
        for day, temperatures in readings_by_day.items()
        for temperature in temperatures
    ]
    stays = [
        make_booking(hotel, hotel, "2023-01-01", "2023-01-09")
        for hotel in readings_by_hotel
    ] * 2
    stays += [
        make_booking(6, 4, "2023-01-01", "2023-01-08"),
        make_booking(7, 1, "2023-1-1", "2023-01-09"),
    ]
    feeds = make_feed_df(spark, "bookings", stays), make_feed_df(
        spark, "hotel_weather", readings
    )
    assert_same_rows(
        compute_stay_trends(*feeds).drop("srch_ci", "srch_co"),
        [
            (1, Decimal("2.40"), Decimal("3.00"), 5.0, 2.0),
            (2, Decimal("0.00"), None, 9.0, -9.0),
        ],
    )
    high_precision_df = compute_stay_trends(*feeds, precision=4).select(
        "hotel_id", "weather_trend"
    )
    assert_same_rows(
        high_precision_df,
        [(1, Decimal("3.00")), (2, Decimal("18.00")), (3, Decimal("0.00"))],
    )


def test_restarted_runs_match_uninterrupted_run(spark, warehouse, awkward_dir):
    feeds = [
        read_feed(spark, awkward_dir, feed) for feed in ("bookings", "hotel_weather")
    ]
    expected_tables = build_tables(Warehouse.temporary(spark), *feeds)

    def run_with_write_failure(table_name: str) -> None:
        with pytest.raises(InjectedFailureError) as exc_info:
            build_tables(FaultInjectingWarehouse(warehouse, table_name), *feeds)
        assert exc_info.value.__cause__.getCondition() == "USER_RAISED_EXCEPTION"

    run_with_write_failure(RANK_TABLE)
    assert warehouse.folder.exists(f"{RANK_TABLE}/a")
    assert not warehouse.folder.exists(f"{RANK_TABLE}/a/_SUCCESS")
    assert not spark.catalog.tableExists(warehouse.qualified(RANK_TABLE))
    run_with_write_failure("bookings")
    assert_same_rows(spark.table(warehouse.qualified("bookings")), rows_of(feeds[0]))

    for name, df in build_tables(warehouse, *feeds).items():
        assert_same_rows(df, rows_of(expected_tables[name]))

    recovery_warehouse = Warehouse.temporary(spark)
    restart_stopped_run(spark, awkward_dir, recovery_warehouse)
    for name, df in expected_tables.items():
        assert_same_rows(recovery_warehouse.table(name), rows_of(df))


def test_restart_with_same_run_id_reuses_only_tables_completed_by_that_run(
    spark, warehouse
):
    def make_feeds(hotel_id: int) -> tuple:
        stays = [make_booking(1, hotel_id, "2023-01-01", "2023-01-02")]
        return make_feed_df(spark, "bookings", stays), make_feed_df(
            spark, "hotel_weather", []
        )

    build_tables(warehouse, *make_feeds(1), run_id="monday")
    with pytest.raises(InjectedFailureError):
        build_tables(
            FaultInjectingWarehouse(warehouse, RANK_TABLE),
            *make_feeds(2),
            run_id="tuesday",
        )
    assert rows_of(warehouse.table(RANK_TABLE)) == [(1, "2023-01", 1, 1)]

    tables = build_tables(warehouse, *make_feeds(2), run_id="tuesday")
    assert rows_of(tables[RANK_TABLE]) == [(2, "2023-01", 1, 1)]
    assert [warehouse.edition(name).number for name in tables] == [1] * 5


def test_jobs_detect_parquet_or_avro_feeds(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="bookings.parquet or bookings.avro"):
        busiest_hotels_from_feed(spark, str(tmp_path))
    source_df = read_feed(spark, awkward_dir, "bookings")
    source_df.write.format(resolve_provider("avro")).save(
        str(tmp_path / "bookings.avro")
    )
    expected = rows_of(busiest_hotels_from_feed(spark, awkward_dir))
    assert rows_of(busiest_hotels_from_feed(spark, str(tmp_path))) == expected


def test_pipeline_validates_schema_before_writing(spark, warehouse, awkward_dir):
    bookings_df = read_feed(spark, awkward_dir, "bookings").drop("srch_co")
    with pytest.raises(
        SchemaMismatchError, match="srch_co must be string but is missing"
    ):
        build_tables(
            warehouse, bookings_df, read_feed(spark, awkward_dir, "hotel_weather")
        )
    assert warehouse.edition("bookings") is None


def test_stay_trends_avoid_broadcast_even_for_small_inputs(spark, awkward_dir):
    bookings_df, weather_df = (
        read_feed(spark, awkward_dir, f) for f in ("bookings", "hotel_weather")
    )
    assert "Broadcast" not in get_physical_plan(
        compute_stay_trends(bookings_df, weather_df)
    )


def test_reports_scan_each_feed_once_with_column_pruning(spark, awkward_dir):
    bookings_df, weather_df = (
        read_feed(spark, awkward_dir, f) for f in ("bookings", "hotel_weather")
    )
    stay_cols = {"hotel_id", "srch_ci", "srch_co"}
    weather_cols = {"id", "avg_tmpr_c", "wthr_date"}
    extremes_plan = get_physical_plan(compute_monthly_extremes(weather_df))
    assert scanned_columns(extremes_plan) == [weather_cols | {"name", "address"}]
    assert extremes_plan.count("Exchange") == 1
    assert scanned_columns(
        get_physical_plan(busiest_hotels_from_feed(spark, awkward_dir))
    ) == [stay_cols]
    assert scanned_columns(
        get_physical_plan(compute_stay_trends(bookings_df, weather_df))
    ) == [weather_cols, stay_cols]

"""Tests for incremental updates: late data, replays, failure recovery and partition isolation."""

import pytest
from pyspark.sql import DataFrame

from sojourn.plans.changes.batches import split_by_arrival
from sojourn.plans.changes.bookings import (
    CurrentBookings,
    CurrentVisitRanks,
    merge_booking_changes,
    refresh_visit_ranks,
)
from sojourn.plans.changes.corrections import (
    CurrentMonthlyExtremes,
    CurrentWeather,
    refresh_monthly_temperatures,
)
from sojourn.plans.changes.history import busiest_hotels_as_of
from sojourn.plans.changes.reload import (
    reload_check_in_months,
    reload_months,
    write_by_month,
)
from sojourn.plans.changes.update import update_all_reports
from sojourn.plans.reports.temperatures import (
    TEMPERATURE_TABLE,
    monthly_temperature_table,
)
from tests.comparing import assert_same_rows, rows_of
from tests.inspecting import simulate_restart, unreadable
from tests.made_up import (
    make_booking,
    make_change,
    make_correction,
    make_feed_df,
    make_df,
    instant,
    make_reading,
    write_feeds,
)

JANUARY = ("2023-01-10", "2023-01-12")
MARCH = ("2023-03-10", "2023-03-12")
MAY = ("2023-05-10", "2023-05-12")


def fail(*_):
    raise OSError("storage is away")


def test_batches_are_ordered_and_complete_across_full_id_range(spark):
    ids = [(-(2**63),), (0,), (0,), (2**63 - 1,)]
    batches = split_by_arrival(make_df(spark, "id bigint", ids), "id", 3)
    assert [rows_of(batch) for batch in batches] == [ids[:1], ids[1:3], ids[3:]]


def test_stale_changes_do_not_revert_updates_or_cancellations(spark, warehouse):
    current = CurrentBookings(warehouse)
    current.load(
        make_feed_df(
            spark, "bookings", [make_booking(n, 1, *JANUARY) for n in (1, 2, 3, 3)]
        )
    )
    first_batch = [
        make_change(1, 1, "2023-01-05"),
        make_change(2, 2, "2023-01-05", 2, *MARCH),
    ]
    first_batch += [make_change(3, 9, "2023-01-05")]
    late_batch = [make_change(3 + n, n, "2023-01-04", 3, *MAY) for n in (1, 2, 8, 9)]
    for batch in (first_batch, late_batch, first_batch):
        current.merge(make_feed_df(spark, "booking_changes", batch))
    assert_same_rows(
        current.live(), [(2, 2, *MARCH, 2), (3, 1, *JANUARY, None), (8, 3, *MAY, 11)]
    )
    assert_same_rows(
        simulate_restart(warehouse).table("current_bookings"), rows_of(current.live())
    )
    assert current.applied.rows().count() == 4 and current.table.last_batch == 1


def test_busiest_hotels_as_of_future_timestamp_match_refreshed_ranks(
    spark, awkward_dir
):
    refreshed_rows = rows_of(
        refresh_visit_ranks(spark, awkward_dir).filter("rank <= 10")
    )
    as_of_df = busiest_hotels_as_of(spark, awkward_dir, instant=instant("2100-01-01"))
    assert_same_rows(as_of_df, refreshed_rows)


def test_scheduled_merge_is_incremental_unless_reload_is_set(
    spark, warehouse, tmp_path
):
    def merge_cancellation(booking_id: int, reload: bool) -> DataFrame:
        input_dir = write_feeds(
            tmp_path / f"day-{booking_id}",
            bookings=[make_booking(n, 1, *JANUARY) for n in (1, 2, 3)],
            booking_changes=[make_change(booking_id, booking_id, "2023-01-05")],
        )
        return merge_booking_changes(spark, input_dir, warehouse, reload=reload).select(
            "booking_id"
        )

    assert_same_rows(merge_cancellation(1, reload=False), [(2,), (3,)])
    assert_same_rows(merge_cancellation(2, reload=False), [(3,)])
    assert_same_rows(merge_cancellation(3, reload=True), [(1,), (2,)])


def test_rank_refresh_rewrites_only_affected_years_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    stays = [(1, *JANUARY), (1, *JANUARY), (2, *JANUARY), (1, *MARCH), (1, *MAY)]
    stays.append((1, "2024-05-10", "2024-05-12"))
    changes = [
        make_change(1, 0, "2023-01-01", 2, *JANUARY),
        make_change(2, 3, "2023-01-01"),
    ]
    changes_df = make_feed_df(spark, "booking_changes", changes)
    ranks = CurrentVisitRanks(warehouse)
    ranks.load(
        make_feed_df(
            spark, "bookings", [make_booking(n, *stay) for n, stay in enumerate(stays)]
        )
    )

    monkeypatch.setattr(ranks.bookings.table, "merge", fail)
    with unreadable(warehouse, "current_visit_ranks/block=2024"), pytest.raises(
        OSError
    ):
        ranks.refresh(changes_df)
    ranks = CurrentVisitRanks(warehouse)
    with unreadable(warehouse, "current_visit_ranks/block=2024"):
        for _ in range(2):
            ranks.refresh(changes_df)

    expected = [(2, "2023-01", 2, 1), (1, "2023-01", 1, 2), (1, "2023-05", 1, 1)]
    assert_same_rows(ranks.table.rows(), [*expected, (1, "2024-05", 1, 1)])


def test_interrupted_refresh_completes_before_applying_new_changes(
    spark, warehouse, monkeypatch
):
    def make_upsert_df(booking_id: int, hotel_id: int) -> DataFrame:
        change = make_change(booking_id, booking_id, "2023-01-01", hotel_id, *JANUARY)
        return make_feed_df(spark, "booking_changes", [change])

    ranks = CurrentVisitRanks(warehouse)
    ranks.load(
        make_feed_df(spark, "bookings", [make_booking(n, 1, *JANUARY) for n in (1, 2)])
    )
    monkeypatch.setattr(ranks.bookings.table, "merge", fail)
    with pytest.raises(OSError):
        ranks.refresh(make_upsert_df(1, hotel_id=2))
    ranks = CurrentVisitRanks(warehouse)
    ranks.refresh(make_upsert_df(2, hotel_id=3))
    assert_same_rows(ranks.table.rows(), [(2, "2023-01", 1, 1), (3, "2023-01", 1, 2)])


def test_withdrawn_readings_stay_deleted_and_null_id_corrections_are_quarantined(
    spark, warehouse
):
    current = CurrentWeather(warehouse)
    readings = [make_reading("1", day, 5.0) for day in JANUARY * 2] + [
        make_reading("01", JANUARY[0], None)
    ]
    current.load(make_feed_df(spark, "hotel_weather", readings))
    first_batch = [
        make_correction(1, "2023-02-02", "1", JANUARY[0], None),
        make_correction(2, "2023-02-02", "1", JANUARY[1], 6.0),
        make_correction(3, "2023-02-02", None, JANUARY[1], 6.0),
    ]
    late_batch = [
        make_correction(4 + n, "2023-02-01", "1", day, 9.0)
        for n, day in enumerate(JANUARY)
    ]
    for batch in (first_batch, late_batch + first_batch):
        current.apply(make_feed_df(spark, "weather_corrections", batch))
    corrected_df = current.readings().drop("name", "address")
    assert_same_rows(
        corrected_df, [("1", 6.0, JANUARY[1], 2), ("01", None, JANUARY[0], None)]
    )
    assert rows_of(current.rejected.rows().select("correction_id")) == [(3,)]
    assert_same_rows(
        simulate_restart(warehouse).table("current_weather"),
        rows_of(current.readings()),
    )

    current.load(make_feed_df(spark, "hotel_weather", readings))
    assert current.rejected.rows().isEmpty()
    current.apply(make_feed_df(spark, "weather_corrections", late_batch))
    assert_same_rows(current.readings().select("correction_id"), [(4,), (5,), (None,)])


def test_corrections_update_or_delete_extremes_only_in_affected_months(
    spark, warehouse
):
    daily_temps = zip(JANUARY + MARCH[:1] + MAY[:1], [1.0, 40.0, 5.0, 7.0])
    weather_df = make_feed_df(
        spark, "hotel_weather", [make_reading("1", *fields) for fields in daily_temps]
    )
    corrections = [
        make_correction(1, "2023-06-01", "1", JANUARY[1], 4.0),
        make_correction(2, "2023-06-02", "1", MARCH[0], None),
    ]
    extremes = CurrentMonthlyExtremes(warehouse)
    extremes.load(weather_df)
    extremes.refresh(
        weather_df, make_feed_df(spark, "weather_corrections", corrections[:1])
    )
    tables = (TEMPERATURE_TABLE, f"{TEMPERATURE_TABLE}_readings")
    unaffected_partitions = (
        f"{table}/block={12 * 2023 + m}" for table in tables for m in (0, 4)
    )
    unreadable_df = weather_df.filter("raise_error('the feed was read') IS NULL")
    with unreadable(warehouse, *unaffected_partitions):
        extremes.refresh(
            unreadable_df, make_feed_df(spark, "weather_corrections", corrections)
        )
    stored_df = extremes.table.rows().select("month", "max_temp", "min_temp")
    assert_same_rows(stored_df, [(1, 4.0, 1.0), (5, 7.0, 7.0)])


def test_incremental_refresh_resumes_after_rebuild_with_new_readings(
    spark, warehouse, tmp_path
):
    readings = [
        make_reading("1", *fields) for fields in zip(JANUARY + MAY, [40.0, 2.0, 7.0])
    ]
    corrections = [make_correction(1, "2023-02-01", "1", JANUARY[0], 4.0)]
    initial_dir = write_feeds(
        tmp_path / "small", hotel_weather=readings[:1], weather_corrections=corrections
    )
    updated_dir = write_feeds(
        tmp_path / "grown", hotel_weather=readings, weather_corrections=corrections
    )
    refresh_monthly_temperatures(spark, initial_dir, warehouse)
    monthly_temperature_table(spark, updated_dir, warehouse)
    refreshed_df = refresh_monthly_temperatures(
        spark, updated_dir, warehouse, reload=False
    )
    for df in (refreshed_df, simulate_restart(warehouse).table(TEMPERATURE_TABLE)):
        extremes_df = df.select("month", "max_temp", "min_temp")
        assert_same_rows(extremes_df, [(1, 4.0, 2.0), (5, 7.0, 7.0)])


def test_incremental_refresh_resumes_after_scheduled_update(spark, warehouse, tmp_path):
    readings = [make_reading("1", *fields) for fields in zip(JANUARY, [40.0, 2.0])]
    corrections = [
        make_correction(n, "2023-02-01", "1", JANUARY[0], 4.0 + n) for n in range(2)
    ]
    for num_corrections, job in enumerate(
        [update_all_reports, refresh_monthly_temperatures], 1
    ):
        input_dir = write_feeds(
            tmp_path / "in",
            hotel_weather=readings,
            weather_corrections=corrections[:num_corrections],
        )
        job(spark, input_dir, warehouse, reload=False)
    assert warehouse.table(TEMPERATURE_TABLE).select(
        "max_temp", "min_temp"
    ).collect() == [(5, 2)]


def test_scheduled_reload_writes_only_selected_months(spark, warehouse, tmp_path):
    write_by_month(
        warehouse, make_feed_df(spark, "bookings", [make_booking(1, 1, *JANUARY)] * 2)
    )
    input_dir = write_feeds(
        tmp_path / "in",
        bookings=[make_booking(2, 1, *MAY), make_booking(3, 1, *MARCH)] * 2,
    )
    counts_df = reload_check_in_months(
        spark, input_dir, warehouse, months=["2023-05"], reload=False
    )
    assert_same_rows(counts_df, [("2023-01", 2, 1), ("2023-05", 1, 1)])


def test_reload_overwrites_adds_and_clears_only_selected_partitions(
    spark, warehouse, tmp_path
):
    def get_partition_mtimes(month: str) -> dict:
        partition_dir = (
            tmp_path / "tables" / "bookings_by_month" / f"check_in_month={month}"
        )
        return {path: path.stat().st_mtime_ns for path in partition_dir.rglob("*")}

    january, march, may = (
        make_booking(n, 1, *stay) for n, stay in enumerate([JANUARY, MARCH, MAY])
    )
    malformed = make_booking(3, 1, "2023-1-1", None)
    write_by_month(
        warehouse, make_feed_df(spark, "bookings", [january, march, malformed] * 2)
    )
    original_mtimes = get_partition_mtimes("unknown")
    for _ in range(2):
        source_df = make_feed_df(spark, "bookings", [january, may] * 2)
        stored_df = reload_months(
            warehouse, source_df, ["2023-01", "2023-03", "2023-05", "2023-07"]
        )
        counts_df = stored_df.groupBy("check_in_month").count()
        assert_same_rows(counts_df, [("2023-01", 1), ("2023-05", 1), ("unknown", 2)])
    assert get_partition_mtimes("unknown") == original_mtimes

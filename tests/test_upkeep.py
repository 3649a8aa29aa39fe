"""Test warehouse updates, format conversion, guest data erasure and data mart publishing."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from sojourn.plans.changes.bookings import CurrentBookings
from sojourn.plans.changes.reload import write_by_month
from sojourn.plans.changes.update import update_all_reports
from sojourn.plans.reports.recovery import FaultInjectingWarehouse, InjectedFailureError
from sojourn.plans.reports.run import MAIN_TABLES, REPORTS, run_all_reports, run_reports
from sojourn.plans.upkeep.formats import (
    CopyMismatchError,
    convert_tables,
    have_same_rows,
)
from sojourn.plans.upkeep.mart import (
    ReferentialIntegrityError,
    build_stay_mart,
    publish_mart,
)
from sojourn.plans.upkeep.retention import erase_inactive_guests
from sojourn.sources.feeds import read_feed
from sojourn.sources.warehouse import MAX_OPEN_FILES, MAX_OPEN_FILES_SETTING, Warehouse
from tests.comparing import assert_same_rows, rows_of
from tests.inspecting import simulate_restart, executed_plans
from tests.made_up import (
    make_booking,
    make_change,
    make_correction,
    instant,
    make_reading,
    write_feeds,
)

EXTENDED_STAY_DATES = ("2023-01-01", "2023-01-09")


def test_retry_of_failed_update_matches_full_rebuild(spark, warehouse, awkward_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    run_all_reports(spark, awkward_dir, warehouse)
    with pytest.raises(InjectedFailureError):
        update_all_reports(
            spark, awkward_dir, FaultInjectingWarehouse(warehouse, "bookings_applied")
        )
    assert all(warehouse.table(name).count() for name in MAIN_TABLES)
    update_all_reports(spark, awkward_dir, warehouse)

    restarted = simulate_restart(warehouse)
    rebuilt = Warehouse.temporary(spark)
    run_reports(rebuilt, restarted.table("bookings"), restarted.table("hotel_weather"))
    for name in (*MAIN_TABLES[2:], *REPORTS):
        assert_same_rows(restarted.table(name), rows_of(rebuilt.table(name)))


def test_update_logs_old_and_new_values_and_is_idempotent(spark, warehouse, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    feeds_dir = write_feeds(
        tmp_path / "in",
        bookings=[
            make_booking(1, 1, *EXTENDED_STAY_DATES),
            make_booking(2, 2, *EXTENDED_STAY_DATES, channel="phone"),
        ]
        * 2,
        hotel_weather=[
            make_reading(hotel, day, 4.0)
            for hotel in "12"
            for day in EXTENDED_STAY_DATES
        ],
        booking_changes=[make_change(1, 2, "2023-01-01", 3, *EXTENDED_STAY_DATES)],
        weather_corrections=[
            make_correction(1, "2023-02-01", "1", EXTENDED_STAY_DATES[1], 2.0)
        ],
    )
    tables = MAIN_TABLES[2:]
    first_run_counts = zip(tables, [(0, 0, 1, 1), (1, 1, 0, 1), (0, 1, 1, 0)])
    rerun_counts = zip(tables, [(0, 0, 0, 2), (0, 0, 0, 2), (0, 0, 0, 1)])
    for expected in (first_run_counts, rerun_counts):
        summary = update_all_reports(spark, feeds_dir, warehouse)
        assert_same_rows(
            summary, [(table, "2023-01", *counts) for table, counts in expected]
        )
    revision_exprs = [
        "hotel_id",
        "revision",
        "old.avg_temperature",
        "new.avg_temperature AS new",
    ]
    revisions = warehouse.table("hotel_weather_and_trend_revisions").selectExpr(
        revision_exprs
    )
    assert_same_rows(revisions, [(1, "revised", 4, 3), (2, "removed", 4, None)])
    bookings = warehouse.table("bookings").select("booking_id", "hotel_id", "channel")
    assert_same_rows(bookings, [(1, 1, None), (2, 3, "phone")])


def test_update_retracts_all_duplicates_and_looks_up_changed_bookings_once(
    large_data_spark, warehouse, tmp_path
):
    spark = large_data_spark
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    hotel_by_booking = {1: 1, 2: 1, 3: 2, 4: None, 5: None}
    feeds_dir = write_feeds(
        tmp_path / "in",
        bookings=[
            make_booking(*ids, *EXTENDED_STAY_DATES) for ids in hotel_by_booking.items()
        ]
        * 2,
        hotel_weather=[
            make_reading(hotel, day, 4.0)
            for hotel in ("1", "2", None)
            for day in EXTENDED_STAY_DATES
        ],
        booking_changes=[
            make_change(n, n, "2023-01-01", None, None, None) for n in (2, 3, 4)
        ]
        * 2,
        weather_corrections=[
            make_correction(1, "2023-02-01", "1", EXTENDED_STAY_DATES[1], 2.0)
        ]
        * 2,
    )
    run_all_reports(spark, feeds_dir, warehouse)
    with executed_plans(spark) as plans:
        update_all_reports(spark, feeds_dir, warehouse)
    visit_counts = warehouse.table("hotel_months_count").select(
        "hotel_id", "visit_count"
    )
    assert_same_rows(visit_counts, [(1, 2), (None, 2)])
    trends = warehouse.table("hotel_weather_and_trend").select(
        "hotel_id", "avg_temperature"
    )
    assert_same_rows(trends, [(1, 3)])
    # Expect one scan each for changed rows, visits and stays, plus three for the merge.
    assert len(re.findall(r"FileScan parquet \S+\.bookings\[", "\n".join(plans))) == 6


def test_conversion_does_not_publish_mismatched_copy(spark, warehouse, awkward_dir):
    class LossyWarehouse(Warehouse):
        def write_files(self, name, df, *destination):
            super().write_files(name, df.distinct(), *destination)

    weather = read_feed(spark, awkward_dir, "hotel_weather")
    warehouse.overwrite("t", weather)
    with pytest.raises(CopyMismatchError):
        convert_tables(
            LossyWarehouse(spark, warehouse.folder.uri, warehouse.database), "orc"
        )
    assert warehouse.edition("t").table_format == "parquet"
    assert_same_rows(warehouse.table("t"), rows_of(weather))


def test_have_same_rows_compares_values_and_duplicate_counts(spark):
    def create_df(*rows: tuple):
        return spark.createDataFrame(
            rows, "hash string, sign double, tags map<string, int>"
        )

    edge_cases = [
        (None, None, None),
        ("", float("nan"), {}),
        (" ", 1.0, {"a": None}),
    ] * 2
    base_df = create_df(*edge_cases, ("x", 0.0, {"a": 1, "b": 2}))
    assert have_same_rows(
        base_df, create_df(("x", -0.0, {"b": 2, "a": 1}), *edge_cases)
    )
    assert not have_same_rows(
        base_df, create_df(*edge_cases, ("x", 0.0, {"a": 1, "b": 3}))
    )
    assert not have_same_rows(
        create_df(*edge_cases), create_df(*edge_cases[1:], edge_cases[1])
    )
    assert have_same_rows(create_df(), create_df()) and not have_same_rows(
        create_df(), base_df
    )


def test_bookings_are_stored_converted_and_merged_without_sorting_by_partition(
    spark, warehouse, awkward_dir
):
    bookings = read_feed(spark, awkward_dir, "bookings")
    current_bookings = CurrentBookings(warehouse)
    with executed_plans(spark) as plans:
        current_bookings.load(bookings)
        write_by_month(warehouse, bookings)
        convert_tables(warehouse, "orc")
        current_bookings.merge(read_feed(spark, awkward_dir, "booking_changes"))
    plan_nodes = [
        node for plan in plans for node in plan.splitlines() if "_side#" in node
    ]
    assert plan_nodes and not any("Sort " in node for node in plan_nodes)
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None


def test_single_task_writes_more_month_partitions_than_max_open_files(spark, warehouse):
    days = [f"{year}-01-01" for year in range(2000, 2005 + MAX_OPEN_FILES)]
    expected = [
        *((day, day[:7]) for day in days),
        (None, "unknown"),
        ("", "unknown"),
    ] * 2
    bookings = spark.createDataFrame([row[:1] for row in expected], "srch_ci string")
    assert_same_rows(write_by_month(warehouse, bookings.coalesce(1)), expected)


@pytest.fixture
def guests_dir(tmp_path) -> str:
    """Write bookings for two guests and two rows with no user ID. guest_note is test-only."""
    old_booking_fields = dict(
        booked_at=instant("2023-12-31 23:59:59"), user_country="N", distance_km=1.0
    )
    rows = [
        make_booking(
            1,
            1,
            *EXTENDED_STAY_DATES,
            user_id=1,
            guest_note="gone",
            **old_booking_fields,
        ),
        make_booking(2, 1, "2024-1-1", None, guest_note="gone", **old_booking_fields),
        make_booking(
            3,
            1,
            *EXTENDED_STAY_DATES,
            user_id=2,
            guest_note="stays",
            **old_booking_fields,
        ),
        make_booking(4, 1, None, "2024-01-01", user_id=2, guest_note="stays"),
        make_booking(
            5, 1, None, None, guest_note="stays", booked_at=instant("2024-01-01")
        ),
    ]
    return write_feeds(tmp_path / "in", bookings=rows + rows[:1])


def test_erasure_purges_data_from_all_files_even_after_failure(
    spark, warehouse, guests_dir, tmp_path
):
    warehouse.overwrite("bookings", read_feed(spark, guests_dir, "bookings"))
    with pytest.raises(InjectedFailureError):
        erase_inactive_guests(
            spark, guests_dir, FaultInjectingWarehouse(warehouse, "bookings")
        )
    assert warehouse.table("bookings").count() == 6

    expected = [(1, None, None, True)] * 2 + [(2, None, None, True), (3, 2, 1.0, False)]
    expected += [(4, 2, None, False), (5, None, None, False)]
    for counts in ((1, 3), (0, 0)):
        result_df = erase_inactive_guests(spark, guests_dir, warehouse)
        assert_same_rows(
            result_df.select("booking_id", "user_id", "distance_km", "erased"), expected
        )
        assert rows_of(warehouse.table("erasure_counts")) == [counts]
        files = (tmp_path / "tables" / "bookings").rglob("*.parquet")
        notes = {
            note.as_py() for file in files for note in pq.read_table(file)["guest_note"]
        }
        assert notes == {"stays", None}


def test_mart_preserves_surrogate_keys_and_enforces_referential_integrity(
    spark, warehouse, tmp_path
):
    def load_mart(*hotels: dict) -> list[tuple]:
        bookings = [
            make_booking(1, 7, *EXTENDED_STAY_DATES),
            make_booking(2, 7, "2023-01-02", "2023-01-02"),
        ] * 2
        weather = [make_reading("7", EXTENDED_STAY_DATES[1], 1.0)] * 2 + [
            make_reading("7.0", EXTENDED_STAY_DATES[0], 4.0)
        ]
        feeds_dir = write_feeds(
            tmp_path / "in", bookings=bookings, hotel_weather=weather, hotels=hotels
        )
        return rows_of(build_stay_mart(spark, feeds_dir, warehouse))

    expected_stay = (date(2023, 1, 1), date(2022, 12, 26), 8, 2.0)
    [(_, hotel_key, *rest)] = load_mart()
    assert rest == [7, False, None, None, *expected_stay]
    reloaded_rows = load_mart(
        dict(hotel_id=3), dict(hotel_id=7, name="Elm", country="N")
    )
    assert reloaded_rows == [(1, hotel_key, 7, True, "Elm", "N", *expected_stay)]
    assert warehouse.table("dim_calendar").count() == 9

    tables = {
        name: warehouse.table(name)
        for name in ("fact_stay", "dim_hotel", "dim_calendar")
    }
    hotels = tables["dim_hotel"]
    for invalid_dim in (hotels.filter("hotel_id = 3"), hotels.union(hotels)):
        with pytest.raises(ReferentialIntegrityError):
            publish_mart(warehouse, tables | {"dim_hotel": invalid_dim})
    assert warehouse.table("dim_hotel").count() == 2

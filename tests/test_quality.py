"""Tests for the quarantine tables, fault reports and metrics produced by data quality jobs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sojourn.plans.quality.cleaning import (
    clean_daily_weather,
    judged_bookings,
    store_validated_bookings,
    validate_bookings,
)
from sojourn.plans.quality.faults import detect_faulty_readings
from sojourn.plans.quality.profile import profile_columns
from sojourn.sources.feeds import FEED_SCHEMAS, SchemaMismatchError, read_feed
from tests.comparing import query_rows, assert_matches_sql, assert_same_rows, rows_of
from tests.inspecting import get_physical_plan
from tests.made_up import make_feed_df, make_df, make_reading, write_feeds


def test_each_booking_is_accepted_or_quarantined_with_all_columns(
    spark, warehouse, awkward_dir
):
    validate_bookings(spark, awkward_dir, warehouse)
    accepted_df = warehouse.table("bookings_accepted")
    rejected_df = warehouse.table("bookings_quarantine")
    combined_df = accepted_df.unionByName(rejected_df).select(*FEED_SCHEMAS["bookings"])
    assert_same_rows(
        combined_df, query_rows(awkward_dir, "SELECT DISTINCT * FROM bookings")
    )
    assert rows_of(accepted_df.select("status").distinct()) == [("ok",)]
    assert rejected_df.filter("status = 'ok'").isEmpty()
    total_df = warehouse.table("booking_status_counts").agg(F.sum("rows"))
    assert rows_of(total_df) == query_rows(awkward_dir, "SELECT count(*) FROM bookings")


def test_full_booking_rows_are_scanned_and_shuffled_once_without_broadcast(
    large_data_spark, awkward_dir, capsys
):
    feeds = (
        read_feed(large_data_spark, awkward_dir, feed)
        for feed in ("bookings", "hotels")
    )
    validated_df = judged_bookings(*feeds)
    assert "Broadcast" not in get_physical_plan(validated_df)
    validated_df.explain("formatted")
    plan_nodes = [
        node.partition(") ")[2] for node in capsys.readouterr().out.split("\n\n")
    ]
    assert (
        sum(node.startswith("Scan") and "guest_note" in node for node in plan_nodes)
        == 1
    )
    assert (
        sum(node.startswith("Exchange") and node.count("#") > 15 for node in plan_nodes)
        == 1
    )
    statuses_df = validated_df.select("booking_id", "status", "copies")
    assert_matches_sql(statuses_df, validate_bookings, awkward_dir)


def test_validation_reports_column_type_mismatch(spark, warehouse, awkward_dir):
    bookings_df = read_feed(spark, awkward_dir, "bookings").withColumn(
        "hotel_id", lit("7")
    )
    with pytest.raises(
        SchemaMismatchError, match="hotel_id must be bigint but is string"
    ):
        store_validated_bookings(
            warehouse, bookings_df, read_feed(spark, awkward_dir, "hotels")
        )


def test_rejected_readings_keep_raw_values_and_first_failure_reason(
    spark, warehouse, tmp_path
):
    invalid_rows = [
        ("H-1", "soon", None, "bad_id"),
        ("1", "2023-02-30", 99.0, "bad_date"),
        (" 1", "2023-02-01", 60.25, "bad_temperature"),
        ("1", "2023-02-01", float("nan"), "bad_temperature"),
    ]
    valid_rows = [("1", "2023-02-01", 60.0), ("1.0", "2023-02-01", -90.0)]
    data_dir = write_feeds(
        tmp_path / "in",
        hotel_weather=[make_reading(*r[:3]) for r in invalid_rows + valid_rows],
    )
    daily_df = clean_daily_weather(spark, data_dir, warehouse)
    assert rows_of(daily_df.drop("weather_day")) == [(1, 60.0, 2, True)]
    quarantine_df = warehouse.table("weather_quarantine")
    assert_same_rows(
        quarantine_df.select("id", "wthr_date", "avg_tmpr_c", "reason"), invalid_rows
    )
    expected_counts = [
        ("ok", 2),
        ("bad_id", 1),
        ("bad_date", 1),
        ("bad_temperature", 2),
    ]
    assert_same_rows(warehouse.table("weather_reason_counts"), expected_counts)


def test_faults_are_classified_without_flagging_valid_readings(spark):
    valid_rows = [
        make_reading("1", f"2023-07-0{day}", 20.0 + day % 2) for day in range(1, 8)
    ]
    faulty_rows = [make_reading("1", "2023-07-03", 68.0)] * 2 + [
        make_reading("1", "2023-07-05", -30.0)
    ]
    sparse_rows = [
        make_reading("2", "2023-07-01", 20.0),
        make_reading("2", "2023-07-02", 68.0),
    ]
    faults_df = detect_faulty_readings(
        make_feed_df(spark, "hotel_weather", valid_rows + faulty_rows + sparse_rows)
    )
    assert_same_rows(
        faults_df.select("temperature", "readings", "fault", "repaired"),
        [(68.0, 2, "fahrenheit", 20.0), (-30.0, 1, "spike", None)],
    )


def test_wider_window_detects_consecutive_faults(spark):
    readings = [
        make_reading("1", f"2023-07-{d}", 68.0 if 18 <= d < 23 else 20.0)
        for d in range(10, 31)
    ]
    weather_df = make_feed_df(spark, "hotel_weather", readings)
    assert detect_faulty_readings(weather_df).isEmpty()
    assert_same_rows(
        detect_faulty_readings(weather_df, days_around=5).select("repaired"),
        [(20.0,)] * 5,
    )


def test_profile_columns_handles_empty_table(spark):
    profile_df = profile_columns(make_df(spark, "text string, number double", []))
    assert_same_rows(
        profile_df, [("text", 0, 0, 0, 0, None), ("number", 0, 0, 0, None, None)]
    )

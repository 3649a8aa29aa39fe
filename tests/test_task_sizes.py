"""Test that task count scales with row count, regardless of spark.sql.shuffle.partitions."""

import pytest
from pyspark.sql import DataFrame

from sojourn.operators import joins, skew
from sojourn.plans.changes import history
from sojourn.plans.demand import guests, occupancy
from sojourn.plans.models import recommend
from sojourn.plans.upkeep import formats
from sojourn.plans.weather import effects
from tests.inspecting import collect_shuffle_stats

TASK_ROWS = 500


@pytest.fixture
def bookings(spark, monkeypatch) -> DataFrame:
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    return spark.range(10_000).selectExpr(
        "id AS booking_id",
        "timestamp'2022-06-01' AS booked_at",
        "id div 4 AS user_id",
        "id % 2003 AS hotel_id",
        "string(date_add('2023-01-01', int(id % 50))) AS srch_ci",
        "string(date_add('2023-01-04', int(id % 50))) AS srch_co",
        "1 AS srch_rm_cnt",
    )


@pytest.fixture
def changes(bookings) -> DataFrame:
    cdc_exprs = [
        "booking_id AS change_id",
        "timestamp'2022-12-01' AS changed_at",
        "'upsert' AS op",
    ]
    changed_df = bookings.filter("booking_id % 10 = 0")
    return changed_df.selectExpr(
        "booking_id", "hotel_id", "srch_ci", "srch_co", *cdc_exprs
    )


def max_rows_per_task(df: DataFrame, *key: str) -> float:
    """Return the highest average row count per partition among shuffles on the given key."""
    return max(
        s.rows / s.partitions for s in collect_shuffle_stats(df) if s.key == list(key)
    )


def test_overlapping_stays_task_size_is_bounded(bookings):
    assert (
        max_rows_per_task(guests.count_overlapping_stays(bookings), "user_id")
        <= TASK_ROWS
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_recommendations_task_size_is_bounded(
    spark, bookings, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    user_hotels = recommend.get_user_hotel_pairs(bookings)
    hotels = spark.range(2003).selectExpr(
        "id hotel_id", "'X' country", "string(id div 20) city"
    )
    rankings = recommend.PopularityRankings(
        recommend.build_popularity_rankings(user_hotels, hotels)
    )
    assert (
        max_rows_per_task(
            recommend.recommendations(user_hotels, rankings, 5, []), "user_id"
        )
        <= TASK_ROWS
    )


def test_trip_merging_task_size_is_bounded(bookings):
    assert (
        max_rows_per_task(guests.merge_stays_into_trips(bookings), "user_id")
        <= TASK_ROWS
    )


@pytest.mark.parametrize(
    "plan", [occupancy.occupancy_by_night, occupancy.occupancy_by_month]
)
def test_occupancy_task_size_is_bounded(bookings, plan):
    assert max_rows_per_task(plan(bookings), "hotel_id") <= TASK_ROWS


def test_booking_pace_deduplication_task_size_is_bounded(bookings, changes):
    assert (
        max_rows_per_task(history.count_on_the_books(bookings, changes), "booking_id")
        <= TASK_ROWS
    )


def test_booking_history_task_size_is_bounded(bookings, changes):
    assert (
        max_rows_per_task(
            history.build_booking_history(bookings, changes), "booking_id"
        )
        <= TASK_ROWS
    )


def test_demand_weather_correlation_task_size_is_bounded(bookings):
    weather = bookings.selectExpr(
        "string(hotel_id) id", "srch_ci wthr_date", "1.5D avg_tmpr_c"
    )
    assert (
        max_rows_per_task(
            effects.compute_demand_correlation(bookings, weather), "hotel_id"
        )
        <= TASK_ROWS
    )


def test_hotel_transitions_task_size_is_bounded(bookings):
    assert (
        max_rows_per_task(guests.count_hotel_transitions(bookings), "user_id")
        <= TASK_ROWS
    )


def test_diff_rows_task_size_is_bounded(bookings):
    df = bookings.selectExpr("*", "booking_id / 3 AS distance_km")
    [shuffle] = collect_shuffle_stats(formats.diff_rows(df, df))
    assert df.count() / shuffle.partitions <= TASK_ROWS


def test_diff_rows_aggregates_heavily_duplicated_rows_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 1000)
    df = spark.range(10_000).selectExpr(
        "greatest(id, 9000) AS key", "double('NaN') AS value"
    )
    diff_df = formats.diff_rows(df, df.union(df.filter("key = 9000")))
    assert sum(shuffle.rows for shuffle in collect_shuffle_stats(diff_df)) < 2500
    assert [(row.key, count) for row, count in diff_df.collect()] == [(9000, -9001)]

"""Tests that jobs do not shuffle pass-through rows."""

import pytest

from sojourn.operators import joins
from sojourn.operators.ordering import drop_rare_duplicates
from sojourn.plans.changes.corrections import CurrentWeather
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.sessions import BookingSessions
from tests.comparing import assert_same_rows
from tests.inspecting import get_physical_plan, collect_shuffle_stats

NUM_ROWS = 60_000


@pytest.fixture
def shuffled(monkeypatch) -> dict[str, int]:
    """Track the number of rows shuffled by the latest write to each table."""
    counts, write_files = {}, Warehouse.write_files

    def write_and_count_shuffled_rows(self, name, df, *destination):
        write_files(self, name, df, *destination)
        counts[name] = sum(shuffle.rows for shuffle in collect_shuffle_stats(df))

    monkeypatch.setattr(Warehouse, "write_files", write_and_count_shuffled_rows)
    return counts


@pytest.mark.parametrize(
    "words, key_type", [(1, "bigint"), (1000, "bigint"), (1000, "int")]
)
def test_key_set_matches_exactly_regardless_of_filter_saturation(
    large_data_spark, monkeypatch, words, key_type
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = [
        (number, text) for number in (None, *range(-40, 40)) for text in (None, "", "a")
    ] * 2
    key_rows = rows[:240:7] * 2
    df = large_data_spark.createDataFrame(rows, "number bigint, text string")
    keys = large_data_spark.createDataFrame(key_rows, f"number {key_type}, text string")
    keys = joins.KeySet(keys, len(key_rows))
    assert_same_rows(keys.among(df), [row for row in rows if row in key_rows])
    assert_same_rows(keys.outside(df), [row for row in rows if row not in key_rows])


def test_drop_rare_duplicates_shuffles_only_duplicate_rows(large_data_spark):
    df = large_data_spark.range(NUM_ROWS + 500).selectExpr(
        f"nullif(id % {NUM_ROWS}, 0) AS key"
    )
    deduplicated_df = drop_rare_duplicates(df, "key")
    assert (
        sum(shuffle.rows for shuffle in collect_shuffle_stats(deduplicated_df))
        < NUM_ROWS / 4
    )
    assert_same_rows(deduplicated_df, [(key or None,) for key in range(NUM_ROWS)])


def test_weather_load_and_corrections_avoid_full_shuffle(
    large_data_spark, warehouse, shuffled
):
    hotel_exprs = ["string(id) AS id", "'Inn' AS name", "'1 Road' AS address"]
    weather_df = large_data_spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        *hotel_exprs, "'2023-01-01' AS wthr_date", "1.5D AS avg_tmpr_c"
    )
    correction_exprs = [
        "bigint(id) AS correction_id",
        "timestamp'2023-02-01' AS issued_at",
    ]
    revised_df = weather_df.filter("bigint(id) % 100 = 0")
    current_weather = CurrentWeather(warehouse)
    current_weather.load(weather_df)
    assert shuffled["current_weather"] == 0
    current_weather.apply(
        revised_df.selectExpr(
            *hotel_exprs, *correction_exprs, "wthr_date", "2.5D AS avg_tmpr_c"
        )
    )
    assert shuffled["current_weather"] < NUM_ROWS / 4
    counts_df = current_weather.readings().groupBy("avg_tmpr_c").count()
    assert_same_rows(
        counts_df, [(1.5, NUM_ROWS - NUM_ROWS // 100), (2.5, NUM_ROWS // 100)]
    )


def test_sessions_are_merged_and_stored_in_one_pass(
    large_data_spark, warehouse, monkeypatch
):
    plans, write_files = {}, Warehouse.write_files

    def capture_plan_and_write(self, name, df, *destination):
        plans[name] = get_physical_plan(df)
        write_files(self, name, df, *destination)

    monkeypatch.setattr(Warehouse, "write_files", capture_plan_and_write)
    bookings_df = large_data_spark.range(6).selectExpr(
        "id booking_id",
        "id div 3 user_id",
        "timestamp_seconds(id * 1800) booked_at",
        "7L hotel_id",
    )
    job = BookingSessions(warehouse)
    job.store(bookings_df.filter("booking_id NOT IN (1, 4)"), 0)
    for _ in range(2):
        job.store(bookings_df.filter("booking_id = 1"), 1)
    plan = plans[job.pieces.name]
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert_same_rows(
        job.result().select("user_id", "booking_count"), [(0, 3), (1, 1), (1, 1)]
    )

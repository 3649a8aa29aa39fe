"""Tests for hot key detection, skew mitigation and result consistency under skew."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from sojourn.jobs import JOBS
from sojourn.operators import skew
from sojourn.plans.demand.guests import apply_per_user, merge_stays_into_trips
from sojourn.plans.reports import visits
from sojourn.sources.feeds import read_feed
from tests.comparing import assert_matches_sql, rows_of
from tests.inspecting import get_physical_plan

SKEW_SPLIT_JOBS = [
    "overlapping_guest_stays",
    "guest_trips",
    "hotel_flow_rank",
    "nightly_occupancy",
    "monthly_room_nights",
    "booking_version_history",
    "monthly_visit_rank_table",
    "visit_rank_movement",
    "refresh_visit_ranks",
    "stream_booking_sessions",
]


def test_sampling_finds_hot_keys_up_to_limit(spark, monkeypatch):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 WHEN id % 9 > 2 THEN id % 500 END"
    df = spark.range(900_000).selectExpr(f"{key_expr} AS key")
    assert skew.find_hot_keys(df, "key") == [-1, -2]
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert skew.find_hot_keys(df, "key") == [-1]


def test_hot_user_bookings_are_spread_across_partitions(large_data_spark):
    large_data_spark.conf.set("spark.sql.shuffle.partitions", "20")
    bookings_df = large_data_spark.range(150_000).selectExpr(
        "id AS booking_id",
        "if(id % 3 = 0, 0, id div 6 + 1) AS user_id",
        "7L AS hotel_id",
        "'2023-01-01' AS srch_ci",
        "'2023-01-02' AS srch_co",
    )

    def select_partition_ids(stays_df: DataFrame, hot: bool) -> DataFrame:
        return stays_df.select(lit(hot).alias("hot"), spark_partition_id())

    partition_sizes = Counter(
        rows_of(apply_per_user(bookings_df, select_partition_ids))
    )
    assert partition_sizes.total() == 150_000 and max(partition_sizes.values()) < 10_000


def test_non_skewed_users_are_shuffled_once(large_data_spark, awkward_dir):
    plan = get_physical_plan(
        merge_stays_into_trips(read_feed(large_data_spark, awkward_dir, "bookings"))
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("name", SKEW_SPLIT_JOBS)
def test_job_matches_reference_sql_with_hot_keys(
    large_data_spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_ROWS", 12)
    monkeypatch.setattr(visits, "PLAIN_RANKING_ROWS", 0)
    assert_matches_sql(
        JOBS[name](large_data_spark, awkward_dir), JOBS[name], awkward_dir
    )

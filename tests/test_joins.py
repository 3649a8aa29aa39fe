"""Tests for join operators against nested-loop implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sojourn.operators.joins import BLOCKS, join_as_of, join_days_in_range, lookup_join
from tests.comparing import assert_same_rows
from tests.inspecting import get_physical_plan
from tests.made_up import make_df

RANGE_JOIN_COLUMNS = {"first": "first", "last": "last", "day": "day"}


def epoch_day_to_date(epoch_day: int) -> date:
    return date(1970, 1, 1) + timedelta(epoch_day)


def test_lookup_join_matches_null_keys(spark):
    df = make_df(spark, "key bigint, value int", [(1, 10), (None, 20), (0, 30)])
    lookup_df = make_df(spark, "key bigint, label string", [(1, "one"), (None, "none")])
    expected = [(1, 10, "one"), (None, 20, "none"), (0, 30, None)]
    assert_same_rows(lookup_join(df, lookup_df, ["key"]), expected)


def test_lookup_join_uses_skew_join_when_lookup_is_grouped_by_join_key(
    large_data_spark,
):
    spark = large_data_spark
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = spark.range(0, 30_000, 1, 8)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS v")
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max("v"), F.max("count"))
    assert len(aggregated_df.collect()) == 20_001
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_range_join_returns_each_pair_once(large_data_spark):
    rng = random.Random(1)
    days = [
        (rng.choice([1, 2, None]), epoch_day_to_date(rng.randrange(-5000, 5000)))
        for _ in range(400)
    ] * 2
    starts = [rng.randrange(-5000, 5000) for _ in range(80)]
    ranges = [
        (
            rng.choice([1, 2, 3, None]),
            epoch_day_to_date(start),
            epoch_day_to_date(start + rng.choice([-50, 0, 31, 32, 4100])),
        )
        for start in starts
    ]
    ranges += [
        (1, date.min, date.max),
        (days[0][0], days[0][1], days[0][1]),
        (1, None, epoch_day_to_date(0)),
    ]
    joined_df = join_days_in_range(
        make_df(large_data_spark, "key bigint, first date, last date", ranges),
        make_df(large_data_spark, "key bigint, day date", days),
        "key",
        **RANGE_JOIN_COLUMNS,
    )
    expected = [
        (key, first, last, day)
        for key, first, last in ranges
        for right_key, day in days
        if key and first and key == right_key and first <= day <= last
    ]
    assert_same_rows(joined_df.select("key", "first", "last", "day"), expected)


def test_range_join_limits_row_replication_for_unbounded_range(spark):
    unbounded_df = make_df(
        spark, "key bigint, first date, last date", [(1, date.min, date.max)]
    )
    empty_days_df = make_df(spark, "key bigint, day date", [])
    assert (
        join_days_in_range(
            unbounded_df, empty_days_df, "key", **RANGE_JOIN_COLUMNS, keep_empty=True
        ).count()
        == BLOCKS
    )


@pytest.mark.parametrize("look_back", [0, 7])
def test_as_of_join_matches_latest_date_in_lookback_window(large_data_spark, look_back):
    right_rows = [(1, 0), (1, 3), (1, 4), (1, 20), (2, 10)]
    left_rows = [(key, epoch_day) for key in (1, 2, 3) for epoch_day in range(-2, 30)]
    joined_df = join_as_of(
        make_df(
            large_data_spark,
            "key bigint, asked date",
            [(k, epoch_day_to_date(n)) for k, n in left_rows],
        ),
        make_df(
            large_data_spark,
            "key bigint, day date",
            [(k, epoch_day_to_date(n)) for k, n in right_rows],
        ),
        "key",
        on="asked",
        day="day",
        look_back=look_back,
    )

    def find_latest_date(key: int, as_of_day: int) -> date | None:
        candidates = [
            epoch_day_to_date(n)
            for k, n in right_rows
            if k == key and 0 <= as_of_day - n <= look_back
        ]
        return max(candidates, default=None)

    assert_same_rows(
        joined_df,
        [
            (key, epoch_day_to_date(epoch_day), find_latest_date(key, epoch_day))
            for key, epoch_day in left_rows
        ],
    )

"""Tests for interval operators against brute-force implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sojourn.operators.intervals import (
    count_overlaps,
    count_overlaps_with,
    sessionize,
    label_consecutive_runs,
    sum_open_ranges,
)
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import make_df

INTERVAL_COLUMNS = ("first", "last")
INTERVAL_SCHEMA = "key int, first date, last date"


def random_intervals(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    starts = [date(1969, 11, 1) + timedelta(rng.randrange(200)) for _ in range(count)]
    keys, lengths = [1, 1, 2, 3], [0, 1, 2, 9]
    return [
        (rng.choice(keys), day, day + timedelta(rng.choice(lengths))) for day in starts
    ]


def brute_force_overlap_count(interval: tuple, other_intervals: list[tuple]) -> int:
    key, first, last = interval
    return sum(
        k == key and start <= last and end >= first for k, start, end in other_intervals
    )


def test_consecutive_runs_split_at_gaps(spark):
    steps_df = make_df(
        spark, "key int, step int", [(1, 1), (1, 2), (1, 4), (2, 3), (2, 4)]
    )
    grouped_runs = label_consecutive_runs(steps_df, ["key"], "step", "run").groupBy(
        "key", "run"
    )
    bounds_df = grouped_runs.agg(F.min("step"), F.max("step")).drop("run")
    assert_same_rows(bounds_df, [(1, 1, 2), (1, 4, 4), (2, 3, 4)])


@pytest.mark.parametrize("hot", [True, False])
@pytest.mark.parametrize("gap", [0, 1, 5])
def test_sessionize_groups_intervals_within_gap(large_data_spark, gap, hot):
    epoch = date(1970, 1, 1)
    intervals = [
        (key, (a - epoch).days, (b - epoch).days)
        for key, a, b in random_intervals(3, 90)
    ]
    labelled_rows = []
    open_sessions = {}
    session_ends = {}
    for key, start, end in sorted(intervals):
        session_start, session_end = open_sessions.get(key, (start, end))
        session_start, session_end = open_sessions[key] = (
            start if start - session_end > gap else session_start,
            max(session_end, end),
        )
        session_ends[key, session_start] = session_end
        labelled_rows.append((key, start, end, session_start))
    df = make_df(large_data_spark, "key int, first int, last int", intervals)
    sessions_df = sessionize(
        df, ["key"], start=col("first"), end=col("last"), gap=gap, hot=hot
    )
    assert_same_rows(
        sessions_df, [(*row, session_ends[row[0], row[3]]) for row in labelled_rows]
    )


@pytest.mark.parametrize("hot", [True, False])
def test_count_overlaps_matches_brute_force(large_data_spark, hot):
    intervals = random_intervals(4, 300)
    rows = [(*interval, row_id) for row_id, interval in enumerate(intervals)]
    df = make_df(large_data_spark, f"{INTERVAL_SCHEMA}, id int", rows)
    counts_df = count_overlaps(
        df, INTERVAL_COLUMNS, key=["key"], name="others", hot=hot
    )
    assert_same_rows(
        counts_df,
        [(*row, brute_force_overlap_count(row[:3], intervals) - 1) for row in rows],
    )


def test_count_overlaps_with_other_intervals_matches_brute_force(large_data_spark):
    query_intervals = [*set(random_intervals(5, 80)), (9, date.min, date.max)]
    other_intervals = random_intervals(6, 100) * 2
    counts_df = count_overlaps_with(
        make_df(large_data_spark, INTERVAL_SCHEMA, query_intervals),
        INTERVAL_COLUMNS,
        make_df(large_data_spark, INTERVAL_SCHEMA, other_intervals),
        INTERVAL_COLUMNS,
        key=["key"],
        name="n",
    )
    assert_same_rows(
        counts_df,
        [
            (*interval, brute_force_overlap_count(interval, other_intervals))
            for interval in query_intervals
        ],
    )


def test_sum_open_ranges_matches_daily_counts(large_data_spark):
    intervals = [
        interval for interval in random_intervals(7, 120) if interval[1] < interval[2]
    ]
    df = make_df(large_data_spark, INTERVAL_SCHEMA, intervals)
    amounts = {"sum": col("key")}
    totals_df = sum_open_ranges(df, ["key"], start="first", end="last", amounts=amounts)
    actual = [
        (key, first + timedelta(offset), count, total)
        for key, first, _, count, total, last in rows_of(totals_df)
        for offset in range((last - first).days + 1)
    ]
    daily_counts = Counter(
        (k, a + timedelta(n)) for k, a, b in intervals for n in range((b - a).days)
    )
    assert_same_rows(
        actual,
        [(key, day, count, key * count) for (key, day), count in daily_counts.items()],
    )

"""Tests for ranking and ordering operators against Python reference implementations."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sojourn.operators.ordering import (
    GROUP_LIMIT_SETTING,
    deduplicate,
    latest_per_key,
    number_rows,
    running_total,
    top_per_group,
)
from tests.comparing import assert_same_rows, rows_of
from tests.inspecting import get_physical_plan
from tests.made_up import make_df

SCHEMA = "team bigint, place bigint, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows: 50% in one group, 20% with a null key and the rest in small groups."""
    rng = random.Random(2)
    teams = [7] * 500 + [None] * 200 + [rng.randrange(200) for _ in range(300)]
    places = rng.sample(range(-5000, 5000), len(teams))
    return [
        (team, place, rng.choice([None, place])) for team, place in zip(teams, places)
    ]


def expected_row_numbers(rows: list[tuple]) -> list[tuple]:
    result = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]
    ):
        group_rows = list(group_rows)
        lead_values = [value for _, _, value in group_rows[1:]] + [None]
        result += [
            (*row, n, lead)
            for n, (row, lead) in enumerate(zip(group_rows, lead_values), 1)
        ]
    return result


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_row_numbers_and_lead_values_do_not_depend_on_partitioning(
    large_data_spark, rows, slices
):
    large_data_spark.conf.set("spark.sql.shuffle.partitions", slices)
    df = make_df(large_data_spark, SCHEMA, rows)
    result_df = number_rows(
        df, ["team"], ["place"], "number", following={"after": "value"}
    )
    assert_same_rows(result_df, expected_row_numbers(rows))


def test_rows_can_be_numbered_without_groups(large_data_spark, rows):
    result_df = number_rows(
        make_df(large_data_spark, SCHEMA, rows), [], [-col("place")], "number"
    )
    sorted_rows = sorted(rows, key=lambda row: -row[1])
    assert_same_rows(
        result_df, [(*row, number) for number, row in enumerate(sorted_rows, 1)]
    )


def test_number_rows_spreads_hot_key_across_partitions(large_data_spark, rows):
    large_data_spark.conf.set("spark.sql.shuffle.partitions", "40")
    result_df = number_rows(
        make_df(large_data_spark, SCHEMA, rows), ["team"], ["place"], "number"
    )
    row_partitions = rows_of(result_df.select("team", "number", spark_partition_id()))
    assert (
        max(
            Counter(
                partition_id for team, _, partition_id in row_partitions if team == 7
            ).values()
        )
        < 125
    )


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_per_group_with_and_without_limit_pushdown(
    large_data_spark, rows, threshold
):
    large_data_spark.conf.set(GROUP_LIMIT_SETTING, threshold)
    top_df = top_per_group(
        make_df(large_data_spark, SCHEMA, rows), ["team"], ["place"], 3
    )
    assert_same_rows(
        top_df, [row[:4] for row in expected_row_numbers(rows) if row[3] <= 3]
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id div 50 AS team", "id")
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(df, ["team"], ["id"], 3)
    )


def test_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(0, 100, 1, 4).selectExpr(
        "id % 2 AS key", "string(id % 2) AS text"
    )
    deduplicated_df = deduplicate(duplicates_df, "key")
    assert (
        "row_number(), 1, Partial"
        in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    )
    assert_same_rows(deduplicated_df, [(0, "0"), (1, "1")])


def test_latest_per_key_keeps_whole_rows(spark):
    versions = [
        (1, 5, 1, "old"),
        (1, 6, 0, "tied"),
        (1, 6, 2, None),
        (None, 1, 1, "keyless"),
    ]
    df = make_df(spark, "key int, at int, id int, text string", versions * 2)
    assert_same_rows(latest_per_key(df, ["key"], ["at", "id"]), versions[2:])


def test_running_total_accumulates_across_hot_key_partitions(large_data_spark, rows):
    tied_rows = [(team, place // 100, place) for team, place, _ in rows]
    expected = [
        (
            *row,
            sum(
                value
                for team, place, value in tied_rows
                if team == row[0] and place <= row[1]
            ),
        )
        for row in tied_rows
    ]
    df = make_df(large_data_spark, SCHEMA, tied_rows)
    assert_same_rows(
        running_total(df, ["team"], ["place"], col("value"), "total"), expected
    )

"""Test sketch estimates and samples against exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from sojourn.plans.summaries.sampling import (
    sample_stays_by_month,
    sample_extended_stays,
)
from sojourn.plans.summaries.sketches import (
    QUANTILES,
    approx_busiest_hotels,
    approx_distinct_guests,
    approx_temperature_quantiles,
    find_frequent_hotels,
    build_guest_sketches,
    estimate_distinct_guests,
)
from sojourn.sources.feeds import read_feed
from tests.comparing import query_rows, assert_same_rows, rows_of


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_guests_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT hotel_id, coalesce(period, 'all'), count(DISTINCT user_id)
        FROM (SELECT *, strftime(month, '%Y-%m') AS period FROM visits)
        WHERE hotel_id IS NOT NULL AND user_id IS NOT NULL
        GROUP BY hotel_id, ROLLUP (period)"""
    expected = {row[:2]: row[2] for row in query_rows(data_dir, exact_sql)}
    estimates = {
        row[:2]: row[2] for row in rows_of(approx_distinct_guests(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_guest_sketches_stay_small_and_merge_without_double_counting(spark):
    stay_exprs = [
        "7L AS hotel_id",
        "'2023-01-31' AS srch_ci",
        "'2023-02-01' AS srch_co",
    ]
    sketches = build_guest_sketches(
        spark.range(200_000).selectExpr("id AS user_id", *stay_exprs)
    )
    assert all(size < 9000 for (size,) in rows_of(sketches.select(length("sketch"))))
    assert estimate_distinct_guests(sketches, "all").first().guests == pytest.approx(
        200_000, rel=0.05
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT country, wthr_date[1:7], list(avg_tmpr_c) FROM hotel_weather
        JOIN dates ON wthr_date = text WHERE isfinite(avg_tmpr_c) AND strict_date IS NOT NULL
        GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in query_rows(data_dir, exact_sql)}
    for country, month, count, *estimates in rows_of(
        approx_temperature_quantiles(spark, data_dir)
    ):
        values = groups.pop((country, month))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * count
            )
    assert not groups


def assert_busiest_within_error(report: list[tuple], counts: dict[int, int]) -> None:
    total = sum(counts.values())
    max_error = total / 1000
    ranks, hotels, estimates, totals = zip(*sorted(row[1:] for row in report))
    assert ranks == tuple(range(1, min(10, len(counts)) + 1)) and set(totals) == {total}
    assert len(set(hotels)) == len(hotels) and list(estimates) == sorted(
        estimates, reverse=True
    )
    assert all(
        abs(estimate - counts[hotel]) <= max_error
        for hotel, estimate in zip(hotels, estimates)
    )
    max_unlisted_count = max(
        (counts[hotel] for hotel in counts.keys() - set(hotels)), default=0
    )
    assert max_unlisted_count - min(counts[hotel] for hotel in hotels) <= 2 * max_error


def test_approx_busiest_hotels_is_within_error_bound(spark, data_dir):
    counts = defaultdict(dict)
    reports = defaultdict(list)
    exact_sql = "SELECT month_visited, hotel_id, visit_count FROM known_hotel_ranks"
    for month, hotel, count in query_rows(data_dir, exact_sql):
        counts[month][hotel] = count
    for row in rows_of(approx_busiest_hotels(spark, data_dir)):
        reports[row[0]].append(row)
    assert reports.keys() == counts.keys()
    for month, report in reports.items():
        assert_busiest_within_error(report, counts[month])


def test_returns_ten_hotels_when_saturated_sketch_has_few_heavy_hitters(spark):
    hotel_expr = "if(id % 3 = 0, id % 2, id) AS hotel_id"
    stay_exprs = ["'2023-01-01' AS srch_ci", "'2023-01-02' AS srch_co"]
    bookings = spark.range(0, 240_000, 1, 4).selectExpr(hotel_expr, *stay_exprs)
    counts = dict(rows_of(bookings.groupBy("hotel_id").count()))
    assert_busiest_within_error(rows_of(find_frequent_hotels(bookings)), counts)


def test_returns_busiest_hotels_with_exact_counts_at_high_cardinality(spark):
    # 300 hotels with high IDs have 100 visits each, below the sketch's detection threshold.
    hotel_expr = "if(id < 30000, 500000 + id % 300, id % 400000) AS hotel_id"
    stay_exprs = ["'2023-01-01' AS srch_ci", "'2023-01-02' AS srch_co"]
    report = find_frequent_hotels(
        spark.range(0, 2_000_000, 1, 4).selectExpr(hotel_expr, *stay_exprs)
    ).collect()
    assert len({row.hotel_id for row in report if row.hotel_id >= 500_000}) == 10
    assert {(row.visit_estimate, row.month_visits) for row in report} == {
        (100, 2_000_000)
    }


def test_sketches_merged_across_task_groups_are_within_error_bound(
    large_data_spark, monkeypatch
):
    monkeypatch.setattr("sojourn.plans.summaries.sketches.MERGED_TASKS", 2)
    hotel_expr = "if(id % 2 = 0, bigint(sqrt(id % 900)), id) AS hotel_id"
    stay_exprs = ["'2023-01-01' AS srch_ci", "'2023-01-02' AS srch_co"]
    bookings = large_data_spark.range(0, 240_000, 1, 12).selectExpr(
        hotel_expr, *stay_exprs
    )
    counts = dict(rows_of(bookings.groupBy("hotel_id").count()))
    assert_busiest_within_error(rows_of(find_frequent_hotels(bookings)), counts)


def test_monthly_samples_have_expected_size_and_are_unbiased(spark, data_dir):
    stays_by_month = defaultdict(list)
    for stay in sorted(
        query_rows(data_dir, "SELECT hotel_id, srch_ci, srch_co FROM long_stays")
    ):
        stays_by_month[stay[1][:7]].append(stay)
    sample = rows_of(sample_extended_stays(spark, data_dir))
    expected = [
        (m, n + 1, len(stays))
        for m, stays in stays_by_month.items()
        for n in range(len(stays[:20]))
    ]
    assert_same_rows([(row[0], row[1], row[5]) for row in sample], expected)
    assert len({row[2:5] for row in sample}) == len(sample)
    relative_ranks = [
        (stays_by_month[row[0]].index(row[2:5]) + 0.5) / row[5] for row in sample
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_sample_changes_with_seed_but_not_duplicates_or_partitioning(
    spark, awkward_dir
):
    bookings = read_feed(spark, awkward_dir, "bookings")
    baseline = set(rows_of(sample_stays_by_month(bookings)))
    assert (
        set(rows_of(sample_stays_by_month(bookings.union(bookings).repartition(5))))
        == baseline
    )
    assert set(rows_of(sample_stays_by_month(bookings, seed=1))) != baseline

"""Tests for model accuracy on held-out bookings, edge cases and data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from sojourn.plans.models.cancellation import predict_cancellation
from sojourn.plans.models.climate import climate_clusters, fit_seasonal_curves
from sojourn.plans.models.features import is_booked_before
from sojourn.plans.models.forecast import forecast_monthly_visits, forecast_visits
from sojourn.plans.models.recommend import (
    EXPLORATION,
    USER_HOTEL_KEYS,
    PopularityRankings,
    recommend_hotels,
)
from sojourn.plans.models.stay_length import estimate_stay_length
from sojourn.sources.feeds import read_feed
from tests.comparing import query_rows, assert_same_rows, rows_of
from tests.made_up import (
    generate_edge_case_feeds,
    make_booking,
    make_feed_df,
    instant,
    write_feeds,
)

BEFORE_CUTOFF_SQL = "booked_at < TIMESTAMPTZ '2024-01-01 00:00:00Z'"


def test_seasonal_fit_recovers_sinusoid_coefficients(spark):
    angle = "2 * pi() * id / 365.25"
    daily_df = spark.range(19_000, 19_400).selectExpr(
        "1L AS hotel_id",
        "date_from_unix_date(int(id)) AS weather_day",
        f"12 + 9 * cos({angle}) - 4 * sin({angle}) AS temperature",
    )
    assert_same_rows(fit_seasonal_curves(daily_df), [(1, 400, 12.0, 9.0, -4.0, 0.0)])


def test_climate_clusters_outperform_temperature_quartiles(
    spark, warehouse, sample_dir
):
    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    hotels = sorted(
        rows_of(climate_clusters(spark, sample_dir, warehouse)), key=lambda h: h[1]
    )
    expected_sql = """
        SELECT hotel_id, avg(temperature), stddev_pop(temperature) FROM hotel_days
        GROUP BY ALL HAVING count(DISTINCT month(weather_day)) = 12"""
    assert_same_rows(
        [hotel[:3] for hotel in hotels], query_rows(sample_dir, expected_sql)
    )
    points = np.array([h[1:3] for h in hotels])
    labels = np.array([h[3] for h in hotels])
    clusters = [points[labels == label] for label in range(4)]
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))
    centroids = [
        (n, *group.mean(axis=0), len(group)) for n, group in enumerate(clusters)
    ]
    assert_same_rows(warehouse.table("climate_centres"), centroids)


def test_each_hotel_gets_own_cluster_when_fewer_hotels_than_clusters(
    spark, awkward_dir
):
    assert sorted(row[3] for row in rows_of(climate_clusters(spark, awkward_dir))) == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    "feeds, error_ratio", [("sample_dir", 0.7), ("awkward_dir", math.inf)]
)
def test_forecast_covers_known_hotels_and_outperforms_naive_baseline(
    request, spark, warehouse, feeds, error_ratio
):
    data_dir = request.getfixturevalue(feeds)
    counts_sql = """
        SELECT hotel_id, strftime(month, '%Y-%m'), count(*),
            count(*) FILTER (booked_at < TIMESTAMPTZ '2024-04-01 00:00:00Z')
        FROM visits WHERE hotel_id IS NOT NULL GROUP BY ALL"""
    rows = query_rows(data_dir, counts_sql)
    actual, known = (
        +Counter({row[:2]: row[column] for row in rows}) for column in (2, 3)
    )
    months = ("2024-04", "2024-05", "2024-06")
    expected = {
        (hotel, month, known[hotel, month]) for hotel, _ in known for month in months
    }

    forecast = rows_of(forecast_monthly_visits(spark, data_dir, warehouse))
    assert_same_rows([row[:3] for row in forecast], expected)
    assert all(booked <= predicted < math.inf for _, _, booked, predicted in forecast)
    error = sum(
        abs(predicted - actual[hotel, month]) for hotel, month, _, predicted in forecast
    )
    naive_error = sum(
        abs(known[hotel, "2024-03"] - actual[hotel, month])
        for hotel, month, _ in expected
    )
    assert error <= error_ratio * naive_error
    assert_same_rows(warehouse.table("visit_forecast_errors"), [(error, naive_error)])


def test_forecast_ignores_bookings_after_cutoff(spark, sample_dir):
    bookings_df = read_feed(spark, sample_dir, "bookings")
    known_df = bookings_df.where(is_booked_before(instant("2023-10-01")))
    assert_same_rows(
        forecast_visits(bookings_df, 2023, 10),
        rows_of(forecast_visits(known_df, 2023, 10)),
    )


def test_stay_length_outperforms_median_baseline(spark, warehouse, sample_dir):
    predictions = rows_of(estimate_stay_length(spark, sample_dir, warehouse))
    holdout = query_rows(
        sample_dir,
        f"SELECT booking_id, nights FROM valid_stays WHERE NOT {BEFORE_CUTOFF_SQL}",
    )
    assert_same_rows([row[:2] for row in predictions], holdout)
    [(median,)] = query_rows(
        sample_dir, f"SELECT median(nights) FROM valid_stays WHERE {BEFORE_CUTOFF_SQL}"
    )
    mae = np.mean([abs(estimate - nights) for _, nights, estimate in predictions])
    baseline_mae = np.mean([abs(median - nights) for _, nights in holdout])
    assert mae <= 0.95 * baseline_mae
    assert_same_rows(
        warehouse.table("stay_length_errors"), [(len(holdout), mae, baseline_mae)]
    )


def test_stay_length_scores_edge_cases_without_check_out_leakage(
    spark, warehouse, awkward_dir, tmp_path
):
    estimates = {
        row[0]: row[2] for row in rows_of(estimate_stay_length(spark, awkward_dir))
    }
    assert estimates and all(
        1 <= estimate < math.inf for estimate in estimates.values()
    )
    masked_rows = [
        row | {"srch_co": None} if row["booking_id"] in estimates else row
        for row in generate_edge_case_feeds()["bookings"]
    ]
    estimate_stay_length(
        spark, write_feeds(tmp_path / "in", bookings=masked_rows), warehouse
    )
    assert estimates.items() <= set(rows_of(warehouse.table("estimated_stay_lengths")))


def test_models_fall_back_to_constant_without_training_data(spark, tmp_path):
    holdout_booking = make_booking(
        1, 1, "2024-03-01", "2024-03-05", booked_at=instant("2024-01-01")
    )
    data_dir = write_feeds(tmp_path, bookings=[holdout_booking])
    assert rows_of(estimate_stay_length(spark, data_dir)) == [(1, 4, 1.0)]
    assert rows_of(predict_cancellation(spark, data_dir)) == [(1, False, 0.0)]


def test_models_train_on_single_stay(spark, tmp_path):
    booking_times = enumerate(map(instant, ["2023-12-31", "2024-01-01"]))
    stays = [
        make_booking(booking_id, 1, "2024-03-01", "2024-03-05", booked_at=ts)
        for booking_id, ts in booking_times
    ]
    data_dir = write_feeds(tmp_path, bookings=stays)
    assert rows_of(estimate_stay_length(spark, data_dir)) == [(1, 4, 4.0)]
    assert rows_of(predict_cancellation(spark, data_dir)) == [(1, False, 0.0)]


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, warehouse, sample_dir
):
    predictions = rows_of(predict_cancellation(spark, sample_dir, warehouse))
    _, labels, probabilities = map(pd.Series, zip(*predictions))
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.7
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)
    metrics = warehouse.table("cancellation_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)


def test_edge_case_stays_get_cancellation_label_and_probability(spark, awkward_dir):
    expected_sql = f"""
        SELECT booking_id,
            booking_id IN (SELECT booking_id FROM booking_changes WHERE op = 'cancel')
        FROM valid_stays WHERE NOT {BEFORE_CUTOFF_SQL}"""
    predictions = rows_of(predict_cancellation(spark, awkward_dir))
    assert_same_rows(
        [row[:2] for row in predictions], query_rows(awkward_dir, expected_sql)
    )
    assert all(0 <= probability <= 1 for _, _, probability in predictions)


@pytest.mark.parametrize("feeds, lift", [("sample_dir", 1.05), ("awkward_dir", 0)])
def test_recommendations_are_unseen_complete_and_outperform_popularity_baseline(
    request, spark, warehouse, monkeypatch, feeds, lift
):
    def get_hotels_by_user(period_filter: str) -> dict[int, set[int]]:
        query = f"""
            SELECT user_id, list(hotel_id) FROM bookings
            WHERE {period_filter} AND user_id IS NOT NULL AND hotel_id IS NOT NULL GROUP BY ALL"""
        return {user: set(hotels) for user, hotels in query_rows(data_dir, query)}

    monkeypatch.setattr("sojourn.operators.skew.HOT_ROWS", 15)
    data_dir = request.getfixturevalue(feeds)
    history = get_hotels_by_user(BEFORE_CUTOFF_SQL)
    holdout = get_hotels_by_user(f"NOT {BEFORE_CUTOFF_SQL}")
    user_counts = Counter(hotel for hotels in history.values() for hotel in hotels)
    popular_hotels = sorted(user_counts, key=lambda hotel: (-user_counts[hotel], hotel))
    baseline = {
        u: [h for h in popular_hotels if h not in seen][:5]
        for u, seen in history.items()
    }

    recommended = defaultdict(list)
    for user, rank, hotel in sorted(
        rows_of(recommend_hotels(spark, data_dir, warehouse))
    ):
        assert (
            hotel in user_counts
            and hotel not in history[user]
            and hotel not in recommended[user]
        )
        recommended[user].append(hotel)
        assert rank == len(recommended[user])
    assert all(len(recommended[user]) == len(baseline[user]) for user in history)

    hits = tuple(
        sum(
            not holdout.get(user, set()).isdisjoint(hotels)
            for user, hotels in rankings.items()
        )
        for rankings in (recommended, baseline)
    )
    assert hits[0] >= lift * hits[1]
    assert rows_of(warehouse.table("recommendation_hits")) == [hits]


def test_recommendations_match_brute_force_top_scores(spark, awkward_dir):
    all_scores_sql = f"""
        WITH history AS (
            SELECT DISTINCT user_id, hotel_id, city || '/' || coalesce(country, '') AS town
            FROM bookings LEFT JOIN hotels USING (hotel_id)
            WHERE {BEFORE_CUTOFF_SQL} AND user_id IS NOT NULL AND hotel_id IS NOT NULL),
        shares AS (
            SELECT hotel_id, town, count(*) / sum(count(*)) OVER () AS overall,
                count(*) / sum(count(*)) OVER (PARTITION BY town) AS local
            FROM history GROUP BY hotel_id, town)
        SELECT user_id, s.hotel_id,
            count(*) FILTER (s.town = h.town) * local + {EXPLORATION} * overall
        FROM history h, shares s
        GROUP BY user_id, s.hotel_id, local, overall
        HAVING NOT bool_or(s.hotel_id = h.hotel_id)"""
    scores = defaultdict(dict)
    for user, hotel, score in query_rows(awkward_dir, all_scores_sql):
        scores[user][hotel] = score
    recommended = rows_of(recommend_hotels(spark, awkward_dir))
    expected = [
        (user, rank, score)
        for user, hotel_scores in scores.items()
        for rank, score in enumerate(sorted(hotel_scores.values(), reverse=True)[:5], 1)
    ]
    assert_same_rows(
        [(user, rank, scores[user][hotel]) for user, rank, hotel in recommended],
        expected,
    )


def test_forecast_uses_full_booking_history(spark):
    def make_visit(booking_id: int, visit_date: str, booking_date: str) -> dict:
        return make_booking(
            booking_id, 1, visit_date, visit_date, booked_at=instant(booking_date)
        )

    # Two years earlier, one visit was booked before the month started and two were booked after.
    history = [
        make_visit(0, "2022-04-09", "2022-01-01"),
        *[make_visit(1, "2022-04-09", "2022-04-02")] * 2,
    ]
    bookings_df = make_feed_df(
        spark, "bookings", [*history, make_visit(2, "2024-04-09", "2024-01-01")]
    )
    april_df = forecast_visits(bookings_df, 2024, 4).where("month_visited = '2024-04'")
    assert_same_rows(april_df.select("known_visits", "forecast_visits"), [(1, 3.0)])


def test_recommendations_are_unchanged_when_rankings_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    expected = rows_of(recommend_hotels(spark, awkward_dir))
    monkeypatch.setattr("sojourn.operators.joins.BROADCAST_ROWS", -1)
    assert_same_rows(recommend_hotels(spark, awkward_dir), expected)


def test_ranking_lookups_spread_hot_join_key_across_partitions(large_data_spark):
    large_data_spark.conf.set("spark.sql.shuffle.partitions", "40")
    entry_exprs = ["7L AS hotel_id", "bigint(NULL) AS town", "1L AS place"]
    rankings = PopularityRankings(
        large_data_spark.range(1).selectExpr(*entry_exprs, "1.0D AS overall_share")
    )
    users_df = large_data_spark.range(4000).selectExpr("id AS user_id", *entry_exprs)
    for joined_df in (
        rankings.hotels_at(users_df.drop("hotel_id")),
        rankings.places_of(users_df.select(USER_HOTEL_KEYS)),
    ):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 4000 and max(partition_sizes) < 400

"""Recommend hotels based on popularity and the towns a user has booked before.

A user's next town is modelled as a Dirichlet-multinomial draw, proportional to the number of
hotels they have booked there plus a prior of weight ``EXPLORATION`` distributed over all towns by
popularity. Within a town, hotels are chosen by popularity.

Scores therefore follow popularity order within each town, and across all towns that the user has
never visited. Candidates can thus be limited to the top unseen hotels of a few rankings, which
avoids a cross join of users and hotels.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    when,
    xxhash64,
)

from sojourn.operators.joins import is_small, lookup_join, force_shuffle_join
from sojourn.operators.ordering import number_rows, top_per_group
from sojourn.operators.skew import (
    SALTED_KEYS,
    repartition_by_size,
    find_hot_keys,
    salted_lookup,
    split_hot_keys,
)
from sojourn.operators.unions import union_all
from sojourn.plans.models.features import TRAINING_CUTOFF, is_booked_before
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize, materialize_with_count
from sojourn.sources.warehouse import Warehouse

EXPLORATION = 3.0
USER_HOTEL_KEYS = ["user_id", "hotel_id"]


def get_user_hotel_pairs(bookings: DataFrame) -> DataFrame:
    """Return the distinct non-null user-hotel pairs in ``bookings``."""
    return bookings.select(USER_HOTEL_KEYS).dropna().distinct()


def build_popularity_rankings(history: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rank hotels by user count (``place``), both per ``town`` and overall (null town).

    ``list_share`` is the hotel's share of users in that ranking; ``overall_share`` is across all.
    """
    town_key = when(col("city").isNotNull(), xxhash64("country", "city"))
    user_counts = (
        history.groupBy("hotel_id")
        .agg(F.count("*").alias("users"))
        .join(hotels.select("hotel_id", town_key.alias("town")), "hotel_id", "left")
        .withColumn("town", explode(array_distinct(array("town", lit(None)))))
    )
    ranked = number_rows(user_counts, ["town"], [-col("users"), "hotel_id"], "place")
    town_totals = ranked.groupBy("town").agg(F.sum("users").alias("list_users"))
    shares = {
        "list_share": col("users") / col("list_users"),
        "overall_share": try_divide("users", lit(history.count())),
    }
    return (
        lookup_join(ranked, town_totals, ["town"])
        .withColumns(shares)
        .drop("users", "list_users")
    )


class PopularityRankings:
    """Materialized output of :func:`build_popularity_rankings`, with skew-resistant lookups.

    Nearly every user joins to the top of the overall ranking, and many to the same town or hotel.
    These hot keys are salted across all partitions when the rankings are too large to broadcast.
    """

    def __init__(self, rankings: DataFrame):
        self.rows, self._size = materialize_with_count(rankings)

    @property
    def is_broadcast(self) -> bool:
        """Whether lookups use a broadcast join, which preserves the input partitioning."""
        return is_small(self._size)

    def places_of(self, history: DataFrame) -> DataFrame:
        """Look up ``town`` and ``place`` for each user's hotels in every ranking that has them."""
        matched = self._find(history, ["hotel_id"], lambda: self._largest("hotel_id"))
        return matched.select("user_id", "town", "place")

    def hotels_at(self, candidate_ranks: DataFrame) -> DataFrame:
        """Join each user's ``town`` and ``place`` to the hotel at that rank."""
        is_top_ranked = col("place") <= SALTED_KEYS
        return self._find(
            candidate_ranks,
            ["town", "place"],
            lambda: is_top_ranked & self._largest("town"),
        )

    def _find(
        self, df: DataFrame, key: list[str], hot: Callable[[], Column]
    ) -> DataFrame:
        if self.is_broadcast:
            return lookup_join(df, broadcast(self.rows), key, "inner")
        return salted_lookup(
            df, self.rows, key, "inner", hot=hot(), spread_by="user_id"
        )

    def _largest(self, column: str) -> Column:
        shares = self.rows.groupBy(column).agg(F.sum("overall_share").alias("share"))
        hot_keys = [row[0] for row in shares.orderBy(desc("share")).take(SALTED_KEYS)]
        return col(column).isNull() | col(column).isin(hot_keys)


def get_top_unseen_hotels(
    seen_ranks: DataFrame, rankings: PopularityRankings, count: int, hot: bool
) -> DataFrame:
    """Return the top ``count`` hotels per user and ranking, excluding those in ``seen_ranks``.

    A user's n-th seen hotel has ``place - n`` unseen hotels ranked above it. The rank of the k-th
    unseen hotel is therefore k plus the number of seen hotels with fewer than k unseen above them.
    """
    numbered = number_rows(
        seen_ranks, ["user_id", "town"], ["place"], "seen_no", hot=hot
    )
    unseen_above = col("place") - col("seen_no")
    unseen_ranks = array(*(k + count_if(unseen_above < k) for k in range(1, count + 1)))
    candidate_ranks = (
        numbered.groupBy("user_id", "town")
        .agg(F.count("*").alias("seen"), unseen_ranks.alias("places"))
        .select("user_id", "town", "seen", explode("places").alias("place"))
    )
    return rankings.hotels_at(candidate_ranks)


def recommendations(
    history: DataFrame,
    rankings: PopularityRankings,
    count: int,
    hot_user_ids: Sequence[int],
) -> DataFrame:
    """Rank each user's most likely unseen hotels, handling skewed ``hot_user_ids`` separately."""
    affinity = when(col("town").isNull(), 0.0).otherwise(
        col("seen") * col("list_share")
    )
    score = affinity + EXPLORATION * col("overall_share")
    # Each booked hotel appears in two rankings, and may add a town with ``count`` candidates.
    estimated_rows = history.count() * max(count, 2)

    def rank_candidates(seen_ranks: DataFrame, hot: bool) -> DataFrame:
        candidates = get_top_unseen_hotels(seen_ranks, rankings, count, hot)
        if not (hot or rankings.is_broadcast):
            candidates = repartition_by_size(candidates, ["user_id"], estimated_rows)
        scores = candidates.groupBy(USER_HOTEL_KEYS).agg(F.max(score).alias("score"))
        return top_per_group(scores, ["user_id"], [-col("score"), "hotel_id"], count)

    ranked = split_hot_keys(
        rankings.places_of(history),
        "user_id",
        hot_user_ids,
        rank_candidates,
        estimated_rows,
    )
    return ranked.select("user_id", "rank", "hotel_id")


def recommend_by_popularity(
    history: DataFrame,
    rankings: PopularityRankings,
    count: int,
    hot_user_ids: Sequence[int],
) -> DataFrame:
    """Recommend the most popular unseen hotels to each user, as a baseline."""
    overall_ranking = PopularityRankings(rankings.rows.filter(col("town").isNull()))

    def select_most_popular(seen_ranks: DataFrame, hot: bool) -> DataFrame:
        return get_top_unseen_hotels(seen_ranks, overall_ranking, count, hot).select(
            USER_HOTEL_KEYS
        )

    return split_hot_keys(
        overall_ranking.places_of(history),
        "user_id",
        hot_user_ids,
        select_most_popular,
        history.count(),
    )


def count_recommendation_hits(
    test_pairs: DataFrame, estimated_rows: int, **recs_by_method: DataFrame
) -> DataFrame:
    """Count, for each method, the users who later booked a hotel that it recommended.

    ``estimated_rows`` is the approximate total row count of ``test_pairs`` and all recommendations.
    """
    all_recs = union_all(
        df.select(*USER_HOTEL_KEYS, lit(method).alias("method"))
        for method, df in recs_by_method.items()
    )
    all_recs, test_pairs = (
        repartition_by_size(df, USER_HOTEL_KEYS, estimated_rows)
        for df in (all_recs, test_pairs)
    )
    hits = all_recs.join(force_shuffle_join(test_pairs), USER_HOTEL_KEYS, "left_semi")
    users_with_hits = hits.select("method", "user_id").distinct()
    return users_with_hits.agg(
        *(
            count_if(col("method") == method).alias(f"{method}_hits")
            for method in recs_by_method
        )
    )


def recommend_hotels(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    count: int = 5,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend unseen hotels to each user from bookings before ``cutoff``, and save the results.

    Hit counts on later bookings, for both the model and the popularity baseline, are written to
    ``recommendation_hits``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_feed(spark, data_dir, "bookings")
    history = materialize(
        get_user_hotel_pairs(bookings.filter(is_booked_before(cutoff)))
    )
    rankings = PopularityRankings(
        build_popularity_rankings(history, read_feed(spark, data_dir, "hotels"))
    )
    hot_user_ids = find_hot_keys(history, "user_id")
    model_recs = recommendations(history, rankings, count, hot_user_ids)
    saved_recs = warehouse.overwrite("recommendations", model_recs)
    test_pairs = get_user_hotel_pairs(bookings.filter(~is_booked_before(cutoff)))
    baseline_recs = recommend_by_popularity(history, rankings, count, hot_user_ids)
    estimated_rows = bookings.count() + 2 * saved_recs.count()
    warehouse.report(
        "recommendation_hits",
        count_recommendation_hits(
            test_pairs, estimated_rows, model=saved_recs, baseline=baseline_recs
        ),
    )
    return saved_recs

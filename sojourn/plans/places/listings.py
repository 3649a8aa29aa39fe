"""Entity resolution for hotels by name and address, independent of their ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sojourn.functions.months import month_text
from sojourn.functions.text import hotel_number, match_key
from sojourn.operators.graphs import find_connected_groups
from sojourn.operators.joins import lookup_join
from sojourn.plans.reports.visits import rank_top_hotels
from sojourn.plans.stays import drop_null_hotel_ids, count_monthly_visits
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize

LISTING_KEYS = ["name_key", "address_key"]


def _listing_key_columns() -> list[Column]:
    return [
        match_key("name").alias("name_key"),
        match_key("address").alias("address_key"),
    ]


def recover_hotel_ids(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Match weather listings with an unparseable id to ``hotels`` by name and address.

    ``candidates`` counts the matches, and ``hotel_id`` is set only if there is exactly one.
    """
    unresolved_listings = (
        weather.filter(hotel_number("id").isNull())
        .groupBy("name", "address")
        .agg(F.count("*").alias("weather_rows"))
    )
    hotel_lookup = (
        hotels.select("hotel_id", *_listing_key_columns())
        .dropna(subset=LISTING_KEYS)
        .groupBy(LISTING_KEYS)
        .agg(F.count("*").alias("candidates"), F.min("hotel_id").alias("hotel_id"))
    )
    return lookup_join(
        unresolved_listings.select("*", *_listing_key_columns()),
        hotel_lookup,
        LISTING_KEYS,
    ).select(
        *unresolved_listings.columns,
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("hotel_id")).alias("hotel_id"),
    )


def group_relisted_hotels(weather: DataFrame) -> DataFrame:
    """Group hotel ids into connected components based on shared listings.

    Each id is linked to the lowest id of its listing. This yields the same components as pairwise
    linking, with only one edge per id and listing.
    """
    listings = materialize(
        weather.select("id", "name", "address")
        .distinct()
        .select(hotel_number("id").alias("node"), *_listing_key_columns())
        .dropna(subset="node")
    )
    keyed_listings = listings.dropna(subset=LISTING_KEYS)
    min_ids = keyed_listings.groupBy(LISTING_KEYS).agg(F.min("node").alias("b"))
    edges = lookup_join(keyed_listings, min_ids, LISTING_KEYS).select(
        col("node").alias("a"), "b"
    )
    members = listings.select("node", col("node").alias("member")).distinct()
    return find_connected_groups(members, edges).toDF(
        "hotel_id", "canonical_id", "group_size"
    )


def rank_merged_hotels(
    bookings: DataFrame, groups: DataFrame, count: int = 10
) -> DataFrame:
    """Rank each month's busiest hotels, merging ids grouped by :func:`group_relisted_hotels`."""
    merged_visits = (
        count_monthly_visits(drop_null_hotel_ids(bookings))
        .join(groups.filter(col("group_size") > 1), "hotel_id", "left")
        .groupBy(coalesce("canonical_id", "hotel_id").alias("hotel_id"), "month")
        .agg(
            F.sum("visit_count").alias("visit_count"), F.count("*").alias("visited_ids")
        )
    )
    month = month_text("month").alias("month_visited")
    top_hotels = rank_top_hotels(merged_visits, count)
    return top_hotels.select(month, "rank", "hotel_id", "visit_count", "visited_ids")


def recover_weather_hotel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover hotel ids by name and address for weather rows with an unparseable id.

    Matching ignores case, spacing and Unicode form. The result has one row per raw name and
    address, with a ``hotel_id`` only where the hotels feed has exactly one match.
    """
    return recover_hotel_ids(
        read_feed(spark, data_dir, "hotel_weather"),
        read_feed(spark, data_dir, "hotels"),
    )


def link_relisted_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ids of a relisted hotel to a canonical id so that rankings can count it once.

    Ids that ever shared a name and address are linked transitively. Each id in the weather feed
    is returned with its group's lowest id and size.
    """
    return group_relisted_hotels(read_feed(spark, data_dir, "hotel_weather"))


def busiest_united_hotels(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Report each month's busiest hotels, counting a relisted hotel once under its lowest id.

    A hotel whose visits are split over several ids can otherwise miss the ranking altogether.
    """
    groups = link_relisted_hotels(spark, data_dir)
    return rank_merged_hotels(read_feed(spark, data_dir, "bookings"), groups, count)

"""Identify competing hotels by guest overlap.

A self-join on user ID is cheap for regular guests, but an agency that books every hotel would
produce every hotel pair. Agencies are therefore excluded from the join and encoded in a bitmask
per hotel, one bit per agency. Hotels with the same bitmask share the same agencies with any other
hotel, so those with the fewest guests score highest and are the only extra candidates needed.
The next largest accounts, which do not fit in the bitmask, are salted to avoid skew in the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    col,
    desc,
    explode,
    lit,
    when,
)

from sojourn.operators.joins import lookup_join
from sojourn.operators.ordering import top_per_group
from sojourn.operators.skew import SALTED_KEYS, salted_lookup
from sojourn.plans.models.recommend import get_user_hotel_pairs
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize, materialize_with_count

# The largest accounts above this hotel count are agencies, limited by the bits in a signed bigint.
AGENCY_HOTELS = 100
MAX_AGENCIES = 63
HOTEL_PAIR_KEY = ["hotel_id", "rival_id"]


def find_closest_rivals(
    bookings: DataFrame, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each hotel's top rivals by the exact Jaccard similarity of their guest sets."""
    if min_shared < 1:
        raise ValueError("Rivals must share at least one guest")
    user_hotels = materialize(get_user_hotel_pairs(bookings))
    large_accounts = (
        user_hotels.groupBy("user_id").count().filter(col("count") > AGENCY_HOTELS)
    )
    top_user_ids = [
        row.user_id
        for row in large_accounts.orderBy(desc("count")).take(
            MAX_AGENCIES + SALTED_KEYS
        )
    ]
    agency_ids = top_user_ids[:MAX_AGENCIES]
    is_hot_user = col("user_id").isin(top_user_ids[MAX_AGENCIES:])
    agency_position = array_position(
        lit(agency_ids).cast("array<bigint>"), col("user_id")
    )
    agency_bit = when(
        agency_position > 0, F.pow(2, agency_position - 1).cast("bigint")
    ).otherwise(0)
    hotel_stats = materialize_with_count(
        user_hotels.groupBy("hotel_id").agg(
            F.count("*").alias("guests"), bit_or(agency_bit).alias("bits")
        )
    )

    guest_hotels = user_hotels.filter(~col("user_id").isin(agency_ids))
    guest_rivals = guest_hotels.withColumnRenamed("hotel_id", "rival_id")
    co_bookings = salted_lookup(
        guest_hotels,
        guest_rivals,
        ["user_id"],
        "inner",
        spread_by="hotel_id",
        hot=is_hot_user,
    )
    guest_candidates = co_bookings.select(*HOTEL_PAIR_KEY, lit(1).alias("shared"))
    agency_candidates = _find_agency_rivals(
        hotel_stats.rows, len(agency_ids), count, min_shared
    )
    rival_stats = hotel_stats.join_side(
        hotel_stats.rows.toDF("rival_id", "rival_guests", "rival_bits")
    )
    pairs = (
        guest_candidates.union(agency_candidates.withColumn("shared", lit(0)))
        .filter(col("hotel_id") != col("rival_id"))
        .groupBy(HOTEL_PAIR_KEY)
        .agg(F.sum("shared").alias("shared"))
    )
    shared_guests = col("shared_guests")
    scored = (
        lookup_join(
            lookup_join(pairs, hotel_stats.join_side(), ["hotel_id"]),
            rival_stats,
            ["rival_id"],
        )
        .withColumn("shared_guests", col("shared") + bit_count(_common_bits()))
        .filter(shared_guests >= min_shared)
        .withColumn(
            "similarity",
            shared_guests / (col("guests") + col("rival_guests") - shared_guests),
        )
    )
    ranked = top_per_group(
        scored, ["hotel_id"], [-col("similarity"), "rival_id"], count
    )
    return ranked.select("hotel_id", "rank", "rival_id", "shared_guests", "similarity")


def _find_agency_rivals(
    hotels: DataFrame, num_agencies: int, count: int, min_shared: int
) -> DataFrame:
    """Pair each hotel with the hotels with fewest guests per sufficiently overlapping bitmask."""
    eligible_hotels = hotels.filter(bit_count("bits") >= min_shared)
    # Take one extra, since a hotel may be among the candidates for its own bitmask.
    smallest_hotels = top_per_group(
        eligible_hotels, ["bits"], ["guests", "hotel_id"], count + 1
    )
    agency_bit = explode(
        lit([1 << i for i in range(num_agencies)]).cast("array<bigint>")
    )
    masks = (
        eligible_hotels.select("bits")
        .distinct()
        .withColumn("bit", agency_bit)
        .filter("bits & bit != 0")
    )
    # Two bitmasks match once per shared agency, so deduplicate by keeping the lowest shared bit.
    overlapping_masks = masks.join(masks.toDF("rival_bits", "bit"), "bit").filter(
        (bit_count(_common_bits()) >= min_shared)
        & (_common_bits().bitwiseAND(col("bit") - 1) == 0)
    )
    candidates = smallest_hotels.selectExpr(
        "bits AS rival_bits", "hotel_id AS rival_id"
    )
    return lookup_join(
        eligible_hotels,
        overlapping_masks.join(candidates, "rival_bits"),
        ["bits"],
        "inner",
    ).select(HOTEL_PAIR_KEY)


def _common_bits() -> Column:
    return col("bits").bitwiseAND(col("rival_bits"))


def competing_hotels(
    spark: SparkSession, data_dir: str, *, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each hotel's closest competitors by guest overlap.

    ``similarity`` is the Jaccard index of the two guest sets. Rivals must share at least
    ``min_shared`` guests. Each account counts once per hotel, regardless of its booking count.
    """
    return find_closest_rivals(
        read_feed(spark, data_dir, "bookings"), count, min_shared
    )

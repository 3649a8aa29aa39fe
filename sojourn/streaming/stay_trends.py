"""Maintain the stay trend table as bookings and weather readings arrive in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from sojourn.operators.joins import force_shuffle_join
from sojourn.operators.unions import union_all
from sojourn.plans.reports.trends import (
    ENDPOINT_COLUMNS,
    aggregate_by_day,
    is_reportable,
    get_non_null_readings,
    aggregate_by_stay,
    with_trend,
)
from sojourn.plans.stays import EXTENDED_NIGHTS, STAY_KEYS, filter_valid_bookings
from sojourn.sources.incremental import AppendTable, KeyedTable, blocks_of
from sojourn.sources.scratch import cached
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.job import StreamJob
from sojourn.streaming.replay import replay

# Readings and stays are partitioned into time buckets of 2**5 days, stays by check-out date. The
# few stays that span more than two buckets go to a dedicated partition.
TIME_BUCKET_BITS = 5
LONG_STAY_BUCKET = -(2**31)

REPORTABLE_STAYS_SQL = """
SELECT hotel_id, string(check_in) AS srch_ci, string(check_out) AS srch_co,
    avg_temperature, weather_trend, check_in_temperature, check_out_temperature
FROM {database}.streamed_stay_trends_totals
WHERE reportable
"""


class StayTrends(StreamJob):
    """Incrementally join extended stays with weather readings, regardless of arrival order.

    A stream-stream join would keep every raw row in state and could not update its output.
    Instead, each batch is reduced to distinct stays and totals per hotel-day, and running totals
    are kept per stay. New stays are joined with all readings so far and existing stays only with
    new readings, so each reading counts toward a stay exactly once.
    """

    name = "streamed_stay_trends"
    feeds = {
        "bookings": ["hotel_id", "srch_ci", "srch_co"],
        "hotel_weather": ["id", "avg_tmpr_c", "wthr_date"],
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.arrivals = AppendTable(
            warehouse,
            f"{self.name}_arrivals",
            "hotel_id bigint, check_in date, check_out date, "
            "weather_day date, total double, readings bigint, highest double",
            block=_time_bucket("weather_day"),
        )
        start_bucket = _time_bucket("check_in")
        end_bucket = _time_bucket("check_out")
        self.totals = KeyedTable(
            warehouse,
            f"{self.name}_totals",
            "hotel_id bigint, check_in date, check_out date, total double, readings bigint, "
            "check_in_temperature double, check_out_temperature double, "
            "avg_temperature decimal(3,2), weather_trend decimal(3,2), reportable boolean",
            key=STAY_KEYS,
            block=when(end_bucket - start_bucket <= 1, end_bucket).otherwise(
                LONG_STAY_BUCKET
            ),
        )
        warehouse.define_view(self.name, REPORTABLE_STAYS_SQL)

    def transform(self, bookings: DataFrame, weather: DataFrame) -> DataFrame:
        stays = filter_valid_bookings(bookings, EXTENDED_NIGHTS + 1).select(STAY_KEYS)
        return union_all([stays, get_non_null_readings(weather)])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.arrivals.append(
            batch_id, aggregate_by_day(batch_df, "check_in", "check_out")
        )
        stay_bucket_expr = explode(
            sequence(_time_bucket("check_in"), _time_bucket("check_out"))
        )
        stay_buckets = blocks_of(_select_stays(incoming), stay_bucket_expr)
        weather_buckets = blocks_of(
            _select_weather_days(incoming), _time_bucket("weather_day")
        )
        affected_buckets = {
            LONG_STAY_BUCKET,
            *stay_buckets,
            *weather_buckets,
            *(bucket + 1 for bucket in weather_buckets),
        }
        weather_history = _select_weather_days(self.arrivals.rows(stay_buckets))
        with cached(self.totals.rows(affected_buckets)) as existing:
            new_stays = _select_stays(incoming).join(
                force_shuffle_join(existing), STAY_KEYS, "left_anti"
            )
            inserts = aggregate_by_stay(new_stays, weather_history, keep_empty=True)
            updates = _add_previous_totals(
                aggregate_by_stay(
                    existing.select(STAY_KEYS), _select_weather_days(incoming)
                ),
                existing,
            )
            trends = with_trend(inserts.unionByName(updates))
            self.totals.merge(
                trends.withColumn("reportable", is_reportable()), batch_id
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)


def _time_bucket(date_col: str) -> Column:
    return shiftright(unix_date(date_col), TIME_BUCKET_BITS)


def _add_previous_totals(batch_totals: DataFrame, existing: DataFrame) -> DataFrame:
    """Combine each stay's ``batch_totals`` with its existing running totals."""
    sum_columns = ["total", "readings"]
    previous = existing.select(
        *STAY_KEYS, struct(*sum_columns, *ENDPOINT_COLUMNS).alias("before")
    )
    return (
        batch_totals.join(force_shuffle_join(previous), STAY_KEYS)
        .withColumns(
            {name: col(name) + zeroifnull(f"before.{name}") for name in sum_columns}
        )
        .withColumns(
            {name: greatest(name, f"before.{name}") for name in ENDPOINT_COLUMNS}
        )
        .drop("before")
    )


def _select_stays(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("check_in").isNotNull()).select(STAY_KEYS)


def _select_weather_days(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("weather_day").isNotNull()).drop("check_in", "check_out")


def stream_extended_stay_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream both feeds and return the mean temperature and weather trend per extended stay.

    The result converges to the batch trend table, regardless of which feed arrives first.
    """
    return replay(StayTrends(warehouse or Warehouse.temporary(spark)), data_dir)

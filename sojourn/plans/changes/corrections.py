"""Apply revised, late-arriving and withdrawn weather readings to stored results.

Corrections match readings on the exact ``id`` and ``wthr_date`` strings. The latest correction
for a key replaces all readings for that key, or deletes them if its temperature is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, try_divide, when

from sojourn.functions.dates import loose_date
from sojourn.functions.months import month_number
from sojourn.functions.numbers import is_finite
from sojourn.operators.ordering import latest_per_key
from sojourn.operators.unions import union_all
from sojourn.plans.changes.batches import AmendedTable, split_by_arrival
from sojourn.plans.readings import (
    HOTEL_DAY_KEYS,
    join_stays_to_days,
    get_finite_readings,
    get_hotel_readings,
)
from sojourn.plans.reports.ingest import WEATHER_COLUMNS
from sojourn.plans.reports.temperatures import (
    TEMPERATURE_TABLE,
    compute_monthly_extremes,
    store_monthly_extremes,
    with_year_month,
)
from sojourn.plans.stays import STAY_KEYS, get_distinct_extended_stays, raw_stay_columns
from sojourn.sources.feeds import feed_schema, read_feed
from sojourn.sources.incremental import KeyedTable, Survey, id_block
from sojourn.sources.scratch import materialize, materialize_with_count
from sojourn.sources.warehouse import Warehouse

CORRECTION_KEY = ["id", "wthr_date"]
RECENCY = ["issued_at", "correction_id"]
HOTEL_MONTH_KEY = ["id", "year", "month"]
# Means that differ by no more than this count as unchanged.
MEAN_TOLERANCE = 1e-9
_TOTALS = {
    "old_mean": ("old_total", "old_readings"),
    "new_mean": ("new_total", "new_readings"),
}


def has_correction_key() -> Column:
    """Return whether both correction key columns are non-null."""
    return col("id").isNotNull() & col("wthr_date").isNotNull()


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each non-null ``id`` and ``wthr_date``."""
    return latest_per_key(
        corrections.filter(has_correction_key()), CORRECTION_KEY, RECENCY
    )


def drop_withdrawals(corrections: DataFrame) -> DataFrame:
    """Filter out withdrawals, which are corrections with a null temperature."""
    return corrections.filter(col("avg_tmpr_c").isNotNull())


def readings_by_day(warehouse: Warehouse, name: str, columns: str) -> KeyedTable:
    """Return a readings table keyed by ``id`` and ``wthr_date`` and partitioned by month."""
    month = month_number(loose_date("wthr_date"))
    return KeyedTable(warehouse, name, columns, CORRECTION_KEY, month)


def monthly_extremes_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ``hotel_weather_temp`` table, keyed by hotel and month."""
    columns = (
        "id string, name string, address string, year int, month int, "
        "max_temp double, min_temp double"
    )
    month = col("year") * 12 + col("month") - 1
    return KeyedTable(warehouse, TEMPERATURE_TABLE, columns, HOTEL_MONTH_KEY, month)


def get_affected_months(corrections: DataFrame) -> DataFrame:
    """Return the distinct hotel-months affected by the corrections."""
    return with_year_month(corrections).select(HOTEL_MONTH_KEY).distinct()


def recompute_extremes(
    readings: KeyedTable, corrections: DataFrame, months: Survey, days: Survey
) -> DataFrame:
    """Recompute the affected months' extremes with the effective ``corrections`` applied.

    ``months`` describes the keys from :func:`get_affected_months`, and ``days`` the corrected
    days. A minimum or maximum cannot be retracted incrementally, so the stored readings are
    rescanned, but only for the affected months.
    """
    readings_with_id = with_year_month(
        readings.rows(months.blocks).filter(col("id").isNotNull())
    )
    uncorrected = days.keys.outside(months.keys.candidates(readings_with_id))
    return months.keys.among(
        compute_monthly_extremes(
            union_all([uncorrected, drop_withdrawals(corrections)])
        )
    )


class CurrentWeather(AmendedTable):
    """The ``current_weather`` table: readings after all corrections applied so far.

    Corrections with a null key column are quarantined in ``rejected_corrections``.
    """

    def __init__(self, warehouse: Warehouse):
        columns = feed_schema(
            "weather_corrections", [*WEATHER_COLUMNS, "correction_id"]
        )
        table = readings_by_day(warehouse, "current_weather", columns)
        super().__init__(table, "weather_corrections", RECENCY)
        self.rejected = KeyedTable(
            warehouse,
            "rejected_corrections",
            feed_schema("weather_corrections"),
            ["correction_id"],
            id_block("correction_id"),
        )

    def load(self, weather: DataFrame) -> None:
        """Reset the table to the original readings and clear the rejected corrections."""
        self.rejected.clear()
        uncorrected = weather.withColumn("correction_id", lit(None).cast("bigint"))
        self.start_over(uncorrected, scanned=True)

    def apply(self, corrections: DataFrame) -> None:
        """Apply a batch of corrections, ignoring any that were already applied."""
        self.rejected.merge(
            corrections.filter(~has_correction_key()).dropDuplicates(["correction_id"])
        )
        effective_corrections = materialize_with_count(
            self.effective(corrections.filter(has_correction_key()))
        )
        if effective_corrections.size:
            self.commit(
                effective_corrections.rows, drop_withdrawals(effective_corrections.rows)
            )

    def readings(self) -> DataFrame:
        """Return the current readings, with ``correction_id`` set on the corrected ones."""
        return self.table.rows()


class CurrentMonthlyExtremes:
    """The main run's ``hotel_weather_temp`` table, refreshed incrementally by hotel-month.

    Source readings are stored by month in ``hotel_weather_temp_readings`` to avoid scanning the
    feed on each refresh. They are reloaded whenever another job has written the table.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = monthly_extremes_table(warehouse)
        columns = feed_schema("hotel_weather", WEATHER_COLUMNS)
        readings = readings_by_day(warehouse, f"{TEMPERATURE_TABLE}_readings", columns)
        self.readings = AmendedTable(readings, "weather_corrections", RECENCY)

    def load(self, weather: DataFrame) -> None:
        """Rebuild the monthly extremes from the original readings."""
        store_monthly_extremes(self.table.warehouse, weather)

    def refresh(self, weather: DataFrame, corrections: DataFrame) -> None:
        """Recompute the months affected by ``corrections`` that have not been applied yet.

        The last step records which table version the readings correspond to, so a failed
        refresh is retried from the feeds.
        """
        is_stale = self.readings.applied.last_batch != self.table.edition.number
        if is_stale:
            self.readings.start_over(weather, scanned=True)
        effective_corrections, count = materialize_with_count(
            self.readings.effective(corrections.filter(has_correction_key()))
        )
        if count or is_stale:
            readings = self.readings.table
            affected_months = get_affected_months(effective_corrections)
            months = self.table.survey(affected_months)
            days = readings.survey(effective_corrections)
            self.table.replace(
                affected_months,
                recompute_extremes(readings, effective_corrections, months, days),
            )
            self.readings.commit(
                effective_corrections,
                drop_withdrawals(effective_corrections),
                self.table.edition.number,
            )


def compute_restated_means(
    bookings: DataFrame, weather: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the old and new mean temperatures of extended stays whose mean was corrected.

    Only hotels with a correction are considered. Their old and new readings are matched to the
    stays in a single join.
    """
    latest_corrections = materialize(
        get_hotel_readings(get_latest_corrections(corrections), "id")
    )
    affected_hotels = latest_corrections.select("hotel_id").distinct()
    daily_totals = (
        _compute_old_and_new_totals(weather, latest_corrections)
        .join(affected_hotels, "hotel_id", "left_semi")
        .groupBy(HOTEL_DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for pair in _TOTALS.values() for name in pair))
    )
    stays = get_distinct_extended_stays(bookings).join(
        affected_hotels, "hotel_id", "left_semi"
    )
    mean_exprs = [
        try_divide(F.sum(total_col), F.sum(count_col)).alias(mean_col)
        for mean_col, (total_col, count_col) in _TOTALS.items()
    ]
    old_mean = col("old_mean")
    new_mean = col("new_mean")
    change_kind = (
        when(old_mean.isNull() & new_mean.isNotNull(), "gained")
        .when(old_mean.isNotNull() & new_mean.isNull(), "lost")
        .when(F.abs(new_mean - old_mean) > MEAN_TOLERANCE, "revised")
    )
    return (
        join_stays_to_days(stays, daily_totals)
        .groupBy(STAY_KEYS)
        .agg(*mean_exprs)
        .select(
            *raw_stay_columns(), old_mean, new_mean, change_kind.alias("change_kind")
        )
        .filter(col("change_kind").isNotNull())
    )


def _compute_old_and_new_totals(
    weather: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Sum and count finite readings per day and raw ``id``, before and after corrections.

    Uses a union and aggregation instead of a join so readings are combined before the shuffle.
    """
    revisions = latest_corrections.select(
        *HOTEL_DAY_KEYS,
        "id",
        lit(True).alias("corrected"),
        when(is_finite("temperature"), col("temperature")).alias("revised"),
    )
    is_corrected = bool_or("corrected")
    total = F.sum("temperature")
    reading_count = F.count("temperature")
    return (
        union_all([get_finite_readings(weather, "id"), revisions])
        .groupBy(*HOTEL_DAY_KEYS, "id")
        .agg(
            total.alias("old_total"),
            reading_count.alias("old_readings"),
            when(is_corrected, F.sum("revised")).otherwise(total).alias("new_total"),
            when(is_corrected, F.count("revised"))
            .otherwise(reading_count)
            .alias("new_readings"),
        )
    )


def upsert_weather_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    batches: int = 2,
    reload: bool = True,
) -> DataFrame:
    """Load the weather and apply revised, late-arriving and withdrawn readings.

    Corrections are processed in ``batches`` in arrival order. The most recently issued correction
    for each key takes precedence regardless of batch boundaries. Uncorrected readings are left
    unchanged. If ``reload`` is false, the table from a previous run is reused.
    """
    current_weather = CurrentWeather(warehouse or Warehouse.temporary(spark))
    if reload or not current_weather.table.is_loaded:
        current_weather.load(read_feed(spark, data_dir, "hotel_weather"))
    corrections = read_feed(spark, data_dir, "weather_corrections")
    for batch in split_by_arrival(corrections, "correction_id", batches):
        current_weather.apply(batch)
    return current_weather.readings()


def refresh_monthly_temperatures(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    reload: bool = True,
) -> DataFrame:
    """Store the monthly extremes and recompute only the hotel-months affected by corrections.

    The result matches a full rebuild from the corrected readings, so a range can shrink and a
    month whose readings were all withdrawn is removed. If ``reload`` is false, the existing table
    is reused, whichever job wrote it last. The feeds must contain all readings and corrections to
    date, but are only reprocessed in full after another job's write or a failure.
    """
    weather = read_feed(spark, data_dir, "hotel_weather")
    extremes = CurrentMonthlyExtremes(warehouse or Warehouse.temporary(spark))
    if reload or not extremes.table.is_loaded:
        extremes.load(weather)
    extremes.refresh(weather, read_feed(spark, data_dir, "weather_corrections"))
    return extremes.table.rows()


def restated_stay_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extended stays whose mean temperature changes once corrections are applied.

    This identifies outdated figures in earlier reports. Each stay has either ``gained`` its
    first readings, ``lost`` all its readings, or had its mean ``revised``.
    """
    return compute_restated_means(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
        read_feed(spark, data_dir, "weather_corrections"),
    )

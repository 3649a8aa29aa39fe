"""Incrementally update the main run's five tables without reloading the feeds.

The affected rows of each analysis are recomputed first, from the source tables plus the pending
amendments. The source tables are updated next, and the amendments are marked as applied last.
Every step is idempotent, so a failed update can simply be rerun.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    struct,
    substring,
    when,
)

from sojourn.functions.months import month_number, month_range, month_text
from sojourn.operators.joins import force_shuffle_join
from sojourn.operators.ordering import drop_rare_duplicates
from sojourn.operators.unions import union_all
from sojourn.plans.changes.batches import AmendedTable
from sojourn.plans.changes.bookings import (
    BOOKED_STAY,
    CHANGE_RECENCY,
    bookings_by_id,
    is_cancel,
    monthly_ranks_table,
)
from sojourn.plans.changes.corrections import (
    RECENCY,
    recompute_extremes,
    monthly_extremes_table,
    has_correction_key,
    readings_by_day,
    drop_withdrawals,
    get_affected_months,
)
from sojourn.plans.readings import (
    HOTEL_DAY_KEYS,
    join_stays_to_days,
    get_hotel_readings,
)
from sojourn.plans.reports.ingest import BOOKINGS_TABLE, WEATHER_COLUMNS, WEATHER_TABLE
from sojourn.plans.reports.run import MAIN_TABLES, build_tables, store_reports
from sojourn.plans.reports.temperatures import LISTING_MONTH_KEYS
from sojourn.plans.reports.trends import TREND_TABLE, compute_stay_trends
from sojourn.plans.reports.visits import (
    RANK_TABLE,
    rank_all_hotels,
    select_rank_columns,
)
from sojourn.plans.stays import (
    EXTENDED_NIGHTS,
    STAY_KEYS,
    filter_valid_bookings,
    explode_visit_months,
    raw_stay_columns,
)
from sojourn.sources.feeds import read_raw_feed, read_feed
from sojourn.sources.incremental import BATCH, REMOVED, KeyedTable, Survey, blocks_of
from sojourn.sources.scratch import materialize
from sojourn.sources.warehouse import Warehouse

REVISION_TYPES = ("added", "removed", "revised")


class RecomputedAnalysis(NamedTuple):
    """Recomputed ``rows`` and the ``stored`` rows they replace in an analysis ``table``.

    ``identity`` lists the unique key columns, and ``period`` is an expression for a row's month.
    """

    table: KeyedTable
    stored: DataFrame
    rows: DataFrame
    identity: Sequence[str]
    period: Column


def update_tables(
    warehouse: Warehouse, changes: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply booking changes and weather corrections, and return revision counts per analysis.

    Amendments that were already applied are ignored. Changed rows are appended as a new batch to
    each ``<analysis>_revisions`` table, and the three stored reports are refreshed.
    """
    bookings, weather = (
        table_factory(warehouse, name, warehouse.table(name).schema.toDDL())
        for table_factory, name in (
            (bookings_by_id, BOOKINGS_TABLE),
            (readings_by_day, WEATHER_TABLE),
        )
    )
    amended_bookings = AmendedTable(bookings, "booking_changes", CHANGE_RECENCY)
    amended_weather = AmendedTable(weather, "weather_corrections", RECENCY)
    changes = materialize(amended_bookings.effective(changes))
    corrections = materialize(
        amended_weather.effective(corrections.filter(has_correction_key()))
    )

    corrected_days = weather.survey(corrections)
    upserts = changes.filter(~is_cancel()).select("booking_id", *BOOKED_STAY)
    replaced = materialize(bookings.matching(changes))
    signed_stays = _build_signed_stays(bookings.rows(), replaced, upserts)
    analyses = [
        _recompute_monthly_extremes(weather, corrections, corrected_days),
        _recompute_ranks(warehouse, signed_stays),
        _recompute_trends(weather, corrections, corrected_days, signed_stays),
    ]
    summary = union_all([_apply_revisions(analysis) for analysis in analyses])

    amended_bookings.commit(
        changes, _fill_missing_columns(upserts, replaced, bookings.key)
    )
    readings = drop_withdrawals(corrections).select(WEATHER_COLUMNS)
    readings = _fill_missing_columns(
        readings, corrected_days.rows_in(weather), weather.key
    )
    amended_weather.commit(corrections, readings)
    store_reports(warehouse)
    return warehouse.overwrite("update_summary", summary)


def _build_signed_stays(
    stored: DataFrame, replaced: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Return stays whose ``sign`` sums to the active booking count; ``moved`` flags changed rows.

    Offsetting the ``replaced`` rows with a negative sign avoids a join against ``stored``.
    """
    return union_all(
        df.select(*BOOKED_STAY, lit(sign).alias("sign"), lit(is_changed).alias("moved"))
        for df, sign, is_changed in (
            (stored, 1, False),
            (replaced, -1, True),
            (upserts, 1, True),
        )
    )


def _recompute_monthly_extremes(
    weather: KeyedTable, corrections: DataFrame, corrected_days: Survey
) -> RecomputedAnalysis:
    table = monthly_extremes_table(weather.warehouse)
    affected_months = table.survey(get_affected_months(corrections))
    extremes = recompute_extremes(weather, corrections, affected_months, corrected_days)
    period = month_text(col("year") * 12 + col("month") - 1)
    return RecomputedAnalysis(
        table, affected_months.rows_in(table), extremes, LISTING_MONTH_KEYS, period
    )


def _recompute_ranks(
    warehouse: Warehouse, signed_stays: DataFrame
) -> RecomputedAnalysis:
    """Recompute ranks for the months covered by the old or new stay of any changed booking."""
    # There are fewer than 120,000 possible months, so the list is always safe to broadcast.
    affected_months = materialize(
        explode_visit_months(signed_stays.filter("moved")).select("month").distinct()
    )
    visits = explode_visit_months(signed_stays, "sign").join(
        broadcast(affected_months), "month", "left_semi"
    )
    counts = visits.groupBy("hotel_id", "month").agg(F.sum("sign").alias("visit_count"))
    table = monthly_ranks_table(warehouse, RANK_TABLE)
    return RecomputedAnalysis(
        table,
        table.matching(
            affected_months.select(month_text("month").alias("month_visited"))
        ),
        select_rank_columns(rank_all_hotels(counts.filter(col("visit_count") > 0))),
        ["hotel_id", "month_visited"],
        col("month_visited"),
    )


def _recompute_trends(
    weather: KeyedTable,
    corrections: DataFrame,
    corrected_days: Survey,
    signed_stays: DataFrame,
) -> RecomputedAnalysis:
    """Recompute trends for the extended stays that changed or include a corrected day."""
    stays = (
        filter_valid_bookings(signed_stays, EXTENDED_NIGHTS + 1)
        .groupBy(STAY_KEYS)
        .agg((F.sum("sign") > 0).alias("live"), bool_or("moved").alias("moved"))
    )
    hotel_days = get_hotel_readings(corrections).select(HOTEL_DAY_KEYS).distinct()
    affected_stays = materialize(
        join_stays_to_days(stays, hotel_days, keep_empty=True)
        .filter(col("moved") | col("weather_day").isNotNull())
        .select(*STAY_KEYS, "live")
        .distinct()
    )
    active_stays = affected_stays.filter("live")
    months = explode(month_range(month_number("check_in"), month_number("check_out")))
    candidate_readings = weather.rows(blocks_of(active_stays, months)).filter(
        has_correction_key()
    )
    uncorrected = corrected_days.keys.outside(candidate_readings)
    trends = compute_stay_trends(
        active_stays.select(raw_stay_columns()),
        union_all([uncorrected, drop_withdrawals(corrections)]),
    )

    year = substring("srch_ci", 1, 4)
    table = KeyedTable(
        weather.warehouse, TREND_TABLE, trends.schema.toDDL(), BOOKED_STAY, year
    )
    stored = table.matching(affected_stays.select(raw_stay_columns()))
    return RecomputedAnalysis(
        table, stored, trends, BOOKED_STAY, substring("srch_ci", 1, 7)
    )


def _apply_revisions(analysis: RecomputedAnalysis) -> DataFrame:
    """Log the row-level diff, merge it into the table, and return revision counts per period."""
    table, stored, recomputed, key_columns, period = analysis
    warehouse = table.warehouse
    batch = table.last_batch + 1
    values = struct(*(column for column in table.columns if column not in key_columns))
    versions = {"old": stored, "new": recomputed}
    old, new = col("old"), col("new")
    revision = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    differences = (
        union_all(
            df.select(*key_columns, values.alias(name)) for name, df in versions.items()
        )
        .groupBy(*key_columns)
        .agg(*(F.max(name).alias(name) for name in versions))
        .filter(~old.eqNullSafe(new))
        .withColumns({"revision": revision, BATCH: lit(batch)})
    )
    log_table = f"{table.name}_revisions"
    # The first batch after a rebuild overwrites the entire log.
    partitions = [f"{BATCH}={batch}"] if batch else None
    revisions = warehouse.publish(
        log_table,
        warehouse.stage(log_table, differences, [BATCH], replacing=partitions),
    )
    revisions = revisions.filter(col(BATCH) == batch)
    changes = revisions.select(*key_columns, "new.*", new.isNull().alias(REMOVED))
    table.keyed_by(key_columns).merge(changes, batch)

    counts = {kind: count_if(col("revision") == kind) for kind in REVISION_TYPES}
    unchanged = count_if(col("revision").isNull()) - counts["added"] - counts["revised"]
    return (
        union_all([table.rows().select(*key_columns), revisions])
        .groupBy(lit(table.name).alias("table_name"), period.alias("period"))
        .agg(
            *(count.alias(kind) for kind, count in counts.items()),
            unchanged.alias("unchanged"),
        )
    )


def _fill_missing_columns(
    upserts: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Add the columns missing from ``upserts``, using a ``stored`` row with the same key."""
    missing_columns = [
        column for column in stored.columns if column not in upserts.columns
    ]
    if not missing_columns:
        return upserts
    stored = stored.groupBy(key).agg(F.max(struct(*missing_columns)).alias("_stored"))
    return upserts.join(
        force_shuffle_join(stored.select(*key, "_stored.*")), key, "left"
    )


def update_all_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    reload: bool = False,
) -> DataFrame:
    """Apply booking changes and weather corrections to the main run's tables and reports.

    This is the scheduled update. Afterwards, every analysis matches a full rebuild from the
    updated ``bookings`` and ``hotel_weather``. Returns the added, removed, revised and unchanged
    row counts per analysis and month. If any table is missing or ``reload`` is true, the tables
    are first built from the feeds, with bookings deduplicated.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    if reload or not all(map(warehouse.edition, MAIN_TABLES)):
        bookings = drop_rare_duplicates(
            read_raw_feed(spark, data_dir, "bookings"), "booking_id"
        )
        build_tables(
            warehouse, bookings, read_raw_feed(spark, data_dir, "hotel_weather")
        )
    return update_tables(
        warehouse,
        read_feed(spark, data_dir, "booking_changes"),
        read_feed(spark, data_dir, "weather_corrections"),
    )

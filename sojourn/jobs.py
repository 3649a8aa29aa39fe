"""Registry of jobs that run on a feed directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sojourn.plans.changes import bookings, corrections, history, reload, update
from sojourn.plans.demand import cohorts, guests, occupancy, rankings, rivals
from sojourn.plans.models import (
    cancellation,
    climate,
    drift,
    forecast,
    recommend,
    stay_length,
)
from sojourn.plans.places import listings, neighbours, renamings
from sojourn.plans.quality import audits, cleaning, faults, profile
from sojourn.plans.reports import ingest, recovery, run, temperatures, trends, visits
from sojourn.plans.summaries import sampling, sketches
from sojourn.plans.upkeep import formats, mart, retention
from sojourn.plans.weather import effects, series, stays
from sojourn.streaming import intake, live, readings, sessions, stay_trends

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        run.run_all_reports,
        ingest.ingest_bookings,
        ingest.ingest_hotel_weather,
        ingest.reregister_changed_table,
        temperatures.monthly_temperature_table,
        temperatures.top_temperature_ranges,
        visits.monthly_visit_rank_table,
        visits.busiest_hotels_per_month,
        visits.busiest_hotels_from_feed,
        visits.stay_months_sql_function,
        visits.stay_months_table_function,
        trends.extended_stays,
        trends.extended_stay_trend_table,
        trends.extended_stay_preview,
        trends.extended_stay_trend_full_range,
        recovery.restart_stopped_run,
        profile.profile_inputs,
        audits.hotel_key_audit,
        audits.date_text_audit,
        audits.trend_loss_audit,
        faults.diagnose_faulty_readings,
        cleaning.validate_bookings,
        cleaning.clean_daily_weather,
        update.update_all_reports,
        bookings.merge_booking_changes,
        bookings.refresh_visit_ranks,
        corrections.upsert_weather_corrections,
        corrections.refresh_monthly_temperatures,
        corrections.restated_stay_temperatures,
        history.booking_version_history,
        history.booking_pace,
        history.busiest_hotels_as_of,
        reload.reload_check_in_months,
        formats.convert_warehouse_format,
        retention.erase_inactive_guests,
        mart.build_stay_mart,
        rankings.busiest_hotels_with_weather,
        rankings.visit_rank_movement,
        rankings.top_ten_streaks,
        rankings.visit_rollup_by_place,
        occupancy.nightly_occupancy,
        occupancy.monthly_room_nights,
        occupancy.stay_length_percentiles,
        guests.overlapping_guest_stays,
        guests.guest_trips,
        guests.hotel_flow_rank,
        cohorts.guest_return_cohorts,
        rivals.competing_hotels,
        series.top_temperature_ranges_per_month,
        series.weather_coverage_gaps,
        series.fill_weather_gaps,
        series.temperature_anomalies,
        stays.stay_weather_readings,
        stays.stay_endpoint_temperatures,
        stays.check_in_temperature_as_of,
        stays.stay_temperature_slope,
        effects.heat_spell_stays,
        effects.demand_temperature_correlation,
        effects.stays_by_temperature_band,
        neighbours.nearest_weather_hotel,
        neighbours.stand_in_stay_trends,
        neighbours.hotel_areas,
        listings.recover_weather_hotel_ids,
        listings.link_relisted_hotels,
        listings.busiest_united_hotels,
        renamings.hotel_listing_history,
        sketches.approx_distinct_guests,
        sketches.approx_temperature_quantiles,
        sketches.approx_busiest_hotels,
        sampling.sample_extended_stays,
        climate.seasonal_temperature_model,
        climate.expected_stay_temperatures,
        climate.climate_clusters,
        forecast.forecast_monthly_visits,
        stay_length.estimate_stay_length,
        cancellation.predict_cancellation,
        recommend.recommend_hotels,
        drift.monitor_booking_drift,
        intake.stream_ingest_bookings,
        intake.stream_busiest_hotels,
        intake.stream_weekly_bookings,
        sessions.stream_booking_sessions,
        live.stream_live_bookings,
        readings.stream_monthly_temperatures,
        readings.stream_temperature_swings,
        stay_trends.stream_extended_stay_trend,
    )
}

"""Tests for failure recovery and late-arriving data in streaming jobs."""

import os
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sojourn.sources.feeds import resolve_provider
from sojourn.sources.folders import Folder
from sojourn.streaming import intake, live, sessions, stay_trends
from sojourn.streaming.job import StreamJob
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import (
    make_booking,
    make_feed_df,
    make_feed_table,
    instant,
    make_reading,
    write_feeds,
)


def deliver_and_process(
    job: StreamJob, input_dir: Path, **rows_by_feed: list[dict]
) -> None:
    """Write one file per given feed to the input directory and process all available data."""
    for feed in job.feeds:
        (input_dir / feed).mkdir(parents=True, exist_ok=True)
        if feed in rows_by_feed:
            pq.write_table(
                make_feed_table(feed, rows_by_feed[feed]),
                input_dir / feed / f"{uuid.uuid4()}.parquet",
            )
    job.catch_up(str(input_dir))


def make_one_night_bookings(*ids: int) -> list[dict]:
    return [
        make_booking(booking_id, 1, "2023-01-01", "2023-01-02") for booking_id in ids
    ]


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_stream_reads_feed_in_place_and_ingests_new_files_across_restarts(
    spark, warehouse, tmp_path, monkeypatch, file_format
):
    feed_dir = tmp_path / "in" / f"bookings.{file_format}"

    def add_file(*ids: int) -> None:
        writer = (
            make_feed_df(spark, "bookings", make_one_night_bookings(*ids))
            .coalesce(1)
            .write.mode("append")
        )
        writer.format(resolve_provider(file_format)).save(str(feed_dir))

    def ingest_and_get_ids() -> list[int]:
        ingested_df = intake.stream_ingest_bookings(
            spark, str(feed_dir.parent), warehouse
        )
        return sorted(row.booking_id for row in ingested_df.collect())

    def fail_on_second_batch(job, batch_df, batch_id):
        if batch_id == 1:
            raise OSError("the machine is gone")
        job.table.add_unseen(batch_id, batch_df)

    add_file(0, 1)
    add_file(2, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(intake.BookingIngest, "store", fail_on_second_batch)
        ingest_and_get_ids()
    assert warehouse.table("streamed_bookings").count() == 2
    add_file(3, 0)
    assert ingest_and_get_ids() == [0, 1, 2, 3]

    existing_files = set(feed_dir.iterdir())
    add_file(4)
    for file in set(feed_dir.iterdir()) - existing_files:
        os.utime(file, (1e9, 1e9))
    assert ingest_and_get_ids() == ingest_and_get_ids() == [0, 1, 2, 3, 4]
    assert not warehouse.folder.exists("streamed_bookings_inbox")


def test_overwritten_single_file_feed_adds_only_new_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    original_touch = Folder.touch

    def fail_after_copying(folder: Folder, relative_path: str) -> None:
        if "copied" in relative_path:
            raise OSError("storage is away")
        original_touch(folder, relative_path)

    def ingest_and_count_visits(*ids: int) -> int:
        data_dir = write_feeds(tmp_path / "in", bookings=make_one_night_bookings(*ids))
        return (
            intake.stream_busiest_hotels(spark, data_dir, warehouse).first().visit_count
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "touch", fail_after_copying)
        ingest_and_count_visits(1, 1, 2)
    assert [
        ingest_and_count_visits(1, 1, 2),
        ingest_and_count_visits(1, 1, 2, 1, 3),
        ingest_and_count_visits(1, 1, 2, 1, 3),
    ] == [3, 5, 5]


def test_session_extends_across_time_bucket_boundary(warehouse, tmp_path):
    boundary = datetime.fromtimestamp((770 << sessions.TIME_BUCKET_BITS) // 10**6, UTC)
    timestamps = [
        boundary + timedelta(minutes=minutes) for minutes in (-10, 20, -40, 50)
    ]
    job = sessions.BookingSessions(warehouse)
    for booking_id, ts in enumerate(timestamps):
        deliver_and_process(
            job,
            tmp_path,
            bookings=[make_booking(booking_id, 1, None, None, user_id=1, booked_at=ts)],
        )
    assert rows_of(job.result()) == [(1, min(timestamps), max(timestamps), 4, 1)]


def test_running_stream_discovers_files_in_new_subdirectories(warehouse, tmp_path):
    feed_dir = tmp_path / "bookings"
    feed_dir.mkdir()
    job = intake.BusiestHotels(warehouse, count=1)
    query = job.start(str(tmp_path), interval="100 milliseconds")
    try:
        for day, (hotels, expected_top) in enumerate(
            [([1, 1, 2], (1, 2)), ([2, 2], (2, 3))]
        ):
            stays = [
                make_booking(day, hotel, "2023-01-01", "2023-01-02") for hotel in hotels
            ]
            staging_dir = tmp_path / f"day-{day}"
            staging_dir.mkdir()
            pq.write_table(
                make_feed_table("bookings", stays), staging_dir / "part.parquet"
            )
            staging_dir.rename(feed_dir / staging_dir.name)
            # The first call may return based on a directory listing taken before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            assert rows_of(job.result().select("hotel_id", "visit_count")) == [
                expected_top
            ]
    finally:
        query.stop()


def test_late_booking_merges_two_sessions(warehouse, tmp_path):
    def make_booking_at(booking_id: int, ts: str) -> dict:
        return make_booking(
            booking_id, booking_id % 2, None, None, user_id=1, booked_at=instant(ts)
        )

    job = sessions.BookingSessions(warehouse)
    deliver_and_process(
        job,
        tmp_path,
        bookings=[
            make_booking_at(1, "2023-01-01 10:00"),
            make_booking_at(3, "2023-01-01 11:00"),
        ],
    )
    assert job.result().count() == 2
    deliver_and_process(
        job, tmp_path, bookings=[make_booking_at(2, "2023-01-01 10:30")] * 2
    )
    merged_session = (1, instant("2023-01-01 10:00"), instant("2023-01-01 11:00"), 3, 2)
    assert rows_of(job.result()) == [merged_session]


def test_late_readings_add_and_remove_trend_rows(warehouse, tmp_path):
    job = stay_trends.StayTrends(warehouse)
    boundary_readings = [
        make_reading("1", "2023-01-01", 4.0),
        make_reading("1", "2023-01-09", 2.0),
    ]
    deliver_and_process(
        job,
        tmp_path,
        hotel_weather=[*boundary_readings, make_reading("2", "2023-01-01", 1.0)],
    )
    deliver_and_process(
        job,
        tmp_path,
        bookings=[make_booking(h, h, "2023-01-01", "2023-01-09") for h in (1, 2)],
    )
    assert_same_rows(job.result().select("hotel_id", "avg_temperature"), [(1, 3)])
    late_readings = [
        make_reading("1", "2023-01-05", 30.0),
        make_reading("2", "2023-01-09", 3.0),
    ]
    deliver_and_process(job, tmp_path, hotel_weather=late_readings)
    assert_same_rows(job.result().select("hotel_id", "avg_temperature"), [(2, 2)])


@pytest.mark.parametrize(
    "days", [("0001-01-01", "0001-01-09"), ("1582-10-05", "1582-10-14")]
)
def test_stays_join_to_readings_on_pre_gregorian_dates(warehouse, tmp_path, days):
    job = stay_trends.StayTrends(warehouse)
    first_reading, last_reading = (make_reading("1", day, 4.0) for day in days)
    deliver_and_process(
        job,
        tmp_path,
        bookings=[make_booking(1, 1, *days)],
        hotel_weather=[first_reading],
    )
    deliver_and_process(job, tmp_path, hotel_weather=[last_reading])
    assert_same_rows(job.result(), [(1, *days, 4, 0, 4.0, 4.0)])

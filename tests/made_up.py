"""Synthetic test feeds. All names are fictional, and the malformed strings are intentional."""

import math
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sojourn.sources.feeds import FEED_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "n/a",
        "2023",
        "2023-12",
        "2023-1-5",
        " 2023-12-30",
        "2023-12-30\n",
    ),
    *(
        "2023-12-30T10:00",
        "2023-12-30 noon",
        "2023-12-30\tnoon",
        "2023-11-31",
        "2024-02-30",
    ),
    *(
        "2023-13-01",
        "2023-12-00",
        "0000-12-01",
        "+2023-12-01",
        "02023-12-01",
        "２０２３-12-01",
    ),
]
EDGE_CASE_IDS = [None, "", " ", "H-1", "1e3", ".5", "1 2", "9223372036854775808", "１"]
EDGE_CASE_TEMPERATURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    75.5,
    -95.0,
    1.005,
]
HOTEL_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 0, -3, 2**63 - 1, -(2**63)]
FIRST_DAY = date(2023, 11, 15)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    fields = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    values = [[row[index] for row in rows] for index in range(len(fields))]
    return spark.createDataFrame(pa.table(values, schema))


def make_feed_table(feed: str, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with the feed's schema, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in FEED_SCHEMAS[feed].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_feed_df(spark: SparkSession, feed: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_feed_table(feed, rows))


def write_feeds(output_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all five feeds to a directory as Parquet. Omitted feeds are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEED_SCHEMAS:
        pq.write_table(
            make_feed_table(feed, rows.get(feed, [])), output_dir / f"{feed}.parquet"
        )
    return str(output_dir)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_booking(
    booking_id: int, hotel_id: int | None, check_in, check_out, **extra_fields
) -> dict:
    stay = dict(hotel_id=hotel_id, srch_ci=check_in, srch_co=check_out)
    return dict(booking_id=booking_id, **stay, **extra_fields)


def make_reading(
    hotel_id: str | None, day: str | None, temperature: float | None, **extra_fields
) -> dict:
    return dict(id=hotel_id, wthr_date=day, avg_tmpr_c=temperature, **extra_fields)


def make_change(change_id: int, booking_id: int, changed_at: str, *stay) -> dict:
    """Build an upsert record from a hotel ID and stay dates, or a cancellation if omitted."""
    fields = make_booking(booking_id, *(stay or (None, None, None)))
    op = "upsert" if stay else "cancel"
    return fields | dict(change_id=change_id, changed_at=instant(changed_at), op=op)


def make_correction(correction_id: int, issued_at: str, *fields) -> dict:
    return make_reading(
        *fields, correction_id=correction_id, issued_at=instant(issued_at)
    )


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small feeds with skewed keys, ties, duplicates, nulls and malformed strings."""
    rng = random.Random(seed)
    weather = _generate_weather(rng)
    return {
        "bookings": _add_duplicates(rng, _generate_bookings(rng)),
        "hotel_weather": _add_duplicates(rng, weather),
        "hotels": _generate_hotels(),
        "booking_changes": _add_duplicates(rng, _generate_changes(rng)),
        "weather_corrections": _add_duplicates(
            rng, _generate_corrections(rng, weather)
        ),
    }


def _maybe_replace(
    rng: random.Random, value: object, replacements: Sequence, chance: float = 0.08
) -> object:
    return rng.choice(replacements) if rng.random() < chance else value


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid so ties, midnights and exact half hours are common."""
    day_offset = rng.randrange(0, 180, 15) + rng.randrange(2)
    midnight = instant("2023-09-02") + timedelta(days=day_offset)
    return midnight + timedelta(
        minutes=30 * rng.randrange(-3, 4), microseconds=rng.randrange(2)
    )


def _random_stay(rng: random.Random) -> tuple:
    check_in = FIRST_DAY + timedelta(days=rng.randrange(110))
    check_out = check_in + timedelta(
        days=rng.choice([-40, -1, 0, 1, 1, 2, 3, 7, 8, 8, 9, 12, 45])
    )
    hotel_id = _maybe_replace(rng, 1, [*HOTEL_IDS, None, 999], chance=0.67)
    return hotel_id, *(
        _maybe_replace(rng, str(day), EDGE_CASE_DATES) for day in (check_in, check_out)
    )


def _generate_bookings(rng: random.Random) -> list[dict]:
    stays = [_random_stay(rng) for _ in range(600)]
    stays += [(2, "2023-12-01", "2036-01-05"), (1, "1969-12-20", "1970-01-10")]
    return [
        make_booking(
            booking_id,
            *stay,
            booked_at=_maybe_replace(
                rng, _random_timestamp(rng), [None, instant("1969-12-31 23:45")]
            ),
            user_id=_maybe_replace(rng, 1, [*range(40), None], chance=0.67),
            user_country=rng.choice(["Norland", "", None]),
            distance_km=_maybe_replace(
                rng, rng.uniform(5, 5000), [None, math.nan, math.inf, -1.0]
            ),
            is_mobile=rng.choice([True, False, None]),
            is_package=rng.choice([True, False, None]),
            channel=rng.choice(["direct", "phone", "pigeon", " ", None]),
            srch_adults_cnt=rng.choice([1, 2, 0, None]),
            srch_children_cnt=rng.choice([0, 2, -1, None]),
            srch_rm_cnt=rng.choice([1, 2, 3, 0, -1, None, 2**31 - 1]),
            guest_note=_maybe_replace(
                rng, None, ['a "late"\tarrival\n🛎️' * 900, "", "\x0b"]
            ),
        )
        for booking_id, stay in enumerate(stays)
    ]


def _random_temperature(rng: random.Random, mean_temp: float) -> float | None:
    return _maybe_replace(
        rng, round(rng.gauss(mean_temp, 4) * 4) / 4, EDGE_CASE_TEMPERATURES, 0.03
    )


def _generate_weather(rng: random.Random) -> list[dict]:
    rows = []
    for hotel_id, num_days in [
        (1, 420),
        (2, 380),
        (3, 120),
        (4, 60),
        (0, 30),
        (-3, 2),
        (2**63 - 1, 90),
    ]:
        id_variants = [
            f" {hotel_id} ",
            f"{hotel_id}.0",
            f"{hotel_id}.",
            f"{hotel_id:+}",
            f"{hotel_id:04}",
            *EDGE_CASE_IDS,
        ]
        for offset in range(num_days):
            mean_temp = 10 + 18 * math.sin(offset / 58 + hotel_id % 5)
            in_gap = 20 <= offset % 97 < 27 + hotel_id % 2
            for _ in range(0 if in_gap else rng.choice([0, 1, 1, 1, 2])):
                rows.append(
                    make_reading(
                        _maybe_replace(rng, str(hotel_id), id_variants),
                        _maybe_replace(
                            rng,
                            str(FIRST_DAY + timedelta(offset)),
                            EDGE_CASE_DATES,
                            0.04,
                        ),
                        _random_temperature(rng, mean_temp),
                        name=_maybe_replace(
                            rng, f"Café {hotel_id}", [f" CAFÉ \t{hotel_id}", "", None]
                        ),
                        address=_maybe_replace(rng, "1 Quay", ["1  quay ", " ", None]),
                        city=rng.choice(["Port", None]),
                        country=rng.choice(["Norland", "Norland", None]),
                    )
                )
    relisted_hotels = [
        (20, "A"),
        (21, "A"),
        (21, "B"),
        (22, "b"),
        (22, "C"),
        (23, "c "),
    ]
    relisted_hotels += [(24, "ç"), (25, "")]
    rows += [
        make_reading(str(key), None, None, name=name, address="2 Hill")
        for key, name in relisted_hotels
    ]
    rows += [make_reading("?", None, None, name="twin", address="3 Lane")]
    return rows + [
        make_reading("1", day, 2.0)
        for day in ("1969-12-20", "1969-12-31", "1970-01-10")
    ]


def _generate_hotels() -> list[dict]:
    coordinates = [
        *((10.0, 179.995), (48.0, 11.0), (48.0, 11.0), (89.999, 0.0), (10.0, -179.995)),
        *((10.0, -179.98), (48.01, 11.0), (48.2, 11.0), (48.3, 11.0), (89.999, 180.0)),
        *(
            (0.0, 0.0),
            (95.0, 10.0),
            (None, 5.0),
            (math.nan, 5.0),
            (0.0, 5.0),
            (0.01, 5.0),
        ),
    ]
    rows = [
        dict(
            hotel_id=hotel_id,
            name=f"Café {hotel_id}",
            address="1 Quay",
            city=["Port", "Hill", None][hotel_id % 3],
            country=["Norland", None][hotel_id % 2],
            latitude=latitude,
            longitude=longitude,
        )
        for hotel_id, (latitude, longitude) in zip(HOTEL_IDS, coordinates, strict=True)
    ]
    duplicate_hotels = [
        dict(hotel_id=hotel_id, name="Twin", address="3 Lane") for hotel_id in (30, 31)
    ]
    return [*rows, *duplicate_hotels, dict(hotel_id=32, name="", address="1 Quay")]


def _generate_changes(rng: random.Random) -> list[dict]:
    return [
        make_change(
            change_id,
            _maybe_replace(rng, 5, range(450, 650), chance=0.67),
            _random_timestamp(rng).isoformat(),
            *_maybe_replace(rng, _random_stay(rng), [()], chance=0.3),
        )
        for change_id in range(300)
    ]


def _generate_corrections(rng: random.Random, weather: list[dict]) -> list[dict]:
    readings = rng.sample(weather, 60)
    readings += [make_reading("5", f"2023-12-{day:02}", 0.0) for day in range(1, 9)]
    readings += [row for row in weather if row["id"] == "-3"]
    return [
        rng.choice(readings)
        | dict(
            correction_id=correction_id,
            issued_at=_random_timestamp(rng),
            avg_tmpr_c=_maybe_replace(
                rng, rng.randrange(-40, 120) / 4, [None, None, math.nan], 0.4
            ),
        )
        for correction_id in range(200)
    ]

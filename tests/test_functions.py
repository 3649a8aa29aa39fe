"""Edge case tests for column expressions. The malformed strings are synthetic test data."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit, transform

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.dates import loose_date, strict_date, utc_day, utc_midnight
from sojourn.functions.months import (
    month_range,
    month_text,
    register_stay_months,
    parse_visit_month,
)
from sojourn.functions.numbers import floor_to, is_finite, narrow_decimal, stable_mean
from sojourn.functions.text import hotel_number, is_blank, match_key
from tests.comparing import rows_of
from tests.inspecting import get_physical_plan
from tests.made_up import make_df, instant

STAY_MONTHS = {
    ("2017-01-31", "2017-02-01"): ["2017-01", "2017-02"],
    ("2016-11-30", "2017-02-01"): ["2016-11", "2016-12", "2017-01", "2017-02"],
    ("2017-03-31", "2017-03-01"): ["2017-03"],
    ("2017-02-31", "2017-03-01"): ["2017-02", "2017-03"],
    ("0001-01-01", "0001-02-01"): ["0001-01", "0001-02"],
    ("9999-11-01", "9999-12-31"): ["9999-11", "9999-12"],
    ("2017-04-01", "2017-03-31"): [],
    (None, "2017-03-01"): [],
    ("2017-03-01", " \t"): [],
    ("", "junk"): [],
}
MALFORMED_DATES = [
    "2017-1-1",
    "2017-13-01",
    "2017-03-32",
    "2017-03-00",
    "0000-03-01",
    "2017-03-01T00:00",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate(function, dtype, cases: dict) -> dict:
        df = make_df(spark, f"value {dtype}", [(value,) for value in cases])
        return dict(
            zip(cases, (row[0] for row in rows_of(df.select(function("value")))))
        )

    return evaluate


def test_strict_date_accepts_only_valid_iso_dates(evaluate):
    invalid_dates = [
        None,
        "",
        "2023-2-3",
        " 2023-02-03",
        "2023-02-03\n",
        "2023-02-29",
        "0000-01-01",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min} | dict.fromkeys(
        invalid_dates
    )
    assert evaluate(strict_date, "string", cases) == cases


def test_loose_date_parses_partial_dates_and_ignores_time_suffix(evaluate):
    cases = {
        "2023": date(2023, 1, 1),
        "2023-7": date(2023, 7, 1),
        "\t2023-7-4\r\n": date(2023, 7, 4),
        "2023-07-04T": date(2023, 7, 4),
        "2023-07-04 at\nnoon": date(2023, 7, 4),
    }
    invalid_dates = [
        "23-07-04",
        "+2023",
        "12023",
        "2023-07 x",
        "2023-07-04x",
        "2023-2-30",
        "\x002023",
    ]
    cases |= dict.fromkeys(invalid_dates)
    assert evaluate(loose_date, "string", cases) == cases


def test_hotel_number_parses_padded_signed_and_decimal_ids(evaluate):
    cases = dict.fromkeys(
        ["12", " 12\t", "012", "+12", "12.", "12.0", "12.7", "0" * 30 + "12"], 12
    )
    cases |= {"-3.9": -3, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys(
        [None, "", "abc", "H-12", "1e3", ".5", "1.2.3", "12 .5", str(2**63)]
    )
    assert evaluate(hotel_number, "string", cases) == cases


def test_is_blank_recognizes_only_ascii_whitespace(evaluate):
    cases = {None: True, "": True, " \t\n\x0b\x0c\r": True, " ": False, " x ": False}
    assert evaluate(is_blank, "string", cases) == cases


def test_match_key_normalizes_case_whitespace_and_unicode_but_preserves_accents(
    evaluate,
):
    cases = {" CAFÉ \t Rouge\n": "café rouge", "Cafe": "cafe", " \t": None, None: None}
    assert evaluate(match_key, "string", cases) == cases


def test_narrow_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(
    evaluate,
):
    valid_cases = {
        9.994: "9.99",
        1.005: "1.01",
        -1.005: "-1.01",
        2.345: "2.35",
        0.125: "0.13",
    }
    cases = {value: Decimal(text) for value, text in valid_cases.items()}
    cases |= dict.fromkeys([9.995, -9.995, 12.3, math.nan, math.inf, None])
    assert evaluate(narrow_decimal, "double", cases) == cases


def test_stable_mean_is_independent_of_summation_order(evaluate):
    totals = [math.nextafter(9.045, 0), 9.045, math.nextafter(9.045, 10)]
    cases = dict.fromkeys(totals, 1.005)
    assert evaluate(lambda total: stable_mean(total, lit(9)), "double", cases) == cases


def test_is_finite(evaluate):
    cases = {1e308: True, 0.0: True, math.nan: False, -math.inf: False, None: None}
    assert evaluate(is_finite, "double", cases) == cases


def test_floor_to_rounds_down_for_any_magnitude_and_sign(evaluate):
    cases = {
        -0.25: -5.0,
        0.0: 0.0,
        4.99: 0.0,
        5.0: 5.0,
        -5.0: -5.0,
        -1e-17: -5.0,
        1e300: 1e300,
    }
    assert evaluate(lambda value: floor_to(value, 5.0), "double", cases) == cases


def test_utc_day_ignores_session_time_zone(evaluate):
    cases = {
        instant("2024-03-01 00:00:00"): date(2024, 3, 1),
        instant("2024-02-29 23:59:59.999999"): date(2024, 2, 29),
        instant("1969-12-31 23:59:59"): date(1969, 12, 31),
    }
    assert evaluate(utc_day, "timestamp", cases) == cases
    midnight_cases = {date(2024, 3, 1): instant("2024-03-01")}
    assert evaluate(utc_midnight, "date", midnight_cases) == midnight_cases


def test_sql_function_and_column_expressions_return_same_months(spark):
    cases = STAY_MONTHS | {(text, "2017-12-01"): [] for text in MALFORMED_DATES}
    register_stay_months(spark)
    months_col = transform(
        month_range(parse_visit_month("a"), parse_visit_month("b")), month_text
    )
    stays_df = make_df(spark, "a string, b string", list(cases))
    actual = rows_of(stays_df.select(expr("stay_months(a, b)"), months_col))
    assert [from_sql for from_sql, _ in actual] == list(cases.values())
    assert [from_columns or [] for _, from_columns in actual] == list(cases.values())


def test_strict_sql_function_accepts_blank_and_reversed_dates(spark):
    register_stay_months(spark, "checked_months", strict=True)
    stays_df = make_df(spark, "a string, b string", list(STAY_MONTHS))
    assert rows_of(stays_df.selectExpr("checked_months(a, b)")) == [
        (m,) for m in STAY_MONTHS.values()
    ]


@pytest.mark.parametrize("text", MALFORMED_DATES)
def test_strict_sql_function_raises_on_malformed_date(spark, text):
    register_stay_months(spark, strict=True)
    with pytest.raises(SparkRuntimeException, match="Malformed stay dates"):
        make_df(spark, "a string", [(text,)]).selectExpr(
            "stay_months('2017-01-01', a)"
        ).collect()


def test_parse_expressions_are_not_inlined_into_filters(spark):
    raw_df = spark.range(3).selectExpr("string(id) AS text")
    filtered_df = with_columns_evaluated_once(raw_df, day=strict_date("text")).filter(
        "day > date'2020-01-01'"
    )
    assert get_physical_plan(filtered_df).count("RLIKE") == 1

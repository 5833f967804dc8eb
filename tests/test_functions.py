"""Tests for column functions against hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit

from aquifer.functions import slots
from aquifer.functions.bins import Bins
from aquifer.functions.dates import (
    calendar_parts,
    month_cosine,
    month_from_text,
    parse_date,
    season_name,
)
from aquifer.functions.numbers import (
    format_double,
    round_half_even,
    rounded_ratio,
    to_number,
)
from aquifer.functions.sql_text import double_literal, text_literal
from aquifer.operators.columns import create_literal_df
from tests.support import NAN


@pytest.fixture
def check(spark):
    """Assert that an expression over a column ``x`` maps each input to its expected output."""

    def assert_maps_to(expression, data_type, expected):
        result_df = create_literal_df(
            spark, [(value,) for value in expected], f"x {data_type}"
        ).select(expression)
        assert dict(zip(expected, (row[0] for row in result_df.collect()))) == expected

    return assert_maps_to


def test_to_number_parses_only_plain_decimal_strings(check):
    valid = {
        " 12.5 ": 12.5,
        "+3": 3.0,
        ".5": 0.5,
        "5.": 5.0,
        "2.250e+04": 22500.0,
        "\t-7\n": -7.0,
    }
    invalid = [
        "12,5",
        "1d",
        "1f",
        "7 %",
        "21 340",
        "-",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "0x10",
        "١٢",
        "",
        None,
    ]
    check(to_number("x"), "string", valid | dict.fromkeys(invalid))


def test_format_double_round_trips(check):
    values = [
        5.247202,
        -4.0,
        0.001,
        0.0001,
        -0.00012,
        0.000305,
        1e-05,
        -2.5e-07,
        1.5e-12,
        1e-300,
        0.1 + 0.2,
    ]
    check(
        format_double(col("x")),
        "double",
        {value: repr(value) for value in values} | {-0.0: "0.0", None: None},
    )


def test_rounds_half_to_even(check):
    check(
        round_half_even(col("x"), 2),
        "double",
        {0.125: 0.12, 0.375: 0.38, 0.999: 1.0, None: None},
    )
    check(
        rounded_ratio(col("x"), lit(2000), 3),
        "bigint",
        {1: 0.0, 3: 0.002, 5: 0.002, 1001: 0.5},
    )
    check(rounded_ratio(lit(1), col("x"), 1), "bigint", {0: None})


def test_parse_date_returns_null_for_invalid_dates(check):
    valid = {
        "2023-01-15": date(2023, 1, 15),
        "2024-2-29": date(2024, 2, 29),
        "0001-1-1": date(1, 1, 1),
    }
    invalid = [
        "2023-02-30",
        "2023-13-01",
        "0000-01-01",
        "15/01/2023",
        "2023-01",
        "2023-01-15 00:00:00",
    ]
    check(
        parse_date("x"),
        "string",
        valid | dict.fromkeys([*invalid, " 2023-01-15", "2023-01-15\n", "", None]),
    )


def test_strict_parse_date_raises_on_invalid_dates_but_allows_nulls(check):
    check(
        parse_date("x", strict=True),
        "string",
        {"2023-7-1": date(2023, 7, 1), None: None},
    )
    with pytest.raises(PySparkException, match="not a yyyy-m-d date: 2023-02-30"):
        check(parse_date("x", strict=True), "string", {"2023-02-30": None})


def test_month_from_text_parses_second_token(check):
    valid = {
        "Sun Jul 10 13:00:02 UTC 2022": 7,
        "  TUE\tDEC 03": 12,
        "x may": 5,
        "Mon Jan 1": 1,
    }
    invalid = [
        "Sat August 02",
        "dim. juil. 03",
        "Jul",
        "a b Jul",
        "x Jul,",
        "x anf",
        "",
        None,
    ]
    check(month_from_text("x"), "string", valid | dict.fromkeys(invalid))


def test_month_cosine_and_season(check):
    check(
        month_cosine("x"),
        "int",
        {1: 1.0, 2: math.cos(math.pi / 6), 4: 0.0, 7: -1.0, 10: 0.0, None: None},
    )
    check(
        season_name("x"),
        "int",
        {12: "winter", 2: "winter", 3: "spring", 8: "summer", 9: "autumn", None: None},
    )


def test_calendar_parts_handle_leap_years_and_iso_weeks(check):
    expected = {
        date(2024, 2, 29): [2024, 2, 4, 29, 60, 29, 0, 1, 2024, 9],
        date(2021, 1, 3): [2021, 1, 7, 3, 3, 31, 0, 0, 2020, 53],
        date(2019, 12, 30): [2019, 12, 1, 30, 364, 31, 0, 0, 2020, 1],
        date(2100, 2, 1): [2100, 2, 1, 1, 32, 28, 1, 0, 2100, 5],
        None: [None] * 10,
    }
    check(array(*calendar_parts("x").values()), "date", expected)


def test_bins_are_left_closed_and_right_open(check):
    bins = Bins("x", (0, 0.2, 1, 250))
    expected = {
        -1.0: None,
        0.0: "0-0.2",
        0.2: "0.2-1",
        1.0: "1-250",
        250.0: None,
        NAN: None,
        None: None,
    }
    check(bins.label(), "double", expected)
    assert [bins.number_of(value) for value in expected] == [
        None,
        0,
        1,
        2,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("edges", [(1,), (1, 1), (2, 1)])
def test_bin_edges_must_be_strictly_increasing(edges):
    with pytest.raises(ValueError, match="rising edges"):
        Bins("x", edges)


def test_row_wise_slot_aggregates(spark):
    rows = [
        (10.0, 20.0, 30.0),
        (10.0, None, 30.0),
        (None, None, 5.0),
        (0.0, 0.0, 0.0),
        (0.1, 0.1, 0.1),
    ]
    columns = ["a", "b%", "c.d"]
    aggregates = [
        slots.row_sum(columns),
        slots.row_share("a", columns),
        slots.row_mean(columns),
    ]
    df = create_literal_df(spark, rows, "a double, `b%` double, `c.d` double")
    assert [tuple(row) for row in df.select(*aggregates).take(4)] == [
        (60.0, 1 / 6, 20.0),
        (None, None, None),
        (None, None, None),
        (0.0, None, 0.0),
    ]
    assert [row[0] for row in df.select(slots.row_variance(columns)).collect()] == [
        100.0,
        200.0,
        None,
        0.0,
        0.0,
    ]


def test_slot_matches_are_exact_and_never_null(spark):
    df = create_literal_df(
        spark, [("é", "é", "É"), (None, None, None)], "a string, b string, c string"
    )
    result_df = df.select(
        slots.count_matches("abc", "é"),
        slots.match_ratio("abc", "é"),
        slots.any_not_null("abc"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (2, 2 / 3, True),
        (0, 0.0, False),
    ]


def test_sql_literals_round_trip_special_values(spark):
    strings = ["", "it's", 'a"b\\', "${spark.app.name}", "😀\n"]
    numbers = [0.1 + 0.2, -1e-300, math.inf, -math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(*map(text_literal, strings), *map(double_literal, numbers))
        .first()
    )
    assert list(row) == strings + numbers

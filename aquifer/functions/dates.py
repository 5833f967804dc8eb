"""Date and month parsing, seasons and calendar features."""

import math
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    find_in_set,
    isnotnull,
    lit,
    nullifzero,
    raise_error,
    regexp_extract,
    regexp_substr,
    translate,
    try_element_at,
    when,
)

from aquifer.functions.sql_text import array_of, double_literal, quoted

MONTH_ABBREVIATIONS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# SQL templates over a date column, keyed by calendar feature name.
CALENDAR_PARTS = {
    "year": "year({date})",
    "month": "month({date})",
    "day": "weekday({date}) + 1",
    "day_of_month": "dayofmonth({date})",
    "day_of_year": "dayofyear({date})",
    "days_in_month": "dayofmonth(last_day({date}))",
    "start_of_month": "int(dayofmonth({date}) = 1)",
    "end_of_month": "int({date} = last_day({date}))",
    "iso_year": "extract(YEAROFWEEK FROM {date})",
    "week_of_year": "weekofyear({date})",
}


class Season(Enum):
    """The meteorological seasons; each value lists the season's months."""

    WINTER = (12, 1, 2)
    SPRING = (3, 4, 5)
    SUMMER = (6, 7, 8)
    AUTUMN = (9, 10, 11)


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse a string that exactly matches yyyy-m-d (zero padding optional) as a date.

    Malformed strings and invalid dates return null, or fail the job if ``strict`` is set.
    """
    parsed_date = regexp_substr(
        text, lit(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    ).try_cast("date")
    if not strict:
        return parsed_date
    parse_error = raise_error(concat(lit("not a yyyy-m-d date: "), text))
    return when(isnotnull(text), coalesce(parsed_date, parse_error))


def month_from_text(text: Column | str) -> Column:
    """The month named by the second word, as in ``Sun Jul 10 13:00:02 UTC 2022``.

    The word must be a three-letter English abbreviation, in any case; otherwise the month is null.
    """
    token = regexp_extract(text, r"(?U)\A\s*+\S++\s++([A-Za-z]{3})(?!\S)", 1)
    letters = "".join(sorted(set("".join(MONTH_ABBREVIATIONS))))
    lowercase_token = translate(token, letters.upper(), letters)
    return nullifzero(find_in_set(lowercase_token, lit(",".join(MONTH_ABBREVIATIONS))))


def month_cosine(month: Column | str) -> Column:
    """Return the cyclical encoding of a month: 1 in January, -1 in July, exactly 0 in April and October."""
    cosines = (
        0.0 if offset % 6 == 3 else math.cos(2 * math.pi * offset / 12)
        for offset in range(12)
    )
    return try_element_at(expr(array_of(map(double_literal, cosines))), month)


def season_name(month: Column | str) -> Column:
    """Return the lowercase season name for a month, or null if the month is null."""
    season_by_month = {
        m: season.name.lower() for season in Season for m in season.value
    }
    return try_element_at(
        expr(array_of(f"'{season_by_month[m]}'" for m in sorted(season_by_month))),
        month,
    )


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar features of a date column by name. ``day`` ranges from 1 (Monday) to 7 (Sunday)."""
    return {
        name: expr(template.format(date=quoted(date_col)))
        for name, template in CALENDAR_PARTS.items()
    }

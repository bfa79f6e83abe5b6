"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for any other input.

    With ``allow_time``, a valid ``HH:mm:ss`` may follow after one space and is dropped. A plain
    cast would also accept padded, shortened and ISO formats, which would hide malformed feeds.
    """
    pattern = f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?" if allow_time else _DATE_PATTERN
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.substring(text, 1, 10).try_cast("date")
    )


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Derive the year, month and day-of-week columns stored with a payment's date."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day_of_week": F.get(F.lit(_WEEKDAYS), F.weekday(date_col)),
    }


def month_number(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for range windows and month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential calendar quarter index."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarter_end(quarter_index: Column) -> Column:
    """Return the last day of the quarter for an index produced by :func:`quarter_number`."""
    return F.last_day(
        F.make_date(
            (quarter_index / 4).cast("int"), quarter_index % 4 * 3 + 3, F.lit(1)
        )
    )

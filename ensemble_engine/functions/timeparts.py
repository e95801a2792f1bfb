"""Date and hour helpers: parsing hourly times, lead days and dayparts.

Hourly times are wall-clock texts without a zone, so they are parsed to TIMESTAMP_NTZ and
no session time zone can move an hour to another day or daypart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DAYPARTS

# Hourly time texts are exactly `YYYY-MM-DDTHH:MM`; `\z` also rejects a trailing newline.
HOURLY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"


def parse_hourly_time(text: Column) -> Column:
    """Timestamp without zone of a `YYYY-MM-DDTHH:MM` text; null if it is not one.

    The fields are read by position and assembled with `try_make_timestamp_ntz`, so the
    session time zone plays no part: a wall-clock hour that a daylight-saving change skips
    in some zone is still that hour, and an impossible date or hour gives null.
    """

    def part(pos: int, n: int) -> Column:
        return text.substr(pos, n).cast("int")

    return F.when(
        text.rlike(HOURLY_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)
        ),
    )


def is_hourly_time(text: Column) -> Column:
    """True when the text has the hourly format and is a real date and time."""
    return parse_hourly_time(text).isNotNull()


def lead_days(forecast_date: Column, init_date: Column) -> Column:
    return F.datediff(forecast_date, init_date).cast("int")


def in_daypart(hour: Column, name: str, dayparts=DAYPARTS) -> Column:
    for part, start, end in dayparts:
        if part == name:
            return (hour >= start) & (hour < end)
    raise ValueError(f"unknown daypart {name!r}")

"""Submission-time parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.schema import SUBMITTED_AT_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Regular expression equivalent of ``M/d/yyyy H:mm``: 1-2 digit month, day and hour, 4-digit year, 2-digit minutes.
_SUBMITTED_AT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def try_parse_submitted_at(col: Column | str, fmt: str = SUBMITTED_AT_FORMAT) -> Column:
    """Text to ``timestamp_ntz``; null when the text is null or not a valid ``M/d/yyyy H:mm`` time.

    The fields are taken apart with a regular expression and rebuilt with
    ``try_make_timestamp_ntz``, which also rejects impossible dates such as 2/30.  No
    session time zone is involved, so a wall-clock time inside a daylight-saving gap
    keeps its value.  Other layouts go through Spark's datetime parser.
    """
    text = _col(col)
    if fmt != SUBMITTED_AT_FORMAT:
        return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    part = [F.regexp_extract(text, _SUBMITTED_AT_PATTERN, i).try_cast("int") for i in range(1, 6)]
    rebuilt = F.call_function("try_make_timestamp_ntz", part[2], part[0], part[1], part[3], part[4], F.lit(0))
    return F.when(text.rlike(_SUBMITTED_AT_PATTERN), rebuilt)


def parse_submitted_at(col: Column | str, fmt: str = SUBMITTED_AT_FORMAT) -> Column:
    """Text to ``timestamp_ntz``; null stays null and text that does not parse fails the job.

    The failure is explicit (``raise_error``), so it does not depend on the session's ANSI setting.
    """
    text = _col(col)
    parsed = try_parse_submitted_at(text, fmt)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable submission time: "), text))).otherwise(parsed)


def day_name_of(ts: Column | str) -> Column:
    """Full English weekday name (``Monday`` .. ``Sunday``); null for a null time."""
    return F.date_format(_col(ts), "EEEE")


def season_of(ts: Column | str, default: str = "Winter") -> Column:
    """Meteorological season by month: 3-5 Spring, 6-8 Summer, 9-11 Autumn, anything else ``default``.

    A null time falls in the catch-all branch, as the reports expect.
    """
    month = F.month(_col(ts))
    return (
        F.when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .when(month.isin(9, 10, 11), F.lit("Autumn"))
        .otherwise(F.lit(default))
    )

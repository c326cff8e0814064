"""Data dates and extract windows.

A load is named by its data date ``yyyyMMdd``.  Its window ends at midnight of
that date and begins N calendar months (day clamped to the month's end, as
``add_months`` does) or N days earlier; one month when neither is set.  The
bounds are job parameters, computed once on the driver and used as literals
so that Spark folds them and pushes the filter into the scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE8 = re.compile(r"^\d{8}$")


def parse_data_date(text: str | int) -> dt.date:
    """Read ``yyyyMMdd`` (or ``yyyy-MM-dd``) as a date; anything else is an error."""
    text = str(text).strip()
    if _DATE8.match(text):
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    if re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        return dt.date.fromisoformat(text)
    raise ValueError(f"not a data date (yyyyMMdd): {text!r}")


def date_key(day: dt.date) -> str:
    """A date as ``yyyyMMdd``."""
    return day.strftime("%Y%m%d")


def minus_months(day: dt.date, months: int) -> dt.date:
    """Calendar months back, clamping the day to the target month's end."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def window_bounds(data_date: str | dt.date, months: int | None = None,
                  days: int | None = None) -> tuple[dt.date, dt.date]:
    """(begin, end) of the window ending at ``data_date``.

    Both set is an error; neither means one month.
    """
    end = data_date if isinstance(data_date, dt.date) else parse_data_date(data_date)
    if months is not None and days is not None:
        raise ValueError("set months or days, not both")
    if days is not None:
        if days <= 0:
            raise ValueError("days must be positive")
        return end - dt.timedelta(days=days), end
    months = 1 if months is None else months
    if months <= 0:
        raise ValueError("months must be positive")
    return minus_months(end, months), end


def month_starts(first: str, last: str) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` (yyyyMMdd), inclusive."""
    day = parse_data_date(first).replace(day=1)
    stop = parse_data_date(last)
    out = []
    while day <= stop:
        out.append(day)
        day = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz``.

    Made from text, because a Python datetime would be read in the driver's
    time zone.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def epoch_millis(day: dt.date) -> int:
    """Midnight UTC of ``day`` in epoch milliseconds."""
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def normalise_date_text(col: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyyMMdd`` text as ``yyyyMMdd``."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.regexp_replace(trimmed, "-", "")) \
        .otherwise(trimmed)

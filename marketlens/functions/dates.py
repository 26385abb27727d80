"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.numeric import col_of


def month_name(d: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(col_of(d), "MMMM")


def add_rounded_days(start: str | Column, days: str | Column) -> Column:
    """``start`` plus ``days`` rounded to whole days, halves to even; null if days is null."""
    return F.date_add(col_of(start), F.bround(col_of(days), 0).cast("int"))


def event_time(date_col: str | Column = "date", time_col: str | Column = "time") -> Column:
    """A ``YYYY-MM-DD`` date string and ``HH:MM:SS`` time string as one local timestamp."""
    return F.to_timestamp_ntz(F.concat_ws(" ", col_of(date_col), col_of(time_col)))


def event_date(date_col: str | Column = "date") -> Column:
    """A ``YYYY-MM-DD`` string as a date."""
    return F.to_date(col_of(date_col))


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of ``d``."""
    return F.trunc(col_of(d), "month")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
    return F.floor(micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("long")

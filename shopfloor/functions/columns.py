"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store's simple email rule: ASCII letters or digits, '@', ASCII letters
# or digits, '.', ASCII letters, with anything allowed after (no end anchor).
EMAIL_PATTERN = r"^[A-Za-z0-9]+@[A-Za-z0-9]+\.[A-Za-z]+"

# Aisle names (upper case) that hold frozen and chilled goods.
FROZEN_AISLE = "CONGELADOS"
CHILLED_AISLE = "REFRIGERADOS"

# Upper-case job title to the account role and profile it is given.
TITLE_ACCOUNTS = {
    "DIRECTOR": ("R_DIRECTOR", "PROF_DIRECTIVO"),
    "SUPERVISOR": ("R_SUPERVISOR", "PROF_EMPLEADO"),
    "CAJERO-REPONEDOR": ("R_CAJERO", "PROF_EMPLEADO"),
}


def email_ok(col: Column | str) -> Column:
    """True when the value follows the email rule; NULL passes."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(EMAIL_PATTERN)


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ``'YYYY-MM-DD HH:MM:SS'`` or a naive
    datetime. It is cast from text, so the session time zone never shifts
    it (a datetime object would be read as an instant in that zone)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_ts(value: str | dt.datetime) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def on_day(col: Column | str, day: str | dt.date) -> Column:
    """Half-open range test for one calendar day, written so that Parquet
    row-group statistics can prune it (no function around the column)."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime.combine(day, dt.time())
    return (c >= ts_lit(start)) & (c < ts_lit(start + dt.timedelta(days=1)))


def in_year(col: Column | str, year: int) -> Column:
    """``year(col) = year`` written as a range so that it can be pushed down."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(dt.datetime(year, 1, 1))) & (c < ts_lit(dt.datetime(year + 1, 1, 1)))


def money(col: Column) -> Column:
    """Round half up to cents."""
    return col.cast("decimal(12,2)")


def upper_key(col: Column | str) -> Column:
    """Case-insensitive lookup key for identity documents and user names."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def title_role(title_col: Column) -> Column:
    """Role of an account from its upper-cased job title; NULL for others."""
    expr = None
    for title, (role, _) in TITLE_ACCOUNTS.items():
        expr = (F.when(title_col == title, F.lit(role)) if expr is None
                else expr.when(title_col == title, F.lit(role)))
    return expr


def title_profile(title_col: Column) -> Column:
    """Resource profile of an account from its upper-cased job title."""
    expr = None
    for title, (_, profile) in TITLE_ACCOUNTS.items():
        expr = (F.when(title_col == title, F.lit(profile)) if expr is None
                else expr.when(title_col == title, F.lit(profile)))
    return expr

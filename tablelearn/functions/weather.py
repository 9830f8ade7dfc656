"""Cleaning and validity rules for the weather observation columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four features, in the order they are assembled into a vector.
FEATURES = ("temperature", "outlook", "humidity", "windy")
LABEL = "play"
COLUMNS = FEATURES + (LABEL,)

# Allowed clean values of each column.
ALLOWED = {
    "temperature": ("hot", "mild", "cool"),
    "outlook": ("sunny", "overcast", "rain"),
    "humidity": ("high", "normal"),
    "windy": ("false", "true"),
    "play": ("yes", "no"),
}

# The header line the weather files are expected to start with.
EXPECTED_HEADER = "temperature,outlook,humidity,windy,play"


def clean(col: str | Column) -> Column:
    """Trim surrounding spaces and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_valid(name: str, col: str | Column | None = None) -> Column:
    """True when the cleaned value lies in the column's allowed list (false for null)."""
    c = clean(col if col is not None else name)
    return F.coalesce(c.isin(*ALLOWED[name]), F.lit(False))


def all_valid(names=COLUMNS) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & is_valid(n)
    return cond


def first_failure(names=COLUMNS) -> Column:
    """'<column>_null' or '<column>_invalid' for the first failing column, else null."""
    expr = None
    for n in reversed(names):
        branch = (
            F.when(F.col(n).isNull(), F.lit(f"{n}_null"))
            .when(~is_valid(n), F.lit(f"{n}_invalid"))
        )
        expr = branch if expr is None else branch.otherwise(expr)
    return expr


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def week_start(date_col: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date_col, (F.dayofweek(date_col) + 5) % 7)

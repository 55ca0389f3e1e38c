"""Date handling for the enrollment export.

Exports carry dates as text in several layouts, plus junk tokens.  Parsing is
done with Spark's ``try_to_date`` so that bad text becomes null instead of
failing the job under ANSI mode; a timestamp layout keeps only its date part.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in the export, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

# Cell texts that mean "missing" in the export.
NULL_TOKENS = ("", "N/A", "NULL")


def parse_date_text(col: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse date text by the first matching layout; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_to_null(col: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Turn the export's missing-value tokens into null; other text is kept as is."""
    if isinstance(col, str):
        # One SQL expression per column keeps plan building cheap on wide exports.
        name = "`" + col.replace("`", "``") + "`"
        listed = ", ".join(_sql_string(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def validate_month(year: int, month: int) -> None:
    """Reject a month that is not an integer year and month 1-12."""
    if not isinstance(year, int) or not isinstance(month, int):
        raise TypeError("year and month must be integers")
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    if not 1 <= year <= 9999:
        raise ValueError(f"year out of range: {year}")


def validate_month_range(first: tuple[int, int], last: tuple[int, int]) -> None:
    """Reject invalid months and a range whose first month is after its last."""
    validate_month(*first)
    validate_month(*last)
    if tuple(first) > tuple(last):
        raise ValueError(f"first month {first} is after last month {last}")


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last calendar day of a reporting month (both inclusive)."""
    validate_month(year, month)
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def month_index(col: Column | str) -> Column:
    """Months since year 0 of a date column: year * 12 + month - 1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def month_number(year: int, month: int) -> int:
    """Months since year 0 of a calendar month (the driver-side twin of :func:`month_index`)."""
    return year * 12 + month - 1


def month_start_from_index(col: Column | str) -> Column:
    """Inverse of :func:`month_index`: the first day of that month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))

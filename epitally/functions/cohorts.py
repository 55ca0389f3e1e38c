"""The two cohort predicates of a reporting month.

Active: the episode started on or before the month's last day and is open at
month end -- no end date, an end after the month, or an end before its own
start (inverted dates count as open).  Exited: the end date falls inside the
month, whatever the start or reason.  An episode can be in both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active_at(month_end: dt.date | Column, start: str = "start_date", end: str = "end_date") -> Column:
    """True for episodes open at ``month_end``; false (not null) when the start is unknown."""
    s, e, last = F.col(start), F.col(end), F.lit(month_end)
    # coalesce so that a null start gives false rather than null under negation.
    return F.coalesce((s <= last) & (e.isNull() | (e < s) | (e > last)), F.lit(False))


def exited_in(month_start: dt.date, month_end: dt.date, end: str = "end_date") -> Column:
    """True for episodes whose end date lies in the month; false when there is no end."""
    return F.coalesce(F.col(end).between(F.lit(month_start), F.lit(month_end)), F.lit(False))

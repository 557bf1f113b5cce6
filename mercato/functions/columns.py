"""Row filters and calendar expressions used across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that make an order invalid for revenue reporting.
EXCLUDED_STATUSES: tuple[str, ...] = ("canceled", "unavailable")


def is_valid_status(status: Column | str = "order_status",
                    excluded: Sequence[str] = EXCLUDED_STATUSES) -> Column:
    """True for a known status that is not excluded; a NULL status is not valid."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isNotNull() & ~col.isin(*excluded)


def month_start(date: Column | str) -> Column:
    """First day of the month of a date, as a DATE (NULL stays NULL)."""
    col = F.col(date) if isinstance(date, str) else date
    return F.trunc(col, "month")


def month_index(date: Column) -> Column:
    """Months since year 0, so that differences count whole calendar months."""
    return F.year(date) * 12 + F.month(date)


def cents(amount: Column) -> Column:
    """A DECIMAL(_, 2) money amount as an exact integer count of hundredths."""
    return (amount * F.lit(100)).cast("decimal(38,0)")

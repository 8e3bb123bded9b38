"""Date predicates and conversions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_date_range(start: date, end: date) -> Column:
    """Check that ``start <= as_of <= end``. Supports partition and row group pruning."""
    return F.expr(f"as_of >= DATE'{start}' AND as_of <= DATE'{end}'")


def is_month_end() -> Column:
    """Check whether ``as_of`` is the last day of its month."""
    return F.expr("as_of = last_day(as_of)")


def utc_date(timestamp: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")

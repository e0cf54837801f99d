"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

import calendar

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59


def _epoch_day(epoch_col: str) -> str:
    in_range = f"{epoch_col} BETWEEN 0 AND {MAX_EPOCH_SECONDS}"
    return f"CAST(if({in_range}, {epoch_col} div {SECONDS_PER_DAY}, NULL) AS INT)"


def is_valid_timestamp(epoch_col: str = "created_utc") -> Column:
    """Check that the timestamp is in the years 1970 to 9999; others have a null month and week."""
    return expr(f"{epoch_col} BETWEEN 0 AND {MAX_EPOCH_SECONDS}")


def format_month(epoch_col: str = "created_utc") -> Column:
    """Format epoch seconds as ``yyyy-MM``."""
    return expr(
        f"left(CAST(date_from_unix_date({_epoch_day(epoch_col)}) AS STRING), 7)"
    )


def month_number(epoch_col: str = "created_utc") -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    date_expr = f"date_from_unix_date({_epoch_day(epoch_col)})"
    return expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def format_month_number(month_col: str) -> Column:
    """Format a `month_number` as ``yyyy-MM``."""
    return expr(f"concat({month_col} div 12, '-', lpad({month_col} % 12 + 1, 2, '0'))")


def week_start(epoch_col: str = "created_utc") -> Column:
    """Return the Monday of the timestamp's week."""
    date_expr = f"date_from_unix_date({_epoch_day(epoch_col)})"
    return expr(f"date_sub({date_expr}, weekday({date_expr}))")


def month_bounds(year_month: str) -> tuple[int, int]:
    """Return the first and last epoch second of a ``yyyy-MM`` month."""
    year, month = map(int, year_month.split("-"))
    start = calendar.timegm((year, month, 1, 0, 0, 0))
    return start, start + calendar.monthrange(year, month)[1] * SECONDS_PER_DAY - 1

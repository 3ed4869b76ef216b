"""Strict parsing of mixed-format date strings, and calendar helpers. All are independent of time zones."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three date and timestamp formats used by the source systems.
DATE_FORMATS = {
    "iso_date": "yyyy-MM-dd",
    "iso_datetime": "yyyy-MM-dd HH:mm:ss",
    "day_first": "dd/MM/yyyy",
}

_ISO_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?: [0-2]\d:[0-5]\d:[0-5]\d)?+\z"
_DAY_FIRST_PATTERN = r"\A\d\d/\d\d/(?!0000)\d\d\d\d\z"


def parse_datetime(column: str) -> Column:
    """Parse a string column as ``timestamp_ntz``, returning null unless it fully matches one of ``DATE_FORMATS``.

    The format is selected by pattern, so each value is matched and cast once. Trying each format in turn
    would throw and catch a JVM exception on most rows of a mixed-format column.
    """
    return F.expr(f"""
        try_cast(CASE
            WHEN NOT contains({column}, '/') THEN if({column} RLIKE r'{_ISO_PATTERN}', {column}, NULL)
            WHEN {column} RLIKE r'{_DAY_FIRST_PATTERN}'
                THEN concat(substr({column}, 7, 4), '-', substr({column}, 4, 2), '-', substr({column}, 1, 2))
        END AS TIMESTAMP_NTZ)
    """)


def detect_date_format(text: Column, parsed: Column) -> Column:
    """Return the ``DATE_FORMATS`` key used to parse ``text`` into ``parsed``, or ``missing`` or ``unparseable``."""
    return (
        F.when(text.isNull(), "missing")
        .when(parsed.isNull(), "unparseable")
        .when(text.contains("/"), "day_first")
        .when(text.contains(":"), "iso_datetime")
        .otherwise("iso_date")
    )


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp column to a date."""
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return F.trunc(truncate_to_day(column), "month")


def ceil_to_day(column: str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    day = truncate_to_day(column)
    return F.when(
        day.cast("timestamp_ntz") < F.col(column), F.date_add(day, 1)
    ).otherwise(day)


def month_number(column: str) -> Column:
    """Return a sequential month index for month arithmetic and range windows."""
    return F.year(column) * 12 + F.month(column)


def day_literal(day: date) -> Column:
    """Build a date literal from an ISO string, since ``lit`` fails on sentinel dates before the year 1000."""
    return F.expr(f"DATE '{day.isoformat()}'")


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Return whether ``day`` is in ``dates``."""
    return day.isin(*map(day_literal, dates))


def month_label(day: date) -> str:
    """Return the partition value for ``day`` in a table partitioned by ``truncate_to_month``."""
    return day.replace(day=1).isoformat()

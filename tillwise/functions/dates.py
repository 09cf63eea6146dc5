"""Column expressions for dates and timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, to_csv, trunc

EXPORT_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"


def date_literal(day: date | None) -> Column:
    """Return a date literal. Unlike `lit`, this supports years before 1000, e.g. from typos."""
    return lit(day and day.isoformat()).cast("date")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def export_name(local_timestamp: Column) -> Column:
    """The name of a download made at a zoneless time: 'recommendations_20250701_183005.csv'.

    `date_format` would pass through the session's zone and shift times that fall into a
    daylight-saving gap there; the CSV formatter takes the time as it stands.
    """
    timestamp_str = to_csv(
        struct(local_timestamp), {"timestampNTZFormat": EXPORT_TIMESTAMP_FORMAT}
    )
    return concat(lit("recommendations_"), timestamp_str, lit(".csv"))

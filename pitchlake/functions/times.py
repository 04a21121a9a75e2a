"""Date and timestamp helpers. Days, hours and months use UTC regardless of session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    substring,
    timestamp_seconds,
    to_csv,
    unix_micros,
    when,
)

from pitchlake.functions.columns import ColumnOrName, as_column
from pitchlake.functions.text import full_match

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, or return null if invalid. A plain cast would accept '2024-6'."""
    return when(full_match(text, ISO_DATE), text.try_cast("date"))


def periods_since(instant: ColumnOrName, origin: datetime, period: timedelta) -> Column:
    """Count periods from ``origin`` to ``instant``, rounding down; negative before ``origin``."""
    elapsed = unix_micros(instant) - to_microseconds(as_utc(origin) - EPOCH)
    period_micros = lit(to_microseconds(period))
    return call_function("div", elapsed - pmod(elapsed, period_micros), period_micros)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since(instant, EPOCH, timedelta(days=1)).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(periods_since(instant, EPOCH, timedelta(hours=1)) * 3600)


def month_label(date_column: ColumnOrName) -> Column:
    """Format a date as YYYY-MM."""
    return substring(as_column(date_column).cast("string"), 1, 7)


def iso_instant(instant: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS.mmmZ. ``date_format`` has no time zone option."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    return to_csv(struct(instant), options)

"""UTC date arithmetic and ISO-8601 parsing and formatting, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# The common format, with seconds and an offset, which can be cast without normalization.
_FULL_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# A calendar, week or ordinal date, with an optional time (group 3) and then offset (group 5).
_ISO_8601_PATTERN = (
    r"\A\d{4}(?:(-?)\d\d\1\d\d|(-?)W\d\d\2[1-7]|-\d{3})"
    r"(?:[T ](\d\d(?:(:?)\d\d(?:\4\d\d(?:[.,]\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_ORDINAL_DATE_PATTERN = r"\A\d{4}-\d{3}"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or datetime (UTC if it has no offset); return null if invalid.

    A plain cast is too lenient: it parses a bare time as today and a number as a year.
    """
    time_digits = translate(regexp_extract(text, _ISO_8601_PATTERN, 3), ",:", ".")
    time_part = regexp_replace(
        overlay(lit("000000"), time_digits, 1), "^(..)(..)", "T$1:$2:"
    )
    offset = overlay(lit("Z"), regexp_extract(text, _ISO_8601_PATTERN, 5), 1)
    normalized = concat(_extract_calendar_date(text), time_part, offset)
    timestamp_str = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_8601_PATTERN), normalized
    )
    return timestamp_str.try_cast("timestamp_ltz")


def _extract_calendar_date(text: Column) -> Column:
    """Return the ISO-8601 date part as ``YYYY-MM-DD``; null for an invalid week or ordinal day."""
    compact = replace(text, lit("-"))
    year = substring(text, 1, 4)

    def extract_int(start: int, length: int) -> Column:
        return substring(compact, start, length).try_cast("int")

    # January 4 is always in ISO week 1.
    jan_4 = concat(year, lit("-01-04")).try_cast("date")
    week = extract_int(6, 2)
    weekday = extract_int(8, 1)
    week_date = date_add(trunc(jan_4, "week"), DAYS_PER_WEEK * (week - 1) + weekday - 1)
    ordinal_date = date_add(jan_4, extract_int(5, 3) - 4).cast("string")
    return (
        when(
            text.contains("W"),
            when(weekofyear(week_date) == week, week_date.cast("string")),
        )
        .when(
            text.rlike(_ORDINAL_DATE_PATTERN),
            when(ordinal_date.startswith(year), ordinal_date),
        )
        .otherwise(regexp_replace(compact, "^(....)(..)(..).*", "$1-$2-$3"))
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss.ffffff+00:00``, omitting the fraction when it is zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0")))
    return concat(
        translate(datetime_str, " ", "T"), coalesce(fraction, lit("")), lit("+00:00")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / (HOURS_PER_DAY * SECONDS_PER_HOUR))
    return date_from_unix_date(epoch_days.cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return date_sub(day, F.weekday(day))

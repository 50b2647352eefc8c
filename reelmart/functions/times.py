"""Parse the API's date and timestamp strings and normalize them to UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 timestamp components. Year 0000 is a placeholder for "unknown", not a valid date.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_OFFSET = r"Z|[+-]\d{2}(?::?\d{2})?"
_FULL_TIMESTAMP_PATTERN = rf"^{_DATE}T\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?(?:{_OFFSET})\z"
_PARTIAL_TIMESTAMP_PATTERN = (
    rf"^({_DATE})(?:[T ](\d{{2}}:\d{{2}})(:\d{{2}}(?:[.,]\d+)?)?({_OFFSET})?)?\z"
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def written_date(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of ``text``, ignoring any UTC offset; null if invalid."""
    return F.when(text.rlike(f"^{_DATE}"), F.substring(text, 1, 10).try_cast("date"))


def instant(text: Column) -> Column:
    """Parse ISO-8601 ``text`` as a timestamp, or null if invalid. The offset defaults to UTC."""

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(
                F.regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, group), F.lit("")
            ),
            F.lit(default),
        )

    normalized = F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        extract_group(2, "00:00"),
        F.translate(extract_group(3, ":00"), ",", "."),
        extract_group(4, "Z"),
    )
    iso = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_PARTIAL_TIMESTAMP_PATTERN), normalized
    )
    return iso.try_cast("timestamp")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to UTC wall-clock time as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return to_utc_ntz(timestamp).cast("date")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket."""
    return F.timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed time in fractional seconds, unaffected by clock changes such as DST."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")

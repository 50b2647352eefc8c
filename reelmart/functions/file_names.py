"""Build and parse raw file names, ``{label}_{yyyy-MM-ddTHH-mm-ss}.json``, and their paths.

Statistics and engagement payloads contain no video id or timestamp, so the file name serves as
both key and version. A video's latest snapshot is the one whose file name sorts last.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.times import to_utc_ntz, utc_date

# Raw zone naming convention: a video id, then a UTC timestamp before the extension.
_ID = r"[a-z0-9]+"
_TIMESTAMP = r"\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}"


def snapshot_file_name(label: Column, fetched_at: Column) -> Column:
    """Build the raw file name for a payload fetched at ``fetched_at``."""
    timestamp_str = F.substring(to_utc_ntz(fetched_at).cast("string"), 1, 19)
    return F.concat(
        label, F.lit("_"), F.translate(timestamp_str, " :", "T-"), F.lit(".json")
    )


def file_id(name: Column) -> Column:
    """Extract the lowercase alphanumeric id before the timestamp, or ``''`` if there is none."""
    return F.regexp_extract(name, rf"({_ID})_{_TIMESTAMP}\.json", 1)


def file_stamp(name: Column) -> Column:
    """Parse the timestamp in a file name, returning null if it is missing or invalid."""
    timestamp_str = F.regexp_extract(name, rf"_((?!0000){_TIMESTAMP})\.json", 1)
    iso_timestamp = F.overlay(F.overlay(timestamp_str, F.lit(":"), 14), F.lit(":"), 17)
    return F.concat(iso_timestamp, F.lit("Z")).try_cast("timestamp")


def file_date(name: Column) -> Column:
    """Return the UTC date of ``file_stamp``."""
    return utc_date(file_stamp(name))


def is_valid_file_name(name: Column, feed: Column) -> Column:
    """Check whether the entire name matches its feed's naming convention."""
    suffix = rf"_{_TIMESTAMP}\.json\z"
    is_batch_name = name.rlike(f"^{feeds.EVENT_BATCH_LABEL}{suffix}")
    return F.when(feed == feeds.EVENTS, is_batch_name).otherwise(
        name.rlike(f"^{_ID}{suffix}")
    )


def file_name(path: Column) -> Column:
    """Return the basename of a path."""
    return F.substring_index(path, "/", -1)


def extract_top_folder(path: Column) -> Column:
    """Extract the path segment between the first two slashes, or null if there is none."""
    parts = F.split(path, "/", 3)
    return F.when(F.size(parts) == 3, F.get(parts, 1))


def extract_feed(path: Column) -> Column:
    """Extract the feed name for a file directly under ``raw/{feed}/``, or null for other paths."""
    return F.nullif(
        F.regexp_extract(path, rf"^raw/({'|'.join(feeds.ALL_FEEDS)})/[^/]*\z", 1),
        F.lit(""),
    )

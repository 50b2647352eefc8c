"""Extract components from the URL of the page that embeds a video.

These use regular expressions because ``parse_url`` rejects the unescaped characters that are
common in real embed URLs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def site(url: Column) -> Column:
    """Extract the ASCII-lowercased host of an HTTP(S) URL, or null for any other input."""
    host = _regexp_extract_or_null(url, r"^(?i:https?)://([^/:?#]*)")
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_query_parameter(url: Column, name: str) -> Column:
    """Extract the first value of a query parameter without URL-decoding it, or null if absent."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return _regexp_extract_or_null(query, rf"(?:^|&)\Q{name}\E=([^&]*)")


def placement_columns(url: Column) -> list[Column]:
    """Return a video's placement columns: ``site`` and the campaign's ``utm_source``."""
    return [
        site(url).alias("site"),
        extract_query_parameter(url, "utm_source").alias("utm_source"),
    ]

"""Validate and decode captured API responses from the three per-video endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.file_names import snapshot_file_name
from reelmart.functions.payloads import decode, is_snapshot
from reelmart.operators.frames import with_column_no_pushdown
from reelmart.schemas import RECORD_FIELDS

# Deduplication key: rows that match on these columns are duplicate log entries for one response.
RESPONSE_KEY = ("run_id", "feed", "media_id", "fetched_at")


def is_accepted() -> Column:
    """Return whether a response has status 200 and a non-empty JSON object body. Never null."""
    return F.col("status").eqNullSafe(feeds.HTTP_OK) & is_snapshot(F.col("body"))


def expand_requests(runs: DataFrame) -> DataFrame:
    """Expand each run into three requests per entry of its comma-separated ``media_ids``.

    Entries are used verbatim, including blanks and duplicates, to match the poller.
    """
    entries = runs.select(
        "run_id", F.posexplode(F.split("media_ids", ",")).alias("entry_pos", "media_id")
    )
    requests = [
        F.struct(
            F.lit(feed).alias("feed"),
            "media_id",
            F.format_string(path, "media_id").alias("path"),
        )
        for feed, path in feeds.ENDPOINTS.items()
    ]
    return entries.select("run_id", "entry_pos", F.inline(F.array(*requests)))


def judge_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add an ``accepted`` flag. No-op if the column already exists.

    Validating the body is the expensive step, so a job that needs several views of the responses
    should materialize this result and pass it to the functions below.
    """
    if "accepted" in responses.columns:
        return responses
    return with_column_no_pushdown(
        responses.dropDuplicates(list(RESPONSE_KEY)), "accepted", is_accepted()
    )


def get_accepted_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated accepted responses with their landing file name as ``source_file``."""
    accepted = (
        judge_responses(responses).filter("accepted").select(*RESPONSE_KEY, "body")
    )
    return accepted.withColumn(
        "source_file", snapshot_file_name(F.col("media_id"), F.col("fetched_at"))
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated rejected responses with their ``status`` and reason (``outcome``)."""
    outcome = F.when(F.col("status") == feeds.HTTP_OK, "bad_body").otherwise(
        "bad_status"
    )
    rejected = judge_responses(responses).filter(~F.col("accepted"))
    return rejected.select(*RESPONSE_KEY, "status", "body", outcome.alias("outcome"))


def decode_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Decode one feed's accepted responses into columns using the feed schema."""
    accepted = get_accepted_responses(responses.filter(F.col("feed") == feed))
    decoded = with_column_no_pushdown(
        accepted, "record", decode(F.col("body"), RECORD_FIELDS[feed])
    )
    return decoded.select("run_id", "media_id", "fetched_at", "source_file", "record.*")


def response_verdicts(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses with ``status`` and the ``accepted`` flag, without the body."""
    accepted = F.col("accepted") if "accepted" in responses.columns else is_accepted()
    return responses.select(
        *RESPONSE_KEY, "status", accepted.alias("accepted")
    ).distinct()

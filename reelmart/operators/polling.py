"""Poller run metrics: request counts, request outcomes and API error rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.times import time_bucket_start
from reelmart.operators.pages import get_saved_pages
from reelmart.operators.responses import (
    RESPONSE_KEY,
    expand_requests,
    response_verdicts,
)


def run_log(
    runs: DataFrame,
    responses: DataFrame,
    pages: DataFrame,
    event_limit: int | None = feeds.EVENT_LIMIT,
) -> DataFrame:
    """Count expected requests, saved and rejected responses, and saved events per run."""
    response_counts = (
        response_verdicts(responses)
        .groupBy("run_id")
        .agg(
            F.count_if("accepted").alias("saved"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
    )
    events_saved = F.sum("saved").alias("events_saved")
    event_counts = (
        get_saved_pages(pages, event_limit).groupBy("run_id").agg(events_saved)
    )
    request_count = F.size(F.split("media_ids", ",")).cast("long") * len(
        feeds.MEDIA_FEEDS
    )
    return (
        runs.select("run_id", "started_at", request_count.alias("requested"))
        .join(response_counts, "run_id", "left")
        .join(event_counts, "run_id", "left")
        .fillna(0, ["saved", "rejected", "events_saved"])
    )


def request_outcomes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the attempt count, last status and ``outcome`` of each distinct request per run."""
    request_keys = ["run_id", "media_id", "feed"]
    attempt_summary = (
        response_verdicts(responses)
        .groupBy(*request_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status", "fetched_at").alias("last_status"),
            F.bool_or("accepted").alias("saved"),
        )
    )
    outcome = (
        F.when(F.col("saved"), "saved")
        .when(~F.col("saved"), "failed")
        .otherwise("unanswered")
    )
    return (
        expand_requests(runs)
        .select(*request_keys)
        .distinct()
        .join(attempt_summary, request_keys, "left")
        .select(
            *request_keys,
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_status",
            outcome.alias("outcome"),
        )
    )


def error_rates(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute request counts and error rates per feed and UTC hour, based only on HTTP status."""
    media_requests = responses.select(*RESPONSE_KEY, "status").distinct()
    page_requests = pages.select("run_id", "page", "fetched_at", "status").distinct()
    requests = media_requests.unionByName(
        page_requests.withColumn("feed", F.lit(feeds.EVENTS)), allowMissingColumns=True
    )

    status = F.col("status")
    status_conditions = {
        "succeeded": status == feeds.HTTP_OK,
        "rate_limited": status == feeds.HTTP_TOO_MANY_REQUESTS,
        "server_errors": status.between(500, 599),
        "timeouts": status.isNull(),
    }
    hourly_counts = requests.groupBy(
        "feed", time_bucket_start(F.col("fetched_at"), 3600).alias("hour")
    ).agg(
        F.count("*").alias("requests"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        ),
    )
    return hourly_counts.withColumns(
        {
            "other_errors": F.col("requests")
            - sum(F.col(name) for name in status_conditions),
            "error_rate": (F.col("requests") - F.col("succeeded")) / F.col("requests"),
        }
    )

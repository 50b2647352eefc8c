"""Validate captured pages of the event feed and extract their events.

A page is *good* if it has status 200 and a non-empty JSON array of objects. The poller reads pages
1, 2, 3... and stops at the first missing or bad page, so only the pages before it are *valid*.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.file_names import snapshot_file_name
from reelmart.functions.measures import total
from reelmart.functions.payloads import parse_batch_elements, batch_size, decode
from reelmart.operators.keyed import with_running_totals
from reelmart.schemas import EVENT_FIELDS

_PAGES_PER_BLOCK = 10_000


def judge_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and add an ``events`` count, null for failed requests or malformed bodies.

    Input that already has the count is returned as is, so a job can parse each body only once.
    """
    if "events" in pages.columns:
        return pages
    return pages.dropDuplicates(["run_id", "page"]).withColumn(
        "events", _event_count(pages)
    )


def page_ledger(pages: DataFrame) -> DataFrame:
    """Return one row of pagination metadata per page, without the body.

    ``counts`` indicates whether the poller used the page, and ``events_before`` is its event offset
    in the run. ``stop_reason`` is set on the page where polling stopped, if that page was captured.
    """
    is_http_ok = F.col("status").eqNullSafe(feeds.HTTP_OK)
    page_sizes = pages.filter(F.col("page") >= 1).select(
        "run_id", "page", "status", _event_count(pages).alias("events")
    )
    event_count = F.coalesce("events", F.lit(0))
    is_good = event_count > 0
    running_totals = with_running_totals(
        page_sizes.distinct(),
        ["run_id"],
        order=["page"],
        block=F.floor(F.col("page") / _PAGES_PER_BLOCK),
        good_so_far=is_good.cast("long"),
        events_so_far=event_count.cast("long"),
    )
    # The poller reaches page n if and only if n - 1 good pages precede it.
    is_reached = F.col("good_so_far") - is_good.cast("long") == F.col("page") - 1
    stop_reason = (
        F.when(~is_http_ok, "failed_page")
        .when(F.col("events") == 0, "empty_page")
        .otherwise("bad_body")
    )
    return running_totals.select(
        "run_id",
        "page",
        "events",
        (F.col("events_so_far") - event_count).alias("events_before"),
        (is_reached & is_good).alias("counts"),
        F.when(is_reached & ~is_good, stop_reason).alias("stop_reason"),
    )


def get_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated valid pages with ``events``, ``events_before`` and ``body``."""
    valid_pages = (
        page_ledger(pages)
        .filter("counts")
        .select("run_id", "page", "events", "events_before")
    )
    bodies = pages.filter(F.col("status") == feeds.HTTP_OK).select(
        "run_id", "page", "body"
    )
    return valid_pages.join(
        bodies.dropDuplicates(["run_id", "page"]), ["run_id", "page"]
    )


def get_saved_pages(
    pages: DataFrame, event_limit: int | None = feeds.EVENT_LIMIT
) -> DataFrame:
    """Return the valid pages that contribute to each run's batch, with their ``saved`` event count.

    Every valid page has at least one event, so page numbers above ``event_limit`` are never needed.
    This bounds the rows per run, so a single window can compute their offsets.
    """
    if event_limit is None:
        return get_valid_pages(pages).withColumn("saved", F.col("events"))
    if event_limit < 1:
        raise ValueError("event_limit must be at least 1")
    page = F.col("page")
    event_count = F.col("events")
    offset = F.col("events_before")
    good_pages = judge_pages(pages.filter(page.between(1, event_limit))).filter(
        event_count > 0
    )
    window = Window.partitionBy("run_id").orderBy("page")
    pages_with_offsets = good_pages.select(
        "run_id",
        "page",
        "events",
        (F.sum(event_count).over(window) - event_count).alias("events_before"),
        "body",
        (F.row_number().over(window) == page).alias("counts"),
    )
    batch_pages = pages_with_offsets.filter(
        F.col("counts") & (offset < event_limit)
    ).drop("counts")
    return batch_pages.withColumn(
        "saved", F.least(event_count, event_limit - offset).cast("int")
    )


def explode_page_events(pages: DataFrame) -> DataFrame:
    """Explode valid pages into events, each with ``pos`` in its page and ``seq`` in its run."""
    elements = F.posexplode(decode(F.col("body"), f"array<struct<{EVENT_FIELDS}>>"))
    exploded = get_valid_pages(pages).select(
        "run_id", "page", "events_before", elements.alias("pos", "event")
    )
    seq = F.col("events_before") + F.col("pos") + 1
    return exploded.select("run_id", "page", "pos", seq.alias("seq"), "event.*")


def build_event_batches(
    pages: DataFrame, event_limit: int | None = feeds.EVENT_LIMIT
) -> DataFrame:
    """Build an ordered JSON array of the first ``event_limit`` events for each run that has events.

    Events keep all fields, including unknown ones. The file name uses the time of the run's last
    response, and ``captured_pages`` is its response count. Without a limit, a batch contains all
    events of its run, which must then fit in a single column value.
    """
    elements = F.slice(parse_batch_elements(F.col("body")), 1, F.col("saved"))
    sorted_pages = F.array_sort(
        F.collect_list(F.struct("page", elements.alias("elements")))
    )
    body = _json_array(F.flatten(sorted_pages["elements"]))
    checked_pages = judge_pages(pages)
    bodies = (
        get_saved_pages(checked_pages, event_limit)
        .groupBy("run_id")
        .agg(body.alias("body"))
    )
    run_stats = checked_pages.groupBy("run_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.count("page").alias("captured_pages")
    )
    return bodies.join(run_stats, "run_id").withColumns(
        {
            "feed": F.lit(feeds.EVENTS),
            "source_file": snapshot_file_name(
                F.lit(feeds.EVENT_BATCH_LABEL), F.col("fetched_at")
            ),
        }
    )


def run_event_counts(
    runs: DataFrame, pages: DataFrame, event_limit: int | None = feeds.EVENT_LIMIT
) -> DataFrame:
    """Count fetched, saved and discarded events per run in either table, with its stop reason."""
    run_ids = runs.select("run_id").union(pages.select("run_id"))
    run_stats = (
        page_ledger(pages)
        .unionByName(run_ids, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.count_if("counts").alias("good_pages"),
            total(F.when(F.col("counts"), F.col("events"))).alias("events_fetched"),
            F.max("stop_reason").alias("stop_reason"),
        )
    )
    fetched = F.col("events_fetched")
    limit = F.lit(event_limit).cast("long")
    saved = F.least(fetched, limit)
    return run_stats.select(
        "run_id",
        "good_pages",
        "events_fetched",
        saved.alias("events_saved"),
        (fetched - saved).alias("events_discarded"),
        F.when(fetched >= limit, "limit")
        .otherwise(F.coalesce("stop_reason", F.lit("missing_page")))
        .alias("stop_reason"),
    )


def _event_count(pages: DataFrame) -> Column:
    if "events" in pages.columns:
        return F.col("events")
    return F.when(F.col("status") == feeds.HTTP_OK, batch_size(F.col("body")))


def _json_array(elements: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))

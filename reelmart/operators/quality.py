"""Data quality checks for the star schema and profiling of polled data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.file_names import file_stamp
from reelmart.functions.measures import sum_columns, total
from reelmart.functions.times import (
    SECONDS_PER_WEEK,
    seconds_between,
    time_bucket,
    utc_date,
)
from reelmart.operators.events import with_time
from reelmart.operators.facts import FACT_GRAIN
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.operators.keyed import join_lookup, with_lag
from reelmart.operators.snapshots import parse_snapshot_names, with_media_id
from reelmart.scratch import materialize

EVENT_TEXT_FIELDS = (
    "event_key",
    "media_id",
    "visitor_key",
    "received_at",
    "ip",
    "country",
    "embed_url",
)

_DIMENSION_KEYS = ("media_id", "visitor_id")
_REFERENCE_COLUMNS = ["dimension", "key"]


def star_checks(
    media: DataFrame, visitors: DataFrame, fact: DataFrame, events: DataFrame
) -> DataFrame:
    """Count ``violations`` for ten checks on grain, null keys, orphans, range and play counts."""
    return aggregate_checks(
        media, visitors, date_findings(media, visitors, fact), event_tallies(events)
    )


def date_findings(media: DataFrame, visitors: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the fact table metrics that the checks need for each ``date``.

    For each ``dimension`` (named after its key column), sum ``rows``, ``repeats`` and ``plays``
    separately for each orphan ``key``, for the null key (``is_null``), and for all valid keys
    combined. Orphan keys are retained because the dimension row may arrive late.

    Duplicate rows and orphan visitors are detected first, each from a single column. A valid fact
    table has neither, so it can be pre-aggregated by video and date within each partition.
    """
    fact_rows = fact.select(*FACT_GRAIN, F.col("play_count").alias("plays"))
    anomalies = materialize(
        union_all(
            [
                _find_duplicate_hashes(fact_rows),
                _find_orphan_visitors(fact_rows, visitors),
            ]
        )
    )
    duplicate_hashes = filter_not_null(anomalies, "hash").select("hash")
    metrics = fact_rows.withColumns(
        {"rows": F.lit(1), "repeats": F.lit(0).cast("long")}
    )
    if not duplicate_hashes.isEmpty():
        metrics = union_all([metrics, _count_duplicates(fact_rows, duplicate_hashes)])

    orphan_visitors = anomalies.select(
        "visitor_id", F.col("visitor_id").alias("orphan")
    )
    per_video = (
        join_lookup(metrics, orphan_visitors, ["visitor_id"])
        .groupBy(
            "date", "media_id", "orphan", F.isnull("visitor_id").alias("is_nameless")
        )
        .agg(*sum_columns("rows", "repeats", "plays"))
    )
    media_keys = media.select("media_id", F.lit(True).alias("is_known")).distinct()
    foreign_key_checks = [
        (
            "media_id",
            F.when(F.isnull("is_known"), F.col("media_id")),
            F.isnull("media_id"),
        ),
        ("visitor_id", F.col("orphan"), F.col("is_nameless")),
    ]
    check_structs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            key.alias("key"),
            is_null.alias("is_null"),
        )
        for dimension, key, is_null in foreign_key_checks
    ]
    return (
        join_lookup(per_video, media_keys, ["media_id"])
        .select("*", F.inline(F.array(*check_structs)))
        .groupBy("date", *_REFERENCE_COLUMNS, "is_null")
        .agg(*sum_columns("rows", "repeats", "plays"))
    )


def _grain_hash() -> Column:
    # xxhash64 skips nulls, so include null flags to encode their positions.
    return F.xxhash64(*FACT_GRAIN, *map(F.isnull, FACT_GRAIN))


def _find_duplicate_hashes(fact: DataFrame) -> DataFrame:
    """Return each grain ``hash`` shared by multiple rows, due to duplicates or hash collisions."""
    counts = fact.groupBy(_grain_hash().alias("hash")).count()
    return counts.filter(F.col("count") > 1).select("hash")


def _count_duplicates(fact: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the exact duplicate count (``repeats``) per grain key for rows matching ``hashes``."""
    candidates = join_lookup(
        fact.withColumn("hash", _grain_hash()), hashes, ["hash"], "semi"
    )
    return candidates.groupBy(*FACT_GRAIN).agg((F.count("*") - 1).alias("repeats"))


def _find_orphan_visitors(fact: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return each ``visitor_id`` in the fact table that is missing from the visitor dimension."""
    tagged_keys = [
        filter_not_null(df, "visitor_id").select(
            "visitor_id", F.lit(is_known).alias("is_known")
        )
        for df, is_known in ((fact, False), (visitors, True))
    ]
    per_key = (
        union_all(tagged_keys)
        .groupBy("visitor_id")
        .agg(F.max("is_known").alias("is_known"))
    )
    return per_key.filter(~F.col("is_known")).select("visitor_id")


def event_tallies(events: DataFrame, *group_cols: Column) -> DataFrame:
    """Count all ``events`` and those with ``percent_viewed`` outside 0..1 (``out_of_range``)."""
    out_of_range = F.count_if(~F.col("percent_viewed").between(0, 1)).alias(
        "out_of_range"
    )
    return events.groupBy(*group_cols).agg(F.count("*").alias("events"), out_of_range)


def aggregate_checks(
    media: DataFrame,
    visitors: DataFrame,
    fact_metrics: DataFrame,
    event_counts: DataFrame,
) -> DataFrame:
    """Compute ``star_checks`` from the dimensions, ``date_findings`` and ``event_tallies``."""
    is_media = F.col("dimension") == "media_id"
    is_null = F.col("is_null")
    row_count = F.col("rows")
    dimension_keys = [
        dimension.select(F.lit(key), key, F.lit(1)).toDF(*_REFERENCE_COLUMNS, "copies")
        for dimension, key in zip((media, visitors), _DIMENSION_KEYS)
    ]
    orphans = filter_not_null(fact_metrics, "key").select(
        *_REFERENCE_COLUMNS, row_count.alias("orphans")
    )
    per_key = (
        union_all([*dimension_keys, orphans])
        .groupBy(*_REFERENCE_COLUMNS)
        .agg(*sum_columns("copies", "orphans"))
    )
    duplicate_count = F.col("copies") - 1
    orphan_count = F.when(F.isnull("copies"), F.col("orphans"))
    check_exprs = {
        "duplicate_media": F.when(is_media, duplicate_count),
        "duplicate_visitor": F.when(~is_media, duplicate_count),
        # The metrics cover the fact table once per dimension; use only one to avoid double counting.
        "duplicate_fact": F.when(is_media, F.col("repeats")),
        "null_media": F.when(is_media & is_null, row_count),
        "null_visitor": F.when(~is_media & is_null, row_count),
        "null_date": F.when(is_media & F.isnull("date"), row_count),
        "orphan_media": F.when(is_media, orphan_count),
        "orphan_visitor": F.when(~is_media, orphan_count),
        "share_out_of_range": F.col("out_of_range"),
        # Negate event counts so that the sum is the difference between fact plays and events.
        "play_count_gap": F.when(is_media, F.col("plays")).otherwise(-F.col("events")),
    }
    check_inputs = union_all([per_key, fact_metrics, event_counts])
    totals = check_inputs.agg(
        *(F.abs(total(expr)).alias(name) for name, expr in check_exprs.items())
    )
    return totals.unpivot([], list(check_exprs), "check_name", "violations")


def orphan_media(events: DataFrame, metadata: DataFrame, stats: DataFrame) -> DataFrame:
    """Return watched videos missing from the media dimension, with the first matching ``reason``."""
    watched_media = (
        filter_not_null(events, "media_id")
        .groupBy("media_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("visitor_key").alias("unique_viewers"),
        )
    )
    asset_flags = metadata.groupBy(F.col("hashed_id").alias("media_id")).agg(
        (F.count_if(F.size("assets") > 0) > 0).alias("has_assets")
    )
    stats_flags = (
        with_media_id(stats)
        .select("media_id", F.lit(True).alias("has_stats"))
        .distinct()
    )
    reason = (
        F.when(F.col("has_assets").isNull(), "no_metadata")
        .when(~F.col("has_assets"), "no_assets")
        .when(F.col("has_stats").isNull(), "no_stats")
    )
    joined = watched_media.join(asset_flags, "media_id", "left").join(
        stats_flags, "media_id", "left"
    )
    orphans = filter_not_null(joined.withColumn("reason", reason), "reason")
    return orphans.select("media_id", "reason", "plays", "unique_viewers")


def snapshot_freshness(
    snapshots: dict[str, DataFrame], audit_date: date, max_age_days: int = 7
) -> DataFrame:
    """Report polling frequency and staleness per feed for every video that appears in any feed."""
    poll_times = union_all(
        [
            parse_snapshot_names(df).select(
                "media_id", F.lit(feed).alias("feed"), "stamp"
            )
            for feed, df in snapshots.items()
        ]
    )
    polled_at = F.col("stamp")
    polls = with_lag(
        poll_times.groupBy("media_id", "feed", "stamp").agg(
            F.count("*").alias("files")
        ),
        ["media_id", "feed"],
        order=["stamp"],
        block=time_bucket(polled_at, SECONDS_PER_WEEK),
        previous=polled_at,
    )
    # Files with the same timestamp were aggregated into one row; the gap between them is 0 seconds.
    seconds_since_previous = F.unix_seconds(polled_at) - F.unix_seconds("previous")
    gap_seconds = F.coalesce(seconds_since_previous, F.when(F.col("files") > 1, 0))

    def summarize_feed(feed: str) -> Column:
        def filter_to_feed(value: Column) -> Column:
            return F.when(F.col("feed") == feed, value)

        return F.struct(
            F.lit(feed).alias("feed"),
            total(filter_to_feed(F.col("files"))).alias("snapshots"),
            F.max(filter_to_feed(polled_at)).alias("last_stamp"),
            F.max(filter_to_feed(gap_seconds)).alias("longest_gap_seconds"),
        )

    per_video = polls.groupBy("media_id").agg(
        F.array(*map(summarize_feed, snapshots)).alias("audits")
    )
    is_stale = utc_date(F.col("last_stamp")) < audit_date - timedelta(days=max_age_days)
    freshness = per_video.select("media_id", F.inline("audits"))
    return freshness.withColumn("is_stale", F.coalesce(is_stale, F.lit(True)))


def profile_fields(
    df: DataFrame, fields: Sequence[str] = EVENT_TEXT_FIELDS
) -> DataFrame:
    """Profile each text field: null, empty and exact distinct counts, maximum length and mode."""
    frequencies = (
        df.unpivot([], list(fields), "field", "value").groupBy("field", "value").count()
    )
    # Zero-weight placeholder rows keep every field in the profile when the input is empty.
    all_fields = df.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("field")
    )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        union_all([frequencies, all_fields])
        .groupBy("field")
        .agg(
            total(count).alias("total_rows"),
            total(F.when(value.isNull(), count)).alias("null_rows"),
            total(F.when(value == "", count)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_rows"),
        )
    )


def poll_overlap(events: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Count landed files and total, new, duplicate and late-arriving rows per poll date."""
    polled_at = file_stamp(F.col("source_file"))
    is_late = seconds_between(F.col("time"), polled_at) > late_after_hours * 3600
    per_file = (
        with_time(events)
        .groupBy("source_file")
        .agg(
            F.lit(1).alias("files"),
            F.count("*").alias("landed_rows"),
            F.count_if(F.isnull("event_key")).alias("new_events"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    daily_counts = (
        union_all([per_file, _count_new_events(events)])
        .groupBy(utc_date(polled_at).alias("poll_date"))
        .agg(*sum_columns("files", "landed_rows", "new_events", "late_rows"))
    )
    duplicate_count = (F.col("landed_rows") - F.col("new_events")).alias("repeat_rows")
    return daily_counts.select(
        "poll_date", "files", "landed_rows", "new_events", duplicate_count, "late_rows"
    )


def poll_gaps(events: DataFrame, event_limit: int = feeds.EVENT_LIMIT) -> DataFrame:
    """Count previously ingested events in each event file and flag likely ingestion gaps.

    A poll reads events newest first. If it hits its limit before reaching a previously ingested
    event, the events in between may never be fetched.
    """
    per_file = events.groupBy("source_file").agg(
        F.count("*").alias("events"), F.count_distinct("event_key").alias("keys")
    )
    overlap_count = F.col("keys") - F.coalesce("new_events", F.lit(0))
    return per_file.join(_count_new_events(events), "source_file", "left").select(
        "source_file",
        file_stamp(F.col("source_file")).alias("polled_at"),
        "events",
        overlap_count.alias("known_events"),
        ((F.col("events") >= event_limit) & (overlap_count == 0)).alias("likely_gap"),
    )


def _count_new_events(events: DataFrame) -> DataFrame:
    """Count the event keys first seen in each file (``new_events``), in file name order."""
    first_occurrences = (
        filter_not_null(events, "event_key")
        .groupBy("event_key")
        .agg(F.min("source_file").alias("source_file"))
    )
    return first_occurrences.groupBy("source_file").agg(
        F.count("*").alias("new_events")
    )


def play_count_coverage(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Reconcile each video's events with its API play count delta from first to last snapshot."""
    snapshot = F.struct("stamp", "source_file", "play_count")
    periods = (
        filter_not_null(parse_snapshot_names(stats), "play_count")
        .groupBy("media_id")
        .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
        .select(
            "media_id",
            F.col("first.stamp").alias("from_stamp"),
            F.col("last.stamp").alias("to_stamp"),
            F.try_subtract("last.play_count", "first.play_count").alias("api_plays"),
        )
        .filter(F.col("from_stamp") < F.col("to_stamp"))
    )
    event_counts = (
        with_time(events, "media_id", "time")
        .groupBy("media_id", "event_key", "time")
        .count()
    )
    null_key_count = total(F.when(F.isnull("event_key"), F.col("count")))
    event_plays = (
        join_lookup(event_counts, periods, ["media_id"], "inner")
        .filter(
            (F.col("time") > F.col("from_stamp")) & (F.col("time") <= F.col("to_stamp"))
        )
        .groupBy("media_id")
        .agg((F.count_distinct("event_key") + null_key_count).alias("event_plays"))
    )
    reconciliation = periods.join(event_plays, "media_id", "left").fillna(
        0, ["event_plays"]
    )
    api_plays = F.col("api_plays")
    return reconciliation.withColumn(
        "coverage", F.when(api_plays > 0, F.col("event_plays") / api_plays)
    )

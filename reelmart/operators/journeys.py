"""Visitor journeys: sessionization and transitions between videos.

No step sorts all of a visitor's events in one task. Events are bucketed into time slots first, and
each window processes either the views in one slot or one aggregated row per slot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.times import seconds_between, time_bucket
from reelmart.operators.events import with_time
from reelmart.operators.keyed import join_lookup

# Maximum inactivity gap within a session, and between the two videos of a transition.
SESSION_GAP_SECONDS = 30 * 60

_GAPS_PER_MOVE_SLOT = 8


def build_session_fragments(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate events per visitor and ``gap_seconds`` slot. A slot never spans two sessions."""
    return (
        _with_time_slot(events, gap_seconds)
        .groupBy("visitor_id", "slot")
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("plays"),
            F.max("percent_viewed").alias("max_percent_viewed"),
        )
    )


def number_sessions(
    pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Assign a ``session_number`` to each session fragment. Fragments may overlap."""
    window = Window.partitionBy("visitor_id").orderBy("session_start", "session_end")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        seconds_between(max_prior_end, F.col("session_start")) <= gap_seconds
    )
    flagged = pieces.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
    session_number = F.sum("opens").over(window).cast("int")
    return flagged.withColumn("session_number", session_number).drop("opens")


def fold_sessions(
    pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge session fragments or existing sessions that are at most ``gap_seconds`` apart."""
    return (
        number_sessions(pieces, gap_seconds)
        .groupBy("visitor_id", "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("plays").alias("plays"),
            F.max("max_percent_viewed").alias("max_percent_viewed"),
        )
        .drop("session_number")
    )


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return each visitor's numbered sessions with play and video counts and entry/exit videos."""
    slot_views = (
        _with_time_slot(events, gap_seconds)
        .groupBy("visitor_id", "slot", "media_id")
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("plays"),
        )
    )
    numbered_fragments = number_sessions(
        build_session_fragments(events, gap_seconds), gap_seconds
    )
    per_video = (
        join_lookup(
            slot_views,
            numbered_fragments.select("visitor_id", "slot", "session_number"),
            ["visitor_id", "slot"],
            "inner",
        )
        .groupBy("visitor_id", "session_number", "media_id")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("plays").alias("plays"),
        )
    )

    def video_sort_key(time_col: str) -> Column:
        return F.when(F.col("media_id").isNotNull(), F.struct(time_col, "media_id"))

    return per_video.groupBy("visitor_id", "session_number").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("plays").alias("plays"),
        F.count("media_id").alias("videos"),
        F.min(video_sort_key("first"))["media_id"].alias("entry_media"),
        F.max(video_sort_key("last"))["media_id"].alias("exit_media"),
    )


def moves(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return ``(visitor_key, from_media, to_media)`` for each transition within ``gap_seconds``.

    Views are ordered within slots of a few hours. A view within ``gap_seconds`` of its slot's end
    is replicated into the next slot, since it may directly precede the first view there.
    """
    view_cols = ("visitor_key", "time", "media_id")
    slot_seconds = gap_seconds * _GAPS_PER_MOVE_SLOT
    event_slot = time_bucket(F.col("time"), slot_seconds)
    last_slot = F.floor((F.unix_seconds("time") + gap_seconds) / slot_seconds)
    window = Window.partitionBy("visitor_key", "slot").orderBy("time", "media_id")
    return (
        with_time(events, *view_cols)
        .select(*view_cols)
        .distinct()
        .withColumn("slot", F.explode(F.sequence(event_slot, last_slot)))
        .withColumns(
            {
                "from_media": F.lag("media_id").over(window),
                "left_at": F.lag("time").over(window),
            }
        )
        .filter(F.col("slot") == event_slot)
        .filter(F.col("from_media") != F.col("media_id"))
        .filter(seconds_between(F.col("left_at"), F.col("time")) <= gap_seconds)
        .select("visitor_key", "from_media", F.col("media_id").alias("to_media"))
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Return the directed edges between videos, with transition counts in ``moves``."""
    return (
        moves(events).groupBy("from_media", "to_media").agg(F.count("*").alias("moves"))
    )


def with_transition_share(edges: DataFrame) -> DataFrame:
    """Add each edge's ``share`` of all transitions out of its ``from_media``."""
    outgoing_totals = edges.groupBy("from_media").agg(F.sum("moves").alias("leaving"))
    joined = join_lookup(edges, outgoing_totals, ["from_media"])
    return joined.withColumn("share", F.col("moves") / F.col("leaving")).drop("leaving")


def transitions(events: DataFrame) -> DataFrame:
    """Return the count, distinct visitors and outgoing share of each video-to-video transition."""
    edges = (
        moves(events)
        .groupBy("from_media", "to_media", "visitor_key")
        .count()
        .groupBy("from_media", "to_media")
        .agg(F.sum("count").alias("moves"), F.count("*").alias("visitors"))
    )
    return with_transition_share(edges)


def _with_time_slot(events: DataFrame, gap_seconds: int) -> DataFrame:
    timestamped = with_time(events, "visitor_key", "time").withColumnRenamed(
        "visitor_key", "visitor_id"
    )
    return timestamped.withColumn("slot", time_bucket(F.col("time"), gap_seconds))

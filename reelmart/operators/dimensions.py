"""The media and visitor dimensions.

Each is built in two steps. A *state* holds the selected values per key along with their sort keys,
so states from different loads can be merged. The dimension is a projection of the state. Full
rebuilds, upserts and streams share the same merge logic, which keeps their results consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.assets import ASSET_PREFERENCE, best_asset
from reelmart.operators.events import with_time
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.operators.keyed import greatest_per_key, join_lookup
from reelmart.operators.snapshots import with_media_id
from reelmart.schemas import STATS_MEASURES

# Sentinel that sorts events without a parseable timestamp last.
_MAX_TIMESTAMP = 2**63 - 1


def media_state(
    metadata: DataFrame, stats: DataFrame, preference: Sequence[str] = ASSET_PREFERENCE
) -> DataFrame:
    """Return each video's best ``description`` and latest ``counters``; either may be null."""
    counters = F.struct("source_file", *STATS_MEASURES).alias("counters")
    candidates = [
        _description_candidates(metadata, preference),
        with_media_id(stats).select("media_id", counters),
    ]
    return fold_media_state(union_all(candidates))


def preferred_assets(
    metadata: DataFrame, preference: Sequence[str] = ASSET_PREFERENCE
) -> DataFrame:
    """Return the ``url``, type rank and source file of each video's preferred asset."""
    best = (
        _description_candidates(metadata, preference)
        .groupBy("media_id")
        .agg(F.max("description").alias("best"))
    )
    return best.select(
        "media_id",
        "best.url",
        (-F.col("best.merit")).alias("asset_rank"),
        "best.source_file",
    )


def _description_candidates(
    metadata: DataFrame, preference: Sequence[str]
) -> DataFrame:
    """Convert snapshots with assets to structs that sort by asset preference, then source file."""
    with_assets = filter_not_null(metadata, "hashed_id").filter(F.size("assets") > 0)
    description = F.struct(
        (-F.col("asset.rank")).alias("merit"),
        "source_file",
        F.col("name").alias("title"),
        F.col("asset.url").alias("url"),
        F.col("project.name").alias("channel"),
        F.col("created").alias("created_at"),
    )
    ranked = with_assets.withColumn("asset", best_asset(F.col("assets"), preference))
    return ranked.select(
        F.col("hashed_id").alias("media_id"), description.alias("description")
    )


def fold_media_state(states: DataFrame) -> DataFrame:
    """Merge media states into one row per video."""
    return states.groupBy("media_id").agg(
        F.max("description").alias("description"), F.max("counters").alias("counters")
    )


def media_rows(state: DataFrame) -> DataFrame:
    """Return the dimension rows for videos that have both an asset and statistics.

    Counters are 32-bit columns, and values that overflow become null.
    """
    return filter_not_null(state, "description", "counters").select(
        "media_id",
        "description.title",
        "description.url",
        "description.channel",
        "description.created_at",
        F.col("counters.play_count").try_cast("int").alias("play_count"),
        "counters.play_rate",
        "counters.hours_watched",
        "counters.engagement",
        F.col("counters.visitors").try_cast("int").alias("visitors_count"),
        F.col("counters.load_count").try_cast("int").alias("load_count"),
    )


def dim_media(
    metadata: DataFrame, stats: DataFrame, preference: Sequence[str] = ASSET_PREFERENCE
) -> DataFrame:
    """Build the media dimension.

    Title and channel come from the snapshot with the best asset, even if it is not the latest.
    """
    return media_rows(media_state(metadata, stats, preference))


def dim_media_current(
    metadata: DataFrame, stats: DataFrame, preference: Sequence[str] = ASSET_PREFERENCE
) -> DataFrame:
    """Build the media dimension from only each video's latest metadata, to avoid stale values."""
    projected = metadata.select(
        "hashed_id", "source_file", "name", "created", "project", "assets"
    )
    return dim_media(
        greatest_per_key(projected, ["hashed_id"], "source_file"), stats, preference
    )


def visitor_state(events: DataFrame) -> DataFrame:
    """Return each visitor's earliest event with an IP address and earliest with a country."""
    seen_at = F.coalesce(F.unix_micros("time"), F.lit(_MAX_TIMESTAMP)).alias("seen_at")
    first_ip = F.when(F.isnotnull("ip"), F.struct(seen_at, "ip"))
    first_country = F.when(F.isnotnull("country"), F.struct(seen_at, "ip", "country"))
    candidates = with_time(events).select(
        F.col("visitor_key").alias("visitor_id"),
        first_ip.alias("first_ip"),
        first_country.alias("first_country"),
    )
    return fold_visitor_state(candidates)


def fold_visitor_state(states: DataFrame) -> DataFrame:
    """Merge visitor states into one row per visitor."""
    return states.groupBy("visitor_id").agg(
        F.min("first_ip").alias("first_ip"),
        F.min("first_country").alias("first_country"),
    )


def visitors_to_recompute(
    stored: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Return each ``visitor_id`` whose ``stored`` state may be invalidated by ``removed`` events.

    All three inputs are visitor states. A value needs no recompute if ``added`` events match or
    precede it. Visitors with no stored values and no added events are included, since all their
    events may have been removed.
    """
    keys = ["visitor_id"]
    value_columns = ("first_ip", "first_country")

    def pack_state(state: DataFrame, name: str) -> DataFrame:
        return state.select(*keys, F.struct(*value_columns).alias(name))

    def is_invalidated(name: str) -> Column:
        old = F.col(f"removed.{name}")
        new = F.col(f"added.{name}")
        return (F.col(name) == old) & (F.isnull(new) | (new > old))

    changes = join_lookup(
        pack_state(removed, "removed"),
        pack_state(added, "added"),
        keys,
        match_nulls=True,
    )
    may_be_deleted = (
        F.isnull("added") & F.isnull("first_ip") & F.isnull("first_country")
    )
    return (
        join_lookup(stored, changes, keys, "inner", match_nulls=True)
        .filter(
            is_invalidated("first_ip")
            | is_invalidated("first_country")
            | may_be_deleted
        )
        .select(*keys)
    )


def visitor_rows(state: DataFrame) -> DataFrame:
    """Return the dimension rows, including the row for a null ``visitor_id``."""
    return state.select(
        "visitor_id", F.col("first_ip.ip").alias("ip_address"), "first_country.country"
    )


def dim_visitor(events: DataFrame) -> DataFrame:
    """Build the visitor dimension, selecting the first IP address and country independently."""
    return visitor_rows(visitor_state(events))

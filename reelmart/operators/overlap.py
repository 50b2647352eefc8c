"""Audience overlap between videos: exact counts and approximate similarity search."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.events import get_audiences
from reelmart.operators.frames import filter_not_null
from reelmart.operators.keyed import join_lookup, top_per_key
from reelmart.scratch import materialize

# Maximum heavy viewers excluded from pair generation per video. Any others are joined as usual.
_MAX_EXCLUDED_VIEWERS = 32

# Number of 64-bit words in an audience bitmap, used to prune pairs before exact counting.
_AUDIENCE_BITMAP_WORDS = 8

_MISS_RATE = 0.01
_ESTIMATE_MARGIN = 0.05


def shared_audiences(
    events: DataFrame, min_shared: int = 5, tile_rows: int = 256
) -> DataFrame:
    """Return all video pairs with at least ``min_shared`` viewers in common, with exact counts.

    A self-join on visitor would be quadratic for the most active visitors. Instead, prefix
    filtering excludes each video's ``min_shared - 1`` most active viewers. They cannot qualify a
    pair alone, so candidates are generated from the remaining viewers, and the intersection of the
    two exclusion lists is added back. A crawler that watched everything generates no candidates
    but is still included in every count.

    Viewers of more than ``tile_rows`` videos are also excluded. Pairs that qualify through these
    viewers alone are found by joining on two viewers at once, which is far more selective.
    """
    audiences = materialize(get_audiences(events))
    summaries = materialize(summarize_audiences(audiences, min_shared, tile_rows))
    co_views = find_co_views(audiences, summaries, min_shared, tile_rows).withColumn(
        "count", F.lit(1)
    )
    if not (
        heavy_viewer_summaries := summaries.filter(F.size("busiest") >= min_shared)
    ).isEmpty():
        candidates = find_pairs_sharing_top_viewers(
            heavy_viewer_summaries, min_shared, tile_rows
        )
        co_views = co_views.union(candidates.withColumn("count", F.lit(0)))
    pairs = co_views.groupBy("media_a", "media_b").agg(F.sum("count").alias("count"))
    for side in ("a", "b"):
        lookup = summaries.select("media_id", "viewers", "busiest")
        side_cols = [f"{name}_{side}" for name in ("media", "viewers", "busiest")]
        pairs = join_lookup(pairs, lookup.toDF(*side_cols), side_cols[:1], "inner")
    overlap = F.col("count") + F.size(F.array_intersect("busiest_a", "busiest_b"))
    return pairs.filter(overlap >= min_shared).select(
        "media_a",
        "media_b",
        overlap.alias("shared_viewers"),
        "viewers_a",
        "viewers_b",
        (overlap / (F.col("viewers_a") + F.col("viewers_b") - overlap)).alias(
            "jaccard"
        ),
    )


def find_co_views(
    audiences: DataFrame, summaries: DataFrame, min_shared: int, tile_rows: int
) -> DataFrame:
    """Return a ``(media_a, media_b)`` row per shared viewer, unless both videos exclude them.

    Each audience is also hashed into a 64-bit bitmap. A bit set for only one video implies a viewer
    that the other lacks, so the join itself prunes most pairs that cannot reach ``min_shared``.
    """
    flagged = materialize(
        join_lookup(audiences, summaries, ["media_id"], "inner").select(
            "visitor_key",
            F.struct("media_id", "viewers", "bits").alias("video"),
            F.array_contains("busiest", F.col("visitor_key")).alias("set_aside"),
        )
    )
    joined = _salted_join(
        flagged.filter(~F.col("set_aside")).select(
            "visitor_key", F.col("video").alias("one")
        ),
        flagged.withColumnRenamed("video", "other"),
        ["visitor_key"],
        F.col("one.media_id"),
        tile_rows,
    )

    def overlap_upper_bound(video: Column, other: Column) -> Column:
        return video.viewers - F.bit_count(
            video.bits.bitwiseAND(F.bitwise_not(other.bits))
        )

    left, right = F.col("one"), F.col("other")
    may_qualify = (
        F.least(overlap_upper_bound(left, right), overlap_upper_bound(right, left))
        >= min_shared
    )
    # A viewer excluded by neither video produces the pair in both orders, so keep only one.
    is_counted = F.col("set_aside") | (left.media_id < right.media_id)
    return joined.filter(may_qualify & is_counted).select(
        F.least(left.media_id, right.media_id).alias("media_a"),
        F.greatest(left.media_id, right.media_id).alias("media_b"),
    )


def find_pairs_sharing_top_viewers(
    summaries: DataFrame, min_shared: int, tile_rows: int
) -> DataFrame:
    """Return a superset of the video pairs that share ``min_shared`` of their ``busiest`` viewers.

    The lists have the same sort order, so the last two common viewers follow at least
    ``min_shared - 2`` others in both. Only viewers from that position on are needed as join keys.
    """
    suffix = F.slice("busiest", min_shared - 1, _MAX_EXCLUDED_VIEWERS).alias("rest")
    buckets = materialize(
        summaries.select("media_id", suffix)
        .select("*", F.posexplode("rest").alias("position", "one"))
        .withColumn(
            "other",
            F.explode(F.slice("rest", F.col("position") + 2, _MAX_EXCLUDED_VIEWERS)),
        )
        .select("media_id", F.xxhash64("one", "other").alias("bucket"))
    )
    return _pairs_in_buckets(buckets, tile_rows)


def summarize_audiences(
    audiences: DataFrame, min_shared: int, busy_videos: int = 256
) -> DataFrame:
    """Return the size, bitmap and most active viewers of audiences of at least ``min_shared``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.hash("visitor_key"))
    audience_stats = audiences.groupBy("media_id").agg(
        F.count("*").alias("viewers"), F.bit_or(bit).alias("bits")
    )
    activity = audiences.groupBy("visitor_key").agg(F.count("*").alias("videos"))
    ranked = top_per_key(
        join_lookup(audiences, activity, ["visitor_key"]),
        ["media_id"],
        [F.desc("videos"), F.asc("visitor_key")],
        max(min_shared, _MAX_EXCLUDED_VIEWERS),
    )
    is_heavy_viewer = (F.col("videos") > busy_videos) & F.lit(min_shared > 1)
    excluded = F.when(
        (F.col("rank") < min_shared) | is_heavy_viewer, F.struct("rank", "visitor_key")
    )
    excluded_keys = F.sort_array(F.collect_list(excluded))["visitor_key"]
    top_viewers = ranked.groupBy("media_id").agg(excluded_keys.alias("busiest"))
    return audience_stats.filter(F.col("viewers") >= min_shared).join(
        top_viewers, "media_id"
    )


def find_similar_audiences(
    events: DataFrame,
    threshold: float = 0.3,
    min_viewers: int = 10,
    tile_rows: int = 256,
    sample_size: int | None = None,
) -> DataFrame:
    """Find video pairs whose audiences have a Jaccard ``similarity`` of at least ``threshold``.

    MinHash LSH over the full audiences generates candidate pairs, missing about 1% of those at the
    threshold and fewer above it. Each candidate's overlap is then counted exactly. With a
    ``sample_size``, similarity is instead estimated from that many viewers per video (standard
    error below 0.016 for 1,000), and pairs slightly below the threshold are also returned. The cost
    does not depend on how many videos a visitor watched.
    """
    audiences = get_large_audiences(events, min_viewers).withColumn(
        "viewer", F.xxhash64("visitor_key")
    )
    pairs = _pairs_in_buckets(
        materialize(_compute_lsh_buckets(audiences, threshold)), tile_rows
    ).distinct()
    if sample_size is None:
        return _compute_exact_similarity(pairs, audiences, threshold).filter(
            F.col("similarity") >= threshold
        )
    estimated = _estimate_similarity(pairs, audiences, sample_size)
    return estimated.filter(F.col("similarity") >= threshold - _ESTIMATE_MARGIN)


def get_large_audiences(events: DataFrame, min_viewers: int) -> DataFrame:
    """Materialize the audiences with at least ``min_viewers`` viewers, clustered by video.

    Clustering makes partial aggregation per video and band effective. Without it, every task would
    shuffle a row for nearly every video and band. A viral video is still split across partitions.
    """
    all_audiences = materialize(get_audiences(events))
    eligible_videos = (
        all_audiences.groupBy("media_id").count().filter(F.col("count") >= min_viewers)
    )
    audiences = join_lookup(
        all_audiences, eligible_videos.select("media_id"), ["media_id"], "left_semi"
    )
    return materialize(
        audiences.hint("rebalance", "media_id").sortWithinPartitions("media_id")
    )


def _compute_exact_similarity(
    pairs: DataFrame, audiences: DataFrame, threshold: float
) -> DataFrame:
    """Compute Jaccard similarity by looking up each viewer of the smaller audience in the larger.

    As in ``find_co_views``, audience bitmaps and sizes give an upper bound on the overlap, which
    is used to prune pairs first. The lookup rows carry only a numeric pair ID as payload.
    """
    viewer_hash = F.col("viewer")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), viewer_hash.bitwiseAND(63).cast("int")
    )
    word_index = F.pmod(F.shiftright(viewer_hash, 6), F.lit(_AUDIENCE_BITMAP_WORDS))
    words = (
        F.bit_or(F.when(word_index == n, bit).otherwise(0))
        for n in range(_AUDIENCE_BITMAP_WORDS)
    )
    sketch = F.struct(F.count("*").alias("size"), F.array(*words).alias("bits"))
    pair_sketches = _join_pair_values(
        pairs, materialize(audiences.groupBy("media_id").agg(sketch)), "outline"
    )

    def overlap_upper_bound(video: Column, other: Column) -> Column:
        word_pairs = (
            (video.bits[n], other.bits[n]) for n in range(_AUDIENCE_BITMAP_WORDS)
        )
        exclusive_bits = (
            bits.bitwiseAND(F.bitwise_not(other_bits))
            for bits, other_bits in word_pairs
        )
        return video.size - sum(map(F.bit_count, exclusive_bits))

    a = F.col("outline_a")
    b = F.col("outline_b")
    ids = F.array("media_a", "media_b")
    max_overlap = F.least(overlap_upper_bound(a, b), overlap_upper_bound(b, a))
    total_size = a.size + b.size
    ids_by_size = F.when(a.size <= b.size, ids).otherwise(F.reverse(ids))
    candidates = materialize(
        pair_sketches.filter(
            max_overlap / (total_size - max_overlap) >= threshold
        ).select(
            F.monotonically_increasing_id().alias("pair"),
            ids_by_size[0].alias("smaller"),
            ids_by_size[1].alias("media_id"),
            total_size.alias("total"),
        )
    )
    viewers = audiences.select("media_id", "visitor_key")
    probe_rows = join_lookup(
        viewers.toDF("smaller", "visitor_key"), candidates, ["smaller"], "inner"
    )
    overlap_counts = (
        probe_rows.join(viewers, viewers.columns, "semi").groupBy("pair").count()
    )
    return candidates.join(overlap_counts, "pair").select(
        F.least("smaller", "media_id").alias("media_a"),
        F.greatest("smaller", "media_id").alias("media_b"),
        (F.col("count") / (F.col("total") - F.col("count"))).alias("similarity"),
    )


def _estimate_similarity(
    pairs: DataFrame, audiences: DataFrame, sample_size: int
) -> DataFrame:
    """Estimate Jaccard similarity from a bottom-k sample of each video's viewer hashes."""
    bottom_k = top_per_key(audiences, ["media_id"], [F.asc("viewer")], sample_size)
    samples = materialize(
        bottom_k.groupBy("media_id").agg(F.array_sort(F.collect_list("viewer")))
    )
    similarity = _sample_jaccard(
        F.col("sample_a"), F.col("sample_b"), sample_size
    ).alias("similarity")
    return _join_pair_values(pairs, samples, "sample").select(
        "media_a", "media_b", similarity
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame, prefix: str) -> DataFrame:
    """Join each video's value to its pairs as ``{prefix}_a`` and ``{prefix}_b``."""
    for side in ("a", "b"):
        key = f"media_{side}"
        pairs = join_lookup(pairs, values.toDF(key, f"{prefix}_{side}"), [key])
    return pairs


def _compute_lsh_buckets(audiences: DataFrame, threshold: float) -> DataFrame:
    """Compute a ``bucket`` per video and band, with collision probability near Jaccard squared.

    Each band splits the visitors into two halves and takes the minimum hash of each. A bucket thus
    depends on two distinct viewers, so one who watched everything cannot make all videos collide.
    """
    collision_probability = 0.8 * threshold**2
    num_bands = math.ceil(math.log(_MISS_RATE) / math.log(1 - collision_probability))
    band_hash = F.xxhash64("viewer", "band")
    min_hashes = [
        F.min(F.when(band_hash.bitwiseAND(1) == parity, band_hash)) for parity in (0, 1)
    ]
    signatures = (
        audiences.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("media_id", "band")
        .agg(min_hashes[0].alias("even"), min_hashes[1].alias("odd"))
    )
    complete_signatures = filter_not_null(signatures, "even", "odd")
    return complete_signatures.select(
        "media_id", F.xxhash64("even", "odd").alias("bucket")
    )


def _sample_jaccard(a: Column, b: Column, sample_size: int) -> Column:
    """Compute Jaccard similarity over the hash range that both samples fully cover."""
    max_hash = F.least(*(F.get(sample, sample_size - 1) for sample in (a, b)))

    def count_in_range(sample: Column) -> Column:
        return F.size(
            F.filter(sample, lambda viewer: F.coalesce(viewer <= max_hash, F.lit(True)))
        )

    overlap = F.size(F.array_intersect(a, b))
    return overlap / (count_in_range(a) + count_in_range(b) - overlap)


def _pairs_in_buckets(buckets: DataFrame, tile_rows: int) -> DataFrame:
    """Return a ``(media_a, media_b)`` row for each ``bucket`` that two videos share."""
    joined = _salted_join(
        buckets.withColumnRenamed("media_id", "media_a"),
        buckets.withColumnRenamed("media_id", "media_b"),
        ["bucket"],
        F.col("media_a"),
        tile_rows,
        min_rows=2,
    )
    return joined.filter(F.col("media_a") < F.col("media_b")).select(
        "media_a", "media_b"
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    tile_rows: int,
    min_rows: int = 1,
) -> DataFrame:
    """Run a many-to-many join, salting keys with many ``left`` rows to spread them across tasks.

    Each salt gets about ``tile_rows`` of a key's left rows, and right rows are replicated per salt.
    """
    salt_counts = (
        left.groupBy(*keys)
        .count()
        .filter(F.col("count") >= min_rows)
        .select(*keys, F.ceil(F.col("count") / tile_rows).alias("tiles"))
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            join_lookup(rows, salt_counts, keys, "inner")
            .withColumn("tile", salt)
            .drop("tiles")
        )

    salted_left = with_salt(left, F.pmod(F.xxhash64(salt_by), F.col("tiles")))
    replicated_right = with_salt(
        right, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    return salted_left.join(replicated_right, [*keys, "tile"])

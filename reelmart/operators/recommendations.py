"""Top-k recommendations of unwatched videos for each visitor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import hash_bucket, sum_columns
from reelmart.operators.events import get_audiences
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.operators.journeys import count_transitions, with_transition_share
from reelmart.operators.keyed import (
    join_lookup,
    top_per_key,
    with_running_totals,
    anti_join,
)
from reelmart.scratch import materialize

_PAIR_KEYS = ["visitor_key", "media_id"]
_TIE_BLOCKS = 64

# Scale votes to integers so that sums and ties do not depend on summation order.
_SCORE_SCALE = 1_000_000_000

# The first pass scans k plus this many neighbours per video.
_EXTRA_VOTES = 3

# The number of neighbours scanned per video grows by this factor on each pass.
_DEPTH_GROWTH_FACTOR = 8


def recommend(history: DataFrame, k: int = 5) -> DataFrame:
    """Recommend ``k`` unwatched videos per visitor (all, if fewer remain), ranked by ``score``.

    Uses an item-based nearest-neighbour model: each watched video votes for the videos played
    directly before or after it, weighted by their share of its transitions. If that yields too few,
    the list is padded with the most popular unwatched videos, with scores of zero or below.
    """
    watched = materialize(get_audiences(history))
    personalized = _select_top_by_votes(
        watched, materialize(_rank_neighbours(history)), k
    )

    complete_visitors = personalized.filter(F.col("rank") == k).select("visitor_key")
    fallback_history = anti_join(watched, complete_visitors, ["visitor_key"])
    fallbacks = _get_popular_unwatched(
        fallback_history, _rank_by_popularity(watched), k
    )
    candidates = (
        union_all([personalized, fallbacks])
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("score").alias("score"))
    )
    top_k = _select_top_candidates(candidates, k).withColumnRenamed(
        "visitor_key", "visitor_id"
    )
    return top_k.select("visitor_id", "rank", "media_id", "score")


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        candidates, ["visitor_key"], [F.desc("score"), F.asc("media_id")], k
    )


def _rank_neighbours(history: DataFrame) -> DataFrame:
    """Rank each video's neighbours by ``points``, their scaled share of its transitions.

    ``rank`` uses the same ordering as the recommendations. ``left`` is the number of neighbours
    from that rank onwards, inclusive.
    """
    edges = count_transitions(history)
    symmetric_edges = (
        edges.union(edges.select("to_media", "from_media", "moves"))
        .groupBy("from_media", "to_media")
        .agg(F.sum("moves").alias("moves"))
    )
    weight = F.ceil(F.col("share") * _SCORE_SCALE).alias("points")
    weighted_edges = with_transition_share(symmetric_edges).select(
        "from_media", "to_media", weight
    )
    media_window = Window.partitionBy("from_media")
    rank = F.row_number().over(media_window.orderBy(F.desc("points"), "to_media"))
    return weighted_edges.withColumns(
        {"rank": rank, "left": F.count("*").over(media_window) - rank + 1}
    )


def _select_top_by_votes(
    watched: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Select each visitor's top ``k`` videos by total vote weight, scanning highest weights first.

    Joining every visitor to all neighbours of a viral video would approach a cross join. Instead,
    a visitor's scan depth grows only until the upper bound on unscanned votes falls below the k-th
    score. No new candidate can then enter the top k, and the remaining votes for the surviving
    candidates are looked up by key.

    Depth is a neighbour count. A share threshold would not work: in a large catalogue, thousands
    of a viral video's neighbours have nearly the same small share.
    """
    pending = watched.withColumnRenamed("media_id", "from_media")
    pass_results = []
    while not pass_results or not pending.isEmpty():
        depth = (k + _EXTRA_VOTES) * _DEPTH_GROWTH_FACTOR ** len(pass_results)
        is_scanned = F.col("rank") <= depth
        top_neighbours = neighbours.filter(F.col("rank") <= depth + 1)
        if pass_results:
            pending_media = pending.select("from_media").distinct()
            top_neighbours = join_lookup(
                top_neighbours, pending_media, ["from_media"], "left_semi"
            )
        vote = F.struct(
            F.col("to_media").alias("media_id"), F.col("points").alias("score")
        )
        neighbour_lists = top_neighbours.groupBy("from_media").agg(
            F.collect_list(F.when(is_scanned, vote)).alias("votes"),
            F.max(F.when(~is_scanned, F.col("points"))).alias("unread"),
            F.max(F.when(~is_scanned, F.col("to_media"))).alias("next_id"),
            F.max(F.when(~is_scanned, F.col("left"))).alias("unread_votes"),
        )
        ballots = join_lookup(
            pending, materialize(neighbour_lists), ["from_media"], "inner"
        )
        candidates, unresolved_visitors = _prune_candidates(
            ballots, _tallies(ballots, pending), k
        )
        pass_results.append(
            _with_remaining_votes(candidates, ballots, neighbours.filter(~is_scanned))
        )
        pending = materialize(
            join_lookup(pending, unresolved_visitors, ["visitor_key"], "left_semi")
        )
    top_k = _select_top_candidates(union_all(pass_results), k)
    return materialize(top_k.withColumn("score", F.col("score") / _SCORE_SCALE))


def _tallies(ballots: DataFrame, pending: DataFrame) -> DataFrame:
    """Sum the scanned votes into a partial ``score``, in points, per visitor and unwatched video.

    ``ballots`` holds one neighbour list per visitor and watched video. A video appears at most once
    per list, so ``ruled_out`` sums the ``unread`` bounds of the lists already counted in its score.
    """
    watched = pending.select("visitor_key", F.col("from_media").alias("media_id"))
    return materialize(
        union_all([ballots.select("visitor_key", "unread", F.inline("votes")), watched])
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("score").alias("score"),
            F.coalesce(F.sum("unread"), F.lit(0)).alias("ruled_out"),
            F.bool_or(F.isnull("score")).alias("is_watched"),
        )
        .filter(~F.col("is_watched"))
        .drop("is_watched")
    )


def _prune_candidates(
    ballots: DataFrame, partial_scores: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidates that can still reach the top ``k``, and visitors that need a deeper scan.

    ``missing`` is an upper bound on the points a candidate can still gain. A visitor also gets a
    deeper scan if looking those up would take more rows than scanning all remaining votes, which
    can happen with very active visitors such as kiosks.
    """
    kth_candidates = _select_top_candidates(partial_scores, k).filter(
        F.col("rank") == k
    )
    thresholds = kth_candidates.select("visitor_key", "score", "media_id")
    thresholds = thresholds.withColumnsRenamed(
        {"score": "last_offer", "media_id": "last_id"}
    )
    bounds = materialize(
        union_all(
            [
                ballots.select("visitor_key", "unread", "unread_votes", "next_id"),
                thresholds,
            ]
        )
        .groupBy("visitor_key")
        .agg(
            *sum_columns("unread", "unread_votes", "last_offer"),
            F.count("unread").alias("open_ballots"),
            (F.max("next_id") >= F.max("last_id")).alias("loses_tie"),
        )
        .fillna(0)
        .fillna(False)
    )
    # To reach the upper bound, a video with no scanned votes must tie with the next entry of every
    # neighbour list, so its ID cannot sort before any of theirs.
    upper_bound = F.col("unread")
    kth_score = F.col("last_offer")
    is_outranked = (upper_bound < kth_score) | (
        (upper_bound == kth_score) & F.col("loses_tie")
    )
    can_stop_scan = (upper_bound == 0) | is_outranked
    candidates = materialize(
        join_lookup(
            partial_scores, bounds.filter(can_stop_scan), ["visitor_key"], "inner"
        )
        .withColumn("missing", F.col("unread") - F.col("ruled_out"))
        .filter(F.col("score") + F.col("missing") >= F.col("last_offer"))
        .select(*_PAIR_KEYS, "score", "missing", "open_ballots", "unread_votes")
    )
    costly_lookup_visitors = (
        candidates.filter(F.col("missing") > 0)
        .groupBy("visitor_key")
        .agg((F.sum("open_ballots") > F.max("unread_votes")).alias("is_cheaper"))
        .filter("is_cheaper")
    )
    unresolved_visitors = materialize(
        union_all([bounds.filter(~can_stop_scan), costly_lookup_visitors]).select(
            "visitor_key"
        )
    )
    return (
        anti_join(candidates, unresolved_visitors, ["visitor_key"]),
        unresolved_visitors,
    )


def _with_remaining_votes(
    candidates: DataFrame, ballots: DataFrame, unscanned_neighbours: DataFrame
) -> DataFrame:
    """Compute final candidate scores by adding the unscanned votes of each visitor's videos."""
    truncated_lists = filter_not_null(ballots, "unread").select(
        "visitor_key", "from_media"
    )
    lookup_keys = (
        candidates.filter(F.col("missing") > 0)
        .select(*_PAIR_KEYS)
        .join(truncated_lists, "visitor_key")
    )
    votes = unscanned_neighbours.withColumnsRenamed(
        {"to_media": "media_id", "points": "score"}
    )
    matched_votes = join_lookup(lookup_keys, votes, ["from_media", "media_id"], "inner")
    return (
        union_all([candidates, matched_votes])
        .groupBy(*_PAIR_KEYS)
        .agg(*sum_columns("score"))
    )


def _rank_by_popularity(watched: DataFrame) -> DataFrame:
    """Assign each video a 1-based rank (``place``) by viewer count, computed in parallel blocks."""
    viewer_counts = watched.groupBy("media_id").agg(F.count("*").alias("viewers"))
    block = -F.col("viewers") * _TIE_BLOCKS + hash_bucket("media_id", _TIE_BLOCKS)
    ranked = with_running_totals(
        viewer_counts, [], order=["media_id"], block=block, place=F.lit(1)
    )
    return materialize(ranked.select("media_id", "place"))


def _get_popular_unwatched(
    watched: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return candidates that include each visitor's ``k`` most popular unwatched videos.

    Each of those is within ``k`` ranks of the top or of a video that the visitor watched, so only
    those ranks are considered.
    """
    watched_ranks = join_lookup(watched, popularity, ["media_id"]).select(
        "visitor_key", "place"
    )
    start_ranks = watched_ranks.union(
        watched_ranks.select("visitor_key", F.lit(0)).distinct()
    )
    next_ranks = F.explode(F.sequence(F.col("place") + 1, F.col("place") + k))
    unwatched_ranks = start_ranks.select(
        "visitor_key", next_ranks.alias("place")
    ).subtract(watched_ranks)
    candidates = join_lookup(unwatched_ranks, popularity, ["place"], "inner")
    return candidates.select(*_PAIR_KEYS, (1 / F.col("place") - 1).alias("score"))

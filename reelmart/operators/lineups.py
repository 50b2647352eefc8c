"""Greedy maximum coverage: select videos that together reach the most visitors.

A video's marginal gain can only decrease as others are selected. Each pass shortlists the top
videos and counts the visitors for each combination of them. These counts allow several exact greedy
picks, for as long as the best candidate beats the initial gain of every video off the shortlist.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.events import get_audiences
from reelmart.operators.keyed import anti_join
from reelmart.scratch import materialize

# The driver collects one count per combination of shortlisted videos, so at most 2^16 rows.
SHORTLIST = 16

_LINEUP_SCHEMA = "position int, media_id string, added_viewers bigint, reach bigint"


def build_reach_lineup(events: DataFrame, size: int = 20) -> DataFrame:
    """Greedily select up to ``size`` videos, adding the most new visitors at each ``position``.

    Ties go to the smallest ID, and selection stops once all visitors are reached. ``viewers`` is a
    video's total audience, ``added_viewers`` its incremental reach, ``reach`` the cumulative reach,
    and ``reach_share`` that reach as a fraction of all visitors. All counts are exact.
    """
    audiences = unreached = materialize(get_audiences(events))
    lineup, reach = [], 0
    while picks := list(islice(_next_greedy_picks(unreached), size - len(lineup))):
        for media_id, added_viewers in picks:
            reach += added_viewers
            lineup.append((len(lineup) + 1, media_id, added_viewers, reach))
        if len(lineup) < size:
            reached = unreached.filter(
                F.col("media_id").isin([video_id for video_id, _ in picks])
            )
            unreached = materialize(anti_join(unreached, reached, ["visitor_key"]))

    total_visitors = audiences.agg(F.count_distinct("visitor_key")).first()[0]
    lineup_audiences = audiences.filter(
        F.col("media_id").isin([row[1] for row in lineup])
    )
    sizes = lineup_audiences.groupBy("media_id").agg(F.count("*").alias("viewers"))
    share = (F.col("reach") / total_visitors).alias("reach_share")
    lineup_df = events.sparkSession.createDataFrame(lineup, _LINEUP_SCHEMA).join(
        sizes, "media_id"
    )
    return lineup_df.select(
        "position", "media_id", "viewers", "added_viewers", "reach", share
    )


def _next_greedy_picks(unreached: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield the next videos and their marginal gains: at least one, unless no visitors remain."""
    ranking = unreached.groupBy("media_id").count().orderBy(F.desc("count"), "media_id")
    candidates = [(-count, media_id) for media_id, count in ranking.take(SHORTLIST + 1)]
    if not candidates:
        return
    shortlist = [video_id for _, video_id in candidates[:SHORTLIST]]
    best_excluded = candidates[SHORTLIST:]
    bit_by_video = F.map_from_arrays(
        F.lit(shortlist), F.lit([1 << n for n in range(len(shortlist))])
    )
    mask_counts = (
        unreached.filter(F.col("media_id").isin(shortlist))
        .groupBy("visitor_key")
        .agg(F.bit_or(bit_by_video[F.col("media_id")]).alias("watched"))
        .groupBy("watched")
        .count()
        .toArrow()
    )
    watched_masks, visitor_counts = (
        column.to_numpy() for column in mask_counts.columns
    )
    incidence_matrix = watched_masks >> np.arange(len(shortlist))[:, None] & 1
    while True:
        best = min(zip((-(incidence_matrix @ visitor_counts)).tolist(), shortlist))
        if not best[0] or any(other < best for other in best_excluded):
            return
        yield best[1], -best[0]
        visitor_counts = visitor_counts * (
            1 - incidence_matrix[shortlist.index(best[1])]
        )

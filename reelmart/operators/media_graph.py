"""PageRank and community detection on the video transition graph."""

from pyspark.sql import DataFrame

from reelmart.operators import graphs
from reelmart.operators.communities import detect_communities
from reelmart.operators.frames import filter_not_null
from reelmart.operators.journeys import count_transitions, with_transition_share


def compute_media_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each watched video's PageRank ``score``, weighting edges by transition count."""
    nodes = (
        filter_not_null(events, "media_id").select("media_id").distinct().toDF("node")
    )
    edges = with_transition_share(count_transitions(events)).select(
        "from_media", "to_media", "share"
    )
    return graphs.pagerank(
        nodes, edges.toDF("node", "neighbour", "share"), iterations
    ).toDF("media_id", "score")


def detect_playlist_communities(events: DataFrame) -> DataFrame:
    """Find communities of videos watched in sequence, each labelled with its smallest media ID."""
    communities = detect_communities(
        count_transitions(events).toDF("node", "neighbour", "weight")
    )
    return graphs.label_groups(communities).toDF(
        "media_id", "community_id", "community_size"
    )

"""Tests for graph algorithms and audience overlap on pathological inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelmart.operators import overlap
from reelmart.operators.communities import detect_communities
from reelmart.operators.households import households
from reelmart.plans.audience_reports import media_communities
from reelmart.specs import load_spec
from tests.support import query_duckdb, make_df, collect_tuples


def modularity(edges: list[tuple], community_by_node: dict) -> float:
    volume = 2 * sum(weight for _, _, weight in edges)
    degrees = Counter()
    for src, dst, weight in edges:
        degrees[community_by_node[src]] += weight
        degrees[community_by_node[dst]] += weight
    internal_degree = 2 * sum(
        weight
        for src, dst, weight in edges
        if community_by_node[src] == community_by_node[dst]
    )
    return internal_degree / volume - sum(
        (degree / volume) ** 2 for degree in degrees.values()
    )


def test_long_chain_of_shared_ips_forms_one_household(spark):
    keys = [f"v{i:03d}" for i in random.Random(1).sample(range(300), 300)]
    rows = [
        {"visitor_key": key, "ip": f"ip{i + offset}"}
        for i, key in enumerate(keys)
        for offset in (0, 1)
    ]
    assert collect_tuples(households(make_df(spark, "view_events", rows))) == {
        (key, "v000", 300) for key in keys
    }


def test_gateway_and_blank_ips_do_not_link_visitors(spark):
    def make_events(ip: str | None, prefix: str, count: int) -> list[dict]:
        return [{"visitor_key": f"{prefix}{i:02d}", "ip": ip} for i in range(count)]

    rows = [
        *make_events("home", "h", 20) * 2,
        {"ip": "home"},
        *make_events("gateway", "g", 21),
        *make_events("", "e", 2),
        *make_events(None, "n", 2),
    ]
    sizes = Counter(
        size
        for _, _, size in collect_tuples(
            households(make_df(spark, "view_events", rows))
        )
    )
    assert sizes == {20: 20, 1: 25}


def test_detects_communities_in_transition_graph(spark, data_dir):
    edges = [
        (row["from_media"], row["to_media"], row["moves"])
        for row in query_duckdb(load_spec("transitions"), data_dir)
    ]
    rows = collect_tuples(media_communities(spark, data_dir))
    assert sorted(video for video, _, _ in rows) == sorted(
        {video for edge in edges for video in edge[:2]}
    )

    members = defaultdict(list)
    for video, community, _ in rows:
        members[community].append(video)
    assert all(
        (community, size) == (min(members[community]), len(members[community]))
        for _, community, size in rows
    )
    if len(rows) >= 200:
        assert (
            modularity(edges, {video: community for video, community, _ in rows}) >= 0.6
        )


def test_hub_node_does_not_merge_planted_communities(spark):
    rng = random.Random(2)
    planted = {f"m{i}": i // 20 for i in range(240)}
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in combinations(planted, 2)
        if rng.random() < (0.3 if planted[a] == planted[b] else 0.002)
    ]
    edges += [("hub", video, 3) for video in planted]

    rows = [dict(zip(("node", "neighbour", "weight"), edge)) for edge in edges]
    detected = dict(
        collect_tuples(
            detect_communities(
                make_df(spark, "node string, neighbour string, weight bigint", rows)
            )
        )
    )
    assert modularity(edges, detected) >= 0.9 * modularity(edges, {**planted, "hub": 0})


@pytest.mark.parametrize("min_shared", [1, 5])
def test_overlap_is_exact_with_crawler_traffic(spark, min_shared):
    rng = random.Random(4)
    viewers = {
        f"m{video:02d}": {f"v{rng.randrange(40)}" for _ in range(rng.randrange(12))}
        | {f"crawler{i}" for i in range(6) if rng.random() < 1 - i / 6}
        for video in range(40)
    }
    rows = [
        {"media_id": video, "visitor_key": viewer}
        for video, audience in viewers.items()
        for viewer in audience
    ]
    result = overlap.shared_audiences(
        make_df(spark, "view_events", rows * 2), min_shared, tile_rows=3
    )
    assert collect_tuples(
        result, "media_a", "media_b", "shared_viewers", "viewers_a", "viewers_b"
    ) == {
        (a, b, len(viewers[a] & viewers[b]), len(viewers[a]), len(viewers[b]))
        for a, b in combinations(viewers, 2)
        if len(viewers[a] & viewers[b]) >= min_shared
    }


def test_crawlers_alone_generate_no_candidate_pairs(spark):
    """A naive self-join on each crawler's 50,000 videos would produce five billion rows in total."""
    events = spark.range(50_000).selectExpr(
        "string(id) AS media_id",
        "explode(array('a', 'b', 'c', 'd', string(id DIV 2))) AS visitor_key",
    )
    assert collect_tuples(
        overlap.shared_audiences(events).groupBy("shared_viewers").count()
    ) == {(5, 25_000)}

"""Tests that approximate results match exact results within their documented error bounds."""

import math
import random
from itertools import combinations
from collections import defaultdict

import pytest

from reelmart.operators import overlap, sketches
from reelmart.plans import estimates
from reelmart.specs import expand_spec_references, load_spec
from tests.support import (
    query_duckdb,
    make_df,
    collect_rows,
    settings,
    shuffle_traffic,
    collect_tuples,
)


def assert_counts_are_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error > max(0.05 * count, 2) for error, count in errors) <= math.ceil(
        len(errors) / 100
    )


def test_approx_viewer_counts_are_within_tolerance(spark, data_dir):
    rows = collect_rows(estimates.approx_viewer_report(spark, data_dir))
    exact = query_duckdb(
        """SELECT media_id, count(*) AS plays, count(DISTINCT visitor_key) AS viewers
           FROM view_events GROUP BY ALL""",
        data_dir,
    )
    assert_counts_are_close(
        {(row["media_id"], row["plays"]): row["approx_viewers"] for row in rows},
        {(row["media_id"], row["plays"]): row["viewers"] for row in exact},
    )


def test_viewer_count_includes_empty_key_and_excludes_null(spark):
    events = make_df(
        spark, "view_events", [{"media_id": "a", "visitor_key": ""}, {"media_id": "b"}]
    )
    assert collect_tuples(sketches.estimate_viewers(events)) == {
        ("a", 1, 1),
        ("b", 1, 0),
    }


def test_large_audience_estimates_are_within_tolerance(spark):
    events = spark.range(600_000).selectExpr(
        "string(id % 3) AS media_id", "string(id DIV 2) AS visitor_key"
    )
    estimated = {
        row["media_id"]: row["approx_viewers"]
        for row in collect_rows(sketches.estimate_viewers(events))
    }
    assert estimated == pytest.approx(dict.fromkeys("012", 200_000), rel=0.04)


def test_reach_is_rolled_up_from_stored_sketches(spark, data_dir, tmp_path):
    result = estimates.approx_reach_rollup(spark, data_dir, str(tmp_path))
    assert all(f"{tmp_path}/daily_reach/" in file for file in result.inputFiles())
    exact = query_duckdb(
        expand_spec_references("""
            SELECT country, grain,
                   if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'day'), date))::DATE,
                   count(DISTINCT visitor_key)
            FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM ({timed_events}))
            WHERE visitor_key IS NOT NULL AND date IS NOT NULL
            GROUP BY ALL"""),
        data_dir,
    )
    assert_counts_are_close(
        {row[:3]: row[3] for row in collect_tuples(result)},
        {row[:3]: row[3] for row in (tuple(row.values()) for row in exact)},
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values_by_media = defaultdict(list)
    for row in query_duckdb(
        "FROM view_events WHERE percent_viewed BETWEEN 0 AND 1", data_dir
    ):
        values_by_media[row["media_id"]].append(row["percent_viewed"])

    rows = collect_rows(estimates.approx_watch_quantiles(spark, data_dir))
    assert {row["media_id"]: row["views"] for row in rows} == {
        key: len(values) for key, values in values_by_media.items()
    }
    for row in rows:
        values = values_by_media[row["media_id"]]
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )


def assert_heavy_hitters(actual: set[tuple], counts: dict[tuple, int]) -> None:
    totals = defaultdict(int)
    for (kind, _), count in counts.items():
        totals[kind] += count
    expected = {
        source for source, count in counts.items() if count >= 0.002 * totals[source[0]]
    }
    assert expected and expected <= {(kind, value) for kind, value, _ in actual}
    for kind, value, plays in actual:
        assert counts[kind, value] >= 0.001 * totals[kind]
        assert abs(plays - counts[kind, value]) <= math.ceil(0.001 * totals[kind])


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact = query_duckdb(
        """SELECT kind, value, count(*) AS n
           FROM (UNPIVOT (SELECT visitor_key AS visitor, ip FROM view_events)
                 ON visitor, ip INTO NAME kind VALUE value)
           GROUP BY ALL""",
        data_dir,
    )
    counts = {(row["kind"], row["value"]): row["n"] for row in exact}
    assert_heavy_hitters(
        collect_tuples(estimates.approx_heavy_sources(spark, data_dir)), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(0, 400_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 500 = 0 THEN 'just heavy' WHEN id % 1100 = 1 THEN 'too light'
                WHEN id % 3 = 0 THEN 'kiosk' ELSE string(id) END AS visitor_key""",
        "string(NULL) AS ip",
    )
    counts = {
        ("visitor", key): count
        for key, count in collect_tuples(events.groupBy("visitor_key").count())
    }
    assert_heavy_hitters(collect_tuples(sketches.find_heavy_hitters(events)), counts)


def assert_similar_pairs(actual: set[tuple], exact: dict[tuple, float]) -> None:
    expected = {pair for pair, similarity in exact.items() if similarity >= 0.3}
    assert expected and len(expected & {(a, b) for a, b, _ in actual}) >= math.floor(
        0.9 * len(expected)
    )
    for a, b, similarity in actual:
        assert exact[a, b] >= 0.15
        assert similarity == pytest.approx(exact[a, b], abs=0.1)


def test_audience_similarity_approximates_exact_jaccard(spark, data_dir):
    pairs = query_duckdb(
        f"FROM ({load_spec('audience_pairs')}) WHERE least(viewers_a, viewers_b) >= 10",
        data_dir,
    )
    exact = {(row["media_a"], row["media_b"]): row["jaccard"] for row in pairs}
    assert_similar_pairs(
        collect_tuples(estimates.approx_similar_audiences(spark, data_dir)), exact
    )


def test_finds_similar_audiences_larger_than_sample_size(spark):
    rng = random.Random(3)
    viewers = {
        f"m{i:02d}": set(rng.sample(range(6_000), size))
        for i, size in enumerate(
            [300, 900, 1_000, 1_900, 2_500, 3_000, 3_500, 4_500, 5_500, 6_000]
        )
    }
    rows = [
        {"media_id": video, "visitor_key": str(viewer)}
        for video, audience in viewers.items()
        for viewer in audience
    ]
    exact = {
        (a, b): len(viewers[a] & viewers[b]) / len(viewers[a] | viewers[b])
        for a in viewers
        for b in viewers
        if a < b
    }
    events = make_df(spark, "view_events", rows)
    sampled_df = overlap.find_similar_audiences(events, tile_rows=2, sample_size=1_000)
    assert_similar_pairs(collect_tuples(sampled_df), exact)
    unsampled_pairs = collect_tuples(
        overlap.find_similar_audiences(events, tile_rows=2)
    )
    assert_similar_pairs(unsampled_pairs, exact)
    assert all(similarity == exact[a, b] >= 0.3 for a, b, similarity in unsampled_pairs)


def test_finds_small_audience_that_is_subset_of_large_audience(spark):
    viewers = spark.range(400 * 3_400).selectExpr(
        "id div 3400 AS pair", "id % 3400 AS n", "id"
    )
    events = viewers.selectExpr(
        "string(id) AS visitor_key",
        "explode(slice(array(concat(pair, 'large'), concat(pair, 'small')), 1, if(n < 1030, 2, 1)))"
        " AS media_id",
    )
    exact = {(f"{pair}large", f"{pair}small"): 1_030 / 3_400 for pair in range(400)}
    assert_similar_pairs(
        collect_tuples(overlap.find_similar_audiences(events, min_viewers=1_001)), exact
    )


def test_bands_are_aggregated_before_shuffle(spark):
    events = spark.range(40_000).selectExpr(
        "string(id % 1000) AS media_id", "string(id) AS visitor_key"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with shuffle_traffic(spark) as shuffle_metrics:
            assert not collect_rows(overlap.find_similar_audiences(events))
    # There are 62 bands. Without co-located viewers, all 8 tasks emit a row per video and band.
    assert 0 < shuffle_metrics["rows"] < 7 * 62 * 1_000


def test_high_activity_visitors_do_not_cause_pair_join_explosion(spark):
    rng = random.Random(4)
    viewers = {f"m{video:04d}": set(rng.sample(range(40), 6)) for video in range(1_500)}
    rows = [
        {"media_id": m, "visitor_key": str(v)}
        for m, audience in viewers.items()
        for v in audience
    ]
    members_df = make_df(spark, "media_id string, visitor_key string", rows)
    exact = {
        (a, b, len(viewers[a] & viewers[b]))
        for a, b in combinations(viewers, 2)
        if len(viewers[a] & viewers[b]) >= 5
    }
    overlap_df = overlap.shared_audiences(members_df)
    assert collect_tuples(overlap_df, "media_a", "media_b", "shared_viewers") == exact
    assert overlap.find_co_views(
        members_df, overlap.summarize_audiences(members_df, 5), 5, 256
    ).count() < len(rows)


def test_large_audiences_are_joined_on_pairs_of_high_activity_visitors(spark):
    rng = random.Random(5)
    top_viewers = {
        f"m{video:03d}": set(rng.sample(range(150), 10)) for video in range(400)
    }
    top_viewers["twin"] = set(list(top_viewers["m000"])[:5])
    rows = [
        {"media_id": m, "visitor_key": str(v)}
        for m, audience in top_viewers.items()
        for v in audience
    ]
    # Give each video enough exclusive viewers that the audience hashes cannot prune any pair.
    rows += [
        {"media_id": m, "visitor_key": f"{m}-{n}"}
        for m in top_viewers
        for n in range(300)
    ]
    members_df = make_df(spark, "media_id string, visitor_key string", rows)
    shared_counts = {
        (a, b): len(top_viewers[a] & top_viewers[b])
        for a in top_viewers
        for b in top_viewers
        if a < b
    }
    overlap_df = overlap.shared_audiences(members_df, tile_rows=8)
    assert collect_tuples(overlap_df, "media_a", "media_b", "shared_viewers") == {
        (*pair, count) for pair, count in shared_counts.items() if count >= 5
    }
    summaries_df = overlap.summarize_audiences(members_df, 5, busy_videos=8)
    assert overlap.find_co_views(members_df, summaries_df, 5, 8).isEmpty()
    assert (
        overlap.find_pairs_sharing_top_viewers(summaries_df, 5, 8).count()
        < sum(shared_counts.values()) / 5
    )

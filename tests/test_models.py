"""Tests for the ML jobs: invariants on any input and accuracy on holdout events."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelmart.operators import behaviour, forecasts, predictions, recommendations
from reelmart.operators.events import with_date
from reelmart.plans import models
from reelmart.sources.inputs import read_events
from reelmart.specs import expand_spec_references, load_spec
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_rows,
    get_sample_dir,
    collect_tuples,
    parse_utc,
)

CUTOFF = models.HOLDOUT_START


def compute_auc(rows: list[dict], label_col: str) -> float:
    scored = pd.DataFrame(rows)
    ranks = scored["probability"].rank()
    positives = scored[label_col].sum()
    u_statistic = ranks[scored[label_col]].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(scored) - positives))


def perturb_future_events(events, cutoff: date):
    """Alter and duplicate events on or after ``cutoff``, leaving the rest unchanged."""
    is_future = F.coalesce(F.col("date") >= cutoff, F.lit(False))
    dated_df = with_date(events)
    inverted_df = dated_df.where(is_future).withColumn(
        "percent_viewed", 1 - F.col("percent_viewed")
    )
    shifted_df = inverted_df.withColumn("received_at", F.lit("2025-12-01"))
    return dated_df.where(~is_future).union(shifted_df).union(shifted_df).drop("date")


def recommend_from_transitions(
    spark, transitions: dict[str, dict[str, int]], top_k: int
) -> list[tuple]:
    """Return ranked (video, score) pairs for a viewer of every source video in ``transitions``."""
    history = [{"visitor_key": "fan", "media_id": video} for video in transitions] + [
        {
            "visitor_key": f"{source}-{target}-{i}",
            "media_id": video,
            "received_at": f"2025-03-03T10:0{minute}:00Z",
        }
        for source, targets in transitions.items()
        for target, count in targets.items()
        for i in range(count)
        for minute, video in enumerate([source, target])
    ]
    recs_df = recommendations.recommend(make_df(spark, "view_events", history), top_k)
    ranked = collect_tuples(
        recs_df.where("visitor_id = 'fan'"), "rank", "media_id", "score"
    )
    return [(video, round(score, 6)) for _, video, score in sorted(ranked)]


def make_single_transitions(prefix: str, count: int) -> dict[str, int]:
    return {f"{prefix}{i}": 1 for i in range(count)}


def test_recommendations_are_unwatched_and_beat_popularity_baseline(spark, data_dir):
    past, future = defaultdict(set), defaultdict(set)
    for row in query_duckdb(load_spec("viewing_days"), data_dir):
        (past if row["date"] < CUTOFF else future)[row["visitor_key"]].add(
            row["media_id"]
        )
    viewer_counts = Counter(video for videos in past.values() for video in videos)
    by_popularity = sorted(
        viewer_counts, key=lambda video: (-viewer_counts[video], video)
    )

    recs = defaultdict(list)
    for row in sorted(
        collect_rows(models.recommend_media(spark, data_dir)),
        key=lambda row: row["rank"],
    ):
        recs[row["visitor_id"]].append(row)
    assert recs.keys() <= past.keys()

    hits = baseline_hits = 0
    for visitor, watched in past.items():
        unwatched = [video for video in by_popularity if video not in watched]
        recommended, scores = (
            [row[column] for row in recs[visitor]] for column in ("media_id", "score")
        )
        assert [row["rank"] for row in recs[visitor]] == list(
            range(1, min(5, len(unwatched)) + 1)
        )
        assert len(set(recommended)) == len(recommended) and set(recommended) <= set(
            unwatched
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += bool(future[visitor] & set(recommended))
        baseline_hits += bool(future[visitor] & set(unwatched[:5]))
    if len(past) >= 300:
        assert hits > 1.2 * baseline_hits


def test_low_weight_transition_promotes_candidate_to_top_rank(spark):
    transitions = {
        "a": {f"x{i}": 10 for i in range(5)}
        | {"y": 9}
        | make_single_transitions("p", 141),
        "b": {"y": 3} | make_single_transitions("q", 97),
    }
    assert recommend_from_transitions(spark, transitions, 5) == [
        ("y", 0.075),
        *((f"x{i}", 0.05) for i in range(4)),
    ]


def test_candidate_with_only_low_weight_transitions_wins_tie_by_media_id(spark):
    transitions = {
        "a": {"y": 2, "b": 38},
        "b": {"x": 1, "c": 1},
        "c": {"x": 1, "d": 38},
        "d": {},
    }
    assert recommend_from_transitions(spark, transitions, 1) == [("x", 0.05)]


def test_tied_neighbours_of_viral_video_are_pruned(spark, monkeypatch):
    transition_events = spark.range(2 * 1_500).selectExpr(
        "concat('mover', id div 2) AS visitor_key",
        "if(id % 2 = 0, 'viral', format_string('m%04d', id div 2)) AS media_id",
        "concat('2025-03-03T10:0', id % 2, ':00Z') AS received_at",
    )
    fan_events = spark.range(200).selectExpr(
        "concat('fan', id)", "'viral'", "'2025-03-03'"
    )
    row_counts = []
    original_tallies = recommendations._tallies

    def spy_tallies(*dfs):
        row_counts.append((result := original_tallies(*dfs)).count())
        return result

    monkeypatch.setattr(recommendations, "_tallies", spy_tallies)
    recs_df = recommendations.recommend(transition_events.union(fan_events)).where(
        "visitor_id LIKE 'fan%'"
    )
    assert collect_tuples(recs_df, "visitor_id", "rank", "media_id") == {
        (f"fan{i}", rank + 1, f"m{rank:04d}") for i in range(200) for rank in range(5)
    }
    assert sum(row_counts) < 10 * 1_700


def test_recommendations_match_exhaustive_scoring(spark, data_dir):
    expected_sql = expand_spec_references("""
        WITH edges AS (SELECT from_media, to_media, moves FROM ({transitions})),
        both_ways AS (
            SELECT from_media, to_media, sum(moves) AS moves
            FROM (FROM edges UNION ALL SELECT to_media, from_media, moves FROM edges)
            GROUP BY ALL),
        votes AS (
            SELECT *, ceil(moves / sum(moves) OVER (PARTITION BY from_media) * 1e9) AS points
            FROM both_ways),
        watched AS (
            SELECT DISTINCT visitor_key AS visitor_id, media_id FROM view_events
            WHERE visitor_key IS NOT NULL AND media_id IS NOT NULL),
        scores AS (
            SELECT visitor_id, to_media AS media_id, sum(points) / 1e9 AS score
            FROM watched JOIN votes ON media_id = from_media
            GROUP BY ALL)
        SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, media_id) AS rank
        FROM scores ANTI JOIN watched USING (visitor_id, media_id)
        QUALIFY rank <= 5""")
    scored_df = recommendations.recommend(read_events(spark, data_dir)).where(
        "score > 0"
    )
    assert collect_tuples(scored_df, "visitor_id", "media_id", "score", "rank") == {
        tuple(row.values()) for row in query_duckdb(expected_sql, data_dir)
    }


def test_recommendations_fall_back_to_popularity_without_transitions(spark):
    history = [
        {"visitor_key": f"v{viewer}", "media_id": f"m{video}"}
        for video in range(9)
        for viewer in range(video, 9)
    ]
    recs = collect_tuples(
        recommendations.recommend(make_df(spark, "view_events", history)),
        "visitor_id",
        "rank",
        "media_id",
    )
    assert recs == {
        (f"v{viewer}", rank, f"m{viewer + rank}")
        for viewer in range(9)
        for rank in range(1, 6)
        if viewer + rank < 9
    }


def test_deep_watch_labels_and_accuracy(spark, data_dir):
    rows = collect_rows(models.predict_deep_watch(spark, data_dir))
    labels_sql = expand_spec_references(f"""
        SELECT media_id, visitor_key AS visitor_id, max(percent_viewed) >= 0.75 AS watched_deep
        FROM ({{timed_events}})
        WHERE media_id IS NOT NULL AND visitor_key IS NOT NULL AND date >= '{CUTOFF}'
          AND percent_viewed BETWEEN 0 AND 1
        GROUP BY ALL""")
    assert_same_rows(
        [dict(list(row.items())[:3]) for row in rows],
        query_duckdb(labels_sql, data_dir),
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(rows) >= 1_000:
        assert compute_auc(rows, "watched_deep") >= 0.75


def test_visitor_return_labels_and_accuracy(spark, data_dir):
    rows = collect_rows(models.predict_visitor_return(spark, data_dir))
    labels_sql = expand_spec_references(f"""
        SELECT visitor_key AS visitor_id,
               bool_or(date - DATE '{CUTOFF}' BETWEEN 0 AND 13) AS returned
        FROM ({{timed_events}})
        WHERE visitor_key IS NOT NULL
        GROUP BY ALL
        HAVING min(date) < '{CUTOFF}'""")
    assert_same_rows(
        [dict(list(row.items())[:2]) for row in rows],
        query_duckdb(labels_sql, data_dir),
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(rows) >= 1_000:
        assert compute_auc(rows, "returned") >= 0.75
        assert np.mean(
            [row["probability"] - row["returned"] for row in rows]
        ) == pytest.approx(0, abs=0.06)


def test_forecast_actuals_and_accuracy(spark, data_dir):
    start = models.FORECAST_START
    plays = Counter(
        (row["media_id"], row["date"])
        for row in query_duckdb(load_spec("timed_events"), data_dir)
        if row["media_id"] is not None and row["date"]
    )
    known_videos = {video for video, day in plays if day < start}
    keys = [
        (video, start + timedelta(days=offset))
        for video in known_videos
        for offset in range(7)
    ]

    rows = collect_tuples(models.forecast_media_plays(spark, data_dir))
    assert {row[:3] for row in rows} == {(*key, plays[key]) for key in keys}
    assert all(0 <= row[3] < math.inf for row in rows)
    if len(known_videos) >= 200:
        baseline_error = sum(
            abs(plays[video, day] - plays[video, day - timedelta(days=7)])
            for video, day in keys
        )
        assert (
            sum(abs(actual - forecast) for _, _, actual, forecast in rows)
            < 0.9 * baseline_error
        )


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (predictions.deep_watch_probabilities, "watched_deep"),
        (predictions.return_probabilities, "returned"),
        (forecasts.forecast_plays, "actual_plays"),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, awkward_dir, predict, outcome
):
    events = read_events(spark, awkward_dir)
    original, perturbed = (
        collect_rows(predict(df, CUTOFF).drop(outcome))
        for df in (events, perturb_future_events(events, CUTOFF))
    )
    assert_same_rows(original, perturbed)


def test_forecast_is_robust_to_single_spike(spark):
    days = [CUTOFF - timedelta(days=offset) for offset in range(1, 57)] * 10
    spike = [CUTOFF - timedelta(days=3)] * 5_000
    rows = [{"media_id": "steady", "received_at": str(day)} for day in days + spike]
    result = forecasts.forecast_plays(make_df(spark, "view_events", rows), CUTOFF)
    assert all(10 <= row["forecast_plays"] <= 12 for row in collect_rows(result))


def test_probability_defaults_to_half_without_history(spark):
    event = {
        "media_id": "a",
        "visitor_key": "v",
        "received_at": str(CUTOFF),
        "percent_viewed": 1.0,
    }
    result = predictions.deep_watch_probabilities(
        make_df(spark, "view_events", [event]), CUTOFF
    )
    assert collect_tuples(result) == {("a", "v", True, 0.5)}


def test_segment_features_and_clustering_quality(spark, data_dir):
    rows = collect_rows(models.segment_visitors(spark, data_dir))
    features_sql = """
        SELECT visitor_key AS visitor_id, count(*) AS plays, count(DISTINCT media_id) AS videos,
               coalesce(avg(least(greatest(percent_viewed, 0), 1))
                            FILTER (percent_viewed IS NOT NULL), 0) AS avg_share
        FROM view_events WHERE visitor_key IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [dict(list(row.items())[:4]) for row in rows],
        query_duckdb(features_sql, data_dir),
    )

    points = np.array(
        [
            [math.log1p(row["plays"]), math.log1p(row["videos"]), row["avg_share"]]
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(rows)), labels].sum() <= 0.35 * (points**2).sum()


def test_fewer_visitors_than_segments(spark):
    events = make_df(spark, "view_events", [{"visitor_key": "a"}, {"visitor_key": "b"}])
    assert collect_tuples(behaviour.segments(events)) == {
        ("a", 1, 0, 0.0, 0),
        ("b", 1, 0, 0.0, 0),
    }


def test_flags_only_automated_visitors(spark):
    def make_views(
        visitor: str, count: int, interval_minutes: float, n_videos: int
    ) -> list[dict]:
        timestamps = (
            parse_utc("2025-04-01T00:00:00") + timedelta(minutes=interval_minutes * n)
            for n in range(count)
        )
        return [
            {
                "event_key": f"{visitor}{n}",
                "visitor_key": visitor,
                "media_id": f"m{n % n_videos}",
                "received_at": ts.isoformat(),
            }
            for n, ts in enumerate(timestamps)
        ]

    duplicated_views = make_views("fan", 20, 600, 15) * 100
    rows = [
        *make_views("kiosk", 100, 60, 2),
        *make_views("crawler", 80, 0.1, 80),
        *duplicated_views,
        {"visitor_key": "blank"},
        {},
    ]
    events = make_df(spark, "view_events", rows)
    assert collect_tuples(
        behaviour.automation_scores(events), "visitor_id", "is_automated", "reasons"
    ) == {
        ("kiosk", True, "views_per_video,hours_per_day"),
        ("crawler", True, "views_per_day,peak_hourly_views"),
        ("fan", False, ""),
        ("blank", False, ""),
    }
    assert behaviour.drop_automated_events(events).count() == len(duplicated_views) + 2


def test_only_kiosk_exceeds_automation_thresholds_in_sample_data(spark):
    scores = models.flag_automated_viewers(
        spark, get_sample_dir("sf0.01"), limits_only=True
    )
    flagged = collect_rows(scores.where("is_automated"))
    assert [row["reasons"] for row in flagged] == ["views_per_video"]

"""Check engagement effects against the normal equations and lineups against a greedy reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reelmart.operators import effects, lineups
from reelmart.plans import audience_reports, models
from reelmart.specs import expand_spec_references
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_rows,
    settings,
    shuffle_traffic,
    collect_tuples,
)

ELIGIBLE_EVENTS_SQL = expand_spec_references(
    """SELECT media_id AS video, visitor_key AS visitor, site, percent_viewed FROM ({placed_events})
    WHERE media_id IS NOT NULL AND visitor_key IS NOT NULL AND percent_viewed BETWEEN 0 AND 1"""
)


def test_effects_match_exact_solution_within_tolerance(spark, data_dir):
    rows = query_duckdb(ELIGIBLE_EVENTS_SQL, data_dir)
    entity_index = defaultdict(lambda: len(entity_index))
    columns = np.array(
        [
            [entity_index[kind, row[kind]] for kind in effects.ENTITY_KINDS]
            for row in rows
        ]
    )
    targets = np.array([row["percent_viewed"] for row in rows])
    matrix = 5.0 * np.eye(len(entity_index))
    np.add.at(matrix, (columns[:, :, None], columns[:, None, :]), 1)
    plays = np.bincount(columns.ravel())
    totals = np.bincount(columns.ravel(), targets.repeat(3))
    exact = np.linalg.solve(matrix, totals - plays * targets.mean())

    actual = collect_rows(models.engagement_effects(spark, data_dir))
    assert sorted(entity_index[row["kind"], row["entity_id"]] for row in actual) == [
        *range(len(exact))
    ]
    for row in actual:
        idx = entity_index[row["kind"], row["entity_id"]]
        assert row["plays"] == plays[idx]
        assert row["avg_percent_viewed"] == pytest.approx(totals[idx] / plays[idx])
        assert row["effect"] == pytest.approx(exact[idx], abs=1e-3)


def test_effects_are_independent_of_block_size_and_shuffle_is_bounded(
    spark, monkeypatch
):
    events = spark.range(20_000).selectExpr(
        "string(pmod(hash(id), 200)) AS media_id",
        "string(id % 2000) AS visitor_key",
        "concat('https://', pmod(hash(id, 1), 7), '.example/') AS embed_url",
        "pmod(hash(id, 2), 101) / 100 AS percent_viewed",
    )

    def fit_effects() -> dict[tuple, float]:
        rows = collect_rows(effects.fit_engagement_effects(events))
        return {(row["kind"], row["entity_id"]): row["effect"] for row in rows}

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffle_traffic(spark) as shuffle_metrics:
            single_block_effects = fit_effects()
    assert 0 < shuffle_metrics["rows"] < 5 * 20_000
    monkeypatch.setattr(effects, "_MIN_ROWS", 70)
    assert fit_effects() == pytest.approx(single_block_effects, abs=1e-6)


def test_effects_handle_constant_and_empty_input_and_reject_zero_penalty(
    spark, empty_dir
):
    events = make_df(
        spark, "view_events", [{"media_id": "", "visitor_key": "", "percent_viewed": 1}]
    )
    assert collect_tuples(
        effects.fit_engagement_effects(events), "kind", "entity_id", "effect"
    ) == {
        ("video", "", 0),
        ("visitor", "", 0),
        ("site", None, 0),
    }
    assert models.engagement_effects(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError):
        effects.fit_engagement_effects(events, penalty=0)


def reference_lineup(events: list[dict], size: int) -> list[dict]:
    audiences = defaultdict(set)
    for row in events:
        if None not in (row["media_id"], row["visitor_key"]):
            audiences[row["media_id"]].add(row["visitor_key"])
    all_viewers, reached, lineup = set().union(*audiences.values()), set(), []
    while len(lineup) < size and reached != all_viewers:
        best_id = min(
            audiences,
            key=lambda media_id: (-len(audiences[media_id] - reached), media_id),
        )
        added_viewers = len(audiences[best_id] - reached)
        reached |= audiences[best_id]
        lineup.append(
            {
                "position": len(lineup) + 1,
                "media_id": best_id,
                "viewers": len(audiences[best_id]),
            }
            | {"added_viewers": added_viewers, "reach": len(reached)}
            | {"reach_share": len(reached) / len(all_viewers)}
        )
    return lineup


def test_lineup_matches_reference_implementation(spark, data_dir):
    expected = reference_lineup(query_duckdb("FROM view_events", data_dir), 20)
    assert_same_rows(
        collect_rows(audience_reports.max_reach_lineup(spark, data_dir)), expected
    )


def test_ties_with_videos_outside_shortlist_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(lineups, "SHORTLIST", 3)
    rng = random.Random(5)
    media_ids = ["", "Z", "a", "￿", "😀", *map(str, range(15))]
    visitors = list(map(str, range(16)))
    rows = [
        {"media_id": m, "visitor_key": v}
        for m in media_ids
        for v in rng.sample(visitors, 4)
    ]
    lineup_df = lineups.build_reach_lineup(make_df(spark, "view_events", rows * 2), 99)
    assert_same_rows(collect_rows(lineup_df), reference_lineup(rows, 99))


def test_empty_input_returns_empty_lineup(spark, empty_dir):
    assert audience_reports.max_reach_lineup(spark, empty_dir).isEmpty()

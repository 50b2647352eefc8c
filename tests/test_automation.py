"""Tests for the bot detection model, evaluated on held-out reviewed visitors."""

import pytest
from pyspark.sql import functions as F

from reelmart.operators import automation, behaviour, keyed
from reelmart.plans import models, warehouse
from reelmart.sources.inputs import read_events, read_tables
from reelmart.specs import load_spec
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_rows,
    get_sample_dir,
    shuffle_traffic,
    collect_tuples,
    parse_utc,
    write_tables,
)


def test_resolves_verdicts_by_key_case_majority_and_recency(spark):
    # Synthetic reviews, in chronological order.
    verdicts = [
        *[("outvoted", "bot"), ("outvoted", "bot"), ("outvoted", "human")],
        *[("tied", "human"), ("tied", "kiosk"), ("tied", "unsure"), ("tied", None)],
        *[("MISCASED", "bot"), ("Miscased", "human"), ("vague", "unsure")],
        *[("unknown", "bot"), (None, "bot")],
    ]
    reviews = [
        {"review_id": -n, "visitor_key": key, "verdict": verdict}
        | {"reviewed_at": parse_utc(f"2025-06-{n:02d}")}
        for n, (key, verdict) in enumerate(verdicts, 1)
    ]
    views = {
        "outvoted": 1,
        "tied": 1,
        "miscased": 9,
        "Miscased": 1,
        "vague": 1,
        "unreviewed": 1,
    }
    audited_df = spark.createDataFrame(views.items(), "visitor_id string, views long")
    resolved_df = automation.resolve_verdicts(
        make_df(spark, "visitor_reviews", reviews), audited_df
    )
    assert dict(collect_tuples(resolved_df)) == {
        "outvoted": "bot",
        "tied": "kiosk",
        "miscased": "bot",
        "Miscased": "human",
    }


def skewed_view_events(spark):
    """Generate events with duplicates for 200 visitors and a kiosk that has 10% of the rows."""
    return spark.range(0, 20_000, numPartitions=4).selectExpr(
        "if(id % 10 = 0, 'kiosk', string(pmod(hash(id div 2), 200))) AS visitor_key",
        "string(id div 2) AS event_key",
        "nullif(string(pmod(hash(id div 2, 1), 40)), '0') AS media_id",
        "string(timestamp_ntz'2025-03-03' + id div 2 * INTERVAL 7 MINUTES) AS received_at",
        "id % 7 / 4 AS percent_viewed",
        "concat('192.0.2.', id % 3) AS ip",
        "string(NULL) AS country",
        "concat('https://', id % 5, '.example/') AS embed_url",
    )


@pytest.mark.parametrize(
    "describe", [automation.viewing_habits, behaviour.automation_scores]
)
def test_events_shuffle_once_and_skew_handling_preserves_results(
    spark, monkeypatch, describe
):
    with shuffle_traffic(spark) as shuffle_metrics:
        baseline_rows = collect_rows(describe(skewed_view_events(spark)))
    assert 0 < shuffle_metrics["rows"] < 1.1 * 20_000
    monkeypatch.setattr(keyed, "CROWDED_ROWS", 90)
    skew_handled_rows = collect_rows(describe(skewed_view_events(spark)))
    assert sorted(skew_handled_rows, key=str) == sorted(baseline_rows, key=str)


def test_model_outperforms_fixed_thresholds_on_holdout_set(spark, record_property):
    events, reviews = read_tables(
        spark, get_sample_dir("sf0.1"), "audit_events", "visitor_reviews"
    )
    is_held_out = F.pmod(F.xxhash64(F.lower("visitor_key")), F.lit(4)) == 0
    model = automation.fit_automation(events, reviews.filter(~is_held_out))

    def compute_recall_and_precision(scores) -> tuple[float, float]:
        labels_df = automation.resolve_verdicts(reviews.filter(is_held_out), scores)
        is_positive = F.col("verdict") != "human"
        is_flagged = F.col("is_automated")
        counts = map(F.count_if, (is_positive & is_flagged, is_positive, is_flagged))
        true_positives, positives, flagged = (
            scores.join(labels_df, "visitor_id").agg(*counts).first()
        )
        return true_positives / positives, true_positives / flagged

    recall, precision = compute_recall_and_precision(
        automation.predict_automation_scores(events, model)
    )
    baseline = compute_recall_and_precision(behaviour.automation_scores(events))
    record_property(
        "recall and precision", {"learned": (recall, precision), "limits": baseline}
    )
    assert recall > 0.8 and precision > 0.9
    assert recall > 10 * baseline[0]


def test_human_viewer_report_excludes_kiosk_and_few_other_visitors(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    scores = collect_rows(models.flag_automated_viewers(spark, data_dir))
    flagged = {row["visitor_id"] for row in scores if row["is_automated"]}
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert all(
        r["is_automated"] == (r["score"] >= 0.5) == bool(r["reasons"]) for r in scores
    )
    assert (
        max(scores, key=lambda row: row["views_per_video"] or 0)["visitor_id"]
        in flagged
    )
    assert len(flagged) < 0.03 * len(scores)

    human_events = [
        e
        for e in collect_rows(read_events(spark, data_dir))
        if e["visitor_key"] not in flagged
    ]
    expected = query_duckdb(
        load_spec("viewer_report"), write_tables(tmp_path, view_events=human_events)
    )
    assert_same_rows(
        collect_rows(warehouse.human_viewer_report(spark, data_dir)), expected
    )


@pytest.mark.parametrize("verdict", ["human", "bot"])
def test_fit_returns_none_for_single_class_labels(spark, verdict):
    events = make_df(
        spark, "audit_events", [{"visitor_key": "v", "received_at": "2025-04-01"}]
    )
    reviews = make_df(
        spark, "visitor_reviews", [{"visitor_key": "v", "verdict": verdict}]
    )
    assert automation.fit_automation(events, reviews) is None

"""Shuffle volume of merges and validation when lookup tables are too large to broadcast."""

from datetime import date

from reelmart.operators.quality import date_findings
from reelmart.sources import increments, warehouse
from reelmart.sources.store import TableStore
from tests.support import (
    make_df,
    settings,
    shuffle_traffic,
    collect_tuples,
    make_view_event,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MARCH_3 = date(2025, 3, 3)
MARCH_4 = date(2025, 3, 4)


def test_merge_looks_up_only_potentially_loaded_events(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    loaded_events = [
        make_view_event("2", "2025-03-03"),
        make_view_event("2", "junk"),
        make_view_event("4", "2025-03-03"),
    ]
    new_events = [
        make_view_event("1", "2025-03-03"),
        make_view_event("3", "2025-03-03"),
        make_view_event("3", "junk"),
    ]
    new_events += [make_view_event("2", "2025-03-04")] * 5000
    with store.load("first") as load:
        increments.merge_event_files(load, make_df(spark, "view_events", loaded_events))
    with settings(spark, NO_BROADCAST), shuffle_traffic(spark) as shuffle_metrics:
        with store.load("second") as load:
            increments.merge_event_files(
                load, make_df(spark, "view_events", loaded_events + new_events)
            )
    play_counts = collect_tuples(
        store.read(increments.DAILY_PLAYS), "date", "play_count"
    )
    assert play_counts == {(MARCH_3, 4), (MARCH_4, 5000), (None, 2)}
    assert 0 < shuffle_metrics["rows"] < 1000


def test_validation_shuffles_valid_fact_table_once(spark):
    fact_df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "string(id % 200) AS media_id",
        "string(id div 200) AS visitor_id",
        "date'2025-03-03' AS date",
        "2L AS play_count",
    )
    media_df, visitors_df = (
        spark.range(200).selectExpr(f"string(id) AS {c}") for c in fact_df.columns[:2]
    )
    # Only a nearly empty lookup table can be broadcast at this threshold.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        with shuffle_traffic(spark) as shuffle_metrics:
            findings = collect_tuples(
                date_findings(media_df, visitors_df, fact_df),
                "dimension",
                "rows",
                "plays",
            )
    assert findings == {("media_id", 40_000, 80_000), ("visitor_id", 40_000, 80_000)}
    assert shuffle_metrics["rows"] < 50_000


def test_duplicates_are_counted_per_date_and_orphan_key(spark):
    media_df = make_df(spark, warehouse.DIM_MEDIA.schema, [{"media_id": "a"}])
    visitors_df = make_df(
        spark, warehouse.DIM_VISITOR.schema, [{"visitor_id": "v"}] * 2
    )
    fact_keys = [("a", "x", MARCH_3)] * 3 + [("a", None, MARCH_4), (None, "a", MARCH_4)]
    fact_keys += [("b", "v", None)] * 2
    rows = [
        {"media_id": m, "visitor_id": v, "date": d, "play_count": 2}
        for m, v, d in fact_keys
    ]
    assert collect_tuples(
        date_findings(
            media_df, visitors_df, make_df(spark, warehouse.FACT.schema, rows)
        )
    ) == {
        (MARCH_3, "media_id", None, False, 3, 2, 6),
        (MARCH_3, "visitor_id", "x", False, 3, 2, 6),
        (MARCH_4, "media_id", None, False, 1, 0, 2),
        (MARCH_4, "media_id", None, True, 1, 0, 2),
        (MARCH_4, "visitor_id", None, True, 1, 0, 2),
        (MARCH_4, "visitor_id", "a", False, 1, 0, 2),
        (None, "media_id", "b", False, 2, 1, 4),
        (None, "visitor_id", None, False, 2, 1, 4),
    }

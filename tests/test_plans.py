"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from reelmart.operators import (
    audience,
    dimensions,
    facts,
    journeys,
    raw_files,
    star_reports,
    viewing,
)
from reelmart.operators.keyed import join_lookup
from reelmart.sources.inputs import read_feeds
from reelmart.sources.raw_folders import read_raw_files
from tests.support import get_sample_dir, settings

# Simulate a cluster where lookups are too large to broadcast, with thresholds scaled to test data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def source(spark):
    return read_feeds(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def skewed(spark, source):
    """Return sample feeds where one video and one visitor each account for a third of events."""
    events = spark.range(0, 120_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'viral', md5(string(id % 9973))) AS media_id",
        "if(id % 3 = 1, 'kiosk', md5(string(id))) AS visitor_key",
        "concat(date_add(date'2025-03-03', int(id % 91)), 'T10:00:00Z') AS received_at",
        "id % 100 / 100 AS percent_viewed",
        "'192.0.2.1' AS ip",
        "'US' AS country",
    )
    return source._replace(events=events)


def test_skew_join_applies_between_two_aggregations(spark, skewed):
    """With a plain join, Spark skips skew handling so the final aggregate can reuse partitions."""
    counts_df = skewed.events.groupBy("media_id").agg(F.count("*").alias("size"))
    joined_df = join_lookup(skewed.events, counts_df, ["media_id"])
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("media_id").agg(F.max("visitor_key"), F.max("size"))
        )


@pytest.mark.parametrize(
    "build",
    [
        lambda feeds: facts.fact_media_engagement(
            feeds.events, feeds.stats, feeds.engagement
        ),
        lambda feeds: audience.new_and_returning(feeds.events),
        lambda feeds: star_reports.channel_scorecard(
            facts.build_event_fact(feeds.events),
            dimensions.dim_media(feeds.metadata, feeds.stats),
            facts.get_latest_measures(feeds.stats, feeds.engagement),
        ),
    ],
    ids=["fact", "new_and_returning", "channel_scorecard"],
)
def test_hot_keys_trigger_skew_join(spark, skewed, build):
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(build(skewed))


def test_each_dimension_uses_one_shuffle(source):
    for dimension in (
        dimensions.dim_media(source.metadata, source.stats),
        dimensions.dim_visitor(source.events),
    ):
        assert get_executed_plan(dimension).count("Exchange") == 1


def test_fact_scans_prune_unused_columns(spark, source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            facts.fact_media_engagement(source.events, source.stats, source.engagement)
        )
    assert {
        re.sub(r":\w+", "", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    } == {
        "media_id,visitor_key,received_at,percent_viewed",
        "source_file,play_rate,hours_watched",
        "source_file,engagement",
    }


def test_feed_filter_is_pushed_down_to_scan(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            read_raw_files(spark, get_sample_dir("sf0.01"), "events")
        )
    assert "StringStartsWith(path,raw/events/)" in plan


def test_payload_is_parsed_once_to_validate_and_once_to_decode(spark, source):
    files = read_raw_files(spark, get_sample_dir("sf0.01"), "media_metadata")
    metadata = raw_files.parse_snapshot_records(files, "media_metadata")
    plan = get_executed_plan(dimensions.dim_media(metadata, source.stats))
    assert re.sub(r"FileScan.*", "", plan).count("from_json(") == 2


def test_top_media_applies_window_group_limit_before_shuffle(source):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(viewing.weekly_top_media(source.events, source.metadata)),
    )


def test_transition_windows_are_partitioned_by_time_slot(source):
    partition_specs = re.findall(
        r"Window \[.*\], \[(.*)\], \[.*\]",
        get_executed_plan(journeys.moves(source.events)),
    )
    assert partition_specs and all("slot" in keys for keys in partition_specs)

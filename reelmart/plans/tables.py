"""Jobs that each rebuild one table as plain Parquet in ``{output_dir}/{table name}``.

``single_file`` writes the table as a single file, for tools that require one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import catalogue, dimensions, facts
from reelmart.operators.events import deduplicate_events
from reelmart.scratch import resolve_output_dir
from reelmart.sources.inputs import read_events, read_table, read_tables
from reelmart.sources.outputs import overwrite_parquet


def build_dim_media(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Build the media dimension: preferred URL, title, channel and latest statistics per video."""
    media = dimensions.dim_media(
        *read_tables(spark, data_dir, "media_metadata", "media_stats")
    )
    return _store(media, output_dir, "dim_media", single_file)


def build_dim_media_current(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Build the media dimension from the latest metadata only, avoiding stale titles and URLs."""
    media = dimensions.dim_media_current(
        *read_tables(spark, data_dir, "media_metadata", "media_stats")
    )
    return _store(media, output_dir, "dim_media_current", single_file)


def build_dim_visitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Build the visitor dimension with each visitor's first-seen IP address and country."""
    visitors = dimensions.dim_visitor(read_events(spark, data_dir))
    return _store(visitors, output_dir, "dim_visitor", single_file)


def build_fact_media_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
    partition_by_date: bool = False,
) -> DataFrame:
    """Build the daily fact table of plays per video and visitor, with each video's latest measures.

    ``partition_by_date`` adds a shuffle but enables partition pruning in downstream queries.
    """
    inputs = read_tables(
        spark, data_dir, "view_events", "media_stats", "media_engagement"
    )
    fact = facts.fact_media_engagement(*inputs)
    if partition_by_date:
        return _store(
            fact.hint("rebalance", "date"),
            output_dir,
            "fact_media_engagement",
            single_file,
            ["date"],
        )
    return _store(fact, output_dir, "fact_media_engagement", single_file)


def build_fact_deduplicated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Build the daily fact table after deduplicating events that were polled more than once."""
    events, *snapshots = read_tables(
        spark, data_dir, "view_events", "media_stats", "media_engagement"
    )
    fact = facts.fact_media_engagement(deduplicate_events(events), *snapshots)
    return _store(fact, output_dir, "fact_deduplicated", single_file)


def build_daily_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Build the event-only part of the daily fact table: play count and mean fraction watched."""
    return _store(
        facts.build_event_fact(read_events(spark, data_dir)),
        output_dir,
        "fact_daily_plays",
        single_file,
    )


def build_fact_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Build the daily fact table with point-in-time measures, so historical rows stay stable."""
    inputs = read_tables(
        spark, data_dir, "view_events", "media_stats", "media_engagement"
    )
    return _store(facts.fact_as_of(*inputs), output_dir, "fact_as_of", single_file)


def build_media_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Build each video's title and channel history, with a validity period per version."""
    history = catalogue.media_history(read_table(spark, data_dir, "media_metadata"))
    return _store(history, output_dir, "media_history", single_file)


def dedupe_polled_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Deduplicate events from overlapping polls, keeping the latest version of each."""
    events = deduplicate_events(read_events(spark, data_dir)).select(
        "event_key",
        "source_file",
        "media_id",
        "visitor_key",
        "received_at",
        "percent_viewed",
        "copies",
    )
    return _store(events, output_dir, "deduplicated_events", single_file)


def _store(
    df: DataFrame,
    output_dir: str | None,
    table_name: str,
    single_file: bool,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    path = f"{resolve_output_dir(df.sparkSession, output_dir)}/{table_name}"
    return overwrite_parquet(
        df, path, single_file=single_file, partition_by=partition_by
    )

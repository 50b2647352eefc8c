"""Incremental data quality checks for the stored star schema.

Intermediate results are stored per fact date and per event file, so each run reads only changed
date partitions and new files. Dimension keys are always read, because a new key can resolve
orphaned fact rows on any date.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators import quality
from reelmart.operators.keyed import join_lookup, anti_join
from reelmart.sources import increments, warehouse
from reelmart.sources.inputs import read_events
from reelmart.sources.manifests import (
    FILE_IDENTITY,
    Manifest,
    file_identity_columns,
    filter_scan_by_paths,
)
from reelmart.sources.merging import in_partitions
from reelmart.sources.store import Load, Release, Table, TableStore

DATE_FINDINGS = Table(
    "date_findings",
    """date date, dimension string, key string, is_null boolean,
    rows bigint, repeats bigint, plays bigint""",
)
EVENT_TALLIES = Table(
    "event_tallies",
    "path string, size bigint, version bigint, events bigint, out_of_range bigint",
)


def validate(store: TableStore, data_dir: str) -> DataFrame:
    """Run the ``star_checks`` against the events in ``data_dir``; store and return the results."""
    release = store.release()
    warehouse.require_warehouse(release)
    readers = (increments.read_dim_media, increments.read_dim_visitor)
    dimensions = [read(store, release) for read in readers]
    # Include the validated release number in the run ID so the next run knows where to start.
    with store.load("validate", f"{release.number}.{uuid.uuid4().hex[:8]}") as load:
        load.together(
            lambda: load.replace(
                DATE_FINDINGS, _compute_findings(store, release, *dimensions)
            ),
            lambda: load.replace(EVENT_TALLIES, _tallies(load, data_dir)),
        )
        checks = quality.aggregate_checks(
            *dimensions, load.read(DATE_FINDINGS), load.read(EVENT_TALLIES)
        )
        load.replace(warehouse.STAR_CHECKS, checks)
    return store.read(warehouse.STAR_CHECKS)


def _compute_findings(
    store: TableStore, release: Release, *dimensions: DataFrame
) -> DataFrame:
    last_validated = _last_validated_release(store, release)
    dates = release.changed_partitions(increments.DAILY_PLAYS, last_validated)
    new_df = quality.date_findings(
        *dimensions, store.scan(increments.DAILY_PLAYS, release, dates)
    )
    if not last_validated.number:
        return new_df
    unchanged_df = store.scan(DATE_FINDINGS, release).filter(
        ~in_partitions(F.col("date"), dates)
    )
    return unchanged_df.unionByName(new_df)


def _last_validated_release(store: TableStore, release: Release) -> Release:
    """Return the last validated release, or release 0 if its findings cannot be reused.

    Overwriting a dimension invalidates the findings, as deleted keys can orphan rows on any date.
    """
    if not release.has(DATE_FINDINGS):
        return Release()
    validated_number = int(release.last_runs["validate"].partition(".")[0])
    dimensions = (increments.MEDIA_STATE, increments.VISITOR_STATE)
    if any(
        release.replaced_in.get(table.name, 0) > validated_number
        for table in dimensions
    ):
        return Release()
    return store.earlier_release(validated_number)


def _tallies(load: Load, data_dir: str) -> DataFrame:
    if load.is_empty(EVENT_TALLIES):
        return quality.event_tallies(
            read_events(load.spark, data_dir), *file_identity_columns()
        )
    files = Manifest.of_tables(load.spark, data_dir, ["view_events"]).files
    existing_counts = join_lookup(
        load.read(EVENT_TALLIES), files, FILE_IDENTITY, "semi"
    )
    new_paths = [
        row.path for row in anti_join(files, existing_counts, FILE_IDENTITY).collect()
    ]
    events = filter_scan_by_paths(read_events(load.spark, data_dir), new_paths)
    return existing_counts.unionByName(
        quality.event_tallies(events, *file_identity_columns())
    )

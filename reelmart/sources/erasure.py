"""Anonymise long-inactive visitors while preserving all their plays.

Their keys and IP addresses are erased from the current tables, after which older table versions
must also be deleted. Versions written by this run are deleted automatically. This library never
deletes files from earlier runs: it lists them, and erasure is incomplete until they are removed.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators import dimensions
from reelmart.operators.frames import filter_not_null
from reelmart.operators.keyed import join_lookup, split_by_bloom_filter
from reelmart.scratch import temporary
from reelmart.sources import increments, snapshot_archive, validation, warehouse
from reelmart.sources.increments import DAILY_PLAYS, EVENTS, VISITOR_STATE
from reelmart.sources.manifests import INPUT_FILES
from reelmart.sources.merging import cached, distinct_partitions
from reelmart.sources.store import Load, TableStore

# Lists the paths that may still contain expired keys, one per line. Empty when none remain.
PENDING_FILE = "_pending_erasure.txt"

_TABLES_WITHOUT_VISITORS = {
    table.name
    for table in (
        increments.MEDIA_STATE,
        increments.MEASURE_STATE,
        increments.LATEST_STATS,
        increments.MERGED_EVENTS,
        increments.MERGED_SNAPSHOTS,
        INPUT_FILES,
        validation.EVENT_TALLIES,
        warehouse.SKIPPED_FILES,
        warehouse.STAR_CHECKS,
        warehouse.INGESTED_FILES,
        snapshot_archive.SNAPSHOT_NAMES,
        snapshot_archive.SNAPSHOT_INPUT_FILES,
        *snapshot_archive.LIVE_TABLES.values(),
        *snapshot_archive.ARCHIVE_TABLES.values(),
    )
}
_ERASABLE_TABLES = {
    table.name
    for table in (EVENTS, DAILY_PLAYS, VISITOR_STATE, validation.DATE_FINDINGS)
}


class ErasurePendingWarning(UserWarning):
    """Expired keys may remain in files that this run is not allowed to delete."""


def anonymise(store: TableStore, cutoff: date) -> list[str]:
    """Anonymise visitors with no plays on or after ``cutoff``.

    In the event, dimension and fact tables, they are merged into the null visitor and their IP
    addresses are set to null. Only date partitions containing their plays are rewritten. Returns
    the paths that may still contain their keys: old versions from earlier runs, and tables of other
    jobs that share the directory.
    """
    with warehouse.loading(store, "anonymise") as load:
        if not load.has(DAILY_PLAYS):
            raise warehouse.NotAWarehouseError(
                "Only the fact tells which visitors are active"
            )
        recent_plays = filter_not_null(load.read(DAILY_PLAYS), "visitor_id").filter(
            F.col("date") >= cutoff
        )
        # Materialize only the active keys, so no expired key is written to the shared directory.
        with temporary(recent_plays.select("visitor_id").distinct()) as active_keys:
            all_keys = load.read(DAILY_PLAYS).select("visitor_id").distinct()
            with cached(
                join_lookup(all_keys, active_keys, ["visitor_id"], "anti")
            ) as inactive_keys:
                _erase_inactive_visitors(load, active_keys, inactive_keys)
    store.expire_own_versions()
    other_tables = store.release().folders.keys() - _ERASABLE_TABLES
    candidate_paths = sorted([*store.old_versions(), *other_tables])
    pending_paths = [
        store.root / path
        for path in candidate_paths
        if path.split("/")[0] not in _TABLES_WITHOUT_VISITORS
    ]
    store.root.write_bytes(
        PENDING_FILE, "".join(f"{path}\n" for path in pending_paths).encode()
    )
    return pending_paths


def _erase_inactive_visitors(
    load: Load, active_keys: DataFrame, inactive_keys: DataFrame
) -> None:
    """Erase the keys and IP addresses of inactive visitors.

    Only rows that may match ``inactive_keys``, including the null key, are shuffled.
    """
    is_expired = F.col("expires")

    def split_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        candidates, unaffected = split_by_bloom_filter(
            df, inactive_keys.toDF(key), [key]
        )
        return flag_expired(candidates, key), unaffected

    def flag_expired(df: DataFrame, key: str) -> DataFrame:
        active_lookup = active_keys.select(
            F.col("visitor_id").alias(key), F.lit(True).alias("stays")
        )
        joined_df = join_lookup(df, active_lookup, [key])
        return joined_df.withColumn(
            "expires", F.isnotnull(key) & F.isnull("stays")
        ).drop("stays")

    def nullify_expired(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns(
            {name: F.when(~is_expired, F.col(name)) for name in columns}
        )

    visitors = flag_expired(load.read(VISITOR_STATE), "visitor_id")
    candidate_plays, _ = split_candidates(load.read(DAILY_PLAYS), "visitor_id")
    affected_dates = distinct_partitions(candidate_plays.filter(is_expired), "date")
    if not affected_dates and visitors.filter(is_expired).isEmpty():
        return

    plays, unaffected = split_candidates(
        load.read(DAILY_PLAYS, affected_dates), "visitor_id"
    )
    plays = DAILY_PLAYS.fold(nullify_expired(plays, "visitor_id"))
    writes = [
        partial(load.replace, DAILY_PLAYS, plays, affected_dates, kept=unaffected)
    ]
    if load.has(EVENTS):
        events, unaffected = split_candidates(
            load.read(EVENTS, affected_dates), "visitor_key"
        )
        events = nullify_expired(events, "visitor_key", "ip")
        writes.append(
            partial(load.replace, EVENTS, events, affected_dates, kept=unaffected)
        )
        anonymised_state = dimensions.visitor_state(events.filter(is_expired))
    else:
        country_without_ip = F.col("first_country").withField(
            "ip", F.lit(None).cast("string")
        )
        expired_visitors = visitors.filter(is_expired).withColumn(
            "first_country", country_without_ip
        )
        anonymised_state = nullify_expired(
            expired_visitors, "visitor_id", "first_ip"
        ).drop("expires")
    if load.has(VISITOR_STATE):
        retained_visitors = visitors.filter(~is_expired).drop("expires")
        null_visitor = VISITOR_STATE.fold(
            retained_visitors.filter(F.isnull("visitor_id")).union(anonymised_state)
        )
        updated_state = filter_not_null(retained_visitors, "visitor_id").union(
            null_visitor
        )
        writes.append(partial(load.replace, VISITOR_STATE, updated_state))
    load.drop(validation.DATE_FINDINGS)
    load.together(*writes)

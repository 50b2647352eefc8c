"""Register the star schema in Spark's catalog, so all sessions see each load once it commits.

No data is copied. Each stored table is an external table with one partition per directory. The
``current_star`` view reads the latest release's partitions, and each star table is a static view
that selects its rows from it. After a load, the new directories are added as partitions that no
view references yet, and a single statement then switches ``current_star`` atomically. As a result,
readers never see an empty or partially loaded table, queries never join tables from different
loads, and the cost is proportional to the number of changed partitions.
"""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelmart.operators.keyed import bloom_slot_and_mask_sql
from reelmart.sources.increments import (
    DAILY_PLAYS,
    MEASURE_STATE,
    MEDIA_STATE,
    VISITOR_STATE,
)
from reelmart.sources.store import (
    NULL_PARTITION,
    Release,
    Table,
    TableStore,
    load_number,
    get_partition_value,
)

# Superseded partitions stay registered for this many releases, so in-flight queries can finish.
KEPT_RELEASES = 64

CURRENT_STAR = "current_star"


class View(NamedTuple):
    """SQL definition of a star table, which exists if its first source table does."""

    tables: tuple[Table, ...]
    sql: str


VIEWS = {
    "dim_media": View(
        (MEDIA_STATE,),
        """SELECT media_id, description.title AS title, description.url AS url,
                  description.channel AS channel, description.created_at AS created_at,
                  try_cast(counters.play_count AS int) AS play_count,
                  counters.play_rate AS play_rate, counters.hours_watched AS hours_watched,
                  counters.engagement AS engagement,
                  try_cast(counters.visitors AS int) AS visitors_count,
                  try_cast(counters.load_count AS int) AS load_count
           FROM ({}) WHERE description IS NOT NULL AND counters IS NOT NULL""",
    ),
    "dim_visitor": View(
        (VISITOR_STATE,),
        "SELECT visitor_id, first_ip.ip AS ip_address, first_country.country AS country FROM ({})",
    ),
    "fact_media_engagement": View(
        (DAILY_PLAYS, MEASURE_STATE),
        """SELECT plays.media_id, visitor_id, date, play_count, stats.play_rate AS play_rate,
                  stats.hours_watched AS total_watch_time,
                  try_divide(share_sum, share_count) AS watched_percent_event,
                  curve.engagement AS watched_percent_media
           FROM ({}) plays LEFT JOIN ({}) measures
             ON plays.media_id <=> measures.media_id AND measures.media_id IS NOT NULL""",
    ),
}

# The aggregate function that each table's ``fold`` applies to non-key columns.
_AGGREGATES = {
    MEDIA_STATE: "max",
    VISITOR_STATE: "min",
    DAILY_PLAYS: "sum",
    MEASURE_STATE: "max",
}


def attach(store: TableStore, database: str) -> None:
    """Register the store's star schema in ``database``. Later loads by any job keep it in sync."""
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    with store.load("catalog") as load:
        load.add_database(database)
    sync_databases(store)


def sync_databases(store: TableStore) -> None:
    """Sync the databases attached to ``store`` to its latest release, regardless of their state."""
    spark, release = store.spark, store.release()
    for database in map(_quote_identifier, release.databases):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if star_tables(release):
            _update_star_view(store, release, database)


def star_tables(release: Release) -> list[str]:
    """Return the names of the star tables in ``release``."""
    return [name for name, view in VIEWS.items() if release.has(view.tables[0])]


def _update_star_view(store: TableStore, release: Release, database: str) -> None:
    spark = store.spark
    star_view = f"{database}.{CURRENT_STAR}"
    table_names = star_tables(release)
    # The suffix prevents name collisions between the external tables of different stores.
    suffix = _digest(store.root.path)
    external_tables = {
        table: f"{database}.{table.name}_{suffix}" for table in _AGGREGATES
    }
    queries = {
        table: _current_rows_sql(table, release, name)
        for table, name in external_tables.items()
    }
    digests = {
        table.name: _digest(f"{release.has(table)} {sql}")
        for table, sql in queries.items()
    }
    view_exists = spark.catalog.tableExists(star_view)
    current_props = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {star_view}").collect())
        if view_exists
        else {}
    )
    changed_tables = [
        table
        for table in external_tables
        if current_props.get(table.name) != digests[table.name]
    ]
    if not changed_tables:
        return
    for table in changed_tables:
        _sync_partitions(store, release, table, external_tables[table])
    _create_or_alter_view(spark, star_view, _star_rows_sql(queries))
    if current_props.get("star_tables") != " ".join(table_names):
        for name in table_names:
            view_sql = f"SELECT {name}.* FROM {star_view} WHERE table_name = '{name}'"
            _create_or_alter_view(spark, f"{database}.{name}", view_sql)
    # Set the properties last, so an update interrupted at any point is retried on the next sync.
    new_props = digests | {"star_tables": " ".join(table_names)}
    props_sql = ", ".join(f"{key} = '{value}'" for key, value in new_props.items())
    spark.sql(f"ALTER VIEW {star_view} SET TBLPROPERTIES ({props_sql})")


def _create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    # Use ALTER for an existing view, because replacing it would drop it first.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _star_rows_sql(source_queries: Mapping[Table, str]) -> str:
    """Build SQL that unions all star tables, each row as a struct column named after its table.

    Filters on ``table_name`` are resolved at planning time, so the other tables' files are not
    opened, and other predicates are still pushed down to the scans.
    """
    selects = []
    for name, (tables, template) in VIEWS.items():
        columns = (
            f"{'struct(*)' if alias == name else 'NULL'} AS {alias}" for alias in VIEWS
        )
        subquery = template.format(*map(source_queries.get, tables))
        selects.append(
            f"SELECT '{name}' AS table_name, {', '.join(columns)} FROM ({subquery})"
        )
    return " UNION ALL ".join(selects)


def _sync_partitions(
    store: TableStore, release: Release, table: Table, external_table: str
) -> None:
    """Add missing partitions and drop expired ones. Data files are not modified."""
    spark = store.spark
    partition_columns = ", ".join(["load", *table.partition_by])
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({table.schema}, load string)
            USING parquet PARTITIONED BY ({partition_columns}) LOCATION :path""",
        {"path": store.root / table.name},
    )
    registered = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    if missing := set(release.folders_of(table)) - registered:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(map(_partition_spec, missing))}"
        )
    oldest_release = store.earlier_release(release.number - KEPT_RELEASES)
    unused = registered - set(oldest_release.folders_of(table))
    if expired := [
        folder for folder in unused if load_number(folder) <= oldest_release.number
    ]:
        spark.sql(
            f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(map(_partition_spec, expired))}"
        )


def _current_rows_sql(table: Table, release: Release, external_table: str) -> str:
    """Build the SQL equivalent of ``TableStore.scan``.

    A Bloom filter on the delta keys limits the merge to base rows that may be affected.
    """
    columns = ", ".join(table.columns)
    keys = ", ".join(table.keys)

    def select_sql(folders: Collection[str], projection: str = columns) -> str:
        return f"SELECT {projection} FROM {external_table} WHERE {_partition_predicate(table, folders)}"

    compacted, bases, deltas = release.layout(table, release.folders_of(table))
    if not deltas:
        return select_sql(compacted)
    columns_with_hash, (slot, mask) = (
        f"{columns}, xxhash64({keys}) AS hashed",
        bloom_slot_and_mask_sql("hashed"),
    )
    bloom_sql = f"SELECT {slot} slot, bit_or({mask}) bits FROM ({select_sql(deltas, columns_with_hash)}) GROUP BY {slot}"

    def filter_base_sql(join_type: str) -> str:
        return f"""SELECT /*+ BROADCAST(noted) */ {columns} FROM ({select_sql(bases, columns_with_hash)})
            {join_type} JOIN ({bloom_sql}) noted ON {slot} = noted.slot AND ({mask} & ~noted.bits) = 0"""

    merge_exprs = (
        c if c in table.keys else f"{_AGGREGATES[table]}({c}) AS {c}"
        for c in table.columns
    )
    return f"""{select_sql(compacted)} UNION ALL {filter_base_sql("ANTI")} UNION ALL
        SELECT {", ".join(merge_exprs)} FROM ({filter_base_sql("SEMI")} UNION ALL {select_sql(deltas)}) GROUP BY {keys}"""


def _partition_predicate(table: Table, folders: Collection[str]) -> str:
    """Build a SQL predicate on the partition columns that selects ``folders``."""
    values_by_load = defaultdict(list)
    for folder in sorted(folders):
        values_by_load[folder.partition("/")[0].removeprefix("load=")].append(
            get_partition_value(folder)
        )
    load_predicates = []
    for load, values in values_by_load.items():
        conditions = [f"load = '{load}'"]
        for column in table.partition_by:
            date_literals = ", ".join(
                f"DATE '{value}'" for value in values if value != NULL_PARTITION
            )
            in_clauses = [f"{column} IN ({date_literals})"] * bool(date_literals)
            conditions.append(
                " OR ".join(
                    in_clauses + [f"{column} IS NULL"] * (NULL_PARTITION in values)
                )
            )
        load_predicates.append(
            " AND ".join(f"({condition})" for condition in conditions)
        )
    return " OR ".join(load_predicates) or "false"


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    assignments = (
        f"{c} = {'NULL' if value == NULL_PARTITION else repr(value)}"
        for c, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:10]

"""Households: visitor keys that are connected through shared IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.events import get_audiences
from reelmart.operators.frames import filter_not_null
from reelmart.operators.graphs import connected_components, label_groups
from reelmart.operators.keyed import join_lookup
from reelmart.scratch import materialize

# An IP address with more visitors than this is treated as a shared gateway, not a household.
MAX_VISITORS_PER_ADDRESS = 20


def households(
    events: DataFrame, max_visitors: int = MAX_VISITORS_PER_ADDRESS
) -> DataFrame:
    """Return each visitor's household ID (its smallest visitor key) and household size."""
    visitor_ips = materialize(
        filter_not_null(events, "visitor_key")
        .select(F.col("visitor_key").alias("node"), "ip")
        .distinct()
    )
    # Linking an IP's visitors to one representative gives the same components as linking all pairs.
    household_ips = (
        visitor_ips.filter(F.col("ip") != "")
        .groupBy("ip")
        .agg(F.count("*").alias("visitors"), F.min("node").alias("neighbour"))
        .filter(F.col("visitors").between(2, max_visitors))
    )
    edges = join_lookup(visitor_ips, household_ips, ["ip"], "inner").select(
        "node", "neighbour"
    )

    members = join_lookup(
        visitor_ips.select("node").distinct(), connected_components(edges), ["node"]
    )
    return label_groups(members.withColumn("group", F.coalesce("group", "node"))).toDF(
        "visitor_id", "household_id", "household_size"
    )


def household_reach(events: DataFrame) -> DataFrame:
    """Count the distinct viewers and households of each video."""
    household_lookup = households(events).select(
        F.col("visitor_id").alias("visitor_key"), "household_id"
    )
    return (
        join_lookup(get_audiences(events), household_lookup, ["visitor_key"])
        .groupBy("media_id")
        .agg(
            F.count("*").alias("viewers"),
            F.count_distinct("household_id").alias("households"),
        )
    )

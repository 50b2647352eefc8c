"""Graph algorithms implemented as iterative joins and aggregations.

Intermediate results are checkpointed to shared storage. This truncates the query plans, and losing
an executor only recomputes iterations since the last checkpoint. Only a few sums are collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.frames import union_all
from reelmart.operators.keyed import join_lookup
from reelmart.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``(node, neighbour, share)`` edges.

    A node's outgoing shares sum to 1. Dangling nodes distribute their score across all nodes.

    Each iteration uniformly redistributes the mass not propagated along edges (the teleport term).
    Computing that term would block every iteration. Instead, one unit per node is propagated along
    the edges and the resulting vector is kept at each step. The score is the sum of these vectors,
    with step k weighted by the teleport term from k iterations before the end.
    """
    edges = materialize(edges)
    node_mass = materialize(nodes.select("node", F.lit(1.0).alias("amount")))
    incoming_mass = F.sum(damping * F.col("amount") * F.col("share")).alias("amount")
    checkpoints = [node_mass.withColumn("step", F.lit(0))]
    pending = []
    for step in range(1, iterations + 1):
        node_mass = (
            join_lookup(edges, node_mass, ["node"], "inner")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(incoming_mass)
        )
        pending.append(node_mass.withColumn("step", F.lit(step)))
        if len(pending) == _CHECKPOINT_INTERVAL or step == iterations:
            checkpoints.append(materialize(union_all(pending)))
            node_mass = checkpoints[-1].filter(F.col("step") == step).drop("step")
            pending = []

    all_steps = union_all(checkpoints)
    mass_by_step = dict(all_steps.groupBy("step").agg(F.sum("amount")).collect())
    # Scores sum to 1 after every iteration, which determines each teleport term (latest first).
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            term * mass_by_step.get(step, 0)
            for step, term in enumerate(teleport_terms, start=1)
        )
        teleport_terms.insert(0, (1 - propagated) / mass_by_step.get(0, 1))
    weighted_mass = F.col("amount") * F.get(F.lit(teleport_terms), F.col("step"))
    return all_steps.groupBy("node").agg(F.sum(weighted_mass).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a component ``group``, given undirected ``(node, neighbour)`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into the neighbour with the smallest hash. The graph shrinks by a constant factor each time, so
    even a chain of millions of nodes takes only a few dozen iterations.
    """
    merges: list[DataFrame] = []
    edges = materialize(_symmetrize_edges(edges))
    while not edges.isEmpty():
        priorities = [
            F.struct(
                F.xxhash64(F.lit(len(merges)), endpoint), F.col(endpoint).alias("id")
            )
            for endpoint in edges.columns
        ]
        merge = materialize(
            edges.groupBy("node").agg(F.min(F.least(*priorities))["id"].alias("group"))
        )
        merges.append(merge)
        edges = materialize(
            contract_edges(edges, merge)
            .filter(F.col("node") != F.col("neighbour"))
            .distinct()
        )
    return resolve_merges(merges) if merges else edges.toDF("node", "group")


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace the ``node`` and ``neighbour`` of each edge with their groups."""
    for endpoint in ("node", "neighbour"):
        edges = (
            join_lookup(edges, groups.toDF(endpoint, "group"), [endpoint])
            .withColumn(endpoint, F.col("group"))
            .drop("group")
        )
    return edges


def resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose successive ``(node, group)`` mappings into each original node's final ``group``."""
    resolved = merges[-1]
    for merge in reversed(merges[:-1]):
        joined = join_lookup(merge, resolved.toDF("group", "later"), ["group"])
        resolved = joined.select("node", F.coalesce("later", "group").alias("group"))
    return resolved


def label_groups(members: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``smallest`` member and the ``size`` of its ``group``."""
    members = materialize(members)
    groups = members.groupBy("group").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return join_lookup(members, groups, ["group"]).select("node", "smallest", "size")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return non_loop_edges.union(non_loop_edges.select("neighbour", "node")).distinct()

"""Community detection in a weighted graph using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the largest modularity gain. Communities are then
contracted into the nodes of a smaller graph, and the process repeats. Each iteration is one Spark
query over the whole graph, materialized to shared storage.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import total, deterministic_uniform
from reelmart.operators.frames import union_all
from reelmart.operators.graphs import contract_edges, resolve_merges
from reelmart.operators.keyed import join_lookup
from reelmart.scratch import materialize

# Minimum modularity gains required to run another iteration or another level.
_MIN_SWEEP_GAIN = 0.01
_MIN_LEVEL_GAIN = 0.02

# Fraction of nodes that may move per iteration. The next value is used once the gain is too small.
_MOVE_FRACTIONS = (0.75, 0.2)


@dataclass(frozen=True)
class _CommunityAssignment:
    """Nodes with their current (``group``) and ``preferred`` communities.

    ``headroom`` is the sum of the estimated modularity gains of the preferred moves.
    """

    nodes: DataFrame
    modularity: float
    headroom: float


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``group``, treating ``(node, neighbour, weight)`` as undirected."""
    graph = _materialize_graph(edges.union(edges.select("neighbour", "node", "weight")))
    total_weight = graph.agg(total("weight")).first()[0]
    return _optimise_communities(graph, total_weight)[0].nodes.select("node", "group")


def _optimise_communities(
    graph: DataFrame, total_weight: float
) -> tuple[_CommunityAssignment, float]:
    """Return the best assignment found and its modularity gain over singleton communities."""
    degrees = graph.groupBy("node").agg(F.sum("weight").alias("degree"))
    singletons = _evaluate_communities(
        graph, degrees.withColumn("group", F.col("node")), total_weight
    )
    best = _optimize_modularity(graph, singletons, total_weight)
    if best.modularity - singletons.modularity >= _MIN_LEVEL_GAIN:
        members = best.nodes.select("node", "group")
        merged, gain = _optimise_communities(
            _materialize_graph(contract_edges(graph, members)), total_weight
        )
        if gain >= _MIN_SWEEP_GAIN:
            # Refine after merging whole communities, as some nodes may now fit another one better.
            reassigned = resolve_merges([members, merged.nodes.select("node", "group")])
            initial = _evaluate_communities(
                graph,
                reassigned.join(best.nodes.select("node", "degree"), "node"),
                total_weight,
            )
            best = _optimize_modularity(graph, initial, total_weight)
    return best, best.modularity - singletons.modularity


def _optimize_modularity(
    graph: DataFrame, best: _CommunityAssignment, total_weight: float
) -> _CommunityAssignment:
    """Run the local moving phase until modularity stops improving.

    Moving all nodes at once can oscillate indefinitely, so only a random subset moves in each
    iteration. Iterations that do not improve modularity are discarded.
    """
    iteration = 0
    for move_fraction in _MOVE_FRACTIONS:
        gain = _MIN_SWEEP_GAIN
        while min(gain, move_fraction * best.headroom) >= _MIN_SWEEP_GAIN:
            iteration += 1
            should_move = deterministic_uniform("node", iteration) < move_fraction
            group = (
                F.when(should_move, F.col("preferred"))
                .otherwise(F.col("group"))
                .alias("group")
            )
            candidate = _evaluate_communities(
                graph, best.nodes.select("node", "degree", group), total_weight
            )
            gain = candidate.modularity - best.modularity
            best = candidate if gain > 0 else best
    return best


def _evaluate_communities(
    graph: DataFrame, nodes: DataFrame, total_weight: float
) -> _CommunityAssignment:
    """Find each node's best community and compute the modularity of the current assignment.

    A node's score is its edge weight to a community minus the weight expected from their degrees.
    """
    is_current = F.col("group") == F.col("own")
    degree = F.col("degree").cast("double")
    other_members_degree = F.col("group_degree") - F.when(is_current, degree).otherwise(
        0
    )
    score = F.col("pull") - degree * other_members_degree / total_weight
    per_node = (
        _candidate_communities(graph, nodes)
        .groupBy("node", "degree", "own")
        .agg(
            F.max(F.struct(score.alias("fit"), is_current, "group")).alias("best"),
            F.max(F.when(is_current, score)).alias("own_fit"),
            total("loop").alias("loop"),
        )
    )
    scored = materialize(per_node.withColumnRenamed("own", "group"))
    modularity, potential_gain = scored.agg(
        total(
            (F.col("own_fit") + F.col("loop") - degree * degree / total_weight)
            / total_weight
        ),
        total(2 * (F.col("best.fit") - F.col("own_fit")) / total_weight),
    ).first()
    return _CommunityAssignment(
        scored.withColumn("preferred", F.col("best.group")), modularity, potential_gain
    )


def _candidate_communities(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """List each node's ``own`` and neighbouring communities, with the edge weight as ``pull``."""
    is_self_loop = F.col("node") == F.col("neighbour")
    weight = F.col("weight")
    neighbours = nodes.select(F.col("node").alias("neighbour"), "group")
    group_weights = (
        join_lookup(graph, neighbours, ["neighbour"])
        .groupBy("node", "group")
        .agg(
            total(F.when(~is_self_loop, weight)).alias("pull"),
            total(F.when(is_self_loop, weight)).alias("loop"),
        )
    )
    current_groups = nodes.select("node", "group", F.lit(0).alias("pull"))
    group_degrees = nodes.groupBy("group").agg(F.sum("degree").alias("group_degree"))
    candidates = join_lookup(
        union_all([group_weights, current_groups]), group_degrees, ["group"]
    )
    return join_lookup(candidates, nodes.withColumnRenamed("group", "own"), ["node"])


def _materialize_graph(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )

"""Merkle manifest for a dataset: a root hash over all rows and an inclusion proof for each row.

Each partition of the dataset has its own tree, and their subroots are the leaves of a top-level
tree. Each level is built with a self-join on computed sibling indexes, after which the first node
of each sibling group emits the parent. Proofs are propagated down from the root, so the number of
rows per join key never exceeds the tree's arity. Only digests are shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.steps import int_div, checkpoint_step, with_offsets
from reelmart.operators.keyed import join_lookup, anti_join
from reelmart.sources.folders import Folder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_POSITION_KEYS = ["part", "index"]
_PROOF_TYPE = "array<struct<before: string, after: string>>"

# A saved manifest consists of a table of leaves and this file, which is written last.
_HEADER_FILE = "manifest.json"


class CorruptManifestError(ValueError):
    """Raised when the leaves of a saved manifest do not hash to the expected root."""


@dataclass(frozen=True)
class Manifest:
    """Merkle trees for a dataset, stored as tables in the shared folder."""

    #: Columns included in each leaf hash. The first is the row id.
    fields: tuple[str, ...]
    arity: int
    #: Each row's ``id``, ``part``, ``index``, ``leaf`` and ``siblings``.
    leaves: DataFrame
    #: ``subroot``, ``root`` and ``proof`` of each parent of leaves, by ``part`` and ``index``.
    branches: DataFrame

    def root(self) -> str | None:
        """Return the root hash of the dataset, or ``None`` if it is empty."""
        row = self.branches.select("root").first()
        return row and row.root

    def entries(self) -> DataFrame:
        """Return the id, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row.

        A proof lists the sibling digests ``before`` and ``after`` the row's node at each level,
        from the leaf upwards. ``compute_root_from_proof`` uses it to verify a row independently.
        """
        return self._proved(self.leaves)

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify each of the ``entries`` against the row with the same id in a copy of the dataset.

        ``folded_root`` is the root computed from that row and the entry's proof, or null if the row
        is missing. ``verified`` is true if it equals the manifest's root. If several rows share the
        id, an unchanged row takes precedence, followed by the smallest leaf not in the manifest.
        """
        actual = df.select(
            F.col(self.fields[0]).alias("id"), leaf_hash(self.fields).alias("leaf")
        )
        actual = checkpoint_step(actual.distinct())
        unmatched = anti_join(actual, self.leaves, ["leaf"])
        changed = unmatched.groupBy("id").agg(F.min("leaf").alias("changed"))
        intact = actual.select("leaf", F.lit(True).alias("is_intact"))
        leaves = join_lookup(self.leaves, intact, ["leaf"])
        leaves = join_lookup(leaves, changed, ["id"], match_nulls=True)
        actual_leaf = F.when(F.col("is_intact"), F.col("leaf")).otherwise(
            F.col("changed")
        )
        return (
            self._proved(leaves.withColumn("presented", actual_leaf), "presented")
            .withColumn(
                "folded_root",
                compute_root_from_proof(F.col("presented"), F.col("proof")),
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("presented")
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Return the ids whose rows differ between ``df`` and the manifest; empty if all match.

        For each id, ``n_missing`` counts rows absent from ``df`` and ``n_added`` counts rows absent
        from the manifest, including duplicates. ``change`` is ``missing``, ``added``, or
        ``changed`` if both counts are nonzero.
        """
        key = self.fields[0]
        count_delta = F.col("surplus")
        expected = self.leaves.select("id", "leaf", F.lit(-1).alias("surplus"))
        actual = df.select(key, leaf_hash(self.fields), F.lit(1))
        net_counts = (
            expected.union(actual)
            .groupBy("id", "leaf")
            .agg(F.sum(count_delta).alias("surplus"))
        )
        count_exprs = {"n_missing": -count_delta, "n_added": count_delta}
        change_type = F.when(F.col("n_added") == 0, "missing").when(
            F.col("n_missing") == 0, "added"
        )
        return (
            net_counts.filter(count_delta != 0)
            .groupBy(F.col("id").alias(key))
            .agg(
                *(
                    F.sum(F.greatest(n, F.lit(0))).alias(name)
                    for name, n in count_exprs.items()
                )
            )
            .withColumn("change", change_type.otherwise("changed"))
        )

    def write(self, path: str) -> None:
        """Save the manifest to a new folder, for ``read_manifest`` in a later application."""
        folder = Folder(self.leaves.sparkSession, path)
        leaves = self.leaves.select("id", "part", "leaf")
        leaves.write.mode("errorifexists").parquet(folder / "leaves")
        header = {"fields": self.fields, "arity": self.arity, "root": self.root()}
        folder.create_text(
            _HEADER_FILE, json.dumps(header), draft=f"_{_HEADER_FILE}.draft"
        )

    def _proved(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        return _propagate_proofs(self.branches, leaves, self.arity).select(
            F.col("id").alias(self.fields[0]),
            "leaf",
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    part: str = "lang",
    arity: int = 8,
) -> Manifest:
    """Build the manifest of ``df``, with one tree for each value of the partition column ``part``.

    Within a partition, leaves are sorted in ascending order by the first of ``fields``. Each group
    of ``arity`` consecutive nodes, including a shorter final group, is replaced by the SHA-256 of
    their concatenated hex digests until only the subroot remains. The subroots, sorted bytewise by
    partition value, are combined into the root in the same way.

    Every row becomes a leaf, including duplicates. Null ids and the null partition sort first, and
    rows with the same id are ordered by leaf hash. Null and empty values hash differently, and long
    texts are not truncated. Other columns are ignored. Empty input has no entries and no root.
    """
    if arity < 2:
        raise ValueError(f"A node needs at least two children, not {arity}")
    # This encoding keeps null distinct from '', sorts it first, and avoids null-safe joins.
    part_key = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    hashed = df.select(
        F.col(fields[0]).alias("id"),
        part_key.alias("part"),
        leaf_hash(fields).alias("node"),
    )
    return _build_from_leaves(hashed, fields, arity)


def read_manifest(spark: SparkSession, path: str, root: str | None = None) -> Manifest:
    """Load a manifest saved to ``path`` by ``Manifest.write``, without reading the dataset.

    The trees are rebuilt from the leaves and validated against ``root``, which defaults to the
    saved root. Only a ``root`` stored elsewhere detects tampering with both leaves and saved root.
    """
    folder = Folder(spark, path)
    header = json.loads(folder.read_text(_HEADER_FILE))
    hashed = spark.read.parquet(folder / "leaves").withColumnRenamed("leaf", "node")
    manifest = _build_from_leaves(hashed, header["fields"], header["arity"])
    if manifest.root() != (expected := root or header["root"]):
        raise CorruptManifestError(
            f"The leaves in {path} do not give the root {expected}"
        )
    return manifest


def _build_from_leaves(
    hashed: DataFrame, fields: Sequence[str], arity: int
) -> Manifest:
    """Build a manifest from hashed rows with ``id``, ``part`` and ``node`` columns."""
    leaves = with_offsets(
        checkpoint_step(hashed), "index", F.lit(1), ["id", "node"], ["part"]
    )
    levels, subroots = _build_tree_levels(checkpoint_step(leaves), arity)

    top_leaves = subroots.select(
        F.col("part").alias("id"), F.lit("").alias("part"), "node"
    )
    top_levels, root_node = _build_tree_levels(
        checkpoint_step(with_offsets(top_leaves, "index", F.lit(1), ["id"])), arity
    )

    proofs = root_node.select(
        *_POSITION_KEYS,
        F.col("node").alias("root"),
        F.array().cast(_PROOF_TYPE).alias("proof"),
    )
    for level in reversed(top_levels):
        proofs = _propagate_proofs(
            proofs.select(*_POSITION_KEYS, "root", "proof"), level, arity
        )
    proofs = proofs.withColumns(
        {"part": F.col("id"), "index": F.lit(0).cast("long"), "subroot": F.col("node")}
    )
    proof_cols = [*_POSITION_KEYS, "subroot", "root", "proof"]
    for level in reversed(levels[1:]):
        proofs = _propagate_proofs(proofs.select(*proof_cols), level, arity)
    leaf_level = levels[0].withColumnRenamed("node", "leaf")
    return Manifest(
        tuple(fields), arity, leaf_level, checkpoint_step(proofs.select(*proof_cols))
    )


def leaf_hash(fields: Sequence[str]) -> Column:
    """Hash ``fields`` with SHA-256, each encoded as ``{UTF-8 length}:{value}`` or ``-`` if null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return _digest(*(F.coalesce(value, F.lit("-")) for value in length_prefixed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step.before, node, step.after)
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered by level and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return _digest(F.array_join(siblings, ""))


def _digest(*cols: Column) -> Column:
    return F.sha2(F.concat(*cols), 256)


def _build_tree_levels(
    nodes: DataFrame, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the tree levels from ``nodes`` upwards (at least one) and each partition's root."""
    max_index = nodes.agg(F.max("index")).first()[0] or 0
    levels = []
    while max_index or not levels:
        levels.append(checkpoint_step(_with_siblings(nodes, arity)))
        # A partition's only node is already its root, so it is promoted unchanged.
        parent_hash = F.coalesce(
            _digest(F.col("node"), F.col("siblings.after")), F.col("node")
        )
        nodes = (
            levels[-1]
            .filter(F.col("index") % arity == 0)
            .select(
                "part",
                int_div("index", arity).alias("index"),
                parent_hash.alias("node"),
            )
        )
        max_index //= arity
    return levels, nodes


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``siblings``, the digests before and after a node in its group, or null for a root."""
    index = F.col("index")
    if arity == 2:
        sibling_indices = [index.bitwiseXOR(1)]
    else:
        sibling_indices = [
            index - index % arity + (index + offset) % arity
            for offset in range(1, arity)
        ]
    sibling_keys = nodes.select(
        *_POSITION_KEYS, F.explode(F.array(*sibling_indices)).alias("at")
    )
    sibling_groups = (
        sibling_keys.join(
            nodes.select("part", index.alias("at"), "node").hint("merge"),
            ["part", "at"],
        )
        .groupBy(*_POSITION_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("others"))
    )
    sides = {
        "before": F.filter("others", lambda sibling: sibling.at < index),
        "after": F.filter("others", lambda sibling: sibling.at > index),
    }
    siblings = F.struct(
        *(F.concat_ws("", side.node).alias(name) for name, side in sides.items())
    )
    has_parent = (index > 0) | F.isnotnull("others")
    joined = nodes.join(sibling_groups.hint("merge"), _POSITION_KEYS, "left")
    return joined.select(*nodes.columns, F.when(has_parent, siblings).alias("siblings"))


def _propagate_proofs(parents: DataFrame, level: DataFrame, arity: int) -> DataFrame:
    """Join each node in ``level`` to its parent and prepend its siblings to the parent's proof."""
    # Force a sort-merge join: proofs compress so well that their file size may trigger a broadcast.
    parent_proofs = parents.withColumnRenamed("index", "parent").hint("merge")
    joined = level.withColumn("parent", int_div("index", arity)).join(
        parent_proofs, ["part", "parent"]
    )
    return joined.withColumn(
        "proof", F.concat(F.array_compact(F.array("siblings")), "proof")
    )

"""Test the Merkle manifest against a pure Python reference implementation."""

from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelmart.llm.manifest import (
    DOCUMENT_FIELDS,
    CorruptManifestError,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    read_manifest,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_document_rows
from tests.support import assert_same_rows, collect_rows, collect_tuples


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = (row.get(name) for name in DOCUMENT_FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of ``nodes`` and an inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, position in zip(proofs, positions):
            group, slot = groups[position // arity], position % arity
            proof.append(
                {"before": "".join(group[:slot]), "after": "".join(group[slot + 1 :])}
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest_entries(rows: list[dict], arity: int = 8) -> list[dict]:
    def nulls_first(value) -> tuple:
        return (
            ()
            if value is None
            else (value.encode() if isinstance(value, str) else value,)
        )

    subtrees = []
    for lang in sorted({row.get("lang") for row in rows}, key=nulls_first):
        leaves = [
            (row.get("doc_id"), reference_leaf_hash(row))
            for row in rows
            if row.get("lang") == lang
        ]
        leaves.sort(key=lambda pair: (nulls_first(pair[0]), pair[1]))
        subtrees.append(
            (leaves, *reference_merkle_tree([leaf for _, leaf in leaves], arity))
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in subtrees], arity
    )
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": leaf_proof + subroot_proof,
        }
        for (leaves, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for (doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    ]


def make_unbalanced_tree_rows() -> list[dict]:
    """Build rows whose language partitions cover the edge cases of tree shape.

    Includes partitions with a single leaf, only full sibling groups, and a final group of one
    leaf. There are more partitions than fit in one sibling group.
    """
    sizes = {
        None: 2,
        "": 1,
        "en": 65,
        "de": 8,
        "é": 9,
        "Z": 1,
        "😀": 3,
        "\uffff": 1,
        "-": 16,
    }
    rows = [{"lang": lang} for lang, size in sizes.items() for _ in range(size)]
    rows = [
        row | {"doc_id": n * 37 % 211, "text": f"Text {n}"}
        for n, row in enumerate(rows)
    ]
    edge_cases = make_document_rows(
        [*EDGE_CASE_TEXTS, "long " * 200_000], lang="-", source="ü:1", n_chars=-5
    )
    return [
        *rows,
        *edge_cases,
        edge_cases[3],
        edge_cases[3] | {"text": "Other"},
        {"lang": "-"},
        {"lang": "-"},
    ]


@pytest.mark.parametrize("arity", [2, 8])
def test_entries_match_reference(spark, arity):
    manifest = build_manifest(
        documents(spark, make_unbalanced_tree_rows()), arity=arity
    )
    expected = reference_manifest_entries(make_unbalanced_tree_rows(), arity)
    assert_same_rows(collect_rows(manifest.entries()), expected)
    assert manifest.root() == expected[0]["root"]

    proof = F.col("proof")
    derived_df = manifest.entries().select(
        compute_root_from_proof(F.col("leaf"), proof), proof_digest(proof)
    )
    assert collect_tuples(derived_df.toDF("root", "digest").distinct()) == {
        (
            row["root"],
            digest(*(step["before"] + step["after"] for step in row["proof"])),
        )
        for row in expected
    }


def test_audit_detects_changed_and_missing_rows(spark):
    rows = [{"doc_id": n, "text": f"Text {n}", "lang": "ab"[n % 2]} for n in range(20)]
    rows += [{"doc_id": 7, "text": "Second version"}, {"text": "No id"}, dict(rows[0])]
    manifest = build_manifest(documents(spark, rows))
    # The copy is corrupted on purpose.
    copy = [dict(row) for row in rows if row.get("doc_id") != 19]
    copy[2]["text"], copy[3]["source"], copy[4]["lang"], copy[7]["text"] = (
        "text 2",
        "",
        "b",
        None,
    )
    audit_rows = collect_rows(manifest.audit(documents(spark, copy)))

    assert len(audit_rows) == len(rows)
    failed = {
        row["leaf"]: row["folded_root"] for row in audit_rows if not row["verified"]
    }
    assert failed.keys() == {reference_leaf_hash(rows[n]) for n in (2, 3, 4, 7, 19)}
    assert [leaf for leaf, root in failed.items() if root is None] == [
        reference_leaf_hash(rows[19])
    ]


def test_manifest_round_trips_and_reports_all_differences(spark, tmp_path):
    rows = [
        {"doc_id": n, "text": f"Text {n}", "lang": (None, "")[n % 2]} for n in range(4)
    ]
    rows += [{"text": "No id"}, dict(rows[3])]
    build_manifest(documents(spark, rows), arity=3).write(str(tmp_path / "a manifest"))
    manifest = read_manifest(
        spark,
        str(tmp_path / "a manifest"),
        reference_manifest_entries(rows, 3)[0]["root"],
    )
    assert_same_rows(
        collect_rows(manifest.entries()), reference_manifest_entries(rows, 3)
    )
    assert manifest.differences(documents(spark, rows[::-1])).isEmpty()

    # The copy is corrupted on purpose.
    copy = [rows[0], rows[1], rows[1], rows[2] | {"text": None}, rows[3], {"doc_id": 9}]
    assert collect_tuples(manifest.differences(documents(spark, copy))) == {
        (1, 0, 1, "added"),
        (2, 1, 1, "changed"),
        (3, 1, 0, "missing"),
        (9, 0, 1, "added"),
        (None, 1, 0, "missing"),
    }


def test_read_manifest_rejects_missing_leaf_or_root_mismatch(spark, tmp_path):
    manifest = build_manifest(documents(spark, [{"doc_id": n} for n in range(3)]))
    manifest.write(str(tmp_path / "whole"))
    replace(manifest, leaves=manifest.leaves.filter("id < 2")).write(
        str(tmp_path / "cut")
    )
    for name, root in (("whole", digest("another dataset")), ("cut", None)):
        with pytest.raises(CorruptManifestError):
            read_manifest(spark, str(tmp_path / name), root)


def test_single_leaf_equals_root(spark):
    row = {"doc_id": 1, "text": "Alone"}
    (entry,) = collect_rows(build_manifest(documents(spark, [row])).entries())
    assert entry["leaf"] == entry["subroot"] == entry["root"] == digest("1:1---5:Alone")
    assert entry["proof"] == []


def test_empty_table_has_no_root(no_documents):
    manifest = build_manifest(no_documents)
    assert manifest.root() is None and manifest.audit(no_documents).isEmpty()
    with pytest.raises(ValueError):
        build_manifest(no_documents, arity=1)

"""Test source mixing: target sizes, sampling and output order."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.llm import mixing, queries
from reelmart.llm.corpus import WORD
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    with_invalid_ids,
)
from tests.support import make_df, collect_rows, settings, collect_tuples

SOURCES = ["", "B", "a", "z", "é", "～", "😀", None]


def reference_targets(sizes: dict) -> dict:
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sizes)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    lengths = {
        "": [9],
        "B": [150] * 4,
        "a": [6000, 1],
        "z": [],
        "é": [70] * 20,
        "～": [40] * 9,
    }
    lengths |= {"😀": [333] * 3, None: [64] * 12}
    texts = [
        (s, generate_text(n, size))
        for s, sizes in lengths.items()
        for n, size in enumerate(sizes)
    ]
    texts += [("z", None), *(("é", text) for text in EDGE_CASE_TEXTS)]
    return [
        row | {"source": s}
        for row, (s, _) in zip(make_document_rows([t for _, t in texts]), texts)
    ]


def run_mix(spark, rows: list[dict], num_partitions: int) -> mixing.Mix:
    weight = F.get(F.lit([5, 2, 1]), (F.col("source_rank") % 3).cast("int"))
    docs_df = documents(spark, with_invalid_ids(rows), num_partitions)
    return mixing.mix_sources(docs_df, weight, block_words=32, shard_blocks=40)


def test_mix_meets_targets_and_is_deterministic(spark, rows):
    words = {row["doc_id"]: re.findall(WORD, row["text"] or "") for row in rows}
    source_by_doc = {row["doc_id"]: row["source"] for row in rows}
    sizes = {
        s: sum(len(words[n]) for n in words if source_by_doc[n] == s) for s in SOURCES
    }
    targets = reference_targets(sizes)
    mix = run_mix(spark, rows, 3)
    assert dict(collect_tuples(mix.sources, "source", "target")) == pytest.approx(
        targets
    )
    assert collect_tuples(mix.documents, "doc_id", "size") == {
        (n, len(w)) for n, w in words.items()
    }

    spans = collect_rows(mix.spans.orderBy("slot", "offset"))
    sampled_sizes = Counter()
    slot_sizes = Counter()
    word_positions = defaultdict(list)
    shard_sources = defaultdict(set)
    for span in spans:
        assert span["offset"] == slot_sizes[span["slot"]]
        slot_sizes[span["slot"]] += span["n_words"]
        sampled_sizes[source_by_doc[span["doc_id"]]] += span["n_words"]
        start = span["first_word"]
        word_positions[span["doc_id"], span["epoch"]] += range(
            start, start + span["n_words"]
        )
        shard_sources[span["shard"]].add(source_by_doc[span["doc_id"]])
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        list(slot_sizes) == list(range(len(slot_sizes)))
        and max(slot_sizes.values()) == 32
    )
    assert all(
        epoch < 3 and len(set(p)) == len(p) for (_, epoch), p in word_positions.items()
    )
    assert all(len(shard_sources[shard]) >= 4 for shard in range(len(slot_sizes) // 40))
    assert (
        collect_rows(run_mix(spark, rows, 5).spans.orderBy("slot", "offset")) == spans
    )

    docs_df = documents(spark, with_invalid_ids(rows))
    mixed_df = mixing.select_mixed_documents(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    sampled_words = [
        (row["doc_id"], re.findall(WORD, row["text"])) for row in collect_rows(mixed_df)
    ]
    assert sorted(sampled_words) == sorted(
        (doc_id, [words[doc_id][n] for n in sorted(positions)])
        for (doc_id, _), positions in word_positions.items()
    )


def test_slot_assignment_spreads_large_source_across_partitions(spark):
    sources_df = make_df(
        spark,
        "source_rank long, source_size long, target double",
        [{"source_rank": 0, "source_size": 64_000, "target": 64_000.0}],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        slots_df = mixing._assign_blocks_to_slots(
            sources_df, block_words=32, shard_blocks=40, seed=0
        )
        assignments = collect_tuples(slots_df.select("block", F.spark_partition_id()))
    assert sorted(block for block, _ in assignments) == list(range(2000))
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values()) <= 1000
    )


def test_permute_index_is_bijective(spark):
    pairs_df = spark.range(1, 60).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted_df = pairs_df.withColumn(
        "image", mixing.permute_index(F.col("col"), F.col("id"), F.lit(1))
    )
    assert collect_tuples(permuted_df, "id", "image") == collect_tuples(pairs_df)
    assert permuted_df.filter("col = image").count() < 150


def test_corpus_without_words_returns_empty_mix(spark, no_documents):
    assert queries.build_weighted_mix(no_documents).spans.isEmpty()
    mix = queries.build_weighted_mix(
        documents(spark, make_document_rows(EDGE_CASE_TEXTS[:3]))
    )
    assert collect_tuples(mix.sources, "source", "source_size", "target") == {
        (None, 0, 0.0)
    }
    assert mix.spans.isEmpty()

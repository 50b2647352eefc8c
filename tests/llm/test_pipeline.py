"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from collections import Counter
from itertools import pairwise

import corpus_pipeline
from reelmart.llm import queries
from reelmart.llm.steps import checkpoint_step
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_rows, settings

FOOTER = "\nAll rights reserved."


def test_each_stage_produces_expected_output(spark, tmp_path):
    # "Grumblefizz" is a made-up insult.
    toxic_ids = set(range(0, 240, 6))
    texts = {n: generate_text(n, 150, "bcdfghklmnp") for n in range(240)}
    texts |= {n: texts[n] + " grumblefizz" * 3 for n in toxic_ids}
    texts |= {
        1000: texts[1],
        1001: texts[1].upper(),
        1002: generate_text(1002, 9_000, "bcdfghklmnp"),
    }
    rows = [
        {"doc_id": n, "text": t + FOOTER, "source": f"s{n % 11}"}
        for n, t in texts.items()
    ]
    rows += [
        {"doc_id": 2000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    labels = [{"doc_id": n, "toxic": int(n in toxic_ids)} for n in range(200)]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs_df = documents(spark, [*rows, rows[2], {"text": "no id"}])
    columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = checkpoint_step(stage(spark, docs_df, str(tmp_path)))
        results.append(collect_rows(docs_df))
    non_toxic, stripped, deduplicated, mixed, pieces = results

    def get_doc_ids(result: list[dict]) -> set[int]:
        return {row["doc_id"] for row in result}

    assert get_doc_ids(non_toxic) == get_doc_ids(rows) - toxic_ids | {None}
    assert get_doc_ids(stripped) == get_doc_ids(non_toxic) - {None}
    assert not any(FOOTER in (row["text"] or "") for row in stripped)
    assert get_doc_ids(stripped) - get_doc_ids(deduplicated) == {1000, 1001, 2001, 2002}
    doc_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        get_doc_ids(mixed) < get_doc_ids(deduplicated) and max(doc_counts.values()) == 3
    )
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
        == doc_counts
    )


def test_packing_preserves_mix_shard_and_slot_order(spark):
    rows = [
        {"doc_id": n, "text": generate_text(n, 400), "source": f"s{n // 60}"}
        for n in range(180)
    ]
    docs_df = documents(spark, rows)
    spans = collect_rows(
        queries.build_weighted_mix(docs_df).spans.orderBy("shard", "slot", "offset")
    )
    expected = [
        doc_id for doc_id, _ in dict.fromkeys((s["doc_id"], s["epoch"]) for s in spans)
    ]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = checkpoint_step(corpus_pipeline.mix_sources(spark, docs_df, ""))
    assert len(mixed_df.inputFiles()) > 1
    pieces_df = corpus_pipeline.pack_sequences(spark, mixed_df, "").filter("start = 0")
    packed_doc_ids = [
        piece["doc_id"]
        for piece in collect_rows(pieces_df.orderBy("sequence_id", "offset"))
    ]
    assert packed_doc_ids == expected and len(set(packed_doc_ids)) < len(packed_doc_ids)
    assert not any(prev_id == next_id for prev_id, next_id in pairwise(packed_doc_ids))
    assert (
        sum(
            prev_id // 60 != next_id // 60
            for prev_id, next_id in pairwise(packed_doc_ids)
        )
        > 10
    )


def test_in_memory_rows_are_packed_in_input_order(spark):
    docs_df = make_df(
        spark, "doc_id long, text string", [{"doc_id": n} for n in (3, 1, 2)]
    )
    pieces = collect_rows(
        corpus_pipeline.pack_sequences(spark, docs_df, "").orderBy("offset")
    )
    assert [(piece["doc_id"], piece["length"]) for piece in pieces] == [
        (3, 1),
        (1, 1),
        (2, 1),
    ]


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Weighted mixing of corpus sources, using only DataFrame functions.

Each source's words are concatenated and split into fixed-length blocks. The mix is a sequence of
slots, each holding one block, grouped into equal-sized shards. The number of slots per source is
sampled for each shard; a source's slots are then filled with its blocks in a pseudorandom order
that changes every epoch. Only counts and positions are shuffled, and the result is deterministic
for a given seed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import (
    WORD,
    deduplicate_by_key,
    replace_document_text,
    text_or_empty,
)
from reelmart.llm.steps import ceil_div, int_div, checkpoint_step, with_offsets
from reelmart.operators.frames import with_column_no_pushdown
from reelmart.operators.keyed import join_lookup

_SWAP_STEPS = 24
_WORD_WITH_GAP = rf"[\x20\x09-\x0D]*+{WORD}"


@dataclass(frozen=True)
class Mix:
    """A corpus mix, represented as the word ranges sampled from each document."""

    #: ``source``, ``source_rank``, ``source_size``, ``weight`` and ``target``.
    sources: DataFrame
    #: ``doc_id``, ``source_rank`` and ``size``, for all documents.
    documents: DataFrame
    #: Spans of ``n_words`` words starting at ``first_word`` of ``doc_id``, placed at ``offset`` in
    #: a ``slot`` of a ``shard``. ``epoch`` is the index of the pass over the span's source.
    spans: DataFrame


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the corpus word count, from each source in proportion to ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``, the source's
    zero-based rank in code point order, nulls last. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed by weight. The mix meets each target exactly,
    to the nearest word, and samples no word more than ``max_epochs`` times.

    Null and blank texts have no words and are never sampled. Long texts span multiple blocks. A
    null source is treated as a regular source, and a null or negative weight as 0. Null and
    duplicate ids are handled as in ``deduplicate_by_key``. Other columns are ignored, and empty
    input produces an empty mix.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    doc_sizes = checkpoint_step(
        deduplicate_by_key(docs.select("doc_id", "source", "text")).select(
            "doc_id", "source", word_count.alias("size")
        )
    )
    sources = _with_targets(_rank_sources(doc_sizes, weight), share, max_epochs)
    documents = join_lookup(
        doc_sizes, sources.select("source", "source_rank"), ["source"], match_nulls=True
    ).select("doc_id", "source_rank", "size")

    slots = _assign_blocks_to_slots(sources, block_words, shard_blocks, seed)
    span_end = F.least("end", F.col("block_start") + F.col("block_size"))
    spans = (
        _pack_blocks(documents, block_words)
        # Force a sort-merge join: Spark's pre-explode size estimate makes slots look broadcastable.
        .join(slots.hint("merge"), ["source_rank", "block"])
        .withColumn("n_words", span_end - F.col("start"))
        .filter(F.col("n_words") > 0)
        .select("shard", "slot", "epoch", "doc_id", "first_word", "n_words", "offset")
    )
    return Mix(sources, documents, spans)


def select_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampled rows of ``docs``, one per document and epoch in which it was sampled.

    Rows are sorted by the shard, slot and offset of their first span. A document sampled twice
    appears twice with the same id. A partially sampled document contains only the sampled words,
    in their original order and with their leading whitespace.
    """
    ranges = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
    sampled = mix.spans.groupBy("doc_id", "epoch").agg(
        ranges.alias("ranges"),
        F.sum("n_words").alias("n_words"),
        F.min(F.struct("slot", "offset")).alias("place"),
    )
    sampled_docs = (
        deduplicate_by_key(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(sampled.join(mix.documents, "doc_id"), "doc_id")
    )
    is_partial = F.col("n_words") < F.col("size")
    words = F.regexp_extract_all("row.text", F.lit(_WORD_WITH_GAP), 0)
    sampled_docs = with_column_no_pushdown(
        sampled_docs, "words", F.when(is_partial, words)
    )
    slices = F.transform(
        "ranges",
        lambda r: F.slice(
            "words", (r.first_word + 1).cast("int"), r.n_words.cast("int")
        ),
    )
    text = F.when(is_partial, F.array_join(F.flatten(slices), "")).otherwise(
        F.col("row.text")
    )
    positioned = sampled_docs.select(
        F.col("row").withField("text", text).alias("row"), "place.*"
    )
    return replace_document_text(
        positioned.orderBy("slot", "offset"), F.col("row.text")
    )


def permute_index(index: Column, size: Column, *key: Column | str) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and
    maps each index independently, so no sort is needed.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, step), size) - value, size)
        swap_hash = F.xxhash64(*key, step, F.greatest(value, partner))
        return F.when(swap_hash < 0, partner).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_STEPS)), index.cast("long"), swap_or_not
    )


def _rank_sources(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("unnamed", F.col("source").isNull())
    ranked = with_offsets(sources, "source_rank", F.lit(1), ["unnamed", "source"]).drop(
        "unnamed"
    )
    return checkpoint_step(
        ranked.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` word counts, scaling up weights until uncapped sources absorb the excess."""
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total - capped_words) / uncapped_weight) <= scale
        ):
            target = F.least(cap.cast("double"), F.col("weight") * scale)
            return sources.withColumn("target", target)
        scale = next_scale


def _pack_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document and ``block``, with ``start`` and ``end`` source offsets."""
    positioned = with_offsets(
        documents.filter(F.col("size") > 0),
        "position",
        F.col("size"),
        ["doc_id"],
        ["source_rank"],
    )
    position = F.col("position")
    end = F.col("position") + F.col("size")
    blocks = F.sequence(int_div(position, block_words), int_div(end - 1, block_words))
    block_start = F.col("block") * block_words
    start = F.greatest(position, block_start)
    return positioned.withColumn("block", F.explode(blocks)).select(
        "source_rank",
        "block",
        "doc_id",
        block_start.alias("block_start"),
        start.alias("start"),
        F.least(end, block_start + block_words).alias("end"),
        (start - position).alias("first_word"),
        (start - block_start).alias("offset"),
    )


def _assign_blocks_to_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``block`` assigned to each ``slot`` and its ``block_size`` in words."""
    size, quota = F.col("source_size"), F.col("quota")
    blocks_per_epoch = ceil_div(size, block_words)
    draws = int_div(quota, size) * blocks_per_epoch + ceil_div(
        quota % size, block_words
    )
    quotas = (
        sources.withColumn("quota", F.round("target").cast("long"))
        .filter(quota > 0)
        .select("source_rank", "source_size", "quota", draws.alias("draws"))
    )
    shard_counts = _sample_shard_counts(quotas, shard_blocks, seed)
    slots = (
        with_offsets(
            shard_counts, "first_draw", F.col("count"), ["shard"], ["source_rank"]
        )
        .select("*", F.posexplode("slots").alias("number", "slot"))
        .withColumn("draw", F.col("first_draw") + F.col("number"))
        .withColumns(
            {
                "epoch": int_div("draw", blocks_per_epoch),
                "turn": F.col("draw") % blocks_per_epoch,
            }
        )
    )
    # A source's last block may be partial. If so, it stays last in each epoch, so all earlier draws
    # are full blocks and a truncated epoch ends at the exact word count.
    n_full_blocks = int_div(size, block_words)
    draw_index = F.col("turn")
    block = permute_index(
        draw_index, n_full_blocks, F.lit(seed), "source_rank", "epoch"
    )
    remaining_words = (
        F.least(size, quota - F.col("epoch") * size) - draw_index * block_words
    )
    return slots.select(
        "shard",
        "slot",
        "source_rank",
        "epoch",
        F.when(draw_index < n_full_blocks, block).otherwise(draw_index).alias("block"),
        F.least(remaining_words, F.lit(block_words)).alias("block_size"),
    )


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return the ``slots`` assigned to each source in each ``shard``, and their ``count``.

    A shard's counts are a multinomial sample conditioned on each source's total ``draws`` across
    all shards: independent sampling would miss small targets and exceed the epoch limit. Each draw
    therefore gets a global index (``ticket``), which a permutation maps to a slot.
    """
    total_draws = quotas.agg(F.sum("draws")).first()[0] or 0
    start = F.col("first_ticket")
    end = F.col("first_ticket") + F.col("draws")
    chunks = (
        with_offsets(quotas, "first_ticket", F.col("draws"), ["source_rank"])
        .withColumn(
            "bundle", F.explode(F.sequence(start, end - 1, F.lit(shard_blocks)))
        )
        .repartition("bundle")
    )
    draw_indices = F.sequence(
        "bundle", F.least(F.col("bundle") + shard_blocks, end) - 1
    )
    return (
        chunks.withColumn("ticket", F.explode(draw_indices))
        .withColumn(
            "slot", permute_index(F.col("ticket"), F.lit(total_draws), F.lit(seed))
        )
        .withColumn("shard", int_div("slot", shard_blocks))
        .groupBy("shard", "source_rank", "source_size", "quota")
        .agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
        )
    )

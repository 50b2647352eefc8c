"""ORC storage for a tokenized corpus, sorted by document id.

``tokens/`` holds one row per document. ORC stores the token ids as run-length encoded integers, in
stripes that can be read in parallel. Each stripe has a row index with ``doc_id`` min/max statistics
and a Bloom filter per row group, so a lookup skips nearly all data. ``shards/`` holds each file's
offset in the global token stream. It is written last, so it also serves as the completion marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.batches import to_list_array, split_batches
from reelmart.llm.corpus import valid_utf8_text
from reelmart.llm.steps import shuffles_freed, with_offsets
from reelmart.llm.tokens import encoder_for, read_tokenizer_definition
from reelmart.shipping import ship_library

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_docs long, n_tokens long, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings: stripes control read parallelism, and row groups data skipping."""

    stripe_bytes: int = 16 << 20
    row_group_docs: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.stripe.size.check.ratio": "1.0",
            "orc.rows.between.memory.checks": str(self.row_group_docs),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.row_group_docs),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write them to a new store at ``path``.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task streams its
    partition to one file.

    Null or empty text is encoded as just ``end_id``, and long texts are not split across rows. All
    rows are written: those with duplicate ids are ordered by text, and null ids sort first. Other
    columns are ignored. Empty input produces an empty store. Fails if the store already exists.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = read_tokenizer_definition(tokenizer_path)
    tokenized_docs = (
        docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _encode_shard(batches, definition, end_id), _TOKENS_SCHEMA
        )
    )
    with shuffles_freed(spark):
        tokenized_docs.write.mode("errorifexists").options(**layout.options()).orc(
            f"{path}/tokens"
        )
    shard_stats = (
        _read_token_files(spark, path)
        .groupBy("shard")
        .agg(F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    )
    shard_metadata = with_offsets(
        shard_stats, "shard_start", F.col("n_tokens"), ["shard"]
    )
    shard_metadata.write.mode("errorifexists").orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str, ids: Column | str = "ids") -> DataFrame:
    """Read ``doc_id``, ``n_tokens``, ``ids`` and ``start`` for every document in a store.

    ``start`` is the total token count of all earlier documents. Filters on ``doc_id`` are pushed
    down to the file statistics, row indexes and Bloom filters. ``ids`` may be an expression over
    that column, such as a checksum, which is then evaluated during the scan.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    return (
        _read_token_files(spark, path)
        .select("doc_id", "shard", "shard_offset", "n_tokens", ids)
        .join(shards, "shard")
        .withColumn("start", F.col("shard_start") + F.col("shard_offset"))
        .drop("shard", "shard_start", "shard_offset")
    )


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in split_batches(batches):
        ids, offsets = encoder_for(definition).encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id, np.int32),
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids.view("<i4"), offsets),
            }
        )
        tokens_written += len(ids)

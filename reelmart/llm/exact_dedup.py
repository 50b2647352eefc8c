"""Skew-resistant exact deduplication that stays parallel when one text dominates the corpus.

Duplicates are aggregated in three stages: within each input task, then by salted digest, and
finally by digest. Every stage groups by content as well as digest, so a hash collision can never
merge two different texts. Only built-in DataFrame functions are used.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import WHITESPACE, deduplicate_by_key, text_or_empty
from reelmart.llm.steps import checkpoint_step
from reelmart.operators.frames import with_column_no_pushdown
from reelmart.operators.keyed import join_lookup


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, *, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Map each document to the canonical document of its duplicate group.

    Texts are duplicates if they are identical after removing whitespace. The text with the most code
    points is kept, with ties broken by smallest ``doc_id``. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and the ``digest`` of the text without whitespace.

    Each task shuffles one row per distinct text, and the final stage receives at most ``salts``
    rows per text.

    Null, empty and blank texts form one group. Texts are compared in full regardless of length.
    Null and duplicate ids are handled by ``deduplicate_by_key``. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = deduplicate_by_key(docs.select("doc_id", text_or_empty().alias("text")))
    hashed = with_column_no_pushdown(
        texts, "content", _remove_whitespace(F.col("text"))
    ).select(
        "doc_id",
        "content",
        digest(F.col("content")).alias("digest"),
        F.struct((-F.length("text")).alias("shortness"), "doc_id").alias("winner"),
        (F.spark_partition_id() % salts).alias("salt"),
    )
    # This covers two stages: the partial aggregate runs per task, the final one per salted digest.
    salted = hashed.groupBy("digest", "salt", "content").agg(
        F.min("winner").alias("winner"), F.count("*").alias("copies")
    )
    groups = checkpoint_step(
        salted.groupBy("digest", "content")
        .agg(
            F.min("winner")["doc_id"].alias("keep_id"),
            F.sum("copies").alias("group_size"),
        )
        .drop("content")
    )

    # Content was compared above, so add it to the join key only if several groups share a digest.
    join_keys = ["digest"]
    if not groups.groupBy("digest").count().filter(F.col("count") > 1).isEmpty():
        groups = groups.join(
            hashed.select(F.col("doc_id").alias("keep_id"), "content"), "keep_id"
        )
        join_keys.append("content")
    return join_lookup(
        hashed.select("doc_id", *join_keys), groups, join_keys, "inner"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "digest",
    )


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)

"""Corpus table access and helpers shared by all corpus operators."""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.keyed import greatest_per_key
from reelmart.sources.inputs import table_path

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_NUM_FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set excluded from all model training.

    Rows with a null id are never used for training either, so they count as held out.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % _NUM_FOLDS == 0, F.lit(True))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, for operators that reference documents by key.

    Rows with a null key cannot be referenced and are dropped. Rows sharing a key are versions of
    one document, and the one with the greatest ``content_col`` is kept. The check for duplicates
    shuffles only the keys.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return df
    tie_breaker = F.to_json(F.struct("*"))
    return greatest_per_key(df, [key], content_col, tie_breaker).select(*df.columns)


def write_order_columns(df: DataFrame) -> list[Column]:
    """Return sort keys that recover the write order of the Parquet table scanned by ``df``.

    Spark scans files in size order, so the write order comes from the numbers in the file names.
    Falls back to the current row order if ``df`` is not a file scan.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    file_numbers = (
        F.regexp_extract(metadata.file_name, pattern, 1)
        for pattern in (r"^part-(\d+)", r"c(\d+)\.")
    )
    return [*(number.try_cast("long") for number in file_numbers), metadata.row_index]


def replace_document_text(nested_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    docs = nested_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))

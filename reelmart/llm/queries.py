"""Queries that run each operator with production settings on the full tables in a data directory.

Large outputs, such as texts or token ids, are reported as a size and a digest.
"""

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    lexical_search,
    line_dedup,
    main_text,
    mixing,
    packing,
    simhash,
    substring_dedup,
    token_store,
    toxicity,
)
from reelmart.llm.batches import flatten_lists
from reelmart.llm.corpus import is_held_out, read_corpus, resolve_vocabulary_path
from reelmart.operators.keyed import join_lookup
from reelmart.scratch import resolve_output_dir

# Weights assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def build_weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Resample ``docs`` to the same word count by ``SOURCE_WEIGHTS``, with at most three epochs."""
    weight_index = (F.col("source_rank") % len(SOURCE_WEIGHTS)).cast("int")
    return mixing.mix_sources(
        docs, F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index), max_epochs=3
    )


def build_packed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, order: Sequence[Column] = ()
) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece with its ids and checksum."""
    tokenizer_path = resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        docs, tokenizer_path, end_id=PACKING_END_ID, window=2048, order=order
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_start",
        "ids",
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``data_dir`` labels, excluding held-out rows."""
    return toxicity.fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and sampled word count, with its source's size and target."""
    mix = build_weighted_mix(read_corpus(spark, data_dir))
    sampled_counts = mix.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = mix.documents.join(sampled_counts, "doc_id", "left").fillna(
        {"taken": 0}
    )
    return join_lookup(documents, mix.sources, ["source_rank"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_corpus(spark, data_dir), min_bytes=50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus(spark, data_dir)
    vocabulary_path = resolve_vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    model = language_id.fit_language_model(docs.filter(~is_held_out()), vocabulary_path)
    return language_id.with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its component and its keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.9
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return build_packed_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its component at Hamming distance <= 3."""
    components = simhash.find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count each document's lines that occur in ten or more sources."""
    docs = read_corpus(spark, data_dir).select("doc_id", "source", "text")
    cleaned = line_dedup.find_boilerplate(docs, site="source", min_sites=10)
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", "text")


BOILERPLATE_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, source, line, position,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
         unnest(parts) WITH ORDINALITY AS split(line, position)
), boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(boilerplate.content) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY position)
                    FILTER (boilerplate.content IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate ON lines.content = boilerplate.content
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_removed, 0) AS n_lines_removed,
       cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic span count."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return toxicity.with_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_spans").cast("long").alias("n_spans"),
    )


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    duplicates = exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


IDENTICAL_DOCUMENTS_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS code_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to ORC as token ids, then read it back and summarize each document."""
    path = resolve_output_dir(spark, output_dir)
    tokenizer_path = resolve_vocabulary_path(STORE_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read_corpus(spark, data_dir), path, tokenizer_path, end_id=STORE_END_ID
    )
    checksum_udf = F.arrow_udf(_checksums, "long")
    stored = token_store.read_tokens(
        spark, path, ids=checksum_udf("ids").alias("ids_crc32")
    )
    return stored.select("doc_id", "start", "n_tokens", "ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping the surrounding boilerplate."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages).drop("html")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical match score for each benchmark item."""
    items = read_corpus(spark, data_dir, "benchmark")
    return lexical_search.search(read_corpus(spark, data_dir), items, top=50)


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms)))
           )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE item_id IS NOT NULL)
    JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def _checksums(id_lists: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(id_lists)
    ids = values.to_numpy().astype("<u4")
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())

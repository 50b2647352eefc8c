"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet, so
losing an executor recomputes at most part of one stage. Every stage except the last preserves the
``documents`` schema.

    python corpus_pipeline.py DATA OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm import line_dedup, mixing, queries, simhash, toxicity
from reelmart.llm.corpus import read_corpus, write_order_columns
from reelmart.llm.steps import checkpoint_step

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the ``labels`` table in ``sf_dir``.

    Each row is scored independently on its full text. Null and empty texts have no words.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document.

    Null text stays null, and long texts are processed in full. The output has one row per id and
    no null ids.
    """
    return line_dedup.strip_boilerplate(docs, site="source", min_sites=10)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 3).

    Clustering is transitive, and all texts without words form one cluster. Long texts are
    fingerprinted in full.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the weighted mix; a document may be skipped, partly used or used up to three times.

    Rows are returned in mix order. Repeats are extra rows with the same id, and a long text yields
    one row per epoch that samples it. Texts without words are never sampled.
    """
    return mixing.select_mixed_documents(docs, queries.build_weighted_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and pack the ids as pieces of 2,048-token sequences.

    Rows are packed in write order, which matches the mix order. A null or empty text yields only
    the end-of-text token, and a long text spans multiple sequences.
    """
    return queries.build_packed_pieces(docs, order=write_order_columns(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Empty input produces empty output. Extra columns are passed through until the last stage.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents and labels tables"
    )
    parser.add_argument("output_dir", help="a new folder for the pieces, as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()

"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names used by the operators that may collide with input columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "node",
    "shard",
    "start",
    "count",
    "lines",
    "words",
    "content",
    "digest",
    "positions",
    "spans",
    "ids",
    "toxicity",
    "lang_pred",
    "n_lines",
    "component_id",
    "_range",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "nul\x00 and \x00\x00 bytes, no\xa0break spaces. <|endoftext|> it's  spaced\r\n\r\n",
    "naïve ÉTÉ ΣΑΣ 日本語の文章です。 😀😀 é 12,345.6",
    "z" * 700,
    "ab" * 900,
]


def generate_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    """Generate random words, grouped into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [16, 2, 1])[0] for word in words
    ).strip()


def documents(
    spark: SparkSession, rows: list[dict], n_partitions: int = 3
) -> DataFrame:
    """Build an unordered documents DataFrame from ``rows``, adding all ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    return make_df(spark, schema, [row | extra_columns for row in rows]).repartition(
        n_partitions
    )


def make_document_rows(texts: list[str | None], **columns) -> list[dict]:
    """Build one row per text, with ascending ids that include negative, sparse and large values."""
    ids = [-7, *range(0, 3 * len(texts), 3)][: len(texts) - 1] + [2**62]
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in zip(ids, texts)
    ]


def with_invalid_ids(rows: list[dict]) -> list[dict]:
    """Add rows with duplicate or null ids, which operators that emit one row per id must ignore."""
    non_empty_row = next(row for row in rows if row["text"])
    return [
        *rows,
        dict(non_empty_row),
        non_empty_row | {"text": None},
        non_empty_row | {"doc_id": None},
    ]


def reference_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum id along edges until convergence."""
    component = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component

"""Remove boilerplate lines that occur across many sites.

Lines are flagged by distinct site count rather than total frequency, because a single site can
repeat its own text any number of times. The count is estimated with one HyperLogLog sketch per
line, and computed exactly only when the estimate is too close to the threshold to be reliable. Only
built-in DataFrame functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import WHITESPACE, deduplicate_by_key, replace_document_text
from reelmart.llm.steps import checkpoint_step
from reelmart.operators.frames import with_column_no_pushdown
from reelmart.operators.keyed import join_lookup

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def find_boilerplate(
    docs: DataFrame, *, site: str = "source", min_sites: int = 10, sketch_bits: int = 12
) -> DataFrame:
    """Return each document's text without the lines that occur on at least ``min_sites`` sites.

    Lines are split on line feeds and compared after trimming whitespace. The result has ``doc_id``,
    ``n_lines``, ``n_lines_removed``, the cleaned ``text``, and the input ``row``, nested in a
    struct to avoid column name collisions. Each sketch has ``2 ** sketch_bits`` registers.

    Documents that contain only boilerplate become empty rather than being dropped. Blank lines are
    always kept. A null text stays null and has zero lines, and null sites count as a single site.
    Long texts are not truncated. Null and duplicate ids are handled by ``deduplicate_by_key``.
    Empty input produces an empty result.
    """
    docs = deduplicate_by_key(docs)
    lines = checkpoint_step(_hash_lines(docs, site))
    removals = (
        join_lookup(
            lines,
            find_cross_site_lines(lines, min_sites, sketch_bits),
            ["line"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"))
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get("lines", position)), "\n"
    )
    return with_column_no_pushdown(joined, "lines", F.split("row.text", "\n")).select(
        "doc_id",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("positions"), F.lit(0))
        .cast("long")
        .alias("n_lines_removed"),
        F.when(F.col("positions").isNull(), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        "row",
    )


def strip_boilerplate(docs: DataFrame, **options: str | int) -> DataFrame:
    """Replace ``text`` with the cleaned text from ``find_boilerplate``, keeping other columns."""
    return replace_document_text(find_boilerplate(docs, **options), F.col("text"))


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Given ``(line, site)`` rows, return each ``line`` found on at least ``min_sites`` sites.

    Sketches are built map-side and merged after the shuffle, so even a very frequent line shuffles
    only one small row per task.
    """
    error_margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    candidates = checkpoint_step(
        lines.groupBy("line")
        .agg(estimate.alias("estimate"))
        .filter(F.col("estimate") >= min_sites - error_margin)
    )
    exceeds_margin = F.col("estimate") > min_sites + error_margin
    confirmed = (
        join_lookup(
            lines,
            candidates.filter(~exceeds_margin).select("line"),
            ["line"],
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return checkpoint_step(
        candidates.filter(exceeds_margin).select("line").union(confirmed.select("line"))
    )


def _hash_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return the ``position``, 128-bit ``line`` hash and ``site`` hash of each non-blank line."""
    lines = docs.select(
        "doc_id",
        F.xxhash64(site).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("position", "content"),
    )
    return lines.filter(_trimmed_content() != "").select(
        "doc_id", "site", "position", F.unhex(F.md5(_trimmed_content())).alias("line")
    )


def _trimmed_content() -> Column:
    return F.btrim("content", F.lit(WHITESPACE))

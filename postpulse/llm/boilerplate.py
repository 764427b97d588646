"""Remove boilerplate lines repeated across many sites, using only DataFrame functions.

Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Repetition within a
single site does not make a line boilerplate, however often it occurs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.expressions import WHITE_SPACE, let
from postpulse.llm.joins import row_key, join_on_row_key
from postpulse.operators.joins import salt
from postpulse.sources.folders import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from ``text``.

    All rows are kept, including duplicates, and gain ``n_lines`` (before removal) and
    ``n_removed_lines``. Blank lines are never removed, null text stays null and has zero lines, and
    null sites are not counted. With ``keep_first``, each boilerplate line is retained in the
    document with the smallest id, so one copy of a widely syndicated article is preserved.
    """
    lines = materialize(_explode_lines(documents, site_col), "lines")
    boilerplate = _find_boilerplate_lines(lines, min_sites, sketch_bits)
    removed = lines.join(_explode_salts(boilerplate), ["line_hash", "salt"])
    if keep_first:
        removed = removed.filter(
            ~F.col("row_key.doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    positions = removed.groupBy("row_key").agg(
        F.collect_set("position").alias("n_removed_lines")
    )

    joined_df = join_on_row_key(documents, positions, "n_removed_lines")
    text = F.col("text")
    drop_indices = F.col("n_removed_lines")
    num_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return joined_df.withColumns(
        {
            "text": F.when(drop_indices.isNull(), text).otherwise(
                _remove_lines(text, drop_indices)
            ),
            "n_removed_lines": F.coalesce(F.array_size(drop_indices), F.lit(0)).cast(
                "long"
            ),
            "n_lines": F.coalesce(num_newlines + 1, F.lit(0)).cast("long"),
        }
    )


def drop_emptied_documents(cleaned_df: DataFrame) -> DataFrame:
    """Drop documents that contained only boilerplate from the output of ``remove_boilerplate``."""
    has_content = F.btrim("text", F.lit(WHITE_SPACE)) != ""
    return cleaned_df.filter((F.col("n_removed_lines") == 0) | has_content)


def _explode_lines(documents: DataFrame, site_col: str) -> DataFrame:
    """Explode documents into one narrow row per non-blank line."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    keyed_df = documents.select(
        row_key().alias("row_key"), site_hash.alias("site"), "text"
    )
    exploded = F.posexplode(F.split("text", "\n")).alias("position", "line")
    lines = keyed_df.select("row_key", "site", exploded)
    trimmed_line = F.btrim("line", F.lit(WHITE_SPACE))
    return lines.filter(trimmed_line != "").select(
        "row_key",
        "position",
        "site",
        F.xxhash64(trimmed_line).alias("line_hash"),
        salt("row_key").alias("salt"),
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return lines found on at least ``min_sites`` sites, with their first document id and salts.

    Distinct sites are estimated by merging per-task HyperLogLog sketches, so a line on millions of
    pages costs a few kilobytes per task. Only estimates near the threshold are recounted exactly.
    """
    margin = max(
        1, math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    )
    estimate = F.col("estimate")
    line_stats = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("estimate"),
        F.min("row_key.doc_id").alias("first_doc_id"),
        F.collect_set("salt").alias("salt"),
    )
    candidates = materialize(
        line_stats.filter(estimate >= min_sites - margin), "shared-lines"
    )

    borderline = candidates.filter(estimate <= min_sites + margin)
    verified = (
        lines.join(_explode_salts(borderline), ["line_hash", "salt"], "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    certain = candidates.filter(estimate > min_sites + margin)
    return certain.unionByName(
        borderline.join(verified, "line_hash", "left_semi")
    ).drop("estimate")


def _explode_salts(lines: DataFrame) -> DataFrame:
    return lines.withColumn("salt", F.explode("salt"))


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)

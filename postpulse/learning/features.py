"""Feature extraction: tokenize cleaned text and compute hashed term frequencies.

All stages are built-in Spark transformers that need no fitting, so a saved model loads anywhere.
"""

import re
from collections.abc import Iterable

from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.text import ODD_WHITE_SPACE

NUM_FEATURES = 6000


def build_tokenizer_stage(
    stop_words: Iterable[str], output_col: str = "terms"
) -> SQLTransformer:
    """Build a stage that splits ``sentence`` into lowercase tokens and removes stop words.

    Spark's ``Tokenizer`` is unsuitable: it fails on null, keeps empty tokens, only recognizes ASCII
    whitespace and depends on the JVM locale.
    """
    words = f"split(regexp_replace(lower(coalesce(sentence, '')), r'{ODD_WHITE_SPACE}', ' '), ' ')"
    excluded = ", ".join(_quote_sql_string(word) for word in ("", *stop_words))
    terms = f"filter({words}, word -> word NOT IN ({excluded}))"
    return SQLTransformer(statement=f"SELECT *, {terms} AS {output_col} FROM __THIS__")


def build_hashing_stage(num_features: int = NUM_FEATURES) -> HashingTF:
    """Build a stage that hashes ``terms`` into the sparse term frequency vector ``features``."""
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)


def sparse_indices(sparse_vector: Column) -> Column:
    """Return the stored indices of a sparse vector, in ascending order."""
    return F.unwrap_udt(sparse_vector)["indices"]


def sparse_values(sparse_vector: Column) -> Column:
    """Return the integer counts corresponding to ``sparse_indices``."""
    return F.unwrap_udt(sparse_vector)["values"].cast("array<int>")


def total_count(counts: Column) -> Column:
    """Sum an array of counts."""
    return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)


def sparse_entries(sparse_vector: Column) -> Column:
    """Convert a sparse count vector to an array of (``feature``, ``value``) structs."""
    return F.arrays_zip(
        sparse_indices(sparse_vector).alias("feature"),
        sparse_values(sparse_vector).alias("value"),
    )


def with_term_frequencies(df: DataFrame) -> DataFrame:
    """Add ``values``, an array of each distinct term (``feature``) and its count (``value``).

    Run-length encoding the sorted terms avoids both a shuffle and quadratic work on long texts.
    """
    terms = F.col("sorted_terms")
    run_starts = F.col("run_starts")
    boundaries = F.transform(
        terms,
        lambda term, index: F.when(~term.eqNullSafe(F.get(terms, index - 1)), index),
    )

    def to_entry(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(run_starts, run_index + 1), F.size(terms))
        return F.struct(terms[start].alias("feature"), (end - start).alias("value"))

    sorted_df = evaluate_once(df, sorted_terms=F.sort_array("terms"))
    runs_df = evaluate_once(sorted_df, run_starts=F.array_compact(boundaries))
    return runs_df.select(
        *df.columns, F.transform(run_starts, to_entry).alias("values")
    )


def _quote_sql_string(text: str) -> str:
    # Escape the brace to prevent Spark's ${name} variable substitution.
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"

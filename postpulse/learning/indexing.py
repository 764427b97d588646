"""Index encoding for class labels and categorical feature values.

Features are sparse: each row has ``values``, an array of (``feature``, ``value``) structs, and
missing features are 0. ``VectorIndexer`` would scan every feature of every row, which is several
hundred times more work for text.
"""

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import MAX_HOT_KEYS, skew_aware_join

MAX_CATEGORIES = 4


def fit_label_index(examples: DataFrame) -> StringIndexerModel:
    """Fit a zero-based ``label_index`` by descending frequency, breaking ties alphabetically."""
    return StringIndexer(inputCol="label", outputCol="label_index").fit(examples)


def restore_labels(
    df: DataFrame, indexer: StringIndexerModel, index_col: str, label_col: str
) -> DataFrame:
    """Map a column of label indices back to string labels."""
    if not indexer.labels:
        return df.withColumn(label_col, F.lit(None).cast("string"))
    converter = IndexToString(
        inputCol=index_col, outputCol=label_col, labels=indexer.labels
    )
    return converter.transform(df)


def fit_categories(
    examples: DataFrame, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Compute ``distinct_values``, a ``categorical`` flag and the categories per ``feature``.

    ``categories`` lists the values of a categorical feature in ascending order, and is null for
    other features. The ``examples`` column counts the examples containing the feature. Values are
    pre-aggregated, so even a feature present in every example sends one row per distinct value.
    """
    value_counts = (
        examples.select(F.inline("values")).groupBy("feature", "value").count()
    )
    feature_stats = value_counts.groupBy("feature").agg(
        F.collect_list("value").alias("seen"), F.sum("count").alias("examples")
    )
    has_implicit_zero = F.col("examples") < examples.count()
    values = F.when(has_implicit_zero, F.array_prepend("seen", 0)).otherwise(
        F.col("seen")
    )
    is_categorical = F.size(values) <= max_categories
    return feature_stats.select(
        "feature",
        F.size(values).alias("distinct_values"),
        is_categorical.alias("categorical"),
        F.when(is_categorical, F.sort_array(values)).alias("categories"),
        "examples",
    )


def category_index(categories: Column, value: Column) -> Column:
    """Return a value's category index. Values unseen during fitting share one extra index.

    If ``categories`` is null, the feature is continuous and the value is returned unchanged.
    """
    position = F.array_position(categories, value).cast("int")
    index = F.when(position > 0, position - 1).otherwise(F.size(categories))
    return F.when(categories.isNull(), value).otherwise(index)


def apply_categories(
    examples: DataFrame, categories: DataFrame, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return one row per example and feature, with its ``value`` and ``indexed_value``.

    The result stays sparse: a feature without a row has the indexed value 0. Rows for the most
    frequent features (up to ``max_hot_keys`` features) are never shuffled.
    """
    lookup_df = categories.select("feature", "categories", "examples")
    # If a feature was in every training example, 0 is an unseen value and needs an explicit row.
    # The number of such features is bounded by the size of the shortest training example.
    always_present = lookup_df.filter(F.col("categories")[0] != 0).agg(
        F.collect_list("feature")
    )
    missing_features = F.array_except(always_present.scalar(), F.col("values.feature"))
    zero_entries = F.transform(
        "absent",
        lambda feature: F.struct(feature.alias("feature"), F.lit(0).alias("value")),
    )
    other_cols = examples.drop("values").columns
    indexed_value = category_index(F.col("categories"), F.col("value"))
    exploded_df = examples.withColumn("absent", missing_features).select(
        *other_cols, F.inline(F.concat("values", zero_entries))
    )
    joined_df = skew_aware_join(
        exploded_df, lookup_df, "feature", "examples", max_hot_keys
    )
    return joined_df.select(
        *other_cols, "feature", "value", indexed_value.alias("indexed_value")
    )

"""Decision trees and random forests for sparse term counts, trained with grouped aggregations.

The tree learners in ``pyspark.ml`` first densify each row to one integer per feature: 40 KB for a
ten-word post with 10,000 features. Here a row stores only its ``traits``, the ids of the binary
split conditions it satisfies, such as "feature 17 >= 2". One aggregation over those ids finds the
best split by Gini impurity for every active node of every tree. Each level therefore takes one
pass, linear in the text size, and only one row per node is collected to the driver.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.chance import uniform
from postpulse.settings import SEED

MAX_DEPTH = 5

# Each task receives lookup tables with an entry per possible node; their size doubles per level.
_DEPTH_LIMIT = 12

# A split id packs the feature index into the high bits and the condition into the low bits.
_SPLIT_BITS = 32

# CDF of Poisson(1), the number of times each row is drawn in a bootstrap sample.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(12))
)

# Smaller impurity gains are floating-point noise.
_MIN_GAIN = 1e-12


@dataclass(frozen=True)
class Node:
    """A tree node with per-class training counts and a split id (``trait``, None for a leaf)."""

    counts: tuple[int, ...]
    trait: int | None = None


# Nodes by id: the root is 1, and node n has children 2n (condition false) and 2n + 1 (true).
Tree = dict[int, Node]


@dataclass(frozen=True)
class Forest:
    """An ensemble of one or more trees over the same classes."""

    trees: Sequence[Tree]
    classes: int
    max_depth: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add class ``probabilities`` averaged over trees and their argmax, ``predicted_index``."""

        def find_leaf(split_ids: Column) -> Column:
            # Unrolling these loops would generate a method too large for the JVM to compile.
            levels = F.array_repeat(F.lit(0), self.max_depth)
            return F.aggregate(
                levels, F.lit(1), lambda node, _: _route_to_child(node, split_ids)
            )

        def mean_probability(index: int) -> Column:
            node_probs = self.table(
                lambda node: node.counts[index] / sum(node.counts), "double"
            )
            leaf_probs = F.zip_with(
                node_probs, "leaves", lambda tree_probs, leaf: tree_probs[leaf]
            )
            return F.aggregate(leaf_probs, F.lit(0.0), lambda acc, x: acc + x) / len(
                self.trees
            )

        leaves_df = evaluate_once(df, leaves=F.transform(self.questions(), find_leaf))
        probabilities = F.array(*map(mean_probability, range(self.classes)))
        predicted_index = (
            F.array_position("probabilities", F.array_max("probabilities")) - 1
        )
        scored_df = evaluate_once(leaves_df, probabilities=probabilities).drop("leaves")
        return scored_df.withColumn("predicted_index", predicted_index.cast("int"))

    def questions(self) -> Column:
        """Return a lookup table of split ids, indexed by tree and node id."""
        return self.table(lambda node: node.trait, "bigint")

    def table(self, value_fn: Callable[[Node], object], value_type: str) -> Column:
        """Build a literal lookup table with one value per node, indexed by tree and node id."""
        node_ids = range(2 ** (self.max_depth + 1))
        rows = [
            [value_fn(tree[n]) if n in tree else None for n in node_ids]
            for tree in self.trees
        ]
        return _nested_literal(rows, f"array<array<{value_type}>>")


def traits(
    values: Column, categories: Mapping[int, Sequence[int]] | None = None
) -> Column:
    """Return the split ids a row satisfies, from its ``feature`` indices and ``value`` counts.

    Continuous features split on "value >= n". Features in ``categories`` split on membership in
    each subset of their categories. The first category and unseen values never satisfy a split.
    """
    categories = categories or {}
    lookups = [
        (
            _category_split_masks(feature, categories[feature])
            if feature in categories
            else None
        )
        for feature in range(max(categories, default=-1) + 1)
    ]
    splits_by_feature = _nested_literal(lookups, "array<map<string, array<bigint>>>")

    def get_split_ids(entry: Column) -> Column:
        base = F.shiftleft(entry["feature"].cast("bigint"), _SPLIT_BITS)
        lookup = F.get(splits_by_feature, entry["feature"])
        subset_ids = F.coalesce(
            F.try_element_at(lookup, entry["value"].cast("string")), F.array()
        )
        threshold_ids = F.sequence(base + 1, base + entry["value"])
        return F.when(lookup.isNull(), threshold_ids).otherwise(subset_ids)

    return F.flatten(F.transform(values, get_split_ids))


def fit_tree(examples: DataFrame, classes: int, max_depth: int = MAX_DEPTH) -> Forest:
    """Fit a decision tree on rows with ``traits`` and a ``label_index`` below ``classes``."""
    samples = examples.withColumns({"tree": F.lit(0), "draws": F.lit(1)})
    return _grow_trees(samples, classes, max_depth, may_ask=F.lit(True))


def fit_forest(
    examples: DataFrame,
    key: str,
    classes: int,
    trees: int,
    slot_share: float,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> Forest:
    """Fit a random forest with a bootstrap sample per tree and a random feature subset per node."""
    samples = (
        examples.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        .withColumn("chance", uniform("bootstrap", seed, F.col(key), F.col("tree")))
        .filter(F.col("chance") >= _POISSON_CDF[0])
        .withColumn(
            "draws", sum((F.col("chance") >= p).cast("int") for p in _POISSON_CDF)
        )
    )
    feature = F.shiftright("trait", _SPLIT_BITS)
    is_candidate = (
        uniform("slots", seed, F.col("tree"), F.col("node"), feature) < slot_share
    )
    return _grow_trees(samples, classes, max_depth, is_candidate)


def _grow_trees(
    samples: DataFrame, classes: int, max_depth: int, may_ask: Column
) -> Forest:
    if not 0 <= max_depth <= _DEPTH_LIMIT:
        raise ValueError(
            f"the depth must lie between 0 and {_DEPTH_LIMIT}, not {max_depth}"
        )
    roots = dict(samples.groupBy("tree").agg(_count_classes(classes)).collect())
    if not roots:
        raise ValueError("there are no examples to learn from")
    trees = [
        {1: Node(tuple(roots[n]))} if n in roots else {} for n in range(max(roots) + 1)
    ]

    for depth in range(max_depth):
        splits = _find_best_splits(samples, Forest(trees, classes, depth), may_ask)
        if not splits:
            break
        for split in splits:
            tree, parent = trees[split.tree], trees[split.tree][split.node]
            tree[split.node] = replace(parent, trait=split.trait)
            tree[2 * split.node] = Node(
                tuple(n - yes for n, yes in zip(parent.counts, split.yes))
            )
            tree[2 * split.node + 1] = Node(tuple(split.yes))
    return Forest([tree for tree in trees if tree], classes, max_depth)


def _find_best_splits(samples: DataFrame, forest: Forest, may_ask: Column) -> list[Row]:
    """Return the best split and right-child class counts per deepest node with a positive gain."""
    tree, node = F.col("tree"), F.col("node")
    df = samples.withColumn("node", F.lit(1))
    child = _route_to_child(node, forest.questions()[tree])
    for _ in range(forest.max_depth):
        df = evaluate_once(df, node=child)
    split_stats = (
        df.filter(node >= 2**forest.max_depth)
        .withColumn("trait", F.explode("traits"))
        .filter(may_ask)
        .groupBy("tree", "node", "trait")
        .agg(_count_classes(forest.classes).alias("yes"))
        .withColumn(
            "all", forest.table(lambda n: n.counts, "array<double>")[tree][node]
        )
    )
    right = [F.col("yes")[n].cast("double") for n in range(forest.classes)]
    parent = [F.col("all")[n] for n in range(forest.classes)]
    left = [total - count for total, count in zip(parent, right)]
    gain = (
        _weighted_purity(right) + _weighted_purity(left) - _weighted_purity(parent)
    ) / sum(parent)
    return (
        split_stats.groupBy("tree", "node")
        .agg(F.max(F.struct(gain.alias("gain"), "trait", "yes")).alias("best"))
        .filter(F.col("best.gain") > _MIN_GAIN)
        .select("tree", "node", "best.trait", "best.yes")
        .collect()
    )


def _route_to_child(node: Column, split_ids: Column) -> Column:
    """Return the child node id selected by a row's ``traits``, or the same id for a leaf."""
    return F.coalesce(
        2 * node + F.array_contains("traits", split_ids[node]).cast("int"), node
    )


def _weighted_purity(counts: list[Column]) -> Column:
    """Return group size * (1 - Gini impurity), or null for an empty group."""
    return F.try_divide(sum(count * count for count in counts), sum(counts))


def _count_classes(classes: int) -> Column:
    indicators = [(F.col("label_index") == n).cast("int") for n in range(classes)]
    return F.array(*(F.sum(F.col("draws") * indicator) for indicator in indicators))


def _category_split_masks(feature: int, values: Sequence[int]) -> dict[int, list[int]]:
    """Map each value to the category subsets containing it, as bitmasks with bit 0 unset."""
    masks = range(2, 2 ** len(values), 2)
    return {
        value: [(feature << _SPLIT_BITS) + mask for mask in masks if mask >> index & 1]
        for index, value in enumerate(values)
    }


def _nested_literal(values: list, schema: str) -> Column:
    # The optimizer folds this to one literal; lit would build an expression for every element.
    return F.from_json(F.lit(json.dumps(values)), schema)

"""Near-duplicate detection using MinHash LSH, exact verification, and connected components.

Document pairs are never materialized. Instead, texts are partitioned into *tiles* (comparison
groups of bounded size), and each tile emits at most one link per document:

1. Documents with identical shingle sets are linked up front, and only one representative continues.
2. Documents that share an LSH bucket are grouped into *clusters* of likely duplicates, and each
   cluster is split into *blocks* of bounded size. Each block, plus the cluster's most central
   document, forms a tile. This links any number of highly similar documents at linear cost.
3. A bucket is *unresolved* if its members span several components and were not all compared.
   Members that share too few shingles with other components are pruned, which eliminates buckets
   caused by boilerplate. Each pair of blocks that still share a bucket forms a tile, so no link is
   missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from postpulse.llm.batches import split_batches, sizes_to_offsets, sanitize_text
from postpulse.llm.components import connected_components
from postpulse.llm.joins import deduplicate_by_id
from postpulse.llm.minhash import MinHash
from postpulse.llm.shingles import shingle_sets
from postpulse.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    materialize_lookup_table,
    with_group_aggregates,
)
from postpulse.shipping import Batches, map_batches
from postpulse.sources.folders import materialize

# Target cost per block. A document costs its shingle count plus a fixed overhead for its signature.
BLOCK_COST = 2**18
_DOCUMENT_COST = 512

# Maximum number of rows per bucket that one batch sends to the same window partition.
_PART_ROWS = 8

_SLICE_BYTES = 2**21
_LINKS_PER_BATCH = 2**14


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_cost: int = BLOCK_COST
) -> DataFrame:
    """Group near duplicates and return ``doc_id, n_shingles, component_id, kept`` per document.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Text
    that is null or has no words has no shingles and no links. Rows are first deduplicated by id,
    keeping the text that sorts last. Rows with a null id are never linked and are always kept.
    ``block_cost`` controls how much data a task compares at once and does not affect the result.
    """
    sketches, components = _find_components(
        deduplicate_by_id(documents), minhash, block_cost
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_cost: int = BLOCK_COST
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all input columns."""
    documents = deduplicate_by_id(documents)
    _, components = _find_components(documents, minhash, block_cost)
    duplicate_ids = materialize_lookup_table(components.select("doc_id"), "copies")
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_components(
    documents: DataFrame, minhash: MinHash, block_cost: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all documents, and ``doc_id, root`` for the duplicates to drop."""
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, minhash), schema), "sketches"
    )

    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = materialize(
        _find_identical_shingle_sets(valid_sketches), "equal-sets"
    )
    representatives = valid_sketches.join(
        broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    members = materialize(_find_candidate_buckets(representatives), "buckets")
    assignments = materialize(_assign_blocks(members, block_cost), "blocks")
    candidates = _materialize_with_texts(
        _expand_block_members(assignments), texts, ["doc_id"], "candidate"
    )

    tiles = candidates.selectExpr("doc_id", "doc_id AS label", "block AS tile", "text")
    components = connected_components(_find_links_in_tiles(tiles, minhash))

    unresolved_members = materialize(
        _find_unresolved_buckets(members, assignments, components), "open-buckets"
    )
    unresolved_docs = _materialize_with_texts(
        _aggregate_by_document(unresolved_members),
        candidates,
        ["doc_id", "block"],
        "open",
    )
    isolated_ids = _find_isolated_documents(unresolved_docs, minhash)
    unresolved_members = materialize(
        unresolved_members.join(isolated_ids, "doc_id", "left_anti"), "open-buckets"
    )
    tiles = _build_block_pairs(unresolved_members, block_cost).join(
        unresolved_docs.select("doc_id", "text"), "doc_id"
    )
    cross_block_links = _find_links_in_tiles(tiles, minhash)

    links = components.union(cross_block_links).union(exact_duplicates)
    return sketches, connected_components(links).toDF("doc_id", "root")


def _materialize_with_texts(
    metadata: DataFrame, texts: DataFrame, join_keys: list[str], name_prefix: str
) -> DataFrame:
    """Join numeric metadata to its texts and materialize it, so later steps read only those texts.

    If the metadata can be broadcast, no text is shuffled. If only its keys can, just the matching
    texts are shuffled. Otherwise, the two joins share one shuffle.
    """
    metadata = materialize(metadata, f"{name_prefix}-rows")
    if is_broadcastable(metadata):
        metadata = F.broadcast(metadata)
    else:
        distinct_keys = materialize_lookup_table(
            metadata.select(join_keys).distinct(), f"{name_prefix}-keys"
        )
        texts = texts.join(distinct_keys, join_keys, "left_semi")
    return materialize(texts.join(metadata, join_keys), f"{name_prefix}-texts")


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id, first`` for each document whose shingle set also occurs with a lower id."""
    duplicates = _drop_singleton_groups(sketches.select("doc_id", "digest"), "digest")
    return duplicates.filter(F.col("doc_id") != F.col("first")).select(
        "doc_id", "first"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and LSH bucket, for buckets with more than one document.

    A bucket with fewer than ``_PART_ROWS`` members has a single part and needs only one shuffle.
    Only large buckets, whose parts are spread across tasks, need a second aggregation.
    """
    # Sort so that part assignment is deterministic across task retries.
    sorted_sketches = sketches.select(
        "doc_id", "n_shingles", "buckets"
    ).sortWithinPartitions("doc_id")
    schema = "doc_id long, n_shingles long, bucket long, part long"
    part_window = Window.partitionBy("bucket", "part")
    members = map_batches(sorted_sketches, _explode_buckets, schema).withColumns(
        {
            "first": F.min("doc_id").over(part_window),
            "size": F.count("*").over(part_window),
        }
    )
    is_large = (F.col("part") > 0) | (F.col("size") >= _PART_ROWS)
    members = materialize(
        members.filter(is_large | (F.col("size") > 1)), "bucket-parts"
    )
    large_buckets = _drop_singleton_groups(
        members.filter(is_large).drop("first", "size"), "bucket"
    )
    return members.filter(~is_large).unionByName(large_buckets).drop("part")


def _drop_singleton_groups(df: DataFrame, key: str) -> DataFrame:
    aggregates = {"first": F.min("doc_id"), "size": F.count("*")}
    return with_group_aggregates(
        df, key, "doc_id", aggregates, having=F.col("size") > 1
    )


def _assign_blocks(members: DataFrame, block_cost: int) -> DataFrame:
    """Assign each document to two blocks of likely duplicates.

    Returns ``doc_id, load, home, place, other_place``. One cluster (``home``) is keyed by the
    minimum id in the document's largest bucket. The other (``kin``) is keyed by the minimum id in
    its smallest bucket, which holds its closest matches. For small duplicate groups, the two are
    the same. ``place`` and ``other_place`` each hold a block and its cluster's ``hub``: the
    document with the largest total bucket size, which is the most likely to link those blocks.
    """
    documents = members.groupBy("doc_id").agg(
        (F.max("n_shingles") + _DOCUMENT_COST).alias("load"),
        F.min(F.struct(-F.col("size"), "first"))["first"].alias("home"),
        F.min(F.struct("size", "first"))["first"].alias("kin"),
        F.sum("size").alias("company"),
    )
    cluster_members = documents.select(
        "*", F.posexplode(F.array("home", "kin")).alias("deal", "crowd")
    )
    aggregates = {
        "slices": _num_blocks(block_cost),
        "hub": F.max(F.struct("company", "doc_id"))["doc_id"],
    }
    cluster_members = with_group_aggregates(
        cluster_members, "crowd", "doc_id", aggregates
    )
    block = F.xxhash64("crowd", F.pmod(F.xxhash64("doc_id", "deal"), "slices"))
    assignment = F.struct(block.alias("block"), "hub")
    return cluster_members.groupBy("doc_id", "load", "home").agg(
        F.min_by(assignment, "deal").alias("place"),
        F.max_by(assignment, "deal").alias("other_place"),
    )


def _num_blocks(block_cost: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of documents needs."""
    return F.ceil(F.sum("load") / block_cost)


def _expand_block_members(assignments: DataFrame) -> DataFrame:
    """Return distinct ``doc_id, block`` rows for each block's members and its hub."""
    exploded = assignments.select("doc_id", F.inline(F.array("place", "other_place")))
    return exploded.select(
        F.explode(F.array("doc_id", "hub")).alias("doc_id"), "block"
    ).distinct()


def _find_unresolved_buckets(
    members: DataFrame, assignments: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that may contain near-duplicate pairs not yet compared."""
    labelled = assignments.join(components.toDF("doc_id", "root"), "doc_id", "left")
    labelled = labelled.withColumn("label", F.coalesce("root", "doc_id")).drop("root")
    df = members.select("doc_id", "bucket", "n_shingles").join(labelled, "doc_id")
    is_unresolved = (
        _has_multiple_values("label")
        & _has_multiple_values("place.block")
        & _has_multiple_values("other_place.block")
    )
    aggregates = {"is_open": is_unresolved, "smallest": F.min("n_shingles")}
    df = with_group_aggregates(
        df, "bucket", "doc_id", aggregates, having=F.col("is_open")
    )
    return df.select(
        "bucket",
        "smallest",
        "doc_id",
        "n_shingles",
        "load",
        "home",
        "place.block",
        "label",
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _aggregate_by_document(members: DataFrame) -> DataFrame:
    """Return one row per document; ``min`` is the lowest shingle count in any of its buckets."""
    return members.groupBy("doc_id", "label", "n_shingles", "home", "block").agg(
        F.min("smallest").alias("min")
    )


def _find_isolated_documents(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids of documents whose Jaccard upper bound rules out links to other components.

    The intersection with a candidate is at most the document's shingles that occur outside its own
    component. The union also includes its remaining shingles, and the candidate is at least as
    large as the smallest member of their shared bucket.
    """
    counts = _count_exclusive_shingles(documents, minhash)
    max_intersection = F.col("n_shingles") - F.col("n_own")
    min_union = F.col("n_own") + F.greatest(max_intersection, "min")
    is_isolated = 100 * max_intersection < minhash.min_percent * min_union
    return counts.join(documents, "doc_id").filter(is_isolated).select("doc_id")


def _count_exclusive_shingles(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Count each document's shingles that occur under no other label.

    Returns ``doc_id, n_own``, omitting zero counts. Likely duplicates are colocated, so shingles
    shared within a cluster are emitted about once per block rather than once per document.
    """
    partitioned = documents.select(
        "doc_id", "label", "home", "block", "text"
    ).repartition("block")
    partitioned = partitioned.sortWithinPartitions("home", "label", "doc_id")
    schema = "shingle long, low long, high long, holders array<long>"
    shingles = materialize(
        map_batches(partitioned, partial(_aggregate_shingles, minhash), schema),
        "shingles",
    )
    aggregates = {"is_own": F.min("low") == F.max("high")}
    exclusive = with_group_aggregates(
        shingles, "shingle", "holders", aggregates, having=F.col("is_own")
    )
    counts = (
        exclusive.groupBy("holders")
        .count()
        .select(F.explode("holders").alias("doc_id"), "count")
    )
    return counts.groupBy("doc_id").agg(F.sum("count").alias("n_own"))


def _build_block_pairs(members: DataFrame, block_cost: int) -> DataFrame:
    """Assign tiles so that any two members of a bucket with different labels share one.

    Returns ``doc_id, label, tile``. A component larger than one block forms its own cluster, which
    is never paired with itself. All other documents belong to their ``home`` cluster.
    """
    documents = members.drop("bucket", "smallest").distinct()
    component_aggregates = {"whole": F.sum("load") > block_cost}
    documents = with_group_aggregates(
        documents, "label", "doc_id", component_aggregates
    )
    cluster_id = F.when(F.col("whole"), F.col("label")).otherwise(F.col("home"))
    documents = documents.withColumn(
        "crowd", F.struct("whole", cluster_id.alias("name"))
    )
    documents = with_group_aggregates(
        documents, "crowd", "doc_id", {"slices": _num_blocks(block_cost)}
    )
    clusters = materialize(
        documents.select("doc_id", "label", "crowd", "slices"), "crowds"
    )

    clustered_members = members.select("bucket", "doc_id").join(clusters, "doc_id")
    bucket_aggregates = {
        "partners": F.collect_set(F.struct("crowd", "slices")),
        "is_open": _has_multiple_values("label"),
    }
    pairings = (
        with_group_aggregates(
            clustered_members,
            "bucket",
            "doc_id",
            bucket_aggregates,
            having=F.col("is_open"),
        )
        .groupBy("doc_id", "label", "crowd", "slices")
        .agg(F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partner"))
        .withColumn("partner", F.explode("partner"))
        .filter(~F.col("crowd.whole") | (F.col("crowd") != F.col("partner.crowd")))
        .withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("partner.slices") - 1))
        )
    )
    block = F.xxhash64("crowd", F.pmod(F.xxhash64("doc_id"), "slices"))
    paired_block = F.xxhash64("partner.crowd", "slice")
    tile = F.xxhash64(F.least(block, paired_block), F.greatest(block, paired_block))
    return pairings.select("doc_id", "label", tile.alias("tile"))


def _find_links_in_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return links between the labels of near-duplicate documents within each tile."""
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return map_batches(
        partitioned, partial(_compare_tiles, minhash), "label long, merged long"
    )


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        sets = shingle_sets(batch["text"], minhash.shingle_words)
        buckets = minhash.buckets(minhash.signatures(sets))
        offsets = sizes_to_offsets([minhash.bands] * len(sets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
            }
        )


def _explode_buckets(batches: Batches) -> Batches:
    """Emit one row per document and bucket, splitting each bucket into numbered parts per batch."""
    for batch in batches:
        exploded = batch.drop_columns("buckets").take(
            batch["buckets"].value_parent_indices()
        )
        exploded = exploded.append_column("bucket", batch["buckets"].flatten()).sort_by(
            "bucket"
        )
        buckets = exploded["bucket"].to_numpy()
        ranks = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
        yield exploded.append_column("part", pa.array(ranks // _PART_ROWS))


def _aggregate_shingles(minhash: MinHash, batches: Batches) -> Batches:
    """Emit the distinct shingles of each batch slice with their minimum and maximum labels.

    ``holders`` lists the ids of the documents containing the shingle. It is empty if the two labels
    differ, since the shingle is then not exclusive to one component.
    """
    for batch in split_batches(batches, _SLICE_BYTES):
        sets = shingle_sets(batch["text"], minhash.shingle_words)
        shingles = np.concatenate(sets).view(np.int64)
        row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        row_indices = row_indices[np.argsort(shingles, stable=True)]
        distinct, counts = np.unique(shingles, return_counts=True)
        labels = batch["label"].to_numpy()[row_indices]
        starts = sizes_to_offsets(counts)[:-1]
        min_labels = np.minimum.reduceat(labels, starts)
        max_labels = np.maximum.reduceat(labels, starts)
        doc_ids = batch["doc_id"].to_numpy()[
            row_indices[np.repeat(min_labels == max_labels, counts)]
        ]
        posting_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(counts * (min_labels == max_labels)), doc_ids
        )
        yield pa.record_batch(
            {
                "shingle": distinct,
                "low": min_labels,
                "high": max_labels,
                "holders": posting_lists,
            }
        )


def _compare_tiles(minhash: MinHash, batches: Batches) -> Batches:
    links: set[tuple[int, int]] = set()
    for _, members in groupby(_iter_tile_members(minhash, batches), itemgetter(0)):
        _, labels, sets = zip(*members)
        if len(set(labels)) > 1:
            merged = minhash.merge_labels(np.array(labels), list(sets)).tolist()
            links.update((old, new) for old, new in zip(labels, merged) if old != new)
        if len(links) >= _LINKS_PER_BATCH:
            yield _build_link_batch(links)
            links = set()
    yield _build_link_batch(links)


def _iter_tile_members(
    minhash: MinHash, batches: Batches
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in split_batches(batches, _SLICE_BYTES):
        sets = shingle_sets(batch["text"], minhash.shingle_words)
        yield from zip(batch["tile"].to_pylist(), batch["label"].to_pylist(), sets)


def _build_link_batch(links: set[tuple[int, int]]) -> pa.RecordBatch:
    labels, merged = np.array(sorted(links), np.int64).reshape(-1, 2).T
    return pa.record_batch({"label": labels, "merged": merged})

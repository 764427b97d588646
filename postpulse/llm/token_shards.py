"""Read and write a tokenized corpus as a folder of seekable shards, sorted by ``doc_id``.

The ``manifest`` table in the folder is written last. It has one row per shard, with its ``doc_id``
range and global token offset. See ``shard_format`` for the shard file layout.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.batches import (
    split_batches,
    sizes_to_offsets,
    slice_by_size,
    sanitize_text,
)
from postpulse.llm.shard_format import ShardReader, ShardWriter
from postpulse.llm.vocabulary import (
    SLICE_BYTES,
    ids_column,
    ids_type,
    max_token_id,
    broadcast_tokenizer,
    worker_encoder,
)
from postpulse.shipping import Batches, map_batches
from postpulse.sources import folders
from postpulse.sources.task_files import create_file, resolve_path, open_file

SHARD_BYTES = 2**28

# A shard's seek table and catalogue stay in memory during I/O, at 20 bytes per document.
_SHARD_DOCUMENTS = 2**20
_TOKENS_AT_ONCE = 2**20

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ["first_doc_id", "last_doc_id", "n_documents", "n_tokens"], pa.int64()
    )
)
_MANIFEST_DDL = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_DDL = "doc_id long, start long, token_ids {}"

_EncodedDocuments = Iterator[tuple[int | None, np.ndarray]]


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the token ids to shards in a new folder.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task encodes and writes
    its own partition. Null text is treated as empty. Null ids sort first, and rows with duplicate
    ids are all written, ordered by text hash.
    """
    if not 0 <= eos_id < 2**31:
        raise ValueError(f"{eos_id} is not a token id")
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file)
    folder = folders.make_empty_folder(spark, folder)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    id_bytes = 2 if max(eos_id, max_token_id(definition.value)) < 2**16 else 4

    def write_partition(batches: Batches) -> Batches:
        return _write_shards(
            _encode_documents(definition, eos_id, batches),
            folder,
            id_bytes,
            shard_bytes,
        )

    shards = map_batches(sorted_texts, write_partition, _MANIFEST_DDL)
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(folders.join(folder, _MANIFEST))


def read_token_shards(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, start, token_ids`` for all documents, using one task per shard.

    ``start`` is the document's global token offset. ``token_ids`` is an array or, if ``packed``,
    the bytes of little-endian unsigned 32-bit integers. A corrupt shard fails the job.
    """
    folder = folders.qualify_path(spark, folder)
    manifest = spark.read.parquet(folders.join(folder, _MANIFEST))
    shards = manifest.repartition(max(manifest.count(), 1))
    read_partition = partial(_read_shards, folder, packed)
    return map_batches(shards, read_partition, _DOCUMENT_DDL.format(ids_type(packed)))


def fetch_documents(
    requested_ids: DataFrame, folder: str, packed: bool = False
) -> DataFrame:
    """Look up ``doc_id, start, token_ids`` for ``requested_ids``, reading only matching frames.

    Requested ids are deduplicated, and null or unknown ids return no rows.
    """
    folder = folders.qualify_path(requested_ids.sparkSession, folder)
    doc_ids = (
        requested_ids.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .orderBy("doc_id")
    )
    return map_batches(
        doc_ids, partial(_fetch, folder, packed), _DOCUMENT_DDL.format(ids_type(packed))
    )


def _write_shards(
    documents: _EncodedDocuments, folder: str, id_bytes: int, shard_bytes: int
) -> Batches:
    for shard_index, first_document in enumerate(documents):
        file_name = (
            f"part-{TaskContext.get().partitionId():08d}-{shard_index:06d}.tokens.zst"
        )
        with create_file(folders.join(folder, file_name)) as file:
            shard = ShardWriter(file, id_bytes)
            for doc_id, token_ids in chain([first_document], documents):
                shard.add(doc_id, token_ids)
                if file.tell() >= shard_bytes or shard.n_documents >= _SHARD_DOCUMENTS:
                    break
            shard.finish()
        doc_ids = shard.doc_ids or [None]
        row = [file_name, doc_ids[0], doc_ids[-1], shard.n_documents, shard.n_tokens]
        yield pa.record_batch([[value] for value in row], schema=_MANIFEST_SCHEMA)


def _encode_documents(
    definition: Broadcast, eos_id: int, batches: Batches
) -> _EncodedDocuments:
    encoder = worker_encoder(definition.value)
    for batch in split_batches(batches, SLICE_BYTES):
        token_lists = encoder.encode(batch["text"])
        end_offsets = token_lists.offsets.to_numpy()[1:]
        ids_with_eos = np.insert(token_lists.values.to_numpy(), end_offsets, eos_id)
        split_offsets = end_offsets + np.arange(1, len(end_offsets) + 1)
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(ids_with_eos, split_offsets)
        )


def _read_shards(folder: str, packed: bool, batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        yield from _read_shard(folder, entry, packed)


def _fetch(folder: str, packed: bool, batches: Batches) -> Batches:
    file_system, manifest_path = resolve_path(folders.join(folder, _MANIFEST))
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        range_filters = [
            ("last_doc_id", ">=", doc_ids.min()),
            ("first_doc_id", "<=", doc_ids.max()),
        ]
        for entry in pq.read_table(
            manifest_path, filesystem=file_system, filters=range_filters
        ).to_pylist():
            ids_in_range = doc_ids[
                (doc_ids >= entry["first_doc_id"]) & (doc_ids <= entry["last_doc_id"])
            ]
            if len(ids_in_range):
                yield from _read_shard(folder, entry, packed, ids_in_range)


def _read_shard(
    folder: str, entry: dict, packed: bool, doc_ids: np.ndarray | None = None
) -> Batches:
    """Yield a shard's documents in batches, optionally filtered to ``doc_ids``."""
    with open_file(folders.join(folder, entry["file"])) as file:
        shard = ShardReader(file)
        starts = entry["start"] + sizes_to_offsets(shard.token_counts)
        selected_frames = np.arange(len(shard.doc_ids))
        if doc_ids is not None:
            selected_frames = np.concatenate(
                [selected_frames[shard.frames_of(doc_id)] for doc_id in doc_ids]
            )
        for batch_slice in slice_by_size(
            shard.token_counts[selected_frames], _TOKENS_AT_ONCE
        ):
            frames = selected_frames[batch_slice]
            contiguous_runs = np.split(frames, 1 + np.flatnonzero(np.diff(frames) > 1))
            token_lists = [
                ids
                for run in contiguous_runs
                for ids in shard.read(slice(run[0], run[-1] + 1))
            ]
            offsets = sizes_to_offsets(shard.token_counts[frames])
            ids = pa.ListArray.from_arrays(
                offsets, np.concatenate(token_lists).astype(np.int32)
            )
            columns = [
                shard.doc_ids.take(frames),
                starts[frames],
                ids_column(ids, packed),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "token_ids"])

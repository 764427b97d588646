"""Read and write published JSON files as rows of ``file_name`` and ``file_body``.

Each export is stored under its exact name, as a file or a directory of numbered part files. Tasks
do the I/O directly, so Spark's rules for file names and empty files don't apply.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.execution import preserve_write_parallelism
from postpulse.operators.joins import broadcast_if_small
from postpulse.shipping import Batches, map_batches
from postpulse.sources import folders
from postpulse.sources.task_files import TEMP_FILE_PREFIX, create_file, resolve_path


@dataclass(frozen=True)
class PublishedFiles:
    """Reader that filters published files by name before loading their contents.

    ``listing`` is a table of ``file_name`` and ``file_body``, or a directory listing of ``folder``.
    Reads return ``file_name``, ``part`` and ``file_body``; a standalone file has ``part`` 0.
    """

    listing: DataFrame
    folder: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "PublishedFiles":
        """Create a reader for a directory. Files are listed in one task and read in parallel."""
        folder = folders.qualify_path(spark, folder)
        single_partition_df = spark.range(0, 1, 1, 1)
        schema = "file_name string, path string"
        return cls(
            map_batches(single_partition_df, partial(_list_names, folder), schema),
            folder,
        )

    def read_where(self, name_condition: Column) -> DataFrame:
        """Read the files whose ``file_name`` satisfies the condition."""
        return self._read(self.listing.filter(name_condition))

    def read_listed(self, entries_df: DataFrame) -> DataFrame:
        """Read the files named by index entries, plus any with a colliding 64-bit name hash."""
        name_hash = F.xxhash64("file_name")
        hashes_df = broadcast_if_small(entries_df.select(name_hash.alias("wanted")))
        return self._read(
            self.listing.join(hashes_df, name_hash == F.col("wanted"), "left_semi")
        )

    def _read(self, selected_df: DataFrame) -> DataFrame:
        if self.folder is None:
            return selected_df.select("file_name", F.lit(0).alias("part"), "file_body")
        repartitioned_df = selected_df.repartition(
            selected_df.sparkSession.sparkContext.defaultParallelism, "file_name"
        )
        schema = "file_name string, part bigint, body binary"
        contents_df = map_batches(
            repartitioned_df, partial(_read_bodies, self.folder), schema
        )
        body = F.try_validate_utf8(F.col("body").cast("string"))
        return contents_df.select("file_name", "part", body.alias("file_body"))


def publish_files(files_df: DataFrame, folder: str) -> None:
    """Write each body to a temporary file, then rename it to ``<folder>/<name>``."""
    folder = folders.make_folder(files_df.sparkSession, folder)
    _force_execution(
        map_batches(
            preserve_write_parallelism(files_df),
            partial(_write_files, folder),
            "file_name string",
        )
    )


def publish_parts(arrays_df: DataFrame, folder: str) -> None:
    """Write the JSON arrays for each file name as ``<folder>/<name>/part-<n>.json``.

    Each task writes its own arrays to hidden temporary files, so a skewed hour stays distributed.
    Only the temporary paths are shuffled, to assign part numbers. The new parts replace the previous
    export of that name, and leftover parts become empty arrays. Other exports are unchanged.
    """
    folder = folders.make_folder(arrays_df.sparkSession, folder)
    write_parts = partial(_write_temp_parts, folder)
    temp_paths_df = map_batches(
        preserve_write_parallelism(arrays_df),
        write_parts,
        "file_name string, draft string",
    )
    grouped_by_name = folders.materialize(temp_paths_df, "drafts").groupBy("file_name")
    to_commit_df = grouped_by_name.agg(
        F.sort_array(F.collect_list("draft")).alias("drafts")
    )
    _force_execution(
        map_batches(
            to_commit_df, partial(_commit_temp_parts, folder), "file_name string"
        )
    )


def read_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in a directory (even if empty) and per part in its subdirectories.

    The body is null if it isn't valid UTF-8.
    """
    return PublishedFiles.in_folder(spark, folder).read_where(F.lit(True)).drop("part")


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*(batch[column] for column in columns)):
            yield tuple(value.as_py() for value in row)


def _write_files(folder: str, batches: Batches) -> Batches:
    for name, body in _rows(batches, "file_name", "file_body"):
        with create_file(folders.join(folder, _escape_file_name(name))) as file:
            file.write(body.encode())
    return iter(())


def _write_temp_parts(folder: str, batches: Batches) -> Batches:
    file_system, root = resolve_path(folder)
    for name, body in _rows(batches, "file_name", "file_body"):
        parts_dir = folders.join(root, _escape_file_name(name))
        temp_path = folders.join(parts_dir, TEMP_FILE_PREFIX + uuid4().hex)
        file_system.create_dir(parts_dir)
        with file_system.open_output_stream(temp_path) as file:
            file.write(body.encode())
        yield pa.record_batch({"file_name": [name], "draft": [temp_path]})


def _commit_temp_parts(folder: str, batches: Batches) -> Batches:
    file_system, root = resolve_path(folder)

    def file_exists(path: str) -> bool:
        return file_system.get_file_info(path).is_file

    for name, temp_paths in _rows(batches, "file_name", "drafts"):
        part_paths = (
            folders.join(root, _escape_file_name(name), f"part-{n:05d}.json")
            for n in count()
        )
        for temp_path, part_path in zip(temp_paths, part_paths):
            # A missing temporary file was already moved by an earlier attempt of this task.
            if file_exists(temp_path):
                file_system.move(temp_path, part_path)
        for stale_path in takewhile(file_exists, part_paths):
            with file_system.open_output_stream(stale_path) as file:
                file.write(b"[]")
    return iter(())


def _list_names(folder: str, _: Batches) -> Batches:
    file_system, root = resolve_path(folder)
    children = file_system.get_file_info(FileSelector(root))
    yield pa.record_batch(
        {
            "file_name": pa.array(
                [_unescape_file_name(child.base_name) for child in children],
                pa.string(),
            ),
            "path": pa.array([child.path for child in children], pa.string()),
        }
    )


def _read_bodies(folder: str, batches: Batches) -> Batches:
    file_system, _ = resolve_path(folder)
    for name, export_path in _rows(batches, "file_name", "path"):
        paths = [export_path]
        if not file_system.get_file_info(export_path).is_file:
            children = file_system.get_file_info(FileSelector(export_path))
            paths = [
                c.path
                for c in children
                if c.is_file and c.base_name.startswith("part-")
            ]
        for part_index, path in enumerate(
            sorted(paths, key=lambda path: (len(path), path))
        ):
            with file_system.open_input_file(path) as file:
                yield pa.record_batch(
                    {"file_name": [name], "part": [part_index], "body": [file.read()]}
                )


def _escape_file_name(name: str) -> str:
    """Percent-encode only slashes, NULs and ambiguous ``%`` signs, to prevent path traversal."""
    return re.sub(r"[/\0]|%(?=2F|00|25)", lambda match: quote(match[0], safe=""), name)


def _unescape_file_name(name: str) -> str:
    return re.sub("%(?:2F|00|25)", lambda match: unquote(match[0]), name)

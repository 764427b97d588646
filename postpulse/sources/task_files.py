"""Direct file I/O from tasks, for formats and file names that Spark's writers can't produce.

Paths must come from ``folders.qualify_path`` and use a file system that Arrow supports: a shared
mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

TEMP_FILE_PREFIX = ".draft-"


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, resolved_path = resolve_path(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` on success.

    A failed attempt leaves at most a hidden temporary file, and retries are idempotent.
    """
    file_system, resolved_path = resolve_path(path)
    temp_path = posixpath.join(
        posixpath.dirname(resolved_path), TEMP_FILE_PREFIX + uuid.uuid4().hex
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)

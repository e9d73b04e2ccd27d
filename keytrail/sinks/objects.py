"""Write bucket objects as files on the executors.

An object key can be any string, but a path must stay inside its directory and respect file name length limits.
Stored keys are therefore escaped into paths, and ``path_to_key`` reverses the escaping.
Escaping preserves the ``input/`` prefix and the ``.tsv`` extension.
"""

import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.paths import Location, resolve_task_file_system
from keytrail.sources.folders import open_file

# Applied after percent-encoding, which always encodes '~', '!', '$' and '@', so these are safe to use as markers.
_ESCAPE_RULES = (
    (r"\*", "%2A"),  # Prevent glob expansion.
    (r"(?<![^/])(?=[._/]|\z)", "~"),  # Prefix hidden, relative and empty path segments.
    (r"[^/]{200}(?=[^/]{8})", "$0!/!"),  # Split long names across nested directories.
    (
        r"(?<=\.tsv)(?=/)",
        "@",
    ),  # Prevent name collisions between directories and hit files.
    (
        r"(?<!\.tsv)\z",
        r"\$",
    ),  # Prevent name collisions between directories and other files.
)


def key_to_path(key: Column) -> Column:
    """Escape an object key into a safe relative path."""
    path = F.replace(F.url_encode(key), F.lit("%2F"), F.lit("/"))
    for pattern, replacement in _ESCAPE_RULES:
        path = F.regexp_replace(path, pattern, replacement)
    return path


def path_to_key(path: Column) -> Column:
    """Decode a path produced by ``key_to_path`` back into its object key."""
    return F.url_decode(F.regexp_replace(path, "!/!|[~$@]", ""))


def write_objects(objects: DataFrame, folder: str) -> None:
    """Write each bucket object to its relative ``path`` under ``folder``, from its ``content`` or its ``uri``."""
    location = Location(objects.sparkSession, folder)
    location.make_folder()
    uri = location.uri
    source_col = "content" if "content" in objects.columns else "uri"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for path, value in zip(
                batch["path"].to_pylist(), batch[source_col], strict=True
            ):
                content = (
                    pa.BufferReader(value.as_buffer())
                    if source_col == "content"
                    else open_file(value.as_py())
                )
                with content, whole_file(uri, path) as stream:
                    shutil.copyfileobj(content, stream)

    for_each_partition(objects.select("path", source_col), write_partition)


def for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Apply ``func`` to each partition, like ``DataFrame.foreachPartition`` but with Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        yield from ()

    df.mapInArrow(process_partition, "nothing int").collect()


@contextmanager
def whole_file(folder_uri: str, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, overwriting any existing file at the same path.

    This makes task retries idempotent.
    """
    file_system, folder = resolve_task_file_system(folder_uri)
    parent = f"{folder}/{path}".rpartition("/")[0]
    staging_path = f"{parent}/.draft-{uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(staging_path, buffer_size=1 << 16) as stream:
        yield stream
    file_system.move(staging_path, f"{folder}/{path}")

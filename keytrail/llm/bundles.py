"""Compact shuffle rows for joins that have one key per word of a corpus.

One row per word would shuffle many times the corpus size, so documents are batched into *bundles* of a few megabytes.
Each bundle deduplicates its keys and emits one compressed row, a *message*, per hash bucket. Messages are grouped
by bucket to compute replies, and the replies are then grouped by bundle.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm.words import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    release_memory,
)
from keytrail.session import get_shuffle_partitions, estimate_source_bytes

MESSAGE_SCHEMA = "bundle long, bucket long, content binary"

_STORED_BYTES_PER_BUCKET = 4 << 20

# Document ids count towards the bundle size, so that bundles of empty texts stay bounded.
_ID_BYTES = 8

# Each packed array is prefixed with its dtype character code and its length.
_HEADER_FORMAT = "<cQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def bundle(
    docs: DataFrame,
    content: Column,
    pack_content: Callable[[pa.Array], bytes],
    target_bytes: int,
) -> DataFrame:
    """Batch documents into rows (bundle, doc_ids, content) of about ``target_bytes`` of text, partitioned by bundle.

    Documents are sorted first so that a retried task produces the same bundles.
    """

    def pack_bundle(bundle_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        return pa.record_batch(
            {
                "bundle": [bundle_id],
                "doc_ids": doc_ids,
                "content": [pack_content(batch["content"])],
            }
        )

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in map(
            pack_bundle,
            count(TaskContext.get().partitionId() << 32),
            _rebatch_by_size(batches, target_bytes),
        ):
            release_memory()
            yield packed

    limit_arrow_batch_size(docs.sparkSession)
    return (
        docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        .sortWithinPartitions("doc_id", "text")
        .select(
            "doc_id", F.octet_length("text").alias("size"), content.alias("content")
        )
        .mapInArrow(build_bundles, "bundle long, doc_ids array<long>, content binary")
        .repartition(get_shuffle_partitions(docs.sparkSession), "bundle")
    )


def bucket_count(docs: DataFrame) -> int:
    """Return the number of hash buckets, scaled with the input size to bound the message data per bucket."""
    return max(
        get_shuffle_partitions(docs.sparkSession),
        (estimate_source_bytes(docs) or 0) // _STORED_BYTES_PER_BUCKET,
    )


def join_replies(
    bundles: DataFrame,
    replies: DataFrame,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each bundle with its replies and apply ``combine``."""
    return (
        bundles.groupBy("bundle")
        .cogroup(replies.groupBy("bundle"))
        .applyInArrow(combine, schema)
    )


def send(
    sender: pa.Table | pa.RecordBatch,
    buckets: np.ndarray,
    pack_keys: Callable[[np.ndarray], bytes],
) -> pa.Table:
    """Build a bundle's messages from each key's bucket. ``pack_keys`` receives one bucket's sorted key indices."""
    order = np.argsort(buckets, kind="stable").astype(np.int32)
    unique_buckets, bucket_starts = np.unique(buckets[order], return_index=True)
    return pa.table(
        {
            "bundle": pa.repeat(sender["bundle"][0], len(unique_buckets)),
            "bucket": unique_buckets.astype(np.int64),
            "content": pa.array(
                map(pack_keys, np.split(order, bucket_starts)[1:]), pa.binary()
            ),
        }
    )


def send_to_self(sender: pa.Table | pa.RecordBatch, content: bytes) -> pa.Table:
    """Build a message to be returned to its bundle unchanged. It gets a dedicated bucket with a negative id."""
    bundle_id = sender["bundle"][0].as_py()
    return pa.table(
        {"bundle": [bundle_id], "bucket": [-1 - bundle_id], "content": [content]}
    )


def reply(messages: pa.Table, contents: Iterable[bytes]) -> pa.Table:
    """Build one reply per message."""
    return messages.select(["bundle", "bucket"]).append_column(
        "content", pa.array(contents, pa.binary())
    )


def unpack_messages(messages: pa.Table) -> tuple[list[np.ndarray], list[slice]]:
    """Return the concatenated arrays of one or more messages, and each message's slice of the first array."""
    columns = list(
        zip(*(unpack(content) for content in messages["content"]), strict=True)
    )
    offsets = lengths_to_offsets([len(array) for array in columns[0]]).tolist()
    return [np.concatenate(column) for column in columns], list(
        map(slice, offsets, offsets[1:])
    )


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress integer arrays. Bytes are grouped by significance so that small values compress well."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(_HEADER_BYTES + array.nbytes for array in arrays)
    )
    chunks = []
    for array in arrays:
        chunks.append(
            stream.compress(
                struct.pack(_HEADER_FORMAT, array.dtype.char.encode(), len(array))
            )
        )
        for byte_plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            chunks += stream.compress(byte_plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, stream.flush()])


def unpack(content: pa.Scalar) -> list[np.ndarray]:
    """Decompress and deserialize the arrays encoded by ``pack``."""
    data = zstandard.decompress(content.as_buffer())
    arrays, offset = [], 0
    while offset < len(data):
        type_code, length = struct.unpack_from(_HEADER_FORMAT, data, offset)
        dtype = np.dtype(type_code.decode())
        byte_planes = np.frombuffer(
            data, np.uint8, length * dtype.itemsize, offset + _HEADER_BYTES
        )
        arrays.append(byte_planes.reshape(dtype.itemsize, length).T.ravel().view(dtype))
        offset += _HEADER_BYTES + len(byte_planes)
    return arrays


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches that end as soon as their total ``size`` reaches ``target_bytes``, regardless of input batching."""
    buffer, remaining_bytes = [], target_bytes

    def flush_buffer() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        start = 0
        for end, size in enumerate(batch["size"].to_pylist(), 1):
            remaining_bytes -= size + _ID_BYTES
            if remaining_bytes <= 0:
                buffer.append(batch[start:end])
                yield flush_buffer()
                start, remaining_bytes = end, target_bytes
        if start < len(batch):
            buffer.append(batch[start:])
    if buffer:
        yield flush_buffer()

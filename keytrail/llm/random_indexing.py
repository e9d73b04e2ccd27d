"""Word vectors from random indexing (Kanerva et al., 2000; Sahlgren, 2005), pooled into document vectors.

Each word has a fixed, sparse *index vector* with a few random +1 and -1 entries. These come from hashes of the word,
its shape (character classes) and its suffix, so even out-of-vocabulary words resemble similarly spelled ones.
A word's *context vector* is the sum of its neighbours' index vectors over the whole corpus. Words are hashed into
table rows, which bounds the table size for any vocabulary; on a collision, the more frequent word dominates the row.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.bundles import pack, unpack
from keytrail.llm.rows import text_or_empty
from keytrail.llm.words import (
    SLICE_BYTES,
    byte_class,
    flatten,
    hash_values,
    splitmix64_mix,
    slices,
    split_words,
)

DIMENSIONS = 64
CONTEXT_ROWS = 1 << 14

# Index and context vectors, each pooled in two ways, plus one feature for text length.
NUM_FEATURES = 4 * DIMENSIONS + 1

_ENTRIES_PER_HASH = 2
_CHARACTER_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:'\"()-]",
    rb"[^a-zA-Z0-9\x80-\xFF.,;:'\"()-]",
)
_CHARACTER_CLASS_BITS = sum(
    np.frombuffer(byte_class(pattern), np.uint8) << bit
    for bit, pattern in enumerate(_CHARACTER_CLASSES)
)
_WORD_BATCH_SIZE = 1024

# Per-task tables are split into stripes and summed in two stages: per _TASKS_PER_SUM tasks, then across those sums.
_STRIPES = 256
_TASKS_PER_SUM = 1024


def fit_context_vectors(docs: DataFrame) -> np.ndarray:
    """Build the table of L2-normalized context vectors from all texts in ``docs``. Its size is fixed at 4 MB."""
    schema = "stripe long, task long, sums binary"
    stripes = (
        docs.select(text_or_empty("text").alias("text"))
        .mapInArrow(_sum_neighbours, schema)
        .groupBy("stripe", F.expr(f"task DIV {_TASKS_PER_SUM}"))
        .applyInArrow(_add_stripes, schema)
        .groupBy("stripe")
        .applyInArrow(_add_stripes, schema)
        .toArrow()
    )
    table = np.zeros((CONTEXT_ROWS, DIMENSIONS))
    for stripe, sums in zip(
        stripes["stripe"].to_pylist(), stripes["sums"], strict=True
    ):
        table.reshape(_STRIPES, -1)[stripe] = _unpack_zigzag(sums)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def document_vectors(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Compute ``NUM_FEATURES`` features over each full text. Texts with no words get a zero vector.

    The features are the mean word vector, the mean elementwise product of adjacent vectors, and the log word count.
    """
    words = split_words(texts)
    vocabulary, word_ids = words.distinct()
    context_rows, positions, signs = _index_entries(vocabulary)
    word_vectors = np.zeros((len(vocabulary), 2 * DIMENSIONS), np.float32)
    word_vectors[:, DIMENSIONS:] = context_vectors[context_rows]
    for position, sign in zip(positions, signs, strict=True):
        word_vectors[np.arange(len(vocabulary)), position] += sign

    pooled = np.zeros((len(texts), 2, 2 * DIMENSIONS))
    for sums, (text_start, text_end) in zip(
        pooled, pairwise(words.bounds), strict=True
    ):
        for start in range(text_start, text_end, _WORD_BATCH_SIZE):
            batch_vectors = word_vectors.take(
                word_ids[start : min(start + _WORD_BATCH_SIZE + 1, text_end)], axis=0
            )
            sums[0] += np.einsum("ij->j", batch_vectors[:_WORD_BATCH_SIZE])
            sums[1] += np.einsum("ij,ij->j", batch_vectors[1:], batch_vectors[:-1])
    counts = words.counts()[:, None]
    return np.hstack(
        [
            pooled.reshape(-1, NUM_FEATURES - 1) / np.maximum(counts, 1),
            np.log1p(counts),
        ],
        dtype=np.float32,
    )


def _index_entries(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's context table row, and the positions and signs of its index vector entries."""
    data, offsets = flatten(vocabulary)
    first_offsets = offsets[:-1]
    last_offsets = offsets[1:] - 1
    class_bits = _CHARACTER_CLASS_BITS[data]
    word_shape = (
        (np.bitwise_or.reduceat(class_bits, first_offsets).astype(np.uint64) << 8)
        | class_bits[first_offsets]
        | (1 << 16)
    )
    suffix = (
        (data[np.maximum(last_offsets - 1, first_offsets)].astype(np.uint64) << 8)
        | data[last_offsets]
        | (2 << 16)
    )
    hashes = np.stack(
        [hash_values(vocabulary), splitmix64_mix(word_shape), splitmix64_mix(suffix)]
    )
    entry_bits = np.concatenate(
        [(hashes >> (16 * entry)) & 0xFFFF for entry in range(_ENTRIES_PER_HASH)]
    ).view(np.int64)
    return (
        ((hashes[0] >> 32) % CONTEXT_ROWS).view(np.int64),
        (entry_bits >> 1) % DIMENSIONS,
        1 - 2 * (entry_bits & 1),
    )


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(CONTEXT_ROWS * DIMENSIONS, np.int64)
    for batch in batches:
        for row_slice in slices(flatten(batch["text"])[1], SLICE_BYTES):
            words = split_words(batch["text"][row_slice])
            vocabulary, word_ids = words.distinct()
            context_rows, positions, signs = _index_entries(vocabulary)
            starts = words.window_starts(2)
            for word, neighbour in (
                (word_ids[starts], word_ids[starts + 1]),
                (word_ids[starts + 1], word_ids[starts]),
            ):
                row_start = context_rows.take(word) * DIMENSIONS
                for position, sign in zip(positions, signs, strict=True):
                    np.add.at(
                        table,
                        row_start + position.take(neighbour),
                        sign.take(neighbour),
                    )
    if table.any():
        sums = [_pack_zigzag(stripe) for stripe in table.reshape(_STRIPES, -1)]
        partition_ids = np.full(_STRIPES, TaskContext.get().partitionId())
        yield pa.record_batch(
            {"stripe": np.arange(_STRIPES), "task": partition_ids, "sums": sums}
        )


def _add_stripes(parts: pa.Table) -> pa.Table:
    total = sum(map(_unpack_zigzag, parts["sums"]))
    return parts.select(["stripe", "task"])[:1].append_column(
        "sums", pa.array([_pack_zigzag(total)])
    )


def _pack_zigzag(values: np.ndarray) -> bytes:
    """Zigzag-encode and pack integers, so small negative values compress as well as small positive ones."""
    return pack((values << 1) ^ (values >> 63))


def _unpack_zigzag(content: pa.Scalar) -> np.ndarray:
    (encoded,) = unpack(content)
    return (encoded >> 1) ^ -(encoded & 1)

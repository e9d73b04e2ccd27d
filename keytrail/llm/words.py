"""Vectorized word tokenization of text batches into flat arrays, for use inside Spark tasks."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are about 30 times the size of the input text, so tasks process it in slices.
SLICE_BYTES = 1 << 20

# Transferring a batch to Python holds several off-heap copies of it, so keep batches close to the slice size.
BATCH_BYTES = 2 * SLICE_BYTES
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-word window that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of each given span of words."""
        vocabulary, codes = self.distinct()
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            hash_values(vocabulary)[codes] * _powers(_BASE, len(codes)), out=sums[1:]
        )
        return splitmix64_mix(
            (sums[starts + lengths] - sums[starts])
            * _powers(_INVERSE_BASE, len(codes))[starts]
        )


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``, a ``byte_class`` table. Null text yields no words."""
    data, offsets = flatten(texts)
    is_word_byte = translate(data, word_bytes).view(bool)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_data = data[is_word_byte]
    values = unflatten(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES`` unless a limit is already configured."""
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's pool and the C heap, which NumPy and tokenizers use.

    Spark reuses Python workers, so each would otherwise stay at its peak memory footprint.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of whole texts, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        non_null_texts = unflatten(data, offsets).view(pa.large_string())
        results = [
            func(non_null_texts[row_slice])
            for row_slice in slices(offsets, SLICE_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(results)

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Split the items delimited by ``offsets`` into similar-sized slices, exceeding ``limit`` by less than one item."""
    n_slices = max(1, -(-int(offsets[-1]) // limit))
    boundaries = np.searchsorted(offsets, np.arange(n_slices) * offsets[-1] / n_slices)
    boundaries = np.unique(np.append(boundaries, len(offsets) - 1)).tolist()
    return map(slice, boundaries, boundaries[1:])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, treating null as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment delimited by ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

"""Substring deduplication: remove passages that also occur in an earlier document, using fixed-block anchors.

1. *Index.* Split each document into non-overlapping blocks of half the minimum repeat length. Every repeat then
   fully contains at least one block of its source document, regardless of alignment.
2. *Probe.* Look up every block-sized rolling window in that index. Each hit is an anchor.
3. *Extend.* Extend each hit and each matched block to the left and right, generating every minimum-length passage
   around it. Extensions are matched by the 128-bit digest of their words, and consecutive matches are merged into
   one maximal repeat.

Hits are never joined pairwise with matching blocks, so a passage in a million documents costs a million extensions.
Each bundle sends a distinct passage for matching only once, from its earliest document. Later occurrences in the
bundle (*local duplicates*) reuse that result, so no task ever collects all occurrences of a passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm import bundles
from keytrail.llm.words import (
    count_per_segment,
    coverage_mask,
    flatten,
    lengths_to_offsets,
    ranges,
    split_words,
    unflatten,
)

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "repeats array<struct<start: long, length: long, source_id: long>>"
)
_BUNDLE_BYTES = 2 << 20

# Anchor hashes can be short: a collision costs an extra extension but does not affect the result.
_ANCHOR_BITS = 52

# Per-bundle anchor flags: the anchor is an indexed block; the anchor occurs in more than one document.
_INDEXED, _SHARED = 1, 2


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace, and all matching uses the original input. Returns one row per row of
    ``docs``: doc_id, n_words, n_removed, the remaining words joined by spaces as ``text``, and the maximal ``repeats``,
    each with its zero-based word offset, its length and the earliest document that contains ``min_words`` of it.

    Null text is treated as empty. Repeats within a text or between rows with the same ID are ignored.
    Rows with a null ID have no ordering, so they keep all their words and cause no removals from other rows.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word.")
    n_buckets = bundles.bucket_count(docs)

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from _Passages(batch[i : i + 1], min_words).probes(
                    n_buckets
                ).to_batches()

    def extend_hits(bundle: pa.Table, hits: pa.Table) -> pa.Table:
        return (
            _Passages(bundle, min_words).extensions(hits, n_buckets)
            if len(hits)
            else hits
        )

    def remove_matches(bundle: pa.Table, matches: pa.Table) -> pa.Table:
        return _Passages(bundle, min_words).without(matches)

    texts = bundles.bundle(
        docs,
        F.col("text"),
        lambda values: bundles.pack(*flatten(values)),
        _BUNDLE_BYTES,
    )
    hits = (
        texts.mapInArrow(build_probes, bundles.MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_hits, bundles.MESSAGE_SCHEMA)
    )
    extensions = bundles.join_replies(texts, hits, extend_hits, bundles.MESSAGE_SCHEMA)
    matches = extensions.groupBy("bucket").applyInArrow(
        _match_extensions, bundles.MESSAGE_SCHEMA
    )
    return bundles.join_replies(texts, matches, remove_matches, _RESULT_SCHEMA)


class _Passages:
    """One tokenized bundle of documents. Positions are word offsets from the start of the bundle."""

    def __init__(self, bundle: pa.Table | pa.RecordBatch, min_words: int) -> None:
        self._bundle = bundle
        self._doc_ids = bundle["doc_ids"][0].values
        self._words = split_words(unflatten(*bundles.unpack(bundle["content"][0])))
        self._owners = self._words.owners()
        self._min_words = min_words
        self._block = (min_words + 1) // 2

    def probes(self, n_buckets: int) -> pa.Table:
        """Build messages containing the distinct anchors, sorted and delta-encoded, and their flags."""
        positions, anchors = self._anchors()
        distinct, first_indices, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        doc_indices = self._owners[positions]
        flags = np.zeros(len(distinct), np.uint8)
        flags[
            inverse[(positions - self._words.bounds[doc_indices]) % self._block == 0]
        ] |= _INDEXED
        flags[inverse[doc_indices != doc_indices[first_indices][inverse]]] |= _SHARED

        def pack_anchors(indices: np.ndarray) -> bytes:
            return bundles.pack(np.diff(distinct[indices], prepend=0), flags[indices])

        return bundles.send(
            self._bundle, distinct // -(-(1 << _ANCHOR_BITS) // n_buckets), pack_anchors
        )

    def extensions(self, hits: pa.Table, n_buckets: int) -> pa.Table:
        """Build messages for the distinct passages around hits, plus one in a negative bucket for local duplicates."""
        positions, anchors = self._anchors()
        (hit_anchors,), _ = bundles.unpack_messages(hits)
        positions = positions[
            pc.is_in(anchors, pa.array(hit_anchors)).to_numpy(zero_copy_only=False)
        ]
        doc_indices = self._owners[positions]
        bounds = self._words.bounds
        leftmost = np.maximum(positions - self._block + 1, bounds[doc_indices])
        rightmost = np.minimum(positions, bounds[doc_indices + 1] - self._min_words)
        starts = np.flatnonzero(
            coverage_mask(leftmost, np.maximum(rightmost + 1, leftmost), bounds[-1])
        ).astype(np.int32)

        # Bundles are sorted by ID, so a passage's first occurrence is in its earliest document.
        digests, first_indices, inverse = np.unique(
            self._digests(starts), return_index=True, return_inverse=True
        )
        high, low = digests.view(np.uint64).reshape(-1, 2).T
        first_starts = starts[first_indices]
        doc_ids = self._ids_by_place()[first_starts]

        def pack_passages(indices: np.ndarray) -> bytes:
            return bundles.pack(
                first_starts[indices], doc_ids[indices], high[indices], low[indices]
            )

        distances = starts - first_starts[inverse]
        local_duplicates = bundles.pack(
            np.diff(starts[distances > 0], prepend=0), distances[distances > 0]
        )
        messages = bundles.send(self._bundle, high % n_buckets, pack_passages)
        return pa.concat_tables(
            [messages, bundles.send_to_self(self._bundle, local_duplicates)]
        )

    def without(self, matches: pa.Table) -> pa.Table:
        """Return the documents with the matched passages removed."""
        (starts, source_ids), bounds = self._repeated(matches), self._words.bounds
        removed = coverage_mask(starts, starts + self._min_words, bounds[-1])
        n_words = self._words.counts()
        n_removed = count_per_segment(removed, bounds)

        doc_indices = self._owners[starts]
        run_offsets = np.flatnonzero(
            (np.diff(starts, prepend=-2) != 1) | (np.diff(doc_indices, prepend=-1) != 0)
        )
        repeats = pa.StructArray.from_arrays(
            [
                starts[run_offsets] - bounds[doc_indices[run_offsets]],
                np.diff(run_offsets, append=len(starts)) + self._min_words - 1,
                np.minimum.reduceat(source_ids, run_offsets),
            ],
            ["start", "length", "source_id"],
        )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_words": n_words,
                "n_removed": n_removed,
                "text": _join_words(
                    self._words.values.filter(~removed),
                    lengths_to_offsets(n_words - n_removed),
                ).cast(pa.string()),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(starts[run_offsets], bounds), repeats
                ),
            }
        )

    def _repeated(self, matches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of passages found in an earlier document, and the earliest source ID of each."""
        doc_ids = self._ids_by_place()
        min_doc_ids = doc_ids.copy()
        for content in matches["content"].filter(
            pc.greater_equal(matches["bucket"], 0)
        ):
            first_starts, source_ids = bundles.unpack(content)
            min_doc_ids[first_starts] = source_ids
        for content in matches["content"].filter(pc.less(matches["bucket"], 0)):
            deltas, distances = bundles.unpack(content)
            duplicate_starts = np.cumsum(deltas)
            min_doc_ids[duplicate_starts] = min_doc_ids[duplicate_starts - distances]
        starts = np.flatnonzero(min_doc_ids < doc_ids)
        return starts, min_doc_ids[starts]

    def _ids_by_place(self) -> np.ndarray:
        return self._doc_ids.fill_null(0).to_numpy()[self._owners]

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling window's position and hash, for documents with an ID and at least ``min_words`` words."""
        counts = self._words.counts()
        is_eligible = (counts >= self._min_words) & self._doc_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        positions = ranges(
            self._words.bounds[:-1], np.where(is_eligible, counts - self._block + 1, 0)
        )
        return positions, (
            self._words.run_hashes(positions, self._block) >> (64 - _ANCHOR_BITS)
        ).view(np.int64)

    def _digests(self, starts: np.ndarray) -> np.ndarray:
        words = self._words.values
        text = _join_words(words, [0, len(words)])[0].as_py()
        byte_offsets = flatten(words)[1] + np.arange(len(words) + 1)
        spans = zip(
            byte_offsets[starts].tolist(),
            (byte_offsets[starts + self._min_words] - 1).tolist(),
            strict=True,
        )
        return np.fromiter(
            (xxhash.xxh3_128_digest(text[begin:end]) for begin, end in spans),
            "S16",
            len(starts),
        )


def _find_hits(parcels: pa.Table) -> pa.Table:
    """Reply to each message with its anchors that are indexed and occur in more than one document."""
    (anchors, flags), parts = bundles.unpack_messages(parcels)
    for part in parts:
        anchors[part] = np.cumsum(anchors[part])
    index = pc.unique(anchors[flags & _INDEXED > 0])
    entries = pc.index_in(anchors, index).fill_null(len(index)).to_numpy()
    is_hit = np.bincount(entries, minlength=len(index) + 1) > 1
    is_hit[entries[flags & _SHARED > 0]] = True
    is_hit[len(index)] = False
    return _reply_where(parcels, parts, is_hit[entries], anchors)


def _match_extensions(parcels: pa.Table) -> pa.Table:
    """Reply to each message with the position and source ID of each passage found in an earlier document."""
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    (starts, doc_ids, high, low), parts = bundles.unpack_messages(parcels)
    digests, inverse = np.unique(
        np.stack([high, low], axis=1).view("S16").ravel(), return_inverse=True
    )
    min_doc_ids = np.full(len(digests), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return _reply_where(
        parcels, parts, min_doc_ids[inverse] < doc_ids, starts, min_doc_ids[inverse]
    )


def _reply_where(
    parcels: pa.Table, parts: list[slice], mask: np.ndarray, *arrays: np.ndarray
) -> pa.Table:
    matched_indices = np.flatnonzero([mask[part].any() for part in parts])
    matched_parts = (parts[i] for i in matched_indices)
    contents = (
        bundles.pack(*(array[part][mask[part]] for array in arrays))
        for part in matched_parts
    )
    return bundles.reply(
        parcels.select(["bundle", "bucket"]).take(matched_indices), contents
    )


def _join_words(words: pa.Array, bounds: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(bounds, words), pa.scalar(b" ", pa.large_binary())
    )

"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute each document's signature: the minima of many universal hash functions over its shingles.
2. Link documents with identical shingle sets to the one with the smallest id, and pass only that one to step 3.
3. Bucket documents by signature band. Buckets with the same smallest id (``first``) form a *candidate group*
   (``circle``). Compare each document with the ``first`` it shares the most buckets with, by signature and then by
   exact Jaccard similarity. On a match, that document becomes its ``leader``; documents with the same leader form
   a *cluster*. This resolves most groups in linear time, regardless of their size.
4. Split groups that still have multiple leaders into tiles of bounded size. Apply the same two comparisons within
   each tile until all links between leaders are known, so no candidate pair is missed.
5. Compute connected components from the links with the large-star/small-star algorithm.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytrail.llm.components import connected_components
from keytrail.llm.groups import salted_join_groups, summarize_groups
from keytrail.llm.rows import text_or_empty, unwrap, wrap
from keytrail.llm.words import (
    flatten,
    splitmix64_mix,
    lengths_to_offsets,
    ranges,
    split_words,
    make_text_udf,
)
from keytrail.session import materialize

_SHINGLE_BATCH_SIZE = 128

# For sets at the threshold, signature matches fall this many standard deviations below the mean once in 10^7.
_MARGIN_STDDEVS = 5.5

# Approximate number of shingles per tile side. Each document counts as at least _MIN_SHINGLES.
_TILE_SHINGLES = 1 << 19
_MIN_SHINGLES = 1 << 10

# The tile count is quadratic in a group's non-core chunks. Groups with more than this many are reduced first.
_SMALL_CHUNK_COUNT = 8

# Non-core chunks are numbered before core (largest cluster) chunks. Core chunks need no comparison with each other.
_ALL_PARTNERS = "sequence(0, stray_chunks + if(leader = core, 0, core_chunks) - 1)"
_ONE_CORE_PARTNER = """
    CASE WHEN leader != core THEN array(stray_chunks + chunk % core_chunks)
    WHEN chunk < 2 * stray_chunks THEN sequence(chunk - stray_chunks, stray_chunks - 1, core_chunks) END"""


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two sets with Jaccard similarity s share no band with probability (1 - s ** band_size) ** bands. With the
    defaults, this false negative rate is 5 in 10^7 at the threshold.

    Attributes:
        shingle_words: number of words per shingle. A shorter text with at least one word is a single shingle.
        percent: minimum Jaccard similarity, as a percentage.
        bands: number of LSH bands.
        band_size: number of MinHash values per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 6

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, using ASCII lowercasing and whitespace."""
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        hashes = words.run_hashes(
            ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [
            np.append(values[:1], values[1:][values[1:] != values[:-1]])
            for values in sorted_hashes
        ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute a set's signature, keeping 16 bits of the minimum of each hash function a * x + b (mod 2^64)."""
        multipliers, increments = self._coefficients
        min_hashes = np.full_like(multipliers, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> 16).astype("<u2").tobytes()

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, digest and signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        columns = [
            list(map(func, sets))
            for func in (len, xxhash.xxh3_128_digest, self.signature)
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "signature"])

    def may_be_similar(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the signature pairs with enough matching values to warrant an exact comparison."""
        n_hashes = self.bands * self.band_size
        threshold = self.percent / 100
        min_matches = n_hashes * threshold - _MARGIN_STDDEVS * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        return np.count_nonzero(signatures == other_signatures, axis=1) >= min_matches

    def is_similar(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(np.intersect1d(shingles, other_shingles, assume_unique=True))
        return 100 * n_shared >= self.percent * (
            len(shingles) + len(other_shingles) - n_shared
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one signature per row."""
        return (
            flatten(signatures)[0].view("<u2").reshape(-1, self.bands * self.band_size)
        )

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        multipliers, increments = splitmix64_mix(
            np.arange(1, 2 * self.bands * self.band_size + 1, dtype=np.uint64)
        ).reshape(2, -1)
        return multipliers | 1, increments


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates, returning (doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. Texts that are
    null or have no words never match. Rows with the same id count as one document, which can match on any of its
    texts. Rows with a null id never match, have a null component and are kept.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    sketch_udf = make_text_udf(
        method.sketch, "size long, digest binary, signature binary"
    )
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("own")).select(
            "doc_id", "own.*"
        ),
        "sketches",
    )

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
    duplicate_groups = summarize_groups(
        valid_sketches, "digest", F.min("doc_id").alias("first"), having="n_rows > 1"
    )
    exact_duplicates = salted_join_groups(
        valid_sketches.select("doc_id", "digest"),
        duplicate_groups,
        "digest",
        ["doc_id"],
    )
    exact_duplicates = materialize(exact_duplicates.filter("doc_id != first"), "copies")
    deduplicated = valid_sketches.join(
        exact_duplicates, ["doc_id", "digest"], "left_anti"
    )

    sets = _with_shingle_sets(
        texts, _find_candidate_groups(deduplicated, method), method
    )
    links = _link_candidate_groups(_follow_firsts(sets, method), sets, method)
    components = connected_components(
        links.union(exact_duplicates.select("doc_id", "first"))
    )

    labelled = sketches.select("doc_id", "size").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    return labelled.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``. For duplicate ids, keep the row whose text sorts last."""
    dropped_ids = find_near_duplicates(docs, method).filter("NOT kept").select("doc_id")
    rows = wrap(docs).withColumn("doc_id", F.col("row.doc_id").cast("long"))
    dedup_window = Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    retained = rows.filter("doc_id IS NOT NULL").join(
        dropped_ids.hint("merge"), "doc_id", "left_anti"
    )
    deduplicated = (
        retained.withColumn("rank", F.row_number().over(dedup_window))
        .filter("rank = 1")
        .drop("rank")
    )
    return unwrap(deduplicated.unionByName(rows.filter("doc_id IS NULL")))


def _find_candidate_groups(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return documents that share an LSH bucket, with their ``circles`` and most frequent non-self ``first``."""
    band_bytes = 2 * method.band_size
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(method.bands)
    )
    doc_buckets = sketches.select(
        F.explode(F.array(*band_hashes)).alias("bucket"), "doc_id"
    )
    shared_buckets = summarize_groups(
        doc_buckets, "bucket", F.min("doc_id").alias("first"), having="n_rows > 1"
    )
    best_candidate = F.mode(F.nullif("first", "doc_id"), deterministic=True)
    members = salted_join_groups(
        doc_buckets, shared_buckets, "bucket", ["doc_id"]
    ).groupBy("doc_id")
    return members.agg(
        F.collect_set("first").alias("circles"), best_candidate.alias("first")
    )


def _with_shingle_sets(
    texts: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    """Add the shingle set columns ``size``, ``signature`` and ``shingles`` to candidate group ``members``."""

    def compute_shingle_columns(text_batch: pa.Array) -> pa.StructArray:
        sets = method.shingle_sets(text_batch)
        columns = [
            list(map(func, sets))
            for func in (len, method.signature, np.ndarray.tobytes)
        ]
        return pa.StructArray.from_arrays(columns, ["size", "signature", "shingles"])

    member_texts = texts.join(members.hint("shuffle_hash"), "doc_id").distinct()
    shingle_struct = make_text_udf(
        compute_shingle_columns, "size long, signature binary, shingles binary"
    )("text")
    return materialize(
        member_texts.withColumn("own", shingle_struct).select(
            *members.columns, "own.*"
        ),
        "sets",
    ).filter("size > 0")


def _follow_firsts(sets: DataFrame, method: MinHash) -> DataFrame:
    """Return (doc_id, circles, size, leader). A document's leader is its ``first`` if they match, otherwise itself."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = method.may_be_similar(
                *(
                    method.matrix(batch[name])
                    for name in ("signature", "first_signature")
                )
            )
            shingles = batch["shingles"]
            candidate_shingles = batch["first_shingles"]
            for i in np.flatnonzero(is_match):
                is_match[i] = method.is_similar(
                    _decode_shingle_set(shingles[i]),
                    _decode_shingle_set(candidate_shingles[i]),
                )
            leaders = pc.if_else(is_match, batch["first"], batch["doc_id"])
            yield batch.select(["doc_id", "circles", "size"]).append_column(
                "leader", leaders
            )

    with_candidate = sets.filter("first IS NOT NULL")
    candidates = sets.filter("array_contains(circles, doc_id)").selectExpr(
        "doc_id AS first", "signature AS first_signature", "shingles AS first_shingles"
    )
    candidates = materialize(
        with_candidate.groupBy("first")
        .agg(F.count("*").alias("n_rows"))
        .join(candidates, "first"),
        "firsts",
    )
    candidate_pairs = salted_join_groups(
        with_candidate, candidates, "first", ["doc_id"]
    )
    assignments = candidate_pairs.mapInArrow(
        verify_candidates, "doc_id long, circles array<long>, size long, leader long"
    )
    without_candidate = sets.filter("first IS NULL").select(
        "doc_id", "circles", "size", "doc_id"
    )
    return materialize(assignments.union(without_candidate), "followers")


def _link_candidate_groups(
    assignments: DataFrame, sets: DataFrame, method: MinHash
) -> DataFrame:
    """Return links that connect every pair of similar documents within each candidate group.

    Many duplicates may match each other but not their group's ``first``. To handle this in linear time, each
    non-core chunk is compared with a single core chunk, repeating while that halves the leaders in large groups.
    """
    prev_n_leaders = math.inf
    while True:
        weight = F.greatest("size", F.lit(_MIN_SHINGLES)).alias("weight")
        members = assignments.select(
            F.explode("circles").alias("circle"), "doc_id", "leader", weight
        )
        unresolved_groups = _find_unresolved_groups(members)
        known_links = assignments.select("doc_id", "leader")
        large_groups = unresolved_groups.filter(
            F.col("stray_chunks") > _SMALL_CHUNK_COUNT
        )
        (n_leaders,) = large_groups.agg(F.sum("n_leaders")).first()
        if n_leaders is None or 2 * n_leaders > prev_n_leaders:
            return known_links.union(
                _search_tiles(members, unresolved_groups, _ALL_PARTNERS, sets, method)
            )

        components = connected_components(
            known_links.union(
                _search_tiles(members, large_groups, _ONE_CORE_PARTNER, sets, method)
            )
        )
        relabelled = assignments.drop("leader").join(
            components.toDF("doc_id", "leader"), "doc_id", "left"
        )
        assignments = materialize(
            relabelled.withColumn("leader", F.coalesce("leader", "doc_id")), "followers"
        )
        prev_n_leaders = n_leaders


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return groups with multiple leaders, with their ``core`` (largest cluster) and core and non-core chunk counts."""
    largest_cluster = F.max(F.struct("weight", "leader"))
    return materialize(
        members.groupBy("circle", "leader")
        .agg(F.count("*").alias("n_rows"), F.sum("weight").alias("weight"))
        .groupBy("circle")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_leaders"),
            largest_cluster["leader"].alias("core"),
            F.ceil(largest_cluster["weight"] / _TILE_SHINGLES).alias("core_chunks"),
            F.ceil(
                (F.sum("weight") - largest_cluster["weight"]) / _TILE_SHINGLES
            ).alias("stray_chunks"),
        )
        .filter("n_leaders > 1"),
        "circles",
    )


def _search_tiles(
    members: DataFrame,
    circles: DataFrame,
    partners: str,
    sets: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Pair each chunk with its ``partners`` to form tiles, and find links between leaders within each tile."""
    chunk_expr = """if(leader = core, stray_chunks + pmod(xxhash64(doc_id), core_chunks),
                  pmod(xxhash64(doc_id), stray_chunks))"""
    tiled = (
        salted_join_groups(members, circles, "circle", ["doc_id"])
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn("partner", F.explode(F.expr(partners)))
        .selectExpr(
            "circle",
            "least(chunk, partner) AS row",
            "greatest(chunk, partner) AS col",
            "doc_id",
            "leader",
        )
        .join(sets.select("doc_id", "signature", "shingles"), "doc_id")
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, method)

    return tiled.groupBy("circle", "row", "col").applyInArrow(
        find_tile_links, "one long, other long"
    )


def _find_spanning_links(tile: pa.Table, method: MinHash) -> pa.Table:
    """Return a spanning forest over a tile's matching clusters. It has fewer links than the tile has documents."""
    signatures = method.matrix(tile["signature"].combine_chunks())
    sets = [_decode_shingle_set(shingles) for shingles in tile["shingles"]]
    initial_leaders = tile["leader"].to_numpy()
    leaders = initial_leaders.copy()
    for i in range(len(tile)):
        candidates = i + np.flatnonzero(leaders[i:] != leaders[i])
        for j in candidates[
            method.may_be_similar(signatures[candidates], signatures[i])
        ]:
            if leaders[j] != leaders[i] and method.is_similar(sets[i], sets[j]):
                leaders[leaders == max(leaders[i], leaders[j])] = min(
                    leaders[i], leaders[j]
                )
    merged_leaders, indices = np.unique(
        initial_leaders[initial_leaders != leaders], return_index=True
    )
    return pa.table(
        {"one": merged_leaders, "other": leaders[initial_leaders != leaders][indices]}
    )


def _decode_shingle_set(shingles: pa.Scalar) -> np.ndarray:
    return np.frombuffer(shingles.as_buffer(), np.uint64)

"""Byte-level BPE tokenization that encodes each distinct word once.

Spark splits texts into words. Each bundle of documents is dictionary-encoded: it stores its distinct words and
a dictionary index for every word occurrence. Words from all bundles are bucketed by hash, each distinct word in
the corpus is encoded once, and its token ids are joined back to every occurrence.
Decoding is the reverse: each text's distinct ids are joined to their byte pieces, which are assembled in order.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from keytrail.llm import bundles
from keytrail.llm.words import (
    flatten,
    hash_values,
    lengths_to_offsets,
    ranges,
    release_memory,
    slices,
    unflatten,
)

TOKENIZER_FILE = "byte_bpe_50k.json"

# The tokenizer is broadcast to every executor, so its size is capped.
MAX_TOKENIZER_BYTES = 64 << 20

# Matches a word and its leading whitespace, up to the next whitespace or a period or comma after a Latin letter.
# No token spans such a boundary, and the pre-tokenizer does not look past it, so a word gets the same token ids
# in any context. This holds regardless of the tokenizer's Unicode version.
_WORD_PATTERN = r"(?U)\s*+(?:[^\s.,]++(?<=[A-Za-zÀ-ÖØ-öø-ÿ])|\S++)|\s++"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_DECODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "tokens": pa.binary(), "text": pa.string()}
)
_BUNDLE_BYTES = 10 << 20
_ENCODE_BATCH_SIZE = 64 << 10
_ASSEMBLY_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, serialized in the ``tokenizers`` library's JSON format."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``.

        Truncation and padding are disabled. Raises ``ValueError`` if a word's token ids could depend on its context.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is larger than {MAX_TOKENIZER_BYTES} bytes.")
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _supports_per_word_encoding(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        return cls(json.dumps(config | {"truncation": None, "padding": None}))

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table mapping each token ``id`` to its bytes (``piece``)."""
        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(unprintable, 0x100))
        config = json.loads(self.definition)
        pieces = {
            id_: name.translate(byte_decoder).encode("latin-1")
            for name, id_ in config["model"]["vocab"].items()
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        table = pa.table(
            {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
        )
        return spark.createDataFrame(table)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``docs`` into one (doc_id, ids) row per input row, including duplicates and rows with a null doc_id.

    Null or empty text yields no ids. Special tokens are not added, but any present in the text map to their ids.
    """
    n_buckets = bundles.bucket_count(docs)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_str(vocabulary.definition)
    )

    def emit_word_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _build_word_messages(
                    batch[row : row + 1], n_buckets
                ).to_batches()
                release_memory()

    def encode_bucket(messages: pa.Table) -> pa.Table:
        replies = _encode_distinct(messages, tokenizer.value)
        release_memory()
        return replies

    def assemble_bundle(bundle: pa.Table, replies: pa.Table) -> pa.Table:
        encoded = _assemble_token_ids(bundle, replies)
        release_memory()
        return encoded

    bundled = bundles.bundle(
        docs,
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        _pack_words,
        _BUNDLE_BYTES,
    )
    word_messages = bundled.mapInArrow(emit_word_messages, bundles.MESSAGE_SCHEMA)
    token_replies = word_messages.groupBy("bucket").applyInArrow(
        encode_bucket, bundles.MESSAGE_SCHEMA
    )
    return bundles.join_replies(
        bundled, token_replies, assemble_bundle, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, tokens, text), broadcasting the vocabulary to avoid a shuffle.

    ``tokens`` holds the ids as little-endian uint32 values, the training input format. Null lists are treated as
    empty, null ids are dropped, unknown ids produce no text, and invalid UTF-8 bytes become U+FFFD.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    # Each document explodes to one row per distinct id, then a null-id sentinel row holding the full id sequence.
    distinct_ids = F.array_append(
        F.array_except("ids", F.array(F.lit(None))), F.lit(None)
    )
    return (
        encoded.select(F.col("doc_id").cast("long"), ids.alias("ids"))
        .withColumn("id", F.explode(distinct_ids))
        .join(F.broadcast(vocabulary.pieces(encoded.sparkSession)), "id", "left")
        .selectExpr("id", "piece", "doc_id", "if(id IS NULL, ids, NULL) AS ids")
        .mapInArrow(_assemble_pieces, from_arrow_schema(_DECODED_SCHEMA))
    )


def _supports_per_word_encoding(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    )


def _pack_words(texts: pa.ListArray) -> bytes:
    words = texts.flatten().dictionary_encode()
    data, offsets = flatten(words.dictionary)
    return bundles.pack(
        texts.value_lengths().to_numpy(),
        words.indices.to_numpy(),
        _lengths(offsets),
        data,
    )


def _build_word_messages(bundle: pa.RecordBatch, n_buckets: int) -> pa.Table:
    _, _, lengths, data = bundles.unpack(bundle["content"][0])
    words = unflatten(data, lengths_to_offsets(lengths))

    def pack_keys(indices: np.ndarray) -> bytes:
        word_bytes, offsets = flatten(words.take(indices))
        return bundles.pack(indices, _lengths(offsets), word_bytes)

    return bundles.send(bundle, hash_values(words) % n_buckets, pack_keys)


def _encode_distinct(messages: pa.Table, tokenizer: Tokenizer) -> pa.Table:
    """Encode each distinct word in a bucket, and reply to each message with the token ids of its words."""
    (indices, lengths, data), message_slices = bundles.unpack_messages(messages)
    words = unflatten(data, lengths_to_offsets(lengths)).dictionary_encode()
    ids, id_counts = [], []
    for rows in slices(flatten(words.dictionary)[1], _ENCODE_BATCH_SIZE):
        word_batch = (
            words.dictionary[rows]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        id_counts.append(
            np.bincount(
                np.array(encoding.word_ids, np.int32), minlength=len(word_batch)
            )
        )
    ids_by_word = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(id_counts)), np.concatenate(ids)
    )

    def pack_reply(message_slice: slice) -> bytes:
        id_lists = ids_by_word.take(words.indices[message_slice])
        return bundles.pack(
            indices[message_slice],
            id_lists.value_lengths().to_numpy(),
            id_lists.flatten().to_numpy(),
        )

    return bundles.reply(messages, map(pack_reply, message_slices))


def _assemble_token_ids(bundle: pa.Table, replies: pa.Table) -> pa.Table:
    word_counts, word_indices, _, _ = bundles.unpack(bundle["content"][0])
    reply_indices, id_counts, ids = (
        bundles.unpack_messages(replies)[0]
        if len(replies)
        else [np.empty(0, np.int32)] * 3
    )
    order = np.argsort(reply_indices)
    id_starts = lengths_to_offsets(id_counts)[order]
    id_counts = id_counts[order]
    word_offsets = lengths_to_offsets(word_counts)
    chunks = []
    for doc_slice in slices(word_offsets, _ASSEMBLY_BATCH_SIZE):
        words = word_indices[
            word_offsets[doc_slice.start] : word_offsets[doc_slice.stop]
        ]
        token_offsets = lengths_to_offsets(id_counts[words])[
            lengths_to_offsets(word_counts[doc_slice])
        ]
        chunks.append(
            pa.ListArray.from_arrays(
                token_offsets, ids[ranges(id_starts[words], id_counts[words])]
            )
        )
    return pa.table(
        {"doc_id": bundle["doc_ids"][0].values, "ids": pa.chunked_array(chunks)}
    )


def _assemble_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each text at its sentinel row. The broadcast join preserves row order, so its pieces arrive first."""
    known_ids = pa.array([], pa.int32())
    known_pieces = pa.array([], pa.large_binary())
    release_memory()
    for batch in batches:
        new_ids = pc.unique(
            batch["id"].filter(pc.invert(pc.is_in(batch["id"], known_ids)))
        )
        new_pieces = (
            batch["piece"]
            .take(pc.index_in(new_ids, batch["id"]))
            .cast(pa.large_binary())
        )
        known_ids = pa.concat_arrays([known_ids, new_ids])
        known_pieces = pa.concat_arrays([known_pieces, new_pieces])

        sentinel_rows = np.flatnonzero(
            batch["id"].is_null().to_numpy(zero_copy_only=False)
        )
        for doc_slice in slices(
            lengths_to_offsets(
                batch["ids"].value_lengths().take(sentinel_rows).to_numpy()
            ),
            _ASSEMBLY_BATCH_SIZE,
        ):
            id_lists = batch["ids"].take(sentinel_rows[doc_slice])
            piece_indices = pc.index_in(id_lists.flatten(), known_ids)
            if piece_indices.null_count:
                raise RuntimeError("A text arrived before its pieces.")
            data, offsets = flatten(known_pieces.take(piece_indices))
            texts = [
                text.decode(errors="replace")
                for text in unflatten(data, offsets[id_lists.offsets]).to_pylist()
            ]
            tokens = [
                id_list.values.drop_null().to_numpy().astype("<u4").tobytes()
                for id_list in id_lists
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(sentinel_rows[doc_slice]), tokens, texts],
                schema=_DECODED_SCHEMA,
            )


def _lengths(offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets).astype(np.int32)

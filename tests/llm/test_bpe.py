"""Tests that BPE encoding and decoding match the tokenizers library run on each full text."""

import json
import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from keytrail.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_multiset,
    documents,
    get_executed_plan,
    random_words,
)

SPACES = [*" \n\t\r\x85\xa0\u2003\u3000\u180e\x1f", "  ", "\n\n"]
FRAGMENTS = [*SPACES, *"ab1'.,!é🙂\U00031350", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    )


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_BUNDLE_BYTES", 2000)
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(1, 60_000)), "z" * 100_000]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "no id")]

    encoded = bpe.encode(documents(spark, rows), vocabulary)
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert as_multiset(encoded) == as_multiset(expected)
    assert as_multiset(bpe.decode(encoded, vocabulary)) == as_multiset(
        (doc_id, struct.pack(f"<{len(ids)}I", *ids), text or "")
        for (doc_id, ids), (_, text) in zip(expected, rows, strict=True)
    )


def test_decode_matches_reference_on_arbitrary_ids_without_shuffle(
    spark, vocabulary, library, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(2)
    id_sequences = [
        [rng.choice((rng.randrange(256), rng.randrange(50_300))) for _ in range(n % 30)]
        for n in range(300)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, 64, None])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert as_multiset(decoded.select("doc_id", "text")) == as_multiset(
        (
            doc_id,
            library.decode(
                [id_ for id_ in ids or [] if id_ is not None], skip_special_tokens=False
            ),
        )
        for doc_id, ids in rows
    )
    assert "hashpartitioning" not in get_executed_plan(decoded)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_texts(spark, vocabulary, rows):
    decoded = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert as_multiset(decoded) == as_multiset((doc_id, b"", "") for doc_id, _ in rows)


def test_ignores_truncation_in_tokenizer_config(spark, vocabulary, tmp_path):
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "short.json").write_text(
        json.dumps(json.loads(vocabulary.definition) | {"truncation": truncation})
    )
    vocab_with_truncation = bpe.Vocabulary.load(str(tmp_path / "short.json"))
    assert (
        len(
            bpe.encode(documents(spark, [(1, "a b c d e")]), vocab_with_truncation)
            .first()
            .ids
        )
        == 5
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_piece_ids_are_unique_to_avoid_decode_fan_out(spark, vocabulary, library):
    ids = vocabulary.pieces(spark).toArrow()["id"].to_pylist()
    assert sorted(ids) == sorted(set(library.get_vocab().values()))

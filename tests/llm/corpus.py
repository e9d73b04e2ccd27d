"""Synthetic documents and shared helpers for the corpus operator tests."""

import random
import re
from collections import Counter

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "size",
    "block",
    "bucket",
    "content",
    "lines",
    "found",
    "n_rows",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "naïve 東京 🙂 x y\x00z\x1c",
    "a\r\nb\n\n\nb\n",
)


def random_words(seed, n_words, vocabulary=5000):
    """Generate random words that contain only letters."""
    rng = random.Random(seed)
    return [
        "".join("abcdefghij"[int(digit)] for digit in f"{rng.randrange(vocabulary):04}")
        for _ in range(n_words)
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, with each ``CLASHING_NAMES`` column set to 7."""
    records = [
        dict(zip(DOCUMENTS.names, (*row, "en", "web"), strict=False)) for row in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENTS)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.repeat(7, len(table)))
    return spark.createDataFrame(table).repartition(partitions)


def as_multiset(rows):
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def keeps_other_columns(rows, but=()):
    return all(
        row[name] == 7 for row in rows for name in CLASHING_NAMES if name not in but
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value

"""Read and write deduplicated WARC archives, which store each payload once and duplicates as revisit records.

Deduplication shuffles only the headers by payload digest. Payloads are never grouped, so even a page that makes up
a third of the crawl is spread across all tasks and causes no skew. Executors stream the archives to and from any
file system that Arrow supports.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keytrail.llm import warc_records
from keytrail.llm.groups import salted_join_groups, summarize_groups
from keytrail.llm.rows import text_or_empty
from keytrail.paths import Location
from keytrail.session import materialize, get_shuffle_partitions
from keytrail.sinks.objects import whole_file
from keytrail.sources.folders import open_file

# A revisit record has about 600 bytes of headers, so deduplicating smaller payloads saves little.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20
_COMPRESSION_LEVEL = 1
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new ``folder`` and return each archive's n_records.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID becomes the
    response and the rest become revisits. Each record is a separate gzip member with a newly computed ID, digests and
    length, and is dated ``captured_at`` (default: now). Archives roll over once they reach ``archive_bytes``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Null IDs sort first. Duplicate rows get separate records with distinct record IDs.
    """
    location = Location(pages.sparkSession, folder)
    if location.exists():
        raise FileExistsError(folder)
    location.make_folder()
    uri = location.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (
            gzip.compress(_serialize_page(row, date), _COMPRESSION_LEVEL, mtime=0)
            for row in rows
        )
        return _write_members(members, uri, archive_bytes)

    archives = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "archive string, n_records long"
    )
    return materialize(archives, "archives")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the ``.warc`` and ``.warc.gz`` files in ``folder``.

    The columns are archive, record_id, record_type, page_id, url, payload_digest (SHA-1 in hex) and, for
    responses, payload_bytes and ``payload`` (if ``payloads`` is true). A corrupt archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            yield from _read_archive(uri, payloads)

    listing = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    archives = listing.select("_metadata.file_path").repartition(
        get_shuffle_partitions(spark)
    )
    return archives.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload in ``read_records`` output and add its response's page_id as ``refers_to``.

    If several responses match, use the largest page_id. If none does, payload, payload_bytes and refers_to are null.
    """
    records = materialize(records, "records")
    revisits, responses = (
        records.where(F.col("record_type") == kind) for kind in ("revisit", "response")
    )
    original_id = F.max(
        F.when(F.col("record_type") == "response", F.struct("page_id", "record_id"))
    )["record_id"]
    duplicate_groups = summarize_groups(
        records, "payload_digest", original_id.alias("record_id"), having="n_rows > 1"
    )
    originals = duplicate_groups.join(
        responses, ["payload_digest", "record_id"]
    ).dropDuplicates(["payload_digest"])
    originals = originals.selectExpr(
        "payload_digest", "n_rows", "payload_bytes", "payload", "page_id AS refers_to"
    )
    resolved = salted_join_groups(
        revisits.drop("payload_bytes", "payload"),
        materialize(originals, "originals"),
        "payload_digest",
        spread_by=["record_id"],
        how="left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Annotate each page with the ``original`` it revisits, if any. Row order is deterministic across task retries."""
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    captures = captures.withColumns(
        {"digest": F.sha1("payload"), "size": F.length("payload")}
    )
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )

    headers = materialize(
        captures.where(F.col("size") >= min_revisit_bytes).drop("payload", "size"),
        "headers",
    )
    original = F.max(F.struct("page_id", "capture", "url")).alias("original")
    duplicate_groups = summarize_groups(
        headers, "digest", original, having="n_rows > 1"
    )
    originals = (
        salted_join_groups(headers, duplicate_groups, "digest", ["capture"])
        .select("capture", "original")
        .distinct()
    )

    is_revisit = F.expr(
        "original IS NOT NULL AND (capture != original.capture OR copy > 1)"
    )
    return (
        captures.join(originals.hint("merge"), "capture", "left")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("capture").orderBy("capture")),
        )
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .withColumn("payload", F.when(F.isnull("original"), F.col("payload")))
    )


def _serialize_page(page: dict, date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["capture"], page["copy"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": warc_records.labelled_digest(
            bytes.fromhex(page["digest"])
        ),
    }
    if original:
        headers |= {
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["capture"], 1, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    return warc_records.format_record(
        headers,
        warc_records.format_http_headers(page["size"]) + (page["payload"] or b""),
    )


def _record_id(capture_hash: str, copy_number: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.UUID(capture_hash), f'{date} {copy_number}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_PUNCTUATION)


def _write_members(
    members: Iterator[bytes], uri: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write gzip members to archives, each given its final name only once complete. Task retries are idempotent."""
    for archive_index, first_member in enumerate(members):
        name = f"part-{TaskContext.get().partitionId():06}-{archive_index:04}.warc.gz"
        n_records = 0
        with whole_file(uri, name) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                n_records += 1
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [name], "n_records": [n_records]})


def _read_archive(uri: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(uri) as stream:
        for headers, block in warc_records.parse_records(stream):
            if headers.get("warc-type") in ("response", "revisit"):
                rows.append(
                    {"archive": uri, **_record_to_row(headers, block, payloads)}
                )
                buffered_bytes += len(block) + 1000
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    page_id = headers.get("warc-page-id", "")
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
    }
    if row["record_type"] == "revisit":
        return row | {
            "payload_digest": warc_records.hex_digest(
                headers.get("warc-payload-digest")
            )
        }
    payload = warc_records.http_payload(block)
    payload_metadata = {
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload_bytes": len(payload),
    }
    return row | payload_metadata | {"payload": payload if payloads else None}

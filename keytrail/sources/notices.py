"""Parse the JSON payloads of S3 bucket event notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions import object_keys, urls
from keytrail.operators.columns import with_column_once

# Parse records individually so that a malformed record does not invalidate the rest of the message.
MESSAGE_SCHEMA = "Records array<string>"
RECORD_SCHEMA = (
    "eventName string, eventTime string, "
    "s3 struct<bucket: struct<name: string>, object: struct<key: string, size: string>>"
)

_STRICT_JSON = {"allowSingleQuotes": "false"}


def is_json() -> Column:
    """Return whether ``payload`` is exactly one valid JSON value. The result is never null."""
    return F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))).eqNullSafe(
        1
    )


def created_hit_files(notices: DataFrame) -> DataFrame:
    """Return deduplicated ObjectCreated records for hit files: notice_id, record_no, bucket and object_key."""
    return creation_records(notices).drop("sent_key").distinct()


def creation_records(notices: DataFrame) -> DataFrame:
    """Return the ``created_hit_files`` records without deduplication, with the raw URL-encoded key as ``sent_key``."""
    raw_records = F.from_json("payload", MESSAGE_SCHEMA, _STRICT_JSON)["Records"]
    records = notices.filter(is_json()).select(
        "notice_id", F.posexplode(raw_records).alias("record_no", "text")
    )
    return (
        with_column_once(
            records, "record", F.from_json("text", RECORD_SCHEMA, _STRICT_JSON)
        )
        .filter(F.col("record.eventName").startswith("ObjectCreated"))
        .select(
            "notice_id",
            "record_no",
            F.col("record.s3.bucket.name").alias("bucket"),
            urls.percent_decode("record.s3.object.key").alias("object_key"),
            F.col("record.s3.object.key").alias("sent_key"),
        )
        .filter(object_keys.is_hit_file(F.col("object_key")))
    )

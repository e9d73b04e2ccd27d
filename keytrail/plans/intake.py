"""Ingest delivered objects: build the staging manifest, validate files and load hits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import object_keys, tsv, urls
from keytrail.operators.sequences import with_salt, with_group_totals
from keytrail.paths import Location
from keytrail.session import materialize, scratch_folder, write_table
from keytrail.sinks import objects as object_files
from keytrail.sources.folders import list_files
from keytrail.sources.hit_files import ACCEPTED, check_objects, parse_checked
from keytrail.sources.notices import created_hit_files, creation_records, is_json
from keytrail.sources.tables import Tables


class DropFolder:
    """A landing directory that receives hit files under ``input/``.

    A file's object key is its path relative to the directory. With ``escaped``, paths are escaped
    object keys, as written by ``deliver``.
    """

    def __init__(self, spark: SparkSession, path: str, escaped: bool = False) -> None:
        self._spark = spark
        self._location = Location(spark, path)
        self._input = self._location / object_keys.INPUT_FOLDER
        self._escaped = escaped

    def deliver(self, objects: DataFrame) -> None:
        """Write bucket objects, given as (object_key, content) rows, to the directory."""
        if not self._escaped:
            raise ValueError(
                "Object keys can only be delivered to a folder with escaped paths."
            )
        self._input.make_folder()
        files = objects.withColumn(
            "path", object_files.key_to_path(F.col("object_key"))
        )
        object_files.write_objects(files, str(self._location))

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the ``input/`` subdirectory does not exist."""
        if not self._input.exists():
            raise FileNotFoundError(f"There is no folder {self._input}.")

    def objects(self) -> DataFrame:
        """List hit files, including empty and hidden ones, as bucket objects: object_key, arrived_at, uri and size.

        No file is opened. The directory is listed again each time the result is evaluated.
        """
        self.require()
        relative_path = urls.percent_decode(
            F.substr("uri", F.lit(len(self._input.uri) + 1))
        )
        path = F.concat(F.lit(object_keys.INPUT_FOLDER), relative_path)
        key = object_files.path_to_key(path) if self._escaped else path
        files = list_files(self._spark, [self._input.uri]).filter(
            F.col("uri").endswith(object_keys.HIT_FILE_EXTENSION)
        )
        return files.select(
            key.alias("object_key"),
            F.col("modified_at").alias("arrived_at"),
            "uri",
            "size",
        )


def build_staging_manifest(notices: DataFrame) -> DataFrame:
    """Return each notified hit file with its ``staging_key``, setting ``collides`` if another object key shares it."""
    key = F.col("object_key")
    notified_files = materialize(created_hit_files(notices), "announced")
    notified_files = notified_files.withColumn(
        "staging_key", object_keys.staged_key(key)
    )
    with_key_bounds = with_group_totals(
        with_salt(notified_files, "notice_id", "record_no"),
        ("staging_key",),
        first_key=(F.min, key),
        last_key=(F.max, key),
    )
    return with_key_bounds.selectExpr(
        *notified_files.columns, "first_key != last_key AS collides"
    )


def write_manifest(notices: DataFrame, output_dir: str) -> DataFrame:
    """Write the staging ``manifest``, and a ``quarantine`` table of notices that are not valid JSON."""
    notices.filter(~is_json()).write.parquet(f"{output_dir}/quarantine")
    return write_table(build_staging_manifest(notices), f"{output_dir}/manifest")


def find_misencoded_notices(notices: DataFrame, objects: DataFrame) -> DataFrame:
    """Return records that match no object only because a space was encoded as '+', with a candidate ``meant_key``.

    The join key normalizes every plus to a space. A pair matches if each plus or space in the object's key is
    consistent with the record's encoding: '+' matches either, while '%2B' matches only a plus and '%20' only a space.
    """

    def normalize_key(key: str) -> Column:
        return F.translate(key, "+", " ").alias("blurred")

    def extract_separators(key: Column | str) -> Column:
        return F.regexp_replace(key, "[^+ ]", "")

    records = materialize(creation_records(notices).drop("bucket"), "announced")
    keys = objects.select("object_key")
    as_plus = extract_separators("object_key")
    as_space = extract_separators(
        urls.percent_decode(F.translate("sent_key", "+", " "))
    )
    pattern_chars = F.zip_with(
        F.split(as_plus, ""),
        F.split(as_space, ""),
        lambda a, b: F.when(a == b, a).otherwise("_"),
    )
    notified_keys = records.selectExpr(
        "object_key AS meant_key", "true AS notified"
    ).distinct()
    return (
        records.filter(F.col("sent_key").contains("+"))
        .join(keys, "object_key", "left_anti")
        .select("*", normalize_key("object_key"))
        .join(
            keys.select(
                F.col("object_key").alias("meant_key"), normalize_key("object_key")
            ),
            "blurred",
        )
        .filter(
            F.like(extract_separators("meant_key"), F.array_join(pattern_chars, ""))
        )
        .join(notified_keys, "meant_key", "left")
        .selectExpr(
            "notice_id",
            "record_no",
            "object_key",
            "meant_key",
            "notified IS TRUE AS otherwise_notified",
        )
        .distinct()
    )


def validate_objects(objects: DataFrame) -> DataFrame:
    """Return each object's status and, if accepted, counts of data lines and lines with too few or too many fields."""
    is_accepted = F.col("status") == ACCEPTED
    field_count_diff = F.col("surplus")
    line_counts = {
        "data_lines": F.count("line"),
        "short_lines": F.count_if(field_count_diff < 0),
        "long_lines": F.count_if(field_count_diff > 0),
    }
    return (
        check_objects(objects)
        .withColumn(
            "line", F.explode_outer(F.when(is_accepted, tsv.data_lines("content")))
        )
        .withColumn("surplus", F.array_size(tsv.fields(F.col("line"))) - F.col("width"))
        .groupBy("object_key", "status", "missing_columns")
        .agg(
            *(
                F.when(is_accepted, count).alias(name)
                for name, count in line_counts.items()
            )
        )
    )


def write_validation(objects: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``validation`` table, and a ``quarantine`` table of invalid files with their rejection reason."""
    validation = write_table(validate_objects(objects), f"{output_dir}/validation")
    rejected = validation.filter("status IN ('empty', 'bad_header')")
    reasons = rejected.selectExpr("object_key", "status AS reason", "missing_columns")
    objects.join(reasons, "object_key").write.parquet(f"{output_dir}/quarantine")
    return validation


def load_drop_folder(drop_folder: DropFolder, output_dir: str) -> DataFrame:
    """Write a ``headers`` table with the status of every hit file, and a ``hits`` table from the accepted files."""
    headers = write_table(check_objects(drop_folder.objects()), f"{output_dir}/headers")
    return write_table(parse_checked(headers), f"{output_dir}/hits")


def stage_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staging manifest for the stored bucket notices."""
    return write_manifest(
        Tables(spark, data_dir).arrival_notices, scratch_folder(spark, "staging")
    )


def unmatched_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored notices that match no file only because a space in the key was encoded as '+'."""
    tables = Tables(spark, data_dir)
    return find_misencoded_notices(tables.arrival_notices, tables.hit_files)


def staging_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized staging key for each stored bucket object."""
    objects = Tables(spark, data_dir).hit_files
    return objects.select(
        "object_key", object_keys.staged_key(F.col("object_key")).alias("staging_key")
    )


def hit_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name, header and per-line field counts of every stored bucket object."""
    return write_validation(
        Tables(spark, data_dir).hit_files, scratch_folder(spark, "validation")
    )


def load_hits_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored bucket objects as files, then load them into a single hits table."""
    work_dir = scratch_folder(spark, "load")
    drop_folder = DropFolder(spark, f"{work_dir}/drop", escaped=True)
    drop_folder.deliver(Tables(spark, data_dir).hit_files)
    return load_drop_folder(drop_folder, work_dir)

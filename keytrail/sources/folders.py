"""List and read files on the executors, representing each file as a row with a ``uri`` and a ``size``.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. Collectors deliver both kinds,
and every file must be accounted for, so tasks open files directly on any file system that Arrow supports.
Tasks only read raw bytes, in bounded chunks; all parsing is done in Spark.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytrail.paths import resolve_task_file_system
from keytrail.session import get_shuffle_partitions

# Input split size for distributing a file's lines across tasks. Compressed files are not split.
STRETCH_BYTES = 32 << 20
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")

_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 1000
_MAX_OFFSET = 1 << 62
_BYTE_ORDER_MARK = "\xef\xbb\xbf"


def list_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """List all files at or under ``uris`` as (uri, size, modified_at). Subdirectories are listed in parallel."""
    schema = "uri string, size long, modified_at timestamp"
    uri_table = pa.table({"uri": pa.array(uris, pa.string())})
    roots = spark.createDataFrame(uri_table).selectExpr(
        "uri", "bigint(NULL) AS size", "timestamp(NULL) AS modified_at"
    )
    entries = _flat_map_rows(
        roots, roots.columns, partial(_list_entries, recursive=False), schema
    )
    repartitioned_df = entries.repartition(get_shuffle_partitions(spark), "uri")
    return _flat_map_rows(
        repartitioned_df, roots.columns, partial(_list_entries, recursive=True), schema
    ).where("size IS NOT NULL")


def with_first_lines(files: DataFrame) -> DataFrame:
    """Add each file's first non-blank line as ``header``, with its byte offset and line terminator.

    Reading stops at that line, and a byte order mark is stripped. All three columns are null if there is no such line.
    """
    headers_df = _flat_map_rows(
        files,
        ["uri"],
        _read_first_line,
        "header binary, header_start long, line_end string",
    )
    return headers_df.withColumn("header", F.col("header").cast("string"))


def read_data_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Read each ``line`` after the header, with its file's ``keep`` columns. Expects ``with_first_lines`` output."""
    is_compressed = F.greatest(
        *(F.col("uri").endswith(extension) for extension in COMPRESSED_EXTENSIONS)
    )
    split_size = F.when(is_compressed, _MAX_OFFSET).otherwise(STRETCH_BYTES)
    splits = (
        files.withColumn(
            "begin",
            F.explode(
                F.sequence(
                    "header_start", F.greatest("header_start", "size"), split_size
                )
            ),
        )
        .select(*keep, "uri", "begin", (F.col("begin") + split_size).alias("end"))
        .repartition(get_shuffle_partitions(files.sparkSession), "uri", "begin")
    )
    chunks = _flat_map_rows(
        splits, ["uri", "begin", "end"], _read_line_chunks, "piece binary"
    )
    return chunks.select(
        *keep,
        F.explode(F.split(F.expr(r"replace(string(piece), '\r', '\n')"), "\n")).alias(
            "line"
        ),
    )


def with_sha256(files: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of each file's content."""
    return _flat_map_rows(files, ["uri"], _hash_file, "digest binary")


def open_file(uri: str, offset: int = 0) -> io.BufferedReader:
    """Open a file from a task for binary reading at ``offset``, decompressing it if needed."""
    file_system, path = resolve_task_file_system(uri)
    if path.endswith(COMPRESSED_EXTENSIONS):
        stream = file_system.open_input_stream(path)
        stream.read(offset)
    else:
        stream = file_system.open_input_file(path)
        stream.seek(offset)
    return io.BufferedReader(stream, 1 << 16)


def _flat_map_rows(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` and emit one row per result, adding the ``result_ddl`` columns."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name for name in rows.columns if name not in result_schema.names
    ]
    row_type = pa.struct(to_arrow_schema(result_schema))

    def build_batch(
        batch: pa.RecordBatch, indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            *(batch[name].take(indices) for name in passthrough_cols),
            *pa.array(results, row_type).flatten(),
        ]
        return pa.record_batch(columns, names=[*passthrough_cols, *result_schema.names])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, results, buffered_bytes = [], [], 0
            for index, row in enumerate(batch.select(input_cols).to_pylist()):
                for result in func(**row):
                    indices.append(index)
                    results.append(result)
                    buffered_bytes += sum(
                        len(field) for field in result if isinstance(field, bytes)
                    )
                    if (
                        buffered_bytes >= _CHUNK_BYTES
                        or len(results) >= _ROWS_PER_BATCH
                    ):
                        yield build_batch(batch, indices, results)
                        indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_batch(batch, indices, results)

    return rows.mapInArrow(
        process_partition,
        StructType(
            [*(rows.schema[name] for name in passthrough_cols), *result_schema]
        ).toNullable(),
    )


def _list_entries(
    uri: str, size: int | None, modified_at: object, recursive: bool
) -> Iterator[tuple]:
    """Yield the file itself, or the entries of a directory. Directories have a null size."""
    if size is not None:
        yield uri, size, modified_at
        return
    file_system, path = resolve_task_file_system(uri)
    file_info = file_system.get_file_info(path)
    selector = FileSelector(path, allow_not_found=True, recursive=recursive)
    for entry in (
        [file_info] if file_info.is_file else file_system.get_file_info(selector)
    ):
        yield uri + quote(entry.path.removeprefix(path)), entry.size, entry.mtime


def _read_first_line(uri: str) -> list[tuple]:
    with _open_text(uri, 0) as reader:
        offset = 0
        for line in reader:
            content = line.rstrip("\r\n")
            header = content if offset else content.removeprefix(_BYTE_ORDER_MARK)
            if header.strip(" \t"):
                return [(header.encode("latin-1"), offset, line[len(content) :])]
            offset += len(line)
    return [(None, None, None)]


def _read_line_chunks(uri: str, begin: int, end: int) -> Iterator[tuple[bytes]]:
    """Yield chunks of complete lines whose start offsets are in the range (``begin``, ``end``]."""
    with _open_text(uri, begin) as reader:
        offset = begin + len(reader.readline())
        while offset <= end and (
            chunk := reader.read(min(_CHUNK_BYTES, end - offset)) + reader.readline()
        ):
            offset += len(chunk)
            yield (chunk.encode("latin-1"),)


def _hash_file(uri: str) -> list[tuple[bytes]]:
    with open_file(uri) as stream:
        return [(hashlib.file_digest(stream, "sha256").digest(),)]


def _open_text(uri: str, offset: int) -> io.TextIOWrapper:
    """Open a file as Latin-1 text (one character per byte), with lines terminated by CRLF, LF or CR."""
    return io.TextIOWrapper(open_file(uri, offset), "latin-1", newline="")

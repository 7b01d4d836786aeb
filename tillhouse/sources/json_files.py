"""Read and write sale records as JSON array files or JSON Lines files.

An array file is valid or invalid as a whole, so a single task parses it and parallelism comes from the number of
files. Inputs too large for one task's memory should use JSON Lines, which is splittable.

A file named ``<arrival>_<id>.json``, such as ``20230409T140500000000_17.json``, encodes its arrival time (UTC,
microsecond precision) and id in its name. Any other file uses its modification time as the arrival time and a hash
of its path as the id. Folders are read recursively, and ``path_hash`` distinguishes files with the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import InputError
from tillhouse.functions.sql import with_sql_columns, alias_expressions, quoted
from tillhouse.schemas import FILE_ORDER, LINE_ORDER, RAW_RECORD, UNREADABLE_FILES
from tillhouse.session import apply_defaults
from tillhouse.sources.datasets import get_micro_batch_bytes
from tillhouse.sources.folders import HadoopFileSystem, replacing_export
from tillhouse.sources.json_records import (
    as_record,
    raw_record_columns,
    with_json_elements,
)

_LANDING_FILENAME_PATTERN = quoted(
    r"^.*/(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(\d{6})_(-?\d+)\.json\z"
)
_FILE_ID_SQL = f"coalesce(try_cast(regexp_extract(file_path, {_LANDING_FILENAME_PATTERN}, 8) AS bigint), xxhash64(file_path))"
_RECEIVED_AT_SQL = f"""coalesce(
    try_cast(regexp_replace(file_path, {_LANDING_FILENAME_PATTERN}, '$1-$2-$3 $4:$5:$6.$7') AS timestamp_ntz),
    timestampadd(MICROSECOND, unix_micros(modified_at), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"""
_LANDING_FILENAME_SQL = "concat(rpad(translate(cast(received_at AS string), ' -:.', 'T'), 21, '0'), '_', file_id, '.json')"


def land_files(deliveries_df: DataFrame, folder: str) -> None:
    """Write each ``body`` unchanged to a file named after its ``received_at`` and ``file_id``.

    Executors write the files directly because Spark's text sink would append a newline. Each file is written to a
    temporary path and then renamed, so task retries and streams watching the folder never see a partial file.
    """
    hadoop_fs = HadoopFileSystem(deliveries_df.sparkSession, folder)
    hadoop_fs.make(folder)
    uri = hadoop_fs.arrow_uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for name, body in zip(batch["name"], batch["body"]):
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["name"])

    files_df = deliveries_df.select(
        *alias_expressions(
            name=_LANDING_FILENAME_SQL, body="cast(coalesce(body, '') AS binary)"
        )
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def write_array_files(feed: DataFrame, folder: str) -> None:
    """Overwrite the folder with the records as JSON array files, preserving null fields.

    Each Arrow batch becomes one file, so ``spark.sql.execution.arrow.maxRecordsPerBatch`` bounds the file size and
    no shuffle is needed.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"body": ["[\n" + ",\n".join(batch["record"].to_pylist()) + "\n]"]}
            )

    records_df = feed.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS record"
    )
    arrays_df = records_df.mapInArrow(to_json_arrays, "body string")
    with replacing_export(feed.sparkSession, folder) as path:
        arrays_df.write.option("maxRecordsPerFile", 1).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as one row per file: file_id, file_path, path_hash, received_at, bytes and body."""
    return _with_file_metadata(
        spark.read.text(
            _require_existing_path(spark, path),
            wholetext=True,
            recursiveFileLookup=True,
        )
    )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one row per line, with ``file_path``, ``payload`` and the ``LINE_ORDER`` columns.

    ``block`` is the offset of the line's input split, and ``line_id`` increases monotonically within a split. Both
    depend on how the files were split, so the result must be staged before it is reused.
    """
    text_df = spark.read.text(
        _require_existing_path(spark, path), recursiveFileLookup=True
    )
    lines_df = _with_file_metadata(text_df, block="_metadata.file_block_start")
    numbered_df = with_sql_columns(
        lines_df, line_id="monotonically_increasing_id()", payload="body"
    )
    return numbered_df.select(*LINE_ORDER, "file_path", "payload")


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not HadoopFileSystem(spark, path).exists(path):
        raise InputError(f"no input at {path}")
    return path


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files with the ``read_files`` schema, reading each file once regardless of its age on arrival."""
    # Spark lists a micro-batch's files in a separate job, which defaults to one task per file.
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    apply_defaults(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=get_micro_batch_bytes(spark), maxFileAge="36500d"
    )
    return _with_file_metadata(
        reader.text(folder, wholetext=True, recursiveFileLookup=True)
    )


def _decode_uri_sql(uri_expr: str) -> str:
    return f"url_decode(replace({uri_expr}, '+', '%2B'))"


def _strip_scheme_sql(path_expr: str) -> str:
    return f"regexp_replace({path_expr}, '^[^/]*/+', '/')"


def _with_file_metadata(text_df: DataFrame, **extra_columns: str) -> DataFrame:
    files_df = text_df.select(
        *alias_expressions(
            file_path=_strip_scheme_sql(_decode_uri_sql("_metadata.file_path")),
            modified_at="_metadata.file_modification_time",
            bytes="_metadata.file_size",
            body="value",
            **extra_columns,
        )
    )
    enriched_df = with_sql_columns(
        files_df,
        file_id=_FILE_ID_SQL,
        path_hash="xxhash64(file_path)",
        received_at=_RECEIVED_AT_SQL,
    )
    return enriched_df.drop("modified_at")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per array element, with its 1-based ``position`` and the raw record.

    These rows have ``status`` 'read'. An 'empty' or 'unreadable' file produces one row with a null position, so a
    single pass yields both the records and the list of bad files.
    """
    metadata_columns = [name for name in files_df.columns if name != "body"]
    classified_df = with_json_elements(files_df, "body", "elements").selectExpr(
        *metadata_columns,
        "elements",
        "CASE WHEN elements IS NULL THEN 'unreadable' WHEN size(elements) = 0 THEN 'empty' ELSE 'read' END AS status",
    )
    exploded_df = classified_df.selectExpr(
        *metadata_columns, "status", "posexplode_outer(elements) AS (index, element)"
    )
    records_df = with_sql_columns(
        exploded_df, position="index + 1", record=as_record("element")
    )
    return records_df.select(
        *metadata_columns, "status", "position", *raw_record_columns("record")
    )


def extract_raw_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw records from the output of ``parse_files``."""
    return parsed_df.filter("position IS NOT NULL").select(*FILE_ORDER, *RAW_RECORD)


def find_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files in the output of ``parse_files`` that are not valid JSON arrays."""
    return parsed_df.filter("status = 'unreadable'").select(*UNREADABLE_FILES.columns)


def find_zero_byte_files(spark: SparkSession, path: str) -> DataFrame:
    """Return zero-byte files, which Spark lists but never opens, with the ``find_unreadable_files`` schema."""
    uri = HadoopFileSystem(spark, path).arrow_uri(path)
    try:
        arrow_fs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        files_df = _find_unscanned_files(spark, path)
    else:
        files_df = _find_empty_files_on_executors(spark, uri)
    return files_df.selectExpr(f"{_FILE_ID_SQL} AS file_id", "file_path", "0L AS bytes")


def _find_unscanned_files(spark: SparkSession, path: str) -> DataFrame:
    """Anti-join Spark's file listing against a scan, keeping the listing in the JVM.

    This is the fallback for file systems that only Spark can access.
    """
    jvm = spark.sparkContext._jvm
    scan_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    input_files = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed_df = DataFrame(uris.toDF(), spark).select(
        *alias_expressions(file_path=_strip_scheme_sql(_decode_uri_sql("value")))
    )
    return listed_df.join(
        scan_df.select(*alias_expressions(file_path=_strip_scheme_sql("path"))),
        "file_path",
        "left_anti",
    )


def _find_empty_files_on_executors(spark: SparkSession, uri: str) -> DataFrame:
    """Find empty files by listing the root folder in one task and its subfolders in parallel.

    Non-empty files are filtered out within each task, so their names are never transferred.
    """

    def list_paths(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            pending = filesystem.get_file_info(
                [root + name for name in batch["name"].to_pylist()]
            )
            paths = []
            while pending:
                entry = pending.pop()
                if entry.type == arrow_fs.FileType.Directory and (
                    recursive or entry.path == root
                ):
                    children = filesystem.get_file_info(
                        arrow_fs.FileSelector(entry.path)
                    )
                    pending += (
                        child
                        for child in children
                        if not child.size and not child.base_name.startswith(("_", "."))
                    )
                elif entry.type != arrow_fs.FileType.NotFound and not entry.size:
                    paths.append(entry.path.removeprefix(root))
            yield pa.record_batch({"name": pa.array(paths, pa.string())})

    top_level_df = spark.sql("SELECT '' AS name").mapInArrow(
        partial(list_paths, recursive=False), "name string"
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    empty_files_df = repartitioned_df.mapInArrow(
        partial(list_paths, recursive=True), "name string"
    )
    return empty_files_df.select(
        *alias_expressions(
            file_path=_strip_scheme_sql(f"concat({quoted(unquote(uri))}, name)")
        )
    )

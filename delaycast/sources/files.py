"""Read directory trees of input files as raw bytes, lines, fixed-length records or images.

Spark's built-in readers skip names that start with ``_`` or ``.`` and load a whole file into one
row. Files are therefore listed and streamed through PyArrow, which handles any size and name. On
remote storage PyArrow needs its own credentials; without them the listing fails.
"""

import fnmatch
import hashlib
import io
import logging
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from delaycast.plans.execution import session_settings
from delaycast.plans.lineage import materialize
from delaycast.plans.sizing import get_shuffle_partitions
from delaycast.plans.storage import qualify_path
from delaycast.sources.tables import create_small_dataframe

COMPLETED_FILE_PATTERNS = ("*.csv", "*.jsonl")
SPLIT_BYTES = 16 * 2**20

_LISTING_SCHEMA = (
    "uri string, file_name string, size bigint, modified double, base bigint"
)
_INVENTORY_SCHEMA = (
    "file_name string, size_bytes bigint, line_count bigint, sha256 string"
)

_SMALL_IMAGE_BYTES = 16 * 2**10
_SMALL_IMAGE_SETTINGS = {
    # The default open cost of 4 MB per file limits each task to only a few files.
    "spark.sql.files.openCostInBytes": "4k",
    # Limit each task to 1,024 files; a large image gets its own task.
    "spark.sql.files.maxPartitionBytes": "4m",
    # Spark's image reader would otherwise repeat optimization and codegen for each one-row file.
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.subexpressionElimination.enabled": "false",
}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def list_files(spark: SparkSession, root: str, patterns: Sequence[str]) -> DataFrame:
    """Recursively list files whose names match a pattern, with cumulative byte offset ``base``."""
    root = qualify_path(spark, root)
    filesystem, root_path = resolve_uri(root)
    entries, base_offset = [], 0
    for info in sorted(
        filesystem.get_file_info(fs.FileSelector(root_path, recursive=True)), key=_path
    ):
        if info.is_file and any(
            fnmatch.fnmatchcase(info.base_name, pattern) for pattern in patterns
        ):
            relative_path = info.path.removeprefix(root_path).lstrip("/")
            entries.append(
                (
                    f"{root}/{relative_path}",
                    relative_path,
                    info.size,
                    info.mtime.timestamp(),
                    base_offset,
                )
            )
            base_offset += info.size
    return create_small_dataframe(spark, entries, _LISTING_SCHEMA)


def build_file_inventory(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str] = COMPLETED_FILE_PATTERNS,
    modified_after: str | None = None,
    modified_before: str | None = None,
) -> DataFrame:
    """Compute the size, newline count and SHA-256 of each matching file, searching recursively.

    The optional modification time bounds are ``yyyy-MM-ddTHH:mm:ss`` in UTC. Unreadable files are
    skipped with a warning.
    """
    files = list_files(spark, root, patterns)
    if modified_after:
        files = files.filter(col("modified") > _to_epoch_seconds(modified_after))
    if modified_before:
        files = files.filter(col("modified") < _to_epoch_seconds(modified_before))
    return files.mapInArrow(_compute_file_stats, _INVENTORY_SCHEMA)


def read_lines(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str] = COMPLETED_FILE_PATTERNS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the lines of the matching files with the schema of the ``flight_lines`` table.

    ``line_id`` is the line's byte offset in the files concatenated in name order, so the same
    files produce the same IDs regardless of the split size.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            line_ids, lines, offset = [], [], split["start"]
            with io.BufferedReader(_open(split), 2**20) as stream:
                if offset:
                    stream.seek(offset - 1)
                    offset += len(stream.readline()) - 1
                while offset < split["start"] + split_bytes and (
                    line := stream.readline()
                ):
                    text = line.decode("utf-8" if offset else "utf-8-sig", "replace")
                    lines.append(text.removesuffix("\n").removesuffix("\r"))
                    line_ids.append(split["base"] + offset)
                    offset += len(line)
            if lines:
                file_names = [split["file_name"]] * len(lines)
                yield pa.record_batch(
                    {"line_id": line_ids, "file_name": file_names, "line": lines}
                )

    splits = _plan_splits(list_files(spark, root, patterns), split_bytes)
    return splits.mapInArrow(
        read_splits, "line_id bigint, file_name string, line string"
    )


def read_records(
    spark: SparkSession,
    root: str,
    length: int,
    patterns: Sequence[str] = ("*",),
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read fixed-length records into a binary ``record`` column.

    Raises ``ValueError`` if a file ends with a partial record.
    """
    files = list_files(spark, root, patterns)
    if truncated_file := files.filter(col("size") % length != 0).first():
        raise ValueError(
            f"{truncated_file.file_name} ends inside a record of {length} bytes"
        )
    aligned_split_bytes = max(split_bytes // length, 1) * length

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            with _open(split) as file:
                content = file.read_at(
                    min(aligned_split_bytes, split["size"] - split["start"]),
                    split["start"],
                )
            buffers = [None, pa.py_buffer(content)]
            records = pa.Array.from_buffers(
                pa.binary(length), len(content) // length, buffers
            )
            yield pa.record_batch({"record": records.cast(pa.binary())})

    return _plan_splits(files, aligned_split_bytes).mapInArrow(
        read_splits, "record binary"
    )


def read_images(
    spark: SparkSession, root: str, drop_undecodable: bool = False
) -> DataFrame:
    """Recursively read images as ``height``, ``width``, ``channels``, ``image_mode``, ``pixels``.

    Pixels are greyscale, BGR or BGRA. Undecodable files have -1 in the numeric columns. This uses
    Spark's image reader, which skips names that start with ``_`` or ``.``.

    For small images, per-file overhead far exceeds the decoding cost. If the files average under
    16 KiB, they are decoded eagerly with settings that avoid most of that overhead, and then
    checkpointed. Larger files are decoded lazily and their pixels are not persisted.
    """
    options = {"recursiveFileLookup": True, "dropInvalid": drop_undecodable}
    files = spark.read.load(root, format="image", **options)
    images = files.selectExpr(
        "url_decode(replace(substring_index(image.origin, '/', -1), '+', '%2B')) AS file_name",
        "image.height",
        "image.width",
        "image.nChannels AS channels",
        "image.mode AS image_mode",
        "image.data AS pixels",
    )
    if not _are_small_files(files):
        return images
    with session_settings(spark, _SMALL_IMAGE_SETTINGS):
        return materialize(images)


def _are_small_files(files: DataFrame) -> bool:
    """Return whether the average file size is below ``_SMALL_IMAGE_BYTES``.

    Uses Spark's existing file listing, without fetching it from the JVM or listing files again.
    """
    total_bytes = files._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return total_bytes < _SMALL_IMAGE_BYTES * len(files._jdf.inputFiles())


def _compute_file_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in _iter_rows(batches):
        digest, size, line_count = hashlib.sha256(), 0, 0
        try:
            with _open(file) as stream:
                while chunk := stream.read(2**20):
                    digest.update(chunk)
                    size, line_count = size + len(chunk), line_count + chunk.count(
                        b"\n"
                    )
        except OSError as error:
            logging.getLogger(__name__).warning(
                "skipped unreadable %s: %s", file["uri"], error
            )
            continue
        stats = {
            "size_bytes": size,
            "line_count": line_count,
            "sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([{"file_name": file["file_name"], **stats}])


def _plan_splits(files: DataFrame, size: int) -> DataFrame:
    start_offsets = expr(f"explode(sequence(0L, size - 1, {size}L))")
    splits = files.filter("size > 0").withColumn("start", start_offsets)
    return splits.repartition(
        get_shuffle_partitions(files.sparkSession), "file_name", "start"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _open(file: dict) -> pa.NativeFile:
    filesystem, path = resolve_uri(file["uri"])
    return filesystem.open_input_file(path)


def _path(info: fs.FileInfo) -> str:
    return info.path


def _to_epoch_seconds(iso_timestamp: str) -> float:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp()

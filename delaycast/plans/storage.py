"""Helpers for directories and small JSON files on any Hadoop-compatible file system."""

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession

LOCAL_FOLDER_ENV_VAR = "DELAYCAST_LOCAL_FOLDER"
OUTPUT_SETTING = "spark.delaycast.outputDir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may do without the setting. It uses the folder in the environment
    variable ``DELAYCAST_LOCAL_FOLDER``, or else one inside its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        root = os.environ.get(LOCAL_FOLDER_ENV_VAR) or f"{warehouse_dir}/checkpoints"
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path for persistent output, under the output root if set."""
    root = spark.conf.get(OUTPUT_SETTING, None) or get_shared_root(spark)
    return f"{root.rstrip('/')}/{unique_name(prefix)}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory in shared storage that is deleted on application exit."""
    path = f"{get_shared_root(spark)}/{unique_name('scratch')}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as reported by Spark's file readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file atomically. The path must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rsplit('/', 1)[0]}/{unique_name('_draft')}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class CommitLog:
    """An append-only log of versioned JSON files, where the latest entry is the current state.

    A job writes its data to new paths and then commits an entry that points to them. Readers
    and reruns therefore see either the old state or the new one. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def append(self, entry: Any) -> None:
        """Commit an entry as the next version."""
        names = self._names()
        version = int(names[-1].removesuffix(".json")) + 1 if names else 0
        write_json(self._spark, f"{self._folder}/{version:010d}.json", entry)

    def latest(self) -> Any | None:
        """Return the latest entry, or None if the log is empty."""
        names = self._names()
        return read_json(self._spark, f"{self._folder}/{names[-1]}") if names else None

    def entries(self) -> list[Any]:
        """Return all entries, oldest first."""
        return [
            read_json(self._spark, f"{self._folder}/{name}") for name in self._names()
        ]

    def _names(self) -> list[str]:
        return [
            name
            for name in list_folder(self._spark, self._folder)
            if name.endswith(".json")
        ]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

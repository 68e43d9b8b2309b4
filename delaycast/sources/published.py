"""Versioned storage for tables and models that are fully overwritten on each publish.

Publishing writes a new version inside the folder and then atomically commits it as the current
one. Readers never see a partial write, versions in use stay readable, and no existing files are
deleted. Removing old versions is left to a retention job.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaycast.plans.storage import CommitLog, unique_name

Model = TypeVar("Model", bound=MLReadable)


@contextmanager
def new_version(spark: SparkSession, folder: str, **description: Any) -> Iterator[str]:
    """Yield a new version path and commit it as the current version if the block succeeds."""
    version = unique_name("version")
    yield f"{folder}/{version}"
    save_parameters(spark, folder, {"version": version, **description})


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    return f"{folder}/{load_parameters(spark, folder)['version']}"


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as a new Parquet version and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with new_version(spark, folder, schema=df.schema.jsonValue()) as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the table in ``folder``."""
    metadata = load_parameters(spark, folder)
    reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
    return reader.parquet(f"{folder}/{metadata['version']}")


def save_model(
    spark: SparkSession, model: MLWritable, folder: str, **description: Any
) -> None:
    """Save ``model`` as the current version in ``folder``."""
    with new_version(spark, folder, **description) as path:
        model.write().session(spark).save(path)


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load the current version of the model in ``folder``."""
    return (
        model_class.read().session(spark).load(get_current_version_path(spark, folder))
    )


def save_parameters(
    spark: SparkSession, folder: str, parameters: dict[str, Any]
) -> None:
    """Append a small model's parameters, or version metadata, to the commit log."""
    CommitLog(spark, f"{folder}/current").append(parameters)


def load_parameters(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load the latest model parameters or version metadata from the commit log."""
    parameters = CommitLog(spark, f"{folder}/current").latest()
    if parameters is None:
        raise FileNotFoundError(f"there is no saved model or table in {folder}")
    return parameters

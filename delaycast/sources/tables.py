"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "flights": """
        flight_id bigint, flight_date date, carrier string, flight_num string, tail_num string,
        origin string, dest string, sched_dep timestamp_ntz, sched_arr timestamp_ntz,
        dep_delay double, arr_delay double, distance double, cancelled boolean""",
    "flight_updates": """
        update_id bigint, flight_id bigint, issued_at timestamp_ntz, flight_date date,
        carrier string, origin string, dest string, tail_num string, dep_delay double,
        arr_delay double""",
    "flight_lines": "line_id bigint, file_name string, line string",
    "route_distances": "origin string, dest string, distance double",
    "prediction_requests": "message_id bigint, received_at timestamp_ntz, payload string",
    "page_views": """
        view_id bigint, received_at timestamp_ntz, viewed_at timestamp_ntz, url string,
        status int, zip_code int, user_id bigint, new_layout boolean, load_ms double""",
    "session_events": """
        session_event_id bigint, received_at timestamp_ntz, event_time timestamp_ntz,
        user_id bigint, event_type string""",
    "access_log": "log_id bigint, received_at timestamp_ntz, server_name string, line string",
    "travelers": """
        user_id bigint, handle string, full_name string, birth_date date, watched boolean""",
    "followers": "src bigint, dst bigint, weight double",
    "reviews": """
        review_id bigint, received_at timestamp_ntz, rated_at timestamp_ntz, user_id bigint,
        airport string, rating double, body string""",
    "lexicon": "word string, weight int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return read_path_as_table(spark, get_table_path(data_dir, table_name), table_name)


def read_path_as_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the named table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    return stream_path_as_table(
        spark, get_table_path(data_dir, table_name), table_name, files_per_batch
    )


def stream_path_as_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, using the named table's schema.

    By default a micro-batch reads all available files, so their order does not matter.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source only accepts a single file if its path is a glob pattern.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as model coefficients.

    The rows are converted through Arrow, so reading them does not require a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

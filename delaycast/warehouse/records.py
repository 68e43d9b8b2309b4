"""Read and write flights as flat files of fixed-length, big-endian binary records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date

from delaycast.flights import deduplicate_flights
from delaycast.plans.storage import qualify_path, unique_name
from delaycast.sources.files import resolve_uri, read_records
from delaycast.sources.published import new_version

# Nullable fields, ordered by bit position in the one-byte null bitmap.
_NULLABLE_FIELDS = {
    "flight_date": ">i4",
    "dep_delay": ">f8",
    "arr_delay": ">f8",
    "distance": ">f8",
}
RECORD_DTYPE = np.dtype(
    [("flight_id", ">i8"), ("nulls", "u1"), *_NULLABLE_FIELDS.items()]
)


def write_flight_records(flights: DataFrame, base_dir: str) -> str:
    """Publish one record per flight to ``.bin`` files and return the output directory.

    Each task writes a temporary file and renames it on completion, so task retries are safe.
    """
    spark = flights.sparkSession
    deduped_df = deduplicate_flights(flights, *_NULLABLE_FIELDS).withColumn(
        "flight_date", unix_date("flight_date")
    )
    with new_version(spark, base_dir) as version_dir:
        output_uri = qualify_path(spark, version_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, output_dir = resolve_uri(output_uri)
            fs.create_dir(output_dir)
            temp_path = f"{output_dir}/{unique_name('draft')}"
            with fs.open_output_stream(temp_path) as stream:
                for batch in batches:
                    stream.write(_encode(batch))
            file_name = f"part-{TaskContext.get().partitionId():05d}.bin"
            fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch({"file_name": [file_name]})

        deduped_df.mapInArrow(write_partition, "file_name string").write.text(
            f"{version_dir}/manifest"
        )
    return version_dir


def read_flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursively read ``.bin`` files, returning each flight's five fields and raw ``record``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_records = np.frombuffer(
                b"".join(batch["record"].to_pylist()), RECORD_DTYPE
            )
            records = raw_records.astype(RECORD_DTYPE.newbyteorder("="))
            fields = {"flight_id": records["flight_id"].copy()}
            for bit, name in enumerate(_NULLABLE_FIELDS):
                fields[name] = pa.array(
                    records[name].copy(), mask=records["nulls"] >> bit & 1 == 1
                )
            yield pa.record_batch({**fields, "record": batch["record"]})

    schema = """flight_id bigint, flight_date int, dep_delay double, arr_delay double,
        distance double, record binary"""
    decoded_df = read_records(
        spark, base_dir, RECORD_DTYPE.itemsize, ["*.bin"]
    ).mapInArrow(decode_batches, schema)
    return decoded_df.withColumn("flight_date", date_from_unix_date("flight_date"))


def _encode(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch, zero-filling null fields and canonicalizing negative zero and NaN."""
    records = np.zeros(len(batch), RECORD_DTYPE)
    records["flight_id"] = batch["flight_id"].to_numpy()
    for bit, name in enumerate(_NULLABLE_FIELDS):
        values = batch[name].fill_null(0).to_numpy() + 0.0
        records[name] = np.where(np.isnan(values), np.nan, values)
        records["nulls"] |= np.array(batch[name].is_null(), np.uint8) << bit
    return records.tobytes()

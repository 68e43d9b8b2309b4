"""Warehouse jobs over a data directory. Persisted output goes to a new shared directory."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, lit, lower, size

from delaycast.flights import NUMERIC_FEATURES, deduplicate_flights, get_usable_flights
from delaycast.operators.reshaping import union_all
from delaycast.plans.execution import map_concurrently, run_concurrently
from delaycast.plans.lineage import materialize
from delaycast.plans.storage import new_folder, unique_name
from delaycast.sources import avro
from delaycast.sources.database import Database
from delaycast.sources.published import publish_table
from delaycast.sources.sparse_text import read_sparse_text, write_sparse_text
from delaycast.sources.tables import read_table
from delaycast.warehouse import corrections, records
from delaycast.warehouse.duplicates import duplicate_reports
from delaycast.warehouse.flight_table import FlightTable


def flight_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flight report to the report ID retained after deduplication."""
    return duplicate_reports(read_table(spark, data_dir, "flights"))


def flight_corrections_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of the pending corrections."""
    updates = read_table(spark, data_dir, "flight_updates")
    return corrections.pending_changes(read_table(spark, data_dir, "flights"), updates)


def flight_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the flight table, upsert the corrections and return the result."""
    table = FlightTable(
        spark, unique_name("flights"), new_folder(spark, "flight_table")
    )
    table.create(read_table(spark, data_dir, "flights"))
    table.merge(read_table(spark, data_dir, "flight_updates"))
    return table.read().select(
        "flight_id", *corrections.CORRECTABLE_FIELDS, "change_kind"
    )


def bucketed_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``delaycast_<source>_by_flight`` tables and report correction latency per carrier."""

    def save_bucketed(source: str) -> str:
        table = f"delaycast_{source}_by_flight"
        output_dir = new_folder(spark, source)
        corrections.save_bucketed_by_flight(
            read_table(spark, data_dir, source), table, output_dir
        )
        return table

    tables = map_concurrently(spark, save_bucketed, ["flights", "flight_updates"])
    return corrections.correction_latency(spark, *tables)


def flight_sparse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the delay class and numeric features of usable flights through sparse text."""
    flights = get_usable_flights(read_table(spark, data_dir, "flights"))
    path = new_folder(spark, "sparse")
    write_sparse_text(flights, "bucket", NUMERIC_FEATURES, path)
    vectors = read_sparse_text(spark, path, len(NUMERIC_FEATURES))
    return vectors.withColumn("values", vector_to_array(col("features"))).select(
        "label",
        *(
            col("values")[index].alias(name)
            for index, name in enumerate(NUMERIC_FEATURES)
        ),
        size(array_remove("values", 0.0)).alias("stored_values"),
    )


def flight_avro_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each flight through both an Avro file and a stored Avro message."""
    fields = ["flight_date", "carrier", "sched_dep", "arr_delay", "cancelled"]
    flights = materialize(
        deduplicate_flights(read_table(spark, data_dir, "flights"), *fields)
    )
    avro_schema = avro.build_record_type(flights.schema, ["flight_id"])
    output_dir = new_folder(spark, "avro")
    encoded_df = flights.select(avro.encode_message(avro_schema).alias("message"))
    messages, _ = run_concurrently(
        spark,
        lambda: publish_table(encoded_df, f"{output_dir}/messages"),
        lambda: avro.write_avro(flights, avro_schema, f"{output_dir}/files"),
    )
    decoded_flight = avro.decode_message("message", avro_schema).alias("flight")
    dfs_by_medium = {
        "file": avro.read_avro(spark, f"{output_dir}/files", avro_schema),
        "message": messages.select(decoded_flight).select("flight.*"),
    }
    return union_all(
        df.select(lit(medium).alias("medium"), "*")
        for medium, df in dfs_by_medium.items()
    )


def flight_binary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each flight through flat files of 37-byte binary records."""
    flights = read_table(spark, data_dir, "flights")
    output_dir = records.write_flight_records(
        flights, new_folder(spark, "flight_records")
    )
    decoded_df = records.read_flight_records(spark, output_dir)
    return decoded_df.withColumn("record_hex", lower(F.hex("record"))).drop("record")

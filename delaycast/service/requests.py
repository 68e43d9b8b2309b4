"""Decode prediction requests and enrich them with route, distance and calendar fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from delaycast.flights import ROUTE_COLUMNS
from delaycast.functions.columns import all_not_null, evaluate_once
from delaycast.functions.payloads import json_number, json_string, parse_json_object
from delaycast.functions.times import parse_iso_date
from delaycast.operators.joins import LookupTable
from delaycast.plans.execution import run_concurrently
from delaycast.plans.lineage import cached
from delaycast.plans.sizing import spread
from delaycast.service.distances import deduplicate_distances
from delaycast.service.features import build_route_calendar_stage
from delaycast.streaming.job import StreamJob
from delaycast.streaming.sinks import AppendTable

# Maps each required JSON field to its output column name and parser.
REQUEST_FIELD_PARSERS = {
    "RequestId": ("request_id", json_string),
    "FlightDate": ("flight_date", lambda value: parse_iso_date(json_string(value))),
    "Carrier": ("carrier", json_string),
    "Origin": ("origin", json_string),
    "Dest": ("dest", json_string),
    "DepDelay": ("dep_delay", json_number),
}
REQUEST_SCHEMA = """
    message_id bigint, received_at timestamp_ntz, request_id string, flight_date date,
    carrier string, origin string, dest string, dep_delay double, distance double"""
_DERIVED_SCHEMA = "route string, day_of_month int, day_of_week int, day_of_year int"


def decode_requests(messages: DataFrame) -> DataFrame:
    """Add the six parsed request fields to each message, all null if the payload is malformed."""
    request_struct = struct(
        *(
            parse(col("_object")[key]).alias(name)
            for key, (name, parse) in REQUEST_FIELD_PARSERS.items()
        )
    )
    fields = {name: col("_request")[name] for name, _ in REQUEST_FIELD_PARSERS.values()}
    is_complete = all_not_null(*fields.values())
    return (
        messages.withColumn(
            "_object", parse_json_object("payload", list(REQUEST_FIELD_PARSERS))
        )
        .withColumn("_request", evaluate_once(request_struct))
        .select(
            *messages.columns,
            *(when(is_complete, v).alias(k) for k, v in fields.items()),
        )
    )


def build_distance_lookup(distances: DataFrame) -> LookupTable:
    """Deduplicate raw or imported distances into a lookup table reusable across batches."""
    return LookupTable(
        deduplicate_distances(distances).select(*ROUTE_COLUMNS, "distance"),
        *ROUTE_COLUMNS,
    )


def enrich_requests(messages: DataFrame, distance_lookup: LookupTable) -> DataFrame:
    """Decode requests and add ``distance`` and ``status`` columns.

    The status is ``malformed``, ``no_distance`` or ``ok``.
    """
    status = (
        when(isnull("request_id"), "malformed")
        .when(isnull("distance"), "no_distance")
        .otherwise("ok")
    )
    return distance_lookup.attach(decode_requests(messages)).withColumn(
        "status", status
    )


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table that holds rejected messages with their raw payload and status."""
    return AppendTable(spark, path, f"{REQUEST_SCHEMA}, payload string, status string")


def build_ingestion_job(
    messages: DataFrame, distances: DataFrame, output_dir: str
) -> StreamJob:
    """Build a streaming job that ingests request messages.

    Valid requests are appended to ``<output_dir>/requests`` and the rest to
    ``<output_dir>/quarantine``. The job's result has one row per message, valid or quarantined.
    """
    spark = messages.sparkSession
    distance_lookup = build_distance_lookup(distances)
    add_derived_columns = build_route_calendar_stage().transform
    requests_table = AppendTable(
        spark, f"{output_dir}/requests", f"{REQUEST_SCHEMA}, {_DERIVED_SCHEMA}"
    )
    quarantine = quarantine_table(spark, f"{output_dir}/quarantine")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(enrich_requests(spread(batch), distance_lookup)) as requests:
            valid_requests = add_derived_columns(
                requests.filter("status = 'ok'").drop("payload", "status")
            )
            run_concurrently(
                batch.sparkSession,
                lambda: requests_table.append(valid_requests, batch_id),
                lambda: quarantine.append(requests.filter("status != 'ok'"), batch_id),
            )

    def read_all_messages() -> DataFrame:
        valid_requests = requests_table.read().withColumn("status", lit("ok"))
        return valid_requests.unionByName(
            add_derived_columns(quarantine.read().drop("payload"))
        )

    return StreamJob(
        messages, ingest_batch, f"{output_dir}/checkpoint", read_all_messages
    )

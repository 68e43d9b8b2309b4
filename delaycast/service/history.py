"""Ingest raw CSV and JSON Lines files into the flight history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from delaycast.flights import CODE_COLUMNS, MEASURE_COLUMNS
from delaycast.functions.columns import all_of, all_not_null, any_of, evaluate_once
from delaycast.functions.numbers import finite_or_null
from delaycast.functions.payloads import json_type, parse_json_object
from delaycast.functions.times import parse_iso_date
from delaycast.plans.execution import run_concurrently
from delaycast.plans.lineage import materialize_with_metrics
from delaycast.plans.sizing import spread
from delaycast.reporting import report
from delaycast.sources.published import get_current_version_path, new_version

# Maps source fields, in CSV column order, to history table columns.
SOURCE_FIELD_MAPPING = {
    "FlightDate": "flight_date",
    "Carrier": "carrier",
    "FlightNum": "flight_num",
    "Origin": "origin",
    "Dest": "dest",
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
    "Distance": "distance",
}
HISTORY_SCHEMA = """
    line_id bigint, file_name string, carrier string, flight_num string, origin string,
    dest string, dep_delay double, arr_delay double, distance double, flight_date date"""
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line string, reason string"

_COLUMNS = tuple(SOURCE_FIELD_MAPPING.values())
_CSV_FIELD = r'(?:(?:"[^"]*+")++|[^,"]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(_COLUMNS) - 1}}}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


@dataclass(frozen=True)
class HistoryStore:
    """Versioned storage for accepted flights and quarantined lines."""

    spark: SparkSession
    folder: str

    def load(self, lines: DataFrame) -> dict[str, int]:
        """Atomically overwrite both tables from raw lines. The load is idempotent."""
        parsed, counts = materialize_with_metrics(
            parse_lines(lines),
            accepted=count_if(isnull("reason")),
            rejected=count("reason"),
        )
        flights_writer = (
            parsed.filter("reason IS NULL")
            .drop("line", "reason")
            .hint("rebalance", "flight_date")
            .write.partitionBy("flight_date")
        )
        quarantine_writer = parsed.filter("reason IS NOT NULL").drop(*_COLUMNS).write
        with new_version(self.spark, self.folder, **counts) as version_path:
            run_concurrently(
                self.spark,
                lambda: flights_writer.parquet(f"{version_path}/flights"),
                lambda: quarantine_writer.parquet(f"{version_path}/quarantine"),
            )
        return report("load_history", **counts)

    def flights(self) -> DataFrame:
        """Read the accepted lines as typed rows, stored partitioned by ``flight_date``."""
        return self._read("flights", HISTORY_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Read the rejected lines with their raw text and rejection reason."""
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return every ingested line, with its parsed values if it was ``accepted``."""
        accepted = self.flights().withColumn("accepted", lit(True))
        rejected = self.quarantine().withColumn("accepted", lit(False))
        all_lines = accepted.unionByName(rejected, allowMissingColumns=True)
        return all_lines.select("line_id", "file_name", "accepted", *_COLUMNS)

    def _read(self, table: str, schema: str) -> DataFrame:
        version_path = get_current_version_path(self.spark, self.folder)
        return self.spark.read.schema(schema).parquet(f"{version_path}/{table}")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of completed files into typed columns.

    Invalid lines keep their raw text in ``line`` and get a ``reason`` and null values. Empty lines,
    headers and files without a ``.csv`` or ``.jsonl`` extension are skipped.
    """
    line = col("line")
    file_name = col("file_name")
    is_csv = file_name.endswith(".csv")
    is_json = file_name.endswith(".jsonl")
    json_values = {
        name: col("object")[field] for field, name in SOURCE_FIELD_MAPPING.items()
    }
    json_fields = struct(
        *(value.cast("string").alias(name) for name, value in json_values.items())
    )
    fields = when(is_csv, _csv_fields(line)).when(col("is_record"), json_fields)
    is_record = isnotnull("object") & _has_valid_json_types(json_values)
    # Validating and extracting in one step would generate a method too large for Java to compile.
    raw_records = (
        spread(
            lines.filter(
                (is_csv | is_json) & (line != "") & ~line.startswith("FlightDate")
            )
        )
        .withColumn(
            "object", parse_json_object(when(is_json, line), list(SOURCE_FIELD_MAPPING))
        )
        .withColumn("is_record", evaluate_once(is_record))
        .withColumn("texts", evaluate_once(fields))
    )

    def get_raw_field(name: str) -> Column:
        return nullif(col(f"texts.{name}"), lit(""))

    def parse_field(name: str) -> Column:
        if name in MEASURE_COLUMNS:
            return finite_or_null(
                when(
                    get_raw_field(name).rlike(_DECIMAL),
                    get_raw_field(name).try_cast("double"),
                )
            )
        return (
            parse_iso_date(get_raw_field(name))
            if name == "flight_date"
            else get_raw_field(name)
        )

    validated = raw_records.withColumns(
        {name: parse_field(name) for name in _COLUMNS}
    ).withColumn(
        "reason",
        when(isnull("texts"), "wrong_shape")
        .when(isnull("flight_date"), "bad_date")
        .when(~all_not_null(*CODE_COLUMNS), "missing_code")
        .when(
            any_of(
                get_raw_field(name).isNotNull() & isnull(name)
                for name in MEASURE_COLUMNS
            ),
            "bad_number",
        ),
    )
    is_valid = isnull("reason")
    return validated.select(
        "line_id",
        "file_name",
        *(when(is_valid, col(name)).alias(name) for name in _COLUMNS),
        when(~is_valid, line).alias("line"),
        "reason",
    )


def _csv_fields(line: Column) -> Column:
    schema = ", ".join(f"{name} string" for name in _COLUMNS)
    return when(line.rlike(_CSV_LINE), from_csv(line, schema, {"escape": '"'}))


def _has_valid_json_types(json_values: dict[str, Column]) -> Column:
    return all_of(
        (
            json_type(value).isin("null", "number") | (value.cast("string") == "")
            if name in MEASURE_COLUMNS
            else json_type(value).isin("null", "string")
        )
        for name, value in json_values.items()
    )

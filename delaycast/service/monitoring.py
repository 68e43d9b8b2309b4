"""Service monitoring: prediction accuracy and request payload profiling."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    schema_of_variant,
    sha2,
    struct,
    try_parse_json,
    udf,
    when,
)

from delaycast.flights import CODE_COLUMNS, delay_class
from delaycast.functions.columns import all_not_null
from delaycast.functions.numbers import is_finite
from delaycast.functions.payloads import json_string, parse_json_object
from delaycast.functions.times import DAY, month_start, to_micros
from delaycast.operators.temporal import as_of_join
from delaycast.plans.execution import session_settings
from delaycast.plans.lineage import materialize
from delaycast.plans.sizing import spread
from delaycast.reporting import report

# Further from any real timestamp than any other real timestamp, so unscheduled flights match last.
_UNSCHEDULED_SENTINEL = 2**62
_FIELD_TYPES_SCHEMA = "array<struct<field_path: string, json_type: string>>"
_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def prediction_outcomes(predictions: DataFrame, flights: DataFrame) -> DataFrame:
    """Join each stored prediction to the completed flight it most likely refers to.

    The match is the flight with the same date, carrier and route whose scheduled departure is
    closest to when the request was received; flights with no scheduled departure rank last.
    Match rate and accuracy are reported per month.
    """
    join_keys = ["flight_date", *CODE_COLUMNS]
    requests = predictions.select(
        *join_keys,
        to_micros("received_at").alias("time"),
        struct("request_id", "message_id", "prediction", month_start()).alias(
            "request"
        ),
    )
    arrivals = flights.filter(is_finite("arr_delay")).select(
        *join_keys,
        coalesce(to_micros("sched_dep"), lit(_UNSCHEDULED_SENTINEL)).alias("time"),
        struct("flight_id", delay_class().alias("bucket")).alias("flight"),
    )
    matches = as_of_join(
        requests, arrivals, join_keys, "time", "request", "flight", ties_by_id=True
    )
    outcomes = materialize(
        matches.select("request.*", "nearest.*").withColumn(
            "correct", expr("prediction = bucket")
        )
    )
    monthly_metrics = outcomes.groupBy("month_start").agg(
        count("*").alias("requests"),
        (count("flight_id") / count("*")).alias("matched_share"),
        avg(col("correct").cast("int")).alias("accuracy"),
    )
    report(
        "prediction_outcomes",
        months=[row.asDict() for row in sorted(monthly_metrics.collect())],
    )
    return outcomes.select(
        "request_id", "message_id", "flight_id", "bucket", "prediction", "correct"
    )


def find_nearest_flights(
    messages: DataFrame,
    flights: DataFrame,
    tolerance_days: float = 7,
    allow_exact: bool = True,
) -> DataFrame:
    """Find the previous, next and nearest departure for each request's carrier and route."""
    json_keys = {name: name.capitalize() for name in CODE_COLUMNS}
    requests = (
        spread(messages)
        .withColumn("object", parse_json_object("payload", list(json_keys.values())))
        .withColumns(
            {name: json_string(col("object")[key]) for name, key in json_keys.items()}
        )
        .filter(all_not_null(*CODE_COLUMNS))
        .select("message_id", *CODE_COLUMNS, to_micros("received_at").alias("time"))
    )
    departures = flights.select(
        "flight_id", *CODE_COLUMNS, to_micros("sched_dep").alias("time")
    )
    matches = as_of_join(
        materialize(requests),
        departures,
        CODE_COLUMNS,
        "time",
        "message_id",
        "flight_id",
        tolerance=round(tolerance_days * DAY),
        allow_exact=allow_exact,
    )
    return matches.toDF("message_id", "previous_id", "next_id", "nearest_id")


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first-seen time for each payload field path and JSON type.

    Payloads are first grouped by schema, so only one sample per schema is traversed, in one pass.
    Anything other than a complete JSON object is reported with path ``$`` and type ``malformed``.
    """
    parsed = spread(messages).withColumn("object", parse_json_object("payload"))
    with session_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": True}
    ):
        variant = when(isnotnull("object"), try_parse_json("payload"))
        variants = parsed.withColumn("value", variant)
        schema_samples = materialize(
            variants.groupBy(sha2(schema_of_variant("value"), 256).alias("shape")).agg(
                count("*").alias("messages"),
                F.min("received_at").alias("first_seen"),
                any_value(when(isnotnull("value"), col("payload"))).alias("payload"),
            )
        )

    return (
        schema_samples.withColumn(
            "member",
            explode(udf(_members, _FIELD_TYPES_SCHEMA, useArrow=True)("payload")),
        )
        .groupBy("member.field_path", "member.json_type")
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
    )


def _members(payload: str | None) -> list[tuple[str, str]]:
    if payload is None:
        return [("$", "malformed")]
    field_types = set()
    stack = [("", json.loads(payload, parse_int=float))]
    while stack:
        prefix, json_object = stack.pop()
        for name, value in json_object.items():
            path = prefix + name.encode(errors="replace").decode()
            field_types.add((path, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                stack.append((f"{path}.", value))
    return sorted(field_types)

"""Tests for strict parsing of raw input lines and JIT compilation of the generated code."""

import json
import re

from pyspark.sql.functions import parse_json

from delaycast.functions.payloads import json_type
from delaycast.service.history import parse_lines
from delaycast.sources.tables import create_small_dataframe
from tests.support import create_df

# The JVM does not JIT-compile methods larger than this, no matter how often they run.
MAX_JIT_METHOD_BYTES = 8000


def test_generated_parser_code_stays_within_jit_limit(spark, capsys):
    line = {"line_id": 1, "file_name": "a.csv", "line": "2024-02-29,XX,1,A,B,1,2,3"}
    parsed_df = parse_lines(create_df(spark, "flight_lines", [line]))
    assert [(row.distance, row.reason) for row in parsed_df.collect()] == [(3.0, None)]
    parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_json_type_detects_all_value_types(spark):
    samples_by_type = {
        "string": ['""', '"ARRAY<"', '"1"'],
        "number": ["1", "-1.50", "1e300", "1" * 50],
        "boolean": ["true", "false"],
        "array": ["[]", '[1, "a"]'],
        "object": ["{}", '{"a": [null]}'],
        "null": ["null", None],
    }
    cases = [
        (text, type_name)
        for type_name, samples in samples_by_type.items()
        for text in samples
    ]
    df = create_small_dataframe(spark, cases, "text string, kind string")
    actual = df.select("text", json_type(parse_json("text"))).collect()
    assert list(map(tuple, actual)) == cases


def test_only_numeric_fields_accept_json_numbers(spark):
    # Synthetic flight record with valid and invalid field values.
    flight = {"FlightDate": "2024-02-29", "Carrier": "XX", "Origin": "A", "Dest": "B"}
    valid_values = {"FlightNum": ["7", "", None], "Distance": [7, "", None]}
    invalid_values = {"FlightNum": [7, True, [], {}], "Distance": ["7", True, [], {}]}
    cases = [
        (json.dumps(flight | {field: value}), reason)
        for reason, fields in ((None, valid_values), ("wrong_shape", invalid_values))
        for field, values in fields.items()
        for value in values
    ]
    lines = [
        {"line_id": i, "file_name": "a.jsonl", "line": line}
        for i, (line, _) in enumerate(cases)
    ]
    parsed_rows = sorted(parse_lines(create_df(spark, "flight_lines", lines)).collect())
    assert [row.reason for row in parsed_rows] == [reason for _, reason in cases]

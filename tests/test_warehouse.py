"""Tests for the flight table, file formats and connectors."""

import math
import os
import struct
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name

from delaycast.flights import deduplicate_flights
from delaycast.plans.storage import CommitLog, unique_name
from delaycast.sources import avro, connectors, files
from delaycast.sources.formats import (
    FORMATS,
    read_with_merged_schema,
    read_files,
    write_files,
)
from delaycast.sources.tables import read_table, create_small_dataframe
from delaycast.warehouse import corrections, queries
from delaycast.warehouse.flight_table import FlightTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_deduplicated_rows,
    create_df,
    collect_rows,
    read_table_rows,
)


def merged(table):
    return table.read().select(
        "flight_id", *corrections.CORRECTABLE_FIELDS, "change_kind"
    )


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    table = FlightTable(spark, unique_name("flights"), str(tmp_path))
    table.create(read_table(spark, odd_dir, "flights"))
    updates = read_table_rows(odd_dir, "flight_updates")
    for batch in (updates[100:], updates[:120]):
        assert table.merge(create_df(spark, "flight_updates", batch))
    assert not table.merge(read_table(spark, odd_dir, "flight_updates"))
    assert_matches_sql(merged(table), queries.flight_corrections_merge, odd_dir)


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_cross_partition_update_recovers_from_crash(
    spark, tmp_path, monkeypatch, stop_after_commit
):
    table_name = unique_name("flights")
    table_path = f"{tmp_path}/it's a table"
    flights = [
        {"flight_id": month, "flight_date": date(2024, month, 9), "carrier": "C"}
        for month in (1, 2)
    ]
    update = {
        "update_id": 1,
        "flight_id": 1,
        "issued_at": datetime(2024, 5, 1),
        "flight_date": date(2024, 3, 9),
    }
    table = FlightTable(spark, table_name, table_path)
    table.create(create_df(spark, "flights", flights))
    (february_file,) = (
        row
        for row in table.read().select(input_file_name()).collect()
        if "2024-02" in row[0]
    )
    original_append = CommitLog.append

    def failing_append(commit_log, entry):
        if stop_after_commit:
            original_append(commit_log, entry)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "append", failing_append)
        table.merge(create_df(spark, "flight_updates", [update]))
    FlightTable(spark, table_name, table_path).merge(
        create_df(spark, "flight_updates", [update])
    )
    stored = spark.sql(
        f"SELECT carrier, month, input_file_name() FROM {table_name} ORDER BY flight_id"
    ).collect()
    assert [row[:2] for row in stored] == [("C", "2024-03-01"), ("C", "2024-02-01")]
    assert stored[1][2] == february_file[0]


def test_merge_is_atomic_for_sql_readers(spark, tmp_path, monkeypatch):
    table_name = unique_name("flights")
    original_sql = spark.sql
    snapshots = set()
    table = FlightTable(spark, table_name, str(tmp_path))
    flights = [
        {"flight_id": month, "flight_date": date(2024, month, 9)} for month in (1, 2)
    ]
    table.create(create_df(spark, "flights", flights))

    def snapshot_and_execute(statement):
        months = original_sql(f"SELECT month(flight_date) FROM {table_name}").collect()
        snapshots.add(tuple(sorted(month for (month,) in months)))
        return original_sql(statement)

    update = {"update_id": 1, "flight_id": 1, "issued_at": datetime(2024, 5, 1)}
    updates = create_df(
        spark, "flight_updates", [update | {"flight_date": date(2024, 3, 9)}]
    )
    monkeypatch.setattr(spark, "sql", snapshot_and_execute)
    table.merge(updates)
    assert snapshots == {(1, 2), (2, 3)}


def test_bucketed_tables_join_without_a_shuffle(
    spark, odd_dir, tmp_path, as_if_large, capsys
):
    for _ in range(2):
        for source in ("flights", "flight_updates"):
            df = read_table(spark, odd_dir, source)
            corrections.save_bucketed_by_flight(
                df, f"bucketed_{source}", f"{tmp_path}/{source}"
            )
    latency_df = corrections.correction_latency(
        spark, "bucketed_flights", "bucketed_flight_updates"
    )
    latency_df.explain()
    assert "hashpartitioning(flight_id" not in capsys.readouterr().out
    assert_matches_sql(latency_df, queries.bucketed_correction_report, odd_dir)


@pytest.mark.parametrize("file_format", FORMATS)
def test_format_round_trip_preserves_values(spark, odd_dir, tmp_path, file_format):
    edge_cases = ["\\\\N", "\r\n", "\\", '"', "#", " ", "NaN", "\t"]
    rows = read_table_rows(odd_dir, "flights") + [
        {"flight_id": 0, "carrier": text} for text in edge_cases
    ]
    flights = create_df(spark, "flights", rows)
    path = f"{tmp_path}/copy"
    write_files(flights, path, file_format)
    assert_same_rows(read_files(spark, path, file_format, flights.schema), flights)


def test_read_merges_schemas_across_partitions(spark, tmp_path):
    write_files(
        spark.sql("SELECT 1 AS id, 'old' AS a"), f"{tmp_path}/layout=1", "parquet"
    )
    write_files(
        spark.sql("SELECT 'new' AS b, 2 AS id"), f"{tmp_path}/layout=2", "parquet"
    )
    assert collect_rows(
        read_with_merged_schema(spark, str(tmp_path)).orderBy("id")
    ) == [
        {"id": 1, "a": "old", "b": None, "layout": 1},
        {"id": 2, "a": None, "b": "new", "layout": 2},
    ]


def test_avro_reader_schema_projects_fields(spark, odd_dir, tmp_path):
    flights = deduplicate_flights(
        read_table(spark, odd_dir, "flights"), "carrier", "sched_dep", "arr_delay"
    )
    expected = flights.select("arr_delay", "flight_id")
    writer_schema, reader_schema = (
        avro.build_record_type(df.schema, ["flight_id"]) for df in (flights, expected)
    )
    avro.write_avro(flights, writer_schema, f"{tmp_path}/avro")
    assert_same_rows(avro.read_avro(spark, f"{tmp_path}/avro", reader_schema), expected)
    messages = flights.select(avro.encode_message(writer_schema).alias("message"))
    assert_same_rows(
        messages.select(
            avro.decode_message("message", writer_schema, reader_schema).alias("m")
        ).select("m.*"),
        expected,
    )


def test_encoded_messages_are_readable_by_apache_avro(spark):
    values = (
        -(2**63),
        "é ",
        None,
        -math.inf,
        True,
        date(1969, 12, 31),
        datetime(1970, 1, 1, 0, 0, 1, 5),
    )
    schema = "id bigint, text string, gap int, number double, flag boolean, day date, at timestamp_ntz"
    df = create_small_dataframe(spark, [values], schema)
    record_type = avro.build_record_type(df.schema, ["id"])
    jvm_avro = spark._jvm.org.apache.avro
    reader = jvm_avro.generic.GenericDatumReader(
        jvm_avro.Schema.Parser().parse(avro.to_avro_schema(record_type))
    )
    message = df.select(avro.encode_message(record_type)).first()[0]
    decoded = reader.read(
        None, jvm_avro.io.DecoderFactory.get().binaryDecoder(message, None)
    )
    fields = [str(decoded.get(index)) for index in range(len(values))]
    assert fields == [str(-(2**63)), "é ", "None", "-inf", "True", "-1", "1000005"]


def test_avro_decoding_preserves_nulls_and_rejects_truncated_messages(spark):
    record_type = avro.build_record_type(spark.sql("SELECT '' AS text").schema)

    def decode_messages(*messages):
        df = create_small_dataframe(
            spark, [(message,) for message in messages], "message binary"
        )
        return [
            row[0]
            for row in df.coalesce(1)
            .select(avro.decode_message("message", record_type))
            .collect()
        ]

    assert decode_messages(None, b"\x02\x04hi", b"\x00") == [None, ("hi",), (None,)]
    with pytest.raises(PySparkException, match="cut short"):
        decode_messages(b"\x02\x04h", b"\x00")


def test_read_lines_and_file_inventory_include_nested_and_hidden_files(spark, tmp_path):
    hidden_files = dict.fromkeys(
        ["2025/_b.csv", "_late/c.jsonl", ".d.csv"], b"one\r\n\nthree\n"
    )
    contents = {
        "a b+/1.csv": b"x\n\xff\ny",
        "old.jsonl": b"{}\n",
        "2.csv.tmp": b"z\n",
    } | hidden_files
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    os.utime(tmp_path / "old.jsonl", (0, 86_400))
    lines = files.read_lines(spark, str(tmp_path))
    line_counts = dict(lines.groupBy("file_name").count().collect())
    assert line_counts == {"a b+/1.csv": 3, "old.jsonl": 1} | dict.fromkeys(
        hidden_files, 3
    )
    assert [row.line for row in sorted(lines.collect())[:3]] == ["one", "", "three"]
    assert_same_rows(files.read_lines(spark, str(tmp_path), split_bytes=2), lines)

    (tmp_path / "gone.csv").write_bytes(b"x\n")
    recent_files = files.build_file_inventory(
        spark, f"{tmp_path}/", modified_after="2000-01-01T00:00:00"
    )
    (tmp_path / "gone.csv").unlink()
    file_stats = {row.file_name: row[1:3] for row in recent_files.collect()}
    assert file_stats == {"a b+/1.csv": (5, 2)} | dict.fromkeys(hidden_files, (12, 3))


def test_binary_records_encode_every_flight(spark, data_dir):
    nullable_fields = {
        "flight_date": ">i",
        "dep_delay": ">d",
        "arr_delay": ">d",
        "distance": ">d",
    }

    def encode_record(row):
        day = row["flight_date"]
        values = row | {
            "flight_date": day and day.toordinal() - datetime(1970, 1, 1).toordinal()
        }
        null_mask = sum(
            1 << bit for bit, name in enumerate(nullable_fields) if row[name] is None
        )
        packed_fields = (
            struct.pack(fmt, values[name] or 0) for name, fmt in nullable_fields.items()
        )
        return (
            struct.pack(">qB", row["flight_id"], null_mask) + b"".join(packed_fields)
        ).hex()

    rows = queries.flight_binary_records(spark, data_dir).toArrow().to_pylist()
    assert all(row["record_hex"] == encode_record(row) for row in rows)
    assert sorted(map(encode_record, rows)) == sorted(
        map(encode_record, read_deduplicated_rows(data_dir, "flights"))
    )


def test_read_records_splits_by_length_and_rejects_truncated_files(spark, tmp_path):
    (tmp_path / "flat").write_bytes(b"abcdefghi")
    records = files.read_records(spark, str(tmp_path), 3, split_bytes=7).collect()
    assert sorted(bytes(row.record) for row in records) == [b"abc", b"def", b"ghi"]
    with pytest.raises(ValueError, match="flat ends inside"):
        files.read_records(spark, str(tmp_path), 2)


def test_topic_records_are_converted_to_messages(spark, tmp_path):
    records = spark.sql(
        "SELECT 2 AS partition, 1L AS offset, timestamp_micros(5) AS timestamp,"
        " binary('{}') AS value"
    )
    connectors.connector_sink("parquet", {"path": str(tmp_path)})(
        connectors.to_messages(records), 0
    )
    stored = spark.read.parquet(str(tmp_path)).first()
    assert tuple(stored) == (65_538, datetime(1970, 1, 1, microsecond=5), "{}")

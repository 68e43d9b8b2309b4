"""Read and write flat records as Avro container files or individual Avro-encoded messages.

Spark supports container files out of the box, but its message functions require the optional
``spark-avro`` package. Messages are therefore encoded and decoded here, column by column on the
executors.
"""

import json
from collections.abc import Collection
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

_FILE_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# Spark type -> (Avro primitive type, Avro logical type, Arrow type of the primitive).
_TYPES = {
    "boolean": ("boolean", None, pa.bool_()),
    "int": ("int", None, pa.int32()),
    "bigint": ("long", None, pa.int64()),
    "double": ("double", None, pa.float64()),
    "string": ("string", None, pa.string()),
    "date": ("int", "date", pa.int32()),
    "timestamp_ntz": ("long", "local-timestamp-micros", pa.int64()),
}
# Integers are encoded as varints: up to ten 7-bit groups, least significant first.
_VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)


def build_record_type(schema: StructType, required: Collection[str] = ()) -> StructType:
    """Return the schema with every field nullable except those in ``required``."""
    return StructType(
        [StructField(f.name, f.dataType, f.name not in required) for f in schema]
    )


def to_avro_schema(schema: StructType, name: str = "Record") -> str:
    """Convert a Spark schema to the Avro JSON schema that external consumers need."""

    def to_avro_field(field: StructField) -> dict[str, Any]:
        primitive, logical, _ = _TYPES[field.dataType.simpleString()]
        avro_type = (
            {"type": primitive, "logicalType": logical} if logical else primitive
        )
        nullable_spec = {"type": ["null", avro_type], "default": None}
        return {
            "name": field.name,
            **(nullable_spec if field.nullable else {"type": avro_type}),
        }

    return json.dumps(
        {"type": "record", "name": name, "fields": list(map(to_avro_field, schema))}
    )


def write_avro(
    df: DataFrame, schema: StructType, path: str, mode: str = "error"
) -> None:
    """Write the columns in ``schema`` as Avro container files."""
    writer = df.select(*schema.names).write.format(_FILE_SOURCE).mode(mode)
    writer.option("avroSchema", to_avro_schema(schema)).save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: StructType) -> DataFrame:
    """Read the fields in ``reader_schema`` from Avro container files."""
    return (
        spark.read.format(_FILE_SOURCE)
        .option("avroSchema", to_avro_schema(reader_schema))
        .load(path)
    )


def encode_message(schema: StructType) -> Column:
    """Encode the columns in ``schema`` as one binary Avro value per row."""
    fields = _layout(schema)

    @arrow_udf("binary")
    def encode(records: pa.Array) -> pa.Array:
        columns = (
            _encode(records.field(name).cast(arrow_type), nullable)
            for name, arrow_type, nullable in fields
        )
        return pc.binary_join_element_wise(*columns, b"")

    return encode(struct(*schema.names))


def decode_message(
    message_column: str,
    writer_schema: StructType,
    reader_schema: StructType | None = None,
) -> Column:
    """Decode binary Avro into a struct of ``reader_schema`` (default: ``writer_schema``)."""
    fields, reader_schema = _layout(writer_schema), build_record_type(
        reader_schema or writer_schema
    )
    arrow_schema = to_arrow_schema(reader_schema)

    @arrow_udf(reader_schema)
    def decode(messages: pa.Array) -> pa.Array:
        cursor = _Cursor(messages.cast(pa.binary()))
        columns = {
            name: cursor.read(arrow_type, nullable)
            for name, arrow_type, nullable in fields
        }
        selected = [columns[field.name].cast(field.type) for field in arrow_schema]
        return pa.StructArray.from_arrays(
            selected, arrow_schema.names, mask=messages.is_null()
        )

    return decode(message_column)


def _layout(schema: StructType) -> list[tuple[str, pa.DataType, bool]]:
    return [(f.name, _TYPES[f.dataType.simpleString()][2], f.nullable) for f in schema]


def _encode(values: pa.Array, nullable: bool) -> pa.Array:
    if values.null_count and not nullable:
        raise ValueError("a required Avro field is null")
    if values.type == pa.string():
        lengths = _encode(pc.binary_length(values).fill_null(0), nullable=False)
        encoded = pc.binary_join_element_wise(lengths, values.cast(pa.binary()), b"")
    elif values.type == pa.bool_():
        encoded = pc.if_else(values, b"\x01", b"\x00")
    elif values.type == pa.float64():
        encoded = values.view(pa.binary(8)).cast(pa.binary())
    else:
        integers = values.cast(pa.int64()).fill_null(0).to_numpy()
        shifted = ((integers << 1) ^ (integers >> 63)).view(np.uint64)[
            :, None
        ] >> _VARINT_SHIFTS
        byte_mask = (shifted > 0) | (_VARINT_SHIFTS == 0)
        varint_bytes = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(
            np.uint8
        )
        encoded = _to_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))
    if not nullable:
        return encoded
    # Prefix nullable fields with the union branch index: 0 for null, else 1 (zigzag-encoded as 2).
    return pc.if_else(
        values.is_null(), b"\x00", pc.binary_join_element_wise(b"\x02", encoded, b"")
    )


class _Cursor:
    """Vectorized decoder that tracks a read offset for each message in a batch."""

    def __init__(self, messages: pa.BinaryArray):
        self._exists = np.asarray(messages.is_valid())
        sizes = pc.binary_length(messages).fill_null(0).to_numpy()
        self._bytes = np.frombuffer(
            b"".join(messages.drop_null().to_pylist()), np.uint8
        )
        self._end = np.cumsum(sizes)
        self._at = self._end - sizes

    def read(self, arrow_type: pa.DataType, nullable: bool) -> pa.Array:
        """Decode the next field of every message."""
        present = self._fixed(self._exists, np.uint8) > 0 if nullable else self._exists
        if arrow_type == pa.string():
            lengths = self._varints(present)
            values = _to_binary_array(self._take(lengths), lengths)
        elif pa.types.is_integer(arrow_type):
            values = pa.array(self._varints(present))
        else:
            values = pa.array(self._fixed(present, arrow_type.to_pandas_dtype()))
        return pc.if_else(present, values.cast(arrow_type), None)

    def _varints(self, has_more: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(has_more), np.uint64)
        for shift in _VARINT_SHIFTS:
            varint_bytes = self._fixed(has_more, np.uint8)
            zigzag |= (varint_bytes & 0x7F).astype(np.uint64) << shift
            has_more = varint_bytes > 0x7F
        return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)

    def _fixed(self, present: np.ndarray, dtype: type) -> np.ndarray:
        values = np.zeros(len(present), dtype)
        values[present] = self._take(present * values.itemsize).view(dtype)
        return values

    def _take(self, sizes: np.ndarray) -> np.ndarray:
        self._at = self._at + sizes
        if (sizes < 0).any() or (self._at > self._end).any():
            raise ValueError("an Avro message is cut short or corrupt")
        return self._bytes[
            np.arange(sizes.sum()) + np.repeat(self._at - np.cumsum(sizes), sizes)
        ]


def _to_binary_array(content: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

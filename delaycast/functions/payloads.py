"""Strict parsing of JSON objects.

Spark's JSON functions are lenient: they coerce numbers to strings, accept single quotes and
ignore trailing content. These helpers require standard JSON in messages and delivered files.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    explode_outer,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from delaycast.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_VARIANT_TO_JSON_TYPE = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_json_object(text: ColumnOrName, field_names: Sequence[str] = ()) -> Column:
    """Return a generator expression yielding one struct per row, with the fields as variants.

    The struct is null unless the text is exactly one complete JSON object. Names are
    case-sensitive, other fields are ignored and duplicate keys take the last value.

    The text is parsed as the first element of an array, followed by a sentinel holding the text's
    hash. The sentinel parses correctly only if the text is complete and has no trailing content.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    fields_ddl = ", ".join(
        [*(f"`{name}`: variant" for name in field_names), f"{_SENTINEL_FIELD}: bigint"]
    )
    parsed = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def extract_if_valid(elements: Column) -> Column:
        return when(get(elements, 1)[_SENTINEL_FIELD] == checksum, get(elements, 0))

    return explode_outer(transform(array(parsed), extract_if_valid))


def json_type(value: Column) -> Column:
    """Return the JSON type: string, number, boolean, array, object or null (also if missing)."""
    # Use a map lookup: chained conditions would recompute the variant's schema in each branch.
    variant_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    type_map = create_map(
        *(lit(part) for entry in _VARIANT_TO_JSON_TYPE.items() for part in entry)
    )
    return coalesce(try_element_at(type_map, variant_type), lit("number"))


def json_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return the variant as a double if it is an unquoted JSON number, else null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )

"""Helpers for building test tables and comparing results with SQL in DuckDB."""

import inspect
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from delaycast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def append_table_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table, with an increasing mtime so streams read files in order."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:04d}.parquet"
    pq.write_table(arrow_table(table_name, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def read_deduplicated_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows, deduplicated on its first column."""
    return list(
        {
            next(iter(row.values())): row
            for row in read_table_rows(data_dir, table_name)
        }.values()
    )


def is_finite(*values: float | None) -> bool:
    """Return whether all values are non-null and finite."""
    return all(value is not None and math.isfinite(value) for value in values)


def delay_bucket(minutes: float) -> int:
    """Return the class label (0-3) for a delay in minutes."""
    return 0 if minutes < -15 else 1 if minutes < 0 else 2 if minutes < 30 else 3


def usable_flight_rows(data_dir: str) -> list[dict]:
    """Return flights valid for training, sorted by id, with ``bucket`` and numeric ``features``."""
    valid_rows = []
    for row in read_deduplicated_rows(data_dir, "flights"):
        day = row["flight_date"]
        if None in (day, row["carrier"], row["origin"], row["dest"]):
            continue
        if is_finite(row["dep_delay"], row["arr_delay"], row["distance"]):
            date_features = [day.day, day.isoweekday() % 7 + 1, day.timetuple().tm_yday]
            features = [row["dep_delay"], row["distance"], *date_features]
            valid_rows.append(
                {**row, "bucket": delay_bucket(row["arr_delay"]), "features": features}
            )
    return sorted(valid_rows, key=lambda row: row["flight_id"])


def latest_ratings(data_dir: str) -> dict[tuple[int, str], float]:
    """Return the latest finite rating for each (user, airport) pair."""
    reviews = read_table_rows(data_dir, "reviews")
    reviews.sort(key=lambda row: (row["rated_at"] or datetime.min, row["review_id"]))
    return {
        (row["user_id"], row["airport"]): row["rating"]
        for row in reviews
        if None not in (row["user_id"], row["airport"]) and is_finite(row["rating"])
    }


def group_rows(rows: Iterable[Mapping], *key_cols: str) -> dict:
    """Group rows into lists, keyed by a single column's value or a tuple for multiple columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_cols)(row)].append(row)
    return dict(groups)


def column(rows: Iterable[Mapping], name: str) -> np.ndarray:
    """Extract a column as a NumPy array."""
    return np.array([row[name] for row in rows])


def approx_values(values: Iterable, **tolerance: float) -> tuple:
    """Wrap floats in ``pytest.approx``, leaving other values to be compared exactly."""
    return tuple(
        pytest.approx(v, **tolerance) if isinstance(v, float) else v for v in values
    )


def sql_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a statement in DuckDB against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles match to about nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sort_cols = sorted(
        actual.column_names, key=lambda name: "double" in str(actual[name].type)
    )

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [_sort_key(row[name]) for name in sort_cols],
        )

    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _agree(got[name], wanted[name]) for name in sort_cols
        ), f"{got} != {wanted}"


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that the result matches the query's reference SQL run against ``data_dir``."""
    assert_same_rows(result_df, run_sql(sql_path(query).read_text(), data_dir))


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (value is None, 0)
    return (2, value)


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_agree, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted

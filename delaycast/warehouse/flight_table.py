"""Month-partitioned catalog table of flights that supports upserting corrections."""

import hashlib
import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from delaycast.operators.joins import lookup_join
from delaycast.plans.lineage import materialize
from delaycast.plans.storage import CommitLog, list_folder, qualify_path, unique_name
from delaycast.reporting import report
from delaycast.sources.tables import SCHEMAS
from delaycast.warehouse.corrections import (
    CORRECTABLE_FIELDS,
    latest_corrections,
    prefilter_corrected_flights,
)


class FlightTable:
    """A table with one row per flight that tracks each field's latest correction in ``applied``.

    Tracking applied corrections makes merges idempotent and independent of delivery order.

    A merge writes the affected month partitions to a new directory, records all partition
    locations in a single commit log entry, and only then updates the catalog. Commits are atomic:
    a failure leaves either the old or the new snapshot, even when flights move between
    partitions, and no file is ever overwritten.

    Each snapshot is a separate partitioned table in the catalog. ``name`` is a view that switches
    atomically to the next snapshot, so SQL readers never see duplicate or missing flights.
    """

    def __init__(self, spark: SparkSession, name: str, base_dir: str):
        self._spark = spark
        self._name = name
        self._folder = qualify_path(spark, base_dir)
        self._journal = CommitLog(spark, f"{base_dir}/_months")

    def exists(self) -> bool:
        """Return whether the directory contains a committed table."""
        return self._journal.latest() is not None

    def create(self, flights: DataFrame) -> None:
        """Create or replace the table from flight reports."""
        initial_df = flights.distinct().withColumns(
            {"applied": lit(None).cast(_applied_type()), "change_kind": lit("kept")}
        )
        self._commit(initial_df, kept={})

    def merge(self, updates: DataFrame) -> Collection[str]:
        """Upsert corrections by ``flight_id`` and return the rewritten month partitions."""
        current_df = self.read()
        latest_df = materialize(latest_corrections(updates))
        applied = struct(
            *(
                greatest(f"applied.{name}", f"latest.{name}").alias(name)
                for name in CORRECTABLE_FIELDS
            )
        )
        merged_values = {
            name: coalesce(f"applied.{name}.value", name) for name in CORRECTABLE_FIELDS
        }
        change_kind = when(
            col("change_kind").isin("kept", "patched"), "patched"
        ).otherwise("inserted")
        changed_df = materialize(
            prefilter_corrected_flights(current_df, latest_df)
            .join(latest_df, "flight_id", "right")
            .filter(~applied.eqNullSafe(col("applied")))
            .withColumn("applied", applied)
            .withColumns({**merged_values, "change_kind": change_kind})
            .drop("latest")
        )
        old_months, new_months = changed_df.agg(
            collect_set("month"), collect_set(_month_partition())
        ).first()
        affected_months = sorted({*old_months, *new_months})
        if affected_months:
            affected_df = current_df.filter(col("month").isin(affected_months))
            unchanged_df = lookup_join(
                affected_df,
                changed_df.select("flight_id"),
                "flight_id",
                how="left_anti",
            )
            unaffected_partitions = {
                m: generation
                for m, generation in self._journal.latest().items()
                if m not in affected_months
            }
            self._commit(unchanged_df.unionByName(changed_df), unaffected_partitions)
        report("merge_corrections", table=self._name, rewritten_months=affected_months)
        return affected_months

    def read(self) -> DataFrame:
        """Register the latest snapshot in the session catalog and return it."""
        generation_by_month = self._journal.latest()
        if generation_by_month is None:
            raise FileNotFoundError(f"no flight table in {self._folder}")
        self._register(generation_by_month)
        return self._spark.table(self._name)

    def _commit(self, df: DataFrame, kept: dict[str, str]) -> None:
        generation = unique_name("generation")
        path = f"{self._folder}/{generation}"
        partitioned_df = df.withColumn("month", _month_partition()).hint(
            "rebalance", "month"
        )
        partitioned_df.write.partitionBy("month").parquet(path)
        partition_dirs = [
            name for name in list_folder(self._spark, path) if name.startswith("month=")
        ]
        generation_by_month = kept | {
            name.removeprefix("month="): generation for name in partition_dirs
        }
        self._journal.append(generation_by_month)
        self._register(generation_by_month)

    def _register(self, generation_by_month: dict[str, str]) -> None:
        run_sql, view = self._spark.sql, self._name
        snapshot_json = json.dumps([self._folder, generation_by_month], sort_keys=True)
        table = f"{view}_{hashlib.sha256(snapshot_json.encode()).hexdigest()[:16]}"
        view_exists = self._spark.catalog.tableExists(view)
        if (
            view_exists
            and dict(run_sql(f"SHOW TBLPROPERTIES {view}").collect()).get("state")
            == table
        ):
            return
        run_sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS['flights']}, applied {_applied_type()},"
            " change_kind string, month string) USING parquet PARTITIONED BY (month)"
            f" LOCATION {_sql_string_literal(self._folder)}"
        )
        partition_specs = [
            f"PARTITION (month = '{month}') LOCATION "
            + _sql_string_literal(f"{self._folder}/{generation}/month={month}")
            for month, generation in generation_by_month.items()
        ]
        if partition_specs:
            run_sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        run_sql(
            f"{'ALTER' if view_exists else 'CREATE'} VIEW {view} AS SELECT * FROM {table}"
        )
        run_sql(
            f"ALTER VIEW {view} SET TBLPROPERTIES (state = {_sql_string_literal(table)})"
        )


def _month_partition() -> Column:
    return coalesce(trunc("flight_date", "month").cast("string"), lit("undated"))


def _applied_type() -> str:
    field_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS["flights"])
    }
    ordering_ddl = "issued_at: timestamp_ntz, update_id: bigint"
    fields = (
        f"{name}: struct<{ordering_ddl}, value: {field_types[name].simpleString()}>"
        for name in CORRECTABLE_FIELDS
    )
    return f"struct<{', '.join(fields)}>"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

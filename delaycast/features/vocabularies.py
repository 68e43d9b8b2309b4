"""Categorical vocabularies stored as a table, for export and for high-cardinality columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, format_string, lit, raise_error

from delaycast.operators.joins import LookupTable
from delaycast.operators.ordering import count_before, scan_in_order
from delaycast.sources.published import publish_table, read_published

UNSEEN_POLICIES = ("error", "skip", "keep")


@dataclass(frozen=True)
class Vocabularies:
    """Zero-based label indexes per field, by descending frequency and then code point order."""

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, fields: Sequence[str]) -> "Vocabularies":
        """Build the vocabularies, counting the non-null labels of all fields in one pass."""
        labels = df.unpivot([], list(fields), "field", "label").filter(
            "label IS NOT NULL"
        )
        counts = labels.groupBy("field", "label").agg(count("*").alias("flights"))
        ranked = scan_in_order(
            counts.withColumn("rarity", -col("flights")),
            ["field"],
            ["rarity", "label"],
            position=count_before(),
        )
        index = col("position").cast("int").alias("label_index")
        return cls(ranked.select("field", "label", index, "flights"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabularies":
        """Load previously saved vocabularies."""
        return cls(read_published(spark, path))

    def save(self, path: str) -> "Vocabularies":
        """Publish the table and return vocabularies backed by the written copy."""
        return Vocabularies(publish_table(self.table, path))

    def encode(
        self, df: DataFrame, fields: Sequence[str], unseen: str = "error"
    ) -> DataFrame:
        """Add a ``<field>_index`` column for each field.

        ``unseen`` controls how unknown or null labels are handled: fail the job (``error``), drop
        the row (``skip``) or assign the field's highest index plus one (``keep``).
        """
        if unseen not in UNSEEN_POLICIES:
            raise ValueError(f"unseen must be one of {UNSEEN_POLICIES}, not {unseen!r}")
        index_lookup = LookupTable(self.table.drop("flights"), "field", "label")
        vocab_sizes = (
            dict(self.table.groupBy("field").count().collect())
            if unseen == "keep"
            else {}
        )
        for field in fields:
            index_col = f"{field}_index"
            df = index_lookup.attach(
                df.withColumn("_field", lit(field)),
                "inner" if unseen == "skip" else "left",
                field="_field",
                label=field,
                label_index=index_col,
            )
            unseen_error = raise_error(format_string(f"unseen {field}: %s", field))
            fallback = (
                lit(vocab_sizes.get(field, 0)) if unseen == "keep" else unseen_error
            )
            df = df.withColumn(index_col, coalesce(index_col, fallback))
        return df.drop("_field")

    def decode(
        self, df: DataFrame, field: str, index_col: str, label_col: str
    ) -> DataFrame:
        """Map ``index_col`` to the field's labels in ``label_col``; unknown indexes give null."""
        labels = self.table.filter(col("field") == field).select("label_index", "label")
        return LookupTable(labels, "label_index").attach(
            df, label_index=index_col, label=label_col
        )

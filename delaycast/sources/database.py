"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from delaycast.plans.storage import is_local

URL_SETTING = "spark.delaycast.jdbc.url"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options``, e.g. ``user``, are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.delaycast.jdbc.url``.

        If it is unset, a local session falls back to an embedded in-memory Derby database that is
        visible only to its own process. On a cluster the setting is required.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that the executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls("jdbc:derby:memory:delaycast;create=true")

    def replace_table(self, df: DataFrame, table: str, **options: str) -> None:
        """Overwrite a table using a bounded number of connections."""
        writer = df.write.format("jdbc").options(**self._options(table), **options)
        writer.mode("overwrite").save()

    def read_in_ranges(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        lower_bound: object,
        upper_bound: object,
    ) -> DataFrame:
        """Read a full table in parallel. Bounds set the partition stride and do not filter rows."""
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
        return (
            spark.read.format("jdbc")
            .options(**self._options(table), **partition_options)
            .load()
        )

    def _options(self, table: str) -> dict[str, object]:
        defaults = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table}

"""Route distance lookup table used to enrich prediction requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from delaycast.flights import ROUTE_COLUMNS
from delaycast.functions.columns import all_not_null
from delaycast.functions.numbers import is_finite
from delaycast.reporting import report
from delaycast.sources.published import publish_table


def deduplicate_distances(listed_distances: DataFrame) -> DataFrame:
    """Keep the minimum valid distance per directed route to prevent join fan-out."""
    grouped_by_route = listed_distances.filter(_is_valid_distance()).groupBy(
        *ROUTE_COLUMNS
    )
    return grouped_by_route.agg(
        F.min("distance").alias("distance"), count("*").alias("source_rows")
    )


def import_distances(listed_distances: DataFrame, output_dir: str) -> DataFrame:
    """Publish the valid distances as a lookup table in ``output_dir`` and return the table."""
    table = publish_table(
        deduplicate_distances(listed_distances).sortWithinPartitions(*ROUTE_COLUMNS),
        output_dir,
    )
    total_count, valid_count = listed_distances.agg(
        count("*"), count_if(_is_valid_distance())
    ).first()
    report(
        "import_distances",
        valid_rows=valid_count,
        invalid_rows=total_count - valid_count,
    )
    return table


def _is_valid_distance() -> Column:
    return all_not_null(*ROUTE_COLUMNS) & is_finite("distance")

"""Graph job entry points that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delaycast.graph import neighbourhoods, paths, ranking
from delaycast.graph.communities import power_iteration_communities
from delaycast.graph.components import connected_components
from delaycast.plans.storage import new_folder
from delaycast.sources.tables import read_table


def follower_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank with ten iterations."""
    return _rename_id_to_user_id(
        ranking.pagerank(read_table(spark, data_dir, "followers"))
    )


def named_subgraph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence on the subgraph of named accounts."""
    travelers = read_table(spark, data_dir, "travelers")
    return ranking.rank_named_accounts(
        read_table(spark, data_dir, "followers"), travelers
    )


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each traveler in the graph with the smallest id in their connected component."""
    components = _rename_id_to_user_id(
        connected_components(read_table(spark, data_dir, "followers"))
    )
    return _read_handles(spark, data_dir).join(components, "user_id")


def follower_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each account belongs to."""
    counts = _rename_id_to_user_id(
        neighbourhoods.triangle_counts(read_table(spark, data_dir, "followers"))
    )
    return _read_handles(spark, data_dir).join(counts, "user_id", "right")


def follower_shortest_paths(
    spark: SparkSession, data_dir: str, source: int = 42
) -> DataFrame:
    """Compute the weighted shortest-path distance from ``source`` to every account."""
    return _rename_id_to_user_id(
        paths.shortest_paths(read_table(spark, data_dir, "followers"), source)
    )


def follower_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a community, 0 to 9, in the weighted follower graph."""
    return _rename_id_to_user_id(
        power_iteration_communities(read_table(spark, data_dir, "followers"))
    )


def older_follower_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean age of each account's older followers as of 2025-01-01."""
    followers = read_table(spark, data_dir, "followers")
    travelers = read_table(spark, data_dir, "travelers")
    return neighbourhoods.older_followers(followers, travelers, on=date(2025, 1, 1))


def follower_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the degree histogram, including isolated accounts, as TSV and read it back."""
    accounts = read_table(spark, data_dir, "travelers").selectExpr("user_id AS id")
    histogram = neighbourhoods.degree_histogram(
        read_table(spark, data_dir, "followers"), accounts
    )
    output_dir = new_folder(spark, "degrees")
    histogram.write.csv(output_dir, sep="\t")
    return spark.read.csv(output_dir, histogram.schema, sep="\t")


def carrier_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport pairs that each carrier connects, with any number of stops."""
    legs = read_table(spark, data_dir, "flights").selectExpr(
        "carrier", "origin src", "dest dst"
    )
    return paths.transitive_closure(legs, ["carrier"]).toDF("carrier", "origin", "dest")


def _rename_id_to_user_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "user_id")


def _read_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "travelers").select("user_id", "handle")

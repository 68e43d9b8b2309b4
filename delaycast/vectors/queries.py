"""Vector jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from delaycast.evaluation.clustering import silhouette_scores
from delaycast.flights import NUMERIC_FEATURES, get_usable_flights
from delaycast.plans.lineage import materialize_with_metrics
from delaycast.plans.storage import new_folder
from delaycast.reporting import report
from delaycast.reviews import get_latest_ratings
from delaycast.sources.tables import read_table
from delaycast.vectors import factorizations
from delaycast.vectors.collection import VectorCollection
from delaycast.vectors.cosines import ColumnCosines
from delaycast.vectors.neighbours import nearest_neighbours
from delaycast.vectors.transforms import is_valid, transform_slots

EMBEDDING_WIDTH = 64


def embedding_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, position-weighted and DCT values for each embedding dimension."""
    invalid = read_table(spark, data_dir, "embeddings").filter(
        ~is_valid("embedding", EMBEDDING_WIDTH)
    )
    report("embedding_transforms", invalid_vectors=invalid.count())
    return _rename_id_to_vec_id(
        transform_slots(_read_valid_embeddings(spark, data_dir), range(EMBEDDING_WIDTH))
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two approximate nearest neighbours of each embedding."""
    nearest = nearest_neighbours(
        _read_valid_embeddings(spark, data_dir), EMBEDDING_WIDTH, k=2
    )
    return nearest.toDF("vec_id", "place", "neighbor_id", "distance")


def embedding_index_search(
    spark: SparkSession, data_dir: str, query_label: int = 0
) -> DataFrame:
    """Find the two nearest neighbours of each ``query_label`` embedding in an index of the rest."""
    vectors = _read_valid_embeddings(spark, data_dir)
    is_query = col("label").eqNullSafe(query_label)
    folder = new_folder(spark, "vector_collection")
    collection = VectorCollection.build(
        vectors.filter(~is_query), EMBEDDING_WIDTH, folder
    )
    nearest = collection.nearest(vectors.filter(is_query), k=2)
    return nearest.toDF("vec_id", "place", "neighbor_id", "distance")


def embedding_gram_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix, covariance matrix and triangular QR factor of the embeddings."""
    vectors = _rename_id_to_vec_id(
        _read_valid_embeddings(spark, data_dir).drop("label")
    )
    return factorizations.gram_factors(
        vectors, EMBEDDING_WIDTH, new_folder(spark, "q_factor")
    )


def embedding_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five singular values and left singular vectors of the embeddings."""
    vectors = _read_valid_embeddings(spark, data_dir)
    folder = new_folder(spark, "singular_vectors")
    return _rename_id_to_vec_id(
        factorizations.leading_singular_vectors(vectors, EMBEDDING_WIDTH, 5, folder)
    )


def embedding_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each labelled embedding, using its label as the cluster."""
    labelled = _read_valid_embeddings(spark, data_dir).filter("label IS NOT NULL")
    scores, metrics = materialize_with_metrics(
        silhouette_scores(labelled), mean_silhouette=avg("silhouette")
    )
    report("embedding_silhouette", **metrics)
    return _rename_id_to_vec_id(scores)


def flight_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each usable flight's numeric features onto the top three principal components."""
    flights = get_usable_flights(read_table(spark, data_dir, "flights"))
    folder = new_folder(spark, "components")
    projected = factorizations.principal_components(
        flights, list(NUMERIC_FEATURES), 3, folder
    )
    return projected.select("flight_id", "pc1", "pc2", "pc3")


def airport_rating_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and sampled cosine similarity of ratings for each pair of airports."""
    ratings = get_latest_ratings(read_table(spark, data_dir, "reviews"))
    cosines = ColumnCosines(ratings.toDF("row", "column", "value"))
    estimates = cosines.sampled().withColumnRenamed("cosine", "estimate")
    pairs, metrics = materialize_with_metrics(
        cosines.exact().join(estimates, ["a", "b"], "left").fillna({"estimate": 0.0}),
        mean_absolute_error=expr("avg(abs(cosine - estimate))"),
    )
    report("airport_rating_similarity", **metrics)
    return pairs.toDF("airport_a", "airport_b", "cosine", "estimate")


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = read_table(spark, data_dir, "embeddings").filter(
        is_valid("embedding", EMBEDDING_WIDTH)
    )
    return valid.selectExpr(
        "vec_id AS id", "cast(embedding AS array<double>) AS vector", "label"
    )


def _rename_id_to_vec_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "vec_id")

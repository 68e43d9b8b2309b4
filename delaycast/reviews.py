"""Shared definitions of review text, likes and users' airport ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from delaycast.functions.columns import ColumnOrName, all_not_null
from delaycast.functions.numbers import finite_or_null, is_finite

LIKED_RATING_THRESHOLD = 2.5


def is_liked() -> Column:
    """Return whether a review is positive, or null if it has no finite rating."""
    return finite_or_null("rating") > LIKED_RATING_THRESHOLD


def get_review_texts(reviews: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return ``id``, ``text`` and any extra columns, deduplicated by review ID.

    The result is partitioned by ID, so regrouping a review's tokens needs no shuffle.
    """
    texts = reviews.select(
        col("review_id").alias("id"), col("body").alias("text"), *extra_cols
    )
    return texts.dropDuplicates(["id"])


def get_latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest finite rating per user and airport, treating null timestamps as oldest."""
    valid_reviews = reviews.filter(
        all_not_null("user_id", "airport") & is_finite("rating")
    )
    latest_rating = max_by("rating", struct("rated_at", "review_id"))
    return valid_reviews.groupBy("user_id", "airport").agg(
        latest_rating.alias("rating")
    )

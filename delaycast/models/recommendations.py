"""Airport recommendations by matrix factorization of users' ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count_if, isnull, sort_array, struct

from delaycast.models.factorization import FactorizationConfig, Factors
from delaycast.operators.sampling import is_sampled
from delaycast.plans.execution import run_concurrently
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.reporting import report
from delaycast.sources.published import publish_table
from delaycast.vectors.products import top_k_dot_products

_COLUMN_NAMES = {"user": "user_id", "item": "airport"}


def recommend_airports(
    ratings: DataFrame,
    output_dir: str,
    top_k: int = 10,
    method: FactorizationConfig = FactorizationConfig(),
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Return rated or recommended user-airport pairs with ``rating``, ``score`` and ``place``.

    ``ratings`` must have one row per ``user_id`` and ``airport``. The user and item factors and
    each airport's top users are published to ``output_dir``. A second model is fitted with a
    fraction of the ratings held out, and its holdout RMSE is reported.
    """
    spark = ratings.sparkSession
    ratings = materialize(
        ratings.select(*_COLUMN_NAMES.values(), "rating").toDF(*_COLUMN_NAMES, "rating")
    )

    def evaluate_holdout() -> None:
        is_holdout = is_sampled(holdout_fraction, method.seed, "user", "item")
        scored_df = method.fit(ratings.filter(~is_holdout)).score(
            ratings.filter(is_holdout)
        )
        rmse = scored_df.selectExpr("sqrt(avg(pow(score - rating, 2)))").first()[0]
        report("recommend_airports", held_out_rmse=rmse)

    factors, _ = run_concurrently(spark, lambda: method.fit(ratings), evaluate_holdout)

    def get_top_matches(group_col: str) -> DataFrame:
        matches = top_k_dot_products(
            factors.users.table, factors.items.table, top_k, group_col
        )
        return matches.toDF("user", "item", "score", "place")

    recommendations, *_ = run_concurrently(
        spark,
        lambda: get_top_matches("id").drop("score"),
        lambda: publish_table(
            get_top_matches("entry").withColumnsRenamed(_COLUMN_NAMES),
            f"{output_dir}/best_users",
        ),
        lambda: factors.save(f"{output_dir}/factors"),
    )
    scored_df = factors.score(
        ratings.join(recommendations, list(_COLUMN_NAMES), "full")
    )
    return scored_df.select(
        *_COLUMN_NAMES, "rating", "score", "place"
    ).withColumnsRenamed(_COLUMN_NAMES)


def serve_recommendations(
    model_dir: str,
    ids_df: DataFrame,
    output_dir: str,
    top_k: int = 10,
    for_items: bool = False,
) -> DataFrame:
    """Publish each requested ``id`` with its ``vector``, top items (``best``) and their ``scores``.

    Only the saved factors are used. With ``for_items``, ``ids_df`` holds item ids and the top users
    are returned for each. Ids are deduplicated, and those without factors are counted in the report
    and skipped.
    """
    factors = Factors.load(ids_df.sparkSession, model_dir)
    query_factors, candidate_factors = (
        (factors.items, factors.users) if for_items else (factors.users, factors.items)
    )
    query_df, metrics = materialize_with_metrics(
        query_factors.attach(ids_df.toDF("id").distinct()),
        without_factors=count_if(isnull("vector")),
    )
    report("serve_recommendations", **metrics)
    query_df = query_df.filter("vector IS NOT NULL")
    ranked = sort_array(collect_list(struct("place", "entry", "product")))
    top_matches = top_k_dot_products(query_df, candidate_factors.table, top_k).groupBy(
        "id"
    )
    top_matches = top_matches.agg(
        ranked.entry.alias("best"), ranked.product.alias("scores")
    )
    return publish_table(query_df.join(top_matches, "id"), output_dir)

"""Frequent itemset and association rule mining."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
)

from delaycast.functions.numbers import ceil_fraction, min_count_for_fraction
from delaycast.operators.joins import LookupTable, lookup_join
from delaycast.operators.reshaping import union_all
from delaycast.plans.lineage import materialize, materialize_with_count


def itemsets_and_rules(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float = 0.3,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Run :func:`mine_rules` and format ``items`` as a space-separated ``itemset`` string."""
    mined_df = mine_rules(df, basket_col, item_col, min_support, min_confidence)
    return mined_df.select(
        array_join("items", " ").alias("itemset"), *mined_df.drop("items").columns
    )


def suggest_items(
    df: DataFrame, basket_col: str, item_col: str, mined_df: DataFrame
) -> DataFrame:
    """Suggest new items for each basket, with the count and maximum confidence of matching rules.

    A basket with no suggestions gets one row with a null item. Each rule is evaluated only on
    baskets containing its first antecedent item, and baskets are pruned to items used in a rule.
    """
    rules = mined_df.dropna(subset="consequent").select(
        "items", "consequent", "confidence"
    )
    rules = materialize(rules)
    rule_items = rules.select(
        explode(array_append("items", col("consequent"))).alias(item_col)
    )
    basket_items = materialize(df.select(basket_col, item_col).dropna().distinct())
    relevant_items = lookup_join(
        basket_items, rule_items.distinct(), item_col, how="left_semi"
    )
    pruned_baskets = relevant_items.groupBy(basket_col).agg(
        collect_list(item_col).alias("held")
    )
    keyed_rules = rules.withColumn("first", col("items")[0])
    candidates = lookup_join(
        pruned_baskets.withColumn("first", explode("held")),
        keyed_rules,
        "first",
        how="inner",
    )
    antecedent_matches = candidates.filter("size(array_except(items, held)) = 0")
    applicable_rules = antecedent_matches.filter("NOT array_contains(held, consequent)")
    suggestions = applicable_rules.groupBy(
        basket_col, col("consequent").alias(item_col)
    ).agg(count("*").alias("rule_count"), F.max("confidence").alias("confidence"))
    basket_ids = basket_items.select(basket_col).distinct()
    return basket_ids.join(suggestions, basket_col, "left").fillna({"rule_count": 0})


def mine_rules(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float = 0.3,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine frequent itemsets and association rules from each basket's distinct items.

    A rule has an antecedent (``items``) and a single ``consequent``, and meets ``min_confidence``.
    Rows with a null consequent are the itemsets themselves. Infrequent items are dropped before
    aggregation, so even the largest basket is bounded by mean basket size / ``min_support``.
    """
    basket_items = materialize(df.select(basket_col, item_col).dropna().distinct())
    basket_count = max(basket_items.select(basket_col).distinct().count(), 1)
    min_count = min_count_for_fraction(min_support, basket_count)
    frequent_items = (
        basket_items.groupBy(item_col)
        .count()
        .filter(col("count") >= min_count)
        .select(item_col)
    )
    by_basket = lookup_join(
        basket_items, frequent_items, item_col, how="left_semi"
    ).groupBy(basket_col)
    baskets, nonempty_count = materialize_with_count(
        by_basket.agg(collect_list(item_col).alias("items"))
    )
    # Subtract 0.5 so floating-point rounding cannot shift the minimum support count.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(nonempty_count, min_count))
        .fit(baskets)
        .freqItemsets
    )
    itemset_lookup = LookupTable(
        itemsets.selectExpr("sort_array(items) AS items", "freq AS baskets"), "items"
    )

    candidates = itemset_lookup.table.withColumn(
        "consequent", explode("items")
    ).withColumns(
        {
            "items": array_remove("items", col("consequent")),
            "alone": array("consequent"),
        }
    )
    with_antecedent_counts = itemset_lookup.attach(candidates, baskets="with_set")
    rules = (
        itemset_lookup.attach(
            with_antecedent_counts, items="alone", baskets="with_consequent"
        )
        .filter(col("baskets") >= ceil_fraction("with_set", min_confidence))
        .withColumn("confidence", expr("baskets / with_set"))
        .withColumn("lift", col("confidence") / (col("with_consequent") / basket_count))
    )
    return union_all([itemset_lookup.table, rules]).select(
        "items",
        "consequent",
        "baskets",
        (col("baskets") / basket_count).alias("support"),
        "confidence",
        "lift",
    )

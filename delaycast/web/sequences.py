"""Frequent sequential pattern mining without collecting a whole sequence into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    struct,
)

from delaycast.functions.numbers import min_count_for_fraction
from delaycast.operators.joins import LookupTable, lookup_join
from delaycast.operators.reshaping import union_all
from delaycast.plans.lineage import materialize, materialize_with_count


def frequent_sequences(
    df: DataFrame,
    sequence_id_col: str,
    time_col: str,
    item_col: str,
    min_support: float = 0.5,
    max_items: int = 5,
) -> DataFrame:
    """Return each ``pattern`` that meets ``min_support``, with its support count in ``histories``.

    A sequence has one step per distinct timestamp: the set of items at that time. A pattern is a
    list of itemsets that are subsets of distinct steps in the same order, formatted as ``a b > c``.

    Patterns grow one itemset at a time, as in PrefixSpan (Pei et al., 2001). Only the earliest
    end time is stored per sequence and pattern. These end times are joined to the steps in their
    existing partitions, so a very long sequence stays distributed across many tasks.
    """
    events = df.select(sequence_id_col, time_col, item_col).toDF(
        "owner", "time", "item"
    )
    events = materialize(events.dropna().distinct())
    min_count = min_count_for_fraction(
        min_support, events.select("owner").distinct().count()
    )
    itemsets, steps = _frequent_itemsets(events, min_count, max_items)

    patterns = itemsets.selectExpr(
        "step AS id", "text AS pattern", "size AS items", "histories"
    )
    first_steps = steps.selectExpr("owner", "time", "step AS id", "size AS items")
    end_times = first_steps.groupBy("owner", "id", "items").agg(
        F.min("time").alias("end")
    )
    patterns_by_level = [patterns]
    for _ in range(1, max_items):
        candidates = materialize(_extend_prefixes(end_times, steps, max_items))
        frequent_extensions = _filter_by_support(
            candidates, ["prefix", "step"], min_count
        )
        patterns, pattern_count = materialize_with_count(
            _build_patterns(frequent_extensions, patterns, itemsets)
        )
        if not pattern_count:
            break
        patterns_by_level.append(patterns)
        pattern_ids = patterns.select("prefix", "step", "id", "items")
        end_times = lookup_join(candidates, pattern_ids, "prefix", "step", how="inner")
    return union_all(
        level_df.select("pattern", "histories") for level_df in patterns_by_level
    )


def _extend_prefixes(
    end_times: DataFrame, steps: DataFrame, max_items: int
) -> DataFrame:
    """Extend each ``prefix`` by each later ``step``, keeping the earliest ``end`` per sequence."""
    # One array per sequence, bounded by the number of frequent patterns of this length.
    prefix_ends = collect_list(struct("id", "items", "end")).alias("ends")
    return (
        lookup_join(
            steps, end_times.groupBy("owner").agg(prefix_ends), "owner", how="inner"
        )
        .select("owner", "time", "step", "size", inline("ends"))
        .filter(expr("time > end") & (expr("items + size") <= max_items))
        .groupBy("owner", col("id").alias("prefix"), "step")
        .agg(F.min("time").alias("end"))
    )


def _build_patterns(
    extensions: DataFrame, prefixes: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Add an ID, string representation and item count to each extended pattern."""
    return (
        extensions.join(
            prefixes.selectExpr("id AS prefix", "pattern", "items"), "prefix"
        )
        .join(itemsets.drop("histories"), "step")
        .selectExpr(
            *extensions.columns,
            "monotonically_increasing_id() AS id",
            "concat(pattern, ' > ', text) AS pattern",
            "items + size AS items",
        )
    )


def _frequent_itemsets(
    events: DataFrame, min_count: int, max_items: int
) -> tuple[DataFrame, DataFrame]:
    """Return single-step itemsets found in at least ``min_count`` sequences, and their occurrences."""
    candidates = events.selectExpr("owner", "time", "array(item) AS members")
    itemsets, occurrences = [], []
    for _ in range(max_items):
        sequence_itemsets = candidates.select("owner", "members").distinct()
        frequent_df, itemset_count = materialize_with_count(
            _filter_by_support(sequence_itemsets, ["members"], min_count)
        )
        if itemsets and not itemset_count:
            break
        itemsets.append(frequent_df)
        occurrences.append(
            materialize(
                lookup_join(candidates, frequent_df, "members", how="left_semi")
            )
        )
        # Extend only with frequent items, which bounds this join even for steps with many items.
        frequent_items = occurrences[0].selectExpr(
            "owner", "time", "members[0] AS item"
        )
        candidates = (
            frequent_items.join(occurrences[-1], ["owner", "time"])
            .filter("item > element_at(members, -1)")
            .selectExpr("owner", "time", "array_append(members, item) AS members")
        )
    metadata_cols = {
        "step": monotonically_increasing_id(),
        "size": size("members"),
        "text": array_join("members", " "),
    }
    itemset_lookup = LookupTable(
        union_all(itemsets).withColumns(metadata_cols), "members"
    )
    steps = itemset_lookup.attach(union_all(occurrences)).select(
        "owner", "time", "step", "size"
    )
    return itemset_lookup.table.drop("members"), materialize(steps)


def _filter_by_support(df: DataFrame, key_cols: list[str], min_count: int) -> DataFrame:
    support_counts = df.groupBy(*key_cols).agg(count("*").alias("histories"))
    return support_counts.filter(col("histories") >= min_count)

"""Website batch jobs over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from delaycast.plans.sizing import spread
from delaycast.plans.storage import new_folder
from delaycast.sources.published import publish_table
from delaycast.sources.tables import read_table
from delaycast.web import logs
from delaycast.web.accounts import clean_names
from delaycast.web.itemsets import itemsets_and_rules, mine_rules, suggest_items
from delaycast.web.sequences import frequent_sequences


def access_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits and bytes by IP address, user and request."""
    return logs.request_totals(_read_log_lines(spark, data_dir))


def subnet_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct addresses per /20 subnet and UTC hour."""
    return logs.subnet_traffic(_read_log_lines(spark, data_dir))


def traveler_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's normalized name and the features used for record matching."""
    return clean_names(spread(read_table(spark, data_dir, "travelers")))


def page_itemset_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine page itemsets and association rules at minimum 30% user support and 80% confidence."""
    return itemsets_and_rules(
        read_table(spark, data_dir, "page_views"), "user_id", "url"
    )


def page_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and publish association rules, then use them to suggest unvisited pages to each user."""
    page_views = read_table(spark, data_dir, "page_views")
    rules = publish_table(
        mine_rules(page_views, "user_id", "url"), new_folder(spark, "page_rules")
    )
    return suggest_items(page_views, "user_id", "url", rules)


def page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns of up to five pages followed by at least half of all users."""
    page_views = read_table(spark, data_dir, "page_views")
    patterns = frequent_sequences(page_views, "user_id", "viewed_at", "url")
    return patterns.toDF("page_pattern", "user_count")


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "access_log").select("line"))

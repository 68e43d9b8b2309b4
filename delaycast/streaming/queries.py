"""Queries that run the streaming jobs over a data folder until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from delaycast.plans.execution import run_concurrently
from delaycast.plans.storage import new_folder
from delaycast.sources.tables import read_table, stream_table
from delaycast.streaming import sessions, traffic, words
from delaycast.streaming.experiments import layout_test, build_layout_monitor_job
from delaycast.streaming.learners import OnlineKMeans, OnlineRegression
from delaycast.streaming.monthly import MonthlyTraining
from delaycast.streaming.retries import first_sightings
from delaycast.streaming.scoring import build_online_scoring_job

WARM_UP_UNTIL = datetime(2024, 2, 29, 23, 5)


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over reviews, with 'hello' and 'world' initialized to 1."""
    reviews = stream_table(spark, data_dir, "reviews")
    folder = new_folder(spark, "word_totals")
    return words.build_running_word_count_job(
        reviews, "body", folder, {"hello": 1, "world": 1}
    ).drain()


def stream_recoverable_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in reviews, excluding 'a', 'b' and 'c', and report how many were excluded."""
    reviews = stream_table(spark, data_dir, "reviews")
    recovery_folder = new_folder(spark, "recovery")
    output_folder = new_folder(spark, "batch_words")
    return words.build_batch_word_count_job(
        reviews, "body", ["a", "b", "c"], recovery_folder, output_folder
    ).drain()


def stream_windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in reviews over a ten-second window that slides every five seconds."""
    reviews = stream_table(spark, data_dir, "reviews")
    return words.build_windowed_word_count_job(
        reviews, "body", new_folder(spark, "window_words")
    ).drain()


def stream_sentiment_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five review words by sentiment score in each five-second window."""
    reviews = stream_table(spark, data_dir, "reviews")
    lexicon = read_table(spark, data_dir, "lexicon")
    return words.build_top_sentiment_words_job(
        reviews, "body", lexicon, new_folder(spark, "happy_words")
    ).drain()


def stream_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in one-second tumbling windows and ten-second sliding windows."""
    return traffic.page_counts(
        _stream_page_views(spark, data_dir), new_folder(spark, "page_counts")
    ).drain()


def stream_zip_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates per ZIP code in 30-second sliding windows, flagging those above 5%."""
    return traffic.error_rates(
        _stream_page_views(spark, data_dir), new_folder(spark, "error_rates")
    ).drain()


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users in 15-second sliding windows."""
    return traffic.active_users(
        _stream_page_views(spark, data_dir), new_folder(spark, "active_users")
    ).drain()


def stream_watched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page view by an account on the watch list."""
    views = _stream_page_views(spark, data_dir)
    travelers = read_table(spark, data_dir, "travelers")
    return traffic.build_watch_list_job(
        views, travelers, new_folder(spark, "sightings")
    ).drain()


def stream_log_grep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all log lines and those containing 'the' per minute, across two server groups."""
    in_first_group = xxhash64("server_name") < 0
    log_streams = [
        stream_table(spark, data_dir, "access_log").filter(server_filter)
        for server_filter in (in_first_group, ~in_first_group)
    ]
    return traffic.build_log_search_job(
        log_streams, "the", new_folder(spark, "log_matches")
    ).drain()


def stream_closed_view_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final traffic metrics for each ten-second event-time window.

    Views that are late, future-dated or missing a timestamp are written to a separate table.
    """
    views = _stream_page_views(spark, data_dir)
    folder = new_folder(spark, "view_windows")
    windows_job = traffic.closed_view_windows(views, f"{folder}/closed")
    untimely_job = traffic.build_untimely_views_job(views, f"{folder}/untimely")
    return run_concurrently(spark, windows_job.drain, untimely_job.run)[0]


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page views with a ten-second inactivity gap."""
    return sessions.gap_sessions(
        _stream_page_views(spark, data_dir), new_folder(spark, "visits")
    ).drain()


def stream_close_or_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions ended by a close event or five seconds of inactivity."""
    events = stream_table(spark, data_dir, "session_events")
    return sessions.close_or_gap_sessions(events, new_folder(spark, "sessions")).drain()


def stream_error_close_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each failed page view to its user's close events in the next ten seconds."""
    views = _stream_page_views(spark, data_dir)
    events = stream_table(spark, data_dir, "session_events")
    return sessions.errors_before_close(
        views, events, new_folder(spark, "give_ups")
    ).drain()


def stream_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prediction requests by payload."""
    messages = stream_table(spark, data_dir, "prediction_requests")
    return first_sightings(messages, new_folder(spark, "distinct_requests")).drain()


def stream_layout_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on load times for the new and old layouts at the end of each minute."""
    return layout_test(
        _stream_page_views(spark, data_dir), new_folder(spark, "layout_test")
    ).drain()


def stream_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two online k-means centroids of departure and arrival delay after each month."""
    flights = stream_table(spark, data_dir, "flights")
    return MonthlyTraining(
        flights, OnlineKMeans(), new_folder(spark, "online_centres")
    ).finish()


def stream_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of the online linear and logistic delay models after each month."""
    flights = stream_table(spark, data_dir, "flights")
    training = MonthlyTraining(
        flights, OnlineRegression(), new_folder(spark, "online_weights")
    )
    weight_columns = ["w_one", "w_dep", "w_distance"]
    return training.finish().select("model", "month_start", "flights", *weight_columns)


def stream_page_layout_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's and Student's t-tests on each page's load times in ten-minute sliding windows."""
    folder = new_folder(spark, "layout_monitor")
    return build_layout_monitor_job(
        _stream_page_views(spark, data_dir), folder, WARM_UP_UNTIL
    ).drain()


def stream_online_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight with online models trained on earlier months only."""
    flights = stream_table(spark, data_dir, "flights")
    return build_online_scoring_job(flights, new_folder(spark, "online_scores")).drain()


def _stream_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "page_views")

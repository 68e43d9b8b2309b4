"""CLI commands that run jobs against input and output paths.

CLI arguments are generated from these signatures. If a command returns a DataFrame, the CLI shows
or writes it; if it returns a streaming job, the CLI runs it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from delaycast.catalog import get_query_registry
from delaycast.graph import ranking
from delaycast.reports.punctuality import daily_mean_delays
from delaycast.reports.queries import FLIGHTS_VIEW
from delaycast.service import distances as distance_table
from delaycast.service import training
from delaycast.service.bootstrap import bootstrap_service
from delaycast.service.history import HistoryStore
from delaycast.service.predictor import build_predictor_job
from delaycast.service.replay import Quarantine
from delaycast.service.requests import build_ingestion_job
from delaycast.sources import connectors, files
from delaycast.sources.formats import read_csv_with_header
from delaycast.sources.published import read_published
from delaycast.sources.tables import (
    SCHEMAS,
    read_path_as_table,
    read_table,
    stream_path_as_table,
    stream_table,
)
from delaycast.streaming.job import StreamJob
from delaycast.streaming.words import build_batch_word_count_job
from delaycast.text.counts import count_words
from delaycast.warehouse import exchange
from delaycast.warehouse.flight_table import FlightTable
from delaycast.web.logs import request_totals


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on the tables in a data directory."""
    queries = get_query_registry()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; the command 'list' shows them all"
        )
    return queries[name](spark, data_dir)


def load_history(
    spark: SparkSession, source: str, history: str, *, table: bool = False
) -> None:
    """Load a directory tree of raw files (or a table of their lines with --table) into HISTORY."""
    lines = (
        read_path_as_table(spark, source, "flight_lines")
        if table
        else files.read_lines(spark, source)
    )
    HistoryStore(spark, history).load(lines)


def import_distances(spark: SparkSession, source: str, distances: str) -> None:
    """Import route distances into the DISTANCES lookup table used by intake and serve."""
    distance_table.import_distances(
        read_path_as_table(spark, source, "route_distances"), distances
    )


def train(spark: SparkSession, base: str) -> None:
    """Train the delay model on BASE/flights.parquet and save it in BASE/model."""
    training.train_model(read_table(spark, base, "flights"), f"{base}/model")


def score(spark: SparkSession, flights: str, model: str, folder: str) -> None:
    """Use a saved model to score flights that have not yet arrived."""
    training.score_pending(read_path_as_table(spark, flights, "flights"), model, folder)


def replay(spark: SparkSession, distances: str, model: str, folder: str) -> None:
    """Reprocess the predictor's quarantined requests in FOLDER with updated distances or model."""
    paths = (f"{folder}/{name}" for name in ("quarantine", "responses", "store"))
    Quarantine(spark, *paths).replay(model, distances)


def intake(
    spark: SparkSession, source: str, distances: str, folder: str, *, kafka: str = ""
) -> StreamJob:
    """Parse requests from SOURCE, a directory or a topic on the --kafka brokers."""
    return build_ingestion_job(
        _read_request_stream(spark, source, kafka),
        read_published(spark, distances),
        folder,
    )


def serve(
    spark: SparkSession,
    source: str,
    distances: str,
    model: str,
    folder: str,
    *,
    responses: str = "",
    store: str = "",
    kafka: str = "",
    response_topic: str = "",
    mongodb: str = "",
) -> StreamJob:
    """Serve prediction requests from SOURCE, a directory or a topic on the --kafka brokers."""
    if response_topic and not kafka:
        raise ValueError("--response-topic needs --kafka")
    return build_predictor_job(
        _read_request_stream(spark, source, kafka),
        read_published(spark, distances),
        model,
        folder,
        responses_path=responses,
        store_path=store,
        response_sinks=(
            [connectors.kafka_sink(kafka, response_topic)] if response_topic else []
        ),
        answer_sinks=(
            [connectors.mongodb_sink(mongodb, "message_id")] if mongodb else []
        ),
    )


def bootstrap(spark: SparkSession, base: str) -> StreamJob:
    """Load, import, train and serve from the raw tables in BASE, writing all output to BASE."""
    return bootstrap_service(
        read_table(spark, base, "flight_lines"),
        read_table(spark, base, "route_distances"),
        stream_table(spark, base, "prediction_requests"),
        base,
    )


def merge_corrections(
    spark: SparkSession,
    updates: str,
    folder: str,
    *,
    name: str = "flights",
    flights: str = "",
) -> None:
    """Merge corrections into the flight table in FOLDER, creating it from --flights if missing."""
    table = FlightTable(spark, name, folder)
    if flights and not table.exists():
        table.create(read_path_as_table(spark, flights, "flights"))
    table.merge(read_path_as_table(spark, updates, "flight_updates"))


def export_flights(
    spark: SparkSession, flights: str, folder: str, *, mode: str = "error"
) -> DataFrame:
    """Export flights in four formats; --mode is error, overwrite or append."""
    return exchange.export_flights(
        read_path_as_table(spark, flights, "flights"), folder, mode=mode
    )


def inventory(
    spark: SparkSession, root: str, *, after: str = "", before: str = ""
) -> DataFrame:
    """List raw files with sizes and checksums, optionally filtered by modification time."""
    return files.build_file_inventory(
        spark, root, modified_after=after, modified_before=before
    )


def daily_delays(
    spark: SparkSession,
    flights: str,
    destination: str,
    *,
    csv: bool = False,
    sql: str = "",
) -> DataFrame:
    """Report mean delays per day, or run a --sql query against the loaded_flights view."""
    flights_df = (
        read_csv_with_header(spark, flights, SCHEMAS["flights"])
        if csv
        else read_path_as_table(spark, flights, "flights")
    )
    flights_df.createOrReplaceTempView(FLIGHTS_VIEW)
    return spark.sql(sql) if sql else daily_mean_delays(flights_df, destination)


def word_count(spark: SparkSession, source: str, *, column: str = "") -> DataFrame:
    """Count words in text files, or in a --column of a Parquet table."""
    return count_words(_read_texts(spark, source, column), "value")


def log_stats(spark: SparkSession, source: str, *, column: str = "") -> DataFrame:
    """Aggregate hits and bytes from log files, or from a --column of a Parquet table."""
    return request_totals(_read_texts(spark, source, column), "value")


def pagerank(
    spark: SparkSession, edges: str, *, iterations: int = 10, text: bool = False
) -> DataFrame:
    """Run PageRank on a Parquet edge table, or on 'src dst' lines with --text."""
    reader = spark.read.schema("src bigint, dst bigint")
    edges_df = (
        reader.csv(edges, sep=" ", comment="#", mode="FAILFAST")
        if text
        else reader.parquet(edges)
    )
    return ranking.pagerank(edges_df, iterations)


def stream_word_counts(
    spark: SparkSession,
    source: str,
    recovery: str,
    folder: str,
    *,
    exclude: str = "a,b,c",
) -> StreamJob:
    """Append review word counts to FOLDER per micro-batch, resuming from checkpoint RECOVERY."""
    stop_words = exclude.split(",") if exclude else []
    return build_batch_word_count_job(
        stream_path_as_table(spark, source, "reviews"),
        "body",
        stop_words,
        recovery,
        folder,
    )


COMMANDS = (
    query,
    load_history,
    import_distances,
    train,
    score,
    intake,
    serve,
    replay,
    bootstrap,
    merge_corrections,
    export_flights,
    inventory,
    daily_delays,
    word_count,
    log_stats,
    pagerank,
    stream_word_counts,
)


def _read_request_stream(spark: SparkSession, source: str, kafka: str) -> DataFrame:
    if kafka:
        return connectors.stream_topic(spark, kafka, source)
    return stream_path_as_table(spark, source, "prediction_requests")


def _read_texts(spark: SparkSession, source: str, column: str) -> DataFrame:
    if column:
        return spark.read.parquet(source).select(col(column).alias("value"))
    return spark.read.text(source, lineSep="\n")

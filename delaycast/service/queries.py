"""Service jobs that read from a data directory and write any output to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from delaycast.features.vocabularies import Vocabularies
from delaycast.flights import (
    CALENDAR_COLUMNS,
    CODE_COLUMNS,
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
    get_usable_flights,
)
from delaycast.operators.reshaping import union_all
from delaycast.plans.storage import new_folder
from delaycast.service import monitoring, training
from delaycast.service.bootstrap import bootstrap_service
from delaycast.service.distances import import_distances
from delaycast.service.drift import find_coverage_gaps, compute_feature_drift
from delaycast.service.features import CATEGORIES, label_flights, write_feature_table
from delaycast.service.history import HistoryStore
from delaycast.service.model import PREDICTION_COLUMNS, DelayModel
from delaycast.service.predictor import PredictionStore, build_predictor_job
from delaycast.service.replay import Quarantine
from delaycast.service.requests import build_ingestion_job
from delaycast.sources.tables import read_table, stream_table


def flight_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight history and return every input line, with typed columns if accepted."""
    history = HistoryStore(spark, new_folder(spark, "history"))
    history.load(read_table(spark, data_dir, "flight_lines"))
    return history.ledger()


def distance_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw route distances and return the distance lookup table."""
    raw_distances = read_table(spark, data_dir, "route_distances")
    return import_distances(raw_distances, new_folder(spark, "distances"))


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the carrier, origin, destination and route vocabularies."""
    labelled = label_flights(read_table(spark, data_dir, "flights"))
    return (
        Vocabularies.fit(labelled, CATEGORIES)
        .save(new_folder(spark, "vocabularies"))
        .table
    )


def flight_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay class and the nine model features for each usable flight."""
    flights = read_table(spark, data_dir, "flights")
    return write_feature_table(flights, new_folder(spark, "features")).drop("features")


def delay_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the delay model, then score the training flights."""
    model = DelayModel.load(spark, _train(spark, data_dir))
    flights = get_usable_flights(read_table(spark, data_dir, "flights"), *CODE_COLUMNS)
    return model.score(flights).select("flight_id", "bucket", *PREDICTION_COLUMNS)


def delay_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all usable flights with a model trained on 70% of them."""
    return training.evaluate_holdout(read_table(spark, data_dir, "flights"))


def delay_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to score flights whose arrival delay is not yet known."""
    flights = read_table(spark, data_dir, "flights")
    results = training.score_pending(
        flights, _train(spark, data_dir), new_folder(spark, "scoring")
    )
    return results.select("flight_id", "status", *PREDICTION_COLUMNS)


def request_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every request message and enrich it with route, distance and calendar fields."""
    job = build_ingestion_job(
        stream_table(spark, data_dir, "prediction_requests"),
        read_table(spark, data_dir, "route_distances"),
        new_folder(spark, "intake"),
    )
    request_columns = [
        "request_id",
        "flight_date",
        *CODE_COLUMNS,
        "route",
        "dep_delay",
        "distance",
        *CALENDAR_COLUMNS,
    ]
    return job.drain().select("message_id", "status", *request_columns)


def delay_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predictor and return every message with its status and published prediction."""
    results = _run_predictor(spark, data_dir, new_folder(spark, "predictor"))
    return results.select("message_id", "status", "request_id", *PREDICTION_COLUMNS)


def prediction_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per request ID after all messages have been processed."""
    predictions = _stored_predictions(spark, data_dir)
    return predictions.select(
        "request_id", "message_id", "received_at", "dep_delay", "prediction"
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored prediction to its flight's actual delay class."""
    flights = read_table(spark, data_dir, "flights")
    return monitoring.prediction_outcomes(_stored_predictions(spark, data_dir), flights)


def delay_service_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the service from raw input files only and return its predictions."""
    results = _run_bootstrap(spark, data_dir, new_folder(spark, "service"))
    return results.select("message_id", "status", "prediction")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's initial status and its final outcome after two quarantine replays.

    Bootstraps a new service, replays after importing more distances, then replays again after
    retraining on more flights.
    """
    base = new_folder(spark, "service")
    flights = read_table(spark, data_dir, "flights")
    initial_results = _run_bootstrap(spark, data_dir, base)
    paths = (
        f"{base}/predictor/{name}" for name in ("quarantine", "responses", "store")
    )
    quarantine = Quarantine(spark, *paths)
    model_dir = f"{base}/model"
    distances_dir = f"{base}/distances"

    raw_distances = read_table(spark, data_dir, "route_distances")
    import_distances(
        raw_distances.union(flights.select(*ROUTE_COLUMNS, "distance")), distances_dir
    )
    quarantine.replay(model_dir, distances_dir)
    sources = {
        "line_id": HistoryStore(spark, f"{base}/history").flights(),
        "flight_id": flights,
    }
    all_flights = union_all(
        df.selectExpr(
            f"struct('{key}' AS source, {key} AS id) AS flight_id",
            "flight_date",
            *CODE_COLUMNS,
            *MEASURE_COLUMNS,
        )
        for key, df in sources.items()
    )
    training.train_model(all_flights, model_dir)
    quarantine.replay(model_dir, distances_dir)

    initially_scored = initial_results.filter("status = 'scored'").withColumn(
        "replay", lit(0)
    )
    final_results = union_all(
        [initially_scored, quarantine.answered(), quarantine.waiting()]
    ).drop("request_id")
    outcomes = initial_results.selectExpr(
        "message_id", "status AS first_status", "request_id"
    ).join(final_results.withColumnRenamed("replay", "answered_round"), "message_id")
    return outcomes.select(
        "message_id",
        "first_status",
        "status",
        "request_id",
        "answered_round",
        "distance",
        *PREDICTION_COLUMNS,
    )


def request_nearest_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest scheduled flights within a week of each request."""
    messages = read_table(spark, data_dir, "prediction_requests")
    return monitoring.find_nearest_flights(
        messages, read_table(spark, data_dir, "flights")
    )


def request_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types observed in request payloads."""
    return monitoring.profile_payload_fields(
        read_table(spark, data_dir, "prediction_requests")
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feature drift between the requests and the model's training data."""
    messages = read_table(spark, data_dir, "prediction_requests")
    return compute_feature_drift(messages, read_table(spark, data_dir, "flights"))


def request_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested carriers and routes that the service cannot score."""
    tables = ("prediction_requests", "route_distances", "flights")
    return find_coverage_gaps(*(read_table(spark, data_dir, name) for name in tables))


def _run_bootstrap(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    lines, raw_distances = (
        read_table(spark, data_dir, name)
        for name in ("flight_lines", "route_distances")
    )
    messages = stream_table(spark, data_dir, "prediction_requests")
    return bootstrap_service(lines, raw_distances, messages, base).drain()


def _train(spark: SparkSession, data_dir: str) -> str:
    model_dir = new_folder(spark, "model")
    training.train_model(read_table(spark, data_dir, "flights"), model_dir)
    return model_dir


def _run_predictor(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    messages = stream_table(spark, data_dir, "prediction_requests")
    distances = read_table(spark, data_dir, "route_distances")
    return build_predictor_job(
        messages, distances, _train(spark, data_dir), folder
    ).drain()


def _stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    output_dir = new_folder(spark, "predictor")
    _run_predictor(spark, data_dir, output_dir)
    return PredictionStore(spark, f"{output_dir}/store").current.read()

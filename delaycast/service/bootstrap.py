"""Bootstrap the prediction service from raw inputs."""

from pyspark.sql import DataFrame

from delaycast.service.distances import import_distances
from delaycast.service.history import HistoryStore
from delaycast.service.predictor import build_predictor_job
from delaycast.service.training import train_model
from delaycast.sources.published import read_published
from delaycast.streaming.job import StreamJob


def bootstrap_service(
    lines: DataFrame, listed_distances: DataFrame, messages: DataFrame, base_dir: str
) -> StreamJob:
    """Load history, import distances, train the model and return the predictor job, ready to run.

    Stages read upstream output from ``base_dir``, and a failure in any stage aborts the run.
    Reruns are safe: the batch stages overwrite their output and the predictor resumes.
    """
    spark = lines.sparkSession
    history = HistoryStore(spark, f"{base_dir}/history")
    history.load(lines)
    import_distances(listed_distances, f"{base_dir}/distances")
    train_model(
        history.flights().withColumnRenamed("line_id", "flight_id"), f"{base_dir}/model"
    )
    distances = read_published(spark, f"{base_dir}/distances")
    return build_predictor_job(
        messages, distances, f"{base_dir}/model", f"{base_dir}/predictor"
    )

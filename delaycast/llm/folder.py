"""Read corpus tables from a data directory and train classifiers on its labels."""

from pyspark.sql import DataFrame, SparkSession

from delaycast.llm.deobfuscation import Restorer
from delaycast.llm.quality import QualityModel
from delaycast.llm.toxicity import ToxicityModel
from delaycast.llm.training import is_held_out, get_labelled_texts
from delaycast.plans.memory import release_memory
from delaycast.plans.sizing import spread
from delaycast.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels``. Ids may be of any type."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, excluding held-out labels."""
    release_memory(spark)
    model = QualityModel.fit(_load_training_examples(spark, data_dir, "quality"))
    release_memory(spark)
    return model


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, excluding held-out labels.

    Its deobfuscation model is fitted on all documents.
    """
    restorer = Restorer.fit(spread(read_corpus_table(spark, data_dir, "documents")))
    model = ToxicityModel.fit(
        restorer, _load_training_examples(spark, data_dir, "toxic")
    )
    release_memory(spark)
    return model


def _load_training_examples(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return get_labelled_texts(
        spread(read_corpus_table(spark, data_dir, "documents")), labels, label
    )

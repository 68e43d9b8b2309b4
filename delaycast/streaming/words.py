"""Streaming word counts. Text is tokenized by splitting on single spaces."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit

from delaycast.functions.text import split_on_spaces
from delaycast.functions.times import SECOND, floor_time, from_instant
from delaycast.operators.joins import LookupTable
from delaycast.operators.ordering import top_k_per_group
from delaycast.plans.lineage import cached
from delaycast.plans.storage import exists, write_json
from delaycast.streaming.job import StreamJob
from delaycast.streaming.sinks import AppendTable, build_upsert_job
from delaycast.streaming.windows import with_arrival_time, time_window, window_start


def build_running_word_count_job(
    texts: DataFrame,
    column: str,
    folder: str,
    initial_counts: Mapping[str, int] | None = None,
) -> StreamJob:
    """Build a job that maintains a running count per word, starting from ``initial_counts``.

    The initial counts are unioned into the stream as a single-file source, so the checkpoint
    records them as processed and a restart does not add them again.
    """
    spark = texts.sparkSession
    if not exists(spark, f"{folder}/initial/counts.json"):
        write_json(
            spark,
            f"{folder}/initial/counts.json",
            {"counts": dict(initial_counts or {})},
        )
    initial_df = spark.readStream.schema("counts map<string, bigint>").json(
        f"{folder}/initial"
    )
    words_df = _explode_words(texts, column).select("word", lit(1).alias("weight"))
    totals = (
        words_df.unionByName(
            initial_df.select(explode("counts").alias("word", "weight"))
        )
        .groupBy("word")
        .agg(F.sum("weight").alias("occurrences"))
    )
    return build_upsert_job(totals, ["word"], folder)


def build_batch_word_count_job(
    texts: DataFrame,
    column: str,
    excluded: Collection[str],
    checkpoint_dir: str,
    output_dir: str,
) -> StreamJob:
    """Build a job that appends per-batch word counts and excluded-word totals to ``output_dir``.

    The job's result aggregates all micro-batches and adds the overall ``dropped_total`` to each row.
    """
    counts = AppendTable(
        texts.sparkSession, f"{output_dir}/counts", "word string, occurrences bigint"
    )
    dropped_counts = AppendTable(
        texts.sparkSession, f"{output_dir}/dropped", "occurrences bigint"
    )
    is_excluded = col("word").isin(*excluded)
    total = coalesce(F.sum("occurrences"), lit(0)).alias("occurrences")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        words = (
            _explode_words(batch, column)
            .groupBy("word")
            .agg(count("*").alias("occurrences"))
        )
        with cached(words):
            counts.append(words.filter(~is_excluded), batch_id)
            dropped_counts.append(words.filter(is_excluded).agg(total), batch_id)

    def read_totals() -> DataFrame:
        dropped_total = dropped_counts.read().agg(total).scalar()
        return (
            counts.read()
            .groupBy("word")
            .agg(total)
            .withColumn("dropped_total", dropped_total)
        )

    return StreamJob(texts.select(column), process_batch, checkpoint_dir, read_totals)


def build_windowed_word_count_job(
    texts: DataFrame,
    column: str,
    folder: str,
    window_seconds: int = 10,
    slide_seconds: int = 5,
    horizon: str | None = None,
) -> StreamJob:
    """Build a job that counts words over sliding arrival-time windows."""
    counts = (
        _explode_words(with_arrival_time(texts, horizon), column)
        .groupBy(time_window(window_seconds, slide_seconds), "word")
        .agg(count("*").alias("occurrences"))
    )
    window_end = from_instant("window.end").alias("window_end")
    counts = counts.select(window_start(), window_end, "word", "occurrences")
    return build_upsert_job(counts, ["window_start", "word"], folder)


def build_top_sentiment_words_job(
    texts: DataFrame,
    column: str,
    lexicon: DataFrame,
    folder: str,
    window_seconds: int = 5,
    k: int = 5,
) -> StreamJob:
    """Build a job that finds the top ``k`` lexicon words per window by occurrences times weight.

    Each micro-batch is aggregated before the lexicon join and appends its own partial sums.
    """
    weights = LookupTable(lexicon, "word")
    schema = "window_start timestamp_ntz, word string, occurrences bigint, score bigint"
    partial_sums = AppendTable(texts.sparkSession, f"{folder}/output", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        window = floor_time("received_at", window_seconds * SECOND).alias(
            "window_start"
        )
        matched = weights.attach(
            _explode_words(batch, column).groupBy(window, "word").count(), "inner"
        )
        metric_exprs = ["count AS occurrences", "count * weight AS score"]
        partial_sums.append(
            matched.selectExpr("window_start", "word", *metric_exprs), batch_id
        )

    def read_top_words() -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("occurrences", "score"))
        scored = partial_sums.read().groupBy("window_start", "word").agg(*totals)
        ranked = top_k_per_group(scored, ["window_start"], [desc("score"), "word"], k)
        return ranked.select("window_start", "place", "word", "occurrences", "score")

    return StreamJob(
        texts.select("received_at", column),
        process_batch,
        f"{folder}/checkpoint",
        read_top_words,
    )


def _explode_words(texts: DataFrame, column: str) -> DataFrame:
    return texts.withColumn("word", explode(split_on_spaces(column)))

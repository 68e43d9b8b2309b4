"""Training helpers for text classifiers: label joins, bounded sampling and logistic regression."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    crc32,
    lit,
    octet_length,
)

from delaycast.functions.columns import ColumnOrName, as_column
from delaycast.functions.numbers import uniform_hash
from delaycast.llm.blocks import iter_block_slices
from delaycast.llm.corpus import select_id_and_text
from delaycast.operators.joins import LookupTable
from delaycast.plans.lineage import materialize_with_metrics

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_BYTES = 24 * 1024 * 1024

_NEWTON_STEPS = 50


def is_held_out(doc_id: ColumnOrName, folds: int = 5) -> Column:
    """Flag documents in the holdout set: those whose id has a CRC-32 divisible by ``folds``."""
    return crc32(as_column(doc_id).cast("string").cast("binary")) % folds == 0


def get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``text`` and ``label`` of each document whose id is labelled 0 or 1.

    Null ids, null or invalid labels and ids with conflicting labels are dropped. Null text becomes
    an empty string.
    """
    labels_df = labels.select(
        labels[id_col].alias("doc_id"), labels[label_col].alias("label")
    )
    consistent_labels_df = (
        labels_df.where(col("label").try_cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("label").cast("int")).alias("label"))
        .where("label IN (0, 1)")
    )
    lookup = LookupTable(consistent_labels_df, "doc_id")
    lookup_df = broadcast(lookup.table) if lookup.is_small else lookup.table
    joined_df = select_id_and_text(docs, id_col, text_col).join(lookup_df, "doc_id")
    return joined_df.select("text", col("label").cast("bigint"))


def sample_features(
    examples: DataFrame,
    extract_features: Callable[[pa.RecordBatch], pa.Array],
    features_type: str,
    max_rows: int,
    max_bytes: int,
) -> tuple[list[pa.Scalar], np.ndarray, np.ndarray]:
    """Return features, labels and weights for a stratified sample of distinct labelled texts.

    Each class is capped at half of ``max_rows`` and half of ``max_bytes`` of text. Texts are
    sampled by hash, so the result does not depend on ids or partitioning. The weights have mean 1
    and restore the original class proportions. Features are computed on the executors and
    returned as views into the collected Arrow batches.
    """
    hashed_df = examples.where(octet_length("text") <= max_bytes // 2).withColumn(
        "draw", uniform_hash(0, "text", "label")
    )
    sizes_df, class_counts = materialize_with_metrics(
        hashed_df.select(
            "label", "draw", octet_length("text").alias("size")
        ).distinct(),
        zeros=count_if(col("label") == 0),
        ones=count_if(col("label") == 1),
    )
    in_sample = lit(False)
    for label, class_count in enumerate(class_counts.values()):
        candidates_df = sizes_df.where(
            (col("label") == label) & (col("draw") * class_count <= max_rows)
        )
        candidates_pdf = (
            candidates_df.orderBy("draw").limit(max_rows // 2).toArrow().to_pandas()
        )
        draws = candidates_pdf["draw"][
            candidates_pdf["size"].cumsum() <= max_bytes // 2
        ]
        in_sample |= (col("label") == label) & (col("draw") <= max(draws, default=-1.0))

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(batch["text"]):
                keys = batch[block_slice].select(["draw", "label"])
                yield keys.append_column(
                    "features", extract_features(batch[block_slice])
                )

    sampled_df = hashed_df.where(in_sample).dropDuplicates(["draw"])
    schema = f"draw double, label bigint, features {features_type}"
    sample = sampled_df.mapInArrow(featurize_batches, schema).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    features = list(sample["features"])
    labels = sample["label"].to_numpy()[order]
    weights = (
        np.array(list(class_counts.values()))[labels] / np.bincount(labels)[labels]
    )
    weights = weights * len(labels) / max(weights.sum(), 1)
    return [features[row] for row in order], labels, weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a small L2-regularized logistic regression and return its coefficients, intercept last.

    Targets are smoothed away from 0 and 1 as in Platt scaling, so the coefficients stay finite
    even when the classes are separable or one class is missing.
    """
    design = np.column_stack([features, np.ones(len(labels))])
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        log_losses = np.logaddexp(0, margins) - targets * margins
        return weights @ log_losses + ridge @ coefficients**2 / 2

    beta = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ beta)
        gradient = design.T @ (weights * (probs - targets)) + ridge * beta
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(beta - step) > compute_loss(beta):
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))

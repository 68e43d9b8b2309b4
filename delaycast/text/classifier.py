"""A logistic regression text classifier on hashed term frequencies, tuned by cross-validation."""

import itertools
import statistics
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull

from delaycast.functions.learning import class_label
from delaycast.functions.numbers import DEFAULT_SEED, uniform_hash
from delaycast.plans.execution import map_concurrently
from delaycast.plans.lineage import (
    materialize,
    materialize_with_count,
    repartition_deterministically,
)
from delaycast.sources.published import save_model
from delaycast.sources.tables import create_small_dataframe


def tune_classifier(
    texts: DataFrame,
    label_col: str,
    model_folder: str,
    slots: Sequence[int] = (10, 100, 1000),
    penalties: Sequence[float] = (0.1, 0.01),
    num_folds: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search feature counts (``slots``) and L2 penalties by mean ROC AUC on the same folds.

    The best candidate is refitted on all texts with a boolean label and saved as a single pipeline
    that scores a ``text`` column. Texts are tokenized and hashed once, not once per fit.
    """
    spark = texts.sparkSession
    labelled, count = materialize_with_count(texts.filter(isnotnull(label_col)))
    fold = floor(uniform_hash(seed, "id") * num_folds).alias("fold")
    if labelled.select(fold).distinct().count() < num_folds:
        raise ValueError("there are too few labelled texts to fill every fold")
    tokenizer = RegexTokenizer(inputCol="text", outputCol="terms")
    hashers = {
        n: HashingTF(inputCol="terms", outputCol=f"hashed_{n}", numFeatures=n)
        for n in slots
    }
    hashed = PipelineModel([tokenizer, *hashers.values()]).transform(
        repartition_deterministically(labelled, count, "id")
    )
    examples = materialize(
        hashed.select(
            class_label(label_col, 2),
            fold,
            *(hasher.getOutputCol() for hasher in hashers.values()),
        )
    )

    def build_estimator(num_features: int, penalty: float) -> LogisticRegression:
        return LogisticRegression(
            featuresCol=hashers[num_features].getOutputCol(), regParam=penalty, tol=1e-4
        )

    def evaluate_fold(trial: tuple[tuple[int, float], int]) -> float:
        candidate, validation_fold = trial
        model = build_estimator(*candidate).fit(
            examples.filter(col("fold") != validation_fold)
        )
        predictions = model.transform(examples.filter(col("fold") == validation_fold))
        return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)

    candidates = list(itertools.product(slots, penalties))
    aucs = map_concurrently(
        spark, evaluate_fold, itertools.product(candidates, range(num_folds))
    )
    scores = dict(
        zip(candidates, map(statistics.fmean, itertools.batched(aucs, num_folds)))
    )
    best = max(scores, key=scores.get)
    stages = [tokenizer, hashers[best[0]], build_estimator(*best).fit(examples)]
    save_model(
        spark, PipelineModel(stages), model_folder, slots=best[0], penalty=best[1]
    )
    return create_small_dataframe(
        spark,
        [
            (*candidate, count, score, candidate == best)
            for candidate, score in scores.items()
        ],
        "slots int, penalty double, texts bigint, mean_auc double, chosen boolean",
    )

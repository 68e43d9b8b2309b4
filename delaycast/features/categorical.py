"""Categorical feature detection, indexing and selection."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    format_string,
    lit,
    raise_error,
    when,
)

from delaycast.features.vocabularies import UNSEEN_POLICIES
from delaycast.operators.ordering import top_k_per_group
from delaycast.reporting import report
from delaycast.sources.published import load_parameters, save_parameters
from delaycast.stats.significance import independence_tests

_MIN_P_VALUE = 1e-12


@dataclass(frozen=True)
class CategoricalSelection:
    """Each categorical feature's ``values`` in index order, and the ``selected`` feature names."""

    values: dict[str, list[float]]
    selected: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        max_categories: int = 20,
        rule: str = "count",
        limit: float = 1,
    ) -> "CategoricalSelection":
        """Rank columns with at most ``max_categories`` values by chi-square against the label.

        Zero is indexed first, followed by the other values in ascending order. ``rule`` sets the
        meaning of ``limit``: the number (``count``) or fraction (``share``) of features to select,
        or the maximum ``false_positive``, ``false_discovery`` or ``family_wise`` error rate.
        """
        numeric = df.select(label, *(col(name).cast("double") for name in columns))
        distinct = (
            numeric.unpivot([], list(columns), "field", "value").dropna().distinct()
        )
        # Collecting max_categories + 1 values is enough to tell that a column is not categorical.
        smallest = top_k_per_group(
            distinct, ["field"], ["value"], max_categories + 1
        ).collect()
        observed = {
            name: [row.value for row in smallest if row.field == name]
            for name in columns
        }
        values = {
            name: sorted(categories, key=lambda value: (value != 0, value))
            for name, categories in observed.items()
            if len(categories) <= max_categories
        }
        tests = (
            independence_tests(numeric, list(values), label).collect() if values else []
        )
        tests.sort(key=lambda row: columns.index(row.test_name))
        tests.sort(key=lambda row: (max(row.p_value, _MIN_P_VALUE), -row.statistic))
        p_values = {test.test_name: test.p_value for test in tests}
        report("categorical_selection", values=values, p_values=p_values)
        return cls(
            values,
            list(p_values)[
                : count_selected_features(list(p_values.values()), rule, limit)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoricalSelection":
        """Load the most recently saved selection from ``path``."""
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the category indices and selected features for use on new data."""
        save_parameters(spark, path, asdict(self))

    def index(self, df: DataFrame, unseen: str = "error") -> DataFrame:
        """Replace each categorical value with its index.

        ``unseen`` controls how unknown values are handled: fail the job (``error``), drop the row
        (``skip``) or assign the next index (``keep``).
        """
        if unseen not in UNSEEN_POLICIES:
            raise ValueError(f"unseen must be one of {UNSEEN_POLICIES}, not {unseen!r}")
        for name, values in self.values.items():
            categories = lit(values).cast("array<double>")
            position = array_position(categories, col(name).cast("double"))
            if unseen == "skip":
                df = df.filter(position > 0)
            unseen_error = raise_error(format_string(f"unseen {name}: %s", name))
            fallback = unseen_error if unseen == "error" else lit(len(values))
            category_index = when(position > 0, position - 1).otherwise(fallback)
            df = df.withColumn(name, category_index.cast("int"))
        return df


def count_selected_features(p_values: Sequence[float], rule: str, limit: float) -> int:
    """Return the number of features ``rule`` selects, given p-values in ascending order."""
    num_tests = len(p_values)
    significant_ranks = (
        rank for rank, p in enumerate(p_values, 1) if p <= limit * rank / num_tests
    )
    counts_by_rule = {
        "count": int(limit),
        "share": int(limit * num_tests),
        "false_positive": sum(p < limit for p in p_values),
        "false_discovery": max(significant_ranks, default=0),
        "family_wise": sum(p * num_tests < limit for p in p_values),
    }
    if rule not in counts_by_rule:
        raise ValueError(
            f"the rule must be one of {list(counts_by_rule)}, not {rule!r}"
        )
    return counts_by_rule[rule]

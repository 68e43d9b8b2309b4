"""Design matrices for regression: indicator, interaction and polynomial terms."""

from pyspark.ml.feature import RFormula
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit, transform, when

from delaycast.features.vocabularies import Vocabularies


def add_one_hot_terms(df: DataFrame, category_col: str, **terms: Column) -> DataFrame:
    """Add a one-hot array column for each term, with categories in descending frequency order.

    Each array holds the term's value at the row's category index and 0 elsewhere. The least
    frequent category is dropped as the reference level.
    """
    vocabulary = Vocabularies.fit(df, [category_col])
    zeros = array_repeat(lit(0.0), vocabulary.table.count() - 1)
    index = f"{category_col}_index"

    def one_hot(value: Column) -> Column:
        return transform(
            zeros, lambda zero, i: when(i == col(index), value).otherwise(zero)
        )

    encoded = vocabulary.encode(df, [category_col])
    return encoded.withColumns(
        {name: one_hot(value) for name, value in terms.items()}
    ).drop(index)


def polynomial_terms(x: str, y: str, degree: int) -> Column:
    """Return all polynomial terms up to ``degree``, by ascending power of ``y``, then ``x``."""
    powers = [
        (i, j) for j in range(degree + 1) for i in range(degree + 1 - j) if i or j
    ]
    return array(*(col(x) ** i * col(y) ** j for i, j in powers))


def apply_formula(df: DataFrame, formula: str) -> DataFrame:
    """Add the ``label`` column and ``features`` vector defined by an R-style formula.

    In ``arr_delay ~ carrier + carrier:dep_delay``, string columns are one-hot encoded and ``:``
    denotes an interaction. ``.`` selects all other columns, and ``-`` removes a term.
    """
    return RFormula(formula=formula).fit(df).transform(df)

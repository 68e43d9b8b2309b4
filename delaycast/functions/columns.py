"""Helpers for building multi-column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, isnotnull

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null."""
    return all_of(isnotnull(value) for value in values)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    The optimizer inlines a plain expression into every downstream filter that references it, but
    does not inline through a generator.
    """
    return explode(array(expr))

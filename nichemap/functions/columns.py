"""Small helpers for writing column expressions."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {
        column.lower() for table in (df, *other_dfs) for column in table.columns
    }
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` references it.

    Spark does not eliminate common subexpressions across `when` branches or array lambda calls.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )

"""Helpers for comparing Spark results with SQL or pure Python reference implementations."""

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction

import duckdb
from pyspark.sql import DataFrame

from nichemap.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [
            (name, _spark_type(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the query's schema, including column order, and its rows in any order."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(left, right), f"{tuple(left)} instead of {tuple(right)}"


def allocate_stratified_counts(
    class_sizes: Mapping[Hashable, int], fraction: Fraction
) -> dict[Hashable, int]:
    """Return per-class counts for a stratified sample of `fraction` of all rows, rounding the total up.

    Uses the largest remainder method: each class gets the floor of its quota, and the remaining rows go to
    the classes with the largest remainders. Ties are broken by ascending label.
    """
    total_rows = sum(class_sizes.values())
    sample_size = math.ceil(total_rows * fraction)
    quotas = {
        label: divmod(sample_size * size, total_rows or 1)
        for label, size in class_sizes.items()
    }
    remaining = sample_size - sum(base_count for base_count, _ in quotas.values())
    rounded_up = set(
        sorted(class_sizes, key=lambda label: (-quotas[label][1], label))[:remaining]
    )
    return {
        label: base_count + (label in rounded_up)
        for label, (base_count, _) in quotas.items()
    }


def _spark_type(dtype: str) -> str:
    return (
        f"array<{_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(row: tuple) -> tuple:
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) and value else [value])
    ]
    return [repr(v) for v in values if not isinstance(v, float)], [
        f"{v:.10e}" for v in values if isinstance(v, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-300)
    return left == right

"""Helpers for comparing a DataFrame with a DuckDB query result over the same input directory."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query, registering the Parquet tables it references in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as hashable tuples, with naive UTC timestamps and floats rounded to 12 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_plain(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that a result has exactly the expected rows, in any order."""
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        actual_counts == expected_counts
    ), f"{len(extra)} extra: {extra[:3]}, {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _plain(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(_plain(item) for item in value.values())
    if isinstance(value, list):
        return tuple(_plain(item) for item in value)
    return value

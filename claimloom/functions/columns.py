"""Column name helpers for DataFrames with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def get_quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names, escaped with ``quote_identifier``."""
    return [quote_identifier(name) for name in df.columns]


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name

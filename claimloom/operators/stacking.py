"""Unpivot wide claims with numbered code columns (slots) into one row per code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when


def stack_codes(
    claims: DataFrame, columns_by_type: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot code columns into ``code_type`` and ``code`` in a single scan, dropping null codes.

    ``columns_by_type`` maps each code type to its columns. All other columns are preserved.
    """
    code_cols = [name for columns in columns_by_type.values() for name in columns]
    id_cols = [name for name in claims.columns if name not in code_cols]
    *other_types, last_type = columns_by_type
    code_type = coalesce(
        *(
            when(col("slot").isin(*columns_by_type[type_name]), type_name)
            for type_name in other_types
        ),
        lit(last_type),
    )
    return (
        claims.unpivot(id_cols, code_cols, "slot", "code")
        .filter("code IS NOT NULL")
        .withColumn("code_type", code_type)
        .drop("slot")
    )

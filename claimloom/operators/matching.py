"""Matching the ``code`` column of long-format rows against a code list (``diag_code``, ``aml_group``).

These are equi-joins without hints. Spark knows a code list's size from its files, broadcasts it
below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
)

from claimloom.functions.codes import CodeMatch


def filter_by_code_list(
    claim_codes: DataFrame, code_list: DataFrame, match: CodeMatch
) -> DataFrame:
    """Keep rows whose code is in the code list. Duplicate list entries do not duplicate rows."""
    is_listed = match.billed_key(col("code")) == col("listed_code")
    return claim_codes.join(_key_code_list(code_list, match), is_listed, "left_semi")


def tag_groups(
    claim_codes: DataFrame,
    code_list: DataFrame,
    match: CodeMatch,
    eligible: Column | None = None,
) -> DataFrame:
    """Add ``aml_group``, returning one row per matching group, or one row with null if none match.

    Rows that do not satisfy ``eligible`` are left untagged.
    """
    join_conditions = [match.billed_key(col("code")) == col("listed_code")]
    if eligible is not None:
        join_conditions.append(eligible)
    return claim_codes.join(
        _key_code_list(code_list, match).distinct(), join_conditions, "left"
    ).drop("listed_code")


def tag_claim_groups(
    claims: DataFrame,
    code_columns: Sequence[str],
    code_list: DataFrame,
    match: CodeMatch,
) -> DataFrame:
    """Add ``aml_groups``, the distinct groups matched by each wide-format row's ``code_columns``.

    Each column is joined separately, which preserves all rows, including duplicates, without a row ID.
    """
    groups_by_code = (
        _key_code_list(code_list, match)
        .groupBy("listed_code")
        .agg(collect_set("aml_group").alias("listed_groups"))
    )
    for column in code_columns:
        claims = (
            claims.withColumn("listed_code", match.billed_key(col(column)))
            .join(groups_by_code, "listed_code", "left")
            .withColumnRenamed("listed_groups", f"_groups_{column}")
        )
    group_columns = [f"_groups_{column}" for column in code_columns]
    distinct_groups = array_distinct(flatten(array_compact(array(*group_columns))))
    return claims.withColumn("aml_groups", distinct_groups).drop(
        "listed_code", *group_columns
    )


def _key_code_list(code_list: DataFrame, match: CodeMatch) -> DataFrame:
    return code_list.select(
        match.listed_key(col("diag_code")).alias("listed_code"), "aml_group"
    )

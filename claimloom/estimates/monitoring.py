"""Monitor a feed for claim arrival lag and key skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    percentile_approx,
)

from claimloom.functions.dates import year_month
from claimloom.sources.feeds import SOURCE_A
from claimloom.sources.warehouse import Warehouse

LAG_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_lag_quantiles(claims_df: DataFrame, claim_date: Column) -> DataFrame:
    """Compute approximate quantiles of the days from ``claim_date`` to ``received_at`` per service month."""
    lag_days = datediff(col("received_at").cast("date"), claim_date)
    quantiles = percentile_approx(
        lag_days, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        claims_df.filter(claim_date.isNotNull())
        .groupBy(year_month(claim_date).alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], one_in: int = 200
) -> DataFrame:
    """Return the values of each key that occur in at least ``1 / one_in`` of the rows.

    The first pass finds candidates using a fixed number of counters, with no false negatives.
    The second counts only those candidates. Neither pass shuffles the long tail of rare keys.
    """
    keys_df = df.select(*(key.alias(name) for name, key in keys.items()))
    freq_items_df = keys_df.freqItems(list(keys), support=1 / (2 * one_in)).toDF(*keys)
    candidates_df = freq_items_df.unpivot([], None, "key_kind", "values").select(
        "key_kind", explode("values").alias("key_value")
    )
    counts_df = (
        keys_df.unpivot([], None, "key_kind", "key_value")
        .join(broadcast(candidates_df), ["key_kind", "key_value"], "left_semi")
        .groupBy("key_kind", "key_value")
        .agg(count("*").alias("row_estimate"))
    )
    return counts_df.filter(
        col("row_estimate") * one_in >= df.select(count("*")).scalar()
    )


def approx_claim_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival lag of source A claims, to judge when a month is sufficiently complete."""
    return compute_lag_quantiles(
        Warehouse.from_folder(spark, data_dir)[SOURCE_A.table], SOURCE_A.own_date()
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder patients and dominant billers: keys on at least 0.5% of source A claims."""
    keys = {
        "patient": SOURCE_A.patient.patient_id(),
        "biller": col(SOURCE_A.billing_npi),
    }
    return find_heavy_hitters(
        Warehouse.from_folder(spark, data_dir)[SOURCE_A.table], keys
    )

"""Project claim totals for recent months from historical completion rates (chain-ladder method)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    product,
    sequence,
    trunc,
)

from claimloom.functions.dates import calendar_months, year_month
from claimloom.scratch import checkpoint
from claimloom.sources.deliveries import LoadPeriod
from claimloom.sources.feeds import SOURCE_A
from claimloom.sources.warehouse import Warehouse


def project_monthly_totals(claims_df: DataFrame, claim_date: Column) -> DataFrame:
    """Return received and projected row counts for each service month up to the latest load month.

    The latest load month has age 0. The development factor from one age to the next is pooled over all
    months that have reached that age, and each month is projected using its remaining factors.
    Months before the first load have an incomplete arrival history, so they are reported but excluded
    from the factors. After one count by month and lag, the data size is bounded by the date range.
    """
    load_month = trunc(col("received_at").cast("date"), "month").alias("loaded")
    counts_df = checkpoint(
        claims_df.groupBy(
            trunc(claim_date, "month").alias("served"), load_month
        ).count()
    )
    first_load, last_load = (
        lit(bound).cast("date")
        for bound in counts_df.select(F.min("loaded"), F.max("loaded")).first()
    )
    triangle_df = counts_df.withColumns(
        {
            "age": calendar_months("served", last_load),
            "lag": greatest(calendar_months("served", "loaded"), lit(0)),
        }
    ).filter("age >= 0")
    factors_df = (
        triangle_df.filter(col("served") >= first_load)
        .withColumn("age", explode(sequence(lit(0), "age")))
        .groupBy("age")
        .agg(
            expr(
                "sum(count) FILTER (WHERE lag <= age) / sum(count) FILTER (WHERE lag < age) AS growth"
            )
        )
    )
    later_ages_window = Window.orderBy("age").rowsBetween(1, Window.unboundedFollowing)
    return (
        triangle_df.groupBy(year_month("served").alias("month"), "age")
        .agg(F.sum("count").alias("received_rows"))
        .join(
            factors_df.withColumn("to_come", product("growth").over(later_ages_window)),
            "age",
            "left",
        )
        .fillna(1.0, "to_come")
        .selectExpr(
            "month",
            "received_rows",
            "1 / to_come AS completeness",
            "received_rows * to_come AS projected_rows",
        )
    )


def claim_completion_forecast(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date.max
) -> DataFrame:
    """Estimate the completeness and final claim count of each month in source A.

    By default, all loads are included and the latest load month is assumed to have ended. To backtest
    or exclude a partial month, set ``as_of``. Loads on or after that date are ignored.
    """
    claims_df = Warehouse.from_folder(spark, data_dir)[SOURCE_A.table]
    return project_monthly_totals(
        LoadPeriod(before=as_of).select(claims_df), SOURCE_A.own_date()
    )

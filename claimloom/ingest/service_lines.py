"""Parse raw service line files into a typed table and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    trim,
    upper,
    when,
)

from claimloom.functions.codes import remove_char
from claimloom.functions.dates import ISO_DATE, parse_date
from claimloom.session import run_concurrently
from claimloom.sources.csv_files import read_quoted_csv
from claimloom.sources.feeds import SOURCE_C
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import TableStore

LOADED_TABLE = "service_lines"
QUARANTINE_TABLE = "service_lines_quarantine"
DATE_FORMATS = (ISO_DATE, "yyyyMMdd", "MM/dd/yyyy")
REPORTED_COLUMNS = (
    "claimid",
    "service_date",
    "date_field",
    "drug_code",
    "procedure_code",
    "status",
)


def parse_service_lines(raw_df: DataFrame) -> DataFrame:
    """Parse string columns into typed ones, adding a ``status`` and the original fields (``raw``).

    The service date comes from the first date column that parses successfully.
    """
    parsed_dates = {
        name: parse_date(trim(name), DATE_FORMATS) for name in SOURCE_C.line_dates
    }
    parsed_df = raw_df.select(
        col("claimid").try_cast("long").alias("claimid"),
        *(date.alias(name) for name, date in parsed_dates.items()),
        remove_char(_null_if_missing("drugcode"), "-").alias("drug_code"),
        upper(_null_if_missing("procedurecode")).alias("procedure_code"),
        col("received_at").try_cast("timestamp_ntz").alias("received_at"),
        struct(*raw_df.columns).alias("raw"),
    )
    service_date = coalesce(*parsed_dates)
    date_field = coalesce(*(when(isnotnull(name), name) for name in parsed_dates))
    status = (
        when(isnull("claimid"), "no_claim_id")
        .when(service_date.isNull(), "no_date")
        .otherwise("loaded")
    )
    derived_columns = {
        "service_date": service_date,
        "date_field": date_field,
        "status": status,
    }
    return parsed_df.withColumns(derived_columns).select(
        *REPORTED_COLUMNS, "received_at", "raw"
    )


def _null_if_missing(column: str) -> Column:
    trimmed = trim(column)
    return when(~upper(trimmed).isin("", "NULL"), trimmed)


def load_service_lines(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load service line CSV files, quarantine invalid rows, and return the union of both saved tables."""
    raw_df = read_quoted_csv(spark, path, SCHEMAS[SOURCE_C.line_table].names)
    parsed_df = parse_service_lines(raw_df).persist()
    outputs = {
        LOADED_TABLE: parsed_df.filter("status = 'loaded'").drop("raw"),
        QUARANTINE_TABLE: parsed_df.filter("status != 'loaded'"),
    }
    store = TableStore(spark, output_dir)
    try:
        loaded, quarantined = run_concurrently(
            spark, lambda item: store.write(*item), outputs.items()
        )
    finally:
        parsed_df.unpersist()
    return loaded.select(*REPORTED_COLUMNS).unionByName(
        quarantined.select(*REPORTED_COLUMNS)
    )

"""Load a manually maintained diagnosis code list from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_set, count, size

from claimloom.sources.csv_files import read_quoted_csv
from claimloom.sources.store import TableStore

CODE_LIST_TABLE = "diag_code_list"
CODE_LIST_HEADER = ("aml_group", "code_type", "code")


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows verbatim, including duplicates, and rename ``code`` to ``diag_code``."""
    df = read_quoted_csv(spark, path, CODE_LIST_HEADER, strict=True)
    return df.fillna("").withColumnRenamed("code", "diag_code")


def summarise_code_list(code_list: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count (``copies``) and its code's group count."""
    counts = code_list.groupBy("aml_group", "code_type", "diag_code").agg(
        count("*").alias("copies")
    )
    groups = collect_set("aml_group").over(Window.partitionBy("diag_code"))
    return counts.withColumn("group_count", size(groups).cast("long"))


def load_code_list(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Save a code list file as a table, and report duplicate rows and codes in multiple groups."""
    code_list = TableStore(spark, output_dir).write(
        CODE_LIST_TABLE, read_code_list(spark, path)
    )
    return summarise_code_list(code_list)

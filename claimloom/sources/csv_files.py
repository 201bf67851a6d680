"""Reader and writer for quoted CSV with a header, the format of code lists and text feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_quoted_csv(
    spark: SparkSession, path: str, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Read every CSV field as a string to preserve leading zeros. Empty fields become null.

    The read fails if the header does not match ``columns`` or, with ``strict``, if a row has the
    wrong number of fields. Values may contain line breaks, so files are not splittable; supply
    multiple files for parallelism.
    """
    schema = StructType([StructField(name, StringType()) for name in columns])
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.csv(
        path, schema, multiLine=True, enforceSchema=False, mode=mode, **CSV_DIALECT
    )


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as fully quoted CSV that ``read_quoted_csv`` can read back."""
    df.write.csv(path, quoteAll=True, **CSV_DIALECT)

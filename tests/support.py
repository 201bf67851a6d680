"""Helpers for building small inputs and for comparing results with SQL.

All patients, providers and claims built with these helpers are synthetic.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.operators.lookup import BROADCAST_LIMIT_SETTING
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import TableStore

DEFAULT_RECEIVED_AT = dt.datetime(2018, 1, 1)
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}

parse_date = dt.date.fromisoformat
parse_datetime = dt.datetime.fromisoformat


class Stopped(Exception):
    """Raised to simulate a killed job."""


class FailingStore(TableStore):
    """Store that shares another store's root and fails between writing and committing the given table."""

    def __init__(self, store: TableStore, table: str):
        super().__init__(store.spark, store.root)
        self._fatal_table = table

    def _finish(self, name, *args, **kwargs):
        if name == self._fatal_table:
            raise Stopped
        return super()._finish(name, *args, **kwargs)


class RecordingStore(TableStore):
    """Store that shares another store's root and records the plan of each table's last write and upsert."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root)
        self.written, self.upserted = {}, {}

    def write(self, name, rows, **options):
        self.written[name] = get_physical_plan(rows)
        return super().write(name, rows, **options)

    def upsert(self, name, rows, key, **options):
        self.upserted[name] = get_physical_plan(rows)
        return super().upsert(name, rows, key, **options)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def submit_for_selected_tests(
    request: pytest.FixtureRequest, task: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``task`` on the ``name`` parameter of each selected test that uses the requesting fixture.

    Tasks run concurrently because small jobs spend most of their time waiting.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(task, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


def make_source_a_claim(
    token: str | None, date: str | None = None, diagnosis: str | None = None, **columns
) -> dict:
    """Build a source A claim. The ZIP code defaults to empty, so the patient ID equals the token."""
    return {
        "patient_suffix": token,
        "member_adr_zip": "",
        "claim_number": f"{token} {date}",
        "statement_from": date and parse_date(date),
        "primary_diagnosis": diagnosis,
        **columns,
    }


def make_source_b_header(
    entityid: int, token: str | None, diagnosis: str | None = None, **columns
) -> dict:
    """Build a source B header. The ZIP code defaults to empty, so the patient ID equals the token."""
    row = {"patientsuffix": token, "patientzipcode": "", "diagnosiscode_1": diagnosis}
    return {"entityid": entityid, **row, **columns}


def make_source_c_patient(
    claimid: int | None, token: str | None, processdate: str | None, **columns
) -> dict:
    """Build a source C patient row. The ZIP code defaults to empty, so the patient ID equals the token."""
    return {
        "claimid": claimid,
        "key1": token,
        "zip3": "",
        "processdate": processdate,
        **columns,
    }


def listed(code: str, group: str = "AML", system: str = "ICD10") -> dict:
    return {"diag_code": code, "aml_group": group, "code_type": system}


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file for an input table. Omitted columns are null, except ``received_at``."""
    records = [{"received_at": DEFAULT_RECEIVED_AT, **row} for row in rows]
    unknown_columns = {name for row in rows for name in row} - set(SCHEMAS[table].names)
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, using float values only as tiebreakers."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_keys + [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that ``df`` matches the query's columns, types and rows, comparing floats to 9 significant digits."""
    connection = connect_duckdb(data_dir)
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, SPARK_TYPE_NAMES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"columns {df.dtypes} instead of {expected_dtypes}"
    actual = collect_sorted_rows(df)
    expected = sort_rows(connection.execute(sql).fetchall())
    assert expected or may_be_empty, "no rows to compare"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan: str) -> list[set[str]]:
    """Return the partitioning columns of each hash-partitioned shuffle in a physical plan."""
    return [
        set(re.findall(r"(\w+)#\d+", key))
        for key in re.findall(r"Exchange hashpartitioning(.*)", plan)
    ]

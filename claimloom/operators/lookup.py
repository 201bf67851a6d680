"""Joins between a large, skewed table and a derived lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from claimloom.functions.columns import get_quoted_columns, make_unique_column_name
from claimloom.operators.spreading import spread, estimate_task_count
from claimloom.scratch import checkpoint, compute_metrics

BROADCAST_LIMIT_SETTING = "spark.claimloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 16
FIELD_BYTES = 8
KEY_SAMPLE_FRACTION = 0.01
STREAM_SALTS = 16
# At this load a Bloom filter still rejects two thirds of non-matching rows.
MAX_KEYS_PER_WORD = 24


@dataclass(frozen=True)
class Lookup:
    """A materialized table with size statistics and few rows per key, such as a patient list.

    Spark learns the size of a derived table only after it starts shuffling the other side of the
    join. Measuring it first allows a table that fits in memory to be broadcast, filtering claims
    during the scan. A larger table prefilters them with a Bloom filter, then uses a shuffle join
    with the skewed keys salted.
    """

    table: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df`` to the shared directory and measure its size."""
        return cls.of_saved(checkpoint(df))

    @classmethod
    def of_saved(cls, table: DataFrame) -> Lookup:
        """Build a lookup by measuring a table that is cheap to re-read."""
        sizes = [
            _estimate_size_bytes(col(field.name), field.dataType)
            for field in table.schema
        ]
        metrics = compute_metrics(
            table, rows=count("*"), size=F.sum(sum(sizes, lit(ROW_OVERHEAD_BYTES)))
        )
        return cls(table, metrics["rows"], metrics["size"] or 0)

    def bounding(self, smaller_table: DataFrame) -> Lookup:
        """Wrap a table known to be no larger than this one, reusing these statistics as an upper bound."""
        return replace(self, table=smaller_table)

    def select(self, *columns: Column | str) -> Lookup:
        return self.bounding(self.table.select(*columns))

    def fits_in_memory(self) -> bool:
        return self.size_bytes <= self._broadcast_limit()

    def join(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        heavy: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the equivalent of ``rows.join(table, on, how)`` for an inner, left, left_semi or left_anti join.

        Join keys must have the same types on both sides; the other columns of ``rows`` may have any
        names. ``heavy`` optionally returns precomputed ``heavy_keys`` for ``rows``, saving a scan. It is
        called only if the join needs a shuffle.
        """
        key = [on] if isinstance(on, str) else list(on)
        if self.fits_in_memory():
            return rows.join(broadcast(self.table), key, how)
        if how in ("inner", "left_semi"):
            rows = self.prefilter(rows, key)
        if rows.isStreaming:
            return uniform_salted_join(rows, self.table, key, how)
        return salted_join(rows, self.table, key, how, heavy() if heavy else None)

    def join_distinct(
        self,
        rows: DataFrame,
        on: str,
        salt_by: Sequence[str],
        how: str = "inner",
        heavy: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Join and deduplicate with a single shuffle of ``rows``, regardless of the lookup's size.

        Skewed keys are salted with a hash of the ``salt_by`` columns.
        """
        if self.fits_in_memory():
            return spread(self.join(rows, on, how), on, *salt_by).distinct()
        if how in ("inner", "left_semi"):
            rows = self.prefilter(rows, [on])
        *sides, salt_col = _add_salt(
            rows, self.table, [on], heavy() if heavy else None, xxhash64(*salt_by)
        )
        tasks = estimate_task_count(rows)
        salted, replicated = (side.repartition(tasks, on, salt_col) for side in sides)
        return (
            salted.join(replicated.hint("shuffle_hash"), [on, salt_col], how)
            .distinct()
            .drop(salt_col)
        )

    def prefilter(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Drop as many non-matching rows as possible without shuffling ``rows``.

        Drops all of them if the table fits in memory, most if a Bloom filter of its keys fits,
        and none otherwise. For this method the table may have any number of rows per key.
        """
        if self.fits_in_memory():
            return rows.join(broadcast(self.table.select(*key)), list(key), "left_semi")
        max_words = self._broadcast_limit() // (ROW_OVERHEAD_BYTES + 2 * FIELD_BYTES)
        if not 0 < self.row_count <= max_words * MAX_KEYS_PER_WORD:
            return rows
        return apply_bloom_filter(rows, self.table, key, min(max_words, self.row_count))

    def _broadcast_limit(self) -> int:
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )


def apply_bloom_filter(
    rows: DataFrame, table: DataFrame, key: Sequence[str], num_words: int
) -> DataFrame:
    """Keep all rows whose key is in ``table``, plus some false positives.

    Each key sets three bits in one 64-bit word. At most ``num_words`` rows are broadcast.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(num_words))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    word_col, bits_col = (
        make_unique_column_name(name, rows) for name in ("_word", "_bits")
    )
    bitmap = table.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    may_match = (word_index == col(word_col)) & (col(bits_col).bitwiseAND(mask) == mask)
    return rows.join(broadcast(bitmap), may_match, "left_semi")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join the tables, salting each skewed key of ``rows`` across as many tasks as it needs.

    Only rows of ``table`` with a skewed key are replicated. The salt is derived from the partition
    ID, which is stable across task retries and can also separate exact duplicates.
    """
    salted, replicated, salt_col = _add_salt(
        rows, table, key, heavy, spark_partition_id()
    )
    return salted.join(replicated, [*key, salt_col], how).drop(salt_col)


def _add_salt(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    heavy: DataFrame | None,
    salt_source: Column,
) -> tuple[DataFrame, DataFrame, str]:
    """Return ``rows`` salted by ``salt_source``, ``table`` replicated per salt, and the salt column name."""
    hash_col, count_col, salt_col = (
        make_unique_column_name(name, rows, table)
        for name in ("_key_hash", "_salts", "_salt")
    )
    heavy = broadcast(
        (heavy_keys(rows, key) if heavy is None else heavy).toDF(hash_col, count_col)
    )
    is_skewed = xxhash64(*key) == col(hash_col)
    num_salts = coalesce(count_col, lit(1))
    salted = rows.join(heavy, is_skewed, "left").select(
        *get_quoted_columns(rows),
        pmod(salt_source, num_salts).cast("int").alias(salt_col),
    )
    replicated = table.join(heavy, is_skewed, "left").select(
        *get_quoted_columns(table),
        explode(sequence(lit(0), num_salts - 1)).alias(salt_col),
    )
    return salted, replicated, salt_col


def repartition_skewed(
    rows: DataFrame, key: str, salt_by: Sequence[Column | str], heavy: DataFrame | None
) -> DataFrame:
    """Repartition ``rows`` by ``key`` and a new ``part`` column that splits only skewed keys, by ``salt_by``.

    ``heavy`` optionally supplies precomputed ``heavy_keys`` for ``rows``, saving a scan.
    """
    salted, _, salt_col = _add_salt(rows, rows, [key], heavy, xxhash64(*salt_by))
    return spread(salted.withColumnRenamed(salt_col, "part"), key, "part")


def uniform_salted_join(
    rows: DataFrame, table: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Shuffle-join with every key salted, for streams whose skewed keys are not known in advance."""
    salt_col = make_unique_column_name("_salt", rows, table)
    salted = rows.withColumn(
        salt_col, pmod(F.hash(*get_quoted_columns(rows)), lit(STREAM_SALTS))
    )
    replicated = table.withColumn(
        salt_col, explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    return salted.join(replicated, [*key, salt_col], how).drop(salt_col)


def heavy_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the hash and salt count of each key that exceeds one task's share of ``rows``.

    There are fewer such keys than tasks. They are estimated from a sample, which affects only how
    the join is balanced, never its result.
    """
    tasks = estimate_task_count(rows)
    sample = rows.select(xxhash64(*key).alias("_key_hash")).sample(
        KEY_SAMPLE_FRACTION, seed=0
    )
    counts = sample.groupBy("_key_hash").count()
    skew_ratio = col("count") * tasks / counts.select(F.sum("count")).scalar()
    skewed_keys = counts.filter(skew_ratio > 1)
    return checkpoint(
        skewed_keys.select(
            "_key_hash", ceil(2 * skew_ratio).cast("int").alias("_salts")
        )
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value) * FIELD_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda total, item: total
            + _estimate_size_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    else:
        return lit(FIELD_BYTES)
    return coalesce(payload_bytes, lit(0)) + 2 * FIELD_BYTES

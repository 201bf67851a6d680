"""Frequent itemset mining over patients' diagnosis histories."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimloom.functions.codes import DIAGNOSIS
from claimloom.operators.combine import union_all
from claimloom.operators.lookup import Lookup, repartition_skewed
from claimloom.operators.products import skew_aware_join
from claimloom.plans.population import Population
from claimloom.scratch import materialize, materialize_with_metrics, drop_materialized
from claimloom.session import get_shuffle_partitions

PATIENTS_PER_BLOCK = 50_000
SETS_PER_TASK = 500_000
BITMAP_WORDS_PER_BATCH = 1 << 16


def find_frequent_code_sets(
    codes: DataFrame,
    max_size: int = 4,
    min_patients: int = 10,
    min_support: Fraction = Fraction(1, 100),
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` codes that meet both ``min_patients`` and ``min_support``.

    Uses Apriori candidate generation: two frequent itemsets that differ only in their last code form a candidate
    (Agrawal and Srikant, 1994). Support is counted with per-code patient bitmaps, which avoids enumerating
    the subsets of long histories. ``heavy`` optionally provides the skewed patient IDs.
    """
    patient_codes, patient_metrics = materialize_with_metrics(
        repartition_skewed(
            codes.select("patient_id", "code"), "patient_id", ["code"], heavy
        )
        .distinct()
        .drop("part"),
        total=count_distinct("patient_id"),
    )
    min_count = max(min_patients, math.ceil(patient_metrics["total"] * min_support), 1)
    frequent_codes = Lookup.of(
        patient_codes.groupBy("code").count().filter(col("count") >= min_count)
    )
    num_blocks = patient_metrics["total"] // PATIENTS_PER_BLOCK + 1
    patient_bitmaps = materialize(
        _build_patient_bitmaps(
            frequent_codes.join(patient_codes, "code", "left_semi"), num_blocks
        )
    )
    levels = [
        frequent_codes.table.selectExpr(
            "array(code) AS codes", "count AS patient_count"
        )
    ]
    for size in range(1, max_size):
        prefixes = levels[-1].select(
            F.slice("codes", 1, size - 1).alias("stem"),
            get("codes", size - 1).alias("one"),
        )
        joined_df = skew_aware_join(
            prefixes, prefixes.withColumnRenamed("one", "other"), "stem"
        ).filter("one < other")
        candidates = materialize(
            joined_df.selectExpr("concat(stem, array(one, other)) AS codes")
        )
        levels.append(
            materialize(
                _count_candidate_support(
                    candidates, patient_bitmaps, num_blocks
                ).filter(col("patient_count") >= min_count)
            )
        )
        drop_materialized(candidates)
    drop_materialized(patient_codes, patient_bitmaps)
    return (
        union_all(levels)
        .selectExpr("codes", "size(codes) AS set_size", "patient_count")
        .filter("set_size >= 2")
    )


def _build_patient_bitmaps(patient_codes: DataFrame, num_blocks: int) -> DataFrame:
    """Hash patients into blocks and build a patient bitmap (``bits``) per ``block`` and ``code``."""

    # UDFs are nested so that executors do not need this package installed.
    def pack_bitmaps(table: pa.Table) -> pa.Table:
        patient_ids, codes = (
            table[name].combine_chunks().dictionary_encode("encode")
            for name in ("patient_id", "code")
        )
        word_index, bit_index = np.divmod(patient_ids.indices.to_numpy(), 64)
        bits = np.zeros((len(codes.dictionary), word_index.max() + 1), np.uint64)
        np.bitwise_or.at(
            bits,
            (codes.indices.to_numpy(), word_index),
            np.uint64(1) << bit_index.astype(np.uint64),
        )
        return pa.table(
            {
                "block": table["block"][: len(bits)],
                "code": codes.dictionary,
                "bits": [*map(bytes, bits)],
            }
        )

    bucketed_df = patient_codes.withColumn(
        "block", pmod(xxhash64("patient_id"), lit(num_blocks)).cast("int")
    )
    return (
        bucketed_df.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_bitmaps, "block int, code string, bits binary")
    )


def _count_candidate_support(
    candidates: DataFrame, patient_bitmaps: DataFrame, num_blocks: int
) -> DataFrame:
    """Compute ``patient_count`` for each candidate with nonzero support.

    Each task processes one chunk of candidates against one block of patients.
    """

    def count_support(itemsets: pa.Table, bitmaps: pa.Table) -> pa.Table:
        support = np.zeros(len(itemsets), np.int64)
        if len(itemsets) and len(bitmaps):
            bits = np.frombuffer(
                b"".join(bitmaps["bits"].to_pylist()), np.uint64
            ).reshape(len(bitmaps), -1)
            # Append an all-zero bitmap for codes that are absent from this block.
            bits = np.vstack([bits, np.zeros_like(bits[0])])
            code_indices = pc.index_in(
                pc.list_flatten(itemsets["codes"]), bitmaps["code"].combine_chunks()
            )
            code_indices = (
                code_indices.fill_null(len(bitmaps))
                .to_numpy()
                .reshape(len(itemsets), -1)
            )
            batch_size = max(1, BITMAP_WORDS_PER_BATCH // bits.shape[1])
            for start in range(0, len(itemsets), batch_size):
                intersection = np.bitwise_and.reduce(
                    bits[code_indices[start : start + batch_size].T]
                )
                support[start : start + batch_size] = np.bitwise_count(
                    intersection
                ).sum(axis=1)
        return pa.table({"codes": itemsets["codes"], "patient_count": support}).filter(
            pa.array(support > 0)
        )

    def explode_range(stop: int) -> Column:
        return explode(sequence(lit(0), lit(stop - 1)))

    num_chunks = max(
        candidates.count() // SETS_PER_TASK + 1,
        get_shuffle_partitions(patient_bitmaps.sparkSession) // num_blocks,
    )
    chunk_id = pmod(F.hash("codes"), lit(num_chunks))
    grouped_candidates, grouped_bitmaps = (
        df.repartition(num_blocks * num_chunks, "block", "chunk").groupBy(
            "block", "chunk"
        )
        for df in (
            candidates.withColumn("chunk", chunk_id).withColumn(
                "block", explode_range(num_blocks)
            ),
            patient_bitmaps.withColumn("chunk", explode_range(num_chunks)),
        )
    )
    partial_counts = grouped_candidates.cogroup(grouped_bitmaps).applyInArrow(
        count_support, "codes array<string>, patient_count bigint"
    )
    return partial_counts.groupBy("codes").agg(
        F.sum("patient_count").alias("patient_count")
    )


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Find sets of two to four diagnoses shared by at least ten patients and at least 1% of patients."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    return find_frequent_code_sets(
        population.codes([DIAGNOSIS]), heavy=population.heavy_patients()
    )

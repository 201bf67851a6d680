"""Export de-identified cohort histories for external clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    datediff,
    expr,
    left,
    lit,
    sha2,
)

from claimloom.cohorts.index import build_cohort_lookup
from claimloom.functions.codes import CODE_KEY
from claimloom.operators.lookup import Lookup
from claimloom.plans.population import Population
from claimloom.scratch import materialize
from claimloom.sources.store import TableStore

RELEASE_TABLE = "masked_release"
CODE_FAMILY_LENGTH = 3


def mask_histories(
    history_df: DataFrame, secret: str, min_patients: int = 11
) -> DataFrame:
    """Mask patient histories, returning distinct subject_id, day_offset, code_type, code and detail.

    ``history_df`` holds dated codes with an index_date. Ids are hashed with ``secret``, and dates become
    day offsets from the index date. Codes with fewer than ``min_patients`` patients are generalized to
    their family prefix, or suppressed if the family's rare codes combined are still below that threshold.
    """
    subject_id = sha2(concat(lit(f"{secret}:"), "patient_id"), 256).alias("subject_id")
    day_offset = datediff("claim_date", "index_date").alias("day_offset")
    events_df = materialize(
        history_df.select("patient_id", day_offset, *CODE_KEY).distinct()
    )

    def join_common_values(
        df: DataFrame, reference_df: DataFrame, column: str
    ) -> DataFrame:
        counts_df = reference_df.groupBy("code_type", column).agg(
            count_distinct("patient_id").alias("patients")
        )
        common_df = counts_df.filter(col("patients") >= min_patients).withColumn(
            f"common_{column}", col(column)
        )
        return Lookup.of(common_df.drop("patients")).join(
            df, ["code_type", column], "left"
        )

    codes_df = join_common_values(events_df, events_df, "code").withColumn(
        "family", left("code", lit(CODE_FAMILY_LENGTH))
    )
    masked_df = join_common_values(
        codes_df, codes_df.filter("common_code IS NULL"), "family"
    ).select(
        subject_id,
        "day_offset",
        "code_type",
        coalesce("common_code", "common_family").alias("code"),
        expr(
            "nvl2(common_code, 'full', nvl2(common_family, 'family', 'hidden'))"
        ).alias("detail"),
    )
    return masked_df.distinct()


def cohort_masked_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str = "release-1",
    saved_dir: str | None = None,
) -> DataFrame:
    """Export cohort histories without patient ids, claim numbers, providers, dates or rare codes.

    Anyone who knows ``secret`` can check whether an id is in the release, so override the default for real
    data. Share only the ``masked_release`` directory, because earlier releases are stored next to it.
    """
    population = Population.from_folder(spark, data_dir, saved_dir)
    history_df = population.dated_codes(patients=build_cohort_lookup(population))
    return TableStore(spark, output_dir).write(
        RELEASE_TABLE, mask_histories(history_df, secret)
    )

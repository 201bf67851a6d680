"""Command-line entry points for the streaming jobs.

``landing_dir`` receives the claims files, ``data_dir`` holds the static tables, and ``output_dir``
stores results and checkpoints. Without a ``poll_interval``, a job processes the available files and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.lookup import Lookup
from claimloom.plans.design import COMBINED_LIST
from claimloom.plans.study import Study
from claimloom.sources.store import TableStore
from claimloom.streaming import codes, pairing, patients
from claimloom.streaming.arrivals import LandingZone


def follow_cohort_entries(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    poll_interval: str = "",
) -> DataFrame:
    """Update the combined patient list, recording each patient's cohort entry time."""
    landing_zone = LandingZone(spark, landing_dir, poll_interval=poll_interval)
    code_list = Study.from_folder(spark, data_dir).code_list
    return patients.track_cohort_entries(
        landing_zone, code_list, TableStore(spark, output_dir)
    )


def follow_patient_status(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    poll_interval: str = "",
) -> DataFrame:
    """Update each source A patient's claim span, first diagnosis date and new-patient status."""
    landing_zone = LandingZone(spark, landing_dir, poll_interval=poll_interval)
    code_list = Study.from_folder(spark, data_dir).code_list
    return patients.track_patient_status(
        landing_zone, code_list, TableStore(spark, output_dir)
    )


def follow_stacked_codes(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    poll_interval: str = "",
) -> DataFrame:
    """Unpivot and tag the cohort's incoming source A claim codes, writing each distinct row once."""
    landing_zone = LandingZone(spark, landing_dir, poll_interval=poll_interval)
    study = Study.from_folder(spark, data_dir)
    store = TableStore(spark, output_dir)
    cohort_lookup = Lookup.of(study.find_patients(COMBINED_LIST))
    return codes.append_stacked_codes(
        landing_zone, study.code_list, cohort_lookup, store
    )


def follow_weekly_counts(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    poll_interval: str = "",
) -> DataFrame:
    """Update patient counts per service week and disease group, counting late claims separately."""
    landing_zone = LandingZone(spark, landing_dir, poll_interval=poll_interval)
    code_list = Study.from_folder(spark, data_dir).code_list
    return codes.track_weekly_counts(
        landing_zone, code_list, TableStore(spark, output_dir)
    )


def follow_paired_lines(
    spark: SparkSession, landing_dir: str, output_dir: str, poll_interval: str = ""
) -> DataFrame:
    """Join source B headers to their charge lines, waiting up to 30 days for either side."""
    landing_zone = LandingZone(spark, landing_dir, poll_interval=poll_interval)
    return pairing.join_headers_and_lines(landing_zone, TableStore(spark, output_dir))

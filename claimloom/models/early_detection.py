"""Predict which patients will be diagnosed within a year, using claims before a cutoff date."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    datediff,
    explode,
    floor,
    lit,
    size,
    split,
    try_divide,
    when,
    xxhash64,
)

from claimloom.models.logistic import INTERCEPT, Logistic, indicator_features
from claimloom.operators.combine import union_all
from claimloom.operators.ranking import add_position_within_group
from claimloom.plans.population import Population
from claimloom.scratch import materialize
from claimloom.session import run_concurrently
from claimloom.sources.store import TableStore

log = logging.getLogger(__name__)

MODELS_TABLE = "detection_models"
METRICS_TABLE = "detection_metrics"
RISKS_TABLE = "detection_risks"

ACTIVE_DAYS = 365
HORIZON_MONTHS = 12
# A code is selected as a feature if its G-test against the label has p < 0.001 in the training folds.
MIN_G_STATISTIC = 10.83
# Standard deviation of the zero-mean prior on each coefficient.
PRIOR_STDDEV = 0.5
RISK_BINS = 100_000


def build_detection_examples(population: Population, cutoff: dt.date) -> DataFrame:
    """Return patient_id, label and feature ``names`` for patients active and undiagnosed at ``cutoff``.

    The feature "<code_type>:<code>" indicates that the code was billed in the year before the cutoff.
    """
    codes = population.mark_listed(population.dated_codes())
    is_recent = datediff(lit(cutoff), "claim_date").between(1, ACTIVE_DAYS)
    events = codes.filter(is_recent | col("is_listed")).select(
        "patient_id",
        when(is_recent, concat_ws(":", "code_type", "code")).alias("name"),
        when(col("is_listed"), col("claim_date")).alias("diagnosed"),
    )
    patients = (
        events.distinct()
        .groupBy("patient_id")
        .agg(
            collect_set("name").alias("names"),
            coalesce(F.min("diagnosed"), lit(dt.date.max)).alias("diagnosed"),
        )
    )
    label = col("diagnosed") < add_months(lit(cutoff), HORIZON_MONTHS)
    eligible = patients.filter((size("names") > 0) & (col("diagnosed") >= lit(cutoff)))
    return eligible.select("patient_id", label.cast("int").alias("label"), "names")


def fit_detector(train_df: DataFrame) -> Logistic:
    """Select the codes significantly associated with the label and fit a ridge logistic regression.

    The model has at most one term per code, so its size is bounded by the code systems.
    """
    [(num_patients, base_rate)] = train_df.select(count("*"), avg("label")).collect()
    code_stats = (
        train_df.select("label", explode("names").alias("name"))
        .groupBy("name")
        .agg(count("*").alias("holders"), avg("label").alias("rate"))
    )
    rate, baseline = col("rate"), lit(base_rate)
    kl_divergence = sum(
        coalesce(observed * F.log(try_divide(observed, expected)), lit(0.0))
        for observed, expected in ((rate, baseline), (1 - rate, 1 - baseline))
    )
    significant_codes = code_stats.filter(
        2 * col("holders") * kl_divergence > MIN_G_STATISTIC
    )
    feature_names = sorted(row["name"] for row in significant_codes.collect())
    penalty = 1 / (2 * PRIOR_STDDEV**2 * max(num_patients, 1))
    return Logistic.fit(
        indicator_features(train_df, "names", feature_names),
        feature_names,
        penalty,
        tol=1e-4,
    )


def cross_validate(examples: DataFrame, store: TableStore, folds: int = 5) -> DataFrame:
    """Score each patient with a model fitted to the other folds. Saves models, risks and metrics."""
    hashed = materialize(examples.withColumn("lot", xxhash64("patient_id")))
    fold_col = (col("position") % folds).cast("int").alias("fold")
    numbered = add_position_within_group(hashed, [], ["lot", "patient_id"])
    dataset = materialize(numbered.select("patient_id", "label", fold_col, "names"))

    def fit_and_score_fold(fold: int) -> tuple[DataFrame, DataFrame]:
        model = fit_detector(dataset.filter(col("fold") != fold))
        test_df = indicator_features(
            dataset.filter(col("fold") == fold), "names", model.names
        )
        return model.terms(store.spark).withColumn("fold", lit(fold)), model.score(
            test_df, "risk"
        )

    terms, predictions = zip(
        *run_concurrently(store.spark, fit_and_score_fold, range(folds))
    )
    store.write(MODELS_TABLE, _with_feature_definitions(union_all(terms)))
    risks = store.write(RISKS_TABLE, union_all(predictions).drop("names", "features"))
    metrics = store.write(METRICS_TABLE, compute_ranking_metrics(risks)).first()
    log.info("Area under the ROC curve on held-out patients: %s", metrics["roc_area"])
    return risks


def compute_ranking_metrics(risks: DataFrame) -> DataFrame:
    """Return one row with the patient count, positive count and ROC AUC (null if there is only one class).

    The AUC is computed over a fixed number of narrow risk bins to avoid sorting all patients.
    """
    bins = risks.groupBy(floor(col("risk") * RISK_BINS).alias("bin")).agg(
        F.sum("label").alias("positive"), F.sum(1 - col("label")).alias("negative")
    )
    negatives_below = (
        F.sum("negative").over(Window.orderBy("bin")) - col("negative") / 2
    )
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "sum(positive + negative) AS patients",
        "sum(positive) AS positives",
        "try_divide(try_divide(sum(positive * outranked), sum(positive)), sum(negative)) AS roc_area",
    )


def _with_feature_definitions(terms: DataFrame) -> DataFrame:
    is_code = col("feature") != INTERCEPT
    parts = when(is_code, split("feature", ":", 2))
    return terms.withColumns(
        {
            "code_type": parts[0],
            "code": parts[1],
            "within_days": when(is_code, ACTIVE_DAYS),
        }
    )


def early_detection_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = dt.date(2016, 7, 1),
    saved_dir: str | None = None,
) -> DataFrame:
    """Return each undiagnosed patient's out-of-fold risk of a first listed diagnosis within a year."""
    examples = build_detection_examples(
        Population.from_folder(spark, data_dir, saved_dir), cutoff
    )
    return cross_validate(examples, TableStore(spark, output_dir))

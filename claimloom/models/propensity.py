"""Propensity scores and inverse probability of treatment weighting (IPTW)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from claimloom.cohorts.index import build_cohort_lookup
from claimloom.functions.codes import CODE_KEY
from claimloom.journeys.history import is_in_baseline
from claimloom.models.logistic import Logistic, indicator_features
from claimloom.operators.combine import union_all
from claimloom.plans.population import Population
from claimloom.scratch import compute_metrics, materialize
from claimloom.sources.store import TableStore

COEFFICIENTS_TABLE = "propensity_coefficients"


def build_propensity_inputs(population: Population) -> DataFrame:
    """Return each cohort patient's ``treated`` flag (on or after the index date) and baseline ``conditions``."""
    code_sets = union_all(
        population.code_sets(role).withColumn("role", lit(role))
        for role in ("condition", "therapy")
    )
    history = population.dated_codes(patients=build_cohort_lookup(population))
    events = history.join(code_sets, CODE_KEY, "left").select(
        "patient_id",
        F.expr("role <=> 'therapy' AND claim_date >= index_date").alias("treats"),
        when((col("role") == "condition") & is_in_baseline(), col("set_name")).alias(
            "condition"
        ),
    )
    return (
        events.distinct()
        .groupBy("patient_id")
        .agg(
            bool_or("treats").alias("treated"),
            collect_set("condition").alias("conditions"),
        )
    )


def compute_propensity_weights(
    patients: DataFrame, store: TableStore, penalty: float = 0.005
) -> DataFrame:
    """Regress ``treated`` on ``conditions``, save the model, and return inverse-probability weights."""
    conditions = patients.select(explode("conditions").alias("name"))
    feature_names = sorted(conditions.select(collect_set("name")).first()[0])
    labelled = patients.withColumn("label", col("treated").cast("double"))
    train_df = indicator_features(labelled, "conditions", feature_names)
    model = Logistic.fit(train_df, feature_names, penalty, tol=1e-13, maxIter=500)
    store.write(COEFFICIENTS_TABLE, model.terms(store.spark))
    return model.score(train_df, "propensity").selectExpr(
        "patient_id",
        "treated",
        "propensity",
        "1 / if(treated, propensity, 1 - propensity) AS weight",
    )


def compute_covariate_balance(weighted_patients: DataFrame) -> DataFrame:
    """Return each condition's prevalence in treated and untreated patients, unweighted and by ``weight``.

    Differences are standardized mean differences, using the pooled, unweighted standard deviation.
    By convention, groups are considered balanced below 0.1.
    """
    aggregations = {
        "treated_share": F.expr("count_if(treated)"),
        "untreated_share": F.expr("count_if(NOT treated)"),
        "weighted_treated_share": F.expr("sum(if(treated, weight, 0))"),
        "weighted_untreated_share": F.expr("sum(if(treated, 0, weight))"),
    }
    totals = compute_metrics(weighted_patients, **aggregations)
    prevalence = (
        weighted_patients.withColumn("condition", explode("conditions"))
        .groupBy("condition")
        .agg(
            *(
                try_divide(expr, lit(totals[name])).alias(name)
                for name, expr in aggregations.items()
            )
        )
    )
    treated, untreated, weighted_treated, weighted_untreated = map(col, aggregations)
    pooled_stddev = sqrt((treated * (1 - treated) + untreated * (1 - untreated)) / 2)
    return prevalence.withColumns(
        {
            "difference": try_divide(treated - untreated, pooled_stddev),
            "weighted_difference": try_divide(
                weighted_treated - weighted_untreated, pooled_stddev
            ),
        }
    )


def treatment_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Return each cohort patient's propensity score and weight, given their baseline conditions."""
    patients = materialize(
        build_propensity_inputs(Population.from_folder(spark, data_dir, saved_dir))
    )
    return compute_propensity_weights(patients, TableStore(spark, output_dir))


def propensity_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Report how well the propensity weights balance each condition between treated and untreated patients."""
    patients = materialize(
        build_propensity_inputs(Population.from_folder(spark, data_dir, saved_dir))
    )
    weights = compute_propensity_weights(patients, TableStore(spark, output_dir))
    return compute_covariate_balance(
        weights.join(patients.drop("treated"), "patient_id")
    )

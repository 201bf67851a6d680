"""Provider networks built from referrals or shared patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from claimloom.functions.identifiers import is_usable_npi
from claimloom.operators.combine import union_all
from claimloom.operators.communities import find_communities
from claimloom.operators.lookup import Lookup
from claimloom.operators.overlap import overlapping_pairs
from claimloom.operators.pagerank import pagerank
from claimloom.scratch import materialize
from claimloom.sources.feeds import SOURCES_WITH_PROVIDERS
from claimloom.sources.layouts import BilledSource
from claimloom.sources.warehouse import Warehouse


def build_referral_edges(
    warehouse: Warehouse, sources: Sequence[BilledSource] = SOURCES_WITH_PROVIDERS
) -> DataFrame:
    """Return referral edges with their distinct patient count and share of the referrer's total."""
    referrals = union_all(
        warehouse[source.table].select(
            col(source.referring_npi).alias("from_npi"),
            col(source.treating_npi).alias("to_npi"),
            source.patient.patient_id(),
        )
        for source in sources
    )
    edges = materialize(
        referrals.filter(is_usable_npi("from_npi") & is_usable_npi("to_npi"))
        .filter("from_npi != to_npi AND patient_id IS NOT NULL")
        .groupBy("from_npi", "to_npi")
        .agg(count_distinct("patient_id").alias("patient_count"))
    )
    referrer_totals = Lookup.of(
        edges.groupBy("from_npi").agg(F.sum("patient_count").alias("sent"))
    )
    return referrer_totals.join(edges, "from_npi").selectExpr(
        "from_npi", "to_npi", "patient_count", "patient_count / sent AS out_share"
    )


def count_shared_patients(
    warehouse: Warehouse,
    min_shared: int = 3,
    sources: Sequence[BilledSource] = SOURCES_WITH_PROVIDERS,
) -> DataFrame:
    """Return provider pairs with at least ``min_shared`` patients in common, and their Jaccard index."""
    visits = union_all(
        warehouse[source.table].select(source.npi(), source.patient.patient_id())
        for source in sources
    )
    patient_panels = (
        visits.filter(is_usable_npi("npi")).dropna().toDF("item", "basket").distinct()
    )
    return overlapping_pairs(materialize(patient_panels), min_shared).selectExpr(
        "item_a AS npi_a",
        "item_b AS npi_b",
        "overlap AS shared_patients",
        "overlap / (size_a + size_b - overlap) AS jaccard",
    )


def referral_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed provider referral network from sources A and B."""
    return build_referral_edges(Warehouse.from_folder(spark, data_dir))


def shared_patient_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider pairs that share at least three patients."""
    return count_shared_patients(Warehouse.from_folder(spark, data_dir))


def provider_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank and number of referrers in the referral network."""
    edges = referral_edges(spark, data_dir)
    ranks = pagerank(
        edges.selectExpr("from_npi AS src", "to_npi AS dst", "out_share AS share")
    )
    return ranks.selectExpr("node AS npi", "score", "in_degree AS referrers")


def provider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of providers who share many patients with each other and few with other groups.

    Returns one row per provider in the shared-patient network. ``community_id`` is the community's lowest
    NPI, and ``inside_share`` is the fraction of the provider's edge weight within the community.
    """
    provider_pairs = shared_patient_network(spark, data_dir)
    edges = provider_pairs.selectExpr(
        "npi_a AS src", "npi_b AS dst", "shared_patients AS weight"
    )
    return find_communities(edges).selectExpr(
        "node AS npi", "community AS community_id", "community_size", "inside_share"
    )

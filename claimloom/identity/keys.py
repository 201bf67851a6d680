"""Detect patient ID collisions and resolve split identities using patient tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    lit,
    sort_array,
    split,
    when,
)

from claimloom.functions.identifiers import clean_token
from claimloom.operators.combine import union_all
from claimloom.operators.components import connected_components
from claimloom.sources.feeds import ALL_SOURCES, SOURCE_C
from claimloom.sources.layouts import ClaimSource
from claimloom.sources.warehouse import Warehouse

# Prefix for patient ID nodes. It sorts before every token name, so each component is labelled by an ID.
ID_PREFIX = "#"


def find_id_collisions(
    warehouse: Warehouse, sources: Sequence[ClaimSource] = ALL_SOURCES
) -> DataFrame:
    """Find patient IDs that more than one (token, zip) pair concatenates to.

    The size of ``tokens`` is bounded by the ID's length, which limits the possible split points.
    """
    id_parts = union_all(
        warehouse[source.table].select(
            source.patient.patient_id(),
            source.patient.token().alias("token"),
            source.patient.zip_code().alias("zip_code"),
        )
        for source in sources
    )
    pair_counts = id_parts.dropna().groupBy("patient_id", "token", "zip_code").count()
    id_stats = pair_counts.groupBy("patient_id").agg(
        count("*").alias("pair_count"),
        sort_array(collect_list("token")).alias("tokens"),
        F.sum("count").alias("row_count"),
    )
    return id_stats.filter("pair_count > 1")


def build_token_edges(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Build (src, dst) edges between the tokens of each row, with nodes named ``<column>:<token>``."""
    token_nodes = [concat(lit(f"{name}:"), clean_token(name)) for name in key_columns]
    tokens = (
        df.select(*key_columns).distinct().select(array(*token_nodes).alias("tokens"))
    )
    return tokens.selectExpr(
        "array_min(tokens) AS src", "explode(tokens) AS dst"
    ).dropna()


def resolve_person_ids(warehouse: Warehouse) -> DataFrame:
    """Map each patient_id to a person_id, the smallest ID in its connected component.

    Each ID is linked to the tokens it is derived from. A feed's first token column holds source C's first key.
    """
    key_names = SOURCE_C.patient.token_columns

    def build_id_edges(source: ClaimSource) -> DataFrame:
        key = source.patient
        prefixes = (
            when(isnotnull(column), f"{name}:")
            for column, name in zip(key.token_columns, key_names)
        )
        node = concat(lit(ID_PREFIX), key.patient_id())
        token = concat(coalesce(*prefixes), clean_token(key.token()))
        return (
            warehouse[source.table]
            .select(node.alias("src"), coalesce(token, node).alias("dst"))
            .dropna()
        )

    edges = union_all(
        [
            build_token_edges(warehouse[SOURCE_C.table], key_names),
            *map(build_id_edges, ALL_SOURCES),
        ]
    )
    id_nodes = connected_components(edges).filter(col("node").startswith(ID_PREFIX))
    return id_nodes.selectExpr(
        "substr(node, 2) AS patient_id", "substr(component, 2) AS person_id"
    )


def cluster_tokens(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Cluster tokens into connected components, linking tokens that appear in the same row."""
    node_parts = split("node", ":", 2)
    return connected_components(build_token_edges(df, key_columns)).select(
        node_parts[0].alias("key_name"),
        node_parts[1].alias("token"),
        col("component").alias("cluster_id"),
        col("component_size").alias("cluster_size"),
    )


def patient_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs shared by different people because token and zip have no separator."""
    return find_id_collisions(Warehouse.from_folder(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster source C's three tokens into identities to link fragmented patient histories."""
    patients = Warehouse.from_folder(spark, data_dir)[SOURCE_C.table]
    return cluster_tokens(patients, SOURCE_C.patient.token_columns)

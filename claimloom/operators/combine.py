"""Unions, parent-child joins, and merging and comparison of table versions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from claimloom.operators.lookup import Lookup
from claimloom.operators.products import skew_aware_join
from claimloom.operators.spreading import spread


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_child_tables(parents: DataFrame, key: str, *children: DataFrame) -> DataFrame:
    """Left-join each child table to ``parents``, whose ``key`` must not be null.

    Adaptive query execution cannot split a skewed key on the right side of a left join, but it can
    split both sides of an inner join. This therefore uses an inner join, with a null-filled child
    row for each childless parent. Keys with many rows on both sides are split into blocks.
    """
    parent_keys = parents.select(key).distinct()
    joined = parents
    for child in children:
        unmatched_keys = parent_keys.join(
            child.select(key).distinct(), key, "left_anti"
        )
        joined = skew_aware_join(
            joined, child.unionByName(unmatched_keys, allowMissingColumns=True), key
        )
    return joined


def overlay(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the rows for each ``key`` from the last layer containing it, using null-safe equality.

    The first layer is assumed to be the largest. It is joined only once, to the keys of all other layers.
    """
    if len(layers) == 1:
        return layers[0]
    indexed_layers = [
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
    ]
    latest_layer_by_key = (
        union_all(indexed_layers[1:])
        .groupBy(*(col(name).alias(f"_newest_{name}") for name in key))
        .agg(F.max("_layer").alias("_newest"))
    )
    join_conditions = [col(name).eqNullSafe(col(f"_newest_{name}")) for name in key]
    joined = union_all(indexed_layers).join(
        latest_layer_by_key, join_conditions, "left"
    )
    return joined.filter("_layer = coalesce(_newest, 0)").select(*layers[0].columns)


def merge_layers(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the same rows as ``overlay``, for tables too large to shuffle in full.

    First finds the key hashes that occur in more than one layer. If those fit in memory, rows with
    any other key bypass the shuffle.
    """
    if len(layers) == 1:
        return layers[0]
    hashed = [layer.withColumn("_key_hash", xxhash64(*key)) for layer in layers]
    layer_keys = union_all(
        layer.select("_key_hash", lit(i).alias("_layer"))
        for i, layer in enumerate(hashed)
    )
    key_flags = (
        spread(layer_keys, "_key_hash")
        .groupBy("_key_hash")
        .agg(expr("min(_layer) < max(_layer) AS _shared"))
    )
    shared_keys = Lookup.of(key_flags.filter("_shared").select("_key_hash"))
    if not shared_keys.fits_in_memory():
        return overlay(layers, key)
    merged = overlay(
        [shared_keys.join(layer, "_key_hash", "left_semi") for layer in hashed], key
    )
    return (
        shared_keys.join(union_all(hashed), "_key_hash", "left_anti")
        .unionByName(merged)
        .select(*layers[0].columns)
    )


def compare_versions(old: DataFrame, new: DataFrame, key: str, how: str) -> DataFrame:
    """Join two versions of a table, each unique on ``key``, as struct columns ``old`` and ``new``.

    A struct is null if the key is missing from that version. Structs are equal when all their
    fields are equal, including nulls.
    """
    before = old.select(key, struct(*old.columns).alias("old"))
    after = new.select(key, struct(*old.columns).alias("new"))
    return before.join(after, key, how)

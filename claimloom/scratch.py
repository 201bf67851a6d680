"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from claimloom.session import changed_settings
from claimloom.sources.files import FileSystem

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimloom-")
        FileSystem(spark, checkpoint_dir).remove_on_exit(checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back.

    The result survives executor loss, supports column pruning and gives Spark accurate size
    statistics. It is deleted by ``drop_materialized`` or when the application exits. With
    ``free_shuffles``, Spark deletes the upstream shuffle files immediately instead of waiting for
    garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with changed_settings(spark, SHUFFLE_CLEANUP_SETTINGS if free_shuffles else {}):
        df.write.parquet(path, mode="errorifexists")
    FileSystem(spark, path).remove_on_exit(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_folders.pop(df, None):
            FileSystem(df.sparkSession, path).remove_folder(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``; this has less overhead than ``materialize`` for narrow tables read in full.

    A checkpoint inherits Spark's size estimate, which is squared by every self-join until query
    planning stalls. A loop that self-joins its state must therefore also ``materialize`` it.
    """
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def compute_metrics(df: DataFrame, **metrics: Column) -> dict:
    """Compute named aggregates over the whole DataFrame.

    ``observe`` would avoid this scan, but in Spark 4.1 using it once makes fitted MLlib models
    unserialisable for the rest of the session.
    """
    [metrics_row] = df.select(
        *(metric.alias(name) for name, metric in metrics.items())
    ).collect()
    return metrics_row.asDict()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return the result along with the metrics computed on it."""
    materialized_df = materialize(df)
    return materialized_df, compute_metrics(materialized_df, **metrics)

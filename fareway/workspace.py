"""Where jobs read their input tables and write their own tables.

Input tables are Parquet datasets named after the table inside one folder.
Everything a job writes (landed topics, staging, gold tables, stream
progress) goes below the shared folder the cluster names in
``spark.checkpoint.dir``, in a fresh sub-folder per run unless the caller
passes an explicit location to resume from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A pattern for the same table that streams read whether it is one file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep tables or stream "
            "progress need a shared folder"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/fareway/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, cutting its lineage.

    Used where one derived table feeds several later steps, so it is
    computed once and survives the loss of the executors that built it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

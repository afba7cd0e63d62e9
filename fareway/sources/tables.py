"""Table sources and sinks: snapshots and control tables.

Tables are addressed by path (a folder of Parquet files by default), so the
same jobs run against a local folder, a cluster file system or object
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def snapshot_write(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace a table's rows and schema with ``df``; return the table as written."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def control_table_write(spark: SparkSession, path: str, query_text: str) -> None:
    """Store one query definition as a one-row table."""
    spark.createDataFrame([(query_text,)], "query_string string").write.mode("overwrite").parquet(path)


def control_table_query(spark: SparkSession, path: str) -> DataFrame:
    """Run the SQL query stored in a one-row control table."""
    text = spark.read.parquet(path).first()["query_string"]
    return spark.sql(text)

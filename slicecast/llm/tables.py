"""Intermediate tables of the corpus jobs, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecast.session import new_work_dir
from slicecast.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so that no later step computes it again.

    The files lie in the shared checkpoint folder, where they outlive a lost executor.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

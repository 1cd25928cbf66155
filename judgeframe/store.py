"""Reading and writing the judge's tables as Parquet.

A store is a folder holding one ``<name>.parquet`` file or folder per table.
Jobs never change a table in place: they write a new snapshot folder and read
it back, which also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from judgeframe.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the store folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def stored_as_folder(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table ``name`` is a folder of part files rather than one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a store with its declared schema (no schema inference:
    the Parquet footers are not read on the Spark driver)."""
    schema = TABLES.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name))


class Store:
    """Named tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and read it back.

    The path must not exist yet: a snapshot never replaces data.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Readers for the raw tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfpulse.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (``sitemaps``, ``payloads``, ``payload_lines`` ...)
    from a folder holding ``<name>.parquet`` files or directories."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored Parquet table, or an empty one where nothing has been written
    yet.  Any other problem with reading it is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, root).payloads``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

"""Reading document tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.session import work_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet`` with the schema of its files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    The written table cuts the lineage, outlives lost executors, is computed
    once however often it is read, and gives the optimizer a real size to
    choose join strategies by.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns, each made longer until ``df`` has none like it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found

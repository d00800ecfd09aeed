"""Report order and 1-based positions without funnelling rows into one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task.  Instead rows are range-partitioned on the sort keys, sorted within
each partition and numbered there; a per-partition count (one row per
partition, a bounded table) gives each partition its offset.  The numbered
rows are checkpointed first so both uses see the same partitioning, even
after a lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.session import checkpoint_root


def sort_columns(dims: list[str], period: str | None = None) -> list[Column]:
    """Each dimension ascending with nulls last (binary code-point order),
    then the period ascending."""
    cols = [F.col(d).asc_nulls_last() for d in dims]
    if period:
        cols.append(F.col(period).asc_nulls_last())
    return cols


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in ``order``, which must be a total
    order (ties get an arbitrary but gap-free numbering)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    numbered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_mid", "_first", "_n", "_offset"))

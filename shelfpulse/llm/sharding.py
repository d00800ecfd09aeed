"""Shuffled shards by a two-pass external shuffle.

The first pass scatters records over buckets that fit in a task's memory,
with seeded hashes; the second puts each bucket in random order
(Fisher-Yates with a seed of its own) and lays the buckets of a shard end to
end.  A record's shard depends on its id and the number of shards alone: it
is the shard with the highest hash for that id, so one more shard takes
records only into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfpulse.llm.storage import free_names


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """The shard, of ``shards``, with the highest seeded hash for an id."""
    ranked = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                         lambda k: F.struct(F.xxhash64(F.lit(seed), doc_id, k).alias("h"), k.alias("k")))
    return F.array_max(ranked)["k"]


def _shuffle_bucket(seed: int):
    def shuffled(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, bucket = (k.as_py() for k in key)
        first, tie = rows.column_names[-2:]
        rows = rows.sort_by([("doc_id", "ascending"), (tie, "ascending")])
        order = np.random.default_rng([seed, shard, bucket]).permutation(rows.num_rows)
        slots = rows.column(first)[0].as_py() + np.arange(rows.num_rows)
        kept = rows.take(pa.array(order)).select(rows.column_names[:-4])
        return (kept.append_column("shard", pa.array(np.full(rows.num_rows, shard), pa.int32()))
                .append_column("slot", pa.array(slots, pa.int64())))
    return shuffled


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20) -> DataFrame:
    """All columns of ``docs`` with each record's ``shard`` and ``slot`` (its
    place in the shard, without gaps from 0).

    The same rows and seed give the same order however the table is split,
    also after a task is run again.  Null ids and texts are records like any
    other; rows with equal id and text are interchangeable.  Columns of
    ``docs`` that are called ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = docs.agg(F.sum(text_bytes)).first()[0] or 0
    per_shard = total // (shards * bucket_bytes) + 1
    shard, bucket, first, tie = free_names(docs, "in_shard", "in_bucket", "first_slot", "tie")
    keyed = docs.select("*", shard_of(F.col("doc_id"), shards, seed).alias(shard), F.xxhash64("text").alias(tie)).withColumn(
        bucket, F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", tie), F.lit(per_shard)))
    sizes = keyed.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(shard, bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(first))
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return (keyed.join(firsts, [shard, bucket]).select(*docs.columns, shard, bucket, first, tie)
            .groupBy(shard, bucket).applyInArrow(_shuffle_bucket(seed), schema))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=<n>`` of its own, every file in
    slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

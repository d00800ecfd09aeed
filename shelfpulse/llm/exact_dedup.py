"""Exact deduplication against a persistent digest index.

The index is a Parquet table of one row per distinct text, bucketed and
sorted by the text's digest.  A batch of documents is deduplicated by a
sort-merge anti-join with the index, which needs no shuffle on the index's
side, and the texts that are new are appended to it.

Two texts are equal when they are identical after all ASCII white space is
removed.  A null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's length in code points and the SHA-256 of its
    normalised form, one row per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("n_points"),
                       F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"))


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 24) -> DataFrame:
    """The digest index at ``path`` under the catalog name ``table``.

    Creates it if there is none.  A catalog that forgets its tables with the
    session attaches to the files again; ``buckets`` must then be the number
    the index was made with.
    """
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT)
        USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS
        LOCATION '{path}'""")
    return spark.table(table)


def deduplicate(docs: DataFrame, table: str, path: str, buckets: int = 24) -> DataFrame:
    """Deduplicate ``docs`` among themselves and against the index, and add
    the new texts to the index.

    Of equal texts that the index does not know, the one with the most code
    points stays, then the smallest ``doc_id`` (null ids last); of a text it
    knows, none stays but the document the index names.  Returns one row per
    document: ``doc_id``, ``keep_id`` (the document that stays),
    ``group_size`` (rows of this batch with that text), ``kept`` and
    ``text_sha256``.  An empty table gives no rows and leaves the index as it
    was; columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    digests = stored(text_digests(docs), "digests")
    best = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = stored(digests.groupBy("text_sha256").agg(
        best["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index = open_index(spark, table, path, buckets)
    new = groups.join(index.hint("merge"), "text_sha256", "left_anti")
    (new.select("text_sha256", "keep_id").repartition(buckets, "text_sha256")
     .write.insertInto(table))
    # Written out so that both sides of the last join are plain shuffles,
    # which adaptive execution can split where one text has very many copies.
    resolved = stored(groups.select("text_sha256", "group_size")
                      .join(spark.table(table).hint("merge"), "text_sha256"), "digest-winners")
    return digests.join(resolved, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

"""Payload sources: the line table, landed JSON Lines files, and the strict
parse that splits lines into loadable listings and quarantined junk."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpulse.functions.jsonl import with_parsed_columns
from shelfpulse.schemas import PAYLOAD_LINES

LINE_KEYS = ["scrape_job_id", "line_no"]

# landing/sitemap_uid=<uid>/snapshot_date=<YYYY-MM-DD>/<scrape_job_id>.jsonl
_UID_IN_PATH = r"sitemap_uid=([^/]+)/"
# A payload is a file <job>.jsonl, or a folder of that name (also as <column>=<job>.jsonl) that Spark wrote.
_JOB_IN_PATH = r"/(?:[^/=]+=)?([^/=]+)\.jsonl(?:/[^/]+)?$"

LOOKUPS = 16  # files looked up at a time


def parse_payload_lines(lines: DataFrame) -> DataFrame:
    """Add ``trimmed``, ``status`` and ``fields`` to every line row.

    Copies of a line (same job and line number) stay copies; callers decide
    where to collapse them, usually inside an aggregation they already need.
    """
    return with_parsed_columns(lines, "line").select(*lines.columns, "trimmed", "status", "fields")


def distinct_parsed_lines(lines: DataFrame, keep: Column) -> DataFrame:
    """Parse every line once and keep one row per (job, line number) among
    those matching ``keep``.

    The condition is applied above the copy-collapsing window: a filter on
    the parse result placed lower would be pushed into the scan with the
    whole parse expression copied into it, parsing every line twice.

    Copies have to meet in one task anyway, so the raw lines are shuffled and
    then parsed, not the other way round.
    """
    parsed = parse_payload_lines(lines.repartition(*LINE_KEYS))
    w = Window.partitionBy(*LINE_KEYS).orderBy("line")
    return (parsed.withColumn("_copy", F.row_number().over(w))
            .where((F.col("_copy") == 1) & keep).drop("_copy"))


def read_payloads(lines: DataFrame) -> DataFrame:
    """One row per distinct kept line: scrape_job_id, line_no, sitemap_uid,
    fields.  Blank, malformed and non-object lines are dropped."""
    return (distinct_parsed_lines(lines, F.col("status") == "kept")
            .select("scrape_job_id", "line_no", "sitemap_uid", "fields"))


def invalid_payload_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct dropped line with its reason: ``blank``,
    ``not_object`` or ``malformed``."""
    return (distinct_parsed_lines(lines, F.col("status") != "kept")
            .select("scrape_job_id", "line_no", "sitemap_uid", "line", F.col("status").alias("reason")))


def existing_paths(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of the files and folders that exist, in any store that Spark can
    read.  They are looked up side by side, since a remote store answers slowly."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf, path_of = spark.sparkContext._jsc.hadoopConfiguration(), hadoop.Path

    def exists(path: str) -> bool:
        place = path_of(path)
        return place.getFileSystem(conf).exists(place)

    with ThreadPoolExecutor(LOOKUPS) as pool:
        return {path for path, there in zip(paths, pool.map(exists, paths)) if there}


def read_landed_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read landed payload files into the line table's shape.  No other file
    is listed or opened.

    ``line_no`` is the 1-based position of the line in its file.  Files are
    split like any text source; each line's position is its block's offset
    (lines in earlier blocks of the file, from a small per-block count) plus
    its rank inside the block, so no file has to pass through one task.
    """
    if not paths:
        return spark.createDataFrame([], PAYLOAD_LINES)
    # Spark takes paths as patterns.
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]
    raw = (spark.read.schema("value string").option("lineSep", "\n").text(literal)
           .select(
               F.col("value").alias("line"),
               F.col("_metadata.file_path").alias("file_path"),
               F.col("_metadata.file_block_start").alias("block_start"),
               F.monotonically_increasing_id().alias("_mid"),
           ))
    blocks = (raw.groupBy("file_path", "block_start")
              .agg(F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n")))
    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    return (raw.join(blocks, ["file_path", "block_start"])
            .select(
                F.regexp_extract("file_path", _JOB_IN_PATH, 1).alias("scrape_job_id"),
                (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + 1).alias("line_no"),
                F.regexp_extract("file_path", _UID_IN_PATH, 1).alias("sitemap_uid"),
                F.regexp_replace("line", "\r$", "").alias("line"),
            ))

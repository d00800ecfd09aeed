"""Streaming job status: apply status events to the job ledger as they
arrive, in arrival (``event_id``) order, the way a live system sees them.

The state between micro-batches is a table of the events of jobs in flight.
Each micro-batch adds its own events, folds them with the same rules as the
batch job, moves jobs that are finished or failed to the table of ended jobs,
and writes what is left as the next state.  Events of ended jobs are dropped
before that, so they change nothing and leave no state.  Every write goes to a
folder of its micro-batch and reads only earlier ones, so a replayed batch
adds the same rows again, and readers drop copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.operators.jobs import fold_job_events
from shelfpulse.schemas import JOB_EVENTS
from shelfpulse.session import checkpoint_root
from shelfpulse.sources.tables import read_if_written

TERMINAL = ("finished", "failed")
BATCH = T.StructField("batch_id", T.LongType())
ENDED = T.StructType([
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("scraper_job_id", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])


def _written(spark: SparkSession, out_dir: str, name: str, schema: T.StructType, before: int | None) -> DataFrame:
    """What micro-batches (those before one of them, if given) wrote."""
    rows = read_if_written(spark, os.path.join(out_dir, name), T.StructType([*schema.fields, BATCH]))
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _in_flight(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Events of the jobs in flight after the last micro-batch that left any.
    Jobs that have ended since are still in it."""
    events = _written(spark, out_dir, "in_flight", JOB_EVENTS, before)
    last = events.agg(F.max("batch_id")).first()[0]
    return events.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def apply_events(batch: DataFrame, batch_id: int, jobs: DataFrame, out_dir: str) -> None:
    """Apply one micro-batch of events to the tables under ``out_dir``."""
    spark = batch.sparkSession
    ended = _written(spark, out_dir, "ended", ENDED, batch_id)
    events = (batch.join(jobs.select("scrape_job_id"), "scrape_job_id", "left_semi").select(*JOB_EVENTS.fieldNames())
              .unionByName(_in_flight(spark, out_dir, batch_id)).dropDuplicates(["event_id"])
              .join(ended.select("scrape_job_id"), "scrape_job_id", "left_anti").checkpoint(eager=True))
    now_ended = (fold_job_events(events, F.struct("event_id")).where(F.col("status").isin(*TERMINAL))
                 .select(*ENDED.fieldNames()).checkpoint(eager=True))
    left = events.join(now_ended.select("scrape_job_id"), "scrape_job_id", "left_anti").select(*JOB_EVENTS.fieldNames())
    for name, rows in (("in_flight", left), ("ended", now_ended)):
        rows.write.mode("append").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))


def start_job_status_stream(spark: SparkSession, events_dir: str, jobs: DataFrame, out_dir: str,
                            checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the status stream over event files in ``events_dir``; it goes on
    from ``checkpoint_dir`` and ``out_dir`` where an earlier run stopped."""
    checkpoint_root(spark)
    return (spark.readStream.schema(JOB_EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(events_dir)
            .writeStream.foreachBatch(lambda batch, batch_id: apply_events(batch, batch_id, jobs, out_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def current_statuses(spark: SparkSession, out_dir: str, jobs: DataFrame) -> DataFrame:
    """One row per ledger job from what the stream wrote: ended jobs as they
    ended, jobs in flight by their events so far, the rest ``requested``."""
    ended = _written(spark, out_dir, "ended", ENDED, None).drop("batch_id").dropDuplicates(["scrape_job_id"])
    open_events = _in_flight(spark, out_dir).join(ended.select("scrape_job_id"), "scrape_job_id", "left_anti")
    known = ended.unionByName(fold_job_events(open_events, F.struct("event_id")))
    return (jobs.select("scrape_job_id", "sitemap_uid").join(known, "scrape_job_id", "left")
            .select("scrape_job_id", "sitemap_uid", F.coalesce("status", F.lit("requested")).alias("status"),
                    "scraper_job_id", "finished_at", "error_message"))

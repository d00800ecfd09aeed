"""Named source-tracking and job-ledger jobs over a folder of raw tables.

Dates default to the weekly run of Sunday 2025-01-05 (02:00 UTC), the
first run after a year of loads; each job takes its own ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.operators import jobs as J
from shelfpulse.operators import sitemaps as S
from shelfpulse.operators.snapshots import name_candidates, name_sitemaps, upsert_snapshots
from shelfpulse.schemas import JOB_LEDGER
from shelfpulse.session import work_folder
from shelfpulse.sources.tables import Tables, read_if_written

AS_OF = dt.date(2025, 1, 5)
RUN_TIME = dt.datetime(2025, 1, 5, 2, 0, tzinfo=dt.timezone.utc)


def _snapshots(t: Tables) -> DataFrame:
    return upsert_snapshots(t.payloads)


def sitemap_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sources with their (payload-derived) names, last snapshot date and
    count, most recently loaded first."""
    t = Tables(spark, root)
    named = name_sitemaps(t.sitemaps, name_candidates(t.payloads, t.payload_lines))
    sm = t.sitemaps.drop("name").join(named, "sitemap_uid")
    return S.sitemap_catalog(sm, _snapshots(t))


def refresh_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.refresh_status(t.sitemaps, _snapshots(t))


def stale_sitemaps(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    t = Tables(spark, root)
    return S.stale_sitemaps(t.sitemaps, _snapshots(t), as_of, days)


def upsert_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.upsert_sitemaps(t.sitemaps, t.scrape_requests)


def set_auto_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.set_auto_refresh(t.sitemaps, t.auto_refresh_requests)


def auto_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.auto_refresh_report(t.sitemaps, t.auto_refresh_requests)


def skip_loaded_today(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.skip_loaded_today(t.scrape_requests, t.payloads).select(
        "request_id", "sitemap_uid", "outcome", "snapshot_date")


def reconcile_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.reconcile_jobs(t.scrape_jobs, t.job_events)


def job_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return J.job_outcome_counts(reconcile_jobs(spark, root))


def scrape_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Success, failures and stuck jobs of each source by month."""
    t = Tables(spark, root)
    return J.scrape_health(t.scrape_jobs, t.job_events)


def source_freshness(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    t = Tables(spark, root)
    snaps = _snapshots(t)
    stale = S.stale_sitemaps(t.sitemaps, snaps, as_of, days)
    latest = J.latest_jobs(t.scrape_jobs, J.reconcile_jobs(t.scrape_jobs, t.job_events))
    return J.source_freshness(t.sitemaps, snaps, stale, latest, as_of)


def _ledger_of(jobs: DataFrame) -> DataFrame:
    return jobs.select("scrape_job_id", "sitemap_uid", "triggered_by",
                       F.lit(None).cast("string").alias("status"), "created_at")


def weekly_auto_refresh(spark: SparkSession, root: str, run_time: dt.datetime = RUN_TIME,
                        ledger_dir: str | None = None, days: int = 7) -> DataFrame:
    """Open one ``requested`` job per due source, append the new jobs to the
    ledger folder, and return them.  Rerunning for the same run time finds
    its jobs in the ledger and appends nothing."""
    t = Tables(spark, root)
    as_of = run_time.astimezone(dt.timezone.utc).date()
    stale = S.stale_sitemaps(t.sitemaps, _snapshots(t), as_of, days)
    ledger_dir = ledger_dir or os.path.join(work_folder(spark, "ledger"), "scrape_jobs")
    ledger = _ledger_of(t.scrape_jobs).unionByName(_read_ledger(spark, ledger_dir))
    new = J.weekly_refresh_jobs(ledger, stale, run_time).checkpoint(eager=True)
    new.write.mode("append").parquet(ledger_dir)
    return new


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_if_written(spark, path, JOB_LEDGER)


def trigger_scrapes(spark: SparkSession, root: str, sitemaps_dir: str | None = None,
                    ledger_dir: str | None = None) -> DataFrame:
    """Manual requests end to end: register or rename their sources, skip
    those already loaded that day, open a job for the rest.  Writes the
    updated sources to ``sitemaps_dir``, which must not exist yet, and appends
    the opened jobs to the ledger."""
    t = Tables(spark, root)
    work = work_folder(spark, "trigger")
    sitemaps_dir = sitemaps_dir or os.path.join(work, "sitemaps")
    ledger_dir = ledger_dir or os.path.join(work, "scrape_jobs")
    S.upsert_sitemaps(t.sitemaps, t.scrape_requests).write.parquet(sitemaps_dir)
    decisions = S.skip_loaded_today(t.scrape_requests, t.payloads)
    ledger = _ledger_of(t.scrape_jobs).unionByName(_read_ledger(spark, ledger_dir))
    out = J.manual_request_jobs(decisions, ledger).checkpoint(eager=True)
    opened = out.where(F.col("scrape_job_id").isNotNull()).select(
        "scrape_job_id", "sitemap_uid", "triggered_by", F.lit("requested").alias("status"),
        F.col("requested_at").alias("created_at"))
    opened.join(ledger.select("scrape_job_id"), "scrape_job_id", "left_anti").write.mode("append").parquet(ledger_dir)
    return out.select("request_id", "sitemap_uid", "outcome", "triggered_by", "scrape_job_id")

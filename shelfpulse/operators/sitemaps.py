"""Source (sitemap) tracking: catalog, refresh flags, freshness and manual
scrape requests.  One row per source or request; every step is a join or a
grouped aggregation on the source id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import utc_date
from shelfpulse.operators.ordering import with_position


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """Per source: last snapshot date and snapshot count."""
    return snapshots.groupBy("sitemap_uid").agg(
        F.max("snapshot_date").alias("last_snapshot_date"),
        F.count(F.lit(1)).alias("snapshot_count"))


def sitemap_catalog(sitemaps: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every registered source with its name, last snapshot date and count,
    most recently loaded first (never loaded last, then newest created)."""
    out = (sitemaps.join(snapshot_summary(snapshots), "sitemap_uid", "left")
           .select("sitemap_uid", F.col("name").alias("description"), "last_snapshot_date",
                   F.coalesce("snapshot_count", F.lit(0)).cast("bigint").alias("snapshot_count"),
                   "created_at"))
    order = [F.col("last_snapshot_date").desc_nulls_last(), F.col("created_at").desc(), F.col("sitemap_uid").asc()]
    return with_position(out, order).drop("created_at")


def refresh_status(sitemaps: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Weekly-refresh flag, creation time and last snapshot date per source,
    newest source first."""
    out = (sitemaps.join(snapshot_summary(snapshots), "sitemap_uid", "left")
           .select("sitemap_uid", "auto_scrape_enabled", "created_at",
                   F.col("last_snapshot_date").alias("last_scraped")))
    return with_position(out, [F.col("created_at").desc(), F.col("sitemap_uid").asc()])


def stale_sitemaps(sitemaps: DataFrame, snapshots: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Enabled sources with no snapshot dated within ``days`` before
    ``as_of`` (inclusive at both ends), never-loaded ones included."""
    as_of = _as_date(as_of)
    recent = snapshots.where(
        (F.col("snapshot_date") >= F.lit(as_of - dt.timedelta(days=days)))
        & (F.col("snapshot_date") <= F.lit(as_of))).select("sitemap_uid")
    return (sitemaps.where(F.col("auto_scrape_enabled"))
            .join(recent, "sitemap_uid", "left_anti").select("sitemap_uid"))


def upsert_sitemaps(sitemaps: DataFrame, requests: DataFrame) -> DataFrame:
    """Sources after merging scrape requests: unseen uids are added
    (refresh off, created at their first request); the reported name of a
    uid's latest request that has one replaces the stored name."""
    order = F.struct("requested_at", "request_id")
    per_uid = requests.groupBy("sitemap_uid").agg(
        F.max_by(F.col("sitemap_name"), F.when(F.col("sitemap_name").isNotNull(), order)).alias("_reported"),
        F.min("requested_at").alias("_first_request"))
    joined = sitemaps.join(per_uid, "sitemap_uid", "full")
    return joined.select(
        "sitemap_uid",
        F.coalesce("_reported", "name").alias("name"),
        F.coalesce("auto_scrape_enabled", F.lit(False)).alias("auto_scrape_enabled"),
        F.coalesce("created_at", "_first_request").alias("created_at"))


def refresh_changes(changes: DataFrame, sitemaps: DataFrame) -> DataFrame:
    """One row per (change, distinct listed uid) with whether it names a
    registered source."""
    listed = changes.select("change_id", "enabled", "requested_at",
                            F.explode(F.array_distinct("sitemap_uids")).alias("sitemap_uid"),
                            F.size(F.array_distinct("sitemap_uids")).alias("_listed"))
    known = sitemaps.select("sitemap_uid", F.lit(True).alias("_known"))
    return listed.join(known, "sitemap_uid", "left").withColumn("matched", F.coalesce("_known", F.lit(False))).drop("_known")


def set_auto_refresh(sitemaps: DataFrame, changes: DataFrame) -> DataFrame:
    """Refresh flag per source after applying all changes in
    (requested_at, change_id) order: the latest change listing a source
    decides; unknown uids are ignored."""
    hits = refresh_changes(changes, sitemaps).where(F.col("matched"))
    latest = hits.groupBy("sitemap_uid").agg(
        F.max_by("enabled", F.struct("requested_at", "change_id")).alias("_flag"))
    return (sitemaps.join(latest, "sitemap_uid", "left")
            .select("sitemap_uid", F.coalesce("_flag", "auto_scrape_enabled").alias("auto_scrape_enabled")))


def auto_refresh_report(sitemaps: DataFrame, changes: DataFrame) -> DataFrame:
    """Per change: how many listed uids matched a source, and an error for a
    single-uid change whose uid is unknown."""
    rows = refresh_changes(changes, sitemaps)
    per = rows.groupBy("change_id").agg(
        F.count_if("matched").alias("matched"), F.first("_listed").alias("listed"))
    out = changes.select("change_id", "enabled", "requested_at").join(per, "change_id", "left")
    return out.select(
        "change_id", "enabled", "requested_at",
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.when((F.col("listed") == 1) & (F.col("matched") == 0), F.lit("unknown sitemap_uid")).alias("error"))


def skip_loaded_today(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per manual request: ``skipped`` with the snapshot date when its source
    was loaded on the request's UTC date, not after it; else ``requested``."""
    earliest = (payloads.select("sitemap_uid", "scraped_at", utc_date("scraped_at").alias("_day"))
                .groupBy("sitemap_uid", "_day").agg(F.min("scraped_at").alias("_first_load")))
    req = requests.withColumn("_day", utc_date("requested_at"))
    joined = req.join(earliest, ["sitemap_uid", "_day"], "left")
    skipped = F.coalesce(F.col("_first_load") <= F.col("requested_at"), F.lit(False))
    return joined.select(
        "request_id", "sitemap_uid",
        F.when(skipped, F.lit("skipped")).otherwise(F.lit("requested")).alias("outcome"),
        F.when(skipped, F.col("_day")).alias("snapshot_date"),
        "triggered_by", "requested_at")

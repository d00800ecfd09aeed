"""Snapshots, winning loads and the registries a load updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import utc_date
from shelfpulse.functions.jsonl import is_string_member, product_key
from shelfpulse.functions.numbers import clean_price, clean_quantity
from shelfpulse.functions.text import unicode_trim
from shelfpulse.operators.listings import first_listings, keyed_lines
from shelfpulse.schemas import DEFAULT_FEED, SNAPSHOT_KEYS, FeedSpec
from shelfpulse.sources.payloads import LINE_KEYS, parse_payload_lines


def loads(payloads: DataFrame) -> DataFrame:
    """Each landed payload as a load dated by the UTC date of its scrape."""
    return payloads.select(
        "scrape_job_id", "sitemap_uid", "scraped_at", "landed_at",
        utc_date("scraped_at").alias("snapshot_date"))


def upsert_snapshots(payloads: DataFrame) -> DataFrame:
    """One snapshot per (source, day): the load with the latest scraped_at,
    ties to the larger job id.  ``max_by`` is associative, so applying loads
    in any order or grouping gives the same rows."""
    win = F.max_by(F.struct("scraped_at", "scrape_job_id"), F.struct("scraped_at", "scrape_job_id"))
    return (loads(payloads).groupBy(*SNAPSHOT_KEYS).agg(win.alias("_w"))
            .select(*SNAPSHOT_KEYS,
                    F.col("_w.scraped_at").alias("snapshot_time"),
                    F.col("_w.scrape_job_id").alias("scrape_job_id")))


def winner_lines(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the winning loads, tagged with their snapshot.  Lines of jobs
    without a payload row drop out in the join."""
    wins = snapshots.select(
        "scrape_job_id", F.col("sitemap_uid").alias("_uid"), "snapshot_date", "snapshot_time")
    return (lines.join(wins, "scrape_job_id", "inner")
            .withColumn("sitemap_uid", F.col("_uid")).drop("_uid"))


def winner_listings(snapshots: DataFrame, lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Deduplicated listings of the winning loads, one per product and
    snapshot, with fields, trimmed text and snapshot keys."""
    return first_listings(keyed_lines(winner_lines(snapshots, lines), spec))


def snapshot_row_counts(snapshots: DataFrame, facts: DataFrame) -> DataFrame:
    """Listings stored per snapshot; 0 for empty or all-junk loads."""
    counts = facts.groupBy(*SNAPSHOT_KEYS).agg(F.count(F.lit(1)).alias("row_count"))
    return (snapshots.select(*SNAPSHOT_KEYS).join(counts, SNAPSHOT_KEYS, "left")
            .select(*SNAPSHOT_KEYS, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def load_lines(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given loads with their load's source and scrape time;
    lines of jobs without a payload row drop out."""
    jobs = payloads.select("scrape_job_id", F.col("sitemap_uid").alias("_uid"), "scraped_at")
    return (lines.join(jobs, "scrape_job_id", "inner")
            .withColumn("sitemap_uid", F.col("_uid")).drop("_uid"))


def without_loads(payloads: DataFrame, loads: DataFrame, keys: list[str]) -> DataFrame:
    """Payloads that are not among ``loads``; null keys are equal to null."""
    return payloads.join(loads, [payloads[k].eqNullSafe(loads[k]) for k in keys], "left_anti")


def first_seen_in(listings: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Per (sitemap, product), the URL of its earliest listing by
    (scraped_at, scrape_job_id, line_no), from the listings of loads."""
    order = F.struct("scraped_at", "scrape_job_id", "line_no")
    return (listings.groupBy("sitemap_uid", "product_key")
            .agg(F.min_by(F.col("fields")[spec.url_key], order).alias("product_url"),
                 F.min(order).alias("first_seen")))


def first_seen_products(payloads: DataFrame, lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Per (sitemap, product) over all loads, the URL of its earliest listing
    by (scraped_at, scrape_job_id, line_no)."""
    return first_seen_in(first_listings(keyed_lines(load_lines(payloads, lines), spec)), spec)


def register_products(products: DataFrame, first_seen: DataFrame) -> DataFrame:
    """The registry grown by products not yet in it; existing rows, URLs
    included, never change."""
    known = products.dropDuplicates(["sitemap_uid", "product_key"])
    new = first_seen.join(known, ["sitemap_uid", "product_key"], "left_anti")
    return known.unionByName(new.select("sitemap_uid", "product_key", "product_url"))


def candidates_from_parsed(parsed: DataFrame, payloads: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Per load, the first non-blank string description among its kept
    lines (before deduplication), trimmed."""
    desc_key = spec.description_key
    desc = unicode_trim(F.col("fields")[desc_key])
    # Numbers, booleans and nested values also read back as text.  Only text that looks like one is parsed again.
    like_other = F.col("fields")[desc_key].rlike(r"^(?:[-0-9\[{]|true\z|false\z)")
    is_text = F.when(like_other, is_string_member(F.col("trimmed"), desc_key)).otherwise(F.lit(True))
    usable = (F.col("status") == "kept") & (desc != "") & is_text
    # Projected first: a minimum of text sorts its rows, which should not carry the parsed lines along.
    named = parsed.select("scrape_job_id", F.when(usable, F.struct(F.col("line_no").alias("n"), desc.alias("d"))).alias("_first"))
    per_load = (named.groupBy("scrape_job_id").agg(F.min("_first").alias("_c"))
                .where(F.col("_c").isNotNull()).select("scrape_job_id", F.col("_c.d").alias("candidate")))
    return payloads.select("scrape_job_id", "sitemap_uid", "scraped_at").join(per_load, "scrape_job_id")


def name_candidates(payloads: DataFrame, lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Per load, the first non-blank string description among its kept lines
    (before deduplication), trimmed."""
    return candidates_from_parsed(parse_payload_lines(lines), payloads, spec)


def name_sitemaps(sitemaps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each source named after the candidate of its latest load that has one;
    sources without a candidate keep their stored name."""
    latest = (candidates.groupBy("sitemap_uid")
              .agg(F.max_by("candidate", F.struct("scraped_at", "scrape_job_id")).alias("_new")))
    return (sitemaps.join(latest, "sitemap_uid", "left")
            .select("sitemap_uid", F.coalesce("_new", "name").alias("name")))


def payload_quality_report(payloads: DataFrame, lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Per landed payload: lines, blanks, rejected lines, duplicates, listings
    and listings without usable stock or price.

    Lines are parsed once and counted in one chain: per distinct line, per
    product of a payload, per payload.  Each step aggregates in its tasks
    before the shuffle, and a hot payload is split by its lines and products.
    """
    parsed = parse_payload_lines(lines)
    kept = F.col("status") == "kept"
    fields = F.col("fields")
    per_line = parsed.select(
        *LINE_KEYS, "status",
        F.when(kept, product_key(fields, spec)).alias("product_key"),
        clean_quantity(fields[spec.quantity_key]).isNull().alias("no_quantity"),
        clean_price(fields[spec.price_key]).isNull().alias("no_price")).groupBy(*LINE_KEYS).agg(
        *[F.first(c).alias(c) for c in ("status", "product_key", "no_quantity", "no_price")])
    # Rejected lines share the null key of their payload.
    per_product = per_line.groupBy("scrape_job_id", "product_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "blank").alias("blank"),
        F.min_by(F.struct("no_quantity", "no_price"), F.col("line_no")).alias("_f"))
    listed = F.col("product_key").isNotNull()
    counts = per_product.groupBy("scrape_job_id").agg(
        F.sum("lines").alias("n_lines"), F.sum("blank").alias("n_blank"),
        F.sum(F.when(~listed, F.col("lines") - F.col("blank"))).alias("n_invalid"),
        F.sum(F.when(listed, F.col("lines"))).alias("n_kept"),
        F.count("product_key").alias("n_listings"),
        F.count_if(listed & F.col("_f.no_quantity")).alias("n_no_quantity"),
        F.count_if(listed & F.col("_f.no_price")).alias("n_no_price"))
    out = payloads.select("scrape_job_id", "sitemap_uid").join(counts, "scrape_job_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "scrape_job_id", "sitemap_uid", z("n_lines").alias("n_lines"), z("n_blank").alias("n_blank"),
        z("n_invalid").alias("n_invalid"), z("n_kept").alias("n_kept"),
        (z("n_kept") - z("n_listings")).alias("n_duplicate"), z("n_listings").alias("n_listings"),
        z("n_no_quantity").alias("n_no_quantity"), z("n_no_price").alias("n_no_price"))

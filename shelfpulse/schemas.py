"""Table schemas and the feed specification.

Raw tables are always read with these declared schemas: inferring types from
files or partition folders turns ids such as ``001`` into integers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SITEMAPS = T.StructType([
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("auto_scrape_enabled", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

SCRAPE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("sitemap_name", T.StringType()),
])

SCRAPE_JOBS = T.StructType([
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

JOB_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("scraper_job_id", T.LongType()),
    T.StructField("message", T.StringType()),
])

PAYLOADS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

PAYLOAD_LINES = T.StructType([
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("line", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("product_url", T.StringType()),
])

AUTO_REFRESH_REQUESTS = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("sitemap_uids", T.ArrayType(T.StringType())),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

RAW_TABLES = {
    "sitemaps": SITEMAPS,
    "scrape_requests": SCRAPE_REQUESTS,
    "scrape_jobs": SCRAPE_JOBS,
    "job_events": JOB_EVENTS,
    "payloads": PAYLOADS,
    "payload_lines": PAYLOAD_LINES,
    "products": PRODUCTS,
    "auto_refresh_requests": AUTO_REFRESH_REQUESTS,
}

# Stored tables written by the ingest job.
SNAPSHOTS = T.StructType([
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

FACTS = T.StructType([
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("pitch", T.StringType()),
    T.StructField("rows", T.StringType()),
    T.StructField("positions", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(18, 6)),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

RAW_ARCHIVE = T.StructType([
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
])

DIMENSION_CATALOG = T.StructType([
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("listings", T.LongType()),
    T.StructField("distinct_values", T.LongType()),
])

JOB_LEDGER = T.StructType([
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

JOB_OUTCOMES = T.StructType([
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

SNAPSHOT_KEYS = ["sitemap_uid", "snapshot_date"]

# The six fixed pivot dimensions stored as fact columns.
FIXED_DIMENSIONS = ["manufacturer", "series", "product_type", "pitch", "rows", "positions"]
TIME_COLUMNS = ["snapshot_date", "snapshot_time"]
MEASURES = ["quantity", "quantity_sold", "avg_price", "estimated_sales"]


@dataclass(frozen=True)
class FeedSpec:
    """Where the scraper puts each field of a listing.

    The defaults describe the connector scraper's raw keys.  ``identity`` lists
    (name in the fingerprint, raw key) in fingerprint order; ``facts`` maps fact
    columns to raw keys; ``ignored`` raw keys never become attributes (exact
    case).
    """

    identity: tuple = (
        ("manufacturer", "manufacturer"),
        ("series", "series"),
        ("part_number", "part-number"),
        ("product_type", "Connector Type"),
        ("pitch", "Pitch"),
        ("rows", "Rows"),
        ("positions", "Positions"),
    )
    facts: tuple = (
        ("manufacturer", "manufacturer"),
        ("series", "series"),
        ("product_type", "Connector Type"),
        ("pitch", "Pitch"),
        ("rows", "Rows"),
        ("positions", "Positions"),
    )
    quantity_key: str = "quantity-available"
    price_key: str = "price"
    url_key: str = "web-scraper-start-url"
    description_key: str = "description"
    ignored: tuple = field(default=(
        "web-scraper-order", "web-scraper-start-url", "quantity-available", "price",
    ))


DEFAULT_FEED = FeedSpec()

"""From parsed payload lines to listings, facts and attributes.

Every operator here is per line or per (payload, product), so work spreads
over payloads and products; a hot source or a large payload is split across
tasks like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.jsonl import keep_last, product_key
from shelfpulse.functions.numbers import clean_price, clean_quantity
from shelfpulse.functions.text import attribute_key, attribute_key_text, unicode_trim
from shelfpulse.schemas import DEFAULT_FEED, FeedSpec
from shelfpulse.sources.payloads import distinct_parsed_lines, parse_payload_lines

FACT_KEYS = ["sitemap_uid", "snapshot_date", "product_key"]


def keyed_lines(lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Parsed lines with the product key of the kept ones (null for the
    rest); copies of a line are not collapsed.  Consumers drop the other
    lines above a window or aggregate, so the parse runs once per line."""
    parsed = parse_payload_lines(lines)
    return parsed.withColumn(
        "product_key", F.when(F.col("status") == "kept", product_key(F.col("fields"), spec)))


def first_listings(keyed: DataFrame) -> DataFrame:
    """Keep the first kept line (smallest line_no) of each product in each
    payload.

    ``row_number() = 1`` plans as a group limit below the shuffle: each task
    keeps one line per key, copies included, and one rejected line per job,
    whose key is null.  The kept-line condition sits above the window, where it
    cannot be pushed into the scan together with a second copy of the parse.  A
    job belongs to one source and day, so partitioning by them as well changes
    nothing but lets source and date filters of a report reach below the window
    and cut lines before they are parsed.
    """
    scope = [c for c in ("sitemap_uid", "snapshot_date") if c in keyed.columns]
    w = Window.partitionBy(*scope, "scrape_job_id", "product_key").orderBy("line_no")
    return (keyed.withColumn("_rank", F.row_number().over(w))
            .where((F.col("_rank") == 1) & (F.col("status") == "kept")).drop("_rank"))


def fingerprint_products(lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """One row per distinct kept line: scrape_job_id, line_no, product_key."""
    kept = distinct_parsed_lines(lines, F.col("status") == "kept")
    return kept.select("scrape_job_id", "line_no", product_key(F.col("fields"), spec).alias("product_key"))


def dedup_listings(lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """First listing of each product within each payload, whatever its
    numbers: scrape_job_id, product_key, line_no, sitemap_uid."""
    return (first_listings(keyed_lines(lines, spec))
            .select("scrape_job_id", "product_key", "line_no", "sitemap_uid"))


def clean_numbers(lines: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Stock and price text of every kept line next to their cleaned values."""
    parsed = distinct_parsed_lines(lines, F.col("status") == "kept")
    q = F.col("fields")[spec.quantity_key]
    p = F.col("fields")[spec.price_key]
    return parsed.select(
        "scrape_job_id", "line_no",
        q.alias("quantity_text"), p.alias("price_text"),
        clean_quantity(q).alias("quantity"), clean_price(p).alias("price"),
    )


def normalize_attribute_keys(lines: DataFrame) -> DataFrame:
    """Every distinct raw field name of the kept lines and its attribute key
    (null when no usable key is left)."""
    parsed = parse_payload_lines(lines)
    # fields is null unless the line is kept, and exploding null gives no rows.
    names = parsed.select(F.explode(F.map_keys("fields")).alias("raw_key")).distinct()
    return names.select("raw_key", attribute_key(F.col("raw_key")).alias("key"))


def attribute_entries(fields: Column, spec: FeedSpec = DEFAULT_FEED) -> Column:
    """``array<struct<dimension, value>>`` of a listing's attributes in the
    order written.

    Ignored raw keys (exact case) are skipped; values are trimmed of Unicode
    white space and skipped when empty or ``-``; keys normalise per
    ``attribute_key`` and when several fields give one key the last wins.
    """
    ignored = list(spec.ignored)
    entries = F.filter(F.map_entries(fields), lambda e: ~e["key"].isin(ignored))
    pairs = F.transform(entries, lambda e: F.struct(
        attribute_key_text(e["key"]).alias("dimension"), unicode_trim(e["value"]).alias("value")))
    usable = F.filter(pairs, lambda x: (x["dimension"] != "") & ~x["value"].isin("", "-"))
    return keep_last(usable, "dimension", "struct<dimension:string,value:string>")


def attribute_map(fields: Column, spec: FeedSpec = DEFAULT_FEED) -> Column:
    """The listing's attributes as a map (empty when it has none)."""
    return F.map_from_entries(attribute_entries(fields, spec))


def listing_facts(listings: DataFrame, spec: FeedSpec = DEFAULT_FEED, keep: tuple = ()) -> DataFrame:
    """Fact rows of deduplicated listings that carry sitemap_uid and
    snapshot_date: six fixed dimensions as written, cleaned numbers, the
    attribute map, and the columns named in ``keep``."""
    f = F.col("fields")
    return listings.select(
        "sitemap_uid", "snapshot_date", "product_key",
        *[f[raw].alias(name) for name, raw in spec.facts],
        clean_quantity(f[spec.quantity_key]).alias("quantity"),
        clean_price(f[spec.price_key]).alias("price"),
        attribute_map(f, spec).alias("attributes"),
        *keep,
    )


def extract_attributes(facts: DataFrame) -> DataFrame:
    """EAV form of the facts' attributes: one row per (fact, dimension)."""
    return facts.select(*FACT_KEYS, F.explode("attributes").alias("dimension", "value"))


def collect_attributes(eav: DataFrame) -> DataFrame:
    """Fold attribute rows back into one map per fact (facts without
    attribute rows get no row).  Pre-aggregates per task before the shuffle."""
    return (eav.groupBy(*FACT_KEYS)
            .agg(F.map_from_entries(F.collect_list(F.struct("dimension", "value"))).alias("attributes")))


def archive_rows(listings: DataFrame) -> DataFrame:
    """Original text of each surviving listing keyed by snapshot and identity."""
    return listings.select(
        "sitemap_uid", "snapshot_date",
        F.col("product_key").alias("row_hash"), F.col("trimmed").alias("raw_payload"))

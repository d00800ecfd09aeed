"""Loading payloads into stored snapshot tables, and the named ingest-side
jobs.

Stored layout under one root folder (all Parquet):

* ``snapshot_facts/``     facts, partitioned by ``version, sitemap_uid, snapshot_date``
* ``raw_scrape_data/``    original text of each fact, same partitioning
* ``dimension_catalog/``  what each snapshot can be pivoted on; a few rows for each, so without folders
* ``snapshots/``          winning loads of snapshots, their row counts and versions
* ``product_log/``        products first seen by loads
* ``name_log/``           name candidates of loads
* ``load_log/``           loads that are stored completely, and failed ones with the error
* ``products/``, ``sitemaps/``  the registries as they were before the loads

Every table is append-only.  A load run writes the snapshots that it changes
under a version of its own, and the ``snapshots`` rows written after them say
which version counts.  So readers see a snapshot either as it was or wholly
reloaded, an emptied one has no rows, and whatever a stopped run left behind
is never read.  Snapshots, products and names resolve to the latest load, the
earliest listing and the latest named load, so the result does not depend on
the order or grouping in which loads arrive.  The load log is written last: a
load that was stopped before that is done again, a logged one is skipped.

A load that breaks does not stop the others: the run is repeated on halves of
its loads until the broken ones stand alone.  They are logged with their error,
keep the snapshot that is stored, and are tried again by the next run that
gets them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from shelfpulse.operators import listings as L
from shelfpulse.operators import snapshots as SN
from shelfpulse.operators.dimensions import dimension_counts
from shelfpulse.plans.pipeline import Pipeline
from shelfpulse.schemas import DEFAULT_FEED, DIMENSION_CATALOG, FACTS, PAYLOADS, PRODUCTS, RAW_ARCHIVE, SITEMAPS, SNAPSHOT_KEYS, SNAPSHOTS, FeedSpec
from shelfpulse.session import checkpoint_root, work_folder
from shelfpulse.sources import payloads as P
from shelfpulse.sources.sinks import append_snapshots, by_snapshot
from shelfpulse.sources.tables import Tables, read_if_written

PRODUCT_LOG = T.StructType([
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("product_url", T.StringType()),
    T.StructField("first_seen", T.StructType([
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("scrape_job_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ])),
])

NAME_LOG = T.StructType([
    T.StructField("scrape_job_id", T.StringType()),
    T.StructField("sitemap_uid", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("candidate", T.StringType()),
])

# Loads by their payloads row; error is null for stored ones.
LOAD_LOG = T.StructType([*PAYLOADS.fields, T.StructField("row_count", T.LongType()), T.StructField("error", T.StringType())])
LOAD_KEYS = ["scrape_job_id", "sitemap_uid", "scraped_at"]
VERSION = T.StructField("version", T.StringType())
MOST_BROKEN_LOADS = 50  # in one run; more of them have a cause outside the loads


class SnapshotStore:
    """Paths and readers of the stored tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_if_written(self.spark, self.path(name), schema)

    def _latest(self) -> DataFrame:
        columns = [c for c in [*SNAPSHOTS.fieldNames(), "version"] if c not in SNAPSHOT_KEYS]
        latest = F.max_by(F.struct(*columns), F.struct("snapshot_time", "scrape_job_id"))
        return (self._read("snapshots", T.StructType([*SNAPSHOTS.fields, VERSION])).groupBy(*SNAPSHOT_KEYS)
                .agg(latest.alias("_l")).select(*SNAPSHOT_KEYS, "_l.*"))

    def _current(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of a versioned table that belong to the latest loads.
        Filters on source and date prune its folders."""
        rows = self._read(name, T.StructType([*schema.fields, VERSION]))
        keys = [*SNAPSHOT_KEYS, "version"]
        return rows.join(self._latest().select(*keys), keys, "left_semi").select(*schema.fieldNames())

    def snapshots(self) -> DataFrame:
        """One row per snapshot, that of its latest load."""
        return self._latest().select(*SNAPSHOTS.fieldNames())

    def facts(self) -> DataFrame:
        return self._current("snapshot_facts", FACTS)

    def raw_archive(self) -> DataFrame:
        return self._current("raw_scrape_data", RAW_ARCHIVE)

    def dimension_catalog(self) -> DataFrame:
        return self._current("dimension_catalog", DIMENSION_CATALOG)

    def product_log(self) -> DataFrame:
        return self._read("product_log", PRODUCT_LOG)

    def name_log(self) -> DataFrame:
        return self._read("name_log", NAME_LOG)

    def load_log(self) -> DataFrame:
        """The loads that are stored."""
        return self._read("load_log", LOAD_LOG).where(F.col("error").isNull())

    def failed_loads(self) -> DataFrame:
        """Loads that failed and have not been stored since, with the error."""
        failed = self._read("load_log", LOAD_LOG).where(F.col("error").isNotNull()).dropDuplicates(LOAD_KEYS)
        return SN.without_loads(failed, self.load_log(), LOAD_KEYS)

    def register(self, sitemaps: DataFrame, products: DataFrame) -> None:
        """Take over sources and products that the registries don't have yet."""
        for name, given, schema, keys in (("sitemaps", sitemaps, SITEMAPS, ["sitemap_uid"]),
                                          ("products", products, PRODUCTS, ["sitemap_uid", "product_key"])):
            new = given.dropDuplicates(keys).join(self._read(name, schema).select(*keys), keys, "left_anti")
            _append_new(new.select(*schema.fieldNames()), self.path(name))

    def products(self, base: DataFrame | None = None) -> DataFrame:
        """The registry: ``base`` rows (those taken over unless given)
        unchanged, plus each other product with the URL of its earliest
        listing among all loads."""
        base = base if base is not None else self._read("products", PRODUCTS)
        added = (self.product_log().groupBy("sitemap_uid", "product_key")
                 .agg(F.min_by("product_url", F.col("first_seen")).alias("product_url")))
        return SN.register_products(base, added)

    def sitemap_names(self, sitemaps: DataFrame | None = None) -> DataFrame:
        """The sources (those taken over unless given) as the loads name them."""
        return SN.name_sitemaps(sitemaps if sitemaps is not None else self._read("sitemaps", SITEMAPS), self.name_log())


def ingest(spark: SparkSession, payloads: DataFrame, lines: DataFrame, root: str,
           spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Merge the given loads into the stored tables under ``root`` and
    return the snapshots table as stored afterwards.

    Idempotent: loads already stored are skipped before their lines are read,
    and loads older than a stored winner of the same day replace nothing.
    Loads that fail are logged and leave everything else as it is.
    """
    checkpoint_root(spark)
    store = SnapshotStore(spark, root)
    payloads = SN.without_loads(payloads, store.load_log(), LOAD_KEYS).checkpoint(eager=True)
    if not payloads.isEmpty():
        for broken, error in load_apart(payloads, lambda part: _load(store, part, lines, spec)):
            log_failed_loads(store, broken, F.lit(error))
    return store.snapshots()


def load_apart(payloads: DataFrame, load: Callable[[DataFrame], None], depth: int = 0) -> list[tuple[DataFrame, str]]:
    """Run ``load`` on all payloads, or, where that fails, on each half of
    them, and so on.  Returns the loads that fail alone, with their errors."""
    try:
        load(payloads)
        return []
    except (PySparkException, Py4JJavaError) as error:
        if payloads.select("scrape_job_id").distinct().count() <= 1:
            return [(payloads, str(error).strip().split("\n")[0][:500])]
        broken = []
        half = F.pmod(F.xxhash64("scrape_job_id", F.lit(depth)), F.lit(2))
        for k in (0, 1):
            part = payloads.where(half == k)
            if not part.isEmpty():
                broken += load_apart(part, load, depth + 1)
            if len(broken) > MOST_BROKEN_LOADS:
                raise
        return broken


def log_failed_loads(store: SnapshotStore, payloads: DataFrame, error) -> None:
    """Log loads as failed, each error of a load once."""
    failed = payloads.select(*PAYLOADS.fieldNames(), F.lit(None).cast("long").alias("row_count"), error.alias("error"))
    _append_new(SN.without_loads(failed, store.failed_loads(), [*LOAD_KEYS, "error"]), store.path("load_log"))


def _load(store: SnapshotStore, payloads: DataFrame, lines: DataFrame, spec: FeedSpec) -> None:
    """Store the given loads, all or none."""
    version = F.lit(uuid.uuid4().hex)
    stored = store.snapshots().checkpoint(eager=True)
    merged = SN.upsert_snapshots(
        stored.select("sitemap_uid", "scrape_job_id", F.col("snapshot_time").alias("scraped_at"),
                      F.lit(None).cast("timestamp").alias("landed_at"))
        .unionByName(payloads.select("sitemap_uid", "scrape_job_id", "scraped_at", "landed_at")))
    changed = (merged.join(stored.select(*SNAPSHOT_KEYS, F.col("scrape_job_id").alias("_old")), SNAPSHOT_KEYS, "left")
               .where(F.col("_old").isNull() | (F.col("_old") != F.col("scrape_job_id")))
               .drop("_old").checkpoint(eager=True))

    # Parse the lines of these loads once; listings and name candidates read the same rows.
    keyed = L.keyed_lines(SN.load_lines(payloads, lines), spec).drop("line").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        listings = L.first_listings(keyed).checkpoint(eager=True)
        names = SN.candidates_from_parsed(keyed, payloads, spec).checkpoint(eager=True)
    finally:
        keyed.unpersist()
    won = listings.join(changed.select("scrape_job_id", "snapshot_date", "snapshot_time"), "scrape_job_id")
    # Laid out before the fields are cleaned, as ranges are drawn from a first pass over the rows; three tables read the result.
    facts = L.listing_facts(by_snapshot(won, within="product_key"), spec, keep=("trimmed",)).checkpoint(eager=True)
    append_snapshots(facts.drop("trimmed").withColumn("version", version), store.path("snapshot_facts"))
    append_snapshots(L.archive_rows(facts).withColumn("version", version), store.path("raw_scrape_data"))
    _append_new(dimension_counts(facts).withColumn("version", version).sortWithinPartitions(*SNAPSHOT_KEYS), store.path("dimension_catalog"))

    # Only entries not logged yet.
    new_products = SN.first_seen_in(listings, spec).join(
        store.product_log().select("sitemap_uid", "product_key", "first_seen"), ["sitemap_uid", "product_key", "first_seen"], "left_anti")
    _append_new(new_products.select(*PRODUCT_LOG.fieldNames()), store.path("product_log"))
    new_names = names.join(store.name_log().select("scrape_job_id"), "scrape_job_id", "left_anti")
    _append_new(new_names.select(*NAME_LOG.fieldNames()), store.path("name_log"))

    per_load = listings.groupBy("scrape_job_id").agg(F.count(F.lit(1)).alias("row_count"))
    counted = F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count")
    _append_new(changed.join(per_load, "scrape_job_id", "left").select(
        *[c if c != "row_count" else counted for c in SNAPSHOTS.fieldNames()], version.alias("version")), store.path("snapshots"))
    _append_new(payloads.dropDuplicates(LOAD_KEYS).join(per_load, "scrape_job_id", "left").select(
        *PAYLOADS.fieldNames(), counted, F.lit(None).cast("string").alias("error")), store.path("load_log"))


def _append_new(rows: DataFrame, path: str) -> None:
    """Append rows that are not logged yet; with none, touch nothing."""
    rows = rows.checkpoint(eager=True)
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)


# --- named jobs ----------------------------------------------------------------------------

def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.read_payloads(Tables(spark, root).payload_lines)


def invalid_payload_lines(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine folder
    (partitioned by reason), which must not exist yet, and returned."""
    bad = P.invalid_payload_lines(Tables(spark, root).payload_lines).checkpoint(eager=True)
    quarantine_dir = quarantine_dir or os.path.join(work_folder(spark, "quarantine"), "payload_lines")
    bad.write.partitionBy("reason").parquet(quarantine_dir)
    return bad


def fingerprint_products(spark: SparkSession, root: str) -> DataFrame:
    return L.fingerprint_products(Tables(spark, root).payload_lines)


def dedup_listings(spark: SparkSession, root: str) -> DataFrame:
    return L.dedup_listings(Tables(spark, root).payload_lines)


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_numbers(Tables(spark, root).payload_lines)


def normalize_attribute_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.normalize_attribute_keys(Tables(spark, root).payload_lines)


def normalize_facts(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).facts


def extract_attributes(spark: SparkSession, root: str) -> DataFrame:
    return L.extract_attributes(Pipeline(spark, root).facts)


def collect_attributes(spark: SparkSession, root: str) -> DataFrame:
    return L.collect_attributes(L.extract_attributes(Pipeline(spark, root).facts))


def upsert_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).snapshots


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return SN.snapshot_row_counts(p.snapshots, p.facts)


def name_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SN.name_sitemaps(t.sitemaps, SN.name_candidates(t.payloads, t.payload_lines))


def register_products(spark: SparkSession, root: str, registry_dir: str | None = None) -> DataFrame:
    """Append the products that are listed in any load and not registered yet
    to the folder ``registry_dir``, and return the whole registry.  Rows that
    are there are never written again."""
    t = Tables(spark, root)
    registry_dir = registry_dir or os.path.join(work_folder(spark, "registry"), "products")
    known = t.products.unionByName(read_if_written(spark, registry_dir, PRODUCTS)).dropDuplicates(["sitemap_uid", "product_key"])
    seen = SN.first_seen_products(t.payloads, t.payload_lines).select(*PRODUCTS.fieldNames())
    _append_new(seen.join(known, ["sitemap_uid", "product_key"], "left_anti").select(*PRODUCTS.fieldNames()), registry_dir)
    return t.products.unionByName(read_if_written(spark, registry_dir, PRODUCTS)).dropDuplicates(["sitemap_uid", "product_key"])


def payload_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SN.payload_quality_report(t.payloads, t.payload_lines)


def ingest_payloads(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every landed payload into stored tables, with the registered
    sources and products, and return the snapshots table."""
    t = Tables(spark, root)
    store = SnapshotStore(spark, store_root or work_folder(spark, "store"))
    store.register(t.sitemaps, t.products)
    return ingest(spark, t.payloads, t.payload_lines, store.root)


def archive_raw(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load all payloads and return the stored raw archive."""
    t = Tables(spark, root)
    store_root = store_root or work_folder(spark, "store")
    ingest(spark, t.payloads, t.payload_lines, store_root)
    return SnapshotStore(spark, store_root).raw_archive()


def replace_snapshots_job(spark: SparkSession, root: str, store_root: str | None = None,
                          first_cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Load the payloads landed before ``first_cutoff`` (UTC), then reload
    with all payloads into the same store; return the stored facts."""
    t = Tables(spark, root)
    store_root = store_root or work_folder(spark, "store")
    cutoff = dt.datetime.fromisoformat(first_cutoff).replace(tzinfo=dt.timezone.utc)
    early = t.payloads.where(F.col("landed_at") < F.lit(cutoff))
    ingest(spark, early, t.payload_lines, store_root)
    ingest_payloads(spark, root, store_root)
    return SnapshotStore(spark, store_root).facts()

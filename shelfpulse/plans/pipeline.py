"""The shared plan from raw tables to facts, built lazily per table folder.

``Pipeline(spark, root)`` exposes the stages every report starts from:

* ``snapshots``  one winning load per (source, day)
* ``listings``   first listing of each product in each winning load
* ``facts``      the snapshot fact table (six dimensions, numbers, attributes)

Nothing is computed until a report asks for rows; Catalyst prunes what a
report does not read (for example the attribute map for fixed-dimension
pivots).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.listings import listing_facts
from shelfpulse.operators.snapshots import upsert_snapshots, winner_listings
from shelfpulse.schemas import DEFAULT_FEED, FeedSpec
from shelfpulse.sources.tables import Tables


class Pipeline:
    def __init__(self, spark: SparkSession, root: str, spec: FeedSpec = DEFAULT_FEED):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.tables = Tables(spark, root)

    @cached_property
    def snapshots(self) -> DataFrame:
        return upsert_snapshots(self.tables.payloads)

    @cached_property
    def listings(self) -> DataFrame:
        return winner_listings(self.snapshots, self.tables.payload_lines, self.spec)

    @cached_property
    def facts(self) -> DataFrame:
        return listing_facts(self.listings, self.spec)

"""shelfpulse: inventory snapshot analytics on Apache Spark.

Scraped product listings land as JSON Lines payloads, one file per scrape job.
shelfpulse loads them into one deduplicated snapshot per source and day, keeps
open-ended scraper fields as attributes, pivots any dimension against time
(stock, mean price, units sold inferred from stock drops, estimated sales),
builds the dashboard's totals, drill-downs and exports, and tracks where every
source and scrape job stands.  Everything is a DataFrame transformation or a
Structured Streaming query, so the same code runs on a laptop and a cluster.

Subpackages:

* ``functions``  column expressions (trimming, number cleaning, JSON checks, dates)
* ``sources``    table readers, payload parsing, sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a table folder and return results
* ``streaming``  Structured Streaming versions of the ingest and status jobs
"""

__version__ = "0.1.0"

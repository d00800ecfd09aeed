"""Physical plans: pruning reaches the scan, the date window sits above the
units-sold window, batch jobs stay in the JVM, and results do not depend on
how the input is split."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shelfpulse.operators.pivot import PivotRequest, pivot_long
from shelfpulse.plans import ingest, reports, tracking
from shelfpulse.plans.ingest import SnapshotStore
from shelfpulse.plans.pipeline import Pipeline
from tests.conftest import rows_of, tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    ingest.ingest_payloads(spark, tables_dir("odd"), store_root=root)
    return SnapshotStore(spark, root)


def test_source_filter_prunes_stored_partitions(store):
    req = PivotRequest(rows=("manufacturer", "product_type"), sitemap_uid="500000")
    text = plan_text(pivot_long(store.facts(), store.snapshots(), req))
    assert "PartitionFilters: [isnotnull(sitemap_uid" in text and "(sitemap_uid#" in text
    assert "= 500000)" in text


def test_fixed_dimension_pivot_does_not_read_attributes(store):
    req = PivotRequest(rows=("manufacturer",), sitemap_uid="500000")
    text = plan_text(pivot_long(store.facts(), store.snapshots(), req))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "quantity" in line]
    assert schemas and all("attributes" not in line for line in schemas)


def test_lower_date_bound_stays_above_the_window(store):
    req = PivotRequest(rows=("manufacturer",), sitemap_uid="500000", start_date="2024-03-01", end_date="2024-05-31")
    text = plan_text(pivot_long(store.facts(), store.snapshots(), req), "extended")
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    lines = optimized.splitlines()
    window_at = next(i for i, line in enumerate(lines) if "Window [" in line)
    lower = [i for i, line in enumerate(lines) if ">= 2024-03-01" in line]
    assert lower and all(i < window_at for i in lower)


@pytest.mark.parametrize("job", [reports.pivot_report, ingest.normalize_facts, tracking.reconcile_jobs,
                                 ingest.payload_quality_report, reports.order_pivot])
def test_batch_jobs_have_no_python_nodes(spark, job):
    text = plan_text(job(spark, tables_dir("odd")))
    assert not any(node in text for node in PYTHON_NODES)


def test_facts_ignore_how_lines_are_split(spark):
    p = Pipeline(spark, tables_dir("odd"))
    base = rows_of(p.facts)
    shuffled = p.tables.payload_lines.repartition(13, F.rand(7))
    from shelfpulse.operators.listings import listing_facts
    from shelfpulse.operators.snapshots import winner_listings
    again = listing_facts(winner_listings(p.snapshots, shuffled))
    assert rows_of(again) == base


def test_month_view_is_the_month_of_the_full_pivot(spark):
    root = tables_dir("odd")
    full = reports.pivot_report(spark, root).where(
        (F.col("snapshot_date") >= "2024-02-01") & (F.col("snapshot_date") <= "2024-02-29"))
    assert rows_of(reports.filter_month(spark, root)) == rows_of(full)


def test_groups_do_not_depend_on_other_sources(spark):
    root = tables_dir("odd")
    all_sources = reports.pivot_all_sitemaps(spark, root).where(F.col("sitemap_uid") == "500000").drop("sitemap_uid")
    alone = reports.run_pivot(spark, root, rows=("product_type",))
    assert rows_of(all_sources) == rows_of(alone)

"""Table-only jobs against their DuckDB statements in shelfpulse/plans/sql."""

from __future__ import annotations

import duckdb
import pytest

from shelfpulse.plans import ingest, tracking
from shelfpulse.plans.oracles import oracle_queries
from shelfpulse.schemas import RAW_TABLES
from tests.conftest import norm, rows_of, tables_dir

JOBS = {
    "upsert_snapshots": ingest.upsert_snapshots,
    "stale_sitemaps": tracking.stale_sitemaps,
    "refresh_status": tracking.refresh_status,
    "skip_loaded_today": tracking.skip_loaded_today,
    "upsert_sitemaps": tracking.upsert_sitemaps,
    "set_auto_refresh": tracking.set_auto_refresh,
    "reconcile_jobs": tracking.reconcile_jobs,
    "job_outcome_counts": tracking.job_outcome_counts,
    "source_freshness": tracking.source_freshness,
    "weekly_auto_refresh": tracking.weekly_auto_refresh,
    "trigger_scrapes": tracking.trigger_scrapes,
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle(spark, folder, name):
    root = tables_dir(folder)
    got = JOBS[name](spark, root)
    rel = duck(root).sql(oracle_queries()[name])
    cols = rel.columns
    expected = sorted((tuple(norm(v) for v in row) for row in rel.fetchall()), key=repr)
    assert got.columns == cols
    assert rows_of(got, cols) == expected


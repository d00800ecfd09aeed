"""Stored loads that break or come late, jobs that poll for finished scrapes,
and reports that read only stored tables.  All payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from shelfpulse.plans import ingest as I
from shelfpulse.plans.ingest import SnapshotStore
from shelfpulse.schemas import JOB_EVENTS, PAYLOAD_LINES, PAYLOADS, PRODUCTS, SCRAPE_JOBS, SITEMAPS
from shelfpulse.streaming.job_status import apply_events, current_statuses, start_job_status_stream
from tests.conftest import rows_of


def at(day: int, hour: int = 2) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def payload(job: str, uid: str, day: int, hour: int = 2) -> tuple:
    return (f"landing/sitemap_uid={uid}/snapshot_date=2024-03-{day:02d}/{job}.jsonl", job, uid, at(day, hour), at(day, hour + 1))


def listing(name: str, quantity: int, **more) -> str:
    return json.dumps({"manufacturer": name, "quantity-available": str(quantity), **more})


def lines_of(spark, texts: dict[str, list[str]]):
    return spark.createDataFrame([(job, i, "s", line) for job, own in texts.items() for i, line in enumerate(own, 1)], PAYLOAD_LINES)


def quantities(store: SnapshotStore) -> set[tuple]:
    return {(r.sitemap_uid, str(r.snapshot_date), r.manufacturer, r.quantity) for r in store.facts().collect()}


def test_too_many_broken_loads_stop_the_run(spark, monkeypatch):
    monkeypatch.setattr(I, "MOST_BROKEN_LOADS", 2)
    payloads = spark.createDataFrame([payload(f"j{i}", "a", 3) for i in range(8)], PAYLOADS)
    with pytest.raises(Exception, match="store is full"):
        I.load_apart(payloads, lambda part: part.select(F.raise_error(F.lit("store is full"))).collect())


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A store of three sources, one of them not registered and one reloaded."""
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("shop") / "store"))
    store.register(spark.createDataFrame([("a", " Shop A ", True, at(1)), ("b", " ", False, at(1)), ("x", None, False, at(1))], SITEMAPS),
                   spark.createDataFrame([], PRODUCTS))
    texts = {"j1": [listing("A", 10, Colour="red", series=""), listing("B", 5, Colour="Red", Series="s1")],
             "j2": [listing("A", 7, price="$2", Rows="  "), listing("C", 1, Rows="-", description="First b")], "j3": [listing("A", 9)],
             "j4": [listing("A", 3, snapshot_date="x", Colour="red")], "j5": [listing("Z", 1)]}
    loads = [payload("j1", "a", 3), payload("j2", "a", 10), payload("j3", "b", 3, 1), payload("j4", "b", 3, 2), payload("j5", "c", 3)]
    for part in (loads[:3], loads[3:]):
        I.ingest(spark, spark.createDataFrame(part, PAYLOADS), lines_of(spark, texts), store.root)
    return store


def test_events_after_the_end_leave_no_state(spark, tmp_path):
    jobs = spark.createDataFrame([(j, "a", "user", at(1)) for j in ("j1", "j2", "j3")], SCRAPE_JOBS)
    out, events = str(tmp_path / "status"), str(tmp_path / "events")

    def run(*rows):
        spark.createDataFrame(rows, JOB_EVENTS).coalesce(1).write.mode("append").parquet(events)
        start_job_status_stream(spark, events, jobs, out, str(tmp_path / "progress")).awaitTermination()
        return {r.scrape_job_id: r.status for r in current_statuses(spark, out, jobs).collect()}
    started = (1, "j1", at(3, 1), "started", 5, None)
    assert run(started, (2, "j2", at(3, 1), "started", 6, None), (3, "j1", at(3, 2), "remote_failed", 5, None),
               (4, "unknown", at(3, 1), "started", 7, None)) == {"j1": "failed", "j2": "running", "j3": "requested"}
    # A copy of an old event, a new start of an ended job, and the rest of the other job.
    assert run(started, (5, "j1", at(3, 3), "started", 9, None), (6, "j2", at(3, 2), "remote_finished", 6, None)) == {
        "j1": "failed", "j2": "ingesting", "j3": "requested"}
    last = max(os.listdir(f"{out}/in_flight"))
    assert {r.scrape_job_id for r in spark.read.parquet(f"{out}/in_flight/{last}").collect()} == {"j2"}
    assert run((7, "j2", at(3, 4), "ingest_ok", None, None)) == {"j1": "failed", "j2": "finished", "j3": "requested"}
    assert rows_of(current_statuses(spark, out, jobs), ["scrape_job_id", "scraper_job_id"]) == [("j1", 5), ("j2", 6), ("j3", None)]


def test_replayed_events_change_no_status(spark, tmp_path):
    jobs = spark.createDataFrame([(j, "a", "user", at(1)) for j in ("j1", "j2")], SCRAPE_JOBS)
    events = spark.createDataFrame([(1, "j1", at(3, 1), "start_failed", None, "no"), (2, "j2", at(3, 1), "started", 6, None)], JOB_EVENTS)
    for _ in range(2):
        apply_events(events, 0, jobs, str(tmp_path))
        assert rows_of(current_statuses(spark, str(tmp_path), jobs), ["scrape_job_id", "status"]) == [("j1", "failed"), ("j2", "running")]

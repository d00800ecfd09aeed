"""Stored loads: the batch load, reloads that replace whole snapshots, and
the streaming jobs, which must end with the same tables as the batch load."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse.plans import ingest as I
from shelfpulse.plans.ingest import SnapshotStore
from shelfpulse.schemas import PAYLOADS
from shelfpulse.sources.payloads import read_landed_lines
from shelfpulse.sources.tables import Tables, table_path
from shelfpulse.streaming.job_status import current_statuses, start_job_status_stream
from tests import naive as ref
from tests.conftest import dict_rows, read_rows, rows_of, tables_dir
from tests.test_against_naive import STATUS_COLS, expected_statuses

SNAP_COLS = ["sitemap_uid", "snapshot_date", "snapshot_time", "scrape_job_id", "row_count"]
FACT_COLS = ["sitemap_uid", "snapshot_date", "product_key", "manufacturer", "series", "product_type",
             "pitch", "rows", "positions", "quantity", "price", "attributes"]


@pytest.fixture(scope="module")
def odd():
    folder = tables_dir("odd")
    payloads = read_rows(folder, "payloads")
    lines = read_rows(folder, "payload_lines")
    return {"dir": folder, "payloads": payloads, "lines": lines, "facts": ref.facts(payloads, lines)}


def expected_snapshots(data):
    per = Counter((f["sitemap_uid"], f["snapshot_date"]) for f in data["facts"].values())
    return [{"sitemap_uid": uid, "snapshot_date": d, "snapshot_time": t, "scrape_job_id": job,
             "row_count": per.get((uid, d), 0)} for (uid, d), (t, job) in ref.snapshots(data["payloads"]).items()]


def listing(root):
    out = {}
    for base, _, files in os.walk(root):
        for f in files:
            p = os.path.join(base, f)
            out[os.path.relpath(p, root)] = os.stat(p).st_mtime_ns
    return out


def test_ingest_then_rerun_changes_nothing(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    snaps = I.ingest_payloads(spark, odd["dir"], store_root=store)
    assert rows_of(snaps, SNAP_COLS) == dict_rows(expected_snapshots(odd), SNAP_COLS)
    s = SnapshotStore(spark, store)
    assert rows_of(s.facts(), FACT_COLS) == dict_rows(list(odd["facts"].values()), FACT_COLS)
    archive = s.raw_archive()
    assert archive.count() == len(odd["facts"])
    before = listing(store)
    I.ingest_payloads(spark, odd["dir"], store_root=store)
    after = listing(store)
    assert before == after


def test_reload_replaces_whole_snapshots(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    facts = I.replace_snapshots_job(spark, odd["dir"], store_root=store)
    assert rows_of(facts, FACT_COLS) == dict_rows(list(odd["facts"].values()), FACT_COLS)
    snaps = SnapshotStore(spark, store).snapshots()
    assert rows_of(snaps, SNAP_COLS) == dict_rows(expected_snapshots(odd), SNAP_COLS)
    before = listing(store)
    I.ingest_payloads(spark, odd["dir"], store_root=store)
    assert listing(store) == before


@pytest.mark.parametrize("uid", ["s1", "shop:1/a=b %"])
def test_emptied_snapshot_loses_its_facts(spark, tmp_path, uid):
    # Made-up loads for the test: the same source and day, first with two
    # listings, then a later empty payload.
    lines = spark.createDataFrame(
        [("j1", 1, uid, '{"manufacturer":"A","quantity-available":"5"}'),
         ("j1", 2, uid, '{"manufacturer":"B","quantity-available":"7"}')],
        "scrape_job_id string, line_no bigint, sitemap_uid string, line string")
    t1 = dt.datetime(2024, 3, 3, 2, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame([("p/j1.jsonl", "j1", uid, t1, t1)], PAYLOADS)
    later = spark.createDataFrame([("p/j2.jsonl", "j2", uid, t1 + dt.timedelta(hours=3), t1 + dt.timedelta(hours=3))],
                                  first.schema)
    store = str(tmp_path / "store")
    I.ingest(spark, first, lines, store)
    assert SnapshotStore(spark, store).facts().count() == 2
    snaps = I.ingest(spark, later, lines, store).collect()
    assert [(r["scrape_job_id"], r["row_count"]) for r in snaps] == [("j2", 0)]
    assert SnapshotStore(spark, store).facts().count() == 0
    assert SnapshotStore(spark, store).raw_archive().count() == 0


@pytest.mark.parametrize("stopped_at", ["name_log", "snapshots", "load_log"])
def test_stopped_load_is_done_again(spark, odd, tmp_path, monkeypatch, stopped_at):
    store = str(tmp_path / "store")
    append = I._append_new

    def stopping(rows, path):
        if os.path.basename(path) == stopped_at:
            raise InterruptedError(path)
        append(rows, path)

    early = Tables(spark, odd["dir"]).payloads.where("landed_at < '2024-07-01'")
    lines = Tables(spark, odd["dir"]).payload_lines
    I.ingest(spark, early, lines, store)
    monkeypatch.setattr(I, "_append_new", stopping)
    with pytest.raises(InterruptedError):
        I.ingest_payloads(spark, odd["dir"], store_root=store)
    monkeypatch.undo()
    assert SnapshotStore(spark, store).snapshots().count() >= early.select("sitemap_uid").distinct().count()
    snaps = I.ingest_payloads(spark, odd["dir"], store_root=store)
    assert rows_of(snaps, SNAP_COLS) == dict_rows(expected_snapshots(odd), SNAP_COLS)
    assert rows_of(SnapshotStore(spark, store).facts(), FACT_COLS) == dict_rows(list(odd["facts"].values()), FACT_COLS)


def land(folder, base, drops=5, upto=None):
    """Write the payload lines as landed files and the payloads rows as
    manifest drops in landed_at order; returns (manifest, landing)."""
    payloads = pq.read_table(table_path(folder, "payloads")).to_pandas()
    lines = pq.read_table(table_path(folder, "payload_lines")).to_pandas()
    lines = lines.drop_duplicates(["scrape_job_id", "line_no"]).sort_values(["scrape_job_id", "line_no"])
    body = {j: g["line"].tolist() for j, g in lines.groupby("scrape_job_id")}
    for row in payloads.itertuples(index=False):
        path = os.path.join(base, row.file_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(x + "\n" for x in body.get(row.scrape_job_id, [])))
    manifest = os.path.join(base, "manifest")
    os.makedirs(manifest, exist_ok=True)
    ordered = payloads.sort_values(["landed_at", "scrape_job_id"]).reset_index(drop=True)
    schema = pq.read_schema(table_path(folder, "payloads"))
    size = -(-len(ordered) // drops)
    now = time.time() - 1000
    for i in range(drops if upto is None else upto):
        part = ordered.iloc[i * size:(i + 1) * size]
        path = os.path.join(manifest, f"drop-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
            os.utime(path, (now + i, now + i))
    return manifest, base


def test_stream_job_status_applies_arrival_order(spark, tmp_path):
    folder = tables_dir("odd")
    events = pq.read_table(table_path(folder, "job_events"))
    ev = events.to_pandas().sort_values("event_id", kind="stable").reset_index(drop=True)
    out_events = tmp_path / "events"
    out_events.mkdir()
    size = -(-len(ev) // 5)
    now = time.time() - 1000
    for i in range(5):
        path = str(out_events / f"e-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(ev.iloc[i * size:(i + 1) * size], schema=events.schema,
                                            preserve_index=False), path)
        os.utime(path, (now + i, now + i))
    jobs = Tables(spark, folder).scrape_jobs
    out = str(tmp_path / "status")
    start_job_status_stream(spark, str(out_events), jobs, out, str(tmp_path / "ckpt")).awaitTermination()
    got = current_statuses(spark, out, jobs)
    expected = expected_statuses(folder, lambda e: e["event_id"])
    assert rows_of(got, STATUS_COLS) == dict_rows(expected, STATUS_COLS)


def test_payload_paths_are_no_patterns(spark, tmp_path):
    # Made-up payload files for the test: the name of one would match the other as a pattern.
    folder = tmp_path / "landing"
    folder.mkdir()
    for job in ("j[12]", "j1"):
        (folder / f"{job}.jsonl").write_text(f"{job}\n")
    assert [r.line for r in read_landed_lines(spark, [f"{folder}/j[12].jsonl"]).collect()] == ["j[12]"]

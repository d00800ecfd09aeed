"""Each ingest and pivot job against the naive implementation, over whole tables
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from shelfpulse.plans import ingest, reports, tracking
from tests import naive as ref
from tests.conftest import dict_rows, read_rows, rows_of, tables_dir

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def data(request):
    folder = tables_dir(request.param)
    payloads = read_rows(folder, "payloads")
    lines = read_rows(folder, "payload_lines")
    facts = ref.facts(payloads, lines)
    return {"dir": folder, "payloads": payloads, "lines": lines, "facts": facts}


def _distinct_lines(lines):
    out = {}
    for r in lines:
        out[(r["scrape_job_id"], r["line_no"])] = r
    return out


def test_read_payloads(spark, data):
    got = ingest.read_payloads(spark, data["dir"])
    expected = []
    for (job, no), r in _distinct_lines(data["lines"]).items():
        status, fields = ref.parse(r["line"])
        if status == "kept":
            expected.append({"scrape_job_id": job, "line_no": no, "sitemap_uid": r["sitemap_uid"],
                             "fields": dict(fields)})
    cols = ["scrape_job_id", "line_no", "sitemap_uid", "fields"]
    assert rows_of(got, cols) == dict_rows(expected, cols)


def test_invalid_lines_partition_the_lines(spark, data):
    got = ingest.invalid_payload_lines(spark, data["dir"])
    expected = []
    for (job, no), r in _distinct_lines(data["lines"]).items():
        status, _ = ref.parse(r["line"])
        if status != "kept":
            expected.append({"scrape_job_id": job, "line_no": no, "reason": status})
    cols = ["scrape_job_id", "line_no", "reason"]
    assert rows_of(got, cols) == dict_rows(expected, cols)


def test_normalize_facts(spark, data):
    got = ingest.normalize_facts(spark, data["dir"])
    cols = ["sitemap_uid", "snapshot_date", "product_key", "manufacturer", "series", "product_type",
            "pitch", "rows", "positions", "quantity", "price", "attributes"]
    assert rows_of(got, cols) == dict_rows(list(data["facts"].values()), cols)


def test_extract_and_collect_attributes_round_trip(spark, data):
    eav = ingest.extract_attributes(spark, data["dir"])
    expected = [{"sitemap_uid": f["sitemap_uid"], "snapshot_date": f["snapshot_date"],
                 "product_key": f["product_key"], "dimension": k, "value": v}
                for f in data["facts"].values() for k, v in f["attributes"].items()]
    cols = ["sitemap_uid", "snapshot_date", "product_key", "dimension", "value"]
    assert rows_of(eav, cols) == dict_rows(expected, cols)
    folded = ingest.collect_attributes(spark, data["dir"])
    exp2 = [{"sitemap_uid": f["sitemap_uid"], "snapshot_date": f["snapshot_date"],
             "product_key": f["product_key"], "attributes": f["attributes"]}
            for f in data["facts"].values() if f["attributes"]]
    cols2 = ["sitemap_uid", "snapshot_date", "product_key", "attributes"]
    assert rows_of(folded, cols2) == dict_rows(exp2, cols2)


def test_snapshot_row_counts(spark, data):
    got = ingest.snapshot_row_counts(spark, data["dir"])
    per = Counter((f["sitemap_uid"], f["snapshot_date"]) for f in data["facts"].values())
    expected = [{"sitemap_uid": uid, "snapshot_date": d, "row_count": per.get((uid, d), 0)}
                for (uid, d) in ref.snapshots(data["payloads"])]
    cols = ["sitemap_uid", "snapshot_date", "row_count"]
    assert rows_of(got, cols) == dict_rows(expected, cols)


PIVOTS = [
    ("pivot_report", dict(rows=["manufacturer", "product_type"], sitemap_uid="500000")),
    ("pivot_by_part_number", dict(rows=["manufacturer", "part_number"], sitemap_uid="500000")),
    ("pivot_all_sitemaps", dict(rows=["sitemap_uid", "product_type"])),
    ("pivot_by_attribute", dict(rows=["housing_color", "contact_finish"], sitemap_uid="500000",
                                period="snapshot_time")),
    ("filter_date_range", dict(rows=["manufacturer", "product_type"], sitemap_uid="500000",
                               start=dt.date(2024, 3, 1), end=dt.date(2024, 5, 31))),
    ("filter_month", dict(rows=["manufacturer", "product_type"], sitemap_uid="500000",
                          start=dt.date(2024, 2, 1), end=dt.date(2024, 2, 29))),
]


@pytest.mark.parametrize("name,args", PIVOTS, ids=[p[0] for p in PIVOTS])
def test_pivots(spark, data, name, args):
    got = getattr(reports, name)(spark, data["dir"])
    expected = ref.pivot(list(data["facts"].values()), **args)
    period = args.get("period", "snapshot_date")
    cols = list(args["rows"]) + [period, "quantity", "avg_price", "quantity_sold", "estimated_sales"]
    assert got.columns == cols
    assert rows_of(got, cols) == dict_rows(expected, cols)
    assert all(r["quantity_sold"] >= 0 for r in got.collect())


def test_payload_quality_report(spark, data):
    got = ingest.payload_quality_report(spark, data["dir"])
    lines = _distinct_lines(data["lines"])
    expected = []
    for p in data["payloads"]:
        mine = sorted((no, r) for (job, no), r in lines.items() if job == p["scrape_job_id"])
        counts = Counter()
        seen = set()
        for no, r in mine:
            status, fields = ref.parse(r["line"])
            counts["n_lines"] += 1
            counts["n_blank" if status == "blank" else "n_kept" if status == "kept" else "n_invalid"] += 1
            if status == "kept":
                pk = ref.product_key(fields)
                if pk in seen:
                    counts["n_duplicate"] += 1
                    continue
                seen.add(pk)
                f = dict(fields)
                counts["n_listings"] += 1
                counts["n_no_quantity"] += ref.clean_quantity(f.get("quantity-available")) is None
                counts["n_no_price"] += ref.clean_price(f.get("price")) is None
        row = {"scrape_job_id": p["scrape_job_id"], "sitemap_uid": p["sitemap_uid"]}
        row.update({k: counts.get(k, 0) for k in ["n_lines", "n_blank", "n_invalid", "n_kept", "n_duplicate",
                                                  "n_listings", "n_no_quantity", "n_no_price"]})
        expected.append(row)
    cols = list(expected[0].keys())
    assert rows_of(got, cols) == dict_rows(expected, cols)


def test_name_sitemaps(spark, data):
    got = ingest.name_sitemaps(spark, data["dir"])
    lines = _distinct_lines(data["lines"])
    best = {}
    for p in data["payloads"]:
        cand = None
        for (job, no), r in sorted(lines.items()):
            if job != p["scrape_job_id"]:
                continue
            status, _ = ref.parse(r["line"])
            if status != "kept":
                continue
            obj = dict(ref._load(ref.utrim(r["line"])))
            d = obj.get("description")
            if isinstance(d, str) and not isinstance(d, ref.Num) and ref.utrim(d) != "":
                cand = ref.utrim(d)
                break
        if cand is not None:
            key = (p["scraped_at"], p["scrape_job_id"])
            if p["sitemap_uid"] not in best or key > best[p["sitemap_uid"]][0]:
                best[p["sitemap_uid"]] = (key, cand)
    sitemaps = read_rows(data["dir"], "sitemaps")
    expected = [{"sitemap_uid": s["sitemap_uid"], "name": best.get(s["sitemap_uid"], (None, s["name"]))[1]}
                for s in sitemaps]
    assert rows_of(got, ["sitemap_uid", "name"]) == dict_rows(expected, ["sitemap_uid", "name"])


def test_register_products(spark, data):
    got = ingest.register_products(spark, data["dir"])
    lines = _distinct_lines(data["lines"])
    jobs = {p["scrape_job_id"]: p for p in data["payloads"]}
    first = {}
    for (job, no), r in sorted(lines.items()):
        if job not in jobs:
            continue
        status, fields = ref.parse(r["line"])
        if status != "kept":
            continue
        key = (jobs[job]["sitemap_uid"], ref.product_key(fields))
        order = (jobs[job]["scraped_at"], job, no)
        if key not in first or order < first[key][0]:
            first[key] = (order, dict(fields).get("web-scraper-start-url"))
    products = read_rows(data["dir"], "products")
    known = {(p["sitemap_uid"], p["product_key"]): p["product_url"] for p in products}
    expected = [{"sitemap_uid": k[0], "product_key": k[1], "product_url": v} for k, v in known.items()]
    expected += [{"sitemap_uid": k[0], "product_key": k[1], "product_url": v[1]}
                 for k, v in first.items() if k not in known]
    cols = ["sitemap_uid", "product_key", "product_url"]
    assert rows_of(got, cols) == dict_rows(expected, cols)


def _fold(events, order_key):
    state = {}
    for e in sorted(events, key=order_key):
        s = state.setdefault(e["scrape_job_id"], {"status": "requested", "scraper_job_id": None,
                                                  "finished_at": None, "error_message": None})
        st, ev = s["status"], e["event"]
        if st == "requested" and ev == "started":
            s.update(status="running", scraper_job_id=e["scraper_job_id"])
        elif st == "requested" and ev == "start_failed":
            s.update(status="failed", error_message=e["message"])
        elif st == "running" and ev == "remote_finished":
            s.update(status="ingesting")
        elif st == "running" and ev in ("remote_failed", "remote_stopped"):
            s.update(status="failed", finished_at=e["ts"])
        elif st == "ingesting" and ev == "ingest_ok":
            s.update(status="finished", finished_at=e["ts"])
        elif st == "ingesting" and ev == "ingest_failed":
            s.update(status="failed", error_message=e["message"])
    return state


def expected_statuses(folder, order_key):
    jobs = read_rows(folder, "scrape_jobs")
    events = {e["event_id"]: e for e in read_rows(folder, "job_events")}
    known = {j["scrape_job_id"] for j in jobs}
    state = _fold([e for e in events.values() if e["scrape_job_id"] in known], order_key)
    out = []
    for j in jobs:
        s = state.get(j["scrape_job_id"], {"status": "requested", "scraper_job_id": None,
                                           "finished_at": None, "error_message": None})
        out.append({"scrape_job_id": j["scrape_job_id"], "sitemap_uid": j["sitemap_uid"], **s})
    return out


STATUS_COLS = ["scrape_job_id", "sitemap_uid", "status", "scraper_job_id", "finished_at", "error_message"]


def test_reconcile_jobs_equals_sequential_fold(spark, data):
    got = tracking.reconcile_jobs(spark, data["dir"])
    expected = expected_statuses(data["dir"], lambda e: (e["ts"], e["event_id"]))
    assert rows_of(got, STATUS_COLS) == dict_rows(expected, STATUS_COLS)

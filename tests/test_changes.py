"""Reports on what changed between snapshots, against plain Python over
random made-up facts, and the drill-down of a group."""

from __future__ import annotations

import datetime as dt
import json
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

from shelfpulse.operators.changes import field_drift, price_history, stock_change_breakdown
from shelfpulse.operators.pivot import quantity_sold
from shelfpulse.operators.reshape import drill_down, period_breakdown
from shelfpulse.operators.totals import detail_totals, monthly_totals
from shelfpulse.plans import reports
from shelfpulse.schemas import PAYLOAD_LINES, PAYLOADS
from tests import naive
from tests.conftest import norm, rows_of, tables_dir

DAYS = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(5)]
FACTS = "sitemap_uid string, product_type string, snapshot_date date, product_key string, quantity long"


def random_facts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(uid, rng.choice(["IDC", "idc", None]) if rng.random() < 0.1 else kind, day, f"{uid}{kind}{k}", rng.choice([None, 0, 3, 5, 10**12]))
            for uid in "ab" for kind in ("IDC", None, "") for k in range(4) for day in DAYS if rng.random() < 0.6]


def test_stock_changes_balance_and_match_plain_python(spark):
    rows = random_facts(3)
    expected = set()
    for group in {(r[0], r[1]) for r in rows}:
        by_day = {}
        for uid, kind, day, key, quantity in rows:
            if (uid, kind) == group:
                by_day.setdefault(day, {})[key] = quantity
        days = sorted(by_day)
        for last, day in zip(days, days[1:]):
            then, now = by_day[last], by_day[day]
            known = {k: now[k] - then[k] for k in now.keys() & then.keys() if now[k] is not None and then[k] is not None}
            stock = lambda side, keys: sum(side[k] or 0 for k in keys)
            unclear = (now.keys() & then.keys()) - known.keys()
            expected.add((*group, day, stock(then, then), -sum(d for d in known.values() if d < 0), sum(d for d in known.values() if d > 0),
                          stock(now, now.keys() - then.keys()), stock(then, then.keys() - now.keys()), stock(now, unclear) - stock(then, unclear), stock(now, now)))
    facts = spark.createDataFrame(rows, FACTS)
    found = stock_change_breakdown(facts, ["sitemap_uid", "product_type"]).collect()
    assert {tuple(r)[:-1] for r in found} == expected and len(found) == len(expected) > 15
    for r in found:
        assert r.closing_stock == r.opening_stock - r.dropped + r.restocked + r.added - r.delisted + r.unclear
    per_day = facts.groupBy("sitemap_uid", "product_type", "snapshot_date").agg({"quantity": "sum"}).withColumnRenamed("sum(quantity)", "quantity")
    sold = quantity_sold(per_day.withColumn("snapshot_time", per_day.snapshot_date.cast("timestamp")), ["sitemap_uid", "product_type"])
    sold = {(r.sitemap_uid, r.product_type, r.snapshot_date): r.quantity_sold for r in sold.collect()}
    assert all(sold[r.sitemap_uid, r.product_type, r.snapshot_date] == r.quantity_sold for r in found)
    assert stock_change_breakdown(facts.limit(0), ["sitemap_uid"]).count() == 0


def test_field_drift_matches_plain_python(spark):
    rng = random.Random(4)
    values = ["x", "-", "", "  ", " y ", None]
    listings = [(uid, day, {f: rng.choice(values) for f in ("Pitch", "pitch ", "Größe") if rng.random() < 0.6})
                for uid in "ab" for day in DAYS if (uid, day) != ("a", DAYS[2]) for _ in range(rng.randint(1, 3))]
    expected = set()
    for uid in "ab":
        days = sorted({d for u, d, _ in listings if u == uid})
        filled = lambda day, field: sum(u == uid and d == day and (f.get(field) or "").strip() not in ("", "-") for u, d, f in listings)
        size = lambda day: sum((u, d) == (uid, day) for u, d, _ in listings)
        for last, day in zip(days, days[1:]):
            for field in ("Pitch", "pitch ", "Größe"):
                now, then = filled(day, field), filled(last, field)
                if now or then:
                    expected.add((uid, day, field, last, now, then, size(day), size(last), "appeared" if not then else "kept" if now else "vanished"))
    frame = spark.createDataFrame(listings, "sitemap_uid string, snapshot_date date, fields map<string, string>")
    found = [tuple(r) for r in field_drift(frame).collect()]
    assert set(found) == expected and len(found) == len(expected) and {r[-1] for r in expected} == {"appeared", "kept", "vanished"}


def test_drill_down_agrees_with_the_breakdown_of_all_groups(spark):
    rng = random.Random(5)
    rows = [(m, t, day, rng.choice([None, 0, 7]), rng.choice([None, 1.5]), rng.randint(0, 2), 0.0)
            for m, t in (("A", "IDC"), ("A", None), (None, None), ("", "IDC")) for day in DAYS if rng.random() < 0.7]
    long = spark.createDataFrame(rows, "manufacturer string, product_type string, snapshot_date date, quantity long, avg_price double, quantity_sold long, estimated_sales double")
    names, measures = ["manufacturer", "product_type"], ["quantity", "avg_price", "quantity_sold", "estimated_sales"]
    every = period_breakdown(long, names)
    for group in ({"manufacturer": "A", "product_type": None}, {"manufacturer": None, "product_type": None}):
        found = drill_down(long, group)
        own = lambda df: df.filter(" AND ".join(f"{k} <=> {json.dumps(v) if v else 'NULL'}" for k, v in group.items()))
        assert rows_of(found.filter("NOT is_total"), [*names, "period", *measures, "has_data"]) == rows_of(
            own(every).withColumn("period", every.snapshot_date.cast("string")), [*names, "period", *measures, "has_data"])
        assert rows_of(found.filter("is_total"), [*names, *measures]) == rows_of(own(detail_totals(every, names)), [*names, *measures])
    assert drill_down(long, {"manufacturer": "B", "product_type": None}).count() == 0


def test_exported_groups_hold_the_nested_pivot(spark):
    found = reports.export_pivot_json_groups(spark, tables_dir("sf0.001"))
    nested = reports.pivot_nested(spark, tables_dir("sf0.001"))
    flat = found.selectExpr("manufacturer", "product_type", "values AS cells", *[f"totals.{m} AS total_{m}" for m in ("quantity", "avg_price", "quantity_sold", "estimated_sales")])
    assert rows_of(flat) == rows_of(nested) and flat.count() > 0


def test_price_history_matches_plain_python(spark):
    rng = random.Random(6)
    prices = [None, Decimal("1.004999"), Decimal("1.005000"), Decimal("1.01"), Decimal("0")]
    facts = [(uid, key, day, rng.choice(prices)) for uid in "ab" for key in "xyz" for day in DAYS + [d + dt.timedelta(days=1) for d in DAYS] if rng.random() < 0.8]
    expected = []
    for product in {f[:2] for f in facts}:
        own = sorted((day, p.quantize(Decimal("0.01"), ROUND_HALF_UP)) for *key, day, p in facts if tuple(key) == product and p is not None)
        before = None
        for price, run in itertools.groupby(own, key=lambda f: f[1]):
            days = [day for day, _ in run]
            expected.append((*product, days[0], days[-1], len(days), price, before))
            before = price
    frame = spark.createDataFrame(facts, "sitemap_uid string, product_key string, snapshot_date date, price decimal(18,6)")
    found = [tuple(r) for r in price_history(frame).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and len(found) > 15
    assert price_history(frame.limit(0)).count() == 0


def test_months_are_compared_with_the_calendar_month_before(spark):
    day = dt.date
    rows = [("a", "M", day(2023, 12, 3), 9, 2.0, 0, 0.0), ("a", "M", day(2023, 12, 31), 5, None, 4, None), ("a", "M", day(2024, 1, 7), None, 4.0, 3, 12.0),
            ("a", "M", day(2024, 3, 3), 1, 1.0, 2, 2.0), ("a", None, day(2024, 1, 7), 2, 1.0, 3, 3.0), ("a", "N", day(2024, 1, 7), 2, 1.0, 1, 1.0),
            ("b", "N", day(2024, 1, 7), 2, 1.0, 1, 1.0)]
    long = spark.createDataFrame(rows, "sitemap_uid string, manufacturer string, snapshot_date date, quantity long, avg_price double, quantity_sold long, estimated_sales double")
    assert {tuple(r) for r in monthly_totals(long, "sitemap_uid", ["manufacturer"]).collect()} == {
        ("a", "M", "2023-12", 5, 1.0, 4, 0.0, None, None, 1), ("a", "M", "2024-01", 0, 4.0, 3, 12.0, 4, 0.0, 1),
        ("a", "M", "2024-03", 1, 1.0, 2, 2.0, None, None, 1), ("a", None, "2024-01", 2, 1.0, 3, 3.0, None, None, 1),
        ("a", "N", "2024-01", 2, 1.0, 1, 1.0, None, None, 3), ("b", "N", "2024-01", 2, 1.0, 1, 1.0, None, None, 1)}


def test_restated_figures_match_a_replay_of_each_first_report(spark, tmp_path):
    """Made-up payloads, some scraped again and many landing late; every
    snapshot is pivoted again from what had landed when it was first reported."""
    rng = random.Random(7)
    payloads, lines = [], []
    for uid in "abc":
        for day in range(1, 21):
            for again in range(rng.choice([1, 1, 2, 3]) if uid != "c" else 1):
                job = f"{uid}{day}-{again}"
                scraped = dt.datetime(2024, 5, day, 2 + rng.randint(0, 3), tzinfo=dt.timezone.utc)
                late = rng.choice([1, 1, 30, 80, 130]) if uid != "c" else 1
                payloads.append((f"{job}.jsonl", job, uid, scraped, scraped.replace(hour=2) + dt.timedelta(hours=late)))
                for n in range(rng.choice([0, 3, 4, 5])):
                    fields = {"manufacturer": f"m{n}", "quantity-available": str(rng.randint(0, 20)), "price": rng.choice(["$2", "N/A"])}
                    lines.append((job, n + 1, uid, json.dumps(fields | rng.choice([{}, {"Connector Type": "IDC"}, {"Connector Type": ""}]))))
    spark.createDataFrame(payloads, PAYLOADS).write.parquet(str(tmp_path / "payloads.parquet"))
    spark.createDataFrame(lines, PAYLOAD_LINES).write.parquet(str(tmp_path / "payload_lines.parquet"))

    given = [dict(zip(PAYLOADS.fieldNames(), p)) for p in payloads]
    text = [dict(zip(PAYLOAD_LINES.fieldNames(), r)) for r in lines]

    def figures(landed):
        rows = naive.pivot(naive.facts(landed, text).values(), ("sitemap_uid", "product_type"))
        return {(r["sitemap_uid"], r["product_type"], r["snapshot_date"]): (r["quantity"], r["quantity_sold"], r["estimated_sales"]) for r in rows}
    now, expected = figures(given), []
    for uid, date in {(p["sitemap_uid"], naive.utc_date(p["scraped_at"])) for p in given}:
        reported = min(p["landed_at"] for p in given if (p["sitemap_uid"], naive.utc_date(p["scraped_at"])) == (uid, date))
        first = figures([p for p in given if p["landed_at"] <= reported])
        for key in {k for k in first.keys() | now.keys() if (k[0], k[2]) == (uid, date)}:
            a, b = first.get(key, (None,) * 3), now.get(key, (None,) * 3)
            if a[:2] != b[:2]:
                expected.append(tuple(norm(v) for v in (*key, reported, a[0], b[0], a[1], b[1], a[2], b[2])))
    found = rows_of(reports.restated_figures(spark, str(tmp_path)))
    assert found == sorted(expected, key=repr) and len(found) > 20 and not any(r[0] == "c" for r in found)

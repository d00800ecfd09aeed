"""The pivot, its totals and the CSV report on a small hand-built history:
one source, four weekly snapshots, a restock, a gap, null numbers and a
null key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfpulse.operators import reshape, totals
from shelfpulse.operators.pivot import PivotRequest, pivot_long
from shelfpulse.schemas import FACTS

D = [dt.date(2024, 1, 21), dt.date(2024, 1, 28), dt.date(2024, 2, 4), dt.date(2024, 2, 11)]
HISTORY = [
    ("Acme", "A1", D[0], 100, "2.00"), ("Acme", "A1", D[1], 80, "2.00"),
    ("Acme", "A1", D[2], 70, "2.50"), ("Acme", "A1", D[3], 90, "2.50"),
    ("Acme", "A2", D[0], 50, "4.00"), ("Acme", "A2", D[1], 70, "4.00"), ("Acme", "A2", D[3], 40, "5.50"),
    ("Bolt", "B1", D[0], 30, "1.00"), ("Bolt", "B1", D[1], None, "1.00"), ("Bolt", "B1", D[2], 10, "1.00"),
    (None, "C1", D[0], 8, "3.00"), (None, "C1", D[1], 5, None),
]
ROWS = ["manufacturer", "part_number"]


@pytest.fixture(scope="module")
def tables(spark):
    facts = [("s1", d, f"{m}-{p}", m, None, "Header", None, None, None, q,
              Decimal(pr) if pr else None, {"part_number": p})
             for m, p, d, q, pr in HISTORY]
    snaps = [("s1", d, dt.datetime(d.year, d.month, d.day, 2, tzinfo=dt.timezone.utc), f"job{i}")
             for i, d in enumerate(D)]
    f = spark.createDataFrame(facts, FACTS)
    s = spark.createDataFrame(snaps, "sitemap_uid string, snapshot_date date, snapshot_time timestamp, scrape_job_id string")
    return f, s


def long_of(tables, **kw):
    f, s = tables
    return pivot_long(f, s, PivotRequest(rows=tuple(kw.pop("rows", ROWS)), sitemap_uid="s1", **kw))


def as_dict(df, key_cols, cols):
    return {tuple(r[k] for k in key_cols): tuple(r[c] for c in cols) for r in df.collect()}


def test_long_result(tables):
    got = as_dict(long_of(tables), ROWS + ["snapshot_date"], ["quantity_sold", "estimated_sales"])
    expected_sold = [0, 20, 10, 0, 0, 0, 30, 0, 0, 0, 0, 3]
    expected_sales = [0, 40, 25, 0, 0, 0, 165, 0, 0, 0, 0, None]
    for (m, p, d, _, _), sold, sales in zip(HISTORY, expected_sold, expected_sales):
        assert got[(m, p, d)][0] == sold
        assert (got[(m, p, d)][1] is None and sales is None) or got[(m, p, d)][1] == pytest.approx(sales)


def test_month_measures_against_january(tables):
    got = as_dict(long_of(tables, month="2024-02"), ROWS + ["snapshot_date"], ["quantity_sold"])
    assert got == {("Acme", "A1", D[2]): (10,), ("Acme", "A1", D[3]): (0,),
                   ("Acme", "A2", D[3]): (30,), ("Bolt", "B1", D[2]): (0,)}


def test_units_sold_do_not_roll_up(tables):
    got = as_dict(long_of(tables, rows=["manufacturer"]), ["manufacturer", "snapshot_date"],
                  ["quantity", "quantity_sold", "estimated_sales"])
    assert [got[("Acme", d)] for d in D] == [(150, 0, 0.0), (150, 0, 0.0), (70, 80, 200.0), (130, 0, 0.0)]


ROW_TOTALS = {
    "additive": {"A1": (340, 30, 9, 65), "A2": (160, 30, 13.5, 165), "B1": (40, 0, 3, 0), "C1": (13, 3, 3, 0)},
    "grid": {"A1": (90, 30, 2.25, 65), "A2": (40, 30, 4.5, 165), "B1": (10, 0, 1, 0), "C1": (5, 3, 1.5, 0)},
    "detail": {"A1": (90, 30, 2.25, 65), "A2": (40, 30, 3.375, 165), "B1": (0, 0, 0.75, 0), "C1": (0, 3, 0.75, 0)},
}


@pytest.mark.parametrize("kind", sorted(ROW_TOTALS))
def test_row_totals(tables, kind):
    long = long_of(tables)
    if kind == "additive":
        df = totals.additive_row_totals(long, ROWS)
    elif kind == "grid":
        df = totals.row_totals(long, ROWS)
    else:
        df = totals.detail_totals(reshape.period_breakdown(long, ROWS), ROWS)
    got = as_dict(df, ["part_number"], ["quantity", "quantity_sold", "avg_price", "estimated_sales"])
    for part, (q, sold, price, sales) in ROW_TOTALS[kind].items():
        assert got[(part,)][0] == q and got[(part,)][1] == sold
        assert got[(part,)][2] == pytest.approx(price) and got[(part,)][3] == pytest.approx(sales)


def test_column_and_grand_totals(tables):
    long = long_of(tables)
    ct = as_dict(totals.column_totals(long), ["snapshot_date"], ["quantity", "quantity_sold", "avg_price", "estimated_sales"])
    assert ct[(D[0],)] == (188, 0, pytest.approx(2.5), 0)
    assert ct[(D[1],)] == (155, 23, pytest.approx(1.75), 40)
    assert ct[(D[2],)] == (80, 10, pytest.approx(1.75), 25)
    assert ct[(D[3],)] == (130, 30, pytest.approx(4.0), 165)
    add = as_dict(totals.additive_column_totals(long), ["snapshot_date"], ["avg_price"])
    assert [add[(d,)][0] for d in D] == [pytest.approx(v) for v in (10, 7, 3.5, 8)]
    g = totals.grand_totals(totals.row_totals(long, ROWS)).collect()
    assert len(g) == 1
    assert (g[0]["quantity"], g[0]["quantity_sold"], g[0]["estimated_sales"]) == (145, 63, 230)
    assert g[0]["avg_price"] == pytest.approx(2.3125)


def test_grand_totals_of_nothing_are_zero(tables):
    empty = totals.row_totals(long_of(tables, month="2023-01"), ROWS)
    g = totals.grand_totals(empty).collect()
    assert [tuple(r) for r in g] == [(0, 0.0, 0, 0.0)]


def test_period_breakdown_shape(tables):
    long = long_of(tables)
    bd = reshape.period_breakdown(long, ROWS)
    assert bd.count() == 4 * 4
    flags = as_dict(bd, ["part_number", "snapshot_date"], ["has_data"])
    assert flags[("A2", D[2])] == (False,) and flags[("A2", D[3])] == (True,)


def test_format_report_rounds_half_up(spark):
    df = spark.createDataFrame([("x", dt.date(2024, 1, 7), 1234, 1.005, 0, None)],
                               "manufacturer string, snapshot_date date, quantity bigint, avg_price double, "
                               "quantity_sold bigint, estimated_sales double")
    r = reshape.format_report(df, ["manufacturer"]).first()
    assert (r["period"], r["quantity_text"], r["avg_price_text"], r["quantity_sold_text"], r["estimated_sales_text"]) == \
        ("2024-01-07", "1,234", "$1.01", "0", "$0.00")


@pytest.mark.parametrize("bad", [
    dict(rows=()), dict(measures=()), dict(period="week"), dict(measures=("revenue",)),
    dict(start_date="2024-1-01"), dict(month="2024/02"), dict(rows=("Bad Name",)),
    dict(rows=("manufacturer", "manufacturer")), dict(rows=("quantity",)),
])
def test_request_validation(tables, bad):
    f, s = tables
    args = dict(rows=tuple(ROWS), sitemap_uid="s1")
    args.update(bad)
    with pytest.raises(ValueError):
        pivot_long(f, s, PivotRequest(**args))


def test_a_pivot_requires_a_source(tables):
    f, s = tables
    with pytest.raises(ValueError):
        pivot_long(f, s, PivotRequest(rows=tuple(ROWS)))


def test_time_period_labels(tables):
    long = long_of(tables, period="snapshot_time")
    axis = [r["period"] for r in reshape.period_axis(long, "snapshot_time").orderBy("position").collect()]
    assert axis == [f"{d.isoformat()}T02:00:00.000Z" for d in D]
    wide = reshape.pivot_wide(long, ROWS, "snapshot_time")
    assert f"{D[0].isoformat()}T02:00:00.000Z|quantity" in wide.columns
    total = wide.where("is_total").first()
    assert total[f"{D[0].isoformat()}T02:00:00.000Z|quantity"] == 188

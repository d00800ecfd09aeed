"""Plans and stored tables of the load."""

from __future__ import annotations

import pytest

from shelfpulse.operators.pivot import period_stock
from shelfpulse.operators.snapshots import candidates_from_parsed
from shelfpulse.plans import ingest, reports
from shelfpulse.schemas import PAYLOADS
from shelfpulse.sources.payloads import parse_payload_lines
from shelfpulse.sources.tables import read_if_written
from tests.conftest import tables_dir


def test_building_a_report_starts_no_job(spark):
    context = spark.sparkContext
    context.setJobGroup("building", "reports that are built but not run")
    try:
        for build in (reports.pivot_report, ingest.normalize_facts, ingest.name_sitemaps):
            build(spark, tables_dir("sf0.001"))
        assert not context.statusTracker().getJobIdsForGroup("building")
    finally:
        context._jsc.clearJobGroup()


def test_only_missing_tables_read_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none"), "a int").count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception, match="parquet|Parquet"):
        read_if_written(spark, str(broken), "a int").count()


def test_only_string_descriptions_name_a_source(spark):
    # Made-up lines: a number, a key that only ends alike, a repeated key, and an escaped key.
    lines = ['{"description":5,"x":{"description":"nested"}}', '{"description":"first","description":7}', '{"descripti\\u006fn":" name "}']
    table = spark.createDataFrame([(f"j{i}", 1, "s", line) for i, line in enumerate(lines)],
                                  "scrape_job_id string, line_no bigint, sitemap_uid string, line string")
    payloads = spark.createDataFrame([(f"p{i}", f"j{i}", "s", None, None) for i in range(3)], PAYLOADS)
    found = candidates_from_parsed(parse_payload_lines(table), payloads).collect()
    assert [(r.scrape_job_id, r.candidate) for r in found] == [("j2", "name")]


def test_names_that_look_like_other_values(spark):
    # Made-up descriptions: texts that read like numbers, booleans or nested values, and such values themselves.
    values = ['"5"', '"-"', '" true"', '"true"', '"[x]"', '"{"', "5", "-1e3", "true", "false", '["x"]', '{"a":1}', "null"]
    table = spark.createDataFrame([("j", i, "s", f'{{"description":{v}}}') for i, v in enumerate(values)],
                                  "scrape_job_id string, line_no bigint, sitemap_uid string, line string").selectExpr("concat('j', line_no) AS scrape_job_id", "line_no", "sitemap_uid", "line")
    payloads = spark.createDataFrame([(f"p{i}", f"j{i}", "s", None, None) for i in range(len(values))], PAYLOADS)
    named = candidates_from_parsed(parse_payload_lines(table), payloads)
    assert {r.scrape_job_id: r.candidate for r in named.collect()} == {"j0": "5", "j1": "-", "j2": "true", "j3": "true", "j4": "[x]", "j5": "{"}
    # The rows that are sorted for the minimum carry no parsed fields.
    sorts = [line for line in named._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in line]
    assert sorts and not any("fields" in line or "trimmed" in line for line in sorts)


def test_registry_only_grows(spark, tmp_path):
    folder, registry = tables_dir("sf0.001"), str(tmp_path / "products")
    first = ingest.register_products(spark, folder, registry).collect()
    files = sorted(tmp_path.glob("products/*.parquet"))
    again = ingest.register_products(spark, folder, registry).collect()
    assert sorted(first) == sorted(again) and files == sorted(tmp_path.glob("products/*.parquet"))
    given = spark.read.parquet(f"{folder}/products.parquet").distinct().count()
    assert len(first) == given + spark.read.parquet(registry).count() > given


def test_huge_stock_does_not_stop_a_pivot(spark):
    # Made-up quantities whose sum no longer fits.
    rows = [("a", 2**63 - 1, None), ("a", 2**63 - 1, None), ("b", 3, None)]
    facts = spark.createDataFrame(rows, "g string, quantity long, price decimal(18,6)").selectExpr("*", "DATE '2024-01-07' AS snapshot_date", "TIMESTAMP '2024-01-07' AS snapshot_time")
    assert {r.g: r.quantity for r in period_stock(facts, ["g"]).collect()} == {"a": None, "b": 3}


def test_values_that_are_no_objects(spark):
    lines = ['[{"a":1,"a":2}]', "5", '"x"', "null", "[]", '[1] [2]', "[1,]", "'x'", '{"a":1}', "1,2", "NaN", "1}"]
    table = spark.createDataFrame([("j", i, "s", line) for i, line in enumerate(lines)], "scrape_job_id string, line_no bigint, sitemap_uid string, line string")
    found = {r.line: r.status for r in parse_payload_lines(table).collect()}
    assert [found[line] for line in lines] == ["not_object"] * 5 + ["malformed"] * 3 + ["kept"] + ["malformed"] * 3

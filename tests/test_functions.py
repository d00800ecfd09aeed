"""Column rules on small hand-built inputs: number cleaning, attribute keys,
trimming, strict line parsing and product fingerprints."""

from __future__ import annotations

import hashlib
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfpulse.functions.jsonl import identity_json, parse_line, product_key, with_parsed_columns
from shelfpulse.functions.numbers import clean_price, clean_quantity
from shelfpulse.functions.text import attribute_key, unicode_trim
from tests import naive as ref

NUMBER_CASES = [
    ("1,234 In Stock", 1234, Decimal("1234")),
    ("$1,234.50", 1234, Decimal("1234.5")),
    ("0", 0, Decimal("0")),
    ("-5", 5, Decimal("5")),
    ("12.9", 12, Decimal("12.9")),
    ("1.2.3", 1, Decimal("1.2")),
    ("1.234,56 €", 1, Decimal("1.23456")),
    ("10 - 20", 1020, Decimal("1020")),
    ("1e3", 13, Decimal("13")),
    ("Rs. 45", None, Decimal("0.45")),
    (".", None, None),
    ("N/A", None, None),
    ("In Stock: 12", 12, Decimal("12")),
    ("12.50 USD", 12, Decimal("12.5")),
    ("1 234,56 €", 123456, Decimal("123456")),
    ("Call", None, None),
    ("0.0000005", 0, Decimal("0.000001")),
    ("0.0000004999", 0, Decimal("0")),
    ("999999999999.9999994", 999999999999, Decimal("999999999999.999999")),
    ("1234567890123", 1234567890123, None),
    ("99999999999999999999", None, None),
    ("9223372036854775807", 9223372036854775807, None),
    ("0009", 9, Decimal("9")),
    (None, None, None),
]


def test_clean_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    got = df.select("t", clean_quantity("t").alias("q"), clean_price("t").alias("p")).collect()
    for (text, q, p), row in zip(NUMBER_CASES, got):
        assert row["q"] == q, text
        assert (row["p"] is None and p is None) or row["p"] == p, (text, row["p"], p)
        assert ref.clean_quantity(text) == q, text
        assert ref.clean_price(text) == p, text


KEY_CASES = [
    ("Connector Type", "connector_type"),
    ("part-number", "part_number"),
    ('Pitch (0.1")', "pitch_0_1"),
    ('a"b', "ab"),
    ("a__b", "a_b"),
    ("Größe", "gr_e"),
    ("2nd Row", "2nd_row"),
    ("Price", "price"),
    ("###", None),
    ("housing color ", "housing_color"),
    ("Current Rating (Amps)", "current_rating_amps"),
    ("", None),
]


def test_attribute_keys(spark):
    df = spark.createDataFrame([(k,) for k, _ in KEY_CASES], "k string")
    got = [r[0] for r in df.select(attribute_key("k")).collect()]
    assert got == [v for _, v in KEY_CASES]
    assert [ref.attribute_key(k) for k, _ in KEY_CASES] == [v for _, v in KEY_CASES]


def test_unicode_trim(spark):
    cases = [" a ", "\xa0Black", "black ", "\tx\t", "  CONN\t", "　y ", "", "   ", "a b"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(unicode_trim("s")).collect()]
    assert got == [ref.utrim(c) for c in cases]


LINES = [
    ('{"a":"1"}', "kept", {"a": "1"}),
    ('  {"a":" x "}\t', "kept", {"a": " x "}),
    ("{}", "kept", {}),
    ('{"a":1,"b":true,"c":null,"d":{"min":"-40","max":"105"},"e":[1,"x"]}', "kept",
     {"a": "1", "b": "true", "d": '{"min":"-40","max":"105"}', "e": '[1,"x"]'}),
    ('{"a":"1","a":"2"}', "kept", {"a": "2"}),
    ('{"a":"1","a":null}', "kept", {}),
    ('{"Größe":"groß"}', "kept", {"Größe": "groß"}),
    ('{"a":{"b":{"c":{"d":{"e":[1,[2,[3]]]}}}}}', "kept", {"a": '{"b":{"c":{"d":{"e":[1,[2,[3]]]}}}}'}),
    ('{"a":"}"}', "kept", {"a": "}"}),
    ('{"a":"q\\"}{"}', "kept", {"a": 'q"}{'}),
    ("", "blank", None),
    ("   \t", "blank", None),
    ("null", "not_object", None),
    ("[]", "not_object", None),
    ("42", "not_object", None),
    ('"listing"', "not_object", None),
    ("true", "not_object", None),
    ('[{"a":"1"}]', "not_object", None),
    ('{"a":"1"}{"b":"2"}', "malformed", None),
    ('{"a":1} trailing', "malformed", None),
    ('{"a":"1"}]', "malformed", None),
    ("{'a':'1'}", "malformed", None),
    ('{"a":"1"', "malformed", None),
    ('{"a":NaN}', "malformed", None),
    ('{"a":01}', "malformed", None),
    ("42 43", "malformed", None),
    ('{"a":{"b":{"c":{"d":{}}}}} x', "malformed", None),
    ('{"a":{"b":{"c":{"d":{}}}}}}', "malformed", None),
]


def test_parse_line(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in LINES], "line string")
    got = df.select(parse_line("line").alias("p")).collect()
    for (line, status, fields), row in zip(LINES, got):
        assert row["p"]["status"] == status, line
        if fields is not None:
            assert dict(row["p"]["fields"]) == fields, line
        ref_status, ref_fields = ref.parse(line)
        assert ref_status == status, line
        if fields is not None:
            assert dict(ref_fields) == fields, line


IDENTITY_CASES = [
    {"manufacturer": "Acme", "series": "X", "part-number": "A1", "Connector Type": "Header",
     "Pitch": '0.100" (2.54mm)', "Rows": "2", "Positions": "10"},
    {"manufacturer": "Acme "},
    {},
    {"manufacturer": "a\x01b\x0b\x1fc\\u000B", "series": "tab\there\nnl", "Pitch": "é  "},
    {"manufacturer": "back\\\x0bslash"},
]


def test_fingerprint_matches_standard_compact_json(spark):
    rows = [(json.dumps(case),) for case in IDENTITY_CASES]
    df = spark.createDataFrame(rows, "line string").select(parse_line("line").alias("p"))
    got = df.select(identity_json(F.col("p.fields")).alias("j"), product_key(F.col("p.fields")).alias("k")).collect()
    for case, row in zip(IDENTITY_CASES, got):
        expected = json.dumps({name: case.get(raw, "") for name, raw in ref.IDENTITY},
                              separators=(",", ":"), ensure_ascii=False)
        assert row["j"] == expected
        assert row["k"] == hashlib.sha256(expected.encode("utf-8")).hexdigest()
        assert row["k"] == ref.product_key(list(case.items()))


def test_rows_number_and_text_hash_alike(spark):
    df = spark.createDataFrame([('{"Rows":2}',), ('{"Rows":"2"}',)], "line string")
    keys = [r[0] for r in df.select(product_key(parse_line("line")["fields"])).collect()]
    assert keys[0] == keys[1]


@pytest.mark.parametrize("text", ["a" * 20000, '{"d":"' + "x\\\"" * 5000 + '"}'])
def test_parse_long_lines(spark, text):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(parse_line("line")["status"]).first()[0] == ref.parse(text)[0]


def test_staged_parse_equals_single_expression(spark):
    # Lines made up for the test, most of them just inside or outside what the short path for plain objects takes.
    lines = ['{"a":"1","b":null,"c":true,"d":false}', '{ "a" : "1" ,\t"b":"" }', '{}', '{ }', '{"a":"1","a":"2"}', '{"a":"1","a":null}',
             '{"a":"x",}', '{,"a":"x"}', '{"a":nullx}', '{"a":"1" "b":"2"}', '{"a":"1"}{"b":"2"}', '{"a":"1"} x', '{"a"\x0b:"1"}',
             '{"a":"\t"}', '{"a":"\\q"}', '{"a":"\\ud83d\\ude00 \\u001F"}', '{"a":"1","b":2.50}', '{"a":"1","b":{"c":[1,"x"]}}', '["a"]', '"a"', ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    staged = {r.line: (r.trimmed, r.status, r.fields) for r in with_parsed_columns(df).collect()}
    single = {r.line: tuple(r.p) for r in df.select("line", parse_line("line").alias("p")).collect()}
    assert staged == single


def test_identity_is_written_once_per_line(spark):
    keyed = spark.createDataFrame([({"manufacturer": "a"},)], "fields map<string,string>").select(product_key(F.col("fields")))
    assert keyed._jdf.queryExecution().optimizedPlan().toString().count("to_json") == 1

"""Random text through the Spark rules and the naive implementation: number
cleaning, attribute keys, trimming and line parsing must agree."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfpulse.functions.jsonl import parse_line
from shelfpulse.functions.numbers import clean_price, clean_quantity
from shelfpulse.functions.text import attribute_key, unicode_trim
from tests import naive

NUMBERISH = st.text(alphabet="0123456789.,- $€aZ\t\xa0", max_size=25)
KEYISH = st.text(alphabet='abcXYZ09 _-"#()ßöİ\t', max_size=15)
SPACEY = st.text(alphabet=" \t\xa0 　ab\n", max_size=12)
CHARACTERS = st.characters(exclude_categories=("Cs",))
TEXTS = st.text(alphabet=CHARACTERS, max_size=8)
NUMBERS = st.one_of(st.integers(), st.floats(allow_nan=False, allow_infinity=False))
VALUES = st.one_of(st.none(), st.booleans(), NUMBERS, TEXTS, st.lists(st.one_of(NUMBERS, TEXTS), max_size=3),
                   st.dictionaries(TEXTS, st.one_of(NUMBERS, TEXTS), max_size=2))
OBJECTS = st.lists(st.tuples(st.sampled_from(["a", "b", "Rows", "price", "Größe"]), VALUES), max_size=5)
SUFFIXES = st.sampled_from(["", " ", "}", "{}", " x", "]", "\t"])

SETTINGS = settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(NUMBERISH, min_size=50, max_size=50))
def test_numbers_agree(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(clean_quantity("t").alias("q"), clean_price("t").alias("p")).collect()
    for text, row in zip(texts, got):
        assert row["q"] == naive.clean_quantity(text), text
        assert row["p"] == naive.clean_price(text), text


@SETTINGS
@given(st.lists(KEYISH, min_size=50, max_size=50), st.lists(SPACEY, min_size=50, max_size=50))
def test_keys_and_trim_agree(spark, keys, spaced):
    df = spark.createDataFrame(list(zip(keys, spaced)), "k string, s string")
    got = df.select(attribute_key("k").alias("k"), unicode_trim("s").alias("s")).collect()
    for key, text, row in zip(keys, spaced, got):
        assert row["k"] == naive.attribute_key(key), key
        assert row["s"] == naive.utrim(text), text


@SETTINGS
@given(st.lists(st.tuples(OBJECTS, SUFFIXES), min_size=40, max_size=40))
def test_parse_agrees(spark, cases):
    lines = ["{" + ",".join(json.dumps(k) + ":" + json.dumps(v) for k, v in obj) + "}" + suffix
             for obj, suffix in cases]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(parse_line("line").alias("p")).collect()
    for line, row in zip(lines, got):
        status, fields = naive.parse(line)
        assert row["p"]["status"] == status, line
        if status == "kept":
            assert dict(row["p"]["fields"]) == dict(fields), line


@pytest.mark.parametrize("line", [
    '{"a":{"\\ud800\\udc00":""}}', '{"a":{"b":"\\u001f \\\\u001F"}}', '{"a":12.50,"b":1e3,"c":-0,"d":[1.10,2],"e":{"f":1.50}}',
    '{"a":12345678901234567.89,"b":"1.50","c": true , "d" : "x\\":\\"1" }', '{"a":012}', '{1:2}', '{"a":1,2:3}', '{"a":1.}', '{"a":-}',
    '{"a":"{\\"b\\": 1.0}"}', '{"a":"","a":5,":":":","b":","}'])
def test_text_of_values_is_kept(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(parse_line("line").alias("p")).first()["p"]
    status, fields = naive.parse(line)
    assert got["status"] == status
    assert status != "kept" or dict(got["fields"]) == dict(fields)

"""Strict JSON Lines parsing and product fingerprints, as JVM expressions.

A payload line is loaded only when, trimmed of Unicode white space, it is
exactly one standard JSON object.  Spark's JSON reader is strict about the
grammar of the first value (no single quotes, no NaN, no unquoted names) but
silently ignores anything after it, so ``{..}{..}`` and ``{..} tail`` would
slip through.  ``single_value`` closes that gap without leaving the JVM: it
blanks out string literals, collapses innermost ``{}``/``[]`` groups a few
times with regular expressions (each group becomes ``@``, a character no JSON
value has outside strings), and for the rare deeper lines falls back to a
bracket-depth scan over what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.text import unicode_trim
from shelfpulse.schemas import DEFAULT_FEED, FeedSpec

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

# A JSON string literal; possessive loops keep multi-kilobyte values from
# exhausting the regex engine's stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INNER_GROUP = r"[\{\[][^\{\}\[\]]*+[\}\]]"
_COLLAPSE_PASSES = 3
_FLAT_OBJECT = r'^\{(?:[^"\{\}\[\]]++|' + _STRING_LITERAL + r')*+\}\z'
# An object without numbers and nested values, as scrapers mostly write them.
_TEXT_OBJECT = (r'^\{\s*+(?:' + _STRING_LITERAL + r'\s*+:\s*+(?:' + _STRING_LITERAL + r'|null|true|false)\s*+(?:,\s*+(?=")|(?=\})))*+\}\z')
_ONE_SCALAR = r'^(?:""|[^\s\[\]\{\},:"@]+)$'


def _first_group_spans_all(skeleton: Column) -> Column:
    """True when the bracket group opened by the first character closes at
    the last character (exact for any nesting depth)."""
    chars = F.split(skeleton, "")
    init = F.struct(F.lit(0).alias("d"), F.lit(-1).alias("end"), F.lit(0).alias("i"))

    def step(acc, c):
        delta = (F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0))
        depth = acc["d"] + delta
        end = F.when((acc["end"] < 0) & (depth == 0) & (delta == -1), acc["i"]).otherwise(acc["end"])
        return F.struct(depth.alias("d"), end.alias("end"), (acc["i"] + 1).alias("i"))

    return F.aggregate(chars, init, step, lambda acc: acc["end"] == acc["i"] - 1)


def json_skeleton(trimmed: Column) -> Column:
    """The text with string literals blanked and innermost groups collapsed
    to ``@`` a few times.  An object without inner groups, the usual case, is
    seen in one pass."""
    skeleton = F.regexp_replace(trimmed, _STRING_LITERAL, '""')
    for _ in range(_COLLAPSE_PASSES):
        skeleton = F.regexp_replace(skeleton, _INNER_GROUP, "@")
    return F.when(trimmed.rlike(_FLAT_OBJECT), F.lit("@")).otherwise(skeleton)


def single_value_of(skeleton: Column) -> Column:
    """True when a skeleton is one JSON value with nothing after it."""
    return (
        F.when(skeleton == "@", F.lit(True))
        .when(skeleton.rlike(_ONE_SCALAR), F.lit(True))
        .when(skeleton.rlike(r"^[\{\[]"), _first_group_spans_all(skeleton))
        .otherwise(F.lit(False))
    )


def single_value(trimmed: Column) -> Column:
    """True when the text holds one JSON value and nothing after it.

    Only meaningful for text whose first value already parsed; it checks the
    shape of the rest, not the grammar.
    """
    return single_value_of(json_skeleton(trimmed))


def keep_last(entries: Column, key: str, struct_type: str) -> Column:
    """Of the structs sharing ``key``, keep only the last, in written order.

    Walks the array from its end and keeps the first occurrence of each key,
    but only where a key repeats: the walk compares all pairs.  The array is
    put in an array of one, whose lambda reads it several times, so that it is
    computed once per row.
    """
    empty = F.array().cast(f"array<{struct_type}>")

    def walked(given: Column) -> Column:
        return F.reverse(F.aggregate(
            F.reverse(given), empty,
            lambda acc, e: F.when(F.exists(acc, lambda y: y[key] == e[key]), acc).otherwise(F.concat(acc, F.array(e)))))

    def repeats(given: Column) -> Column:
        return F.size(F.array_distinct(given[key])) < F.size(given)

    return F.transform(F.array(entries), lambda given: F.when(repeats(given), walked(given)).otherwise(given))[0]


def _last_wins(raw: Column) -> Column:
    """Drop null members and all but the last occurrence of a repeated key,
    keeping the written order of what remains."""
    deduped = keep_last(F.map_entries(raw), "key", "struct<key:string,value:string>")
    deduped = F.map_from_entries(F.filter(deduped, lambda e: e["value"].isNotNull()))
    no_repeats = F.size(F.array_distinct(F.map_keys(raw))) == F.size(raw)
    return F.when(no_repeats, F.map_filter(raw, lambda k, v: v.isNotNull())).otherwise(deduped)


# Marks put before string and number members while a line is parsed.  They are
# noncharacters, which Unicode reserves for use inside a program.
_TEXT, _NUMBER = "\ufdd0", "\ufdd1"
_TEXT_MEMBER = rf'(?s)\G((?:[^":]++|{_STRING_LITERAL}|:(?!\s*+"))*+:\s*+)"({_STRING_LITERAL[1:-1]})"'
_NUMBER_VALUE = (rf'(?s)\G((?:[^"0-9-]++|{_STRING_LITERAL})*+)(?<=[:,\[\s])'
                 r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|\s*+:)')


def object_map(trimmed: Column) -> Column:
    """Members of the first JSON value as a map when it is an object (null
    otherwise); repeated keys are all kept, in written order.

    Spark would write numbers anew, so they are parsed as strings, and string
    members and numbers carry a mark in front until ``member_text``.
    """
    marked = F.regexp_replace(trimmed, _TEXT_MEMBER, f'$1"{_TEXT}$2"')
    marked = F.regexp_replace(marked, _NUMBER_VALUE, f'$1"{_NUMBER}$2"')
    return F.from_json(marked, "map<string,string>", STRICT_JSON)


def _supplementary_characters(js: Column) -> Column:
    """Spark writes characters beyond the Basic Multilingual Plane as two
    escapes inside nested values; read those back as the character."""
    quoted = F.replace(F.replace(js, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    pairs = F.regexp_replace(quoted, r"\\\\(u[dD][89abAB][0-9a-fA-F]{2})\\\\(u[dD][c-fC-F][0-9a-fA-F]{2})", r"\\$1\\$2")
    read = F.from_json(F.concat(F.lit('{"v":"'), pairs, F.lit('"}')), "v string")["v"]
    return F.when(js.rlike(r"\\u[dD][89abAB]"), F.coalesce(read, js)).otherwise(js)


def member_text(value: Column) -> Column:
    """A member as text: strings unchanged, numbers and booleans as written,
    nested values as compact JSON."""
    nested = F.regexp_replace(F.replace(value, F.lit(_TEXT), F.lit("")), f'"{_NUMBER}([^"]*)"', "$1")
    return (F.when(value.startswith(_TEXT) | value.startswith(_NUMBER), F.substring(value, 2, 2**31 - 1))
            .otherwise(_supplementary_characters(_lowercase_hex_escapes(nested))))


def is_string_member(trimmed: Column, key: str) -> Column:
    """Whether an object's member is written as a JSON string."""
    return F.coalesce(_last_wins(object_map(trimmed))[key].startswith(_TEXT), F.lit(False))


def line_status(trimmed: Column, raw: Column, one: Column) -> Column:
    """``kept``, ``blank``, ``not_object`` or ``malformed``."""
    # Any JSON value can be read as the text of a member; null can't be told from an error.
    as_member = F.from_json(F.concat(F.lit('{"v":'), trimmed, F.lit("}")), "v string", STRICT_JSON)["v"]
    any_value = as_member.isNotNull() | (trimmed == "null")
    return (
        F.when(trimmed == "", F.lit("blank"))
        .when(raw.isNotNull() & one, F.lit("kept"))
        .when(raw.isNull() & any_value & one, F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def line_fields(status: Column, raw: Column) -> Column:
    """Member key -> text of a kept line (strings unchanged, numbers and
    booleans as literals, nested values as compact JSON); null otherwise."""
    return F.when(status == "kept", F.transform_values(_last_wins(raw), lambda _, v: member_text(v)))


def parse_line(line: Column | str) -> Column:
    """Parse one payload line as a single expression.

    Returns ``struct(trimmed, status, fields)``.  DataFrames of many lines
    should use ``with_parsed_columns``, which stages the same steps so each
    runs once per line.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = unicode_trim(c)
    raw = object_map(trimmed)
    status = line_status(trimmed, raw, single_value(trimmed))
    return F.struct(trimmed.alias("trimmed"), status.alias("status"), line_fields(status, raw).alias("fields"))


def with_parsed_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``trimmed``, ``status`` and ``fields`` for the ``line`` column.

    Each step is its own projection and is read more than once by the next,
    so the optimizer keeps it as a column instead of copying the expression:
    common subexpressions inside ``CASE WHEN`` branches are not shared, and a
    single nested expression would run the JSON parse and the regular
    expressions several times per line.

    An object without numbers and nested values, the usual line, is told by
    one regular expression.  Spark reads its members as they are written, so
    it needs no marks, no skeleton and no work on them.
    """
    texts, trimmed, raw = F.col("_texts"), F.col("trimmed"), F.col("_raw")
    staged = df.withColumn("trimmed", unicode_trim(F.col(line)))
    staged = staged.withColumn("_texts", trimmed.rlike(_TEXT_OBJECT))
    staged = staged.withColumn("_raw", F.when(texts, F.from_json(trimmed, "map<string,string>", STRICT_JSON)).otherwise(object_map(trimmed))) \
                   .withColumn("_skeleton", F.when(texts, F.lit("@")).otherwise(json_skeleton(trimmed)))
    staged = staged.withColumn("_one", single_value_of(F.col("_skeleton")))
    staged = staged.withColumn("status", line_status(trimmed, raw, F.col("_one")))
    staged = staged.withColumn("fields", F.when(texts & (F.col("status") == "kept"), _last_wins(raw)).otherwise(line_fields(F.col("status"), raw)))
    return staged.drop("_texts", "_raw", "_skeleton", "_one")


_UPPER_HEX_ESCAPES = ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F")


def _lowercase_hex_escapes(js: Column) -> Column:
    """Spark writes control-character escapes as ``\\u001F``; standard
    compact JSON writers use lowercase hex."""
    fixed = js
    for code in _UPPER_HEX_ESCAPES:
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\u" + code, r"$1\\u" + code.lower())
    return F.when(F.instr(js, "\\u00") > 0, fixed).otherwise(js)


def identity_json(fields: Column, spec: FeedSpec = DEFAULT_FEED) -> Column:
    """Compact JSON of the identity fields in fingerprint order, a missing or
    null field written as the empty string.

    It is put in an array of one, whose lambda reads it several times, so that
    it is written once per line and the generated code stays small enough for
    the JVM to compile.
    """
    members = [F.coalesce(fields[raw], F.lit("")).alias(name) for name, raw in spec.identity]
    return F.transform(F.array(F.to_json(F.struct(*members))), _lowercase_hex_escapes)[0]


def product_key(fields: Column, spec: FeedSpec = DEFAULT_FEED) -> Column:
    """Lowercase hex SHA-256 of the identity JSON: the product's stable key."""
    return F.sha2(identity_json(fields, spec), 256)

"""Small document tables with the odd rows that every operator must take.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, runs int, text_key int"


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Random words in lines."""
    rng = random.Random(seed)
    found = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words)]
    return "\n".join(" ".join(found[i:i + per_line]) for i in range(0, words, per_line))


def rows_of_texts(texts: list[str | None], langs: list[str | None] | None = None) -> list[tuple]:
    return [(i, t, langs[i] if langs else "en", f"s{i % 3}", len(t or ""), "x", 1, 2) for i, t in enumerate(texts)]


def odd_documents(spark):
    """Null and empty texts, a null id, blank and one-word texts, repeated
    rows, ties, a very long text, nulls in other columns, and extra columns
    named like ones that operators add."""
    long_text = prose(1, 30_000)
    rows = rows_of_texts([None, "", " \n\t ", "word", "word", prose(2, 80), prose(2, 80), long_text, "\x00 \U0001f600 ퟿ é", "1234 @ +"])
    rows += [rows[5], rows[5], (None, prose(3, 60), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

"""Licence scan by canonical digests.

Texts are brought to a canonical form (lower case, no copyright statements, no
punctuation, one spelling of equivalent words), hashed, and looked up among
the digests of known licences: the entire text by a hash join, and each line
among the one-line notices.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that licence texts use interchangeably, each with the form kept here.
EQUIVALENT_WORDS = {
    "licence": "license", "sublicence": "sublicense", "licenced": "licensed", "copyright owner": "copyright holder",
    "https": "http", "favour": "favor", "honour": "honor", "organisation": "organization",
    "authorisation": "authorization", "noncommercial": "non commercial", "programme": "program",
    "whilst": "while", "wilful": "willful", "fulfil ": "fulfill ",
}

# A line that names who holds the copyright.  A licence's own sentences may break
# before the same marks; the words listed here are how they go on.
COPYRIGHT_STATEMENT = (
    r"(?im)^[^\S\n]*(?:copyright(?=[^\S\n]*[^\s,.;\p{L}\p{Pd}\"'”’)/])"
    r"|copyright[^\S\n]+(?=\p{L})(?!(?:notices?|holders?|owners?|ownership|licen[cs]es?|laws?|statements?|disclaimers?|"
    r"interests?|permission|treaty|doctrines|and|or|are|is|if|in|on|to|(?-i:the))\b)"
    r"|©|\(c\)(?=[^\S\n]*\S)(?![^\S\n]+(?:you|under)\b))[^\n]*$")

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE.")
_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
    "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA "
    "OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

TEXTS_DIR = os.path.join(os.path.dirname(__file__), "licence_texts")


def _stored_texts() -> dict[str, str]:
    texts = {}
    for file in sorted(os.listdir(TEXTS_DIR)):
        with open(os.path.join(TEXTS_DIR, file), encoding="utf-8") as fh:
            texts[file.removesuffix(".txt")] = fh.read()
    return texts


# Known licence texts by SPDX identifier, without titles and copyright statements.
LICENCE_TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           'software and associated documentation files (the "Software"), to deal in the Software without '
           "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
           "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
           "to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice "
           "shall be included in all copies or substantial portions of the Software.\n\n" + _WARRANTY,
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted, provided that the above copyright notice and this permission notice "
           "appear in all copies.\n\n" + _DISCLAIMER,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.\n\n" + _DISCLAIMER,
    **_stored_texts(),
}

# Titles that usually stand above them; each text is also known without one.
LICENCE_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License',
                     "Simplified BSD License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License',
                     "New BSD License", "The BSD 3-Clause License"],
    "Apache-2.0": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
                   "Apache License\nVersion 2.0, January 2004"],
    "GPL-2.0-only": ["GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"],
    "GPL-3.0-only": ["GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code\nCC0 1.0 Universal", "CC0 1.0 Universal"],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
RESERVED = "All rights reserved."  # often a line of its own below the copyright statement
END_OF_TERMS = "END OF TERMS AND CONDITIONS"  # advice on how to apply the licence may follow

# One-line notices by SPDX identifier.
LICENCE_NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "LicenseRef-All-Rights-Reserved": [RESERVED],
}


def _spelled(plain: Column) -> Column:
    for word, kept in EQUIVALENT_WORDS.items():
        plain = F.replace(plain, F.lit(word), F.lit(kept))
    return plain


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form; blank lines and copyright
    statements are left out."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_STATEMENT, "")), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(_spelled(plain), "\n"), lambda line: F.trim(line)), lambda line: line != "")


def text_digest(lines: Column) -> Column:
    """SHA-256 of an entire text given as canonical lines, wherever they break."""
    return F.sha2(_spelled(F.array_join(lines, " ")), 256)


def usual_forms(text: str) -> list[str]:
    """A licence text as it is, without numbers before its clauses, and each of
    both without what follows the end of its terms."""
    forms = [text, re.sub(r"(?m)^[^\S\n]*\d\.[^\S\n]+", "", text)]
    return list(dict.fromkeys(forms + [f.partition(END_OF_TERMS)[0] + END_OF_TERMS for f in forms if END_OF_TERMS in f]))


def scan_licences(docs: DataFrame, texts: dict[str, str] = LICENCE_TEXTS,
                  notices: dict[str, list[str]] = LICENCE_NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``licence`` (identifier if the entire
    text is a known licence or notice, else null), ``notices`` (sorted
    identifiers of the one-line notices among its lines) and
    ``canonical_sha256``.

    Each text is known with and without its usual titles, clause numbers and
    closing advice.  Null, empty and unknown texts get a null licence and no
    notices.
    ``texts`` and ``notices`` are tables of constants, so the joined side has
    a fixed size.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    one_line = [(name, notice) for name, own in notices.items() for notice in own]
    whole = [(name, ["", *LICENCE_TITLES.get(name, [])], ["", RESERVED], form) for name, text in texts.items() for form in usual_forms(text)]
    forms = spark.createDataFrame(whole + [(name, [""], [""], notice) for name, notice in one_line],
                                  "licence string, titles array<string>, reserved array<string>, body string")
    heads = (forms.withColumn("body", canonical_lines(F.col("body"))).withColumn("title", F.explode("titles"))
             .withColumn("line", F.explode("reserved")))
    known = (heads.select("licence", text_digest(F.concat(canonical_lines(F.col("title")), canonical_lines(F.col("line")), "body"))
                          .alias("canonical_sha256"))
             .groupBy("canonical_sha256").agg(F.min("licence").alias("licence")))
    lines = docs.select("doc_id", canonical_lines(F.coalesce(F.col("text"), F.lit(""))).alias("lines"))
    line_names = F.array(*[
        F.when(F.array_contains("lines", F.array_join(canonical_lines(F.lit(notice)), " ")), F.lit(name))
        for name, notice in one_line])
    scanned = lines.select("doc_id", text_digest(F.col("lines")).alias("canonical_sha256"),
                           F.sort_array(F.array_distinct(F.array_compact(line_names))).alias("notices"))
    return scanned.join(known, "canonical_sha256", "left").select("doc_id", "licence", "notices", "canonical_sha256")

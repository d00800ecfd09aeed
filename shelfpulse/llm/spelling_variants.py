"""Spelling variants: words that one inserted, deleted or replaced letter
turns into each other, grouped under their most frequent form.

A word's letters are a multiset, and one edit changes it in two places at
most: a replaced letter takes one out and puts one in.  The alphabet is dealt
into four parts, so two parts at least are left as they were, and the letters
in each two of the four parts are a signature that near words share
(partition and enumerate).  An edit also leaves one half of the word as it
was; each signature names a half and the length, which keeps the groups
small.  Words are joined by equal signatures and their spelling is compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.storage import stored

LEAST_LENGTH = 7   # code points of a word
LEAST_COUNT = 2    # occurrences
FORM_FACTOR = 10   # how much more frequent a word's form is
# The Latin letters that words are made of, by how common they are, without A-Z.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 4


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts that
    is long enough, with A-Z as a-z; null texts have none."""
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(plain, F.lit(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}"), F.lit(0))).alias("word"))


def _letters(word: Column, part: int) -> Column:
    """The word's letters that belong to a part of the alphabet, in order."""
    others = "".join(c for i, c in enumerate(LETTERS) if i % PARTS != part)
    return F.array_join(F.array_sort(F.split(F.translate(word, others, ""), "")), "")


def _signatures(letters: Column, halves: Column, length: Column) -> Column:
    """The letters of each two parts with each half of the word, as hashes."""
    return F.array(*[F.xxhash64(length, F.lit(half), halves[half], F.lit(a), letters[a], F.lit(b), letters[b])
                     for a, b in combinations(range(PARTS), 2) for half in (0, 1)])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words that are one edit apart, both ways round:
    ``word`` and ``near``.  ``words`` has one row for each ``word``."""
    word, length = F.col("word"), F.char_length("word")
    lettered = words.select("word", length.alias("length"), F.array(*[_letters(word, p) for p in range(PARTS)]).alias("letters"))

    def halves(middle: Column, rest: Column) -> Column:
        return F.array(F.substr(word, F.lit(1), middle), F.substr(word, rest))

    # Signatures go by the length of the shorter word of a pair.  The longer one leaves out the letter in its middle.
    middle = (F.col("length") / 2).cast("int")
    own = lettered.select("word", F.explode(_signatures(F.col("letters"), halves(middle, middle + 1), F.col("length"))).alias("signature"))
    middle = ((F.col("length") - 1) / 2).cast("int")
    longer = lettered.select("word", F.explode(_signatures(F.col("letters"), halves(middle, middle + 2), F.col("length") - 1)).alias("signature"))
    one = own.withColumnRenamed("word", "near")
    replaced = own.join(one, "signature").filter("word < near")
    inserted = longer.join(one, "signature")
    pairs = replaced.union(inserted).filter(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()
    pairs = stored(pairs, "near-words")
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every word with
    a form.  Forms are ever more frequent, so chains are short; each step
    doubles how far a word sees."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        links = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings among ``words``, one row with a ``word`` for each
    occurrence.

    Returns one row for each word of at least ``LEAST_LENGTH`` letters that
    occurs ``LEAST_COUNT`` times or more: ``word``; ``form``, its most frequent
    near word (ties: the first in code-point order) if that is at least
    ``FORM_FACTOR`` times as frequent, else null; ``root``, the last of its
    chain of forms, or the word itself; ``n``; ``n_near``, how many near words
    it has; and ``form_n``.  Null words are left out.
    """
    counts = stored(words.filter(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") >= LEAST_COUNT), "word-counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    formed = stored(counts.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "word-forms")
    return formed.join(_roots(formed.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

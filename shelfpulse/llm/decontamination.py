"""Benchmark passages in documents, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some of them, so
that a changed word at such a place does not hide a match.  Hashes of all
masked places of the documents are joined with those of the benchmark; each
hit aligns a document with a benchmark item, and the words around it are
compared place by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.storage import stored

# Words that count (1) and words that are ignored (0).
# Of 13 words, any two may differ; of 9 to 12, some pairs of changes hide a match.
MASKS = ("110110011", "101001111", "011110101")
OVERLAP_WORDS = 13   # words of a document that must align with a benchmark item
SAME_PERCENT = 80    # share of them that must be equal


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation; no words for null."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def seed_hashes(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``place`` and ``seed`` for every mask at every place of the
    hashed ``words`` of each row."""
    span = len(MASKS[0])
    places = F.col("n_places")

    def masked(number: int, mask: str) -> Column:
        kept = [k for k, bit in enumerate(mask) if bit == "1"]
        return F.transform(F.sequence(F.lit(0), places - 1), lambda i: F.xxhash64(
            F.lit(number), *[F.get("hashed", i + k) for k in kept]))

    hashed = (texts.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashed"))
              .withColumn("n_places", F.size("hashed") - span + 1).filter("n_places > 0"))
    seeds = F.concat(*[masked(number, mask) for number, mask in enumerate(MASKS)])
    return hashed.select(*keys, "n_places", F.posexplode(seeds).alias("at", "seed")).select(
        *keys, (F.col("at") % places).alias("place"), "seed")


def _run_hash(hashed: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(-size), *[F.get(hashed, at + F.lit(k)) for k in range(size)])


def phrase_hashes(texts: DataFrame, sizes: list[int], *keys: str) -> DataFrame:
    """``keys``, ``place`` and ``seed`` for every run of each of ``sizes`` words."""
    hashed = texts.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashed"))
    runs = F.concat(*[F.when(F.size("hashed") >= n, F.transform(F.sequence(F.lit(0), F.size("hashed") - n), lambda i: F.struct(
        i.alias("place"), _run_hash("hashed", i, n).alias("seed")))).otherwise(F.array()) for n in sizes])
    return hashed.select(*keys, F.explode(runs).alias("run")).select(*keys, "run.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``first_word`` (where the best stretch starts in the document),
    ``same_words`` and ``stretch_words``.  A stretch has ``OVERLAP_WORDS``
    aligned words, or all of a shorter item, and at least ``SAME_PERCENT`` of
    them are equal.  Case and punctuation do not count.  Items shorter than a
    mask are found where a document has all their words in order.  Null and
    empty texts match nothing; rows that repeat an id are reported once by
    their best stretch.
    """
    items = stored(benchmark.select("item_id", words_of(F.col("text")).alias("words")), "benchmark-words")
    # Written out so that its real size decides how the join is done.
    seeds = stored(seed_hashes(items, "item_id").withColumnRenamed("place", "item_place"), "benchmark-seeds")
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    met = seed_hashes(texts, "doc_id").join(seeds, "seed")
    short = items.filter(F.size("words").between(1, len(MASKS[0]) - 1))
    sizes = sorted(r.n for r in short.select(F.size("words").alias("n")).distinct().collect())
    if sizes:
        whole = F.coalesce(*[F.when(F.size("hashed") == n, _run_hash("hashed", F.lit(0), n)) for n in sizes])
        phrases = stored(short.select("item_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashed")).select(
            "item_id", F.lit(0).alias("item_place"), whole.alias("seed")), "benchmark-phrases")
        met = met.select("doc_id", "item_id", "place", "item_place").union(
            phrase_hashes(texts, sizes, "doc_id").join(phrases, "seed").select("doc_id", "item_id", "place", "item_place"))
    hits = stored(met.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "seed-hits")
    # One row per document before its text is fetched.
    wanted = stored(hits.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "shift")).alias("hits")), "hit-documents")
    aligned = (docs.select("doc_id", "text").join(wanted, "doc_id")
               .select("doc_id", words_of(F.col("text")).alias("doc_words"), F.explode("hits").alias("hit"))
               .select("doc_id", "hit.item_id", "hit.shift", "doc_words").join(items, "item_id")
               .withColumn("doc_words", F.slice("doc_words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("words"))))
    first = F.greatest(-F.col("shift"), F.lit(0))  # of the item's words that lie within the document
    part = aligned.withColumn("item_words", F.slice("words", first + 1, F.size("words"))).withColumn(
        "common", F.least(F.size("item_words"), F.size("doc_words")))
    same = part.withColumn("same", F.transform(F.sequence(F.lit(0), F.col("common") - 1), lambda i: (
        F.get("item_words", i) == F.get("doc_words", i)).cast("int")))
    stretch = F.least(F.lit(OVERLAP_WORDS), F.size("words"))
    counted = same.withColumn("stretch_words", stretch).filter("common >= stretch_words").withColumn(
        "best", F.array_max(F.transform(F.sequence(F.lit(0), F.col("common") - F.col("stretch_words")), lambda i: F.struct(
            F.aggregate(F.slice("same", i + 1, F.col("stretch_words")), F.lit(0), lambda a, b: a + b).alias("same_words"), (-i).alias("back")))))
    return (counted.filter(F.col("best.same_words") * 100 >= F.col("stretch_words") * SAME_PERCENT)
            .withColumn("first_word", F.greatest("shift", F.lit(0)) - F.col("best.back"))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("best.same_words").alias("same_words"), (-F.col("first_word")).alias("back"), "stretch_words")).alias("b"))
            .select("doc_id", "item_id", (-F.col("b.back")).alias("first_word"), "b.same_words", "b.stretch_words"))

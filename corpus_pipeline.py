"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as written, and
returns those it keeps with the same columns; the last returns the places of
their pieces in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.decontamination import find_contamination
from shelfpulse.llm.language_id import UNKNOWN, identify_languages, train_languages
from shelfpulse.llm.line_dedup import remove_repeated_lines
from shelfpulse.llm.near_duplicates import near_duplicates
from shelfpulse.llm.packing import pack_documents
from shelfpulse.llm.storage import read_table, stored

SURE_LANGUAGE = 0.5  # least score of a language that is believed


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no letter or is in no language for sure,
    and fill in missing labels."""
    found = identify_languages(docs, train_languages(docs))
    return (found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE_LANGUAGE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take runs of lines that an earlier document has out of the texts; a
    document of nothing else goes."""
    return (remove_repeated_lines(docs).filter("has_text_left")
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = stored(near_duplicates(docs).filter("NOT kept").select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "benchmark-leaks"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeats),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""The operators applied to the tables of one folder, with production
parameters.  Each function takes (spark, tables folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.decontamination import find_contamination
from shelfpulse.llm.exact_dedup import deduplicate
from shelfpulse.llm.language_id import identify_languages, train_languages
from shelfpulse.llm.language_model import score_documents
from shelfpulse.llm.licences import scan_licences
from shelfpulse.llm.line_dedup import remove_repeated_lines
from shelfpulse.llm.near_duplicates import near_duplicates
from shelfpulse.llm.packing import pack_documents
from shelfpulse.llm.personal_data import find_personal_data, span_list
from shelfpulse.llm.sharding import shard_of, shuffled_shards
from shelfpulse.llm.storage import read_table
from shelfpulse.llm.token_alignment import add_link_counts, align_tokens
from shelfpulse.llm.toxicity import score_toxicity, train_toxicity
from shelfpulse.session import work_folder

SHARDS = 24


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, by way of a
    new digest index."""
    name = f"digest_index_{uuid.uuid4().hex}"
    return deduplicate(read_table(spark, tables, "documents"), name, work_folder(spark, "digest-index"))


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The known licence or licence notices of every document."""
    return scan_licences(read_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum, and
    the shard it would have if there were one more."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffled_shards(docs, SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of words."""
    return near_duplicates(read_table(spark, tables, "documents"), words=2)


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return remove_repeated_lines(read_table(spark, tables, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether language identification never learns from a document."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document's whole text, by a network trained on
    the labelled documents that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = train_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 words."""
    return pack_documents(read_table(spark, tables, "documents"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and which one."""
    return find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the personal data that the patterns find in every document,
    a digest of its places, and the places of all that was found."""
    spans = find_personal_data(read_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document's words are, each after the one before it, under
    the counts of all documents."""
    return score_documents(read_table(spark, tables, "documents"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is toxic and which of its sentences are, by
    what the labels of four fifths of the documents teach."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train_toxicity(docs.filter(~apart), read_table(spark, tables, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def aligned_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model line up in
    every document, from the tokenizer files in a folder (``TOKENIZER_DIR``
    unless given)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, tables, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Shards, packed sequences and the pipeline."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from shelfpulse.llm import packing
from shelfpulse.llm.packing import OpenBins, pack_documents
from shelfpulse.llm.queries import document_shards
from shelfpulse.llm.sharding import shuffled_shards, write_shards
from shelfpulse.llm.storage import read_table
from tests.conftest import tables_dir
from tests.llm.odd_rows import SCHEMA, no_documents, odd_documents, prose, rows_of_texts


def test_shards_hold_every_record_once(spark, tmp_path):
    docs = odd_documents(spark)
    sharded = shuffled_shards(docs, 3, bucket_bytes=1000)  # several buckets in each shard
    rows = sharded.collect()
    assert sorted(map(repr, (r[:len(docs.columns)] for r in rows))) == sorted(map(repr, map(tuple, docs.collect())))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    again = shuffled_shards(docs.repartition(5), 3, bucket_bytes=1000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert shuffled_shards(no_documents(spark), 3).count() == 0


def test_shards_grow_by_moving_into_the_new_one(spark):
    got = document_shards(spark, tables_dir("sf0.01"))
    assert got.filter("shard <> grown_shard AND grown_shard <> 24").count() == 0
    per_shard = got.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots"))
    assert per_shard.count() == 24 and per_shard.filter("last <> n - 1 OR slots <> n").count() == 0


def test_bins_are_the_tightest_that_fit():
    rng, bins, held = random.Random(1), OpenBins(100), []
    for _ in range(3000):
        size, marks = rng.randint(1, 70), (1 << rng.randint(0, 5)) | (1 << rng.randint(6, 30))
        fits = [100 - used for used, own in held if used + size <= 100 and not own & marks]
        number, offset = bins.place(size, marks)
        if number == len(held):
            assert not fits
            held.append((0, 0))
        else:
            assert 100 - held[number][0] == min(fits)
        used, own = held[number]
        assert offset == used and not own & marks
        held[number] = (used + size, own | marks)


def check_packing(docs, packed, capacity):
    texts = {r.doc_id: r for r in docs.collect()}
    bins, words = defaultdict(list), defaultdict(int)
    for r in packed.collect():
        words[r.doc_id] += r.n_tokens
        if r.n_tokens:
            bins[r.group, r.bin].append(r)
    assert dict(words) == {i: len((r.text or "").split()) for i, r in texts.items()}
    for own in bins.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.n_tokens for x in own[:k]) for k in range(len(own))]
        assert sum(r.n_tokens for r in own) <= capacity
        assert len({texts[r.doc_id].source for r in own}) == len(own) == len({texts[r.doc_id].text for r in own})


def test_packing(spark):
    rng = random.Random(2)
    texts = [prose(i % 150, rng.randint(1, 90)) for i in range(300)] + [prose(999, 400), None, "", " "]
    docs = spark.createDataFrame(rows_of_texts(texts), SCHEMA)
    check_packing(docs, pack_documents(docs, capacity=128), 128)


def test_long_texts_are_dealt_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    docs = spark.createDataFrame(rows_of_texts([prose(i, 2_000) for i in range(4)]), SCHEMA)
    packed = pack_documents(docs, capacity=10)
    sizes = [r["count"] for r in packed.groupBy("group").count().collect()]
    assert sum(sizes) == 800 and max(sizes) < 100


def test_packing_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert pack_documents(docs).filter("bin IS NULL").select("doc_id").count() == 4
    assert pack_documents(no_documents(spark)).count() == 0


def test_pipeline_stages(spark):
    folder = tables_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count() > 100
    assert corpus_pipeline.run(spark, folder).count() == packed.count()


def test_pipeline_stages_take_odd_and_no_rows(spark):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for rows in (odd_documents(spark), no_documents(spark)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows.select(columns), tables_dir("sf0.001")).collect()

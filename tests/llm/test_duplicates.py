"""Exact, near and line duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpulse.llm.components import connected_components
from shelfpulse.llm.exact_dedup import deduplicate
from shelfpulse.llm.line_dedup import SURE_WORDS, remove_repeated_lines
from shelfpulse.llm.near_duplicates import estimate_similarity, near_duplicates, registers, similar_sets
from tests.llm.odd_rows import SCHEMA, no_documents, odd_documents, prose, rows_of_texts


@pytest.fixture
def index(tmp_path):
    return f"index_{uuid.uuid4().hex}", str(tmp_path / "index")


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def test_exact_dedup_matches_brute_force(spark, index):
    rows = [(r.doc_id, r.text) for r in odd_documents(spark).collect()]
    expected = []
    for doc_id, text in rows:
        same = [(i, t) for i, t in rows if squeezed(t) == squeezed(text)]
        keep = min(same, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))[0]
        expected.append((doc_id, keep, len(same), doc_id == keep, hashlib.sha256(squeezed(text).encode()).hexdigest()))
    got = [tuple(r) for r in deduplicate(odd_documents(spark), *index, buckets=2).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_second_batch_meets_the_index(spark, index):
    name, path = index
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    deduplicate(batch((1, "a b"), (2, "c")), name, path, buckets=2).collect()
    spark.sql(f"DROP TABLE {name}")  # an external table: the files stay, as after a session's end
    got = deduplicate(batch((3, "a  b"), (4, "d"), (5, "d")), name, path, buckets=2).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in got) == [(3, 1, False), (4, 4, True), (5, 4, False)]
    assert spark.table(name).count() == 3
    assert deduplicate(no_documents(spark), name, path, buckets=2).count() == 0


def word_sets(rows, size):
    sets = []
    for _, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        size_here = min(size, len(words))
        sets.append({tuple(words[i:i + size_here]) for i in range(len(words) - size_here + 1)} if words else set())
    return sets


def brute_groups(rows, size):
    sets = word_sets(rows, size)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and shared * 100 >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return [(doc_id, len(s), smallest.get(g)) for (doc_id, _), s, g in zip(rows, sets, group)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(7)
    texts = [prose(s, 120) for s in range(12)]
    for base in range(6):  # chains of copies that drift apart, so that ends are linked only through the middle
        text = texts[base]
        for _ in range(12):
            words = text.split(" ")
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = "Changed" + str(rng.randint(0, 10**6))
            text = " ".join(words)
            texts.append(text)
    texts += ["One", "one", "one two", "One  two", None, "", " "]
    rng.shuffle(texts)
    df = spark.createDataFrame(rows_of_texts(texts), SCHEMA)
    for size in (2, 5):
        got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(df, words=size).collect())
        assert got == brute_groups(list(enumerate(texts)), size)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(r.doc_id, r.text) for r in odd_documents(spark).collect()]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(odd_documents(spark)).collect()]
    assert len(got) == len(rows)
    expected = [(i, n, c if n else i) for i, n, c in brute_groups(rows, 5)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert near_duplicates(no_documents(spark)).count() == 0


def test_similarity_estimate():
    rng = np.random.default_rng(3)
    for shared, own in ((800, 100), (500, 500), (0, 400)):
        both = rng.integers(0, 2**64, shared, dtype=np.uint64)
        one, two = (np.append(both, rng.integers(0, 2**64, own, dtype=np.uint64)) for _ in range(2))
        n = np.array([float(shared + own)])
        found = estimate_similarity(registers(one)[None], registers(two)[None], n, n)[0]
        assert abs(found - shared / (shared + 2 * own)) < 0.13
    assert (registers(np.append(one, two)) == np.maximum(registers(one), registers(two))).all()


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (None, 3), (7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


def test_repeated_lines_go_once(spark):
    passage = prose(50, SURE_WORDS, 9)
    texts = [prose(1, 60), passage + "\nown end", prose(2, 40) + "\n" + passage + "\n" + prose(3, 30), passage.replace("\n", " \n\n  "),
             prose(4, 70) + "\nown end", "own end\n" + prose(5, SURE_WORDS, 200), prose(6, 8) + "\n" + prose(5, SURE_WORDS, 200)]
    got = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows_of_texts(texts), SCHEMA)).collect()}
    assert [got[i].text for i in (0, 1, 4, 5)] == [texts[i] for i in (0, 1, 4, 5)]
    assert got[2].text == prose(2, 40) + "\n" + prose(3, 30)
    assert not got[3].has_text_left and got[3].lines_removed > 0
    assert got[6].text == prose(6, 8)


def test_every_sure_run_is_found(spark):
    """Whatever surrounds it, a repeated stretch of enough words loses its lines."""
    rng, texts, kept = random.Random(5), [], []
    passages = [prose(900 + p, rng.randint(SURE_WORDS, 150), rng.randint(3, 60)) for p in range(10)]
    for i in range(60):
        around = [prose(2000 + 3 * i + k, rng.randint(1, 70), rng.randint(2, 30)) for k in range(2)]
        texts.append("\n".join([around[0], passages[i % 10], around[1]]))
        kept.append("\n".join(around) if i >= 10 else texts[-1])
    got = remove_repeated_lines(spark.createDataFrame(rows_of_texts(texts), SCHEMA)).orderBy("doc_id").collect()
    assert [r.text for r in got] == kept


def test_runs_with_a_frequent_line_are_found(spark):
    """Two lines repeat a text together, and one of them alone an earlier text."""
    texts, kept = [], []
    for k in range(12):  # either line may have the smaller hash
        a, b = (prose(7000 + 2 * k + i, SURE_WORDS // 2, SURE_WORDS) for i in range(2))
        own = [prose(8000 + 3 * k + i, 40) for i in range(3)]
        texts += [f"{own[0]}\n{a if k % 2 else b}", f"{a}\n{b}\n{own[1]}", f"{a}\n{b}\n{own[2]}"]
        kept.append(own[2])
    got = remove_repeated_lines(spark.createDataFrame(rows_of_texts(texts), SCHEMA)).orderBy("doc_id").collect()
    assert [r.text for r in got[2::3]] == kept


def test_repeated_lines_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed", "has_text_left"] and got.count() == docs.count()
    short = got.filter(F.coalesce(F.char_length("text"), F.lit(0)) < 20).filter("lines_removed = 0")
    assert short.count() == 9 - 1
    assert remove_repeated_lines(no_documents(spark)).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_compared_in_blocks_equal_pairwise_comparison(percent):
    random = np.random.default_rng(percent)
    base = random.integers(0, 2**64, 40, dtype=np.uint64).view(np.int64)
    sets = [np.unique(np.append(random.choice(base, random.integers(1, 41), replace=False), random.integers(0, 50, k % 4))) for k in range(60)]
    one, two = sets[:25], sets[20:]
    expected = {(i, j) for i, a in enumerate(one) for j, b in enumerate(two)
                if len(np.intersect1d(a, b)) * 100 >= len(np.union1d(a, b)) * percent}
    assert set(zip(*(x.tolist() for x in similar_sets(one, two, percent)))) == expected
    assert not len(similar_sets([base[:5]], [base[5:]], percent)[0])

"""Toxicity, spelling variants and token alignment."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfpulse.llm.queries import toxic_documents
from shelfpulse.llm.spelling_variants import document_words, near_words, spelling_variants
from shelfpulse.llm.storage import read_table
from shelfpulse.llm.token_alignment import PieceTokenizer, add_link_counts, align_tokens, byte_symbols
from shelfpulse.llm.toxicity import score_toxicity, train_toxicity
from tests.conftest import tables_dir
from tests.llm.odd_rows import SCHEMA, no_documents, odd_documents, prose, rows_of_texts


def test_held_out_toxicity(spark):
    folder = tables_dir("sf0.1")
    found = toxic_documents(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").filter("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 5 * counts[1, 0] and counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def insulting(i: int) -> str:
    """A made-up text with an insult in one of its sentences if i is odd."""
    parts = [prose(100 * i + k, 8).replace("\n", " ") + "." for k in range(6)]
    if i % 2:
        parts[i % 6] = f"É you {('nitwit', 'dunce')[i % 4 // 2]} {parts[i % 6]}"
    return " ".join(parts)


def test_toxic_sentences_are_located(spark):
    docs = spark.createDataFrame(rows_of_texts([insulting(i) for i in range(80)]), SCHEMA).withColumn("toxic", F.col("doc_id") % 2)
    model = train_toxicity(docs.filter("doc_id < 60"), docs)
    for r in score_toxicity(docs, model).filter("doc_id >= 60").collect():
        assert (r.score >= 0.5) == (r.toxic == 1) and 0 <= r.score <= 1
        assert len(r.toxic_sentences) == r.toxic
        for s in r.toxic_sentences:
            assert re.match(" ?É you .*[.]$", r.text[s.start:s.end])


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame(rows_of_texts([insulting(i) for i in range(40)]), SCHEMA)
    taught = train_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    untaught = train_toxicity(no_documents(spark), odd_documents(spark).select("doc_id", F.lit(1).alias("toxic")))
    odd = odd_documents(spark).withColumn("score", F.lit("own"))
    for model in (taught, untaught):
        rows = score_toxicity(odd, model).collect()
        assert len(rows) == 14 and {r.score for r in rows} == {0.0}
        assert score_toxicity(no_documents(spark), model).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def naive_variants(words: list[str]) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_spelling_variants_match_all_pairs(spark):
    rng, letters = random.Random(5), "abcdeéÿz"
    words: list[str] = []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(6, 11)))
        words += [word] * rng.choice([2, 5, 60, 900])
        for _ in range(12):  # neighbours, and neighbours of those
            at, how = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + (rng.choice(letters) if how else "") + word[at + (how < 2):]
            words += [word] * rng.choice([1, 2, 3, 30, 400])
    words += ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 20 + ["aaaaaaaaa"] * 200 + ["baaaaaaa"] * 20
    found = spelling_variants(spark.createDataFrame([(w,) for w in words] + [(None,)], "word string"))
    got = set(map(tuple, found.collect()))
    assert got == naive_variants(words)
    assert ("aaaaaaa", "aaaaaaaa", "aaaaaaaaa", 2, 2, 20) in got


def test_words_of_odd_rows(spark):
    texts = ["Strasse STRASSEN größere×Übung 12abcdefg_hijklmno", None, "", "short"]
    docs = spark.createDataFrame(rows_of_texts(texts), SCHEMA)
    assert [r.word for r in document_words(docs).collect()] == ["strasse", "strassen", "größere×Übung", "abcdefg", "hijklmno"]
    for odd in (odd_documents(spark), no_documents(spark)):
        words = document_words(odd).select("word")
        assert set(map(tuple, spelling_variants(words).collect())) == naive_variants([r.word for r in words.collect()])
    assert near_words(spark.createDataFrame([], "word string")).count() == 0


def spans(tokens):
    at = 0
    for i, piece in tokens:
        yield at, at + len(piece), i
        at += len(piece)


def naive_alignment(text: str | None, vocabulary, pieces):
    """Groups as text and all links, by comparing every two tokens."""
    from_symbols, spaced = byte_symbols(), f" {text}".encode()
    a = [(i, bytes(from_symbols[c] for c in vocabulary.id_to_token(i))) for i in vocabulary.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, pieces.tokens[i]) for i in pieces.encode([text or ""])[0]]
    if not text or any(b"".join(p for _, p in side) != spaced for side in (a, b)):
        return 0, 0, "", []
    a, b = list(spans(a)), list(spans(b))
    links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return len(a), len(b), ";".join(groups), links


def test_alignment_matches_all_pairs(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    vocabulary, pieces = Tokenizer.from_file(files[0]), PieceTokenizer(files[1])
    vocabulary.encode_special_tokens = True
    texts = ["The unbelievable internationalisation of tokenizers.", "  two  spaces\n\tand tabs ", "<|endoftext|> <s> </s> <unk> <0x41>", "naïve café 東京 \U0001f600",
             "a▁b", "", None, " ", "x" * 300, prose(4, 60), prose(4, 60), "don't it's 12345 67"]
    aligned = align_tokens(spark.createDataFrame(rows_of_texts(texts), SCHEMA), *files)
    expected = {i: naive_alignment(t, vocabulary, pieces) for i, t in enumerate(texts)}
    counts = Counter(link for *_, links in expected.values() for link in links)
    best: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = add_link_counts(aligned).collect()
    assert len(rows) == len(texts) and sum(r.n_a > 0 for r in rows) >= 8
    for r in rows:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))


def test_alignment_of_odd_rows(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    found = [add_link_counts(align_tokens(odd_documents(spark), *files)).collect()]
    monkeypatch.setattr("shelfpulse.llm.token_alignment.BROADCAST_PAIRS", 0)
    found.append(add_link_counts(align_tokens(odd_documents(spark), *files)).collect())
    assert sorted(map(repr, found[0])) == sorted(map(repr, found[1])) and len(found[0]) == 14
    assert add_link_counts(align_tokens(no_documents(spark), *files)).count() == 0

"""Language, personal data, licences, benchmark passages and scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfpulse.llm import language_model
from shelfpulse.llm.decontamination import find_contamination
from shelfpulse.llm.language_id import identify_languages, train_languages
from shelfpulse.llm.language_model import BACKOFF, score_documents
from shelfpulse.llm.licences import LICENCE_TEXTS, LICENCE_TITLES, scan_licences
from shelfpulse.llm.personal_data import REACH, find_personal_data, pattern_spans, window_starts
from shelfpulse.llm.queries import document_languages, personal_data
from shelfpulse.llm.storage import read_table
from shelfpulse.llm.tagger import WINDOW, default_tagger, decode, gradients, labelled_windows, new_tagger
from tests.conftest import tables_dir
from tests.llm.odd_rows import SCHEMA, no_documents, odd_documents, prose, rows_of_texts


def test_held_out_languages(spark):
    found = document_languages(spark, tables_dir("sf0.01")).join(read_table(spark, tables_dir("sf0.01"), "documents"), "doc_id")
    right, n = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 250 and right > 0.97


def test_languages_of_odd_rows(spark):
    model = train_languages(odd_documents(spark))
    rows = identify_languages(odd_documents(spark), model).collect()
    assert len(rows) == 14
    for r in rows:
        has_letter = any(map(str.isalpha, r.text or ""))
        assert (r.lang_pred, r.score > 0) == (("en", True) if has_letter else ("und", False))
    untrained = train_languages(no_documents(spark))
    assert {r.lang_pred for r in identify_languages(odd_documents(spark), untrained).collect()} == {"und"}


def naive_spans(text):
    """The four patterns by plain regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(s)))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(s)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_patterns_match_plain_expressions():
    rng = random.Random(11)
    pieces = ["a", "b.c", "@", "@", ".", ".com", "+1", " ", " ", "-", "(", ")", "555", "12", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1",
              "300.1.1.1", "x_y%", "é", "\U0001f600", "\n", "+49 30 1234567", "mail@host.example", "٣", "0001.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert pattern_spans(text) == naive_spans(text), text


def test_personal_data_query(spark):
    folder = tables_dir("sf0.01")
    got = {r.doc_id: r for r in personal_data(spark, folder).collect()}
    for r in read_table(spark, folder, "documents").collect():
        base = naive_spans(r.text or "")
        listed = [f"{kind}:{start}:{end}" for start, end, kind in base]
        count = Counter(kind for _, _, kind in base)
        own = got[r.doc_id]
        assert (own.n_email, own.n_ip, own.n_card, own.n_phone) == tuple(count[k] for k in ("email", "ip", "card", "phone"))
        assert own.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(own.spans.split(","))  or not listed


def test_tagger_adds_other_spellings(spark):
    # Made-up contact data in spellings that the patterns do not cover.
    texts = ["please call (988) 555-2485 before noon", "or write to anna.b @ mail.example.com today", "released in 2024 as 1.2.3 for 12.50", "x" * 500]
    found = [[(s.kind, t[s.start:s.end]) for s in r.spans] for t, r in zip(
        texts, find_personal_data(spark.createDataFrame(rows_of_texts(texts), SCHEMA)).orderBy("doc_id").collect())]
    assert found == [[("phone", "(988) 555-2485")], [("email", "anna.b @ mail.example.com")], [], []]


def test_windows_leave_no_gap(spark):
    address = "anna.b @ mail.example.com"  # made up
    filler = "please write to them at any time and we will answer as soon as we can so that nobody has to wait for long "
    texts = ["so we have 7 " + (filler * 2)[-n:] + address for n in range(1, 140)]
    for text in texts:
        tagged = {k for start in window_starts(text) for k in range(start, start + WINDOW)}
        assert all(k in tagged for m in re.finditer("[0-9@]", text) for k in range(max(0, m.start() - REACH), min(len(text), m.start() + REACH + 1)))
    found = find_personal_data(spark.createDataFrame(rows_of_texts(texts), SCHEMA)).orderBy("doc_id").collect()
    missed = [i for i, (t, r) in enumerate(zip(texts, found)) if address not in [t[s.start:s.end] for s in r.spans]]
    assert missed == []


def test_tagger_gradients_and_accuracy():
    x, tags = labelled_windows(12, 5)
    tagger = new_tagger()
    tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    _, found = gradients(tagger, x, tags)
    for name, g in found.items():
        at, w = np.unravel_index(np.abs(g).argmax(), g.shape), tagger.weights[name]
        w[at] += 1e-4
        above = gradients(tagger, x, tags)[0]
        w[at] -= 2e-4
        assert abs((above - gradients(tagger, x, tags)[0]) / 2e-4 - g[at]) < 1e-4 * max(1, abs(g[at]))
        w[at] += 1e-4
    x, tags = labelled_windows(500, 99)
    assert (decode(default_tagger(), x) == tags).mean() > 0.95


def test_personal_data_of_odd_rows(spark):
    assert find_personal_data(odd_documents(spark)).count() == 14
    assert find_personal_data(no_documents(spark)).count() == 0


def test_licences(spark):
    mit = LICENCE_TEXTS["MIT"]
    texts = [mit, "Copyright (c) 2020 A. Nobody\n" + mit.upper().replace("LICENSE", "LICENCE").replace(",", " ;"), mit + " and more",
             "some text\nReleased under the MIT licence!\nmore", "Licensed under CC BY-NC 4.0.", None]
    got = scan_licences(spark.createDataFrame(rows_of_texts(texts), SCHEMA)).orderBy("doc_id").collect()
    assert [(r.licence, r.notices) for r in got] == [
        ("MIT", []), ("MIT", []), (None, []), (None, ["MIT"]), ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), (None, [])]
    assert {(r.licence, *r.notices) for r in scan_licences(odd_documents(spark)).collect()} == {(None,)}
    assert scan_licences(no_documents(spark)).count() == 0


def wrapped(text, width):
    """The paragraphs of a text filled to a width, but for copyright statements."""
    return "\n\n".join(p if re.search(r"(?i)copyright (\(c\)|\[)", p) else textwrap.fill(p, width, break_long_words=False) for p in re.split(r"\n\s*\n", text))


def test_licences_wrapped_at_any_width(spark):
    names = ["Copyright (c) 2020 A. Nobody", "Copyright 2020 A. Nobody", "copyright The Nobodies", "© A. Nobody", "(C) A. Nobody"]  # made up
    texts = [(name, names[width % 5] + "\n\n" + wrapped(text, width)) for name, text in LICENCE_TEXTS.items() for width in range(40, 101)]
    got = scan_licences(spark.createDataFrame(rows_of_texts([t for _, t in texts]), SCHEMA)).collect()
    assert [(texts[r.doc_id][0], r.doc_id) for r in got if r.licence != texts[r.doc_id][0]] == []


def test_common_licences_with_and_without_titles(spark):
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    owner = "Copyright (c) 2020 A. Nobody\n"  # made up
    texts = [(name, f"{title}\n\n{owner}{text}") for name, text in LICENCE_TEXTS.items() for title in ["", *LICENCE_TITLES[name]]]
    texts += [("BSD-3-Clause", owner + "All rights reserved.\n\n" + re.sub(r"(?m)^\d\.", "*", bsd)),
              ("Apache-2.0", LICENCE_TEXTS["Apache-2.0"].split("APPENDIX:")[0]), (None, bsd.replace("retain", "drop")),
              (None, "some text\nAll rights reserved.")]
    got = scan_licences(spark.createDataFrame(rows_of_texts([t for _, t in texts]), SCHEMA)).orderBy("doc_id").collect()
    assert [r.licence for r in got] == [name for name, _ in texts]
    assert got[-1].notices == ["LicenseRef-All-Rights-Reserved"]
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(LICENCE_TEXTS)


def test_benchmark_items_of_any_length(spark):
    items = [" ".join(prose(900 + n, n).split()) for n in range(1, 14)]
    texts = [f"{prose(950 + i, 20)}\n{item.upper()}! {prose(980 + i, 20)}" for i, item in enumerate(items)] + items + ["", prose(999, 40)]
    docs, benchmark = spark.createDataFrame(rows_of_texts(texts), SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    padded = lambda text: f" {' '.join(re.findall('[a-z]+', text.lower()))} "
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if padded(item) in padded(text)}
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()} == expected and len(expected) >= 26


def test_any_two_changed_words_of_a_stretch(spark):
    item = prose(700, 13).split()
    pairs = [(a, b) for a in range(13) for b in range(a)]
    texts = [" ".join("other" if k in pair else w for k, w in enumerate(item)) for pair in pairs]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert find_contamination(spark.createDataFrame(rows_of_texts(texts), SCHEMA), benchmark).count() == len(pairs)


def test_long_names_and_numbers(spark):
    # Made-up addresses that only the tagger finds, with a name longer than its reach.
    address = "maximiliane.katharina.von.oberhuber.1 @ mail.example.com"
    docs = spark.createDataFrame(rows_of_texts([f"Please write to {address} today."]), SCHEMA)
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    text = docs.first().text
    assert [text[s.start:s.end] for s in found[0] if s.kind == "email"] == [address]
    assert [s[:2] for s in pattern_spans("1.2.3.4.5.6.7.8")] == [(0, 7), (8, 15)]
    started = time.process_time()
    assert pattern_spans("7" * 1_000_000) == [] and pattern_spans(f"{'9' * 300}.1.2.3") == []
    assert time.process_time() - started < 5


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [prose(100 + i, rng.randint(14, 60)) for i in range(20)] + [None, "", "two words"]
    texts, expected = [], set()
    for i in range(60):
        own = prose(500 + i, 150).split()
        if i % 3:
            words = items[i % 20].split()
            start = rng.randint(0, len(words) - 14)
            part = words[start:start + rng.randint(14, 60)]
            if i % 3 == 2:  # one word in fourteen is changed
                part[rng.randrange(0, len(part))] = "changed"
            at = rng.randint(0, len(own))
            own[at:at] = [w.upper() + "," for w in part]
            expected.add((i, i % 20))
        texts.append(" ".join(own))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = find_contamination(spark.createDataFrame(rows_of_texts(texts), SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    for r in got:
        stretch = texts[r.doc_id].lower().replace(",", "").split()[r.first_word:r.first_word + r.stretch_words]
        assert len(set(stretch) & set(items[r.item_id].split())) >= r.same_words - 1
    assert find_contamination(odd_documents(spark), benchmark).count() == 0
    assert find_contamination(no_documents(spark), benchmark).count() == 0
    assert find_contamination(odd_documents(spark), benchmark.limit(0)).count() == 0


def test_scores_match_brute_force(spark):
    corpus = ["the cat sat", "The cat ran\tand the cat sat", "a dog ran and ran and ran", None, "once"]
    texts = ["the cat sat", "THE  dog\nsat", "unknown words", "ran and ran", "cat", "", " \n", None, "once a dog"]
    words = lambda t: (t or "").lower().split()
    pairs = lambda t: list(zip(words(t), words(t)[1:]))
    single, double = Counter(w for t in corpus for w in words(t)), Counter(p for t in corpus for p in pairs(t))

    def frequency(word):
        return max(1, single[word]) / sum(single.values())

    def score(before, word):
        if double[before, word]:
            return double[before, word] / single[before]
        return BACKOFF * frequency(word)
    table = lambda rows: spark.createDataFrame(rows_of_texts(rows), SCHEMA)
    got = score_documents(table(texts), table(corpus)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for text, r in zip(texts, got):
        own = words(text)
        assert r.n_words == len(own)
        expected = [math.log(frequency(own[0]))] + [math.log(score(*p)) for p in pairs(text)] if own else []
        assert r.score is None if not own else math.isclose(r.score, sum(expected) / len(own))


def test_scores_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert score_documents(docs).count() == 11
    assert score_documents(docs, no_documents(spark)).count() == 11
    assert score_documents(no_documents(spark), docs).count() == 0


def test_own_counts_equal_those_of_the_same_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_WORDS", 300)
    docs = spark.createDataFrame(rows_of_texts([prose(i % 7, 40) + " over and over" for i in range(90)]), SCHEMA)
    rows = lambda df: {r.doc_id: (r.n_words, round(r.score, 9)) for r in df.collect()}
    own = rows(score_documents(docs))
    assert len(own) == 90 and own == rows(score_documents(docs, docs))
    single = Counter(w for r in docs.collect() for w in r.text.split())
    double = Counter(p for r in docs.collect() for p in zip(r.text.split(), r.text.split()[1:]))
    for r in docs.collect():
        words = r.text.split()
        expected = math.log(single[words[0]] / sum(single.values())) + sum(math.log(double[p] / single[p[0]]) for p in zip(words, words[1:]))
        assert own[r.doc_id] == (len(words), round(expected / len(words), 9))

"""Removal of repeated runs of lines by winnowing.

Every line is hashed.  From each stretch of lines that holds a guaranteed
number of words, the smallest hash of a shorter run of lines is selected as
a fingerprint, so two texts that share such a stretch share a fingerprint.
Each fingerprint is joined with its first position only, the match is
extended both ways over the lines of both texts, and the later run goes.

The first position of a frequent line may lie in another text than the one
that a longer run repeats.  So the stretches of the guaranteed length around
repeated fingerprints are also joined as a whole, each with its own first
position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.storage import free_names, stored
from shelfpulse.llm.words import mix

RUN_WORDS = 25    # words of the shortest run that is looked for
SURE_WORDS = 50   # a repeated run of at least so many words is always found

_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 2**64))


def text_lines(text: str) -> list[tuple[int, str]]:
    """Number and trimmed content of the lines that are not blank."""
    return [(i, line) for i, line in enumerate(map(str.strip, text.split("\n"))) if line]


def run_values(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of lines from ``starts`` to before ``ends``."""
    n = len(hashes)
    powers, inverse = (np.cumprod(np.full(n + 1, x)) * np.uint64(pow(int(x), -1, 2**64)) for x in (_BASE, _INVERSE))
    summed = np.append(np.uint64(0), np.cumsum(hashes * powers[:n]))
    return mix((summed[ends] - summed[starts]) * inverse[starts])


def fingerprints(hashes: np.ndarray, words: np.ndarray) -> dict[int, int]:
    """Selected runs of a text's lines: first line and the run's hash."""
    n = len(hashes)
    before = np.append(0, np.cumsum(words))
    if before[-1] < RUN_WORDS:
        return {}
    run_end = np.searchsorted(before, before[:-1] + RUN_WORDS)
    sure_end = np.searchsorted(before, before[:-1] + SURE_WORDS)
    runs = int(np.searchsorted(run_end, n, "right"))
    values = run_values(hashes, np.arange(runs), run_end[:runs]).tolist()
    chosen: dict[int, int] = {}
    best = -1
    for i in range(runs):
        if sure_end[i] > n:
            break
        last = int(np.searchsorted(run_end[:runs], sure_end[i], "right"))
        if best < i:
            best = min(range(i, last), key=values.__getitem__)
            top = last
        for k in range(top, last):
            if values[k] < values[best]:
                best = k
        top = max(top, last)
        chosen[best] = values[best]
    return chosen


def sure_stretches(words: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest stretches of ``SURE_WORDS`` words from
    each line on and up to each line, if they hold the run of a mark.  Every
    line of a longer run lies in a stretch within that run."""
    n = len(words)
    before = np.append(0, np.cumsum(words))
    ends = np.searchsorted(before, before[:-1] + SURE_WORDS)
    onward = np.flatnonzero(ends <= n)
    upto = np.flatnonzero(before >= SURE_WORDS)
    back = np.searchsorted(before, before[upto] - SURE_WORDS, "right") - 1
    starts, ends = np.unique(np.stack([np.append(onward, back), np.append(ends[onward], upto)]), axis=1)
    marks = np.sort(marks)
    run_ends = np.append(np.searchsorted(before, before[marks] + RUN_WORDS), n + 1)
    held = run_ends[np.searchsorted(marks, starts)] <= ends
    return starts[held], ends[held]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            lines, words, marks = (np.asarray(batch.column(c)[i].values) for c in ("lines", "words", "marks"))
            starts, ends = sure_stretches(words, marks)
            doc = batch.column("doc").take(pa.array(np.full(len(starts), i)))
            run = run_values(lines.view(np.uint64), starts, ends).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(starts, pa.int32()), pa.array(ends - 1, pa.int32()), pa.array(run)], ["doc", "first", "last", "run"])


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, words, marks = [], [], []
        for text in batch.column("text"):
            own = text_lines(text.as_py() or "")
            digests = b"".join(hashlib.blake2b(line.encode(), digest_size=8).digest() for _, line in own)
            hashes = np.frombuffer(digests, np.uint64)
            words.append(np.array([len(line.split()) for _, line in own], np.int32))
            chosen = fingerprints(hashes, words[-1])
            lines.append(hashes.view(np.int64))
            marks.append([{"at": at, "run": int(np.uint64(h).astype(np.int64))} for at, h in chosen.items()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(lines, pa.list_(pa.int64())),
             pa.array(words, pa.list_(pa.int32())), pa.array(marks, pa.list_(pa.struct([("at", pa.int32()), ("run", pa.int64())])))],
            ["doc_id", "text_key", "lines", "words", "marks"])


def extended(later: np.ndarray, earlier: np.ndarray, pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs (first and last line) of ``later`` that equal lines of ``earlier``
    around matching places."""
    runs: list[tuple[int, int]] = []
    reached: dict[int, int] = {}  # by distance between the texts: the last line of the run found there
    for i, j in sorted(pairs):
        if reached.get(i - j, -1) >= i or later[i] != earlier[j]:
            continue
        first = last = i
        while first > 0 and first - i + j > 0 and later[first - 1] == earlier[first - i + j - 1]:
            first -= 1
        while last + 1 < len(later) and last + 1 - i + j < len(earlier) and later[last + 1] == earlier[last + 1 - i + j]:
            last += 1
        reached[i - j] = last
        runs.append((first, last))
    return runs


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, firsts, lasts = [], [], []
        for i in range(batch.num_rows):
            later, earlier = (np.asarray(batch.column(c)[i].values) for c in ("later", "earlier"))
            for first, last in extended(later, earlier, [(p["at"], p["first_at"]) for p in batch.column("pairs")[i].as_py()]):
                keys.append(batch.column("doc")[i].as_py())
                firsts.append(first)
                lasts.append(last)
        doc = pa.array(keys, batch.schema.field("doc").type)
        yield pa.RecordBatch.from_arrays([doc, pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], ["doc", "first", "last"])


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts, removed, left = batch.column(at).to_pylist(), [], []
        runs = batch.column(batch.num_columns - 1).to_pylist()
        for i, text in enumerate(texts):
            if not runs[i]:
                removed.append(0)
                left.append(True)
                continue
            numbers = [n for n, _ in text_lines(text)]
            gone: set[int] = set()
            for run in runs[i]:
                gone.update(range(numbers[run["first"]], numbers[run["last"]] + 1))
            texts[i] = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
            removed.append(len(gone))
            left.append(bool(texts[i].strip()))
        columns = [*batch.columns[:-1], pa.array(removed, pa.int64()), pa.array(left)]
        columns[at] = pa.array(texts, batch.column(at).type)
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lines_removed", "has_text_left"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with repeated runs of lines taken out of
    ``text``, ``lines_removed``, and ``has_text_left`` (false where every
    line was a repeat).

    Runs repeat if their lines are equal but for outer white space; blank
    lines neither count nor interrupt.  The copy that comes first by
    ``doc_id`` (nulls first), text and line stays.  Every repeated run of at
    least ``SURE_WORDS`` words is found, and none of under ``RUN_WORDS`` is
    touched.  Rows that repeat both id and text are one document and keep or
    lose the same lines; null and empty texts stay as they are.
    """
    docs = docs.drop("lines_removed", "has_text_left")
    key = F.xxhash64("doc_id", "text")
    profiles = stored(docs.select(F.col("doc_id").cast("long"), key.alias("text_key"), "text").mapInArrow(
        _profiled, "doc_id long, text_key long, lines array<long>, words array<int>, marks array<struct<at: int, run: long>>"), "line-profiles")
    doc = F.struct("doc_id", "text_key").alias("doc")
    marks = profiles.select(doc, F.explode("marks").alias("m")).select("doc", "m.at", "m.run")
    firsts = marks.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("f"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = stored(marks.join(firsts, "run").select("doc", "at", "f"), "repeated-marks")
    later = repeated.filter("doc <> f.doc OR at <> f.at")
    pairs = later.groupBy("doc", F.col("f.doc").alias("first_doc")).agg(
        F.collect_set(F.struct("at", F.col("f.at").alias("first_at"))).alias("pairs"))
    lines = profiles.groupBy(doc).agg(F.first("lines").alias("lines"), F.first("words").alias("words"))
    matched = (stored(pairs, "line-matches").join(lines.select("doc", F.col("lines").alias("later")), "doc")
               .join(lines.select(F.col("doc").alias("first_doc"), F.col("lines").alias("earlier")), "first_doc"))
    found = matched.select("doc", "pairs", "later", "earlier").mapInArrow(
        _extended, "doc struct<doc_id: long, text_key: long>, first int, last int")
    stretches = stored(repeated.groupBy("doc").agg(F.collect_set("at").alias("marks")).join(lines, "doc").mapInArrow(
        _stretches, "doc struct<doc_id: long, text_key: long>, first int, last int, run long"), "line-stretches")
    first_stretches = stretches.groupBy("run").agg(
        F.min(F.struct("doc", "first")).alias("f"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = found.union(stretches.join(first_stretches, "run").filter("doc <> f.doc OR first <> f.first").select("doc", "first", "last"))
    key_name, runs_name = free_names(docs, "text_key", "runs")
    runs = stored(found.groupBy(F.col("doc.text_key").alias(key_name)).agg(
        F.collect_set(F.struct("first", "last")).alias(runs_name)), "line-runs")
    # Always by sorted shuffle: the runs grow with the documents.
    joined = docs.withColumn(key_name, key).join(runs.hint("merge"), key_name, "left").select(*docs.columns, runs_name)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return joined.mapInArrow(_without_runs, f"{fields}, lines_removed long, has_text_left boolean")

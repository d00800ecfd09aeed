"""Stupid-backoff language-model scores by joins.

The model knows words and pairs of neighbouring words.  The n-grams of the
corpus and of the documents to be scored are dealt by ranges of their hashes.
Each range counts its n-grams over the whole corpus and joins the counts with
the documents' n-grams; the counts go back to where the n-grams came from and
are summed per document there.

N-grams travel as sorted arrays, one for each slice of texts and range of
hashes, not as a row each.  A slice sends each of its n-grams once, so a very
frequent one is no more than one number for each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.storage import stored
from shelfpulse.llm.words import mix, text_slices, word_hashes

BACKOFF = 0.4
SLICE_BYTES = 8 << 20
RANGE_WORDS = 1 << 20  # words of text that a range of hashes has on average
_LEFT = np.uint64(0xD6E8FEB86659FD93)  # tells the first word of a pair from the second


def compressed(numbers: np.ndarray) -> bytes:
    """Whole numbers of which most are small, in few bytes: first the lowest
    byte of each, then the next ones."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def expanded(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<i8")[:, 0]


def compressed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the gaps between them, which are smaller numbers."""
    return compressed(np.diff(hashes, prepend=np.uint64(0)))


def expanded_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(expanded(data).view(np.uint64), dtype=np.uint64)


def _list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """A column of one row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of texts: the distinct words, which of them each place has, and
    where each text's words end."""
    for batch in batches:
        for row, data, starts in text_slices(batch.column("text"), SLICE_BYTES):
            hashes, firsts = word_hashes(data, starts)
            known, words = np.unique(hashes, return_inverse=True)
            ids = batch.column("doc_id").slice(row, len(firsts) - 1)
            yield pa.RecordBatch.from_arrays(
                [_list(ids), _list(firsts[1:].astype(np.int32)), pa.array([compressed_hashes(known)], pa.binary()), pa.array([compressed(words)], pa.binary()),
                 pa.array([len(words)], pa.int64())], ["doc_ids", "ends", "known", "words", "n_words"])


def _slices(docs: DataFrame, name: str) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    cut = docs.select("doc_id", "text").mapInArrow(
        _sliced, f"doc_ids array<{id_type}>, ends array<int>, known binary, words binary, n_words long")
    return stored(cut.withColumn("slice", F.monotonically_increasing_id()), name)


class _Slice:
    """The n-grams of one row of slices."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, i: int) -> None:
        self.words, known = expanded(rows.column("words")[i].as_py()), expanded_hashes(rows.column("known")[i].as_py())
        ends = rows.column("ends")[i].values.to_numpy()
        self.text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        self.paired = np.flatnonzero(self.text[1:] == self.text[:-1])  # places whose next word is in the same text
        pairs = mix(known[self.words[self.paired]] * _LEFT + known[self.words[self.paired + 1]])
        self.n_known = len(known)
        # The sorted distinct n-grams, and which of them each known word and each pair is.
        self.ngrams, self.which = np.unique(np.concatenate([known, pairs]), return_inverse=True)

    def counts(self) -> np.ndarray:
        seen = np.concatenate([np.bincount(self.words, minlength=self.n_known), np.ones(len(self.paired))])
        return np.bincount(self.which, seen, len(self.ngrams))

    def word_scores(self, counts: np.ndarray, size: int) -> np.ndarray:
        """The logarithm of each word's score, given the corpus counts of the n-grams."""
        single, double = np.split(counts[self.which].astype(float), [self.n_known])
        scores = np.log(np.maximum(single, 1) / size)[self.words]
        before = single[self.words[self.paired]]
        backed_off = scores[self.paired + 1] + log(BACKOFF)
        scores[self.paired + 1] = np.where(double > 0, np.log(np.maximum(double, 1) / np.maximum(before, 1)), backed_off)
        return scores


def _dealt(ranges: int, counted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bounds = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = _Slice(batch, i)
                at = np.append(np.searchsorted(part.ngrams, bounds), len(part.ngrams))
                filled = np.flatnonzero(np.diff(at))
                counts = part.counts() if counted else np.zeros(len(part.ngrams))
                cells = lambda encode, values: pa.array([encode(values[at[k]:at[k + 1]]) for k in filled], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int64()), pa.array([batch.column("slice")[i].as_py()] * len(filled), pa.int64()),
                     cells(compressed_hashes, part.ngrams), cells(compressed, counts)], ["range", "slice", "ngrams", "counts"])
    return dealt


def _counted(rows: pa.Table) -> pa.Table:
    """Of one range of hashes: the corpus counts of each slice's n-grams, in their order."""
    ngrams = [expanded_hashes(n) for n in rows.column("ngrams").to_pylist()]
    _, which = np.unique(np.concatenate(ngrams), return_inverse=True)
    totals = np.bincount(which, np.concatenate([expanded(c) for c in rows.column("counts").to_pylist()]))
    counts = np.split(totals[which], np.cumsum([len(n) for n in ngrams])[:-1])
    asked = [i for i, s in enumerate(rows.column("slice").to_pylist()) if s is not None]
    return rows.select(["range", "slice"]).take(pa.array(asked, pa.int64())).append_column("counts", pa.array([compressed(counts[i]) for i in asked], pa.binary()))


def _summed(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def summed(slices: pa.Table, found: pa.Table) -> pa.Table:
        part = _Slice(slices, 0)
        counts = np.concatenate([np.zeros(0, np.int64), *map(expanded, found.sort_by("range").column("counts").to_pylist())])
        ids = slices.column("doc_ids")[0].values
        return pa.table({"doc_id": ids, "n_words": pa.array(np.bincount(part.text, minlength=len(ids)), pa.int64()),
                         "total": pa.array(np.bincount(part.text, part.word_scores(counts, size), len(ids)), pa.float64())})
    return summed


def score_documents(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``: the mean logarithm of the
    stupid-backoff score of a text's words, given the word before each, under
    the counts of all texts of ``corpus`` (the documents themselves unless given).

    A pair that the corpus lacks is scored by its second word's frequency
    times ``BACKOFF``; a word that it lacks counts as seen once.  Words are
    runs of characters other than ASCII white space, with A-Z read as a-z.
    Null, empty and blank texts have no words and a null score.  Rows that
    repeat an id are scored together.
    """
    slices = _slices(docs, "text-slices")
    learned = slices if corpus is None else _slices(corpus, "corpus-slices")
    words = lambda table: table.agg(F.sum("n_words")).first()[0] or 0
    size = words(learned)
    ranges = (size + (0 if corpus is None else words(slices))) // RANGE_WORDS + 1
    deal = lambda table, counted: table.select("slice", "ends", "known", "words").mapInArrow(
        _dealt(ranges, counted), "range long, slice long, ngrams binary, counts binary")
    ngrams = deal(slices, corpus is None)
    if corpus is not None:
        ngrams = ngrams.union(deal(learned, True).withColumn("slice", F.lit(None).cast("long")))
    found = ngrams.groupBy("range").applyInArrow(_counted, "range long, slice long, counts binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = slices.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(
        _summed(max(size, 1)), f"doc_id {id_type}, n_words long, total double")
    return scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total")).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"))

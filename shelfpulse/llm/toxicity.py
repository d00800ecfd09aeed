"""Toxic documents and the sentences that make them so, learned from labels of
whole documents.

A document is a bag of sentences.  Each sentence gets a chance of being
offensive from the words in it, and the document's chance is their noisy-or:
one offensive sentence is enough.  Labels mark documents only, so training
has to find out which sentences, and which words in them, explain the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfpulse.llm.storage import stored
from shelfpulse.llm.words import text_slices, word_hashes

BIAS = -6.0           # log-odds of a sentence that no known word speaks against
LEAST_DOCUMENTS = 4   # toxic documents that a word must be in to be learned,
LEAST_SHARE = 0.01    # and their share of all toxic ones
PENALTY = 0.05        # for each unit of a word's weight, in log-likelihood
LEAST_WEIGHT = 1.0    # smaller weights are noise

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True
# Everything but letters, digits and bytes of other scripts separates words.
_PLAIN = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


@dataclass
class ToxicityModel:
    """Hashes of the words that speak for an offensive sentence, sorted, and
    how strongly they do; none if there was nothing to learn from."""
    words: np.ndarray
    weights: np.ndarray


def sentences(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice of texts, where each sentence's words start among
    them, where the sentences start among the bytes, and each text's first
    sentence.  All three lists of places end with the end of the last one."""
    places = np.union1d(starts, np.flatnonzero(_ENDS[data]) + 1)
    words, firsts = word_hashes(_PLAIN[data], places)
    return words, firsts, places, np.searchsorted(places, starts)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def train(words: list[np.ndarray], firsts: list[np.ndarray], toxic: np.ndarray, steps: int = 300, rate: float = 0.1) -> ToxicityModel:
    """Fit the noisy-or to documents by Adam: for each its word hashes, where its
    sentences start among them, and its label.

    Weights are never negative, so a sentence is judged by its worst words
    however long it is.
    """
    seen, counts = np.unique(np.concatenate([np.unique(w) for w, t in zip(words, toxic) if t] or [np.zeros(0, np.uint64)]), return_counts=True)
    known = seen[counts >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic.sum())]
    if not len(known) or toxic.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    # One row for each known word of each sentence; sentences are numbered over all documents.
    every = np.concatenate(words)
    sentence = np.repeat(np.arange(sum(len(f) - 1 for f in firsts)), np.concatenate([np.diff(f) for f in firsts]))
    document = np.repeat(np.arange(len(words)), [len(f) - 1 for f in firsts])
    word = np.minimum(np.searchsorted(known, every), len(known) - 1)
    pairs = np.unique(np.stack([sentence, word])[:, known[word] == every], axis=1)
    used, sentence = np.unique(pairs[0], return_inverse=True)
    word, document = pairs[1], document[used]
    weights, first, second = np.zeros(len(known)), np.zeros(len(known)), np.zeros(len(known))
    for step in range(1, steps + 1):
        odds = BIAS + np.bincount(sentence, weights[word], len(used))
        surely_not = np.bincount(document, np.logaddexp(0, odds), len(words))  # -log P(no sentence is offensive)
        pull = np.where(toxic, -1 / np.expm1(np.maximum(surely_not, 1e-9)), 1.0)
        gradient = np.bincount(word, (pull[document] * _chance(odds))[sentence], len(known)) + PENALTY
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(weights, 0)
    kept = weights >= LEAST_WEIGHT
    return ToxicityModel(known[kept], weights[kept])


def _words_by_sentence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, starts in text_slices(batch.column("text")):
            words, firsts, _, first_sentence = sentences(data, starts)
            own = [firsts[a:b + 1] for a, b in zip(first_sentence, first_sentence[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[f[0]:f[-1]].tobytes() for f in own], pa.binary()), pa.array([(f - f[0]).tobytes() for f in own], pa.binary()),
                 batch.column("toxic").slice(row, len(own))], ["words", "firsts", "toxic"])


def train_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``toxic`` as 0 or 1) covers.

    The sample is bounded: of each label the ``texts_per_label`` documents
    with the smallest hashes of their ids.  Of equal texts only one is used,
    so that copies don't pass for evidence.  Rows without a label, an id or a
    text teach nothing.
    """
    # Texts meet the labels as hashes; only those of the sample are read in full.
    hashed = docs.filter("doc_id IS NOT NULL AND text <> ''").select("doc_id", F.xxhash64("text").alias("text_hash"))
    known = hashed.join(labels.filter("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    one = F.min(F.struct(F.xxhash64("doc_id").alias("drawn"), "doc_id"))
    single = stored(known.groupBy("toxic", "text_hash").agg(one.alias("one")).select("toxic", "one.*"), "toxicity-labels")
    sample = single.limit(0)
    for label in (0, 1):
        sample = sample.union(single.filter(F.col("toxic") == label).orderBy("drawn", "doc_id").limit(texts_per_label))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id").select("text", "toxic")
    rows = sorted((bytes(r.words), bytes(r.firsts), r.toxic) for r in texts.mapInArrow(
        _words_by_sentence, "words binary, firsts binary, toxic int").collect())
    return train([np.frombuffer(w, np.uint64) for w, _, _ in rows], [np.frombuffer(f, np.int64) for _, f, _ in rows],
                 np.array([t == 1 for _, _, t in rows], bool))


def _scored(model: ToxicityModel, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    fields = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [], []
            for _, data, starts in text_slices(batch.column("text")):
                words, firsts, places, first_sentence = sentences(data, starts)
                at = np.minimum(np.searchsorted(model.words, words), max(len(model.words) - 1, 0))
                hits = np.flatnonzero(model.words[at] == words) if len(model.words) else np.zeros(0, np.int64)
                # A word counts once in a sentence; sentences without a known word don't count at all.
                pairs = np.unique(np.stack([np.searchsorted(firsts, hits, "right") - 1, at[hits]]), axis=1)
                guilty, row = np.unique(pairs[0], return_inverse=True)
                chance = _chance(BIAS + np.bincount(row, model.weights[pairs[1]], len(guilty)))
                own = np.searchsorted(guilty, first_sentence)
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                for i in range(len(starts) - 1):
                    mine = slice(own[i], own[i + 1])
                    scores.append(float(1 - np.prod(1 - chance[mine])))
                    begin = characters[starts[i]]
                    found.append([{"start": int(characters[places[s]] - begin), "end": int(characters[places[s + 1]] - begin), "score": float(c)}
                                  for s, c in zip(guilty[mine], chance[mine]) if c >= 0.5])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, pa.list_(fields))],
                                             [*batch.schema.names, *names])
    return scored


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``score`` (the chance that the text is
    toxic, 0 to 1) and ``toxic_sentences``: start and end in code points and
    score of each sentence that is more likely offensive than not.

    Only the text is read for it.  Null and empty texts, and all texts if the
    model has learned nothing, score 0.  Columns of ``docs`` with these names
    are replaced; other columns and repeated rows pass through.
    """
    names = ["score", "toxic_sentences"]
    docs = docs.drop(*names)
    sentence = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("toxic_sentences", T.ArrayType(sentence))])
    return docs.mapInArrow(_scored(model, names), schema)

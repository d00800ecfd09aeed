"""Language identification by a small convolutional network over bytes.

The network embeds bytes, slides filters of several widths over them, keeps
each filter's largest response in a window and classifies those by softmax.
It is trained in numpy on the driver from a bounded sample of labelled
windows and applied to every window of every text.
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
from shelfpulse.llm.words import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, EMBEDDING = 12, 8  # filters of each width, numbers for each byte
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Trained weights; ``labels`` is empty if there was nothing to learn from."""
    labels: list[str]
    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _columns(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """The embedded bytes under the filters at every place of every window."""
    places = WINDOW - max(WIDTHS) + 1
    embedded = model.bytes_[windows]
    return np.concatenate([embedded[:, k:k + places] for k in range(max(WIDTHS))], axis=2)


def _probabilities(model: LanguageModel, pooled: np.ndarray) -> np.ndarray:
    scores = np.maximum(pooled + model.bias, 0) @ model.output + model.output_bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def classify(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Label probabilities of byte windows."""
    out = []
    for at in range(0, len(windows), 64):
        out.append(_probabilities(model, (_columns(model, windows[at:at + 64]) @ model.filters).max(axis=1)))
    return np.concatenate(out)


def train(windows: np.ndarray, languages: list[str], epochs: int = 4, rate: float = 0.01, seed: int = 0) -> LanguageModel:
    """Fit the network to labelled windows (rows of ``WINDOW`` bytes) with Adam."""
    labels = sorted(set(languages))
    rng = np.random.default_rng(seed)
    depth, n_filters = max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)
    reach = np.repeat([w * EMBEDDING for w in WIDTHS], FILTERS)
    mask = (np.arange(depth)[:, None] < reach).astype(np.float32)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(labels, draw(256, EMBEDDING), draw(depth, n_filters) * mask, np.zeros(n_filters, np.float32),
                          draw(n_filters, max(1, len(labels))), np.zeros(max(1, len(labels)), np.float32))
    if not labels:
        return model
    target = np.eye(len(labels), dtype=np.float32)[np.searchsorted(labels, languages)]
    weights = [model.bytes_, model.filters, model.bias, model.output, model.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 32):
            batch = order[at:at + 32]
            x, rows = windows[batch], np.arange(len(batch))[:, None]
            columns = _columns(model, x)
            responses = columns @ model.filters
            best = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0]
            hidden = np.maximum(pooled + model.bias, 0)
            error = (_probabilities(model, pooled) - target[batch]) / len(batch)
            back = (error @ model.output.T) * (hidden > 0)
            seen = columns[rows, best]
            d_filters = np.einsum("bfd,bf->df", seen, back) * mask
            d_seen = back[:, :, None] * model.filters.T
            d_bytes = np.zeros_like(model.bytes_)
            for k in range(max(WIDTHS)):
                np.add.at(d_bytes, x[rows, best + k], d_seen[:, :, k * EMBEDDING:(k + 1) * EMBEDDING])
            step += 1
            for w, g, m, v in zip(weights, [d_bytes, d_filters, back.sum(0), hidden.T @ error, error.sum(0)], first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The zero-padded windows of a slice of texts and where each text's start."""
    counts = -(-np.diff(starts) // WINDOW)
    firsts = np.append(0, np.cumsum(counts))
    padded = np.zeros(firsts[-1] * WINDOW, np.uint8)
    shift = np.repeat(firsts[:-1] * WINDOW - starts[:-1], np.diff(starts))
    padded[np.arange(len(data)) + shift] = data
    return padded.reshape(-1, WINDOW), firsts


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text, as many of its windows as asked for, evenly spread."""
    for batch in batches:
        found, labels = [], []
        wanted = batch.column("wanted").to_pylist()
        for row, data, starts in text_slices(batch.column("text")):
            windows, firsts = _windows(data, starts)
            for i in range(len(firsts) - 1):
                n = firsts[i + 1] - firsts[i]
                for k in np.unique(np.linspace(0, n - 1, min(n, wanted[row + i])).astype(int)) if n else []:
                    found.append(windows[firsts[i] + k].tobytes())
                    labels.append(batch.column("lang")[row + i].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(labels, pa.string())], ["piece", "lang"])


def train_languages(labelled: DataFrame, texts_per_language: int = 400, windows_per_language: int = 1200) -> LanguageModel:
    """Learn the languages of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The sample is bounded: about ``texts_per_language`` texts of each
    language, chosen by a hash of their id over the whole table, and about
    ``windows_per_language`` windows from all over them.  Rows without a
    label, an id or a text teach nothing.
    """
    known = labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL AND text <> ''").select("doc_id", "text", "lang")
    # Written out, so that its size decides whether the texts must be shuffled to meet it.
    share = stored(known.groupBy("lang").count().select(
        "lang", (F.lit(texts_per_language) / F.col("count")).alias("share"),
        F.ceil(windows_per_language / F.least(F.lit(texts_per_language), "count")).cast("int").alias("wanted")), "language-shares")
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < F.col("share") * 2.0**53
    pieces = known.join(share, "lang").filter(drawn).select("text", "lang", "wanted").mapInArrow(_sampled, "piece binary, lang string")
    rows = sorted((r.lang, bytes(r.piece)) for r in pieces.collect())
    windows = np.frombuffer(b"".join(piece for _, piece in rows), np.uint8).reshape(-1, WINDOW)
    return train(windows, [lang for lang, _ in rows])


def _identified(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for row, data, starts in text_slices(batch.column("text")):
                windows, firsts = _windows(data, starts)
                chances = classify(model, windows) if len(windows) and model.labels else np.zeros((len(windows), 1))
                chances = chances * np.count_nonzero(windows, axis=1)[:, None]
                texts = batch.column("text").slice(row, len(starts) - 1)
                for i in range(len(texts)):
                    if firsts[i] == firsts[i + 1] or not model.labels or not any(map(str.isalpha, texts[i].as_py())):
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = chances[firsts[i]:firsts[i + 1]].sum(axis=0)
                    found.append(model.labels[int(total.argmax())])
                    scores.append(float(total.max() / max(total.sum(), 1e-9)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])
    return identified


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (the average
    probability over all windows of the text, by their length).

    Only the text is read for it.  A text that is null or has no letter, and
    any text if the model has learned nothing, is ``und`` with score 0.
    Columns of ``docs`` that are called ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(_identified(model), schema)

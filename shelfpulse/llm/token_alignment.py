"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the bytes of a text into tokens.  Where tokens of both
end at the same byte, the text can be cut so that each piece has whole tokens
of either: a group.  Within it, tokens that share bytes are linked.  How often
two ids are linked in all texts says which ids stand for each other, as
needed to carry token-level labels or embeddings from one model to another.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.storage import stored

# How byte-level vocabularies split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_TEXTS = 64  # texts aligned at a time
BROADCAST_PAIRS = 1_000_000


def byte_symbols() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as:
    printable Latin-1 bytes stand for themselves, the others, in order, for
    the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {**{chr(b): b for b in plain}, **{chr(0x100 + i): b for i, b in enumerate(others)}}


class ByteTokenizer:
    """A byte-level BPE vocabulary from its JSON file; texts get a space in front."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        symbols, vocabulary = byte_symbols(), content["model"]["vocab"]
        self.tokens = {i: bytes(symbols[c] for c in token) for token, i in vocabulary.items() if token not in special}
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: the ids of merged tokens don't follow the order of the merges")
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.tokens.items()}, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts the space in front itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = {i: self._bytes_of(i) for i in range(self._model.get_piece_size())}

    def _bytes_of(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@dataclass
class _Side:
    """What aligning needs of a tokenizer, by id: token sizes, and the ids'
    digits followed by a comma or by the mark that ends a group's list."""
    tokenizer: ByteTokenizer | PieceTokenizer
    end_mark: str
    tokens: list[bytes] = field(init=False)
    sizes: np.ndarray = field(init=False)
    digits: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.tokens = [self.tokenizer.tokens.get(i, b"") for i in range(max(self.tokenizer.tokens) + 1)]
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        width = len(str(len(self.tokens))) + 1
        rows = [f"{i}{mark}".ljust(width, "\0").encode() for mark in (",", self.end_mark) for i in range(len(self.tokens))]
        self.digits = np.frombuffer(b"".join(rows), np.uint8).reshape(2, len(self.tokens), width)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either list lie before each end that both have, in
    order."""
    index_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    index_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    shared = sorted(index_a.keys() & index_b.keys())
    return (np.fromiter(map(index_a.__getitem__, shared), np.int64, len(shared)),
            np.fromiter(map(index_b.__getitem__, shared), np.int64, len(shared)))


def links_within(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of every two tokens that share bytes.  Two tokens share one
    stretch of bytes at most, so each stretch between neighbouring ends of
    either list is one link."""
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


def _group_texts(a: _Side, b: _Side, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray,
                 groups: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text; ``groups`` has the first group of each."""
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[cuts_a - 1], last_b[cuts_b - 1] = 1, 1
    # A group's ids of b follow its ids of a.
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    place_a = np.arange(len(ids_a)) + np.repeat(cuts_b - sizes_b, sizes_a)
    place_b = np.arange(len(ids_b)) + np.repeat(cuts_a, sizes_b)
    width = max(a.digits.shape[2], b.digits.shape[2])
    rows = np.zeros((len(ids_a) + len(ids_b), width), np.uint8)
    rows[place_a, :a.digits.shape[2]] = a.digits[last_a, ids_a]
    rows[place_b, :b.digits.shape[2]] = b.digits[last_b, ids_b]
    used = rows != 0
    text = rows[used].tobytes().decode("ascii")
    ends = np.append(0, np.cumsum(used.sum(axis=1)))[np.append(0, cuts_a + cuts_b)[groups]]
    return [text[i:j - 1] if j > i else "" for i, j in zip(ends.tolist(), ends[1:].tolist())]


def _aligned_slice(a: _Side, b: _Side, texts: list[str]) -> dict[str, list]:
    """Counts, groups and links of some texts, laid end to end as one long text,
    whose ends are all common to both."""
    lists_a, lists_b = a.tokenizer.encode(texts), b.tokenizer.encode(texts)
    for i, text in enumerate(texts):
        # Merging bytes never changes them, so only the other side's need a look.
        if not text or b"".join(map(b.tokens.__getitem__, lists_b[i])) != b" " + text.encode():
            lists_a[i], lists_b[i] = [], []
    ids_a, ids_b = (np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists))) for lists in (lists_a, lists_b))
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    cuts_a, cuts_b = common_ends(ends_a, ends_b)
    places_a, places_b = links_within(ends_a, ends_b)
    firsts = np.append(0, np.cumsum([len(ids) for ids in lists_a]))  # each text's first token of a
    groups, links = np.searchsorted(cuts_a, firsts, "right"), np.searchsorted(places_a, firsts)
    row = np.repeat(np.arange(len(texts)), np.diff(links))
    keys = (row * len(a.tokens) + ids_a[places_a]) * len(b.tokens) + ids_b[places_b]
    keys, counts = np.unique(keys, return_counts=True)
    pair = pa.StructArray.from_arrays([pa.array(keys // len(b.tokens) % len(a.tokens), pa.int32()), pa.array(keys % len(b.tokens), pa.int32()),
                                       pa.array(counts, pa.int32())], ["a", "b", "n"])
    starts = np.searchsorted(keys, np.arange(len(texts) + 1) * len(a.tokens) * len(b.tokens))
    return {"n_a": pa.array(map(len, lists_a), pa.int64()), "n_b": pa.array(map(len, lists_b), pa.int64()),
            "n_groups": pa.array(np.diff(groups), pa.int64()), "n_links": pa.array(np.diff(links), pa.int64()),
            "groups": pa.array(_group_texts(a, b, ids_a, ids_b, cuts_a, cuts_b, groups), pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pair)}


def _aligned(path_a: str, path_b: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _Side(ByteTokenizer(path_a), "|"), _Side(PieceTokenizer(path_b), ";")
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for at in range(0, len(texts), SLICE_TEXTS):
                part = texts.slice(at, SLICE_TEXTS)
                found = _aligned_slice(a, b, part.to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, SLICE_TEXTS), *found.values()], ["doc_id", *found])
    return aligned


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (a) and a SentencePiece
    model (b), given as paths that every executor can open.

    Returns one row per document: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3``; and
    ``pairs``, the distinct linked ids ``a`` and ``b`` with their number ``n`` in
    the text.  Null and empty texts have no tokens, and neither have texts
    whose bytes the model changes.  Columns other than ``doc_id``
    and ``text`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _aligned(byte_vocabulary, piece_model),
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a: int, b: int, n: int>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often ids ``a`` and ``b`` are linked in all texts (``count``), and
    whether no other id of a is linked with b more often (``best``)."""
    pairs = aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("count"))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def add_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` (links that are the best of their id of b) and
    ``count_sum`` (the counts of all links) in place of ``pairs``.

    The counts are sent to every task while they have at most
    ``BROADCAST_PAIRS`` rows.  Beyond that the pairs are shuffled to them.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(count_links(aligned), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.*").join(counts, ["a", "b"])
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return aligned.drop("pairs").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])

"""Best-fit packing of documents into training sequences.

A sequence (bin) holds a fixed number of tokens and never two pieces of one
source or of one cluster of duplicates.  Bins are kept by what room they
have left, each with a bitmap of the sources and clusters it holds; a piece
goes to the tightest bin that it fits and does not conflict with.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.storage import stored

CAPACITY = 2048
GROUP_PIECES = 20_000


class OpenBins:
    """Bins by remaining room and, for each room, by bitmap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = 0  # bit r is set if a bin has room r left
        self.by_room: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.shared = [0] * (capacity + 1)  # what all bins of a room hold
        self.used: list[int] = []

    def place(self, size: int, marks: int) -> tuple[int, int]:
        """The bin that takes a piece with these marks, and the piece's offset."""
        rest = self.rooms >> size
        room = size
        while rest:
            skip = (rest & -rest).bit_length() - 1
            room, rest = room + skip, rest >> skip
            if not self.shared[room] & marks:
                held = next((held for held in self.by_room[room] if not held & marks), None)
                if held is not None:
                    return self._add(self._take(room, held), size, held | marks)
            room, rest = room + 1, rest >> 1
        self.used.append(0)
        return self._add(len(self.used) - 1, size, marks)

    def _take(self, room: int, held: int) -> int:
        bins = self.by_room[room]
        number = bins[held].pop()
        if not bins[held]:
            del bins[held]
            if bins:
                shared = -1
                for other in bins:
                    shared &= other
                self.shared[room] = shared
            else:
                self.rooms &= ~(1 << room)
        return number

    def _add(self, number: int, size: int, held: int) -> tuple[int, int]:
        offset = self.used[number]
        self.used[number] += size
        room = self.capacity - self.used[number]
        if room:
            bins = self.by_room[room]
            self.shared[room] = self.shared[room] & held if bins else held
            bins.setdefault(held, []).append(number)
            self.rooms |= 1 << room
        return number, offset


def _packed(capacity: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def packed(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("first_token", "ascending")])
        sources, clusters = pieces.column("source").to_pylist(), pieces.column("cluster").to_pylist()
        seen: set[int] = set()
        repeated = {c for c in clusters if c in seen or seen.add(c)}  # a cluster's only piece conflicts with nothing
        bits: dict[tuple[str, object], int] = {}
        bins, numbers, offsets = OpenBins(capacity), [], []
        for size, source, cluster in zip(pieces.column("n_tokens").to_pylist(), sources, clusters):
            marks = 0
            if source is not None:
                marks |= 1 << bits.setdefault(("source", source), len(bits))
            if cluster in repeated:
                marks |= 1 << bits.setdefault(("cluster", cluster), len(bits))
            number, offset = bins.place(size, marks) if size else (None, 0)
            numbers.append(number)
            offsets.append(offset)
        return pa.table({"group": pieces.column("group"), "bin": pa.array(numbers, pa.int64()), "offset": pa.array(offsets, pa.int64()),
                         **{c: pieces.column(c) for c in ("doc_id", "first_token", "n_tokens")}})
    return packed


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokens: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """Pack documents (``doc_id``, ``text``, ``source``) into bins of
    ``capacity`` tokens.

    Returns one row per piece: ``group`` and ``bin`` (which together name the
    bin), ``offset`` (the piece's place in it), ``doc_id``, ``first_token`` and
    ``n_tokens``.  Texts longer than a bin are cut into pieces that fill one
    each and a rest.  ``tokens`` counts a text's tokens (words unless given)
    and ``cluster`` names its duplicate cluster (its exact text unless given).
    Null and empty texts get one row with no bin; a null source conflicts with
    nothing.  Pieces are dealt by hash over groups that are packed on their
    own, so that no source or cluster has to meet in one task.
    """
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        (cluster if cluster is not None else F.xxhash64("text")).alias("cluster"),
                        (tokens if tokens is not None else word_count(F.col("text"))).cast("long").alias("length"))
    last = F.greatest(F.ceil(F.col("length") / capacity) - 1, F.lit(0)).cast("long")
    pieces = stored(sized.select("doc_id", "source", "cluster", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
        "doc_id", "source", "cluster", (F.col("piece") * capacity).alias("first_token"),
        F.least(F.col("length") - F.col("piece") * capacity, F.lit(capacity)).alias("n_tokens")), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "first_token", "cluster"), F.lit(groups)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("group").applyInArrow(
        _packed(capacity), f"group long, bin long, offset long, doc_id {id_type}, first_token long, n_tokens long")

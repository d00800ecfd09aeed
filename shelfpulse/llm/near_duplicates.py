"""Near-duplicate groups of documents by SetSketch registers.

A document is the set of its word shingles.  Each of its registers holds the
truncated logarithm, to a base close to 1, of the smallest of the set's
exponentially distributed hashes; registers of a union are the maxima of the
parts' registers, and two sets agree in a register about as often as they
overlap.  Bands of registers bring similar sets together, a joint likelihood
estimate over all registers drops chance meetings, and the links that remain
are confirmed on the full sets.

No group of similar documents is ever turned into all its pairs.  Documents
with equal sets are one node.  Each node is first compared with one other
that it shares a band value with, then with the smallest node of each of its
band values that is not in its component yet.  Where that leaves a band value
with nodes of several components, the full sets of its nodes are compared in
blocks of bounded size, which give out nothing but the links found, so that no
link that the bands can show is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.components import connected_components
from shelfpulse.llm.storage import stored
from shelfpulse.llm.words import mix, shingles, text_slices, word_hashes

BANDS, ROWS = 48, 7  # a pair with a similarity of 0.8 shares no band once in 80,000 times
REGISTERS = BANDS * ROWS
BASE, RATE, LARGEST = 1.02, 20.0, 2**15 - 1
# The standard error of the estimate at 0.8 is 0.02; estimates this far below the threshold are dropped.
MARGIN = 0.15
BROADCAST_NODES = 2_000_000  # ids that are sent to every task rather than have the texts come to them
BLOCK_ELEMENTS = 2**15  # shingles that a block of nodes has on average

_random = np.random.default_rng(20240114)
_FACTOR = (_random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]
_PLACE = _random.integers(1, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(elements: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (short[at:at + 2048] * _FACTOR + _SHIFT).min(axis=1), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LARGEST).astype(np.int16)


def band_values(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of each row of registers."""
    parts = sketches.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mix((parts * _PLACE).sum(axis=2, dtype=np.uint64) * np.uint64(64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _chance(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def estimate_similarity(one: np.ndarray, two: np.ndarray, n_one: np.ndarray, n_two: np.ndarray) -> np.ndarray:
    """The Jaccard similarity at which the registers that are greater, less
    and equal are most likely, for rows of registers and known set sizes."""
    greater, less = (one > two).sum(axis=1)[:, None], (one < two).sum(axis=1)[:, None]
    equal = one.shape[1] - greater - less
    u = (n_one / (n_one + n_two))[:, None]
    v = 1 - u
    grid = np.minimum(u / v, v / u) * np.linspace(0, 1, 101)
    up, down = _chance(np.maximum(u - v * grid, 0)), _chance(np.maximum(v - u * grid, 0))
    tiny = 1e-12
    likely = greater * np.log(up + tiny) + less * np.log(down + tiny) + equal * np.log(np.maximum(1 - up - down, tiny))
    return np.take_along_axis(grid, likely.argmax(axis=1)[:, None], 1)[:, 0]


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, data, starts in text_slices(batch.column("text")):
        words, firsts = word_hashes(data, starts)
        for i in range(len(firsts) - 1):
            yield shingles(words[firsts[i]:firsts[i + 1]], size)


def _sketch(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, rows = [], [], []
            for elements in _sets(batch, size):
                counts.append(len(elements))
                digests.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                rows.append(registers(elements) if len(elements) else np.zeros(REGISTERS, np.int16))
            rows = np.array(rows, np.int16).reshape(-1, REGISTERS)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()),
                                             pa.array(band_values(rows).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([r.tobytes() for r in rows], pa.binary()), bands],
                ["doc_id", "n_shingles", "set_digest", "registers", "bands"])
    return sketched


def _full_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [elements.view(np.int64) for elements in _sets(batch, size)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "elements"])
    return listed


def _estimated(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                one, two = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.int16).reshape(-1, REGISTERS)
                            for c in ("a_registers", "b_registers"))
                n_one, n_two = (part.column(c).to_numpy().astype(float) for c in ("a_n", "b_n"))
                keep = estimate_similarity(one, two, n_one, n_two) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(keep))
    return likely


def similar_sets(one: list[np.ndarray], two: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) at which the distinct elements of ``one[i]`` and
    ``two[j]`` overlap by at least ``percent`` / 100 of their union."""
    common = np.intersect1d(np.concatenate(one), np.concatenate(two))
    marked = []
    for sets in (one, two):
        elements, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, elements), max(len(common) - 1, 0))
        known = common[at] == elements if len(common) else np.zeros(len(elements), bool)
        marks = np.zeros((len(sets), len(common)), np.float32)
        marks[row[known], at[known]] = 1
        marked.append(marks)
    shared = np.rint(marked[0] @ marked[1].T).astype(np.int64)
    sizes = np.add.outer([len(s) for s in one], [len(s) for s in two])
    return np.nonzero((shared > 0) & (shared * 100 >= (sizes - shared) * percent))


def _linked_in_blocks(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        members = column[i].values
        sets = members.field("elements")
        return (members.field("node").to_numpy(), members.field("component").to_numpy(),
                [sets[k].values.to_numpy() for k in range(len(sets))])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (a, a_component, one), (b, b_component, two) = (block(batch.column(c), i) for c in ("apart", "members"))
                # Sets of very different sizes can't be similar, and would make the table of marks wide.
                sizes = np.array([len(s) for s in one])
                fits = [k for k, s in enumerate(two) if sizes.min() * percent <= len(s) * 100 and len(s) * percent <= sizes.max() * 100]
                if not fits:
                    continue
                x, y = similar_sets(one, [two[k] for k in fits], percent)
                y = np.array(fits)[y]
                new = a_component[x] != b_component[y]
                yield pa.RecordBatch.from_arrays([pa.array(a[x[new]]), pa.array(b[y[new]])], ["a", "b"])
    return linked


def _sets_of(nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node`` and ``elements``, the full set, for every node named.  The texts
    stay where they are read while the ids are few enough to go to them."""
    named = stored(nodes.distinct(), "named-nodes")
    if named.count() <= BROADCAST_NODES:
        named = F.broadcast(named)
    texts = docs.join(named, F.col("doc_id") == F.col("node")).select("node", "text")
    return texts.mapInArrow(_full_sets(size), "node long, elements array<long>")


def _confirmed_in_blocks(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The links between nodes of different components in one band value.
    ``members`` has the nodes of each value, and its largest component."""
    sets = _sets_of(members.select("node"), docs, size)
    blocks = members.groupBy("band").agg(F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).alias("blocks"))
    dealt = stored(members.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
                   .join(stored(sets, "member-sets"), "node"), "member-blocks")
    together = lambda rows, name: rows.groupBy("band", "block").agg(
        F.collect_list(F.struct("node", "component", "elements")).alias(name)).drop("block")
    pairs = together(dealt.filter("component <> main"), "apart").join(together(dealt, "members"), "band")
    return stored(pairs.select("apart", "members").mapInArrow(_linked_in_blocks(percent), "a long, b long").distinct(), "block-links")


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose full sets are similar enough."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"{c}_n"),
                                  F.col("registers").alias(f"{c}_registers"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").filter(
        F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
    likely = stored(sized.mapInArrow(_estimated(percent / 100 - MARGIN), "a long, b long"), "likely-pairs")
    sets = stored(_sets_of(likely.select(F.col("a").alias("node")).union(likely.select("b")), docs, size), "pair-sets")
    joined = (likely.join(sets.select(F.col("node").alias("b"), F.col("elements").alias("b_set")), "b")
              .join(sets.select(F.col("node").alias("a"), F.col("elements").alias("a_set")), "a"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return stored(joined.filter(shared * 100 >= (F.size("a_set") + F.size("b_set") - shared) * percent)
                  .select("a", "b"), "confirmed-links")


def _in_components(meetings: DataFrame, found: DataFrame) -> DataFrame:
    """Nodes and band values with each node's component so far."""
    return meetings.join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a similarity of at least
    ``percent`` / 100 between their sets of ``words``-word shingles.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept``
    (whether that is its own).  A text with fewer words is one shingle; a
    null, empty or blank text has none and is linked with nothing.  Rows with
    a null id are grouped by their text but lend no id to their group.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_digest binary, registers binary, bands array<long>"), "sketches")
    full = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = stored(full.groupBy("set_digest").agg(F.min(F.struct("doc_id", "n_shingles", "registers", "bands")).alias("s"))
                   .select("set_digest", F.col("s.doc_id").alias("node"), "s.n_shingles", "s.registers", "s.bands"), "set-nodes")

    keys = nodes.select("node", F.explode("bands").alias("band"))
    several = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    meetings = stored(keys.join(several, "band"), "band-meetings")

    links = stored(nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0), "no-links")
    found = links.toDF("node", "component")
    for one_each in (True, False):
        centres = (_in_components(meetings, found).groupBy("band")
                   .agg(F.min(F.struct("node", "component")).alias("centre"), F.max("component").alias("last"), F.min("component").alias("first"))
                   .filter("first <> last"))
        pairs = _in_components(meetings, found).join(centres, "band").filter("component <> centre.component").select(
            F.col("centre.node").alias("a"), F.col("node").alias("b"))
        pairs = pairs.groupBy("b").agg(F.min("a").alias("a")) if one_each else pairs.distinct()
        links = links.union(_confirmed(pairs.select("a", "b"), nodes, docs, words, percent))
        found = connected_components(links)
        links = found.toDF("a", "b")

    placed = stored(_in_components(meetings, found), "placed-meetings")
    sizes = placed.groupBy("band", "component").count()
    mixed = sizes.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                      F.count(F.lit(1)).alias("components"), F.sum("count").alias("n")).filter("components > 1 AND n > 2")
    members = stored(placed.join(mixed.select("band", "main"), "band").join(nodes.select("node", "n_shingles"), "node"), "mixed-bands")
    more = _confirmed_in_blocks(members, docs, words, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    groups = stored(nodes.select("set_digest", "node").join(found, "node", "left")
                    .select("set_digest", F.coalesce("component", "node").alias("component")), "set-groups")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_digest").join(groups, "set_digest", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))

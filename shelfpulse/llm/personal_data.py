"""Personal data in whole texts: fixed patterns, and a tagger for the
spellings that they miss.

The patterns find email addresses, IP addresses, card numbers and
international phone numbers as they are usually written.  Where a text has a
digit or an ``@``, which any of these must hold, overlapping windows around
it are also tagged by a bidirectional LSTM with CRF transitions, and the
windows' tags are reconciled over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.tagger import KINDS, PAD, WINDOW, Tagger, decode, default_tagger, symbols

REACH = 24  # characters around a digit or @ that are tagged
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # never starts within a number, so long ones are read once
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_REST_OF_DOMAIN = re.compile(r"[\w-]*(?:\.[\w-]+)*")
_SIGNAL = re.compile(r"[0-9@]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, str]  # start and end in code points, kind


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, leftmost and without overlap in each
    kind, by start and then kind."""
    found: list[Span] = []
    if not _SIGNAL.search(text):
        return found
    end = 0
    at = text.find("@")
    while at >= 0:  # from each @ outwards, so that long runs of letters are read once
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def window_starts(text: str) -> list[int]:
    """Where to lay windows so that every character within ``REACH`` of a digit
    or @ is tagged; neighbouring windows overlap by half."""
    starts: list[int] = []
    covered = 0
    for m in _SIGNAL.finditer(text):
        end = min(m.start() + REACH + 1, len(text))
        if end <= covered:
            continue
        start = max(0, m.start() - REACH)
        if starts and start <= covered:
            start = min(start, starts[-1] + WINDOW // 2)
        starts.append(start)
        while starts[-1] + WINDOW < end:
            starts.append(starts[-1] + WINDOW // 2)
        covered = starts[-1] + WINDOW
    return starts


def reconciled(length: int, starts: list[int], tags: np.ndarray) -> list[Span]:
    """Spans of a whole text from the tags of its windows: each character takes
    its tag from the window in which it lies farthest from an edge."""
    best: dict[int, tuple[int, int]] = {}
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for start, own in zip(starts, tags):
        for k in np.flatnonzero(np.arange(start, start + WINDOW) < length):
            if depth[k] >= best.get(start + k, (-1, 0))[0]:
                best[start + k] = (int(depth[k]), int(own[k]))
    spans: list[Span] = []
    for at in sorted(best):
        tag = best[at][1]
        if not tag:
            continue
        kind = KINDS[(tag - 1) // 2]
        if tag % 2 == 0 and spans and spans[-1][1] == at and spans[-1][2] == kind:
            spans[-1] = (spans[-1][0], at + 1, kind)
        else:
            spans.append((at, at + 1, kind))
    return spans


def plausible(kind: str, piece: str) -> bool:
    """Whether a tagged piece has what every address or number of its kind has."""
    digits = len(_digits(piece))
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+(\.[\w-]+)+", piece))
    if kind == "ip":
        parts = re.split(r" ?\. ?", piece)
        return len(parts) == 4 and all(p.isdigit() and int(p) < 256 for p in parts)
    if kind == "card":
        return 14 <= digits <= 19 and not re.search(r"[^0-9 .-]", piece) and _luhn(_digits(piece))
    return 10 <= digits <= 15 and not re.search(r"[^0-9 ()./+-]", piece)


def whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """A tagged address up to where its name begins and its domain ends, which
    may lie outside the tagged windows."""
    while start and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
        start -= 1
    return start, _REST_OF_DOMAIN.match(text, end).end()


def added_spans(text: str, base: list[Span], starts: list[int], tags: np.ndarray) -> list[Span]:
    """Plausible tagged spans that touch no span of the patterns."""
    added = []
    for start, end, kind in reconciled(len(text), starts, tags):
        if kind == "email" and "@" in text[start:end]:
            start, end = whole_address(text, start, end)
        piece = text[start:end]
        start, end = start + len(piece) - len(piece.lstrip(" .,;:")), end - len(piece) + len(piece.rstrip(" .,;:"))
        if start < end and plausible(kind, text[start:end]) and not any(s < end and start < e for s, e, _ in base):
            added.append((start, end, kind))
    return added


def _scanned(tagger: Tagger) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = pattern_spans(text)
                starts = window_starts(text)
                more: list[Span] = []
                if starts:
                    x = np.full((len(starts), WINDOW), PAD, np.uint8)
                    for i, start in enumerate(starts):
                        piece = symbols(text[start:start + WINDOW])
                        x[i, :len(piece)] = piece
                    more = added_spans(text, base, starts, decode(tagger, x))
                both = [(s, True) for s in base] + [(s, False) for s in more]
                spans.append([{"kind": kind, "start": start, "end": end, "by_pattern": own}
                              for (start, end, kind), own in sorted(both, key=lambda b: (b[0][0], KINDS.index(b[0][2])))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, fields)], ["doc_id", "spans"])
    return scanned


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of kind, start
    and end (code points, end exclusive) and whether a pattern found it, by
    start and then kind.  Null and empty texts have no spans; columns other
    than ``doc_id`` and ``text`` are not read."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned(tagger or default_tagger()),
        f"doc_id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

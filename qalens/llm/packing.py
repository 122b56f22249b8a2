"""Packing of tokenized documents into training windows by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from qalens.llm.common import map_texts, text_slices
from qalens.llm.tokenizing import word_encoder

WINDOW = 4096
END_OF_DOCUMENT = 2
BLOCK_TOKENS = 4 << 20
#: A window may stay open for at most one part in this many.
SLACK = 256
PIECE = ("start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
         "ids binary")


class OpenWindows:
    """Windows with room left, found by the least room that is enough.

    A segment tree over the possible rooms 0 to ``window`` counts the open
    windows below each node.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def add(self, room: int, name: int) -> None:
        self.by_room.setdefault(room, []).append(name)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the tightest window with ``size`` free: its room and name."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.by_room[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: Iterable[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """Window number and offset of each piece; no piece may exceed the window."""
    sizes = list(sizes)
    placed = [(0, 0)] * len(sizes)
    windows, used = OpenWindows(window), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, name = windows.take(sizes[i]) or (window, used)
        used += name == used
        placed[i] = (name, window - room)
        if room > sizes[i]:
            windows.add(room - sizes[i], name)
    return placed


def refilled(pieces: list[tuple[int, int, int]], window: int, sequence: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Lay pieces end to end, cut them at full windows, and cut the end into lengths that are powers of two.

    Neither kind of sequence needs padding. ``pieces`` are document, start and
    length; the result has the number of the sequence and the offset in it before these.
    """
    left = sum(length for _, _, length in pieces)
    room = offset = 0
    for doc, start, length in pieces:
        while length:
            if not room:
                room, offset, sequence = min(window, 1 << left.bit_length() - 1), 0, sequence + 1
            part = min(room, length)
            yield sequence - 1, offset, doc, start, part
            start, length, room, offset, left = start + part, length - part, room - part, offset + part, left - part


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW,
         end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document, cut into pieces and placed in windows.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    that sequence, and ``ids`` as little-endian 32-bit numbers. A document
    is its tokens and ``end_id``; a null text is only the latter. Documents
    longer than a window are first cut into full ones, and what remains of
    each is packed with its neighbours in the same input split, so that
    texts are never shuffled. Memory holds one block of documents at a time.
    What best fit leaves in windows with much room is laid end to end and cut
    to fill them; the last tokens of a block form sequences whose lengths are
    powers of two, which need no padding. A repeated task gives the
    same sequences. Repeated rows are packed each time, and other columns
    are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = word_encoder(tokenizer), TaskContext.get().partitionId() << 40
        names, raw, waiting = [], [], 0
        for part in text_slices(batches):
            starts, ids = encoder.encode(part.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4").tobytes()
            ends = 4 * (starts + np.arange(len(starts)))
            names.append(part.column("doc_id"))
            raw.extend(ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist()))
            waiting += len(ids) // 4
            if waiting >= BLOCK_TOKENS:
                yield from _placed(pa.concat_arrays(names), raw, window, sequence)
                sequence += waiting  # more than the windows just used
                names, raw, waiting = [], [], 0
        if raw:
            yield from _placed(pa.concat_arrays(names), raw, window, sequence)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), each, f"doc_id {kind}, {PIECE}")


def _placed(names: pa.Array, raw: list[bytes], window: int, sequence: int) -> Iterator[pa.RecordBatch]:
    """The pieces of a block of documents, those of one sequence together."""
    pieces, rest = [], []
    for i, ids in enumerate(raw):
        tokens = len(ids) // 4
        full = tokens - tokens % window
        for start in range(0, full, window):
            pieces.append((sequence, 0, i, start, window))
            sequence += 1
        if tokens > full:
            rest.append((i, full, tokens - full))
    placed = best_fit([r[2] for r in rest], window)
    filled: dict[int, int] = {}
    for (name, _), (_, _, length) in zip(placed, rest):
        filled[name] = filled.get(name, 0) + length
    loose = {name for name, length in filled.items() if window - length > window // SLACK}
    pieces.extend((sequence + name, offset, *piece)
                  for piece, (name, offset) in zip(rest, placed) if name not in loose)
    pieces.extend(refilled([piece for piece, (name, _) in zip(rest, placed) if name in loose], window,
                           sequence + len(filled)))
    pieces.sort()
    for at in range(0, len(pieces), 4096):
        number, offset, doc, start, length = map(np.array, zip(*pieces[at:at + 4096]))
        ids = [raw[i][4 * s:4 * (s + n)] for i, s, n in zip(doc, start, length)]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(doc)), pa.array(start), pa.array(length),
             pa.array([len(raw[i]) // 4 for i in doc]), pa.array(number), pa.array(offset),
             pa.array(ids, pa.binary())],
            names=["doc_id", *(c.split()[0] for c in PIECE.split(", "))])

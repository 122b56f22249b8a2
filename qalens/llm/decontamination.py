"""Documents that hold the items of a benchmark, found by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from heapq import heapify, heappop, heappush
from itertools import groupby
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.common import map_texts, open_store, split_words, staged, text_slices, work_folder

LEAST_MATCH = 4
COVERAGE = 0.6
BLOCK_BYTES = 32 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
MODULUS = (1 << 61) - 1
FACTOR = 1_000_003


def normal_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Lower-case words without the signs around them, as numbers into a list.

    Returns the text that each word belongs to, the distinct words and the
    number of each word in them. Words of signs only are left out.
    """
    starts, words = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=punctuation).dictionary_encode()
    numbers = plain.indices.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    blank = pc.index(plain.dictionary, "").as_py()
    if blank >= 0:
        owner, numbers = owner[numbers != blank], numbers[numbers != blank]
    return owner, plain.dictionary, numbers


def window_hashes(owner: np.ndarray, numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` known words (0 or more) of one text begin, and their hashes."""
    n = len(numbers) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    known = np.concatenate([[0], np.cumsum(numbers >= 0)])
    at = np.flatnonzero((known[size:] - known[:-size] == size) & (owner[size - 1:] == owner[:n]))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        hashes = hashes * BASE + numbers[at + i].astype(np.uint64) + np.uint64(1)
    return at, hashes


class ItemIndex:
    """The words of benchmark items and the places of all their short runs."""

    def __init__(self, items: pa.Table, least: int):
        self.ids = items["item_id"].combine_chunks()
        owner, self.words, numbers = normal_words(items["text"].combine_chunks())
        ends = np.searchsorted(owner, np.arange(len(self.ids) + 1))
        self.items = [numbers[a:b].tolist() for a, b in zip(ends, ends[1:])]
        self.sizes = np.diff(ends)
        at, hashes = window_hashes(owner, numbers, least)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at, self.owner = hashes[order], at[order], owner[at[order]]


@lru_cache(maxsize=1)
def item_index(folder: str, block: int, least: int) -> ItemIndex:
    """The index of one block of items, built once per Python worker."""
    store, path = open_store(f"{folder}/block={block}")
    return ItemIndex(ds.dataset(path, filesystem=store, format="parquet").to_table(), least)


def _free_runs(words: list[int], used: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Place and running Karp-Rabin hash of every run of ``size`` unmarked words."""
    leaving, value, length = pow(FACTOR, size, MODULUS), 0, 0
    for i, word in enumerate(words):
        if used[i]:
            value = length = 0
            continue
        value, length = (value * FACTOR + word + 1) % MODULUS, length + 1
        if length > size:
            value = (value - (words[i - size] + 1) * leaving) % MODULUS
        if length >= size:
            yield i - size + 1, value


def _free_matches(text: list[int], item: list[int], used_text: list[bool], used_item: list[bool],
                  size: int) -> Iterator[tuple[int, int, int]]:
    """Negative length and places of all matches of ``size`` or more unmarked words, each at its full extent."""
    places = defaultdict(list)
    for j, value in _free_runs(item, used_item, size):
        places[value].append(j)

    def same(i: int, j: int) -> bool:
        return text[i] == item[j] and not used_text[i] and not used_item[j]

    for i, value in _free_runs(text, used_text, size) if places else ():
        for j in places.get(value, ()):
            if i and j and same(i - 1, j - 1):
                continue  # part of a match that began before
            n = 0
            while i + n < len(text) and j + n < len(item) and same(i + n, j + n):
                n += 1
            if n >= size:
                yield -n, i, j


def tile(text: list[int], item: list[int], least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: place in the text, place in the item and length of each tile.

    The longest match whose words are unmarked becomes a tile, until none of
    ``least`` words is left. Matches are searched by running hashes of a
    length that falls from the whole item to ``least``; of a match that a
    tile has cut, the free parts stay in the search. Negative words match none.
    """
    used_text, used_item, tiles = [w < 0 for w in text], [w < 0 for w in item], []
    size = max(least, min(len(text), len(item)))
    while True:
        matches = list(_free_matches(text, item, used_text, used_item, size))
        heapify(matches)
        while matches:
            n, i, j = heappop(matches)
            free = [not used_text[i + k] and not used_item[j + k] for k in range(-n)]
            if all(free):
                used_text[i:i - n] = used_item[j:j - n] = free
                tiles.append((i, j, -n))
                continue
            for is_free, part in groupby(range(-n), free.__getitem__):
                part = list(part)
                if is_free and len(part) >= size:
                    heappush(matches, (-len(part), i + part[0], j + part[0]))
        if size == least:
            return tiles
        size = max(least, size // 2)


def _found(part: pa.RecordBatch, index: ItemIndex, least: int, coverage: float) -> list[tuple]:
    """Text number, item number, share covered and tiles of all pairs above ``coverage``."""
    owner, words, numbers = normal_words(part.column("text"))
    known = pc.fill_null(pc.index_in(words, value_set=index.words), -1).to_numpy(zero_copy_only=False)
    numbers = known[numbers]
    at, hashes = window_hashes(owner, numbers, least)
    low, high = (np.searchsorted(index.hashes, hashes, side=s) for s in ("left", "right"))
    times = high - low
    at, low, times = at[times > 0], low[times > 0], times[times > 0]
    if not len(at):
        return []
    seeds = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    pairs = np.unique(np.stack([np.repeat(owner[at], times), index.owner[seeds], index.at[seeds]]), axis=1)
    pairs, shared = np.unique(pairs[:2], axis=1, return_counts=True)
    # Each shared run covers at most ``least`` words of the item.
    enough = shared * least >= coverage * index.sizes[pairs[1]]
    found = []
    for text, item in pairs[:, enough].T.tolist():
        near = at[slice(*np.searchsorted(owner[at], [text, text + 1]))]
        inside = np.unique(near[:, None] + np.arange(least))
        # Runs that the item does not share cannot hold a tile; a gap parts the others.
        parts = np.split(numbers[inside], np.flatnonzero(np.diff(inside) > 1) + 1)
        tiles = tile([w for p in parts for w in (*p.tolist(), -1)], index.items[item], least)
        share = sum(n for _, _, n in tiles) / len(index.items[item])
        if share >= coverage:
            found.append((text, item, share, len(tiles)))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH,
                 coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles`` of documents that hold items.

    Words are compared in lower case and without the signs around them. A
    pair is returned if tiles of at least ``least`` words, in any order,
    cover the given share of the item. Items with fewer words are never
    found, nor are null texts; repeated rows are each compared. The items
    are stored in blocks of bounded size, and every document is compared
    with each block, so neither side has to fit into memory.
    """
    items = staged(benchmark.select("item_id", "text").where("text IS NOT NULL"), "items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, folder = 1 + size // BLOCK_BYTES, work_folder(docs.sparkSession, "item-blocks")
    items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks))) \
        .repartition(blocks, "block").write.partitionBy("block").parquet(folder)
    kinds = [x.schema[c].dataType.simpleString() for x, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles int"
    used = [r["block"] for r in docs.sparkSession.read.parquet(folder).select("block").distinct().collect()] \
        if size else []

    def compare(block: int) -> DataFrame:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                index = item_index(folder, block, least)
                if found := _found(part, index, least, coverage):
                    text, item, share, tiles = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), index.ids.take(pa.array(item)),
                         pa.array(share), pa.array(tiles, pa.int32())],
                        names=["doc_id", "item_id", "coverage", "tiles"])
        return map_texts(docs.select("doc_id", "text"), each, schema)

    if not used:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, map(compare, used))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH,
                      coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = staged(contaminated(docs, benchmark, least, coverage).select("doc_id").distinct(), "found")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)

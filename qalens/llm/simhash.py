"""Near-duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.common import map_texts, staged, text_slices
from qalens.llm.components import connected_components

BITS = 64
GROUP_ROWS = 1 << 17


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    A to Z are lower-cased and words are what stands between ASCII white
    space. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = 2 * ones.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), each, f"doc_id {kind}, bits bigint")


def variant_masks(max_distance: int) -> list[int]:
    """Bits that two fingerprints must share under at least one mask.

    The fingerprint is cut into so few segments that one of them differs by
    at most one bit; each mask is a segment without one of its bits.
    """
    segments = max(2, (max_distance + 2) // 2)
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [_signed(sum(1 << j for j in range(low, high) if j != bit))
            for low, high in zip(edges, edges[1:]) for bit in range(low, high)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def link_fingerprints(distinct: DataFrame, max_distance: int = 3,
                      group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``bits`` up to ``max_distance`` apart.

    Fingerprints that agree under a mask meet in one group, are compared in
    full there, and leave one link each to the smallest of those they reach
    inside the group: never all pairs. A group of more than ``group_rows``
    is not held in memory. Its rows go round again under finer masks: of
    ``max_distance + 1`` pieces of the bits still free, one must be equal.
    """
    masks = F.array(*(F.lit(m) for m in variant_masks(max_distance)))
    rows = distinct.select(F.explode(masks).alias("mask"), "bits")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, a, b in _groups(batches, max_distance, group_rows):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (mask, a, b)],
                                             names=["mask", "a", "b"])

    found = None
    while True:
        shared = F.col("mask").bitwiseAND(F.col("bits"))
        met = staged(rows.repartition("mask", shared).sortWithinPartitions("mask", shared)
                     .mapInArrow(each, "mask bigint, a bigint, b bigint"), "variants")
        links = met.where("mask = 0").select("a", "b")
        found = links if found is None else found.union(links)
        rows = met.where("mask != 0").select("mask", F.col("a").alias("bits"))
        if rows.isEmpty():
            return found


def _groups(batches, max_distance, group_rows):
    """Links of each group of a sorted partition (mask 0), or rows to regroup."""
    mask, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
    passing = None  # the group that has outgrown the limit and is handed on
    for batch in batches:
        mask = np.concatenate([mask, batch.column("mask").to_numpy()])
        bits = np.concatenate([bits, batch.column("bits").to_numpy()])
        shared = mask & bits
        if passing is not None:
            more = (mask == passing[0]) & (shared == passing[1])
            yield _finer(mask[more], bits[more], max_distance)
            mask, bits, shared = mask[~more], bits[~more], shared[~more]
            if not len(mask):
                continue
            passing = None
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])]) \
            if len(mask) else np.zeros(1, np.int64)
        last = starts[-1]
        yield _linked(bits[:last], starts, max_distance)
        mask, bits = mask[last:], bits[last:]
        if len(bits) > group_rows:
            passing = (mask[0], mask[0] & bits[0])
            yield _finer(mask, bits, max_distance)
            mask, bits = mask[:0], bits[:0]
    yield _linked(bits, np.array([0, len(bits)]), max_distance)


def _finer(mask, bits, max_distance):
    if not len(mask):
        return mask, bits, bits
    free = [i for i in range(BITS) if not int(mask[0]) >> i & 1]
    n = max_distance + 1
    pieces = [_signed(sum(1 << i for i in free[len(free) * k // n:len(free) * (k + 1) // n]))
              for k in range(n)]
    finer = np.concatenate([mask | np.int64(p) for p in pieces])
    return finer, np.tile(bits, n), np.tile(bits, n)


def _linked(bits, starts, max_distance):
    """Star links of all groups; ``starts`` ends with the end of ``bits``."""
    sizes = np.diff(starts)
    first = starts[:-1][sizes == 2]
    a, b = bits[first], bits[first + 1]
    near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    found = [(np.maximum(a, b)[near], np.minimum(a, b)[near])]
    for i in np.flatnonzero(sizes > 2):
        found.extend(_reach(bits[starts[i]:starts[i + 1]], max_distance))
    a, b = (np.concatenate(x) for x in zip(*found))
    return np.zeros(len(a), np.int64), a, b


def _reach(left, max_distance):
    """Walk a group outwards from each unseen member, linking all it reaches."""
    while len(left):
        seen, front, left = [left[:1]], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for x in front[:64]:
                near |= np.bitwise_count((left ^ x).view(np.uint64)) <= max_distance
            new, left = left[near], left[~near]
            seen.append(new)
            front = np.concatenate([front[64:], new])
        members = np.concatenate(seen)
        low = members.min()
        yield members[members != low], np.full(len(members) - 1, low)


def near_duplicates(docs: DataFrame, shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row of ``docs``.

    Fingerprints at most ``max_distance`` bits apart are linked, and a
    component is all that links reach; its id is its smallest ``doc_id``.
    Texts without words share fingerprint 0. Rows that repeat a ``doc_id``
    are all returned; a null ``doc_id`` keeps its row and counts only where
    its component has no other. Other columns are ignored, and an empty
    table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(link_fingerprints(first, max_distance))
    rooted = (first.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
              .withColumn("root", F.coalesce("root", "bits")))
    members = staged(rooted, "rooted")
    lowest = staged(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "lowest")
    named = staged(members.join(lowest, "root").select("bits", "component_id"), "components")
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate component.

    The smallest ``doc_id`` stays; of rows that repeat it, one stays. Rows
    without a ``doc_id`` cannot be told apart and all stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    kept = staged(found.select(F.col("component_id").alias("doc_id")).distinct(), "kept")
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.union(docs.where("doc_id IS NULL"))

"""Ranked lexical search: the best documents for each query, read only as deep as needed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from qalens.llm.common import map_texts, split_words, staged, text_slices

SHARD_BYTES = 4 << 20
QUERY_BLOCK = 5000
FIRST_DEPTH = 64

SHARD = ("doc_ids array<{id}>, lengths array<bigint>, terms array<string>, ends array<bigint>, "
         "docs array<int>, counts array<int>")

#: A to Z become small, letters, digits and all beyond ASCII stay, the rest is a space.
_FOLDED = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                for b in range(256))


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where the terms of each text begin (and the last end), and all terms in order."""
    texts = texts.cast(pa.string())
    valid, offsets, data = texts.buffers()
    data = pa.py_buffer(bytes(data or b"").translate(_FOLDED))
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), [valid, offsets, data], offset=texts.offset))


def build_shards(docs: DataFrame, terms: list[str]) -> DataFrame:
    """An inverted index of ``docs`` for the given terms, a row per shard.

    A shard covers some megabytes of text. ``lengths`` counts all terms of
    each document; ``docs`` and ``counts`` hold, term after term, the places of the
    documents with that term in ``doc_ids`` and its occurrences there. The
    i-th of ``terms`` ends before ``ends[i]``.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(pa.array(terms, pa.string()))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SHARD_BYTES):
            starts, words = split_terms(part.column("text"))
            coded = words.dictionary_encode()
            number = pc.index_in(coded.dictionary, wanted.value).fill_null(-1).to_numpy()
            owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            term = number[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
            pairs, counts = np.unique(term[term >= 0].astype(np.int64) * len(starts) + owner[term >= 0],
                                      return_counts=True)
            used, ends = np.unique(pairs // len(starts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in (
                    (part.column("doc_id"), pa.list_(part.column("doc_id").type)),
                    (np.diff(starts), pa.list_(pa.int64())),
                    (wanted.value.take(pa.array(used, pa.int64())), pa.list_(pa.string())),
                    (np.cumsum(ends), pa.list_(pa.int64())),
                    (pairs % len(starts), pa.list_(pa.int32())),
                    (counts, pa.list_(pa.int32())))],
                names=["doc_ids", "lengths", "terms", "ends", "docs", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), each, SHARD.format(id=kind))


class ImpactList:
    """The documents with a term, by document and by falling impact."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        self.docs = docs
        self.impacts = impacts
        self.order = np.argsort(-impacts, kind="stable")
        self.place = np.empty(len(docs), np.int64)
        self.place[self.order] = np.arange(len(docs))

    def direct(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impacts of documents, 0 without the term, and their places in the order of impact."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        held = self.docs[at] == docs
        return np.where(held, self.impacts[at], 0), self.place[at[held]]


def best_positions(lists: list[ImpactList], k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` with the highest sums of impacts, and these sums.

    All lists are read from their highest impact on. Each document met is
    looked up in every list at once, which also marks its place there as
    seen. The best position of a list is the end of the places seen without
    a gap, mostly beyond the last one read. No document still unseen can
    exceed the sum of the impacts at these positions, so reading stops once
    that sum is strictly below the k-th best score, or below ``least``.
    """
    seen = [np.zeros(len(x.docs) + 1, bool) for x in lists]
    best = [0] * len(lists)
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth = 0
    while True:
        step = max(FIRST_DEPTH, depth)
        new = np.unique(np.concatenate([x.docs[x.order[depth:depth + step]] for x in lists]))
        new = new[~np.isin(new, docs, assume_unique=True)]
        depth += step
        sums = np.zeros(len(new), np.int64)
        for found, x in zip(seen, lists):
            impacts, places = x.direct(new)
            sums += impacts
            found[places] = True
        docs, scores = np.concatenate([docs, new]), np.concatenate([scores, sums])
        limit = 0
        for i, (found, x) in enumerate(zip(seen, lists)):
            best[i] += int(np.argmin(found[best[i]:]))
            limit += int(x.impacts[x.order[best[i] - 1]]) if best[i] < len(x.docs) else 0
        kth = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
        if limit < max(kth, least) or not limit:
            return docs, scores


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` for each row of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: highest score first, equal
    scores by ``doc_id``, only scores above 0. Each row of either side counts
    on its own, also where an id repeats or is null. A null text has no terms;
    other columns are ignored, and no queries or documents give no rows.

    Terms are runs of letters, digits and characters beyond ASCII. Their
    weights follow from all documents, so a first pass counts them while it
    builds shards of an inverted index. Each task then searches its shards
    and hands on ``k`` rows per query at most. Queries go in blocks of
    ``QUERY_BLOCK``, the only rows that the driver holds.
    """
    numbered = staged(queries.select("item_id", "text").repartition(1).select(
        F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    results = None
    for first in range(0, max(1, numbered.count()), QUERY_BLOCK):
        block = numbered.where(F.col("query").between(first, first + QUERY_BLOCK - 1))
        found = _search_block(docs, block.select("query", "text").collect(), k)
        results = found if results is None else results.union(found)
    return results.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    starts, words = split_terms(pa.array([q["text"] for q in queries], pa.string()))
    words = words.to_pylist()
    asked = {q["query"]: sorted(set(words[a:b])) for q, a, b in zip(queries, starts, starts[1:])}
    shards = staged(build_shards(docs, sorted(set(words))), "shards")
    sizes = shards.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_docs, n_terms = sizes[0], sizes[1] or 0
    holding = F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), (F.get("ends", i) - F.coalesce(F.get("ends", i - 1), F.lit(0))).alias("n")))
    frequency = shards.select(F.explode(holding).alias("x")).groupBy("x.term").agg(F.sum("x.n").alias("n"))
    weights = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in frequency.collect()}
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    id_type = docs.schema["doc_id"].dataType
    kind = to_arrow_type(id_type)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = {query: (pa.nulls(0, kind), np.zeros(0, np.int64)) for query in asked}
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: column[i].values for name, column in zip(batch.schema.names, batch.columns)}
                lists = _impact_lists(shard, weights, n_docs, n_terms)
                for query, terms in asked.items():
                    if held := [lists[t] for t in terms if t in lists]:
                        ids, scores = best[query]
                        least = int(scores[-1]) if len(scores) == k else 0
                        found, sums = best_positions(held, k, least)
                        useful = (sums > 0) & (sums >= least)
                        best[query] = _first(pa.concat_arrays([ids, shard["doc_ids"].take(pa.array(found[useful]))]),
                                             np.concatenate([scores, sums[useful]]), k)
        for query, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), ids, pa.array(scores)],
                                             names=["query", "doc_id", "score"])

    found = map_texts(shards, each, f"query bigint, doc_id {id_type.simpleString()}, score bigint")
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k)


def _impact_lists(shard: dict[str, pa.Array], weights: dict[str, int], n_docs: int, n_terms: int) -> dict[str, ImpactList]:
    """The impact list of each term of a shard that has a weight."""
    lengths = np.array([10 + 90 * n * n_docs // max(n_terms, 1) for n in shard["lengths"].to_pylist()], np.int64)
    docs, counts = shard["docs"].to_numpy(), shard["counts"].to_numpy().astype(np.int64)
    parts = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[docs])
    ends = [0, *shard["ends"].to_pylist()]
    return {term: ImpactList(docs[a:b], weights[term] * parts[a:b])
            for term, a, b in zip(shard["terms"].to_pylist(), ends, ends[1:]) if weights[term]}


def _first(ids: pa.Array, scores: np.ndarray, k: int) -> tuple[pa.Array, np.ndarray]:
    """The ``k`` highest scores, equal ones by id."""
    rows = pa.table({"id": ids, "score": scores})
    order = pc.sort_indices(rows, sort_keys=[("score", "descending"), ("id", "ascending")])[:k]
    return ids.take(order), scores[order.to_numpy()]

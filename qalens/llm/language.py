"""Language identification with hyperdimensional profiles of letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.common import map_texts, text_slices

DIMENSIONS = 1024
UNKNOWN = "und"
BLOCK_GRAMS = 1024
SLICE_TEXTS, SLICE_BYTES = 256, 1 << 20
RANKED_GRAMS = 1 << 21

#: The lengths in characters at which labelled texts are scored, to show how
#: scores follow length, and the decimals of a score that are told apart.
LENGTHS = [1 << k for k in range(3, 13)]
SCORE_DECIMALS = 4
#: A text may score this share of what all but a twentieth of the labelled
#: texts of its length reach, as its subject can be new to the profiles.
NEAR = 0.4


@lru_cache(maxsize=1 << 12)
def letter_vector(letter: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Random signs that belong to a letter, the same on every machine."""
    return np.random.default_rng(letter).integers(0, 2, dimensions).astype(np.float32) * 2 - 1


def gram_vectors(grams: np.ndarray, letters: list[int]) -> np.ndarray:
    """A trigram binds its letters' vectors, each permuted by its place."""
    table = np.stack([letter_vector(x) for x in letters])
    n = len(letters)
    return (np.roll(table, 2, axis=1)[grams // (n * n)]
            * np.roll(table, 1, axis=1)[grams // n % n] * table[grams % n])


def bundles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One vector per text, the sum of the vectors of all its trigrams, and its number of letters.

    Letters are lower-cased and all else counts as one gap. Trigrams centre
    on a letter, so none spans two words. A text without letters is zero.
    A vector takes 4 KB, so callers pass at most ``SLICE_TEXTS`` texts at once.
    """
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    joined = [f" {(t or '').lower()} " for t in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), "<u4")
    used = np.flatnonzero(np.bincount(points))
    letters = [32, *(int(p) for p in used if chr(p).isalpha())]
    n = len(letters)
    number = np.zeros(used[-1] + 1 if len(used) else 1, np.int32 if n ** 3 < 1 << 31 else np.int64)
    number[letters[1:]] = np.arange(1, len(letters))
    signs = number[points]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in joined])
    del joined, points
    centre = np.flatnonzero(signs[1:-1]) + 1
    grams = (signs[centre - 1] * n + signs[centre]) * n + signs[centre + 1]
    kinds, column = np.unique(grams, return_inverse=True) if n ** 3 > RANKED_GRAMS else _ranked(grams, n ** 3)
    owner = owner[centre]
    for low in range(0, len(kinds), BLOCK_GRAMS):
        vectors = gram_vectors(kinds[low:low + BLOCK_GRAMS], letters)
        at, here = column - low, owner
        if len(kinds) > BLOCK_GRAMS:
            inside = (at >= 0) & (at < len(vectors))
            at, here = at[inside], here[inside]
        counts = np.bincount(here * len(vectors) + at, minlength=len(texts) * len(vectors))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ vectors
    return out, np.bincount(owner, minlength=len(texts))


def _ranked(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and the place of each value among them, without sorting."""
    present = np.zeros(size, bool)
    present[values] = True
    kinds = np.flatnonzero(present)
    place = np.zeros(size, np.int32)
    place[kinds] = np.arange(len(kinds), dtype=np.int32)
    return kinds, place[values]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def learn_profiles(labelled: DataFrame) -> dict[str, list[float]]:
    """A prototype per language: the bundle of its texts, each with equal weight.

    ``labelled`` has ``text`` and ``lang``; null languages are left out. The
    result has one vector per language.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches, limit=SLICE_BYTES, rows=SLICE_TEXTS):
            langs = np.array(part.column("lang").to_pylist(), object)
            vectors = _unit(bundles(part.column("text").to_pylist())[0])
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
                names=["lang", "place", "value"])

    summed = (map_texts(labelled.where("lang IS NOT NULL").select("text", "lang"), each, "lang string, place int, value double")
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")))
    return {r["lang"]: [x["value"] for x in r["v"]] for r in summed.collect()}


def _prototypes(profiles: dict[str, list[float]]) -> np.ndarray:
    return _unit(np.array([profiles[x] for x in sorted(profiles)], np.float32).reshape(-1, DIMENSIONS))


def learn_limits(labelled: DataFrame, profiles: dict[str, list[float]]) -> list[tuple[float, float]]:
    """The lowest score of a text in a known language, by the binary logarithm of its letters.

    Short texts score low in their own language too, so all labelled texts are
    scored at several lengths. The result is sorted and has a few entries; it
    is empty without profiles or labelled texts.
    """
    if not profiles:
        return []
    prototypes = _prototypes(profiles)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES, rows=SLICE_TEXTS):
            texts = [t for t in part.column("text").to_pylist() if t]
            for length in LENGTHS:
                vectors, letters = bundles([t[:length] for t in texts])
                scores = (_unit(vectors) @ prototypes.T).max(axis=1)[letters > 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.rint(np.log2(letters[letters > 0]))),
                     pa.array(scores.astype(np.float64).round(SCORE_DECIMALS))],
                    names=["size", "score"])

    cut = labelled.where("lang IS NOT NULL").select(F.substring("text", 1, LENGTHS[-1]).alias("text"))
    found = map_texts(cut, each, "size double, score double").groupBy("size", "score").count()
    lowest = found.groupBy("size").agg(F.percentile("score", F.lit(0.05), F.col("count")).alias("score")).collect()
    return sorted((r["size"], NEAR * r["score"]) for r in lowest)


def _identified(docs: DataFrame, profiles: dict[str, list[float]], keep: list[str],
                limits: list[tuple[float, float]]) -> DataFrame:
    """The result of ``identify`` and ``near``: whether the score reaches the limit for the text's length."""
    langs = sorted(profiles)
    prototypes = _prototypes(profiles)
    sizes, lowest = zip(*(limits or [(0.0, 0.0)]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES, rows=SLICE_TEXTS):
            vectors, letters = bundles(part.column("text").to_pylist())
            vectors = _unit(vectors)
            cosines = vectors @ prototypes.T if langs else np.zeros((len(vectors), 1))
            best, top = cosines.argmax(axis=1), cosines.max(axis=1)
            known = vectors.any(axis=1) & bool(langs)
            limit = np.interp(np.log2(np.maximum(letters, 1)), sizes, lowest)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"),
                 pa.array([langs[i] if k else UNKNOWN for i, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, top, 0).clip(0, 1).astype(np.float64)),
                 pa.array(known & (top > 0) & (top >= limit))],
                names=["doc", "lang_pred", "score", "near"])

    kept = docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"), "text")
    kind = kept.schema["doc"].dataType.simpleString()
    return map_texts(kept, each, f"doc {kind}, lang_pred string, score double, near boolean")


def identify(docs: DataFrame, profiles: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """The columns ``keep`` as ``doc``, with ``lang_pred`` and ``score``.

    The prediction is the profile with the highest cosine, the first by name
    on a tie; the score is that cosine, or 0 where it is negative. A text that
    is null or has no letter is ``und`` with score 0, as is every text when
    there are no profiles. Only ``text`` is looked at.
    """
    return _identified(docs, profiles, keep, []).drop("near")


def keep_known(docs: DataFrame, profiles: dict[str, list[float]], labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` without texts that have no letter or are too unlike all of the profiles.

    What is too unlike follows from the scores of ``labelled`` texts, by
    default those of ``docs`` that have a language.
    """
    limits = learn_limits(docs if labelled is None else labelled, profiles)
    return _identified(docs, profiles, docs.columns, limits).where("near").select("doc.*")

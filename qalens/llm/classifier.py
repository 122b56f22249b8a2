"""Text quality learnt without labels: voting rules teach a hashed linear scorer."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.common import map_texts, split_words, staged, text_slices

TRAINING_ROWS = 20_000
FEATURES = 1 << 8
ROUNDS = 100
REPEATED = "="

#: Labellers look at the share of words whose shape matches. They vote for a
#: text above the first share, against it where the second is reached, and
#: abstain otherwise; None means that they never vote that way.
LABELLERS = {
    "symbols": (r".*[#*$%&<>]", None, 0.2),
    "columns": (r"[|]+$", None, 0.2),
    "capitals": (r"\W*AA", None, 0.3),
    "repeats": (r"=$", None, 0.3),
    "ordinary": (r"A?a?[.,;:?!]?$", 0.9, 0.6),
}


def word_shapes(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The text of each word, all shapes, and the shape of each word.

    In a shape, ``a`` stands for small letters, ``A`` for one capital, ``AA``
    for several and ``9`` for digits. A word that the next one repeats has
    the shape ``=``.
    """
    starts, words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    coded = words.dictionary_encode()
    shapes = coded.dictionary
    for pattern, sign in ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}{2,}", "AA"), (r"\p{Lu}", "A"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    word = coded.indices.to_numpy(zero_copy_only=False)
    shape = shapes.indices.to_numpy(zero_copy_only=False)[word].astype(np.int64)
    again = np.flatnonzero((word[1:] == word[:-1]) & (owner[1:] == owner[:-1]))
    shape[again] = len(shapes.dictionary)
    return owner, [*shapes.dictionary.to_pylist(), REPEATED], shape


def votes(owner: np.ndarray, shapes: list[str], shape: np.ndarray, texts: int) -> list[str]:
    """A letter per labeller for each text: g for good, b for bad and - where it abstains."""
    words = np.maximum(np.bincount(owner, minlength=texts), 1)
    cast = []
    for pattern, good, bad in LABELLERS.values():
        match = np.array([re.match(pattern, s) is not None for s in shapes])
        share = np.bincount(owner, match[shape], minlength=texts) / words
        against = share <= bad if good else share >= bad
        cast.append(np.where(against, "b", np.where(share >= good, "g", "-") if good else "-"))
    return ["".join(v) for v in zip(*cast)]


def label_patterns(counts: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """The probability that a text with each pattern of votes is good.

    Expectation-maximisation: the accuracy of a labeller is the share of its
    votes that agree with the current probabilities, and the accuracies
    weigh the votes for the next ones. Ten imagined votes, nine of them
    right, keep a labeller that rarely votes from extremes.
    """
    places = range(len(LABELLERS))
    accuracy, prior, good = [0.9] * len(LABELLERS), 0.5, {}
    for _ in range(rounds):
        for pattern in counts:
            odds = math.log(prior / (1 - prior))
            for i in places:
                odds += "b-g".index(pattern[i]) * math.log(accuracy[i] / (1 - accuracy[i])) \
                    - math.log(accuracy[i] / (1 - accuracy[i]))
            good[pattern] = 1 / (1 + math.exp(-odds))
        right = [sum(n * (good[p] if p[i] == "g" else 1 - good[p]) for p, n in counts.items() if p[i] != "-")
                 for i in places]
        cast = [sum(n for p, n in counts.items() if p[i] != "-") for i in places]
        accuracy = [(r + 9) / (n + 10) for r, n in zip(right, cast)]
        prior = (sum(n * good[p] for p, n in counts.items()) + 1) / (sum(counts.values()) + 2)
    return good


@dataclass
class Scorer:
    """Weights of the hashed shapes and what is added to their mean."""

    weights: np.ndarray
    intercept: float


def _places(shapes: list[str]) -> np.ndarray:
    return np.array([crc32(s.encode()) % FEATURES for s in shapes])


def _voted(docs: DataFrame, with_shares: bool) -> DataFrame:
    """``votes`` and, if asked for, ``shares`` of the hashed shapes of each text with words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            owner, shapes, shape = word_shapes(part.column("text"))
            words = np.bincount(owner, minlength=part.num_rows)
            filled = np.flatnonzero(words)
            columns = [pa.array(votes(owner, shapes, shape, part.num_rows), pa.string()).take(pa.array(filled))]
            if with_shares:
                cells = np.bincount(owner * FEATURES + _places(shapes)[shape], minlength=part.num_rows * FEATURES)
                shares = cells.reshape(-1, FEATURES)[filled] / words[filled, None]
                edges = np.arange(len(filled) + 1, dtype=np.int32) * FEATURES
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(shares.ravel())))
            yield pa.RecordBatch.from_arrays(columns, names=["votes", "shares"][:len(columns)])

    return map_texts(docs.select("text"), each, "votes string" + ", shares array<double>" * with_shares)


def fit_scorer(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> Scorer | None:
    """A linear scorer of hashed word shapes, taught by what the labellers agree on.

    Their accuracies come from the votes on all texts. The scorer is fitted
    on about ``training_rows`` texts, chosen by a hash of their id, each
    weighted by how sure its label is. Texts without words are left out;
    where all labels are the same there is nothing to learn and no scorer.
    """
    patterns = staged(_voted(docs, False).groupBy("votes").count(), "votes")
    counts = {r["votes"]: r["count"] for r in patterns.collect()}  # at most 3 to the number of labellers
    good = label_patterns(counts)
    if len({p >= 0.5 for p in good.values()}) < 2:
        return None
    share = min(1.0, training_rows / sum(counts.values()))
    labels = docs.sparkSession.createDataFrame(
        [(p, float(x >= 0.5), abs(2 * x - 1)) for p, x in good.items()], "votes string, label double, weight double")
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    taught = staged(_voted(chosen, True).join(labels, "votes"), "training")
    if taught.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=25).fit(
        taught.select(array_to_vector("shares").alias("features"), "label", "weight"))
    return Scorer(model.coefficients.toArray(), model.intercept)


def score(docs: DataFrame, scorer: Scorer | None, keep: list[str]) -> DataFrame:
    """``doc`` (the columns ``keep``), ``score`` from 0 to 1 and ``kept`` (at least 0.5).

    A null text or one without words scores 0; without a scorer all others
    score 1. Repeated rows score alike.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            owner, shapes, shape = word_shapes(part.column("text"))
            words = np.bincount(owner, minlength=part.num_rows)
            found = (words > 0).astype(float)
            if scorer:
                total = np.bincount(owner, scorer.weights[_places(shapes)][shape], minlength=part.num_rows)
                found /= 1 + np.exp(-(total / np.maximum(words, 1) + scorer.intercept).clip(-700, 700))
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(found), pa.array(found >= 0.5)],
                                             names=["doc", "score", "kept"])

    rows = docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"), docs["text"])
    kind = rows.schema["doc"].dataType.simpleString()
    return map_texts(rows, each, f"doc {kind}, score double, kept boolean")

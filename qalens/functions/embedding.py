"""Text embedders.

``hashed_embedding`` is the lexical stand-in used when no neural model is
available: every ASCII letter-and-digit token adds one to bucket
``int(md5(token)[:8], 16) mod 256`` and the counts are scaled to unit L2
norm (an all-zero vector stays zero). It runs in Arrow batches and gives the
same vector for the same text everywhere. ``token_counts`` is the same vector
before scaling, for searches that need exact ties.

A model-backed embedder is a ``TextEmbedder``: a name plus a function from a
pandas Series of texts to a list of float vectors, run through an iterator
pandas UDF so each Python worker loads the model once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_BUCKETS = 256
HASHED_EMBEDDER_ID = "hashed-md5-256"
TEXTS_AT_ONCE = 1024


@lru_cache(maxsize=1 << 17)
def _slot(token: str, buckets: int) -> int:
    return int(md5(token.encode()).hexdigest()[:8], 16) % buckets


def _vectors(texts: pa.Array, buckets: int, scaled: bool) -> pa.Array:
    """Counts of the tokens of lower-case ``texts`` by bucket; only distinct tokens are hashed."""
    found = pc.split_pattern_regex(texts, "[^a-z0-9]+")
    tokens = found.flatten().dictionary_encode()
    # What stands before the first token and after the last is empty and counts nowhere.
    slots = np.array([_slot(t, buckets) if t else -1 for t in tokens.dictionary.to_pylist()], int)
    slots = slots[tokens.indices.to_numpy()] if len(slots) else slots
    rows = np.repeat(np.arange(len(texts)), found.value_lengths().to_numpy())
    counts = np.bincount((rows * buckets + slots)[slots >= 0], minlength=len(texts) * buckets).reshape(-1, buckets)
    if scaled:
        lengths = np.sqrt((counts * counts).sum(1))
        counts = counts / np.where(lengths > 0, lengths, 1)[:, None]
    offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * buckets)
    return pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.float32).ravel()))


def count_tokens(texts: pa.Array, buckets: int, scaled: bool) -> pa.Array:
    """The vectors of lower-case ``texts``, worked out a few texts at a time to use little memory."""
    return pa.concat_arrays([_vectors(texts.slice(i, TEXTS_AT_ONCE), buckets, scaled)
                             for i in range(0, max(len(texts), 1), TEXTS_AT_ONCE)])


def _counted(text: Column, buckets: int, scaled: bool) -> Column:
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def run(texts: pa.Array) -> pa.Array:
        return count_tokens(texts, buckets, scaled)

    return run(F.lower(F.coalesce(text, F.lit(""))))


def token_counts(text: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Token counts of ``text`` by bucket, as whole numbers (ARRAY<FLOAT>)."""
    return _counted(text, buckets, scaled=False)


def hashed_embedding(text: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Unit-normalised token-count vector of ``text`` (ARRAY<FLOAT>)."""
    return _counted(text, buckets, scaled=True)


@dataclass(frozen=True)
class TextEmbedder:
    """A named embedder: built-in hashing, or a Python model run in batches."""

    embedder_id: str
    encode: Callable[[pd.Series], list] | None = None
    loader: Callable[[], Callable[[pd.Series], list]] | None = None

    def search_column(self, text: Column) -> Column:
        """The vector by which texts are compared; its length does not matter."""
        return token_counts(text) if self.encode is None and self.loader is None else self.column(text)

    def column(self, text: Column) -> Column:
        if self.encode is None and self.loader is None:
            return hashed_embedding(text)
        encode, loader = self.encode, self.loader

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            fn = loader() if loader is not None else encode
            for texts in batches:
                vectors = fn(texts.fillna(""))
                yield pd.Series([[float(x) for x in v] for v in vectors])

        return run(text)


HASHED = TextEmbedder(HASHED_EMBEDDER_ID)


def sentence_embedder(model_name: str = "all-MiniLM-L6-v2") -> TextEmbedder:
    """A sentence-transformers model, loaded once per Python worker.

    The package is imported lazily on the executors; where it is missing the
    job fails at its first batch with the import error.
    """
    def load():
        from sentence_transformers import SentenceTransformer  # imported on the executor
        model = SentenceTransformer(model_name)
        return lambda texts: model.encode(list(texts), convert_to_numpy=True)

    return TextEmbedder(model_name, loader=load)

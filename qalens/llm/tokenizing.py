"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from qalens.llm.common import split_words

CACHED_WORDS = 100_000
JOINED_WORDS = 64
BATCH_TEXTS = 256
WORD_END = "</w>"


class WordEncoder:
    """Encodes with a tokenizer that drops white space and marks word ends.

    No token of such a tokenizer spans two words, so the ids of a text are
    those of its words in order. Most words of a corpus repeat; their ids are
    kept, up to ``2 * CACHED_WORDS`` words, the least used going first.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(WORD_END)]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each text begin (and the last end), and all ids."""
        starts, words = split_words(texts)
        coded = words.dictionary_encode()
        pieces = pa.array(self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False)), pa.binary())
        _, ends, ids = pieces.take(coded.indices).buffers()
        if not len(words):
            return starts, np.zeros(0, "<u4")
        ends = np.frombuffer(ends, np.int32, len(words) + 1)
        return ends[starts] // 4, np.frombuffer(ids, "<u4", ends[-1] // 4)

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        parts = list(map(_parts, words))
        needed = dict.fromkeys(chain.from_iterable(parts))
        known, recent, older = {}, self.recent, self.older
        for part in needed:
            known[part] = recent.get(part) or older.get(part)
        known[""] = b""
        self._encode_new([p for p, ids in known.items() if ids is None], known)
        recent.update(known)
        if len(recent) > CACHED_WORDS:
            self.recent, self.older = {}, recent
        return [known[core] + known[tail] if tail else known[core] for core, tail in parts]

    def _encode_new(self, words: list[str], known: dict[str, bytes]) -> None:
        """Words of letters go in groups, cut where the tokens say a word ends."""
        plain = [w for w in words if w.isalpha()]
        groups = [plain[i:i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        rest = [w for w in words if not w.isalpha()]
        for group, found in zip(groups, self._batch([" ".join(g) for g in groups])):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(group):  # a letter that normalises to several signs
                rest.extend(group)
                continue
            raw, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
            known.update((w, raw[a:b]) for w, a, b in zip(group, ends, ends[1:]))
        for word, found in zip(rest, self._batch(rest)):
            known[word] = np.array(found.ids, "<u4").tobytes()

    def _batch(self, texts: list[str]) -> Iterator[Encoding]:
        """Encodings take far more memory than their ids, so a few are made at a time."""
        for at in range(0, len(texts), BATCH_TEXTS):
            yield from self.tokenizer.encode_batch_fast(texts[at:at + BATCH_TEXTS], add_special_tokens=False)


def _parts(word: str) -> tuple[str, str]:
    """A word and the signs that end it, where those form a token of their own."""
    core = word.rstrip(punctuation)
    if core.isascii():
        if core.isalpha():
            return core.lower(), word[len(core):]
    elif core != word and unicodedata.normalize("NFC", core).lower().isalpha():
        return core, word[len(core):]
    return word, ""


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, which later tasks of the worker reuse."""
    return WordEncoder(path)

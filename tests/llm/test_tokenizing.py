"""Ids by distinct words against the tokenizer run over each whole text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from qalens.llm.tokenizing import WordEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_as_whole_texts(small_dir):
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    rng = random.Random(3)
    signs = ["a", "B", "é", "é", "İ", "Σ", "ς", "1", "²", "'s", "'", ",", ".", "!", " ", "\n",
             " ", "\x1c", "\x85", "क़", "漢", "<|endoftext|>", "<|ENDOFTEXT|>", "🙂", "\t", "ll"]
    texts += ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(3000)]
    texts += [None, "", " ", "x" * 5000]
    plain = Tokenizer.from_file(TOKENIZER)
    expected = [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = WordEncoder(TOKENIZER)
    for _ in range(2):  # the second time from the kept words
        starts, ids = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected

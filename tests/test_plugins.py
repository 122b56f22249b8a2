"""Plug-ins with stand-ins: a page extractor over files and an embedding model."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from qalens.functions.embedding import TextEmbedder
from qalens.sources.pdf import extract_pages


def test_pages_of_binary_files(spark, scratch):
    for name, content in {"a.pdf": b"one|two", "b.pdf": b"broken", "c.txt": b"other"}.items():
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(content)

    def split_pages(path, content):
        if content == b"broken":
            raise ValueError("no pages")
        return [content.split(b"|")[0].decode(), ValueError("bad page")]

    found = {(os.path.basename(r.file_path), r.page_no): (r.text, r.extract_error)
             for r in extract_pages(spark, scratch, split_pages).collect()}
    assert found == {("a.pdf", 1): ("one", None), ("a.pdf", 2): (None, "ValueError: bad page"),
                     ("b.pdf", 1): (None, "ValueError: no pages")}


def test_model_embedder(spark):
    embedder = TextEmbedder("lengths", loader=lambda: lambda texts: [[len(t), 1] for t in texts])
    rows = spark.createDataFrame([("abc",), (None,)], "text string")
    assert [r[0] for r in rows.select(embedder.column(F.col("text"))).collect()] == [[3.0, 1.0], [0.0, 1.0]]

"""Token totals by source, language and tokenizer, kept up to date by signed changes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.common import map_texts, open_store, staged, text_slices
from qalens.llm.tokenizing import word_encoder

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: str, version: str, more: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (``version``) and ``tokens`` of whole texts.

    A null text has no tokens, repeated rows are each counted, an empty table
    gives no rows, and of other columns only those of ``more`` are kept.
    """
    kept = ["doc_id", *more]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in text_slices(batches):
            starts, _ = encoder.encode(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in (*kept, "source", "lang")),
                 pa.array([version] * part.num_rows), pa.array(np.diff(starts).astype(np.int64))],
                names=[*kept, *GROUP, "tokens"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    rows = docs.select(*kept, "text", *(F.col(c).cast("string").alias(c) for c in ("source", "lang")))
    return map_texts(rows, each, f"{kinds}, source string, lang string, tokenizer string, tokens bigint")


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Token counts as changes of the totals: what came counts up, what went counts down.

    A revised document stands in both tables, with its old counts in
    ``removed`` and its new ones in ``added``.
    """
    parts = [counts.select(*GROUP, F.lit(sign).cast("bigint").alias("documents"),
                           (sign * F.col("tokens")).alias("tokens"))
             for counts, sign in ((added, 1), (removed, -1)) if counts is not None]
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


class TokenTotals:
    """Additive totals in a shared folder, which one writer at a time keeps up.

    Every commit stores the totals after it, one small table, and names it in
    a numbered mark; the last mark counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.store, self.path = open_store(folder)
        self.store.create_dir(f"{self.path}/commits", recursive=True)

    def _marks(self) -> list[str]:
        """Names of all marks, ``<number>-<batch>.json``, the last commit at the end."""
        found = self.store.get_file_info(pafs.FileSelector(f"{self.path}/commits"))
        return sorted(x.base_name for x in found)

    def _last(self) -> dict:
        marks = self._marks()
        return json.loads(self.store.open_input_file(f"{self.path}/commits/{marks[-1]}").read()) if marks else {}

    def has(self, batch: str) -> bool:
        """Whether a batch is in."""
        return any(mark.partition("-")[2] == f"{quote(batch, safe='')}.json" for mark in self._marks())

    def commit(self, batch: str, changes: DataFrame, counts: str | None = None) -> bool:
        """Add the changes of a batch; a batch that is already in is left out.

        The totals are written first. One rename then makes them count, so a
        batch that stops half-way changes nothing and can be sent again.
        ``counts`` names the document counts that belong to the new totals.
        """
        if self.has(batch):
            return False
        last, name = self._last(), uuid.uuid4().hex
        _summed(self.read().unionByName(changes)).write.parquet(f"{self.folder}/totals/{name}")
        draft = f"{self.path}/{name}.draft"
        with self.store.open_output_stream(draft) as out:
            out.write(json.dumps({"totals": name, "counts": counts or last.get("counts")}).encode())
        self.store.move(draft, f"{self.path}/commits/{len(self._marks()):010d}-{quote(batch, safe='')}.json")
        return True

    def follow(self, batch: str, docs: DataFrame, tokenizer: str, version: str) -> bool:
        """Bring the totals to what ``docs``, the whole collection as it is now, holds.

        Only texts that no stored document has are encoded. Documents that
        came, went, or have another text, source or language change the
        totals; the others do not. Repeated rows count each time.
        """
        if self.has(batch):
            return False
        before, name = self._last().get("counts"), uuid.uuid4().hex
        texts = docs.select("doc_id", "source", "lang", "text", _digest().alias("digest"))
        stored = self.spark.read.parquet(f"{self.folder}/counts/{before}") if before else None
        if stored is None:
            counts = count_tokens(texts, tokenizer, version, ["digest"])
        else:
            known = stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.first("tokens").alias("tokens"))
            # Only digests are shuffled; the few new ones are stored, so that Spark can send them to the texts.
            unknown = staged(texts.select("digest").join(known, "digest", "left_anti").distinct(), "new-texts")
            new = count_tokens(texts.join(unknown, "digest", "left_semi"), tokenizer, version, ["digest"])
            old = texts.drop("text").withColumn("tokenizer", F.lit(version)).join(known, "digest")
            counts = old.unionByName(new)
        path = f"{self.folder}/counts/{name}"
        counts.write.parquet(path)
        counts = self.spark.read.schema(counts.schema).parquet(path)
        changes = signed_changes(added=counts) if stored is None else signed_changes(
            added=counts.exceptAll(stored.select(counts.columns)), removed=stored.select(counts.columns).exceptAll(counts))
        return self.commit(batch, changes, name)

    def read(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer, without groups that are empty again."""
        last = self._last()
        return self.spark.read.schema(TOTALS).parquet(f"{self.folder}/totals/{last['totals']}") if last \
            else self.spark.createDataFrame([], TOTALS)


def _digest() -> Column:
    """What tells texts apart; a null text has an empty one."""
    return F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
        .where("documents != 0 OR tokens != 0")

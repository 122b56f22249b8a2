"""URL rules looked up by hash in sorted, memory-mapped arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalens.llm.common import open_store, staged, work_folder

RULES_PER_FILE = 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_index(rules: DataFrame) -> str:
    """Store ``host``, ``path`` and ``verdict`` rules for lookup; returns the folder.

    Rules and their hosts are keyed by the XXH64 of their text, sorted over
    all files and written as Arrow files that workers map into memory. Of
    rules that differ in the verdict alone, the alphabetically last one
    counts, so ``block`` goes before ``allow``. Rules with a null field or
    without a host are left out.
    """
    folder = work_folder(rules.sparkSession, "url-rules")
    rules = staged(rules.where("host != '' AND path IS NOT NULL").groupBy("host", "path")
                   .agg(F.max("verdict").alias("verdict")).where("verdict IS NOT NULL"), "rules")
    lengths = F.sort_array(F.collect_set(F.length("path")))
    tables = {"rules": rules.select(F.concat("host", "path").alias("text"), "verdict"),
              "hosts": rules.groupBy(F.col("host").alias("text")).agg(lengths.alias("lengths"))}
    files = 1 + rules.count() // RULES_PER_FILE
    for name, table in tables.items():
        open_store(folder)[0].create_dir(f"{open_store(folder)[1]}/{name}", recursive=True)
        _write_sorted(table.withColumn("key", F.xxhash64("text")), f"{folder}/{name}", files)
    return folder


def _write_sorted(keyed: DataFrame, folder: str, files: int) -> None:
    """One Arrow file per key range; a repeated task writes the same file again."""

    def write(number: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            with store.open_output_stream(f"{path}/{number:05d}.tmp", compression=None) as out, \
                    pa.ipc.new_file(out, table.schema) as writer:
                writer.write_table(table)
            store.move(f"{path}/{number:05d}.tmp", f"{path}/{number:05d}.arrow")
        yield pa.RecordBatch.from_arrays([pa.array([len(batches)])], names=["batches"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        yield from write(TaskContext.get().partitionId(), batches)

    keyed.repartitionByRange(files, "key").sortWithinPartitions("key") \
        .mapInArrow(each, "batches bigint").agg(F.sum("batches")).first()


class DigestArray:
    """Texts found by binary search among their sorted 64-bit hashes."""

    def __init__(self, folder: str):
        store, path = open_store(folder)
        files = sorted(f.path for f in store.get_file_info(pafs.FileSelector(path))
                       if f.path.endswith(".arrow"))
        self.parts = [pa.ipc.open_file(store.open_input_file(f)).read_all() for f in files]
        self.keys = [p["key"].chunk(0).to_numpy() for p in self.parts]

    def find(self, texts: list[str]) -> list[dict | None]:
        """The stored row of each text, confirmed by the full text."""
        keys = np.array([xxhash.xxh64_intdigest(t, 42) for t in texts], np.uint64).view(np.int64)
        found, wanted = [None] * len(texts), pa.array(texts, pa.string())
        for part, stored in zip(self.parts, self.keys):
            at, left = np.searchsorted(stored, keys), np.arange(len(texts))
            while len(left):
                left = left[at[left] < len(stored)]
                left = left[stored[at[left]] == keys[left]]
                rows = part.take(pa.array(at[left]))
                same = pc.equal(rows["text"].combine_chunks(), wanted.take(pa.array(left))) \
                    .to_numpy(zero_copy_only=False).astype(bool)
                for i, row in zip(left[same].tolist(), rows.filter(pa.array(same)).to_pylist()):
                    found[i] = row
                left = left[~same]  # another text with this hash: look at the next entry
                at[left] += 1
        return found


@lru_cache(maxsize=4)
def digest_array(folder: str) -> DigestArray:
    """One mapping per Python worker."""
    return DigestArray(folder)


def _matches(hosts: list[str], paths: list[str], folder: str) -> list[dict | None]:
    """The longest rule that fits each host and path; of equally long ones, the longer host."""
    rules, known = digest_array(f"{folder}/rules"), digest_array(f"{folder}/hosts")
    ends = {h: [h[i:] for i in [0, *(i + 1 for i, c in enumerate(h) if c == ".")]] for h in set(hosts)}
    texts = list({e for x in ends.values() for e in x})
    lengths = {t: row["lengths"] for t, row in zip(texts, known.find(texts)) if row}
    asked, owner = [], []
    for i, (host, path) in enumerate(zip(hosts, paths)):
        fitting = [(e, n) for e in ends[host] if e in lengths for n in lengths[e] if n <= len(path)]
        fitting.sort(key=lambda x: (len(x[0]) + x[1], len(x[0])))
        asked.extend(e + path[:n] for e, n in fitting)
        owner.extend([i] * len(fitting))
    best = [None] * len(hosts)
    for i, row in zip(owner, rules.find(asked)):
        best[i] = row or best[i]
    return best


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], default: str = "allow") -> DataFrame:
    """``doc`` (the columns ``keep``), ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's. The longest rule decides; without one, ``rule`` is null and
    the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. Repeated rows are judged alike.
    """
    folder = build_index(rules)
    rows = pages.select(F.struct(*(pages[c] for c in keep)).alias("doc"),
                        host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matches(batch["host"].to_pylist(), batch["path"].to_pylist(), folder)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r and r["text"] for r in found], pa.string()),
                 pa.array([r["verdict"] if r else default for r in found], pa.string())],
                names=["doc", "host", "path", "rule", "verdict"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(each, f"doc {kind}, host string, path string, rule string, verdict string")

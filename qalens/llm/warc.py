"""Web archives: sorted shards of WARC records, written once and read back."""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.common import map_texts, open_store, staged

SHARD_BYTES = 64 << 20
FILE_BYTES = 256 << 20
LEAST_REVISIT = 100
SAMPLE_PER_SHARD = 64
PIECE = 1 << 20
DATE = "1970-01-01T00:00:00Z"
ID = "urn:x-record:"
URL_SIGNS = ":/?#[]@!$&'()*+,;=%~|{}^`\"<>\\"
MANIFEST = "name string, temporary string, records bigint, bytes bigint"


def write_archives(records: DataFrame, folder: str, date: str = DATE,
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``record_id`` (a whole number), ``url`` and ``payload`` (binary) as WARC files.

    Records are sorted by id and cut into ranges of about ``shard_bytes`` of
    payload; a range starts a new file whenever the compressed one would pass
    ``file_bytes``. Range bounds depend on the ids alone, so the same
    records give the same files. Of records with equal payloads of at least
    ``LEAST_REVISIT`` bytes, that with the smallest id is a response and the
    others revisit it; rows that repeat this id are all responses. A null
    payload is an empty one, and a null id comes first.

    Tasks write under temporary names and report finished files. Only the
    files that Spark's own commit accepts are renamed and listed in the
    manifest, which is written last and returned, so what a lost or repeated
    task leaves behind is never read.
    """
    spark = records.sparkSession
    whole = records.select(F.col("record_id").cast("bigint").alias("record_id"), "url",
                           F.coalesce("payload", F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    sizes = staged(whole.select("record_id", "digest", F.length("payload").alias("size")), "digests")
    firsts = (sizes.where(F.col("size") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("record_id").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1 AND refers_to IS NOT NULL"))
    revisits = (sizes.join(firsts, "digest").where("NOT record_id <=> refers_to")
                .select("record_id", F.lit(None).cast("string").alias("url"),
                        F.lit(None).cast("binary").alias("payload"), "digest", "refers_to").distinct())
    # A revisit's note has no payload and is sorted just before its record.
    rows = whole.withColumn("refers_to", F.lit(None).cast("bigint")).union(revisits)
    shards, rows = _ranged(rows, sizes, shard_bytes)
    store, path = open_store(folder)
    temporary = f"{path}/_temporary-{uuid.uuid4().hex}"
    store.create_dir(temporary, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Files(open_store(folder)[0], temporary, file_bytes)
        note = None
        for batch in batches:
            for i in range(batch.num_rows):
                shard, key, digest, refers_to = (batch.column(c)[i].as_py() for c in (
                    "shard", "record_id", "digest", "refers_to"))
                if refers_to is not None:
                    note = key, digest, refers_to
                    continue
                target = note[2] if note and note[:2] == (key, digest) else None
                out.add(int(shard), _member(key, batch.column("url")[i].as_py(), digest, target, date,
                                            batch.column("payload")[i].as_py()))
        yield from out.finished()

    done = staged(map_texts(
        rows.repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "record_id", "digest", F.isnotnull("payload"), "url"), write, MANIFEST), "finished")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = open_store(folder)[0]
        for batch in batches:
            for name, old in zip(batch["name"].to_pylist(), batch["temporary"].to_pylist()):
                # A repeated task finds the file renamed already.
                if target.get_file_info(old).type == pafs.FileType.File:
                    target.move(old, f"{path}/{name}")
            yield batch

    manifest = os.path.join(folder, "manifest")
    done.mapInArrow(publish, MANIFEST).drop("temporary").write.parquet(manifest)
    store.delete_dir(temporary)
    return spark.read.parquet(manifest)


def _ranged(rows: DataFrame, sizes: DataFrame, shard_bytes: int) -> tuple[int, DataFrame]:
    """Number the id ranges, by bounds from ids chosen by their hash."""
    count, size = sizes.agg(F.count("*"), F.sum("size")).first()
    shards = 1 + (size or 0) // shard_bytes
    share = min(1.0, SAMPLE_PER_SHARD * shards / max(count, 1))
    chosen = sizes.where(F.pmod(F.xxhash64("record_id"), F.lit(1 << 30)) < share * (1 << 30))
    ids = sorted({float(r[0]) for r in chosen.where("record_id IS NOT NULL").select("record_id").collect()})
    bounds = sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []
    if not bounds:
        return 1, rows.withColumn("shard", F.lit(0.0))
    cut = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="place", outputCol="shard")
    placed = rows.withColumn("place", F.coalesce(F.col("record_id").cast("double"), F.lit(-float("inf"))))
    return len(bounds) + 1, cut.transform(placed).drop("place")


def _member(key: int | None, url: str | None, digest: str, refers_to: int | None, date: str,
            payload: bytes) -> bytes:
    """One record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_name(key, digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URL_SIGNS),
        "WARC-Refers-To": None if refers_to is None else f"<{_name(refers_to, digest)}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def _name(key: int | None, digest: str) -> str:
    return f"{ID}{'' if key is None else key}:{digest}"


class _Files:
    """Rolling files of one task; a new shard or a full file starts the next."""

    def __init__(self, store: pafs.FileSystem, folder: str, limit: int):
        self.store, self.folder, self.limit = store, folder, limit
        self.stream, self.shard, self.rows = None, None, []

    def add(self, shard: int, raw: bytes) -> None:
        if shard != self.shard or self.rows[-1][3] + len(raw) > self.limit:
            number = 0 if shard != self.shard else self.number + 1
            self.close()
            self.shard, self.number = shard, number
            name = f"part-{shard:06d}-{number:04d}.warc.gz"
            path = f"{self.folder}/{name}.{uuid.uuid4().hex}"
            self.stream = self.store.open_output_stream(path, compression=None)
            self.rows.append([name, path, 0, 0])
        self.stream.write(raw)
        self.rows[-1][2] += 1
        self.rows[-1][3] += len(raw)

    def close(self) -> None:
        if self.stream:
            self.stream.close()

    def finished(self) -> Iterator[pa.RecordBatch]:
        self.close()
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*self.rows)],
                                             names=[c.split()[0] for c in MANIFEST.split(", ")])


def members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    unpack, parts, raw = zlib.decompressobj(31), [], stream.read(PIECE)
    while raw:
        parts.append(unpack.decompress(raw))
        raw = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        raw = raw or stream.read(PIECE)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC fields, HTTP head and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, http, payload


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the files in ``manifest``, each checked against its digest.

    Returns ``record_id``, ``url`` (with signs that a header cannot hold
    percent-encoded), ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``payload``, which is null
    for a revisit. A missing or damaged file is an error.
    """
    kinds = {"record_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def number(name: str | None) -> int | None:
        text = (name or "").removeprefix(f"<{ID}").partition(":")[0]
        return int(text) if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for raw in members(stream):
                    fields, http, payload = parse_record(raw)
                    kind = fields["WARC-Type"]
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                 number(fields.get("WARC-Refers-To")), int(http.rpartition(b": ")[2]),
                                 fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 payload if kind == "response" else None))
                    size += len(payload)
                    if size >= PIECE or len(rows) >= 4096:
                        yield _batch(rows, kinds)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, kinds)

    files = manifest.select("name").repartition(max(1, manifest.count()), "name")
    return files.mapInArrow(read, "record_id bigint, url string, record_type string, refers_to bigint, "
                                  "payload_bytes bigint, payload_digest string, payload binary")


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())],
                                      names=list(kinds))

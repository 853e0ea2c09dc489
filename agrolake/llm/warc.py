"""WARC archives written in parallel, the same for the same records, and read back as rows.

Records are sorted by id into shards whose borders come from a hash-ordered sample of ids, so neither
the number of tasks nor a rerun moves them. A shard rolls to a new file when the compressed size
reaches ``roll_bytes``. Headers and digests are made anew from the payload. Each file is written under
a temporary name and then moved to its final one, and the manifest that names the files is written
last: a reader that follows it sees whole archives or none, whatever executors were lost meanwhile.

Of records with equal payloads of at least ``revisit_from`` bytes, the one with the smallest id keeps
the payload (``response``); the others refer to it (``revisit``).

Defined results for odd input: a NULL payload is empty; a NULL target has no target header, and
characters that a header cannot hold are percent-encoded; records without an id come in shards of their
own, dealt by payload, and keep it; rows with the same id get a record each; a payload of any length is one record; an
empty table gives an empty manifest; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.common import stored

SHARD_BYTES = 256 << 20
ROLL_BYTES = 64 << 20
#: Sampled ids per shard border; more make shards more even.
SAMPLES = 32
#: More would not keep a larger cluster busy; files roll within their shards.
MAX_SHARDS = 8192
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, file string, records long, bytes long, sha256 string"
RECORDS = "id long, target string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all machines share, local or remote."""
    if re.match(r"s3[an]://", uri):
        uri = "s3" + uri[3:]
    if ":/" not in uri:
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _header_text(value: str) -> str:
    return re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8")), value)


def record(row_id, target, payload: bytes, date: str, first: int | None) -> bytes:
    """One WARC record; ``first`` is the id of the record that holds an equal payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{'' if row_id is None else row_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if target is not None:
        lines.append(f"WARC-Target-URI: {_header_text(target)}")
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:record:{first}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _File:
    """An archive file in the making; it gets its final name when it is closed."""

    def __init__(self, folder: str, shard: int, number: int):
        self.fs, root = file_system(folder)
        self.shard, self.name = shard, f"{shard:06d}-{number:04d}.warc.gz"
        self.final, self.temporary = f"{root}/{self.name}", f"{root}/.{self.name}.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, wbits=31)  # one gzip member per record, without a time stamp
        packed = packer.compress(data) + packer.flush()
        self.out.write(packed)
        self.digest.update(packed)
        self.records += 1
        self.bytes += len(packed)

    def close(self) -> tuple:
        self.out.close()
        self.fs.move(self.temporary, self.final)
        return self.shard, self.name, self.records, self.bytes, self.digest.hexdigest()


def _writer(folder: str, date: str, roll_bytes: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                yield from zip(*(part.column(c).to_pylist() for c in ("shard", "id", "target", "payload", "digest", "first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number, done = None, 0, []
        marks: tuple = (None, {})  # of the current id: payload digest -> first id
        for shard, row_id, target, payload, digest, first in rows(batches):
            if marks[0] != row_id:
                marks = (row_id, {})
            if first is not None:
                marks[1][digest] = first
                continue
            if file and (file.shard != shard or file.bytes >= roll_bytes):
                number = number + 1 if file.shard == shard else 0
                done.append(file.close())
                file = None
            file = file or _File(folder, shard, number)
            data = (payload or "").encode()
            known = marks[1].get(hashlib.sha256(data).hexdigest()) if marks[1] else None
            file.add(record(row_id, target, data, date, known))
        if file:
            done.append(file.close())
        columns = list(zip(*done)) or [[]] * 5
        types = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["shard", "file", "records", "bytes", "sha256"]
        )

    return run


def _borders(ids: DataFrame, shards: int) -> list[float]:
    """Ids that cut the records into about equal shards: evenly spaced ones of a fixed sample."""
    sample = ids.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(shards * SAMPLES)
    part = sample.select("id", F.ntile(shards).over(Window.orderBy("id")).alias("part"))
    held = part.groupBy("part").agg(F.min("id").alias("id")).where("part > 1")
    inner = sorted({float(r["id"]) for r in held.collect()})  # one per shard
    return [-math.inf, *(inner or [0.0]), math.inf]


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    page_id: str = "page_id",
    target: str = "url",
    payload: str = "html",
    revisit_from: int = 100,
    shard_bytes: int = SHARD_BYTES,
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Write one record per row to ``folder``, which must be new and shared; returns the manifest.

    A file closes at ``roll_bytes``, or at a sixteenth of a shard's payload where that is more.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"),
        F.col(target).cast("string").alias("target"),
        F.col(payload).cast("string").alias("payload"),
    )
    light = stored(
        pages.select(
            F.col(page_id).cast("long").alias("id"), F.sha2(data, 256).alias("digest"), F.length(data).alias("bytes")
        ),
        "warc-digests",
    )
    firsts = (
        light.where(f"bytes >= {int(revisit_from)} and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    again = light.join(firsts, "digest").where("id != first").select("id", "digest", "first").distinct()

    total = light.agg(F.sum("bytes")).first()[0] or 0
    shards = min(MAX_SHARDS, max(1, math.ceil(total / shard_bytes)))
    roll_bytes = max(roll_bytes, total // shards // 16)
    # What an id refers to travels ahead of it through the same sort, so payloads move only once.
    both = rows.withColumns({"digest": F.lit(None).cast("string"), "first": F.lit(None).cast("long")}).unionByName(
        again.withColumns({"target": F.lit(None).cast("string"), "payload": F.lit(None).cast("string")})
    )
    stray = shards + F.pmod(F.xxhash64("payload"), F.lit(shards))  # records without an id
    cut = Bucketizer(
        splits=_borders(light.select("id"), shards), inputCol="place", outputCol="bucket", handleInvalid="keep"
    )
    sharded = (
        cut.transform(both.withColumn("place", F.col("id").cast("double")))
        .withColumn("shard", F.when(F.col("id").isNull(), stray).otherwise(F.col("bucket")).cast("int"))
        .drop("place", "bucket")
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "id", F.col("first").asc_nulls_last(), F.xxhash64("target", "payload"))
    )
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    manifest = sharded.mapInArrow(_writer(folder, date, roll_bytes), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple]:
    """The records of one archive file; a digest that does not fit its payload is an error."""
    with gzip.GzipFile(fileobj=stream) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {line[:40]!r}")
            head = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                head[name.lower()] = value
            block = file.read(int(head["content-length"]))
            file.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = head["warc-payload-digest"].removeprefix("sha256:")
            if head["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"damaged payload in record {head['warc-record-id']}")
            number = [re.sub(r"\D*(-?\d*)>", r"\1", head.get(h, ">")) for h in ("warc-record-id", "warc-refers-to")]
            row_id, first = (int(n) if n else None for n in number)
            yield row_id, head.get("warc-target-uri"), head["warc-type"], first, size, digest, payload


def read_archives(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    """The records of all files that the manifest of ``folder`` names.

    With ``payload``, responses carry their content; revisits have none of their own.
    """
    schema = RECORDS + (", payload binary" if payload else "")
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types[: len(names)])], names)

        for part in batches:
            for name in part.column("file").to_pylist():
                held, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for row in _records(stream):
                        held.append(row[: len(names)])
                        size += len(row[6]) if payload else 100
                        if size > 1 << 20:
                            yield batch(held)
                            held, size = [], 0
                if held:
                    yield batch(held)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, schema)

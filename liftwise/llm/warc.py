"""Web archives: write pages as WARC files and read them back.

Records are sorted by key into shards whose limits follow from the keys alone,
compressed one by one, and rolled into files of bounded size. A file appears
under its name only when it is complete, and the manifest, written last, names
the files that count. The same pages give the same bytes on every run, and a
task that runs twice writes the same file again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus, shared_folder

SAMPLED_IDS = 200_000
MAX_RANGES = 10_000
READ_BYTES = 1 << 20
DATE = "2024-07-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if re.match(r"^\w+:", folder):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
    return fs.LocalFileSystem(), folder


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>"


def base32_digest(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def header_value(text: str) -> str:
    """Text for one header line: line breaks and percent signs before hex digits are percent-encoded."""
    return re.sub(r"[\r\n]|%(?=[0-9A-Fa-f]{2})", lambda m: f"%{ord(m[0]):02X}", text)


def plain_value(text: str) -> str:
    return re.sub(r"%(0D|0A|25)", lambda m: chr(int(m[1], 16)), text)


def warc_record(page_id: int | None, url: str | None, html: str | None, sha1: str, refers_to: int | None,
                is_response: bool) -> bytes:
    """One record as a gzip member of its own; a revisit has the response's headers without its payload."""
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if is_response:
        block += payload
    fields = [("WARC-Type", "response" if is_response else "revisit"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", DATE), ("WARC-Payload-Digest", "sha1:" + base32_digest(sha1)),
              ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", header_value(url)))
    if not is_response:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", REVISIT)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class RollingFiles:
    """Writes records to ``<shard>-<number>.warc.gz``, beginning a new file when one has reached its size."""

    def __init__(self, folder: str, file_bytes: int):
        self.files, self.folder = open_folder(folder)
        self.file_bytes, self.out = file_bytes, None
        self.done: list[tuple[str, int, int, str]] = []
        self.shard, self.number = None, 0

    def add(self, shard: int, record: bytes) -> None:
        if self.out and (shard != self.shard or self.size + len(record) > self.file_bytes):
            self.close()
        if not self.out:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.records, self.digest = shard, 0, 0, hashlib.sha256()
            self.name = f"{shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/_{self.name}.{uuid.uuid4().hex}"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.out.write(record)
        self.digest.update(record)
        self.size, self.records = self.size + len(record), self.records + 1

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.files.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.size, self.digest.hexdigest()))
            self.out = None


class Shards:
    """Which shard each page belongs to, as it follows from the page ids alone.

    The limits of at most ``MAX_RANGES`` ranges come from a sample of fixed size,
    chosen by a hash of the id; each range is cut further into steps of equal
    width, so only a range whose ids leave a wide gap stays together. Pages without an id are dealt to shards of their own by their payload.
    """

    def __init__(self, pages: DataFrame, rows_per_shard: int):
        rows, named, low, high = pages.agg(F.count("*"), F.count("page_id"), F.min("page_id"), F.max("page_id")).first()
        self.unnamed = -(-(rows - named) // rows_per_shard)
        wanted = max(-(-named // rows_per_shard), 1)
        ranges = min(wanted, MAX_RANGES)
        self.steps = -(-wanted // ranges)
        self.limits = np.array([low or 0, high or 0], np.int64)
        if ranges > 1:
            share = int(min(1.0, SAMPLED_IDS / named) * (1 << 30))
            sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < share).select("page_id").dropna().distinct()
            ids = np.sort(sample.toArrow().column(0).to_numpy())
            inner = ids[(np.arange(1, ranges) * len(ids)) // ranges] if len(ids) else ids
            self.limits = np.unique(np.concatenate([self.limits, inner]))
        self.number = self.unnamed + max(len(self.limits) - 1, 1) * self.steps

    def of(self, page_id: Column, sha1: Column) -> Column:
        limits, steps = self.limits, self.steps

        @F.pandas_udf("int")
        def place(ids: pd.Series) -> pd.Series:
            known = ids.to_numpy()
            own = np.clip(np.searchsorted(limits, known, side="right") - 1, 0, max(len(limits) - 2, 0))
            low, high = limits[own].astype(float), limits[np.minimum(own + 1, len(limits) - 1)].astype(float)
            step = (known.astype(float) - low) / np.maximum(high - low, 1) * steps
            return pd.Series(own * steps + np.clip(step.astype(np.int64), 0, steps - 1))

        return F.when(page_id.isNull(), F.pmod(F.xxhash64(sha1), F.lit(max(self.unnamed, 1))).cast("int")).otherwise(
            self.unnamed + place(F.coalesce(page_id, F.lit(0))))


def write_warc(pages: DataFrame, folder: str, rows_per_shard: int = 4_000, file_bytes: int = 64 << 20,
               revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder`` and return the manifest.

    Of pages with equal payloads of at least ``revisit_bytes`` the one with the
    largest page_id is a response and the others are revisits of it. A null html
    is an empty payload, a null url leaves out the target header, and pages
    without an id come first. Repeated rows are each written; copies of the row
    that is the response are responses too. Other columns are ignored. A shard
    has about ``rows_per_shard`` rows (more where many share an id or ids leave
    wide gaps), and a record larger than ``file_bytes`` has a file of its own.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("sha1"))
    first = (pages.where(F.octet_length(payload) >= revisit_bytes)
             .groupBy(F.col("sha1").alias("first_sha1")).agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
             .where(F.col("n") > 1))
    revisits = (pages.select("page_id", "sha1").join(first, F.col("sha1") == F.col("first_sha1"))
                .where(~F.col("page_id").eqNullSafe(F.col("first_id"))).select("page_id", "sha1", "first_id").distinct())
    shards = Shards(pages, rows_per_shard)

    # A notice of each revisit travels to its page's shard, so the payloads are shuffled once.
    ordered = (pages.withColumn("first_id", F.lit(None).cast("long")).withColumn("is_page", F.lit(True))
               .unionByName(revisits.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
               .select(shards.of(F.col("page_id"), F.col("sha1")).alias("shard"), "page_id", "is_page", "url", "html", "sha1", "first_id")
               .repartitionById(shards.number, F.col("shard"))
               .sortWithinPartitions("shard", "page_id", "is_page", "url", "sha1"))

    files, path = open_folder(folder)
    files.create_dir(f"{path}/warc", recursive=True)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingFiles(f"{folder}/warc", file_bytes)
        noticed, revisit_of = None, {}
        for batch in batches:
            for row in zip(*batch.columns):
                shard, page_id, is_page, url, html, sha1, first_id = (value.as_py() for value in row)
                if (shard, page_id) != noticed:
                    noticed, revisit_of = (shard, page_id), {}
                if is_page:
                    rolling.add(shard, warc_record(page_id, url, html, sha1, revisit_of.get(sha1), sha1 not in revisit_of))
                else:
                    revisit_of[sha1] = first_id
        rolling.close()
        columns = list(zip(*rolling.done)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64(), pa.string()])],
            ["file", "records", "bytes", "sha256"])

    ordered.mapInArrow(written, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of each gzip member of a file, one after the other."""
    left, inflate, parts = b"", zlib.decompressobj(31), []
    while data := left or stream.read(READ_BYTES):
        parts.append(inflate.decompress(data))
        left = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD``; a digest that does not fit its payload or block is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    found = base64.b32encode(hashlib.sha1(block).digest()).decode()
    if fields["WARC-Block-Digest"] != "sha1:" + found:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        value = fields.get(name, "None").removeprefix("<urn:page:").removesuffix(">")
        return None if value == "None" else int(value)

    url = fields.get("WARC-Target-URI")
    return (page("WARC-Record-ID"), None if url is None else plain_value(url), fields["WARC-Type"], size, digest,
            page("WARC-Refers-To"), payload if response else None)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the files that the manifest under ``folder`` names, each checked against its digests."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(f"{folder}/warc")
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for record in map(parse_record, members(stream)):
                        rows.append(record if with_payload else (*record[:-1], None))
                        held += len(record[-1] or b"") if with_payload else 100
                        if held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return manifest.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives and return what they say of it."""
    folder = shared_folder(spark, "warc")
    write_warc(read_corpus(spark, sf_dir, "pages"), folder)
    return read_warc(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

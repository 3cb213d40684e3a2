"""WARC archives written and read as tables of payload chunks.

A payload is never held whole outside the row that brings it: it is written as consecutive
chunk rows and read back as rows of record id, chunk number, bytes and the digest of the
payload up to there, so that memory is bounded by the chunk, not the record. Payloads that
were archived before are written as revisit records, which only point to the first one.

Files are written through Arrow's file systems (local or shared paths, S3, GCS, HDFS). Each
task attempt writes a file of its own and only files named in the manifest count, so lost
executors and repeated tasks leave no half-written or doubled records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
_ID = "urn:page:"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def payload_chunks(pages: DataFrame, id_col: str, url_col: str, payload_col: str, least: int, chunk: int) -> DataFrame:
    """Chunk rows of all records, each record's in order, with its type and the page it refers to."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
               .withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha2("payload", 256)))
    repeated = (records.where(F.col("payload_bytes") >= least).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    last = F.when(F.col("revisit"), 0).otherwise(F.greatest(F.ceil(F.col("payload_bytes") / chunk) - 1, F.lit(0))).cast("int")
    return (records.join(repeated, "digest", "left").withColumn("revisit", revisit).withColumn("last", last)
            .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last")))
            .select("page_id", "url", "digest", "payload_bytes", F.when(F.col("revisit"), F.col("first_id")).alias("refers_to"),
                    "chunk_no", (F.col("chunk_no") == F.col("last")).alias("is_last"),
                    F.when(~F.col("revisit"), F.expr(f"substring(payload, chunk_no * {chunk} + 1, {chunk})")).alias("data")))


def record_head(page_id: int | None, url: str | None, digest: str, payload_bytes: int, refers_to: int | None, date: str) -> bytes:
    """WARC and HTTP headers of one record. The HTTP length is that of the full payload, in revisits too."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    revisit = refers_to is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(http) + payload_bytes * (not revisit)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least: int = 100, date: str = "1970-01-01T00:00:00Z", chunk: int = CHUNK) -> DataFrame:
    """Write one record per row of ``pages`` into compressed WARC files below ``folder``; return their manifest.

    Of records with equal payloads of at least ``least`` bytes, the one with the smallest id is
    a response and the others revisit it; repeated rows of that id are responses each, and
    so are rows without id. Null payloads are empty. The pages carry no crawl time, so
    ``date`` stands in every record.
    """
    where, root = _open(folder)
    where.create_dir(f"{root}/data", recursive=True)

    def write(batches):
        where, root = _open(folder)
        path, records, packer = f"{root}/data/{uuid.uuid4().hex}.warc.gz", 0, None
        with where.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk_no"] == 0:
                        packer = zlib.compressobj(1, wbits=31)  # a gzip member per record
                        out.write(packer.compress(record_head(row["page_id"], row["url"], row["digest"], row["payload_bytes"], row["refers_to"], date)))
                    out.write(packer.compress(row["data"] or b""))
                    if row["is_last"]:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        records += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    spark = pages.sparkSession
    payload_chunks(pages, id_col, url_col, payload_col, least, chunk).mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(stream, chunk: int) -> Iterator[tuple[dict, int, bool, bytes, str, int]]:
    """(headers, chunk number, whether the last, bytes, digest so far, payload bytes) from one file."""
    def headers() -> dict[str, str]:
        out = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            out[name.strip().lower()] = value.strip()
        return out

    while (first := stream.readline()):
        if not first.strip():
            continue
        head = headers()
        stream.readline()  # HTTP status
        length = int(headers()["content-length"])
        if head["warc-type"] == "revisit":
            yield head, 0, True, b"", head["warc-payload-digest"].removeprefix("sha256:"), length
            continue
        digest, left, n = hashlib.sha256(), length, 0
        while True:
            data = stream.read(min(chunk, left))
            if left and not data:
                raise EOFError(f"record {head['warc-record-id']} is cut off")
            digest.update(data)
            left -= len(data)
            if not left and f"sha256:{digest.hexdigest()}" != head["warc-payload-digest"]:
                raise ValueError(f"record {head['warc-record-id']} does not match its digest")
            yield head, n, not left, data, digest.hexdigest(), length
            n += 1
            if not left:
                break


def read_archive(spark: SparkSession, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Chunk rows of an archive: page_id, url, record_type, refers_to, payload_bytes, chunk_no, is_last, data, digest.

    ``digest`` is the SHA-256 of the payload up to and with this chunk, so the last chunk
    carries that of the full payload, checked against the record's header. A revisit is one
    row without data, with size and digest of the payload it stands for.
    """
    def page(urn: str | None) -> int | None:
        text = (urn or "").strip("<>").removeprefix(_ID)
        return int(text) if text else None

    def read(batches):
        where, _ = _open(folder)
        for paths in batches:
            for path in paths.path:
                rows, held = [], 0
                with where.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, n, last, data, digest, length in _records(stream, chunk):
                        rows.append((page(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
                                     page(head.get("warc-refers-to")), length, n, last, data, digest))
                        held += len(data) + 500
                        if held > 8 * CHUNK:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, chunk_no int, "
              "is_last boolean, data binary, digest string")
    names = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.parquet(f"{folder}/manifest").where("records > 0").select("path")
    return files.repartition(max(files.count(), 1), "path").mapInPandas(read, schema)

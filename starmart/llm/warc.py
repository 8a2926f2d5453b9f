"""Web archives of pages: WARC records in Zstandard files with a shared dictionary.

Each record is a Zstandard frame of its own, so any record can be read alone.  Short
frames compress badly without context; every file therefore trains a dictionary on
its first records and carries it in a leading skippable frame, as the WARC-zstd
convention has it.  Of pages with equal payloads only one is stored; the others are
revisit records that name it.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.files import new_name, open_file, open_folder
from starmart.session import run_folder, staged

#: Equal payloads under so many bytes are stored each time.
LEAST_SHARED = 100
#: The dictionary's size, and the bytes of a file's first records that it is trained on.
DICTIONARY_BYTES, TRAINED_ON = 32_768, 2_000_000
_DICTIONARY_FRAME = 0x184D2A5D


def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
            refers_to: int | None, date: str) -> bytes:
    name = f"urn:page:{'' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {''.join((url or name).split())}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to an open file, after a dictionary made from the first of them."""

    def __init__(self, out) -> None:
        self.out, self.first, self.size, self.compressor = out, [], 0, None

    def add(self, record: bytes) -> None:
        if self.compressor:
            self.out.write(self.compressor.compress(record))
            return
        self.first.append(record)
        self.size += len(record)
        if self.size >= TRAINED_ON:
            self._begin()

    def _begin(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.first, k=256, d=8)
        except zstandard.ZstdError:  # too few records to learn from: an empty dictionary frame
            dictionary = None
        data = dictionary.as_bytes() if dictionary else b""
        self.out.write(struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for record in self.first:
            self.out.write(self.compressor.compress(record))
        self.first = []

    def close(self) -> None:
        if not self.compressor:
            self._begin()


def read_records(file) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of an open archive, in order: their WARC headers, HTTP headers and payload."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    data = file.read(size)
    dictionary = zstandard.ZstdCompressionDict(data) if data else None
    stream = io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True), 1 << 20)

    def headers(source) -> dict[str, str]:
        found = {}
        while (line := source.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
            found[name] = value
        return found

    while stream.readline():
        warc = headers(stream)
        block = io.BytesIO(stream.read(int(warc["Content-Length"])))
        stream.read(4)
        block.readline()
        yield warc, headers(block), block.read()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives under ``folder``; returns their paths.

    A null html is an empty payload.  Of equal payloads of at least ``LEAST_SHARED``
    bytes the smallest page_id is the response; rows that share that id are all
    responses.  A null page_id never is one that others refer to.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    hashed = pages.withColumn("digest", F.sha2(payload, 256)).withColumn("size", F.octet_length(payload).cast("long"))
    shared = (hashed.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
              .select("digest", "first"))
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = hashed.join(shared, "digest", "left").select(
        "page_id", "url", F.when(~revisits, payload).alias("payload"), "size", "digest", F.when(revisits, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        whole = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            if writer is None:
                system, root = open_folder(folder)
                name = new_name("pages", TaskContext.get().partitionId(), ".warc.zst")
                out = system.open_output_stream(f"{root}/{name}")
                writer = ArchiveWriter(out)
            for page_id, url, data, size, digest, refers_to in zip(*(batch[c] for c in batch.columns)):
                writer.add(_record(whole(page_id), url, data, size, digest, whole(refers_to), date))
        if writer is not None:
            writer.close()
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return staged(rows.mapInPandas(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives: page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type, refers_to."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda name: int(name.strip("<>").rpartition(":")[2]) if name and name.strip("<>").rpartition(":")[2] else None
        for batch in batches:
            for path in batch["path"]:
                system, at = open_file(path)
                rows, size = [], 0
                with system.open_input_stream(at) as file:
                    for warc, http, payload in read_records(file):
                        kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha256:")
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {path}")
                        rows.append((number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], payload if kind == "response" else None,
                                     int(http["Content-Length"]), digest, kind, number(warc.get("WARC-Refers-To"))))
                        size += len(payload)
                        if size > 16_000_000:
                            yield _frame(rows)
                            rows, size = [], 0
                yield _frame(rows)

    n = max(1, archives.count())
    return archives.repartition(n, "path").mapInPandas(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def write_and_read(pages: DataFrame) -> DataFrame:
    """Pages as read back from archives newly written to the shared work folder."""
    return read_archives(write_archives(pages, run_folder(pages.sparkSession, "warc")))

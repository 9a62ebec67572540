"""WARC archives with an index: byte ranges first, records second.

Each task writes one archive of gzip members, one member per record, and
returns an index row with the record's file, offset, length, URL and digest.
Reading starts from the index: the wanted rows are sorted by file and offset,
neighbouring ranges are read in one piece, and the records are cut from it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import in_files, places, saved, without
from cohortflow.session import scratch_dir

#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
#: A single read covers ranges that begin in the same piece of this many
#: bytes; ranges further apart than the gap are read on their own.
PIECE_BYTES, GAP_BYTES = 8 << 20, 64 << 10
INDEX = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
         "path string, offset long, length long")
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def _one_line(text: str | None) -> str:
    """Header values hold no line breaks: they are written percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", text or "")


def encode_record(page_id, url: str | None, payload: bytes | None, size: int, digest: str, refers_to) -> bytes:
    """One gzip member: a response, or a revisit, which has no payload but tells its ``size``."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {size}\r\n\r\n").encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {_one_line(url)}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(member: bytes) -> tuple:
    """Type, referred page, digest, full payload size and payload of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "revisit":
        return "revisit", int(fields["WARC-Refers-To"][10:-1]), fields["WARC-Payload-Digest"][7:], size, None
    return "response", None, hashlib.sha256(payload).hexdigest(), len(payload), payload


def _exact(number: str) -> Column:
    """A nullable integer as text: pandas would round large ones next to a null."""
    return F.col(number).cast("string").alias(number)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` as a WARC record and return the stored index.

    Reads ``page_id``, ``url`` and ``html`` (null: an empty payload). Of rows
    with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the
    smallest ``page_id`` is a response and the others revisit it; rows that
    repeat that ``page_id`` are responses too, as are rows without one.
    ``folder`` must be storage that all executors reach. A task that runs
    again writes a new archive, and the index names the files that count.
    """
    pages = in_files(pages)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    kept = ["page_id", "url", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")]
    # Which pages revisit which is decided without their payloads, and those that do never need them.
    narrow = saved(pages.select(*kept, *places(pages)), "warc-digests")
    shared = narrow.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1 and first is not null").select("digest", "first")
    revisits = saved(narrow.join(shared, "digest").where("page_id != first"), "warc-revisits")
    responses = without(pages, revisits.select("file", "at")).select(*kept, payload.alias("payload"), F.lit(None).cast("long").alias("first"))
    records = responses.unionByName(revisits.select("page_id", "url", "digest", "size", F.lit(None).cast("binary").alias("payload"), "first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, size, digest, first in batch.itertuples(index=False):
                page_id, refers_to = (None if x is None else int(x) for x in (page_id, first))
                member = encode_record(page_id, url, payload, size, digest, refers_to)
                if out is None:
                    store, inner = fs.FileSystem.from_uri(folder)
                    store.create_dir(inner, recursive=True)
                    out = store.open_output_stream(f"{inner}/{path.rpartition('/')[2]}", compression=None)
                out.write(member)
                rows.append((page_id, url, "response" if refers_to is None else "revisit", refers_to,
                             digest, path, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)
        if out is not None:
            out.close()

    return saved(records.select(_exact("page_id"), "url", "payload", "size", "digest", _exact("first")).mapInPandas(write, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, as ``RECORD``; a revisit has no payload."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            after = batch["offset"] + batch["length"]
            apart = (batch["path"] != batch["path"].shift()) | (batch["piece"] != batch["piece"].shift()) \
                | (batch["offset"] - after.shift() > GAP_BYTES)
            for _, run in batch.groupby(apart.cumsum(), sort=False):
                begin, end = int(run["offset"].iloc[0]), int(after[run.index[-1]])
                store, inner = fs.FileSystem.from_uri(run["path"].iloc[0])
                with store.open_input_file(inner) as file:
                    data = memoryview(file.read_at(end - begin, begin))
                rows = []
                for page_id, url, at, length in run[["page_id", "url", "offset", "length"]].itertuples(index=False):
                    kind, refers_to, digest, size, payload = decode_record(data[at - begin:at - begin + length])
                    rows.append((None if page_id is None else int(page_id), url, size, digest, kind, refers_to, payload))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)

    piece = F.floor(F.col("offset") / PIECE_BYTES).alias("piece")
    return index.select(_exact("page_id"), "url", "path", piece, "offset", "length") \
        .repartition("path", "piece").sortWithinPartitions("path", "offset").mapInPandas(read, RECORD)


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive all pages and describe the records as read back from the archives."""
    folder = folder or scratch_dir(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder)).drop("payload")

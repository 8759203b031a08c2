"""Web pages in WARC archives: written with an index, read back by byte ranges."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An archive is closed beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Records closer than the gap are fetched by one read, up to the size of a read.
READ_GAP, READ_BYTES = 1 << 16, 1 << 23
#: Archive bytes that one task reads back.
TASK_BYTES = 1 << 24
_INDEX = "page_id long, url string, record_type string, digest string, archive string, offset long, length long"
_INDEX_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("digest", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
_RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes a record per page below ``folder`` and returns the index, a Parquet table beside them.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of ``least_bytes`` or
    more, the one with the largest number is a response and the others are revisits that name it; all
    other pages are responses. Each record is a gzip member of its own, as in usual ``.warc.gz`` files,
    and the index has its archive, offset, length, URL and digest. A null URL is left out. ``folder`` is
    new and within reach of every executor; a task that runs again writes a new archive, and the index
    names only those of tasks that ended well. Rows may repeat, other columns are ignored.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    sized = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    kept = sized.agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(kept, "digest", "left").withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept")))
    rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(partial(_write, folder), _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` (any rows of it) names.

    Returns ``page_id``, ``record_type``, ``refers_to`` (of a revisit), ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``payload`` (null for a revisit, whose response has it).
    Rows are sorted by archive and offset, and neighbouring records are fetched together. A payload
    that does not match its digest is an error.
    """
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    parts = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return parts.mapInArrow(_read, _RECORD)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = folder.partition(":")
    if colon and scheme == "file":
        folder = "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _record(page_id, url, html: bytes, digest: str, refers_to) -> bytes:
    named = lambda i: f"<urn:page:{i}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (html if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": named("" if page_id is None else page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(html),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = named(refers_to)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write(folder: str, batches):
    store, path = _opened(folder)
    store.create_dir(path, recursive=True)
    out = name = None
    offset = 0
    try:
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = packer.compress(_record(page_id, url, html.encode(), digest, refers_to)) + packer.flush()
                out.write(data)
                rows.append((page_id, url, "response" if refers_to is None else "revisit", digest, f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX_SCHEMA)], schema=_INDEX_SCHEMA) if rows else _INDEX_SCHEMA.empty_table().to_batches()[0]
    finally:
        if out is not None:
            out.close()


def _read(batches):
    for batch in batches:
        places, rows = list(zip(*(c.to_pylist() for c in batch.columns))), []
        at = 0
        while at < len(places):
            archive, begin, length = places[at]
            upto, last = begin + length, at + 1
            while last < len(places) and places[last][0] == archive and places[last][1] - upto <= READ_GAP and places[last][1] + places[last][2] - begin <= READ_BYTES:
                upto, last = max(upto, places[last][1] + places[last][2]), last + 1
            store, path = _opened(archive)
            with store.open_input_file(path) as file:
                data = file.read_at(upto - begin, begin)
            rows += [_parsed(zlib.decompress(data[o - begin : o - begin + n], 31)) for _, o, n in places[at:last]]
            at = last
            if sum(len(r[5] or "") for r in rows) > READ_BYTES:
                yield _records(rows)
                rows = []
        if rows:
            yield _records(rows)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD_SCHEMA)], schema=_RECORD_SCHEMA)


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        payload = payload.decode()
    return number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), size, digest, payload


def new_archive_folder(spark: SparkSession) -> str:
    """A folder that no run used before, below the shared folder of the cluster."""
    from membership_analytics.storage import shared_folder

    return shared_folder(spark, "warc", uuid.uuid4().hex)

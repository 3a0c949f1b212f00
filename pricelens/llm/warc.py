"""Web archive (WARC 1.1) files of pages, written in order and read back.

Every record is its own gzip member, so a reader can start at any record.  Of
pages with equal bodies the first is archived whole and the others as revisits
that name it.  Record ids, dates and digests follow from the pages alone: the
same pages always give the same files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shards import by_shard, commit, open_folder, shard_starts

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMES = uuid.uuid5(uuid.NAMESPACE_URL, "urn:pricelens:page")


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMES, f'{page_id} {digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One compressed record with new headers: a response, or a revisit without its body."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "urn:pricelens:no-address").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Page-ID": "" if page_id is None else page_id,
        "X-Payload-Length": len(payload),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": record_id(refers_to, digest),
                    "X-Refers-To-Page-ID": refers_to}
    else:
        block += payload
    headers |= {"Content-Type": "application/http; msgtype=response",
                "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def warc_records(source, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an open file, holding one record at a time."""
    data = b""
    while True:
        member, out = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                data = source.read(chunk)
                if not data:
                    if out:
                        raise ValueError("archive is cut short")
                    return
            out.append(member.decompress(data))
            data = member.unused_data
        head, _, block = b"".join(out).partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        block = block[:int(headers["Content-Length"])]
        if "sha256:" + hashlib.sha256(block).hexdigest() != headers["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block.partition(b"\r\n\r\n")[2]


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose body of ``least_bytes`` or more an earlier page has: ``id``, ``digest``, ``refers_to``."""
    bodies = pages.select("id", F.sha2(F.encode("html", "utf-8"), 256).alias("digest"), F.octet_length("html").alias("n"))
    bodies = bodies.where(f"n >= {int(least_bytes)} and id is not null")
    first = bodies.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    return (bodies.join(first.where("pages > 1"), "digest").where("id != refers_to")
            .select("id", "digest", "refers_to").distinct())


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_bytes: int = 100, file_bytes: int = 64 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page in id order; returns the manifest (``file``, ``records``, ``bytes``).

    A file is closed once it holds ``file_bytes`` of compressed records.  Bodies
    under ``least_bytes`` are never revisits.  A null body is empty, a null address
    becomes a placeholder, pages with a null id come first and are always whole.
    Of rows with one id and one body each is archived.  An empty table gives no file.
    """
    pages = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
    starts = shard_starts(pages, "id", F.octet_length("html").cast("bigint") + 400, 4 * file_bytes)
    # A page's revisit note travels as a row of its own that sorts in front of it,
    # so the bodies are shuffled once.
    notes = first_copies(pages, least_bytes).select(
        "id", F.col("digest").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to")
    rows = notes.unionByName(pages.withColumn("refers_to", F.lit(None).cast("bigint")))
    rows = rows.withColumn("is_page", F.col("html").isNotNull())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        shard, out, notes = None, None, {}

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"temporary": [temporary], "file": [f"pages-{shard:06d}-{roll:04d}.warc.gz"],
                                               "records": [records], "bytes": [size]})

        for batch in batches:
            for page_id, url, html, refers_to, is_page, here in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_page:
                    notes = {k: v for k, v in notes.items() if k[0] == page_id} | {(page_id, url): refers_to}
                    continue
                if out and (here != shard or size >= file_bytes):
                    yield close()
                    out, roll = None, roll + 1
                if here != shard:
                    shard, roll = here, 0
                if not out:
                    temporary, size, records = f"_temporary-{shard:06d}-{uuid.uuid4().hex}", 0, 0
                    out = store.open_output_stream(f"{path}/{temporary}", compression=None)
                payload = html.encode()
                digest = hashlib.sha256(payload).hexdigest()
                data = warc_record(page_id, url, payload, digest, notes.get((page_id, digest)), date)
                out.write(data)
                size, records = size + len(data), records + 1
        if out:
            yield close()

    written = by_shard(rows, "id", starts, ["is_page", "html", "url"]).mapInArrow(
        write, "temporary string, file string, records bigint, bytes bigint")
    return commit(written, folder)


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives: page_id, url, record_type (response or revisit),
    payload_bytes, payload_digest, refers_to, and html (null for a revisit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        number = lambda h, name: int(h[name]) if h.get(name) else None
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    rows, held = [], 0
                    for h, body in warc_records(source):
                        revisit = h["WARC-Type"] == "revisit"
                        rows.append((number(h, "X-Page-ID"), h["WARC-Target-URI"], "revisit" if revisit else "response",
                                     number(h, "X-Payload-Length"), h["WARC-Payload-Digest"].removeprefix("sha256:"),
                                     number(h, "X-Refers-To-Page-ID"), None if revisit else body.decode()))
                        held += len(body)
                        if held > 8 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(read, ", ".join(f"{n} {t}" for n, t in _COLUMNS.items()))


_COLUMNS = {"page_id": "bigint", "url": "string", "record_type": "string", "payload_bytes": "bigint",
            "payload_digest": "string", "refers_to": "bigint", "html": "string"}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_pydict({n: pa.array(c, kinds[t]) for (n, t), c in zip(_COLUMNS.items(), zip(*rows))})

"""Token-id files for training: one long id array with compressed boundaries.

A file holds the ids of consecutive documents, each with an end id, as one
array of little-endian integers, followed by a footer:

* the documents' ids (64-bit);
* the ends of the documents in the array, as an Elias-Fano code: the low bits of
  every end packed side by side, and the high bits as gaps in a bit vector, in
  all about 2 + log2(ids / documents) bits a document;
* a JSON description, its length, and a closing mark.

The position of the k-th one of the bit vector gives the k-th end, so any
document is found without a table of 64-bit offsets.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelens.llm.columns import texts
from pricelens.llm.shards import by_shard, commit, open_folder, shard_starts
from pricelens.llm.word_tokens import WordEncoder

MARK = b"TOKENS01"
_SAMPLE = 512


class EliasFano:
    """A rising sequence of n integers up to ``last``, with select."""

    def __init__(self, n: int, last: int, low: bytes, high: bytes):
        self.n, self.last = n, last
        self.low_bits = max(0, (last // n).bit_length() - 1) if n else 0
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        # Ones before every 512th byte of the bit vector: where select starts to count.
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), _SAMPLE)))]) \
            if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n, last = len(values), int(values[-1]) if len(values) else 0
        code = cls(n, last, b"", b"")
        bits = code.low_bits
        low = (values[:, None] >> np.arange(bits)) & 1
        high = np.zeros((last >> bits) + n, np.uint8)
        high[(values >> bits) + np.arange(n)] = 1
        return cls(n, last, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def _low(self, k: np.ndarray) -> np.ndarray:
        at = k[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1 if self.low_bits else at
        return (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, k: int) -> int:
        """The k-th value, from 0."""
        block = int(np.searchsorted(self.before, k, "right")) - 1
        part = np.unpackbits(self.high[block * _SAMPLE:(block + 1) * _SAMPLE], bitorder="little")
        place = block * _SAMPLE * 8 + int(np.flatnonzero(part)[k - self.before[block]])
        return (place - k) << self.low_bits | int(self._low(np.array([k]))[0])

    def values(self) -> np.ndarray:
        """All values."""
        k = np.arange(self.n)
        return (np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - k) << self.low_bits | self._low(k)


def _footer(ids: list, ends: np.ndarray, dtype: np.dtype) -> bytes:
    code = EliasFano.of(ends)
    known = np.array([x is not None for x in ids], bool)
    parts = [np.array([x or 0 for x in ids], "<i8").tobytes(), np.packbits(known).tobytes(),
             code.low.tobytes(), code.high.tobytes()]
    about = json.dumps({"documents": len(ids), "ids": code.last, "type": dtype.str,
                        "parts": [len(p) for p in parts]}).encode()
    return b"".join([*parts, about, struct.pack("<I", len(about)), MARK])


class TokenFile:
    """Reads one file: any document by its place in the file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        length, mark = struct.unpack("<I8s", source.read_at(12, size - 12))
        if mark != MARK:
            raise ValueError("not a token file, or cut short")
        about = json.loads(source.read_at(length, size - 12 - length))
        self.dtype = np.dtype(about["type"])
        at, parts = size - 12 - length - sum(about["parts"]), []
        for n in about["parts"]:
            parts.append(source.read_at(n, at) if n else b"")
            at += n
        n = about["documents"]
        self.ends = EliasFano(n, about["ids"], parts[2], parts[3])
        known = np.unpackbits(np.frombuffer(parts[1], np.uint8))[:n]
        self.doc_ids = [int(x) if k else None for x, k in zip(np.frombuffer(parts[0], "<i8"), known)]

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        start, end = self.ends.select(k - 1) if k else 0, self.ends.select(k)
        return self._ids(start, end)

    def _ids(self, start: int, end: int) -> np.ndarray:
        size = self.dtype.itemsize
        return np.frombuffer(self.source.read_at((end - start) * size, start * size), self.dtype)

    def batches(self, ids_at_once: int = 4_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of documents: the first one's place, their bounds, and the ids between."""
        bounds = np.concatenate([[0], self.ends.values()])
        k = 0
        while k < self.ends.n:
            stop = max(k + 1, int(np.searchsorted(bounds, bounds[k] + ids_at_once, "right")) - 1)
            yield k, bounds[k:stop + 1], self._ids(int(bounds[k]), int(bounds[stop]))
            k = stop


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 32 << 20) -> DataFrame:
    """Encode every text and write the ids in ascending id order.

    Returns the manifest: ``shard``, ``file``, ``documents``, ``ids`` and ``start``,
    the number of ids in earlier files.  A null or empty text has only its end id.
    Documents with a null id come first; those with equal ids are ordered by their
    text.  An empty table gives no file.  Shards hold about ``shard_bytes`` of text.
    """
    with open(tokenizer_file, encoding="utf-8") as fh:
        tokenizer = docs.sparkSession.sparkContext.broadcast(fh.read())
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    starts = shard_starts(rows, "id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8, shard_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, out = _encoder(tokenizer.value), None, None
        end = np.array([end_id], encoder.dtype).tobytes()
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)

        def close() -> pa.RecordBatch:
            bounds = np.cumsum(np.array(lengths, np.int64)) // encoder.dtype.itemsize
            out.write(_footer(ids, bounds, encoder.dtype))
            out.close()
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "temporary": [temporary],
                "file": [f"tokens-{shard:06d}.bin"], "documents": [len(ids)], "ids": [int(bounds[-1])]})

        for batch in batches:
            shards = np.asarray(batch.column(2))
            for here in np.unique(shards):
                part = batch.filter(pa.array(shards == here))
                if here != shard:
                    if out:
                        yield close()
                    shard, ids, lengths = int(here), [], []
                    temporary = f"_temporary-{shard:06d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{path}/{temporary}")
                found = [x + end for x in encoder.encode(texts(part.column(1)))]
                out.write(b"".join(found))
                ids += part.column(0).to_pylist()
                lengths += map(len, found)
        if out:
            yield close()

    written = by_shard(rows, "id", starts, ["text"]).mapInArrow(
        write, "shard int, temporary string, file string, documents bigint, ids bigint")
    manifest = commit(written, folder)
    # One row per file, so the running total over all of them is small work.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, ``start`` (ids of all documents before
    it) and ``token_ids`` (its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    file = TokenFile(source)
                    for k, bounds, ids in file.batches():
                        data, local = ids.astype("<u4").tobytes(), ((bounds - bounds[0]) * 4).tolist()
                        yield pa.RecordBatch.from_pydict({
                            id_col: pa.array(file.doc_ids[k:k + len(bounds) - 1], pa.int64()),
                            "start": pa.array(bounds[:-1] + base),
                            "token_ids": pa.array([data[i:j] for i, j in zip(local, local[1:])], pa.binary())})

    files = manifest.select("file", "start").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(read, f"`{id_col}` bigint, start bigint, token_ids binary")


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process, so that its known words serve later tasks too."""
    if hash(tokenizer) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[hash(tokenizer)] = WordEncoder(tokenizer)
    return _ENCODERS[hash(tokenizer)]

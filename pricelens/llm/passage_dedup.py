"""Removing passages that an earlier document has, byte for byte.

A passage repeats when some string of ``length`` bytes in it also starts in a
document with a smaller id.  Repeats are found in three steps:

1. Each window of ``length`` bytes is stood for by the 16 bytes in it with the
   smallest hash, its anchor.  Equal windows have equal anchors, so only windows whose
   anchor two documents share need comparing; most text goes no further.
2. The texts around shared anchors are grouped by anchor.  Texts equal to an earlier
   document's repeat as a whole.  The different ones are joined into one string, whose
   suffixes are sorted for its Burrows-Wheeler transform.  Common prefixes of
   neighbouring suffixes are derived breadth first, by increasing length: putting one
   character in front of intervals that share n bytes separates those that share
   n + 1.  The search stops at ``length``: what is not separated by then repeats.
3. Each document loses the bytes that its repeated windows cover.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.columns import utf8
from pricelens.llm.shingles import mix
from pricelens.plans.stores import stage
from pricelens.session import new_run_dir

GRAM = 16
# Bytes of text looked at together: small enough for the arrays made of them to stay in cache.
_SLICE = 1 << 18
_BLOCK = 1 << 16
_PLACE = np.uint64((1 << 24) - 1)
# 48 bits of an anchor's hash: enough to tell apart nearly all anchors of 100 TB, and a
# false match costs only a comparison.
_KEY = np.uint64((1 << 48) - 1)
_MULTIPLIER = 0x9E3779B97F4A7C15


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: its key, the text, first window and number of windows."""
    none = np.zeros(0, np.int64)
    width = length - GRAM + 1
    if len(data) < length:
        return none, none, none, none
    grams, n = data.astype(np.uint64) + np.uint64(1), 1
    while n < GRAM:
        grams = grams[:-n] * np.uint64(pow(_MULTIPLIER, n, 1 << 64)) + grams[n:]
        n *= 2
    grams = mix(grams)
    # With the place in the low bits, the least value is also the leftmost.
    least, n = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while n * 2 <= width:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    windows = len(grams) - width + 1
    place = (np.minimum(least[:windows], least[width - n:width - n + windows]) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.arange(windows) + length <= offsets[1:][text]
    first = inside.copy()
    first[1:] &= (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    start = np.flatnonzero(first)
    if not len(start):
        return none, none, none, none
    count = np.add.reduceat(inside.astype(np.int64), start)
    return (grams[place[start]] & _KEY).view(np.int64), text[start], start, count


def shares_prefix(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first bytes, and which of them differ from the one before
    within ``length`` bytes."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = padded[:n].copy()
    for k in range(1, 8):
        key = key << np.uint64(8) | padded[k:n + k]
    known, start = 8, key
    while True:
        order = np.argsort(key)
        sorted_ = key[order]
        new = np.concatenate([[False], sorted_[1:] != sorted_[:-1]])
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64)
        if known >= length or new[1:].all():
            break
        later = np.zeros(n, np.uint64)
        later[:-known] = rank[known:] + np.uint64(1)
        key = rank << np.uint64(32) | later
        known *= 2
    row = np.zeros(n + 1, np.int32)  # the last byte ends a text, so what follows it never counts
    row[order] = np.arange(n, dtype=np.int32)
    # The row of a row's suffix without its first byte: the transform's mapping, backwards.
    shorter = row[order + 1]
    # The first sort separates neighbours that differ within eight bytes.  From there on,
    # length by length, those whose shorter suffixes are separated.
    apart = np.concatenate([[True], start[order][1:] != start[order][:-1]])
    open_ = np.flatnonzero(~apart)
    low, high = shorter[open_ - 1], shorter[open_]
    for _ in range(8, length):
        interval = np.cumsum(apart, dtype=np.int32)
        split = interval[low] != interval[high]
        if not split.any():
            break  # no interval has grown shorter, so none will
        apart[open_[split]] = True
        open_, low, high = open_[~split], low[~split], high[~split]
    return order, apart


def repeated_windows(ids: np.ndarray, texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(text number, first window, end) of windows that a text with a smaller id has too."""
    sizes = np.array([len(t) + 1 for t in texts])
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # a byte that UTF-8 doesn't use
    order, apart = shares_prefix(joined, length)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(len(joined)) + length < ends[owner]
    whole_id = np.where(whole, ids[owner], np.iinfo(np.int64).max)[order]
    smallest = np.minimum.reduceat(whole_id, np.flatnonzero(apart))[np.cumsum(apart) - 1]
    repeats = np.zeros(len(joined) + 1, np.int8)
    repeats[order] = whole[order] & (smallest < whole_id)
    edge = np.flatnonzero(np.diff(repeats, prepend=0))
    return [(int(k), int(i), int(j)) for k, i, j in
            zip(owner[edge[::2]], edge[::2] - (ends - sizes)[owner[edge[::2]]], edge[1::2] - (ends - sizes)[owner[edge[::2]]])]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    _, offsets = utf8(batch.column(1))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _SLICE, "right")) - 1)
        part = batch.slice(start, stop - start)
        yield part, *utf8(part.column(1))
        start = stop


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of texts; a text too long for 24-bit places is read in overlapping pieces."""
    most = 1 << 23
    if len(data) <= most:
        yield anchors(data, offsets, length)
        return
    for k, (i, j) in enumerate(zip(offsets, offsets[1:])):
        for at in range(int(i), max(int(i) + 1, int(j) - length + 1), most):
            part = data[at:min(int(j), at + most + length - 1)]
            key, _, start, count = anchors(part, np.array([0, len(part)]), length)
            yield key, np.full(len(key), k), start + at, count


def whole_copies(docs: DataFrame) -> DataFrame:
    """Ids of texts that a smaller id has too."""
    texts = docs.select("id", F.sha2("text", 256).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return texts.join(first, "digest").where("id != first").select("id").distinct()


def find_repeats(docs: DataFrame, copies: DataFrame, length: int, hot: int = 50_000) -> DataFrame:
    """Windows of ``id``'s text that an earlier document has: ``id``, ``first``, ``end``.

    Texts of ``copies`` repeat as a whole and are not looked at.
    An anchor in more than ``hot`` places is too common to bring its texts together; its
    windows are then grouped by their own hash.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in _slices(batch):
                for key, text, _, _ in _pieces(data, offsets, length):
                    yield pa.RecordBatch.from_pydict({"id": part.column(0).take(pa.array(text)), "key": key})

    by_key = Window.partitionBy("key")
    shared = docs.mapInArrow(keys, "id bigint, key bigint").select(
        "id", "key", F.min("id").over(by_key).alias("low"), F.max("id").over(by_key).alias("high"),
        F.count(F.lit(1)).over(by_key).alias("n")).where("low < high")
    shared = shared.join(copies, "id", "left_anti").groupBy("id").agg(F.collect_list(F.when(F.col("n") <= hot, F.col("key"))).alias("keys"),
                                      F.collect_list(F.when(F.col("n") > hot, F.col("key"))).alias("hot"))
    # Written down, so that the anchors' shuffle needn't be kept.
    # Spark deletes shuffle files once the driver's garbage collection finds them unused;
    # asking for one keeps them from lying beside the larger shuffle that follows.
    shared = stage(shared, new_run_dir(docs.sparkSession, "shared_anchors"))
    gc.collect()
    docs.sparkSession.sparkContext._jvm.System.gc()

    def among(text: np.ndarray, key: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Which (text, key) pairs the texts' lists have."""
        sizes = np.asarray(lists.value_lengths().fill_null(0))
        salt = lambda t, k: mix(k.view(np.uint64) + t.astype(np.uint64) * np.uint64(_MULTIPLIER))
        listed = np.asarray(lists.flatten()).astype(np.int64)
        return np.isin(salt(text, key), salt(np.repeat(np.arange(len(lists)), sizes), listed))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(2)))
            for part, data, offsets in _slices(batch):
                for key, text, start, count in _pieces(data, offsets, length):
                    common = among(text, key, part.column(3))
                    use = among(text, key, part.column(2)) & ~common
                    many = np.repeat(np.flatnonzero(common), count[common])
                    each = start[many] + np.arange(len(many)) - np.repeat(np.cumsum(count[common]) - count[common], count[common])
                    text, count = np.concatenate([text[use], text[many]]), np.concatenate([count[use], np.ones(len(many), np.int64)])
                    start, sizes = np.concatenate([start[use], each]), count + length - 1
                    ends = np.concatenate([[0], np.cumsum(sizes)])
                    taken = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], sizes)]
                    found = pa.Array.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(taken))])
                    own = np.zeros(len(many), np.int64)
                    for k in range(length if len(many) else 0):
                        own = own * 1_000_003 + data[each + k]
                    yield pa.RecordBatch.from_pydict({
                        "key": np.concatenate([key[use], own]), "id": part.column(0).take(pa.array(text)),
                        "first": start - offsets[text], "windows": count, "text": found})

    around = docs.join(shared, "id", "left").select("id", "text", "keys", "hot").mapInArrow(
        contexts, "key bigint, id bigint, first bigint, windows bigint, text binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        group: list[tuple[int, int, bytes]] = []
        size, group_key, before = 0, None, (None, None, None)

        def settle() -> None:
            """Take up an anchor's texts; one that is alone has nothing to be compared with."""
            nonlocal size, group
            if any(t != group[0][2] for _, _, t in group[1:]):
                held.extend(group)
                size += sum(len(t) for _, _, t in group)
            group = []

        def compared() -> pa.RecordBatch:
            found = repeated_windows(np.array([i for i, _, _ in held]), [t for _, _, t in held], length)
            columns = zip(*((held[k][0], held[k][1] + i, held[k][1] + j) for k, i, j in found)) if found else ((),) * 3
            return pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in zip(("id", "first", "end"), columns)})

        for batch in batches:
            if not batch.num_rows:
                continue
            key, ids, first, windows = (np.asarray(c) for c in batch.columns[:4])
            texts = batch.column(4)
            same = np.zeros(len(key), bool)
            same[1:] = (key[1:] == key[:-1]) & np.asarray(pc.equal(texts.slice(1), texts.slice(0, len(key) - 1)))
            same[0] = (key[0], texts[0].as_py()) == before[:2]
            run = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
            earliest = ids[run]
            if same[0]:
                earliest[:int(np.argmin(same)) if not same.all() else None] = before[2]
            before = int(key[-1]), texts[-1].as_py(), int(earliest[-1])
            whole = same & (ids > earliest)  # an earlier document has all of it
            yield pa.RecordBatch.from_pydict({"id": ids[whole], "first": first[whole], "end": (first + windows)[whole]})
            # Anchors with one text have nothing to be compared; only the first and the last
            # anchor of a batch can have more texts in other batches.
            anchor = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            several = np.bincount(anchor, ~same) > 1
            several[[0, -1]] = True
            rest = np.flatnonzero(~whole & several[anchor])
            for k, i, f, t in zip(key[rest].tolist(), ids[rest].tolist(), first[rest].tolist(), texts.take(pa.array(rest)).to_pylist()):
                if k != group_key:
                    if group:
                        settle()
                    if size > _BLOCK:
                        yield compared()
                        held.clear()
                        size = 0
                    group_key = k
                group.append((i, f, t))
        if group:
            settle()
        if held:
            yield compared()

    return around.repartition("key").sortWithinPartitions("key", "text", "id").mapInArrow(
        compare, "id bigint, first bigint, end bigint")


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document
    with a smaller id.

    Texts count as UTF-8 bytes, judged as they came in.  Returns the id column, ``n_bytes``,
    ``n_removed``, ``spans`` (start and end of each removed run) and ``kept`` (the remaining
    bytes).  A null text is empty.  Rows with a null id are left out; rows with one id are
    one source for others and lose the same windows, as far as their texts reach.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    copies = stage(whole_copies(docs), new_run_dir(docs.sparkSession, "whole_copies"))
    repeats = find_repeats(docs, copies, length).groupBy("id").agg(
        F.collect_list("first").alias("first"), F.collect_list("end").alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, first, end in zip(*(c.to_pylist() for c in batch.columns[1:])):
                data = (text or "").encode()
                change = np.zeros(len(data) + 1, np.int64)
                if first and len(data) >= length:
                    np.add.at(change, np.minimum(first, len(data)), 1)
                    np.add.at(change, np.minimum(np.array(end) + length - 1, len(data)), -1)
                gone = np.cumsum(change) > 0
                edge = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                spans.append([{"start": i, "end": j} for i, j in zip(edge[::2], edge[1::2])])
                kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes() if edge else data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    # A copy's windows all repeat; windows past a text's end cover nothing.
    everything = copies.select("id", F.array(F.lit(0).cast("bigint")).alias("first"),
                               F.array(F.lit(1 << 40)).alias("end"))
    return docs.join(repeats.unionByName(everything), "id", "left").select("id", "text", "first", "end").mapInArrow(
        cut, f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")

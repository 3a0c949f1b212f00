"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are identical) that is
at least four periods long and that no neighbouring word extends.  Runs are found by seed
and extend.  On the diagonal of lag q, a run matches itself over at least three periods, so
any k words of it with q <= k < 2q come back exactly q words later, and not sooner.  For
k = 1, 2, 4, ... the k-grams of each text are therefore indexed, and every gram that comes
back after more than k/2 and at most k words is a seed on the diagonal of that lag.  A seed
that starts within what earlier seeds of its lag have covered adds nothing; what is left is
extended to both sides.

Grams are numbered exactly, by the numbers of their halves, and only grams that recur in
their text are looked at again when k doubles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.columns import slices, utf8

_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_SLICE = 1 << 22


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every word's number (the same for identical words), first byte and end, and the words before each text.

    Words are runs of bytes other than space and \\t to \\r, within one text.
    """
    apart = _BREAK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~apart
    start = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], apart[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | np.concatenate([apart[1:], [True]]))) + 1
    lengths = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(lengths), pa.py_buffer(np.ascontiguousarray(data[inside]))])
    number = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    return number, start, end, np.searchsorted(start, offsets)


def seeds(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams that come back after about their own length: the lag, the place and the gram's length."""
    lags, places, lengths = [], [], []
    at, gram, k = np.arange(len(word)), word, 1
    number = np.zeros(len(word), np.int64)
    while len(at):
        order = np.argsort(gram, kind="stable")
        place, gram = at[order], gram[order]
        new = np.concatenate([[True], gram[1:] != gram[:-1]])
        number[place] = np.cumsum(new)
        again = np.flatnonzero(~new[1:] & (text[place[1:]] == text[place[:-1]]))
        lag = place[again + 1] - place[again]
        near = (lag > k // 2) & (lag <= k)
        lags.append(lag[near])
        places.append(place[again[near]])
        lengths.append(np.full(near.sum(), k))
        recurs = np.zeros(len(word), bool)
        recurs[place[again]] = recurs[place[again + 1]] = True
        at = np.flatnonzero(recurs[:-k] & recurs[k:] & (text[:-k] == text[k:]))
        gram = number[at] << 32 | number[at + k]
        k *= 2
    return tuple(np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for c in (lags, places, lengths))


def find_runs(word: np.ndarray, text: np.ndarray, least_words: int = 6, times: int = 4) -> np.ndarray:
    """Start, length and period of every run, by start and then period.

    ``word`` holds the words' numbers and ``text`` the number of each word's text.
    """
    lag, place, length = seeds(word, text)
    order = np.lexsort((place, lag))
    lag, start, end = lag[order], place[order], (place + length)[order]
    # Seeds of one lag have one length, so what they have covered ends with the last of them.
    new = np.ones(len(lag), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (start[1:] > end[:-1]) | (text[start[1:]] != text[start[:-1]])
    first = np.flatnonzero(new)
    lag, start, end = lag[first], start[first], end[np.append(first[1:], len(end)) - 1] if len(first) else end
    while True:
        before = np.maximum(start - 1, 0)
        grows = (start > 0) & (text[before] == text[start]) & (word[before] == word[before + lag])
        if not grows.any():
            break
        start = start - grows
    while True:
        after = np.minimum(end + lag, len(word) - 1)
        grows = (end + lag < len(word)) & (text[after] == text[start]) & (word[after] == word[after - lag])
        if not grows.any():
            break
        end = end + grows
    runs = np.unique(np.column_stack([start, lag, end - start + lag]), axis=0)[:, [0, 2, 1]]
    return runs[runs[:, 1] >= np.maximum(least_words, times * runs[:, 2])]


def _collapse(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    change = np.zeros(len(data) + 1, np.int8)
    change[start[keep]] += 1
    change[end[keep]] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    joined = keep & (kept_before[:-1] > kept_before[before[:-1]][text])  # not its text's first
    space = start[joined] - 1  # a word that isn't its text's first has white space in front
    taken[space] = True
    data = data.copy()
    data[space] = 0x20
    sizes = np.where(keep, end - start + joined, 0)
    total = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_string(), len(before) - 1, [
        None, pa.py_buffer(total[before]), pa.py_buffer(np.ascontiguousarray(data[taken]))]).cast(pa.string())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of repeated words and keep only its first period.

    Returns one row per input row: the id column, ``runs`` (``start`` and ``length`` in
    words, numbered from 0, and ``period``; by start, then period) and ``collapsed``, the
    words outside of repetitions joined by single spaces.  Null texts, empty texts and
    texts without words have no runs and collapse to an empty text.  Rows with equal or
    null ids are treated like any other; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            data, offsets = utf8(part.column(1))
            word, start, end, before = split_words(data, offsets)
            text = np.repeat(np.arange(part.num_rows), np.diff(before))
            runs = find_runs(word, text) if len(word) else np.zeros((0, 3), np.int64)
            first, length, period = runs.T
            change = np.zeros(len(word) + 1, np.int64)
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            keep = np.cumsum(change[:-1]) == 0
            owner = text[first]
            found = pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(c)) for c in (first - before[owner], length, period)],
                names=["start", "length", "period"])
            bounds = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                id_col: part.column(0), "runs": pa.ListArray.from_arrays(pa.array(bounds), found),
                "collapsed": _collapse(data, start, end, before, keep)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")

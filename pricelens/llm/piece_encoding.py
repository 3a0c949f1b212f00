"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text becomes pieces by repeatedly merging the adjacent pair of symbols whose
joined piece has the highest score, leftmost first among equal scores: an
agenda of pairs ordered by score.  Characters without a piece fall back to
their UTF-8 byte pieces.

No piece of such a vocabulary has a space mark after another character, so
merges never cross from one word to the next.  Each distinct word is therefore
merged once per batch, all words of a batch side by side, and kept for later
batches.  Every newly merged word is checked against the sentencepiece library;
should they differ, the library's ids are used and the document says so in
``matches_library``.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from pricelens.llm.columns import lists, look_up, map_batches, texts

SPACE = "▁"
# Words with more characters are merged one by one with a heap, so that a text
# without spaces costs n log n rather than n squared.
LONG_WORD = 48
_NONE = np.iinfo(np.int32).max


def model_path(folder: str | None = None) -> str:
    """The 32,000-piece model in a tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceMerger:
    """Encodes words with the pieces and scores of one model."""

    def __init__(self, model: bytes, keep_words: int = 250_000):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        special = {i for i in range(n) if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)}
        names = [sp.id_to_piece(i) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(names) if i not in special}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_fallback = all(sp.is_byte(i) for i in self.bytes)
        self.unknown = sp.unk_id()
        # What each id decodes to.  Control pieces decode to nothing.
        self.decoded = [b"" if sp.is_control(i) else p.encode() for i, p in enumerate(names)]
        if self.byte_fallback:
            for b, i in enumerate(self.bytes):
                self.decoded[i] = bytes([b])
        self.decoded[self.unknown] = " ⁇ ".encode()
        # Symbols are pieces, and characters that occur only inside pieces.
        self.symbols = dict(self.ids)
        for p in self.ids:
            for c in p:
                self.symbols.setdefault(c, len(names) + len(self.symbols))
        scores = np.array([sp.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = {}
        for p, i in self.ids.items():
            for k in range(1, len(p)):
                a, b = self.symbols.get(p[:k]), self.symbols.get(p[k:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = (int(rank[i]), i)
        keys = sorted(pairs)
        self.pairs = pairs
        self.keys = np.array(keys + [np.iinfo(np.int64).max], np.int64)
        self.ranks = np.array([pairs[k][0] for k in keys] + [_NONE], np.int32)
        self.merged = np.array([pairs[k][1] for k in keys] + [-1], np.int64)
        # Where texts may be cut without changing the result.
        cut = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        line = not any("\n" in p and p != "\n" for p in self.ids)
        self.words = re.compile(
            f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if cut and line else
            f"{SPACE}*[^{SPACE}]+|{SPACE}+" if cut else "(?s:.+)")
        self.keep_words = keep_words
        self.known: dict[str, bytes] = {}
        self.differ: set[str] = set()

    def _look_up(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of symbol pairs; pairs that don't merge rank last."""
        key = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.searchsorted(self.keys, key)
        at = np.where(self.keys[at] == key, at, len(self.keys) - 1)
        return self.ranks[at], self.merged[at]

    def _merge_side_by_side(self, words: list[str]) -> list[bytes]:
        """Ids of words of similar length, each round merging every word's best pair."""
        width = max(map(len, words))
        chars = np.full((len(words), width + 1), -1, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        inside = np.arange(width + 1)[None, :] < lengths[:, None]
        points, back = np.unique(points, return_inverse=True)
        chars[inside] = np.array([self.symbols.get(chr(c), -2 - c) for c in points.tolist()], np.int64)[back]
        final = sym = chars
        rank, merged = self._look_up(sym[:, :-1], sym[:, 1:])
        rows = np.arange(len(words))
        columns = np.arange(width)[None, :]
        while len(rows):
            best = rank.argmin(axis=1)
            go = rank[np.arange(len(rows)), best] != _NONE
            if not go.all():
                final[rows[~go]] = sym[~go]
                rows, sym, rank, merged, best = rows[go], sym[go], rank[go], merged[go], best[go]
            each = np.arange(len(rows))
            if sym is final:
                sym = sym.copy()
            sym[each, best] = merged[each, best]
            # Close the gap that the right-hand symbol leaves.
            later = columns > best[:, None]
            for table, end in ((sym, -1), (rank, _NONE), (merged, -1)):
                gap = later[:, :table.shape[1] - 1]
                np.copyto(table[:, :-1], table[:, 1:].copy(), where=gap)
                table[:, -1] = end
            for at in (np.maximum(best - 1, 0), best):
                rank[each, at], merged[each, at] = self._look_up(sym[each, at], sym[each, at + 1])
        left = final != -1
        ends = np.cumsum(left.sum(axis=1)) * 4
        data = final[left].astype(np.int32).tobytes()
        ids = [data[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]
        for r in np.flatnonzero(((final < -1) | (final >= len(self.decoded))).any(axis=1)):
            ids[r] = self._ids(final[r][left[r]])
        return ids

    def _merge_long(self, word: str) -> np.ndarray:
        """Symbols of one long word, from a heap of pairs over a linked list."""
        sym = [self.symbols.get(c, -2 - ord(c)) for c in word]
        before, after = list(range(-1, len(sym) - 1)), [*range(1, len(sym)), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and sym[i] >= 0 and sym[j] >= 0:
                if pair := self.pairs.get(sym[i] << 32 | sym[j]):
                    heapq.heappush(agenda, (pair[0], i, sym[i], sym[j], pair[1]))

        for i in range(len(sym) - 1):
            add(i, i + 1)
        while agenda:
            _, i, a, b, piece = heapq.heappop(agenda)
            j = after[i]
            if sym[i] != a or j < 0 or sym[j] != b:
                continue  # one of the two has been merged since
            sym[i], sym[j] = piece, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            add(before[i], i)
            add(i, after[i])
        return np.array([s for s in sym if s != -1], np.int64)

    def _ids(self, symbols: np.ndarray) -> bytes:
        """Ids of final symbols; a character without a piece becomes its bytes."""
        if len(symbols) and (symbols.min() < 0 or symbols.max() >= len(self.decoded)):
            inner = {v: k for k, v in self.symbols.items() if v >= len(self.decoded)}
            out: list[int] = []
            for s in symbols.tolist():
                if 0 <= s < len(self.decoded):
                    out.append(s)
                    continue
                char = inner[s] if s >= 0 else chr(-2 - s)
                out += [self.bytes[b] for b in char.encode()] if self.byte_fallback else [self.unknown]
            symbols = np.array(out)
        return symbols.astype(np.int32).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Merge new words and check them against the library."""
        words.sort(key=len)
        start = 0
        while start < len(words) and len(words[start]) <= LONG_WORD:
            end = start
            while end < len(words) and end - start < 8192 and len(words[end]) <= min(LONG_WORD, len(words[start]) + 2):
                end += 1
            part = words[start:end]
            self.known.update(zip(part, self._merge_side_by_side(part)))
            start = end
        for w in words[start:]:
            self.known[w] = self._ids(self._merge_long(w))
        # The line break in front keeps the library's own leading space away from the word.
        lead = len(self.library.encode("\n"))
        for w, ids in zip(words, self.library.encode(["\n" + w for w in words], num_threads=1)):
            if (theirs := array("i", ids[lead:]).tobytes()) != self.known[w]:
                self.known[w] = theirs
                self.differ.add(w)

    def encode(self, batch: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of whole texts, without begin or end ids, and whether the library agreed."""
        find = self.words.findall
        split = [find(SPACE + t.replace(" ", SPACE)) if t else [] for t in batch]
        if len(self.known) > self.keep_words:
            self.known.clear()
            self.differ.clear()
        ids = [np.frombuffer(b"".join(x), np.int32) for x in look_up(split, self.known, self._learn)]
        agree = [not self.differ or self.differ.isdisjoint(words) for words in split]
        return ids, agree

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, as the library's ``decode``: space marks become
        spaces, and the one that encoding put in front goes."""
        text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  keep_words: int = 250_000) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: the id column, ``token_ids`` (array of int),
    ``decoded`` (text) and ``matches_library``.  A null text counts as empty: no
    ids and an empty decoded text.  Rows with equal or null ids are encoded like
    any other, and other columns are ignored.

    ``keep_words`` bounds each Python worker's table of known words; when it is
    full it starts anew, which costs time and changes no result.
    """
    with open(model_file, "rb") as fh:
        model = docs.sparkSession.sparkContext.broadcast(fh.read())

    def make():
        merger = _merger(model.value, keep_words)

        def step(batch: pa.RecordBatch) -> dict:
            ids, agree = merger.encode(texts(batch.column(1)))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            return {
                id_col: batch.column(0),
                "token_ids": lists(np.concatenate(ids).astype(np.int32), ends),
                "decoded": pa.array(map(merger.decode, ids), pa.string()),
                "matches_library": agree,
            }
        return step

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col),
                       f"`{id_col}` {id_type}, token_ids array<int>, decoded string, matches_library boolean",
                       make)


_MERGERS: dict[tuple[int, int], PieceMerger] = {}


def _merger(model: bytes, keep_words: int) -> PieceMerger:
    """One merger per worker process, so that its known words serve later tasks too."""
    key = (hash(model), keep_words)
    if key not in _MERGERS:
        _MERGERS.clear()
        _MERGERS[key] = PieceMerger(model, keep_words)
    return _MERGERS[key]

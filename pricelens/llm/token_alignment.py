"""How the tokens of two tokenizers line up on the same texts.

The first tokenizer (A) is a byte-level BPE of the tokenizers library, the second (B) a
SentencePiece model.  Both cover a space and the text with byte ranges of their own.  Bytes
where a token of either ends are cuts; the tokens between two cuts form a group, and every
A token of a group is linked with every B token of it.

All texts of a batch are merged in lockstep: a vector holds one pair of pointers for each,
every step moves the pointer whose token ends first, or both at a cut, and texts that have
ended leave the vector.

Neither vocabulary has a token that goes on past a space between two ordinary characters,
so stretches between such spaces are tokenized once per worker and kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.columns import slices, texts
from pricelens.plans.stores import stage
from pricelens.session import new_run_dir

SPACE = "▁"
_PLAIN = "!-~À-ɏ"
STRETCH = re.compile(f" ?(?:[^ ]+|(?<![{_PLAIN}]) | (?![{_PLAIN}]))+")
WORD = re.compile(f" [{_PLAIN}]+").fullmatch
# How a byte-level vocabulary is told to split texts, and the split that this stands for.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SLICE = 1 << 20


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the SentencePiece vocabulary in a tokenizer folder (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def vocabulary_size(model_file: str) -> int:
    """The number of pieces of a SentencePiece model."""
    return sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size()


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for
    the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenPair:
    """Both tokenizers' ids of texts, and the bytes of every id."""

    def __init__(self, tokenizer: str, model: bytes, keep_stretches: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte = byte_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte.get(c, 0x3F) for c in token)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_size, self.b_size = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        self.plain = self._plain_encoder(json.loads(tokenizer), byte)
        self.writer = GroupWriter(max(len(self.a_bytes), len(self.b_bytes)))
        self.keep_stretches = keep_stretches
        self.forget()

    def forget(self) -> None:
        self.a_known: dict[str, bytes] = {}
        self.b_known: dict[str, bytes] = {}
        self.lossy: set[str] = set()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def _plain_encoder(self, tokenizer: dict, byte: dict[str, int]):
        """A's ids of ordinary words, several times faster than from its own library.

        That takes a vocabulary whose ids follow the order of its merges.
        """
        ids = tokenizer["model"]["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in tokenizer["model"]["merges"]]
        if merged != sorted(merged) or tokenizer["pre_tokenizer"] != BYTE_LEVEL:
            return lambda joined: [e.ids for e in self.a.encode_batch_fast(joined, add_special_tokens=False)]
        ranks = {bytes(byte[c] for c in t): i for t, i in ids.items()}
        fast = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        return lambda joined: list(map(fast.encode_ordinary, joined))

    def _learn(self, stretches: list[str]) -> None:
        """Tokenize new stretches, ordinary words many at a time: the space keeps them apart."""
        words = [s for s in stretches if WORD(s)]
        joint = [words[i:i + 256] for i in range(0, len(words), 256)]
        joined = list(map("".join, joint))
        alone = list(set(stretches).difference(words))
        for group, text, x, y in zip(joint, joined, self.plain(joined), self.b.encode([s[1:] for s in joined], num_threads=1)):
            ends = np.cumsum([len(s.encode()) for s in group])
            cuts = []
            for ids, size, table in ((x, self.a_size, self.a_bytes), (y, self.b_size, self.b_bytes)):
                end = np.cumsum(size[ids])
                at = np.searchsorted(end, ends)
                if b"".join(map(table.__getitem__, ids)) == text.encode() and (end[at] == ends).all():
                    cuts.append([0, *((at + 1) * 4).tolist()])
            if len(cuts) < 2:
                alone += group
                continue
            for known, ids, at in zip((self.a_known, self.b_known), (x, y), cuts):
                ids = np.array(ids, np.int32).tobytes()
                known.update(zip(group, [ids[i:j] for i, j in zip(at, at[1:])]))
        a = self.a.encode_batch_fast(alone, add_special_tokens=False)
        for s, x, y in zip(alone, a, self.b.encode([s[1:] for s in alone], num_threads=1)):
            self.a_known[s], self.b_known[s] = (np.array(ids, np.int32).tobytes() for ids in (x.ids, y))
            if not (b"".join(map(self.a_bytes.__getitem__, x.ids)) == s.encode() == b"".join(map(self.b_bytes.__getitem__, y))):
                self.lossy.add(s)

    def encode(self, batch: list[str]) -> tuple[list[bytes], list[bytes]]:
        """A's and B's 32-bit ids of a space and each text; none where a tokenizer loses bytes, or the text is empty."""
        if len(self.a_known) > self.keep_stretches:
            self.forget()
        split = [STRETCH.findall(" " + t) if t else [] for t in batch]
        if new := {s for stretches in split for s in stretches if s not in self.a_known}:
            self._learn(list(new))
        if self.lossy:
            split = [stretches if self.lossy.isdisjoint(stretches) else [] for stretches in split]
        return tuple([b"".join(map(known.__getitem__, s)) for s in split] for known in (self.a_known, self.b_known))


def _starts(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray, b_first: np.ndarray,
            every: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of all texts, and of later parts of long ones, begun at common ends."""
    a = np.arange(every, len(a_end), every)
    b = np.searchsorted(b_end, a_end[a - 1])
    common = b_end[b] == a_end[a - 1]
    return np.union1d(a_first, a[common]), np.union1d(b_first, b[common] + 1)


def merge_ends(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which A tokens and which B tokens end at a cut.

    Ends count bytes through all texts of the batch; ``a_first`` and ``b_first`` are the
    first tokens of each text, none of them empty.
    """
    a_cut, b_cut = np.zeros(len(a_end), bool), np.zeros(len(b_end), bool)
    i, j = _starts(a_end, b_end, a_first, b_first)
    stop = np.append(i[1:], len(a_end))
    while len(i):
        a, b = a_end[i], b_end[j]
        cut = a == b
        a_cut[i[cut]] = b_cut[j[cut]] = True
        i = i + (a <= b)
        j = j + (b <= a)
        if not (going := i < stop).all():
            i, j, stop = i[going], j[going], stop[going]
    return a_cut, b_cut


def group_links(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, n_b: int,
                large: int = 1024) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs (A's id * n_b + B's id), their group and how often they are linked there.

    Groups are given by their bounds.  Small ones list every link; in those with more than
    ``large`` links, equal ids are counted first.
    """
    n_in_a, n_in_b = np.diff(a_groups), np.diff(b_groups)
    links = n_in_a * n_in_b
    small = np.flatnonzero(links <= large)
    group = np.repeat(small, links[small])
    k = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    pairs = [a[a_groups[group] + k // n_in_b[group]] * n_b + b[b_groups[group] + k % n_in_b[group]]]
    groups, counts = [group], [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(links > large):
        x, n_x = np.unique(a[a_groups[g]:a_groups[g + 1]], return_counts=True)
        y, n_y = np.unique(b[b_groups[g]:b_groups[g + 1]], return_counts=True)
        pairs.append((x[:, None] * n_b + y).ravel())
        counts.append((n_x[:, None] * n_y).ravel())
        groups.append(np.full(len(pairs[-1]), g))
    return np.concatenate(pairs), np.concatenate(groups), np.concatenate(counts)


class GroupWriter:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``, the ids of A and B in order."""

    def __init__(self, ids: int):
        self.digits = np.char.zfill(np.arange(ids).astype("S"), len(str(ids - 1))).view(np.uint8).reshape(ids, -1)
        self.zeros = self.digits.shape[1] - np.char.str_len(np.arange(ids).astype("S"))

    def write(self, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray,
              group_of: np.ndarray) -> pa.Array:
        """One text per row; ``group_of`` holds the bounds of the rows' groups."""
        # Where A's and B's tokens stand once each group has A's first.
        a_at = np.arange(len(a)) + np.repeat(b_groups[:-1], np.diff(a_groups))
        b_at = np.arange(len(b)) + np.repeat(a_groups[1:], np.diff(b_groups))
        ids = np.empty(len(a) + len(b), np.int64)
        ids[a_at], ids[b_at] = a, b
        width = self.digits.shape[1]
        text = np.empty((len(ids), width + 1), np.uint8)
        text[:, :width] = self.digits[ids]
        text[:, width] = ord(",")
        ends = a_groups + b_groups  # tokens of both up to each group
        text[a_at[a_groups[1:] - 1], width] = ord("|")
        text[ends[1:] - 1, width] = ord(";")
        taken = np.arange(width + 1) >= self.zeros[ids][:, None]
        last = ends[group_of[1:][np.diff(group_of) > 0]] - 1
        taken[last, width] = False  # nothing follows a row's last group
        size = width + 1 - self.zeros[ids]
        size[last] -= 1
        size = np.concatenate([[0], np.cumsum(size)])
        return pa.Array.from_buffers(pa.string(), len(group_of) - 1, [
            None, pa.py_buffer(size[ends[group_of]].astype(np.int32)), pa.py_buffer(text[taken])])


def _list(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenize every text with both tokenizers and link their tokens.

    Returns one row per input row: the id column, ``n_a``, ``n_b`` and ``n_groups``,
    ``groups`` (the ids of every group as text, ``a1,a2|b1;a3|b2,b3``), ``pairs`` (the
    distinct linked id pairs as A's id times B's vocabulary size plus B's id) and ``links``
    (how often each is linked).  Null and empty texts, and texts of which a tokenizer doesn't keep every
    byte, have no tokens.  Rows with equal or null ids are treated like any other; other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as tokenizer, open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((tokenizer.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _pair(*files.value)
        n_b = len(coder.b_bytes)
        for part in slices(batches, _SLICE):
            coded = coder.encode(texts(part.column(1)))
            a, b = (np.frombuffer(b"".join(ids), np.int32).astype(np.int64) for ids in coded)
            a_of, b_of = (np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int64) for ids in coded)
            full = np.flatnonzero(np.diff(a_of))
            a_cut, b_cut = merge_ends(np.cumsum(coder.a_size[a]), np.cumsum(coder.b_size[b]), a_of[full], b_of[full])
            a_groups, b_groups = (np.concatenate([[0], np.flatnonzero(cut) + 1]) for cut in (a_cut, b_cut))
            group_of = np.searchsorted(a_groups, a_of)
            pair, group, count = group_links(a, b, a_groups, b_groups, n_b)
            row = np.repeat(np.arange(part.num_rows), np.diff(group_of))[group]
            order = np.argsort(row << 40 | pair)
            row, pair, count = row[order], pair[order], count[order]
            new = np.ones(len(pair), bool)
            new[1:] = (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])
            first = np.flatnonzero(new)
            bounds = np.searchsorted(row[first], np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                id_col: part.column(0), "n_a": np.diff(a_of), "n_b": np.diff(b_of), "n_groups": np.diff(group_of),
                "groups": coder.writer.write(a, b, a_groups, b_groups, group_of), "pairs": _list(pair[first], bounds),
                "links": _list(np.add.reduceat(count, first) if len(first) else count, bounds)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups string, "
             "pairs array<bigint>, links array<bigint>")


_PAIRS: dict[int, TokenPair] = {}


def _pair(tokenizer: str, model: bytes) -> TokenPair:
    """One pair per worker process, so that its known stretches serve later tasks too."""
    key = hash((tokenizer, model))
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = TokenPair(tokenizer, model)
    return _PAIRS[key]


def add_pair_counts(aligned: DataFrame, n_b: int, frequent: int = 8) -> DataFrame:
    """Add how common each row's linked pairs are in the whole corpus.

    A pair's count is the number of rows that hold it.  Adds ``n_best`` (links whose count is
    the highest of their A id, ties included) and ``count_sum`` (counts summed over links),
    and leaves ``pairs`` and ``links`` out.

    Every A id's ``frequent`` most common pairs are looked up in memory: their number is
    bounded by A's vocabulary, whatever the corpus.  Only the links of rarer pairs are
    shuffled to their counts.
    """
    spark = aligned.sparkSession
    out = new_run_dir(spark, "token_pairs")
    aligned = stage(aligned.withColumn("_row", F.monotonically_increasing_id()), f"{out}/rows")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    of_a = Window.partitionBy(F.expr(f"pair div {n_b}"))  # at most n_b pairs each
    counts = stage(counts.select(
        "pair", "n", (F.col("n") == F.max("n").over(of_a)).cast("int").alias("best"),
        F.row_number().over(of_a.orderBy(F.desc("n"), "pair")).alias("place")), f"{out}/counts")

    links = aligned.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("times"))))
    common = F.broadcast(counts.where(F.col("place") <= frequent).select("pair", "n", "best"))
    rare = counts.where(F.col("place") > frequent).select("pair", "n", "best")
    sums = F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    # Rows lie together in the table, so their sums are small before they are shuffled.
    known = links.join(common, "pair").groupBy("_row").agg(*sums)
    others = links.join(common, "pair", "left_anti").join(rare, "pair").groupBy("_row").agg(*sums)
    total = known.unionByName(others).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "links").join(total, "_row", "left").drop("_row").withColumns({
        "n_best": F.coalesce("n_best", F.lit(0)), "count_sum": F.coalesce("count_sum", F.lit(0))})

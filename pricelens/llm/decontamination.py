"""Finding benchmark items in training documents.

The items form an inverted index with BM25 weights, cut into blocks that know
their largest weight.  Every passage of every document is a query: block-max WAND
skips the items that cannot be there and returns all others.  What it returns is
then verified: the item's question and its answer must both be there, and a changed
word counts as one word of them.

Weights are divided by the least score that an item keeps when as many of its words
are changed as may be, so that one threshold, 1, fits all items and loses none.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import map_batches, texts

_WORD = re.compile(r"\w+")
_BLOCK = 32
_END = 1 << 62
_TABLE = 1 << 23


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _runs(sequence: list[int], n: int) -> set[tuple[int, ...]]:
    """Runs of n words; a shorter sequence is one run."""
    return {tuple(sequence[i:i + n]) for i in range(max(1, len(sequence) - n + 1))} if sequence else set()


def _edits(part: dict[int, int], n: int, passage: list[int]) -> int:
    """Fewest words to change, add or leave out for a part of n words to stand in the passage.

    ``part`` has each word's places as bits; a column of the table of distances is kept
    as the bits of its steps up and down (Myers 1999).
    """
    every, last = (1 << n) - 1, 1 << (n - 1)
    up, down, edits, least = every, 0, n, n
    for word in passage:
        same = part.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | (every & ~(across | up)), up & across
        if more & last:
            edits += 1
        elif fewer & last:
            edits -= 1
            least = min(least, edits)
        more, fewer, same = more << 1, fewer << 1, same | down
        up, down = (fewer | ~(same | more)) & every, more & same & every
    return least


class ItemIndex:
    """BM25 inverted index of (item id, question, answer).

    An item is found where ``least_overlap`` of its question and of its answer are there.
    """

    def __init__(self, items: list[tuple[int, str, str]], k1: float = 1.2, b: float = 0.75, run: int = 5,
                 least_overlap: float = 0.8):
        items = [(i, q, a) for i, q, a in items if words(q) or words(a)]
        split = [(words(q), words(a)) for _, q, a in items]
        self.ids, self.run, self.least_overlap = [i for i, _, _ in items], run, least_overlap
        self.terms: dict[str, int] = {}
        for q, a in split:
            for w in q + a:
                self.terms.setdefault(w, len(self.terms))
        self.sequences = [tuple([self.terms[w] for w in part] for part in pair) for pair in split]
        self.checks = [tuple(_runs(part, run) for part in pair) for pair in self.sequences]
        self.places = [tuple({t: sum(1 << k for k, u in enumerate(part) if u == t) for t in set(part)} for part in pair)
                       for pair in self.sequences]
        lengths = [len(q) + len(a) for q, a in split]
        self.longest = max(lengths, default=1)
        mean = sum(lengths) / max(1, len(lengths))
        counts = [Counter(q + a) for q, a in self.sequences]
        holding = Counter(t for c in counts for t in c)
        postings = defaultdict(list)
        self.least_score = []  # of a passage that has the item, as a share of the whole item's score
        for item, (count, n) in enumerate(zip(counts, lengths)):
            score = {t: math.log(1 + (len(items) - holding[t] + 0.5) / (holding[t] + 0.5))
                     * f * (k1 + 1) / (f + k1 * (1 - b + b * n / mean)) for t, f in count.items()}
            total = sum(score.values())
            lost = sum(sum(sorted((score[t] for t in set(part)), reverse=True)[:int(len(part) * (1 - least_overlap) + 1e-9)])
                       for part in self.sequences[item])
            self.least_score.append(max(1 - lost / total, 1e-6))
            for t, s in score.items():
                postings[t].append((item, s / total / self.least_score[item]))
        self.items = {t: [i for i, _ in p] for t, p in postings.items()}
        self.weights = {t: [w for _, w in p] for t, p in postings.items()}
        self.block_most = {t: [max(w[i:i + _BLOCK]) for i in range(0, len(w), _BLOCK)] for t, w in self.weights.items()}
        # Largest weight of each term; the last entry is for words that no item has.
        self.most = np.array([max(self.weights[t]) for t in range(len(self.terms))] + [0.0])

        # The same for groups of neighbouring items, as a table of bounded size.
        group = max(4, math.ceil(len(items) * len(self.terms) / _TABLE))
        self.group_most = np.zeros((len(self.terms) + 1, len(items) // group + 1), np.float32)
        for t, p in postings.items():
            for item, weight in p:
                self.group_most[t, item // group] = max(self.group_most[t, item // group], weight)

    def search(self, query: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score the threshold or more, by block-max WAND."""
        most = self.most
        lists = [[self.items[t][0], t, 0] for t in query]  # next item, term, place in its postings
        found = []
        while lists:
            lists.sort()
            bound, pivot = 0.0, -1
            for k, (_, t, _) in enumerate(lists):
                bound += most[t]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            # The blocks that could hold the item give a closer bound.
            bound, skip_to = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else _END
            for _, t, at in lists[:pivot + 1]:
                place = bisect_left(self.items[t], item, at)
                if place < len(self.items[t]):
                    block = place // _BLOCK
                    bound += self.block_most[t][block]
                    after = (block + 1) * _BLOCK
                    skip_to = min(skip_to, self.items[t][after] if after < len(self.items[t]) else _END)
            if bound < threshold:
                target = max(item + 1, skip_to)
            else:
                score = 0.0
                for entry in lists[:pivot + 1]:
                    place = bisect_left(self.items[entry[1]], item, entry[2])
                    if place < len(self.items[entry[1]]) and self.items[entry[1]][place] == item:
                        score += self.weights[entry[1]][place]
                if score >= threshold:
                    found.append((item, score))
                target = item + 1
            for entry in lists[:pivot + 1]:
                entry[2] = bisect_left(self.items[entry[1]], target, entry[2])
                entry[0] = self.items[entry[1]][entry[2]] if entry[2] < len(self.items[entry[1]]) else _END
            lists = [entry for entry in lists if entry[0] < _END]
        return found

    def overlap(self, passage: list[int], item: int) -> float:
        """The smaller of the shares of the question and of the answer that the passage has.

        A part's share is that of its words that stand there in one piece, less one for
        each word put in between, or that of its word runs found anywhere, if larger.
        """
        least = 1.0
        for part, runs, places in zip(self.sequences[item], self.checks[item], self.places[item]):
            if runs:
                n = len(part)
                share = len(runs & _runs(passage, min(self.run, n))) / len(runs)
                if share < 1:
                    share = max(share, (n - _edits(places, n, passage)) / n)
                least = min(least, share)
                if least < self.least_overlap:
                    break
        return least

    def leaks(self, text: str) -> dict[int, tuple[float, float, int]]:
        """Per item found in a text: its best score, overlap, and the passage's first word.

        Passages are twice as long as the longest item with as many words added as may
        be, and start one such length apart, so each place where an item fits lies whole
        within a passage.
        """
        none = len(self.terms)
        get = self.terms.get
        terms = [get(w, none) for w in words(text)]
        bounds = np.concatenate([[0.0], np.cumsum(self.most[terms])]) if terms else np.zeros(1)
        step, found = math.ceil(self.longest * (2 - self.least_overlap)), {}
        for start in range(0, max(1, len(terms) - step), step):
            end = min(len(terms), start + 2 * step)
            if bounds[end] - bounds[start] < 1 - 1e-9:
                continue
            passage = terms[start:end]
            query = set(passage)
            query.discard(none)
            if not query or self.group_most[list(query)].sum(axis=0).max() < 1 - 1e-4:
                continue
            for item, score in self.search(query, 1 - 1e-9):
                overlap = self.overlap(passage, item)
                if overlap >= self.least_overlap and (item not in found or overlap > found[item][1]):
                    found[item] = score * self.least_score[item], overlap, start
        return found


def split_answer(text) -> tuple:
    """Question and answer columns of items given as one text: the last sentence is the answer."""
    end = r"(?s)^(.*[.?!])\s+(\S.*)$"
    whole = F.coalesce(text, F.lit(""))
    question, answer = F.regexp_extract(whole, end, 1), F.regexp_extract(whole, end, 2)
    return F.when(question == "", whole).otherwise(question), answer


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               least_overlap: float = 0.8, index_bytes: int = 16 << 20) -> DataFrame:
    """Benchmark items that documents contain.

    ``items`` has ``item_id``, ``question`` and ``answer``; one of the two may be null or
    empty, an item without words is never found.  An item is found where at least
    ``least_overlap`` of its question's and of its answer's words are there, so a part
    of fewer than five words must be whole by default.  Returns the id column, ``item_id``,
    ``score``, ``overlap`` and ``first_word`` (where the passage starts), one row per
    document row and item.  Null and empty texts hold no item.

    An index of up to ``index_bytes`` of text goes to every task; more items are
    split over several indexes, each of which all documents are searched with.
    """
    items = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"),
                         F.coalesce("answer", F.lit("")).alias("answer"))
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    parts = max(1, math.ceil(size / index_bytes))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, item_id bigint, score double, overlap double, first_word bigint"
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part)
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([tuple(r) for r in chosen.orderBy("item_id", "question", "answer").collect()],
                      least_overlap=least_overlap))

        def step(batch: pa.RecordBatch, index=index) -> dict:
            rows, out = [], []
            for k, text in enumerate(texts(batch.column(1))):
                for item, (score, overlap, start) in index.value.leaks(text).items():
                    rows.append(k)
                    out.append((index.value.ids[item], score, overlap, start))
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.int64(), pa.float64(), pa.float64(), pa.int64())
            return {id_col: batch.column(0).take(pa.array(rows, pa.int64()))} | {
                name: pa.array(c, kind) for name, c, kind in zip(("item_id", "score", "overlap", "first_word"), columns, kinds)}

        here = map_batches(docs.select(id_col, text_col), schema, lambda step=step: step)
        found = here if found is None else found.unionByName(here)
    return found

"""Encoding whole texts with the tokenizers library, word by word.

The library's word-level vocabularies drop white space and never merge across
it, so a text's ids are those of its white-space separated parts in a row.
Each distinct part is encoded once per worker and kept.
"""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np

from pricelens.llm.columns import look_up

# Made only of letters that every Unicode version knows, then ASCII punctuation, which the
# vocabulary splits off as one piece.  İ isn't one of the letters: in lower case it ends in a
# combining dot, which goes with the punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)\Z")
_GROUP = 256


def tokenizer_path(folder: str | None = None) -> str:
    """The 49,408-entry word vocabulary in a tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Ids of texts as little-endian integers of ``dtype``, from a tokenizer's JSON."""

    def __init__(self, tokenizer: str, keep_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.keep_words = keep_words
        self.parts: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype) for e in found]

    def _learn_words(self, words: list[str]) -> None:
        """Encode many words in one call: each ends with the only end-of-word token it has."""
        groups = [words[i:i + _GROUP] for i in range(0, len(words), _GROUP)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(ends) == len(group) and ends[-1] == len(ids):
                self.words.update(zip(group, (ids[i:j].tobytes() for i, j in zip([0, *ends], ends))))
            else:
                self.words.update(zip(group, (x.tobytes() for x in self._encode(group))))

    def _learn(self, parts: list[bytes]) -> None:
        plain, other = {}, []
        for part in parts:
            if m := _PLAIN.match(text := part.decode()):
                plain[part] = m.groups()
            else:
                other.append((part, text))
        if new := list({w for pair in plain.values() for w in pair}.difference(self.words)):
            self._learn_words(new)
        for part, (word, tail) in plain.items():
            self.parts[part] = self.words[word] + self.words[tail]
        if other:
            found = self._encode([t for _, t in other])
            self.parts.update((p, x.tobytes()) for (p, _), x in zip(other, found))

    def _bounded(self, known: dict) -> dict:
        """Forget the later half of too many known words: common ones were met first."""
        return known if len(known) <= self.keep_words else dict(islice(known.items(), self.keep_words // 2))

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens added."""
        split = []
        for text in batch:
            data = text.encode()
            # The vocabulary is lower case.  Lowering plain text first lets more parts be
            # known; special tokens, written in <|...|>, are told apart by case.
            split.append((data.lower() if data.isascii() and b"<|" not in data else data).split())
        self.parts, self.words = self._bounded(self.parts), self._bounded(self.words)
        return [b"".join(ids) for ids in look_up(split, self.parts, self._learn)]

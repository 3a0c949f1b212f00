"""Exact copies, periodic runs and token links against brute-force versions, on small odd rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pricelens.llm import exact_dedup, jobs, periodic_runs, token_alignment

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, **clash):
    rows = [(i, t, "clash", "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, recipe string, runs string")


def test_exact_copies_equal_brute_force(spark):
    """With a poor identifier, different chunks meet under one and are told apart."""
    long = "Some prose, with marks; and more. " * 200
    texts = [(1, "a b c"), (2, "abc"), (3, "a  b  c"), (4, None), (5, ""), (6, " \n\t\x0b"), (7, "abd"), (8, long),
             (9, long.replace(" ", "\n")), (10, long + "x"), (11, long[:-5] + "x" + long[-4:]), (12, "é日本 b"), (13, "é日本b"),
             (14, "a bc"), (15, "cba"), (16, "x" * 9001), (17, "x" * 9000 + "y"), (None, "only without an id"), (None, "abc")]
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    want = []
    for i, t in texts:
        body = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        keep = min(groups[body])[2]
        want.append((i, keep, len(groups[body]), i == keep, hashlib.sha256(body.encode()).hexdigest()))
    for identify in (F.xxhash64, lambda chunk: F.length(chunk).cast("bigint")):
        got = exact_dedup.exact_duplicates(table(spark, texts), identify=identify).collect()
        assert Counter(map(tuple, got)) == Counter(want)


def test_chunks_are_the_whole_text_and_meet_again_after_a_change(spark):
    text = "".join(random.Random(1).choices("abcdefgh.,", k=20_000))
    a, b = (r[0] for r in spark.createDataFrame([(text,), ("new" + text,)], "t string").select(exact_dedup.chunks(F.col("t"))).collect())
    assert "".join(a) == text and "".join(b) == "new" + text
    assert len(set(a) & set(b)) > len(a) / 2


def brute_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            part = words[i:i + length]
            smaller = any(part[d:] == part[:-d] for d in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = j
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "b" + " a b" * 9 + " c c c c c c c c", "x\ty\n" * 4]
    for _ in range(600):
        parts = []
        while rng.random() < 0.8:
            block = rng.choices("abAc", k=rng.randint(1, 9))
            parts += block * rng.randint(1, 7) + block[:rng.randint(0, len(block))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(table(spark, list(enumerate(texts))).repartition(3)).collect()}
    report = {r["doc_id"]: r for r in jobs.periodic_run_report(table(spark, list(enumerate(texts)))).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        runs = brute_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (report[i]["start"], report[i]["length"], report[i]["period"]) == best
        assert report[i]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()


ODD_TEXTS = [None, "", " ", "  ", "hello world", "Hello  world \n\n and\tmore ", "a▁b", "<|endoftext|> </s> <0x41>", "é日本 «oui» 😀 é",
             "x" * 3000, "1234567890 " * 50, "    a \x1c!\x1c b", "naïve café au lait's l'été", "!!! ... --- ???",
             "the cat sat on the mat, and the dog sat on the cat. " * 300, "ha" * 700 + " " * 700 + "ha"]


def brute_links(texts, a_file, b_file):
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    byte = token_alignment.byte_characters()
    result = []
    for t in texts:
        x, y = a.encode(" " + (t or ""), add_special_tokens=False).ids if t else [], b.encode(t or "")
        x_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in x]
        y_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not t or b"".join(x_bytes) != (" " + t).encode() or b"".join(y_bytes) != (" " + t).encode():
            result.append([])
            continue
        x_end, y_end = np.cumsum(list(map(len, x_bytes))), np.cumsum(list(map(len, y_bytes)))
        cuts = [0, *sorted(set(x_end.tolist()) & set(y_end.tolist()))]
        result.append([([i for i, e in zip(x, x_end) if low < e <= high], [i for i, e in zip(y, y_end) if low < e <= high])
                       for low, high in zip(cuts, cuts[1:])])
    return result


def test_token_links_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    alphabet = [*"abc .,'\n\t-0", "é", "ß", "日", " the", " and", "  ", "😀", " "]
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(400)]
    docs = table(spark, list(enumerate(texts)))
    monkeypatch.setattr(jobs, "read_table", lambda *_: docs)
    files = token_alignment.tokenizer_paths()
    grouped = brute_links(texts, *files)
    count, links = Counter(), []
    for groups in grouped:
        links.append(Counter((a, b) for x, y in groups for a in x for b in y))
        count.update(links[-1].keys())
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for frequent in (8, 1):
        monkeypatch.setattr(token_alignment.add_pair_counts, "__defaults__", (frequent,))
        got = {r["doc_id"]: r for r in jobs.token_links(spark, "").collect()}
        assert len(got) == len(texts)
        for i, groups in enumerate(grouped):
            text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            assert tuple(got[i])[1:] == (
                sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links[i].values()),
                sum(n for (a, b), n in links[i].items() if count[a, b] == best[a]),
                sum(n * count[p] for p, n in links[i].items()),
                hashlib.sha256(text.encode()).hexdigest() if groups else ""), texts[i]


@pytest.mark.parametrize("job", [exact_dedup.exact_duplicates, periodic_runs.collapse_runs,
                                 lambda docs: token_alignment.align_tokens(docs, *token_alignment.tokenizer_paths())])
def test_empty_tables_give_empty_results(spark, job):
    assert job(table(spark, [])).count() == 0

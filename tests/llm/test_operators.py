"""Corpus operators against brute-force versions and round trips, on small odd rows."""

import hashlib
import os
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import (
    decontamination, line_dedup, near_dedup, page_text, passage_dedup, piece_encoding, token_files, toxicity,
    vector_search, warc, word_tokens,
)

SCHEMA = "doc_id bigint, text string, source string, id string"
STORY = "the quick brown fox jumps over the lazy dog while seven old sailors sing of storms and home by the sea at night"


def documents(spark):
    words = STORY.split()
    rows = [(1, STORY), (2, STORY), (3, STORY.replace("seven", "eight")), (4, None), (5, ""), (6, "  \n "), (7, "one two"),
            (8, "One  TWO"), (9, " ".join(words[::-1])), (10, "é日本 " * 300 + STORY), (11, STORY + " " + STORY.upper()),
            (12, "x" * 5000), (13, "abc " + STORY[10:80] + " zzz"), (14, STORY[10:60]), (15, "\t".join(words * 40))]
    return spark.createDataFrame([(i, t, f"s{i % 3}", "clash") for i, t in rows], SCHEMA)


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_near_duplicates_equal_brute_force(spark):
    docs = documents(spark)
    sets = {}
    for i, t in texts_of(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_dedup.near_duplicates(docs, words=4, part_shingles=30).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_sketch_agrees_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    common, one, two = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (800, 100, 100))
    values = np.concatenate([common, one, common, two])
    sketch = near_dedup.fast_sketch(values, np.array([0, 900, 1800]), 2000)
    assert abs((sketch[0] == sketch[1]).mean() - 0.8) < 0.05
    few = near_dedup.fast_sketch(values[:3], np.array([0, 3]), 216)
    assert (few != np.iinfo(np.uint64).max).all()


@pytest.mark.parametrize("hot", [50_000, 1])
def test_repeated_passages_equal_brute_force(spark, hot, monkeypatch):
    find = passage_dedup.find_repeats
    monkeypatch.setattr(passage_dedup, "find_repeats", lambda d, c, n: find(d, c, n, hot))
    got = {r["doc_id"]: (r["n_bytes"], r["kept"]) for r in passage_dedup.remove_repeats(documents(spark)).collect()}
    seen, want = set(), {}
    for i, t in sorted(texts_of(documents(spark)).items()):
        data = t.encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(own) if w in seen for j in range(50)}
        want[i] = len(data), bytes(b for k, b in enumerate(data) if k not in gone)
        seen.update(own)
    assert {i: (n, bytes(k)) for i, (n, k) in got.items()} == want


def test_pieces_equal_the_library(spark):
    docs = documents(spark)
    got = {r["doc_id"]: r for r in piece_encoding.encode_pieces(docs, piece_encoding.model_path()).collect()}
    with open(piece_encoding.model_path(), "rb") as fh:
        library = piece_encoding.PieceMerger(fh.read()).library
    for i, t in texts_of(docs).items():
        assert got[i]["token_ids"] == library.encode(t) and got[i]["decoded"] == library.decode(library.encode(t))
        assert got[i]["matches_library"]


def test_token_files_round_trip(spark, scratch):
    docs = documents(spark)
    manifest = token_files.write_token_files(docs, f"{scratch}/t", word_tokens.tokenizer_path(), 2, shard_bytes=3000)
    assert manifest.count() > 1
    got = {r["doc_id"]: r for r in token_files.read_token_files(manifest, f"{scratch}/t").collect()}
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(word_tokens.tokenizer_path()), 0
    for i, t in sorted(texts_of(docs).items()):
        ids = library.encode(t, add_special_tokens=False).ids + [2]
        assert got[i]["start"] == start and np.frombuffer(got[i]["token_ids"], "<u4").tolist() == ids
        start += len(ids)
    name = f"{scratch}/t/" + manifest.orderBy("shard").first()["file"]
    import pyarrow as pa

    file = token_files.TokenFile(pa.OSFile(name))
    assert file.document(0).tolist() == np.frombuffer(got[file.doc_ids[0]]["token_ids"], "<u4").tolist()


def test_archive_round_trip_is_deterministic(spark, scratch):
    rows = [(1, "u", "a" * 200), (2, None, "a" * 200), (3, "u v", "short"), (4, "u", "short"), (5, "u", None),
            (6, "u", "é" * 90), (None, "u", "a" * 200), (7, "u", "a" * 200), (8, "u", "\r\n\r\n" * 50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    sums = []
    for k in range(2):
        manifest = warc.write_warc(pages.repartition(k + 1), f"{scratch}/{k}", file_bytes=300)
        sums.append({r["file"]: zlib.crc32(open(f"{scratch}/{k}/{r['file']}", "rb").read()) for r in manifest.collect()})
    assert sums[0] == sums[1] and len(sums[0]) > 1
    assert not [f for f in os.listdir(f"{scratch}/0") if f.startswith("_temporary")]
    got = {r["page_id"]: r for r in warc.read_warc(manifest, f"{scratch}/1").collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i]["payload_bytes"] == len(data) and got[i]["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert got[i]["refers_to"] == (1 if i in (2, 7) else None)
        assert got[i]["html"] == (None if i in (2, 7) else html or "")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(300, 8)).round(1).tolist())}
    odd = {400: None, 401: [float("nan")] * 8, 402: [None] * 8, 403: [0.0] * 8}
    df = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, x array<double>")
    df = df.select("vec_id", vector_search.whole_steps(F.col("x")).alias("vector"))
    got = {}
    for r in vector_search.top_k(df.where("vec_id % 50 = 0"), df, query_block=3, candidate_block=40).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in (vectors | {403: odd[403]}).items()}
    want = {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda p: (-p[1], p[0]))[:5]
            for q in range(0, 300, 50)}
    assert got == want


def test_repeated_vector_rows_count_as_one(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (0, [0, 1])] + [(i, [i, 0]) for i in range(1, 8)] + [(7, [0, 7]), (7, [7, 0]), (8, [0, 9])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = vector_search.top_k(df.where("vec_id = 0"), df, k=4, candidate_block=4).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(8, 9), (7, 7), (6, 6), (5, 5)]


def test_leaks_are_found_and_search_is_exact(spark):
    items = [(1, "seven old sailors sing of storms and home by the sea", "at night"), (2, "which bird can not fly far", "the hen"), (3, None, "")]
    df = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark), df).collect()}
    # In document 3 one word of the question differs: six of its seven runs are there.
    assert found == {(i, 1) for i in (1, 2, 3, 10, 11, 15)}
    rng = np.random.default_rng(3)
    many = [(i, " ".join(f"w{k}" for k in rng.zipf(1.5, 12) % 60), "") for i in range(300)]
    index = decontamination.ItemIndex(many)
    for _ in range(50):
        query = set(rng.integers(0, len(index.terms), 15).tolist())
        scores = {i: sum(w[p.index(i)] for t in query for p, w in [(index.items[t], index.weights[t])] if i in p) for i in range(300)}
        assert {i for i, _ in index.search(query, 0.4)} == {i for i, s in scores.items() if s >= 0.4}


def test_a_changed_word_costs_one_word():
    question = "which river runs past the old mill near our northern village"
    answer = "it is the quiet silver brook below"
    index = decontamination.ItemIndex([(1, question, answer), (2, "which is the old village", "our mill")])
    found = lambda text: {index.ids[k] for k in index.leaks(text)}
    changed = question.replace("mill", "barn"), answer.replace("silver", "golden")
    assert found(f"so {changed[0]} then {changed[1]} end") == {1}
    assert found(f"so {question.replace('mill', 'tall mill')} then {answer} end") == {1}
    assert not found(f"so {changed[0].replace('river runs', 'road goes')} then {answer} end")
    # Against the whole table of distances.
    rng = np.random.default_rng(5)
    for _ in range(200):
        part, passage = rng.integers(0, 4, rng.integers(1, 9)).tolist(), rng.integers(0, 5, 15).tolist()
        column = list(range(len(part) + 1))
        least = column[-1]
        for word in passage:
            following = [0]
            for k, own in enumerate(part):
                following.append(min(column[k] + (own != word), column[k + 1] + 1, following[k] + 1))
            column, least = following, min(least, following[-1])
        places = {t: sum(1 << k for k, u in enumerate(part) if u == t) for t in part}
        assert decontamination._edits(places, len(part), passage) == least


def test_boilerplate_lines_go_but_no_document_is_emptied(spark):
    rows = [(i, f"own line {i}\n  Accept all cookies \nlast {i}", f"s{i % 12}", "") for i in range(24)]
    rows += [(100, "Accept all cookies", "s1", ""), (101, None, None, ""), (102, "Rare\nRare", "s1", ""), (None, "Accept all cookies\nx", "s2", "")]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == ("own line 3\nlast 3", 1) and got[100] == ("Accept all cookies", 0)
    assert got[101] == (None, 0) and got[102] == ("Rare\nRare", 0) and len(got) == len(rows)


def test_documents_of_only_boilerplate_are_marked(spark):
    rows = [(i, f"own line {i}\nAccept all cookies", f"s{i}", "") for i in range(12)]
    rows += [(100, "\tAccept all cookies\r\n\n", "s1", ""), (101, None, "s1", ""), (102, "", "s1", ""), (None, "Accept all cookies", "s1", "")]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).where("only_boilerplate").collect()
    assert [(r["doc_id"], r["text"], r["lines_removed"]) for r in got] == [(100, "\tAccept all cookies\r\n\n", 0)]


def test_long_shared_lines_go(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    rows = [(i, f"own line {i}\n{passage}", f"s{i}", "") for i in range(12)]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["text"], r["lines_removed"]) for r in got} == {(f"own line {i}", 1) for i in range(12)}


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts with made-up insults.
    rng = np.random.default_rng(4)
    plain = lambda: " ".join(f"word{k}" for k in rng.integers(0, 50, 40))
    rows = [(i, plain() + (" you zorg and blenk" if i % 4 == 0 else ""), "", "") for i in range(400)] + [(999, None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 8 != 0)) for i in range(200)], "doc_id bigint, toxic int, quality int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels, limit=0.5).collect()}
    assert all(got[i]["is_toxic"] == (i % 4 == 0) for i in range(200, 400)) and not got[999]["is_toxic"]
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("is_toxic").count() == 0


def test_page_layout():
    html = ("<title>no</title><style>p{}</style><p>One<p>Two &amp; <b>three</b><br>four<script>var t='</p>'</script>"
            "<ul><li>a<li>b<ol start=3><li>c</ol></ul><div hidden>no</div><div style='display: none'>no</div>"
            "<table><tr><th>Name<th>N<tr><td>Ann<td>10</table><pre>x  y\n z</pre>end")
    assert page_text.visible_text(html) == (
        "One\n\nTwo & three\nfour\n\n- a\n- b\n\n  3. c\n\nName  N\nAnn   10\n\nx  y\n z\n\nend")
    assert page_text.visible_text("<div>" * 5000 + "deep") == "deep" and page_text.visible_text("") == ""


def test_table_text_outside_the_usual_places():
    text = page_text.visible_text
    assert text("<table><tr><form><td>a</td><td>b</td></form></tr></table>") == "a  b"
    assert text("<table><tbody><form><tr><td>a<td>b</tr><tr><td>c<td>d</tr></form></tbody></table>") == "a  b\nc  d"
    assert text("<table><form><td>a<td>b</form></table>") == "a  b"
    assert text("<table><tr>loose<td>a</td>text</tr><tbody>more<tr><p>and</p><td>b</table>") == "loose text more\n\nand\n\na\nb"
    assert text("<table><tr><td><table><tr><td>in</table><td>out</table>") == "in  out"


def test_empty_table(spark, scratch):
    empty = documents(spark).limit(0)
    assert near_dedup.near_duplicates(empty).count() == 0
    assert passage_dedup.remove_repeats(empty).count() == 0
    assert token_files.write_token_files(empty, f"{scratch}/e", word_tokens.tokenizer_path(), 2).count() == 0
    assert line_dedup.remove_boilerplate(empty).count() == 0


def test_cells_that_span_keep_the_columns_aligned():
    html = """<table><tr><th colspan=2>Both columns<th>C</tr><tr><td rowspan=2>a<td>b<td>c</tr>
              <tr><td>below b<td>below c</tr><tr><td>1<td>2<td>3</table>"""
    lines = page_text.visible_text(html).split("\n")
    assert lines[0].index("C", 6) == lines[1].index("c") == lines[2].index("below c") == lines[3].index("3")
    assert lines[1].index("b") == lines[2].index("below b") == lines[3].index("2")


def test_hidden_parts_stay_hidden_at_any_depth():
    deep = "<div>" * 3_000
    html = f"{deep}shown<script>var secret</script><p hidden>secret <b>secret</b></p><p>also shown</p></div>{'</div>' * 2_999}end"
    assert page_text.visible_text(html).split() == ["shown", "also", "shown", "end"]
    assert page_text.visible_text("<b>" * 200_000 + "x") == "x"


def test_dotted_capital_before_punctuation(spark):
    texts = ["ALİ.", "ALİ. İ, Iİ! ali. İİİ?", "x İ."]
    with open(word_tokens.tokenizer_path(), encoding="utf-8") as fh:
        encoder = word_tokens.WordEncoder(fh.read())
    want = [encoder.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == want


def test_words_before_any_punctuation_and_after_forgetting():
    rng = random.Random(4)
    letters = lambda: "".join(rng.choices("abstéñA", k=rng.randint(1, 6)))
    marks = lambda: "".join(rng.choices(string.punctuation, k=rng.randint(0, 4)))
    texts = [" ".join(letters() + marks() for _ in range(9)) for _ in range(300)]
    with open(word_tokens.tokenizer_path(), encoding="utf-8") as fh:
        encoder = word_tokens.WordEncoder(fh.read(), keep_words=100)
    for k in range(0, len(texts), 20):
        got = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts[k:k + 20])]
        assert got == [encoder.library.encode(t, add_special_tokens=False).ids for t in texts[k:k + 20]]


def test_clashing_column_names(spark):
    rows = [(k, "menu\nown text %d" % k, f"s{k}", "mine", 7) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _kept string, _id int")
    cleaned = line_dedup.remove_boilerplate(docs).collect()
    assert {(r["text"], r["_kept"], r["_id"]) for r in cleaned} == {(f"own text {k}", "mine", 7) for k in range(12)}
    labels = spark.createDataFrame([(1, 0, 1), (2, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 12

"""The stages of the corpus pipeline on a small made-up corpus."""

import random

from pricelens.llm import piece_encoding

import corpus_pipeline


def test_each_stage_takes_out_what_it_is_for(spark, scratch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    prose = lambda n: " ".join(word() for _ in range(n))
    question = f"question {prose(12)} answer {prose(8)}"
    texts = {k: f"shared menu line\n{prose(60)}" for k in range(40)}
    texts[40] = texts[3] + " " + word()  # a near copy
    texts[41] = f"{prose(20)} {question} {prose(20)}"
    texts |= {k: f"{prose(10)} vileword nastyword {prose(10)} vileword" for k in range(50, 80)}
    texts |= {90: None, 91: ""}
    rows = [(k, t, "en", f"s{k % 15}", len(t or ""), "kept") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, id string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 50)) for k in [*range(30), *range(50, 75)]],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    got = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == set(range(40)) | {90, 91}
    with open(piece_encoding.model_path(), "rb") as fh:
        library = piece_encoding.PieceMerger(fh.read()).library
    assert library.decode(got[0]) == texts[0].split("\n")[1]
    assert got[90] == got[91] == []

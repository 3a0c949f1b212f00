"""Jobs over a folder of corpus tables: (spark, folder) to DataFrame.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as ``<name>.parquet``.  Files that a job writes go to a new folder
under the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    decontamination, exact_dedup, line_dedup, near_dedup, page_text, passage_dedup, periodic_runs, piece_encoding,
    token_alignment, token_files, toxicity, vector_search, warc, word_tokens,
)
from pricelens.session import new_run_dir
from pricelens.sources.tables import read_table


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity of toxic language, and whether it is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, read_table(spark, folder, "labels"))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items as item_id, question and answer."""
    question, answer = decontamination.split_answer(F.col("text"))
    return read_table(spark, folder, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), benchmark_items(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def piece_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    coded = piece_encoding.encode_pieces(read_table(spark, folder, "documents"),
                                         piece_encoding.model_path(tokenizer_folder))
    return coded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "matches_library")


def page_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Archive every page as WARC files and report the records read back from them."""
    out = out_dir or new_run_dir(spark, "warc")
    manifest = warc.write_warc(read_table(spark, folder, "pages"), out)
    return warc.read_warc(manifest, out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.whole_steps(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors).select("query_id", "rank", "vec_id", "score")


def token_archive(spark: SparkSession, folder: str, out_dir: str | None = None,
                  tokenizer_folder: str | None = None) -> DataFrame:
    """Write every document's token ids to files and report what is read back."""
    out = out_dir or new_run_dir(spark, "token_files")
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), out,
                                             word_tokens.tokenizer_path(tokenizer_folder), end_id=2)
    return token_files.read_token_files(manifest, out).select(
        "doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: 80 percent of their four-word shingles in common."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes that an earlier one has."""
    return passage_dedup.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that are equal but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def token_links(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary line up on every document."""
    a_file, b_file = token_alignment.tokenizer_paths(tokenizer_folder)
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), a_file, b_file)
    digests = aligned.select(
        "doc_id", "n_a", "n_b", "n_groups",
        F.aggregate("links", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_links"),
        F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"),
        "pairs", "links")
    return token_alignment.add_pair_counts(digests, token_alignment.vocabulary_size(b_file)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    top = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
                      lambda best, run: F.when(longer(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

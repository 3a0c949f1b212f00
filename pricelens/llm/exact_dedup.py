"""Documents with the same text but for white space, found by chunk recipes.

Every text is cut into chunks where its own content says so.  A chunk is known by a
64-bit identifier, and a document by its recipe: the ordered list of its chunks'
identifiers.  Identifiers are verified over the whole corpus before they are trusted: an
identifier that stands for several chunks gets a number for each.  Equal recipes are then
equal texts, and only recipes, about eight bytes for 500 characters, move between machines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.plans.stores import stage
from pricelens.session import new_run_dir

WHITE_SPACE = r"[ \t-\r]+"
# At least 400 characters up to the next punctuation mark, at most 4,000.  Marks are part
# of the content, so texts that share a passage soon cut it alike again.
CHUNK = r"(?s).{399,3998}?\p{Po}|.{1,4000}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _clashes(places: DataFrame, few: int = 100_000) -> DataFrame:
    """Identifiers that stand for several chunks: ``identifier``, ``proof`` and a ``number`` per chunk.

    They meet by chance only.  Up to ``few`` rows are sent to every executor, more are shuffled.
    """
    known = places.select("identifier", "proof").distinct()
    several = known.groupBy("identifier").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("identifier")
    by_identifier = Window.partitionBy("identifier").orderBy("proof")
    found = stage(known.join(several, "identifier", "left_semi").withColumn("number", F.row_number().over(by_identifier)),
                  new_run_dir(places.sparkSession, "clashes"))
    return F.broadcast(found) if found.limit(few + 1).count() <= few else found


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     identify: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are identical once space and \\t to \\r are deleted.

    Returns one row per input row: the id column, ``keep_id`` (of each group the row with
    the longest original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  A null text counts as empty, and
    empty texts are equal to each other.  Rows with one id and text stay or go together; a
    row with a null id stays only in a group without other ids.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).select(
        "id", F.length("text").alias("size"), F.regexp_replace("text", WHITE_SPACE, "").alias("body"))
    # The only pass over the texts.  A chunk's SHA-256 is the proof that its identifier is its own.
    recipes = stage(texts.select("id", "size", F.sha2("body", 256).alias("digest"), F.transform(
        chunks(F.col("body")), lambda chunk: F.struct(
            identify(chunk).alias("identifier"), F.unhex(F.sha2(chunk, 256)).alias("proof"))).alias("chunks")),
        new_run_dir(docs.sparkSession, "recipes"))

    places = recipes.select("digest", F.posexplode("chunks").alias("place", "chunk")).select("digest", "place", "chunk.*")
    numbers = places.join(_clashes(places), ["identifier", "proof"]).select("digest", "place", "number").distinct().groupBy(
        "digest").agg(F.array_sort(F.collect_list(F.struct("place", "number"))).alias("numbers"))
    verified = recipes.join(numbers, "digest", "left").select("id", "size", "digest", F.struct(
        F.col("chunks.identifier").alias("identifiers"),
        F.coalesce("numbers", F.array().cast("array<struct<place:int,number:int>>")).alias("numbers")).alias("recipe"))
    groups = verified.groupBy("recipe").agg(
        F.min(F.struct((-F.col("size")).alias("size"), F.isnull("id").alias("unnamed"), "id")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
    return verified.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"), F.col("digest").alias("text_sha256"))

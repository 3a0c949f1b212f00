"""Removing boilerplate lines: lines of any length that many sites share.

Each distinct line carries a HyperLogLog sketch of the sites it occurs on;
sketches merge as lines are grouped.  Where a sketch's estimate is too close to
the limit to decide, the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.plans.stores import stage
from pricelens.session import new_run_dir

# A sketch's relative standard error, times the root of its number of registers.
_STANDARD_ERROR = 1.04


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def _line_key(line: Column) -> Column:
    """128 bits that stand for a line; outer white space doesn't count."""
    text = _bare(line)
    return F.when(text != "", F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")))


def boilerplate_lines(lines: DataFrame, least_sites: int, registers_log2: int = 10) -> DataFrame:
    """Keys of lines on ``least_sites`` sites or more, from rows of ``key`` and ``site``.

    They are written as a table, as are the sketches' findings: lines are then sketched
    once, and a join with either can split a line that fills many rows.
    """
    spark = lines.sparkSession
    spread = lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(registers_log2))).alias("sites"),
        F.count("site").alias("rows")).where(F.col("rows") >= least_sites)
    margin = 4 * _STANDARD_ERROR / 2 ** (registers_log2 / 2)
    likely = stage(spread.where(F.col("sites") >= least_sites * (1 - margin)).select(
        "key", (F.col("sites") > least_sites * (1 + margin) + 1).alias("sure")), new_run_dir(spark, "likely_lines"))
    exact = lines.join(likely.where("not sure").select("key"), "key", "left_semi").groupBy("key", "site").count()
    exact = exact.groupBy("key").agg(F.count("site").alias("sites")).where(F.col("sites") >= least_sites)
    return stage(likely.where("sure").select("key").unionByName(exact.select("key")), new_run_dir(spark, "shared_lines"))


def remove_boilerplate(docs: DataFrame, least_sites: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source") -> DataFrame:
    """Drop lines that occur on ``least_sites`` sites or more.

    A document that has nothing but boilerplate keeps its text and is marked in
    ``only_boilerplate``: it can be a copied article, of which emptying every copy
    would leave none.  Returns ``docs`` with the text column cleaned, and
    ``lines_removed`` and ``only_boilerplate`` added (replacing columns of these
    names).  A null text stays null, a null site counts as none, rows with a null id
    stay as they are, and of rows with equal ids each loses the lines that are
    boilerplate.
    """
    spare = lambda name: name if name not in docs.columns else spare(name + "_")
    boilerplate, kept_lines, key_id = map(spare, ("_boilerplate", "_kept", "_boilerplate_id"))
    split = F.split(F.col(text_col), "\n")
    lines = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
                        F.explode(split).alias("line"))
    lines = lines.select("id", "site", _line_key(F.col("line")).alias("key")).where("key is not null")
    found = boilerplate_lines(lines.select("key", "site"), least_sites)
    per_doc = lines.join(found, "key", "left_semi").where("id is not null").groupBy("id").agg(
        F.collect_set("key").alias(boilerplate))
    kept = F.filter(split, lambda line: ~F.coalesce(F.array_contains(boilerplate, _line_key(line)), F.lit(False)))
    cleaned = docs.drop("lines_removed", "only_boilerplate").join(
        per_doc.withColumnRenamed("id", key_id), F.col(id_col) == F.col(key_id), "left")
    cleaned = cleaned.withColumn(kept_lines, F.when(F.col(boilerplate).isNotNull(), kept))
    changed = F.exists(kept_lines, lambda line: _bare(line) != "")
    return cleaned.withColumn(
        "lines_removed", F.when(changed, F.size(split) - F.size(kept_lines)).otherwise(0)
    ).withColumn(
        "only_boilerplate", F.coalesce(~changed, F.lit(False))
    ).withColumn(
        text_col, F.when(changed, F.array_join(kept_lines, "\n")).otherwise(F.col(text_col))
    ).select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lines_removed", "only_boilerplate")],
             "lines_removed", "only_boilerplate")

"""Exact provider counts by insurer and month, kept up to date month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.references import resolve_provider_groups
from pricelens.plans import manifest
from pricelens.plans.snapshots import SnapshotTable
from pricelens.plans.stores import stage
from pricelens.session import new_run_dir
from pricelens.sources import elements

MEMBER_SCHEMA = "month date, insurer string, kind string, value string, also string"


def document_insurers(mrf_files: DataFrame) -> DataFrame:
    """The insurers and the month of every document with a readable date."""
    name = F.coalesce(F.lower(F.regexp_replace("reporting_entity_name", r"(?U)^\s+|\s+$", "")), F.lit(""))
    return manifest.landings(mrf_files).groupBy("source_file").agg(
        F.trunc(F.max("doc_date"), "month").alias("month"), F.collect_set(name).alias("insurers")).where(
        "month is not null").select("source_file", "month", F.explode("insurers").alias("insurer"))


def update_members(spark: SparkSession, mrf_files: DataFrame, ref_elements: DataFrame, fetches: DataFrame,
                   store_dir: str) -> SnapshotTable:
    """Store who appears under each insurer in each month, once each.

    A month is an entry of the table.  Only months whose documents have changed since they
    were stored have their provider rows read.  Fetch results that come later count once a
    month is stored again.
    """
    table = SnapshotTable(spark, f"{store_dir}/members", MEMBER_SCHEMA)
    documents = document_insurers(mrf_files)
    text = F.array_join(F.array_sort(F.collect_list(F.to_json(F.struct("source_file", "insurer")))), "\n")
    months = documents.groupBy("month").agg(F.sha2(text, 256).alias("content")).select(
        "month", F.lit("all").alias("version"), F.col("month").cast("string").alias("entry"), "content")
    new = stage(table.missing(months), new_run_dir(spark, "new_months"))
    wanted = documents.join(new.select(F.col("entry").cast("date").alias("month")), "month", "left_semi")
    refs = elements.valid_references(ref_elements.join(wanted.select("source_file").distinct(), "source_file", "left_semi"))
    rows = resolve_provider_groups(refs, fetches).join(wanted, "source_file")
    member = lambda kind, value, also: F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), also.alias("also"))
    members = rows.select("month", "insurer", F.inline(F.array(
        member("document", "source_file", F.lit("")), member("npi", "npi", F.lit("")),
        member("tin", "tin_value", F.col("tin_type"))))).distinct()
    folders = table.write_rows(members, ["month"]).select(F.col("month").cast("string").alias("entry"), "folder")
    table.commit(new.join(folders, "entry", "left"))
    return table


def provider_count_rollup(members: DataFrame, registry: DataFrame) -> DataFrame:
    """Documents, npis, registered npis and tins by insurer and month, with all totals.

    A total counts everyone once, however many insurers and months they appear under.
    """
    npis = registry.select(F.lit("npi").alias("kind"), F.col("npi").alias("value"), F.lit(True).alias("known")).distinct()
    none = lambda c: F.lit(None).cast(dict(members.dtypes)[c]).alias(c)
    levels = [F.struct(i.alias("insurer"), m.alias("month"), F.lit(k).alias("level")) for k, (i, m) in enumerate(
        [(F.col("insurer"), F.col("month")), (F.col("insurer"), none("month")), (none("insurer"), F.col("month")),
         (none("insurer"), none("month"))])]
    once = members.select("kind", "value", "also", F.explode(F.array(*levels)).alias("of")).distinct()
    count = lambda kind, also=F.lit(True): F.count(F.when((F.col("kind") == kind) & also, 1))
    return once.join(npis, ["kind", "value"], "left").groupBy("of").agg(
        count("document").alias("documents"), count("npi").alias("npis"),
        count("npi", F.col("known")).alias("registered"), count("tin").alias("tins")).select(
        "of.insurer", "of.month", "documents", "npis", "registered", "tins")

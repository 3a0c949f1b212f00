"""Who is in a network: overlap of plans, names of tax ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_network_overlap(providers: DataFrame, plan_files: DataFrame) -> DataFrame:
    """How much of each plan's network every other plan covers.

    ``plan_files`` names the current file of each plan (plan_key, source_file).  One row
    per ordered pair of plans that share a provider: from_plan, to_plan, npis (the size of
    from_plan's network), kept, share and exclusive (npis that no other plan has).

    Providers in the same plans are counted together before plans are paired, so a
    provider in many plans adds no pairs of its own.
    """
    plans = plan_files.where("plan_key is not null").select("plan_key", "source_file").distinct()
    network = providers.select("source_file", "npi").distinct().join(plans, "source_file").select("plan_key", "npi")
    sets = network.groupBy("npi").agg(F.array_sort(F.collect_set("plan_key")).alias("plans")).groupBy("plans").agg(
        F.count(F.lit(1)).alias("n"))
    each = sets.select("plans", "n", F.explode("plans").alias("from_plan"))
    sizes = each.groupBy("from_plan").agg(
        F.sum("n").alias("npis"), F.sum(F.when(F.size("plans") == 1, F.col("n")).otherwise(0)).alias("exclusive"))
    shared = each.select("from_plan", "n", F.explode("plans").alias("to_plan")).where("from_plan != to_plan").groupBy(
        "from_plan", "to_plan").agg(F.sum("n").alias("kept"))
    return shared.join(sizes, "from_plan").select(
        "from_plan", "to_plan", "npis", "kept", (F.col("kept") / F.col("npis")).alias("share"), "exclusive")


def tax_id_names(providers: DataFrame, registry: DataFrame) -> DataFrame:
    """The organization behind each tax id: the name that most of its providers bear.

    A tax id is the digits of a TIN value.  Names count in upper case with single spaces.
    One row per tax_id: name (null without candidates), bearers, names and npis.
    """
    members = providers.select(F.regexp_replace("tin_value", "[^0-9]", "").alias("tax_id"), "npi").where(
        "tax_id != ''").distinct()
    name = F.regexp_replace(F.regexp_replace(F.upper("provider_organization_name"), r"(?U)\s+", " "), "^ | $", "")
    named = registry.select("npi", name.alias("name")).where("name != ''").distinct()
    bearers = members.join(named, "npi").groupBy("tax_id", "name").agg(F.count(F.lit(1)).alias("n"))
    best = bearers.groupBy("tax_id").agg(
        F.min_by(F.struct("name", "n"), F.struct(-F.col("n"), F.col("name"))).alias("best"), F.count(F.lit(1)).alias("names"))
    return members.groupBy("tax_id").agg(F.count(F.lit(1)).alias("npis")).join(best, "tax_id", "left").select(
        "tax_id", "best.name", F.coalesce("best.n", F.lit(0)).alias("bearers"), F.coalesce("names", F.lit(0)).alias("names"), "npis")

"""Provider references: classify, resolve remote ones, and flatten.

A reference either lists its provider groups inline (local) or gives a
``location`` to fetch them from (remote; groups beside a location are
ignored).  Remote references resolve through the stored fetch outcomes; the
referring id replaces any id in the body and a location in the body is not
followed.  Within a document, of remote references sharing an id only the
last resolved one in element order is kept; local ones are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.json_values import json_text
from pricelens.functions.npi import is_kept_npi, npi_text
from pricelens.operators.flatten import flatten_provider_groups
from pricelens.sources.fetches import location_outcomes


def is_remote(location: Column) -> Column:
    return F.coalesce(location, F.lit("")) != ""


def split_references(references: DataFrame) -> DataFrame:
    """Classify each valid reference as local or remote.

    Columns: source_file, idx, provider_group_id (NULL gives 0), location
    ('' when missing), remote, groups (inline groups of a local reference).
    """
    remote = is_remote(F.col("location"))
    return references.select(
        "source_file",
        "idx",
        F.coalesce("provider_group_id", F.lit(0).cast("bigint")).alias("provider_group_id"),
        F.coalesce("location", F.lit("")).alias("location"),
        remote.alias("remote"),
        F.when(remote, F.lit(0))
        .otherwise(F.coalesce(F.size("provider_groups"), F.lit(0)))
        .cast("int")
        .alias("groups"),
    )


def local_references(references: DataFrame) -> DataFrame:
    return references.where(~is_remote(F.col("location")))


def remote_references(references: DataFrame) -> DataFrame:
    return references.where(is_remote(F.col("location")))


def remote_outcomes(references: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each remote reference with its location's outcome (left join: a
    location never fetched does not resolve).

    Columns: source_file, idx, provider_group_id, location, resolved,
    http_status, error, body_groups.
    """
    outcomes = location_outcomes(fetches).select(
        "location", "resolved", "http_status", "error", "body_groups"
    )
    joined = remote_references(references).select(
        "source_file", "idx", "provider_group_id", "location"
    ).join(outcomes, "location", "left")
    return joined.select(
        "source_file",
        "idx",
        "provider_group_id",
        "location",
        F.coalesce("resolved", F.lit(False)).alias("resolved"),
        "http_status",
        "error",
        "body_groups",
    )


def resolve_remote(references: DataFrame, fetches: DataFrame) -> DataFrame:
    """Resolved remote references, the last resolved per id in each document.

    Columns: source_file, provider_group_id (NULL gives 0), idx, location,
    provider_groups (the fetched groups).
    """
    resolved = remote_outcomes(references, fetches).where("resolved").withColumn(
        "provider_group_id", F.coalesce("provider_group_id", F.lit(0).cast("bigint"))
    )
    last = resolved.groupBy("source_file", "provider_group_id").agg(
        F.max_by(F.struct("idx", "location", "body_groups"), "idx").alias("r")
    )
    return last.select(
        "source_file",
        "provider_group_id",
        F.col("r.idx").alias("idx"),
        F.col("r.location").alias("location"),
        F.col("r.body_groups").alias("provider_groups"),
    )


def resolved_references(references: DataFrame, fetches: DataFrame) -> DataFrame:
    """Local references (all, repeated ids included) plus resolved remote ones.

    Columns: source_file, idx, provider_group_id (NULL gives 0), remote,
    provider_groups.
    """
    local = local_references(references).select(
        "source_file",
        "idx",
        F.coalesce("provider_group_id", F.lit(0).cast("bigint")).alias("provider_group_id"),
        F.lit(False).alias("remote"),
        "provider_groups",
    )
    remote = resolve_remote(references, fetches).select(
        "source_file", "idx", "provider_group_id", F.lit(True).alias("remote"), "provider_groups"
    )
    return local.unionByName(remote)


def shared_provider_groups(resolved: DataFrame) -> DataFrame:
    """Every provider group of the resolved references with the first identical one.

    Groups are identical when TIN type, TIN value and the set of kept NPIs are equal.
    They are compared by a SHA-256 of these, so lists of thousands of NPIs are not
    shuffled as keys.  Columns: source_file, idx, position, provider_group_id, npis,
    copies, first_source_file, first_idx, first_position, and the group itself as
    tin_type, tin_value and npi_list.
    """
    texts = F.transform("g.npi", npi_text)
    kept = F.array_sort(F.array_distinct(F.filter(texts, is_kept_npi)))
    groups = resolved.select(
        "source_file", "idx", "provider_group_id", F.posexplode("provider_groups").alias("position", "g")
    ).select(
        "source_file", "idx", "position", "provider_group_id",
        F.coalesce(json_text(F.col("g.tin.type")), F.lit("")).alias("tin_type"),
        F.coalesce(json_text(F.col("g.tin.value")), F.lit("")).alias("tin_value"),
        F.coalesce(kept, F.array().cast("array<string>")).alias("npi_list"),
    ).withColumn("content", F.sha2(F.to_json(F.struct("tin_type", "tin_value", "npi_list")), 256))
    place = F.struct("source_file", "idx", "position")
    same = groups.groupBy("content").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    return groups.join(same, "content").select(
        "source_file", "idx", "position", "provider_group_id",
        F.size("npi_list").cast("bigint").alias("npis"), "copies",
        F.col("first.source_file").alias("first_source_file"),
        F.col("first.idx").alias("first_idx"),
        F.col("first.position").alias("first_position"),
        "tin_type", "tin_value", "npi_list")


def resolve_provider_groups(references: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per resolved reference, group and kept NPI."""
    return flatten_provider_groups(resolved_references(references, fetches))

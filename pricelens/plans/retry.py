"""Retrying failed remote locations in rounds."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import references
from pricelens.sources.fetches import location_outcomes
from pricelens.sources.remote import fetch_locations


def refetch_and_resolve(spark: SparkSession, refs: DataFrame, fetches: DataFrame, store: str,
                        rounds: int, backoff_seconds: float, fetch) -> DataFrame:
    """Retry failing remote locations up to ``rounds`` times, sleeping
    ``backoff_seconds * 2**round`` between rounds, recording every attempt in
    ``store``; then resolve provider groups over the old and new attempts."""
    wanted = references.remote_references(refs).select("location").distinct()
    outcomes = location_outcomes(fetches).select("location", "resolved")
    failing = wanted.join(outcomes.where("resolved"), "location", "left_anti")
    next_id = fetches.agg(F.max("fetch_id")).first()[0] or 0
    prior = fetches.groupBy("location").agg(F.max("attempt").alias("a"))
    attempts = None
    for r in range(rounds):
        pending = failing if attempts is None else failing.join(
            location_outcomes(attempts).where("resolved").select("location"), "location", "left_anti")
        if pending.limit(1).count() == 0:
            break
        if r:
            time.sleep(backoff_seconds * 2 ** r)
        got = fetch_locations(pending, fetch).join(prior, "location", "left").select(
            (F.lit(next_id) + F.lit(r * 10_000_000) + F.monotonically_increasing_id() + 1).alias("fetch_id"),
            "location",
            (F.coalesce("a", F.lit(0)) + r + 1).cast("int").alias("attempt"),
            F.current_timestamp().alias("fetched_at"),
            "http_status", "body", "error",
        )
        got.write.mode("append").parquet(store)
        attempts = spark.read.parquet(store)
    all_attempts = fetches if attempts is None else fetches.unionByName(attempts)
    return references.resolve_provider_groups(refs, all_attempts)

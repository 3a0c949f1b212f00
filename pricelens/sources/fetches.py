"""Outcomes of fetching remote provider references.

``ref_fetches`` holds one row per attempt to fetch a location.  A location's
outcome is its latest attempt (greatest ``fetched_at``, then ``fetch_id``),
whatever order the rows arrived in; it resolves when the status is 200 and
the body is a JSON object whose provider groups decode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.elements import body_resolves, parse_body


def latest_attempts(fetches: DataFrame) -> DataFrame:
    """One row per location: its latest attempt and the number of attempts.

    Columns: location, fetch_id, fetched_at, http_status, body, error, attempts.
    A hash aggregate with map-side partial aggregation; the state per location
    is one row, so a location fetched many times does not grow a group.
    """
    latest = fetches.groupBy("location").agg(
        F.max_by(
            F.struct("fetch_id", "fetched_at", "http_status", "body", "error"),
            F.struct("fetched_at", "fetch_id"),
        ).alias("f"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return latest.select("location", "f.*", "attempts")


def location_outcomes(fetches: DataFrame) -> DataFrame:
    """One row per fetched location with its outcome.

    Columns: location, fetch_id, fetched_at, http_status, error, attempts,
    resolved (bool) and body_groups (decoded provider groups when resolved).
    """
    latest = latest_attempts(fetches)
    parsed = latest.select(
        "*",
        F.explode(F.array(F.when(F.col("http_status") == 200, parse_body(F.col("body"))))).alias(
            "_parsed"
        ),
    )
    resolved = F.coalesce(
        (F.col("http_status") == 200) & body_resolves(F.col("_parsed"), F.col("body")),
        F.lit(False),
    )
    return parsed.select(
        "location",
        "fetch_id",
        "fetched_at",
        "http_status",
        "body",
        "error",
        "attempts",
        resolved.alias("resolved"),
        F.when(resolved, F.col("_parsed.provider_groups")).alias("body_groups"),
    )

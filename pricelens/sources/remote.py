"""Fetching remote provider references over HTTP.

Each distinct location is fetched once (one GET, 30 s in all, no retry) and
the outcome is stored as a table before anything uses it: Spark may rerun a
task, and a stored outcome keeps a rerun from fetching again.  Only http and
https URLs are requested.  Total concurrency is bounded by the number of
fetch partitions times the threads each task uses.
"""

from __future__ import annotations

import threading
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_RESULT_SCHEMA = "location string, http_status int, body string, error string"

Fetcher = Callable[[str], tuple]


def http_get(url: str, timeout: float = 30.0) -> tuple:
    """One GET: (http_status or None, body or None, error or None).

    The whole request, the last byte of the body included, has ``timeout`` seconds.
    """
    if not url.lower().startswith(("http://", "https://")):
        return None, None, "only http and https locations are fetched"
    answer: list[tuple] = []
    opened: list = []

    def get() -> None:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                opened.append(response)
                body = response.read().decode("utf-8", errors="replace")
                answer.append((response.status, body, None if response.status == 200 else f"{url} gave status {response.status}"))
        except urllib.error.HTTPError as exc:
            opened.append(exc)
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            answer.append((exc.code, body, f"{url} gave status {exc.code}"))
        except Exception as exc:  # timeouts, DNS and connection failures
            answer.append((None, None, f"{type(exc).__name__}: {exc}"))

    request = threading.Thread(target=get, daemon=True)
    request.start()
    request.join(timeout)
    if not answer:
        for response in opened:  # ends a read that is still waiting for bytes
            response.close()
        return None, None, f"no whole answer within {timeout:g} seconds"
    return answer[0]


def _fetch_partitions(fetch: Fetcher, threads: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for frame in frames:
                results = list(pool.map(fetch, frame["location"].tolist()))
                yield pd.DataFrame({
                    "location": frame["location"],
                    "http_status": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results],
                    "error": [r[2] for r in results],
                })
    return run


def fetch_locations(locations: DataFrame, fetch: Fetcher = http_get,
                    max_concurrent: int = 200, threads_per_task: int = 8) -> DataFrame:
    """Fetch each location of ``locations`` (one column, distinct) once.

    At most ``max_concurrent`` requests are in flight: there are at most
    ``max_concurrent // threads_per_task`` fetch partitions, each with that
    many threads.
    """
    parts = max(1, max_concurrent // threads_per_task)
    return locations.repartition(parts, "location").mapInPandas(
        _fetch_partitions(fetch, threads_per_task), FETCH_RESULT_SCHEMA
    )


def _read_store(spark: SparkSession, store: str) -> DataFrame | None:
    from pricelens.plans.stores import _exists

    return spark.read.parquet(store) if _exists(spark, store) else None


def fetch_and_store(spark: SparkSession, locations: DataFrame, store: str,
                    fetch: Fetcher = http_get, max_concurrent: int = 200) -> DataFrame:
    """Fetch the locations not already in the store, append their outcomes,
    and return the stored outcome of every requested location."""
    wanted = locations.select("location").distinct()
    stored = _read_store(spark, store)
    pending = wanted if stored is None else wanted.join(stored.select("location"), "location", "left_anti")
    fetch_locations(pending, fetch, max_concurrent).write.mode("append").parquet(store)
    return spark.read.parquet(store).join(wanted, "location", "left_semi")

"""Exact top-k search by inner product over integer vectors.

Queries and candidates meet in blocks of bounded size.  Within a block, each
non-zero component of the candidates is a posting list of (candidate, weight);
a query adds its weight times every posting to a dense array of scores, term by
term, and a partition of that array selects its best k.  The blocks' selections
are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component as floor(steps * x); null for a vector that is null or has
    a null, infinite or not-a-number component."""
    limit = float(np.finfo(np.float64).max)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= limit, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of unequal length side by side; missing components are zero."""
    column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths().fill_null(0))
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    return out


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best k of the candidates for each query: query ids, candidate ids and scores."""
    order = np.argsort(ids, kind="stable")  # so that ties fall to the smaller id
    ids, vectors = ids[order], vectors[order]
    distinct, first = np.unique(ids, return_index=True)
    postings = []
    for column in vectors.T:
        rows = np.flatnonzero(column)
        full = len(rows) == len(ids)
        postings.append((slice(None) if full else rows, np.ascontiguousarray(column) if full else column[rows]))
    found = []
    for query_id, query in zip(query_ids, queries):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(query):
            rows, weights = postings[term]
            scores[rows] += query[term] * weights
        if len(distinct) < len(ids):
            scores = np.maximum.reduceat(scores, first)
        others = np.flatnonzero(distinct != query_id)
        scores = scores[others]
        if len(scores) > k:
            least = np.partition(scores, -k)[-k]
            above = np.flatnonzero(scores > least)
            best = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
        else:
            best = np.arange(len(scores))
        found.append((np.full(len(best), query_id), distinct[others[best]], scores[best]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
          query_block: int = 2048, candidate_block: int = 16384) -> DataFrame:
    """Each query's k highest scores among all candidates but those with its own id.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``; ties go to
    the smaller id, and a query with fewer candidates has fewer rows.  Vectors are
    arrays of whole numbers; shorter ones count as ending in zeros, so vectors of
    zeros score 0.  Rows with a null vector or id take no part.  Rows with equal ids, on
    either side, count as one with the best score that any of their vectors reaches.
    Scores must fit 64-bit integers.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
            "id is not null and vector is not null and forall(vector, x -> x is not null)")

    queries, candidates = rows(queries), rows(candidates)
    n_queries, n_candidates = queries.count(), candidates.count()
    across, down = max(1, math.ceil(n_candidates / candidate_block)), max(1, math.ceil(n_queries / query_block))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """A row's own block, met by every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max([1, *(int(np.max(np.asarray(t["vector"].combine_chunks().value_lengths()), initial=0))
                          for t in (left, right))])
        found = block_top_k(np.asarray(left["id"]), _matrix(left["vector"], width),
                            np.asarray(right["id"]), _matrix(right["vector"], width), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    pairs = dealt(queries, "q", down, "c", across).groupBy("q", "c").cogroup(
        dealt(candidates, "c", across, "q", down).groupBy("q", "c"))
    best = pairs.applyInArrow(search, "query_id bigint, id bigint, score bigint").groupBy(
        "query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")

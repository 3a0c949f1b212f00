"""Writing a table as numbered files of records in id order.

Rows are cut into shards of consecutive ids and similar size.  The cuts follow
from the ids and sizes alone, so a rerun writes the same files whatever the
cluster looks like.  Each task writes under temporary names; the names of the
files that successful tasks report form the manifest, and only those are then
given their final names.  What a lost or repeated task leaves behind keeps its
temporary name and is never read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.plans.stores import stage
from pricelens.sources.files import open_folder


def shard_starts(rows: DataFrame, id_col: str, size: Column, target: int) -> list[int]:
    """The first id of each shard, about ``target`` bytes apart.

    The driver sees one number per range of ids: eight ranges a shard.  A range
    that holds more than a shard, as ids with large gaps give, is cut again.
    """
    sized = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), size.alias("bytes"))
    low, high, total = sized.agg(F.min("id"), F.max("id"), F.sum("bytes")).first()
    if low is None:
        return [0]
    starts, held = [low], 0
    ranges = [(low, high, total or 0)]
    while ranges:
        lo, hi, total = ranges.pop()
        bins = min(hi - lo + 1, max(8, math.ceil(8 * total / target)))
        width = -(-(hi - lo + 1) // bins)
        found = (sized.where(F.col("id").between(lo, hi))
                 .groupBy(F.expr(f"(id - {lo}L) div {width}L").alias("bin"))
                 .agg(F.sum("bytes").alias("bytes")).orderBy("bin").collect())
        for k, (at, size_) in enumerate(found):
            first, last = lo + at * width, min(hi, lo + at * width + width - 1)
            if size_ > target and last > first:
                # Finish this range in finer steps, then go on with the rest.
                if rest := sum(x[1] for x in found[k + 1:]):
                    ranges.append((last + 1, hi, rest))
                ranges.append((first, last, size_))
                break
            if held and held + size_ > target:
                starts.append(first)
                held = 0
            held += size_
    return starts


def by_shard(rows: DataFrame, id_col: str, starts: list[int], order: list[str]) -> DataFrame:
    """Add ``shard`` and bring each shard's rows together in order; null ids come first."""
    cuts = np.array(starts, np.int64)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(cuts, ids.to_numpy(), "right") - 1, 0))

    return (rows.withColumn("shard", shard(F.coalesce(id_col, F.lit(int(starts[0])))))
            .repartitionById(len(starts), "shard")
            .sortWithinPartitions("shard", id_col, *order))


def commit(written: DataFrame, folder: str) -> DataFrame:
    """Save the manifest of written files, then give these files their final names.

    ``written`` has the columns ``temporary`` and ``file`` (names in ``folder``)
    and any others.  Renaming skips what an earlier attempt has renamed.
    """
    manifest = stage(written, f"{folder}/_manifest")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for old, new in zip(*(c.to_pylist() for c in batch.columns)):
                if store.get_file_info(f"{path}/{old}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{old}", f"{path}/{new}")
            yield batch.select([1])

    names = manifest.select("temporary", "file").mapInArrow(rename, "file string")
    names.write.mode("overwrite").parquet(f"{folder}/_committed")
    return manifest.drop("temporary")

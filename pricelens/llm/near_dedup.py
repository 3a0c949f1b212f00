"""Near-duplicate documents, by MinHash and exact verification.

Each document's set of word shingles gets a fast similarity sketch (Dahlgaard,
Knudsen and Thorup, 2017): in every round each element falls into one hashed bin,
and once the rounds equal the number of bins each element also visits every bin in
turn, so every coordinate is filled and agrees between two sets with the chance of
their similarity.  Sets that agree in all coordinates of some band are candidates.

Candidates are verified on their full sets without listing pairs.  Documents that
bands connect form a cluster; a cluster is cut into parts of bounded size, every two
parts meet in one task, and a task returns only enough links to hold its
components together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import slices, utf8
from pricelens.llm.components import components
from pricelens.llm.shingles import mix, shingle_sets
from pricelens.plans.stores import stage
from pricelens.session import new_run_dir

# 36 bands of 6: of two sets with a similarity of 0.8, 2 in 100,000 share no band.
BANDS, ROWS = 36, 6
_SLICE = 1 << 21


def fast_sketch(values: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per set; sets are slices of ``values``."""
    sizes = np.diff(bounds)
    sketch = np.full((len(sizes), bins), np.iinfo(np.uint64).max, np.uint64)
    waiting = np.flatnonzero(sizes)
    for turn in range(2 * bins):
        if not len(waiting):
            break
        owner = np.repeat(waiting, sizes[waiting])
        start = np.cumsum(sizes[waiting]) - sizes[waiting]
        element = values[np.arange(len(owner)) - np.repeat(start - bounds[waiting], sizes[waiting])]
        hashed = mix(element + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        # Earlier rounds give smaller coordinates, so a filled bin keeps its value.
        value = (hashed >> np.uint64(16)) | np.uint64(turn << 48)
        bin_ = (hashed & np.uint64(0xFFFF)) * np.uint64(bins) >> np.uint64(16) if turn < bins else np.uint64(turn - bins)
        np.minimum.at(sketch.reshape(-1), owner * bins + np.asarray(bin_, np.int64), value)
        waiting = waiting[(sketch[waiting] == np.iinfo(np.uint64).max).any(axis=1)]
    return sketch


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per row of (id, text): ``n_shingles``, ``same`` (a key of the whole set) and ``bands`` (their keys)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            values, bounds = shingle_sets(*utf8(part.column(1)), words)
            sizes = np.diff(bounds)
            sketch = fast_sketch(values, bounds, BANDS * ROWS).reshape(len(sizes), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sizes), BANDS))
            for r in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, :, r])
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))])
            yield pa.RecordBatch.from_pydict({
                "id": part.column(0), "n_shingles": sizes, "same": (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64),
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS)
                .cast(pa.list_(pa.int64()))})

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, same bigint, bands array<bigint>")


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected by pairs with 100 * common >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + width + 1, width))
    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
        block = np.zeros((len(sets), width), np.float32)
        block[row[i:j], column[i:j] - k * width] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = np.minimum(label, lower)
        if (lower == label).all():
            return [(int(ids[k]), int(ids[l])) for k, l in enumerate(label) if k != l]
        label = lower


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, part_shingles: int = 150_000) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` percent alike.

    Returns, per row with an id: the id column, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is the row itself).
    Null and empty texts, and texts without words, have no shingles and stand alone.
    Rows with a null id are left out.  Rows with one id count as one document each in
    the comparison, and share a component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketched = stage(sketch_documents(docs, words), new_run_dir(spark, "sketches"))
    # Documents with equal sets are one from here on, under the smallest id.
    first = sketched.where("n_shingles > 0").groupBy("same", "n_shingles").agg(
        F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"))
    copies = sketched.where("n_shingles > 0").select("id", "same", "n_shingles").join(
        first.select("same", "n_shingles", "first"), ["same", "n_shingles"]).where("id != first").select(
        F.col("id").alias("u"), F.col("first").alias("v"))

    bands = first.select("first", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("first").alias("v"), F.max("first").alias("last")).where("v < last")
    together = bands.join(shared.select("band", "v"), "band").where("first != v").select(F.col("first").alias("u"), "v")
    clusters = stage(components(together).join(
        first.select(F.col("first").alias("node"), "n_shingles"), "node"), new_run_dir(spark, "clusters"))

    # Every two parts of a cluster meet in a tile.
    parts = F.ceil(F.sum("n_shingles") / part_shingles).cast("int")
    parts = clusters.groupBy("component").agg(F.greatest(parts, F.ceil(F.count(F.lit(1)) / 400).cast("int")).alias("parts"))
    tiles = clusters.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.col("node").alias("id"), "component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    tiles = tiles.groupBy("id").agg(F.collect_list(F.struct("component", "a", "b")).alias("tiles"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            values, bounds = shingle_sets(*utf8(part.column(1)), words)
            data, at = values.tobytes(), (bounds * 8).tolist()
            yield pa.RecordBatch.from_pydict({
                "id": part.column(0), "tiles": part.column(2),
                "shingles": pa.array([data[i:j] for i, j in zip(at, at[1:])], pa.binary())})

    members = docs.join(tiles, "id").select("id", "text", "tiles").mapInArrow(
        sets, "id bigint, tiles array<struct<component:bigint,a:int,b:int>>, shingles binary")
    tiles = members.select("id", "shingles", F.explode("tiles").alias("tile")).groupBy("tile").agg(
        F.collect_list(F.struct("id", "shingles")).alias("members")).select("members")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column(0):
                members = members.values
                if len(members) > 1:
                    found = [np.frombuffer(s, np.uint64) for s in members.field("shingles").to_pylist()]
                    links += links_within(np.asarray(members.field("id")), found, percent)
            u, v = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_pydict({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    links = tiles.mapInArrow(verify, "u bigint, v bigint")
    found = components(links.unionByName(copies))
    return sketched.select("id", "n_shingles").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))

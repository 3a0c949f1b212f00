"""Tables stored by the hash of their join keys.

A join on these keys reads the table where it lies: only the other side is moved.  This pays
for rates, which are written once a month and matched again with each new registry.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


class BucketedTable:
    """A table under ``root`` in a fixed number of ``buckets`` by ``keys``.

    Use at least as many buckets as ``spark.sql.shuffle.partitions``, or Spark may move the
    rows after all.  Each number of buckets has a folder of its own, so a table can't be read
    with another number than it was written with.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], buckets: int):
        self.spark, self.schema, self.keys, self.buckets = spark, schema, keys, buckets
        self.path = f"{root.rstrip('/')}/buckets-{buckets}"
        # The session's catalog knows the table by a name made from its place.
        self.name = f"bucketed_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"

    def write(self, rows: DataFrame) -> None:
        """Replace the table's rows, with one sorted file for each bucket."""
        rows.repartition(self.buckets, *self.keys).write.mode("overwrite").format("parquet").bucketBy(
            self.buckets, *self.keys).sortBy(*self.keys).option("path", self.path).saveAsTable(self.name)

    def read(self) -> DataFrame:
        """The rows, also in a session that didn't write them."""
        keys, place = ", ".join(f"`{k}`" for k in self.keys), self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}) USING parquet "
                       f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{place}'")
        return self.spark.table(self.name)

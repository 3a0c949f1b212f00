"""Stored tables that runs update: per-code rate stores, plan rate stores,
published exports and resumable staging.

Intermediate results are written as tables under a folder the caller gives
(normally under the shared folder named by ``spark.checkpoint.dir``) instead
of being recomputed, so a lost executor only repeats a stage, and the written
table cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import output_key
from pricelens.session import new_run_dir
from pricelens.sinks import exports, objects
from pricelens.sources.files import open_folder

RATES_STORE_SCHEMA = (
    "source_file string, provider_reference bigint, negotiated_rate double, "
    "billing_code string, billing_code_type string, negotiation_arrangement string, "
    "negotiated_type string, billing_class string, billing_code_modifier string"
)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return False
        raise


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_codes(spark: SparkSession, rates: DataFrame, store_dir: str) -> DataFrame:
    """Upsert by billing code into a Parquet rate store partitioned by code.

    Codes with rows in ``rates`` are rewritten with exactly these rows
    (dynamic partition overwrite); other codes keep their stored rows.
    Returns billing_code, rate_rows and replaced per code in the store.
    """
    run = stage(rates, f"{store_dir}/_runs/latest")
    (
        run.withColumn("code_key", F.col("billing_code"))
        .repartitionByRange("code_key", F.xxhash64(*run.columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("code_key")
        .parquet(f"{store_dir}/table")
    )
    table = spark.read.schema(f"{RATES_STORE_SCHEMA}, code_key string").parquet(
        f"{store_dir}/table"
    )
    counts = table.groupBy("billing_code").agg(F.count(F.lit(1)).alias("rate_rows"))
    present = run.select("billing_code").distinct().withColumn("replaced", F.lit(True))
    return counts.join(present, "billing_code", "left").select(
        "billing_code", "rate_rows", F.coalesce("replaced", F.lit(False)).alias("replaced")
    )


def code_of_part(path: Column) -> Column:
    """The billing code of a per-code export's part file, from its folder's name."""
    folder = F.regexp_extract(path, "/code_key=([^/]*)/", 1)
    return F.when(folder == "__HIVE_DEFAULT_PARTITION__", F.lit("")).otherwise(
        F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))))


def publish(spark: SparkSession, rates: DataFrame, providers: DataFrame, local_dir: str,
            bucket_uri: str, prefix: str = "mrf-output", keep_local: bool = True) -> DataFrame:
    """Write the rates of each billing code, and the provider groups, as single CSV objects
    ``<bucket_uri>/<prefix>/in_network_<code>.csv`` and ``provider_groups.csv``.

    The exports are written to ``local_dir`` first and their parts joined into the objects,
    so the bodies are equal.  Without ``keep_local`` the exports go to a folder of this run
    instead, which is deleted once every object is written.  Bucket and folders are URIs
    that both Spark and pyarrow can open.  Returns object_key and rows per object.
    """
    staged_rates = stage(rates, f"{new_run_dir(spark, 'publish')}/rates")
    staged_providers = stage(providers, f"{new_run_dir(spark, 'publish')}/providers")
    exported = local_dir if keep_local else new_run_dir(spark, "publish")
    exports.write_rates_by_code(staged_rates, f"{exported}/in_network")
    exports.write_provider_groups(staged_providers, f"{exported}/provider_references")
    rate_parts = objects.part_files(spark, f"{exported}/in_network").withColumn(
        "name", output_key(prefix, code_of_part(F.col("path"))))
    provider_parts = objects.part_files(spark, f"{exported}/provider_references").withColumn(
        "name", F.lit(f"{prefix}/provider_groups.csv"))
    objects.write_objects(rate_parts.unionByName(provider_parts), bucket_uri, header=True)
    if not keep_local:
        files, path = open_folder(exported)
        files.delete_dir(path)
    return staged_rates.groupBy("billing_code").agg(F.count(F.lit(1)).alias("rows")).select(
        output_key(prefix, F.col("billing_code")).alias("object_key"), "rows").unionByName(
        staged_providers.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"{prefix}/provider_groups.csv").alias("object_key"), "rows"))

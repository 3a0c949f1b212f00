"""Writing and reading back the flat exports.

Rate exports hold one CSV folder per billing code.  The code is copied to a
``code_key`` partition column so it also stays in the file body: partition
folder names are escaped by Spark and an empty code becomes the default
partition, so the body is the source of truth on read-back.  CSV settings
quote every field, so that commas, quotes and outer spaces survive other
readers too.  A failed write
raises and fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import format_rate

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": None,
}

RATE_FILE_COLUMNS = (
    "provider_reference",
    "negotiated_rate",
    "billing_code",
    "billing_code_type",
    "negotiation_arrangement",
    "negotiated_type",
    "billing_class",
    "billing_code_modifier",
)

RATE_FILE_SCHEMA = (
    "provider_reference bigint, negotiated_rate double, billing_code string, "
    "billing_code_type string, negotiation_arrangement string, negotiated_type string, "
    "billing_class string, billing_code_modifier string"
)

PROVIDER_FILE_COLUMNS = ("provider_group_id", "npi", "tin_type", "tin_value")
PROVIDER_FILE_SCHEMA = "provider_group_id bigint, npi string, tin_type string, tin_value string"


def _writer(df: DataFrame, mode: str):
    w = df.write.mode(mode)
    for k, v in CSV_WRITE_OPTIONS.items():
        w = w.option(k, v)
    return w


def _reader(spark: SparkSession):
    r = spark.read
    for k, v in CSV_READ_OPTIONS.items():
        if v is not None:
            r = r.option(k, v)
    return r


def rate_file_rows(rates: DataFrame, *also: str) -> DataFrame:
    """Rate rows as they appear in the export: rate with six decimals."""
    return rates.select(
        *also,
        "provider_reference",
        format_rate(F.col("negotiated_rate")).alias("negotiated_rate"),
        *RATE_FILE_COLUMNS[2:],
        F.col("billing_code").alias("code_key"),
    )


def write_rates_by_code(rates: DataFrame, out_dir: str, mode: str = "overwrite",
                        max_records_per_file: int = 5_000_000) -> None:
    """Write one CSV folder per billing code (``code_key=<code>``) with a header.

    Rows are clustered by code before the write so each task writes few
    folders; a hot code is split across tasks (range partitioning on the code
    and a row hash) and across files by ``max_records_per_file``.
    ``mode="append"`` adds to folders left by earlier runs;
    ``mode="dynamic"`` replaces only the codes present in ``rates``.
    """
    _write_partitioned(rates, [], out_dir, mode, max_records_per_file)


def write_rates_by_plan(rates: DataFrame, out_dir: str, max_records_per_file: int = 5_000_000) -> None:
    """Write one CSV folder per plan and billing code with a header, replacing earlier
    output.  ``rates`` has a plan_key; source_file comes first in the files."""
    _write_partitioned(rates, ["source_file", "plan_key"], out_dir, "overwrite", max_records_per_file)


def _write_partitioned(rates: DataFrame, also: list[str], out_dir: str, mode: str, max_records_per_file: int) -> None:
    """Write the file rows of ``rates``, with the columns ``also``, by plan (if they have one) and code.

    The rates are moved as they are and become text in the task that writes them: finding the
    ranges reads every row once more, and text takes more room.  The number of tasks is fixed,
    since the time of a write depends on its folders more than on its bytes.
    """
    plan = [c for c in also if c == "plan_key"]
    moved = rates.select(*also, *RATE_FILE_COLUMNS)
    tasks = int(rates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = moved.repartitionByRange(tasks, *plan, "billing_code", F.xxhash64(*moved.columns))
    rows = rate_file_rows(clustered.sortWithinPartitions(*plan, "billing_code"), *also)
    w = _writer(rows, "overwrite" if mode == "dynamic" else mode)
    if mode == "dynamic":
        w = w.option("partitionOverwriteMode", "dynamic")
    w.option("maxRecordsPerFile", max_records_per_file).partitionBy(*plan, "code_key").csv(out_dir)


def _text_defaults(df: DataFrame, numeric: tuple[str, ...]) -> DataFrame:
    # The exports hold no NULLs; Spark reads an empty field, quoted or not, as
    # NULL, so the text defaults are put back.
    return df.select(
        *[F.col(c) if c in numeric else F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns]
    )


def read_rates_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a per-code rate export back with fixed types (never inferred)."""
    raw = _reader(spark).schema(f"{RATE_FILE_SCHEMA}, code_key string").csv(out_dir).drop("code_key")
    return _text_defaults(raw, ("provider_reference", "negotiated_rate"))


def rows_per_code(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows in each code's files, read back from the export: billing_code, rate_rows."""
    return read_rates_export(spark, out_dir).groupBy("billing_code").agg(
        F.count(F.lit(1)).alias("rate_rows")
    )


def write_provider_groups(providers: DataFrame, out_dir: str) -> None:
    """Overwrite the provider-groups CSV export."""
    _writer(providers.select(*PROVIDER_FILE_COLUMNS), "overwrite").csv(out_dir)


def read_provider_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    raw = _reader(spark).schema(PROVIDER_FILE_SCHEMA).csv(out_dir)
    return _text_defaults(raw, ("provider_group_id",))


def write_references_json(resolved_refs: DataFrame, out_dir: str) -> None:
    """Write resolved references, still nested, as JSON lines per source file.

    NPIs are written as the JSON values they were (numbers stay numbers),
    since they are still variants here.  Overwrites earlier output.  The references
    of a file lie together, so that a task writes to few folders; large files are split.
    """
    doc = resolved_refs.repartitionByRange("source_file", "idx").sortWithinPartitions("source_file").select(
        "source_file",
        "provider_group_id",
        F.transform(
            "provider_groups",
            lambda g: F.struct(
                g["npi"].alias("npi"),
                F.struct(g["tin"]["type"].alias("type"), g["tin"]["value"].alias("value")).alias("tin"),
            ),
        ).alias("provider_groups"),
    )
    doc.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy(
        "source_file"
    ).json(out_dir)


def read_references_json(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the JSON-lines export: source_file, provider_group_id, provider_groups_json.

    ``source_file`` comes from the partition folders; giving its type in the
    schema keeps Spark from inferring one.
    """
    refs = spark.read.schema(
        "provider_group_id bigint, provider_groups variant, source_file string"
    ).json(out_dir)
    return refs.select(
        "source_file",
        "provider_group_id",
        F.to_json("provider_groups").alias("provider_groups_json"),
    )


def write_matched_rates(sorted_matched: DataFrame, out_dir: str) -> None:
    """Write the sorted matched rates as CSV with a header."""
    _writer(sorted_matched, "overwrite").csv(out_dir)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry CSV extract, selecting the nine matched columns by their
    header names (which hold spaces and brackets), all as text."""
    from pricelens.schemas import REGISTRY_COLUMNS, REGISTRY_HEADERS

    wide = _reader(spark).option("enforceSchema", "false").csv(path)
    return wide.select(
        *[F.col(f"`{REGISTRY_HEADERS[src]}`").alias(dst) for src, dst in REGISTRY_COLUMNS]
    )

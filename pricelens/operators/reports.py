"""Reports over decoded elements, flat rates and provider rows.

All are aggregations that Spark runs with map-side partial aggregation.
Counts of rate rows per item are computed from the nested lists (the sum
over blocks of prices times ids) without exploding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.functions.json_values import json_text
from pricelens.functions.npi import is_kept_npi
from pricelens.functions.text import export_file_name, format_rate, output_key
from pricelens.operators.distribution import exact_median, grouped_median
from pricelens.operators.matching import attach_npis, registry_records


def _size(c: Column) -> Column:
    return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)).cast("bigint")


def item_rate_rows(rates_col: str = "negotiated_rates") -> Column:
    """Rate rows an item gives: the sum over blocks of prices times ids."""
    total = F.aggregate(
        F.col(rates_col),
        F.lit(0).cast("bigint"),
        lambda acc, b: acc
        + F.when(b.isNull(), F.lit(0).cast("bigint")).otherwise(
            _size(b["provider_references"]) * _size(b["negotiated_prices"])
        ),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def _text_key(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")).alias(c)


def item_count(items: DataFrame, invalid: DataFrame) -> DataFrame:
    """One row: items, items_without_rows, rate_rows, invalid."""
    per_item = items.select(item_rate_rows().alias("n"))
    counts = per_item.agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("n") == 0, 1)).alias("items_without_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rate_rows"),
    )
    bad = invalid.agg(F.count(F.lit(1)).alias("invalid"))
    return counts.crossJoin(bad)


def reference_counts(split: DataFrame, outcomes: DataFrame, resolved_remote: DataFrame,
                     invalid: DataFrame) -> DataFrame:
    """One row: local, remote, remote_resolved, failed, resolved, invalid.

    ``split`` is the classified references, ``outcomes`` each remote reference
    with its outcome and ``resolved_remote`` the kept resolved remote ones.
    """
    cls = split.agg(
        F.count(F.when(~F.col("remote"), 1)).alias("local"),
        F.count(F.when(F.col("remote"), 1)).alias("remote"),
    )
    res = outcomes.agg(F.count(F.when(F.col("resolved"), 1)).alias("remote_resolved"))
    kept = resolved_remote.agg(F.count(F.lit(1)).alias("_kept"))
    bad = invalid.agg(F.count(F.lit(1)).alias("invalid"))
    row = cls.crossJoin(res).crossJoin(kept).crossJoin(bad)
    return row.select(
        F.col("local").cast("bigint"),
        F.col("remote").cast("bigint"),
        F.col("remote_resolved").cast("bigint"),
        (F.col("remote") - F.col("remote_resolved")).cast("bigint").alias("failed"),
        (F.col("local") + F.col("_kept")).cast("bigint").alias("resolved"),
        F.col("invalid").cast("bigint"),
    )


def provider_stats(resolved_refs: DataFrame, provider_rows: DataFrame) -> DataFrame:
    """One row: references, groups (empty ones included), npis (kept NPIs with
    repeats), unique_npis and the two averages (NULL when dividing by 0)."""
    refs = resolved_refs.agg(
        F.count(F.lit(1)).alias("references"),
        F.coalesce(F.sum(_size(F.col("provider_groups"))), F.lit(0)).cast("bigint").alias("groups"),
    )
    npis = provider_rows.agg(
        F.count(F.lit(1)).alias("npis"), F.count_distinct("npi").alias("unique_npis")
    )
    row = refs.crossJoin(npis)
    return row.select(
        "references",
        "groups",
        "npis",
        "unique_npis",
        F.try_divide(F.col("groups").cast("double"), F.col("references")).alias(
            "groups_per_reference"
        ),
        F.try_divide(F.col("npis").cast("double"), F.col("groups")).alias("npis_per_group"),
    )


def tin_type_distribution(resolved_refs: DataFrame) -> DataFrame:
    """Groups per TIN type (as given, '' when missing) and their percentage."""
    groups = resolved_refs.select(F.explode("provider_groups").alias("g")).select(
        F.coalesce(json_text(F.col("g.tin.type")), F.lit("")).alias("tin_type")
    )
    counts = groups.groupBy("tin_type").agg(F.count(F.lit(1)).alias("groups"))
    # The counted table has one row per TIN type, so the total is cheap.
    total = counts.agg(F.sum("groups").alias("_total"))
    return counts.crossJoin(total).select(
        "tin_type",
        "groups",
        (F.lit(100.0) * F.col("groups") / F.col("_total")).alias("pct"),
    )


def match_summary(rates: DataFrame, providers: DataFrame, registry: DataFrame) -> DataFrame:
    """One row: rows, npis, group_ids (equal ids of different documents count
    once) and groups (distinct (source_file, provider_group_id)).

    Rates are counted per provider reference before the join, which then has one row
    per reference and NPI.
    """
    records = registry_records(registry).groupBy("npi").agg(F.count(F.lit(1)).alias("records"))
    per_reference = rates.groupBy("source_file", "provider_reference").agg(F.count(F.lit(1)).alias("c"))
    return attach_npis(per_reference, providers).join(records, "npi").agg(
        F.coalesce(F.sum(F.col("c") * F.col("provider_rows") * F.col("records")), F.lit(0)).cast("bigint").alias("rows"),
        F.count_distinct("npi").alias("npis"),
        F.count_distinct("provider_reference").alias("group_ids"),
        F.count_distinct("source_file", "provider_reference").alias("groups"),
    )


_CODE_KEY = ["billing_code", "billing_code_type", "negotiated_type"]


def rate_stats_by_code(prices: DataFrame) -> DataFrame:
    """Rate distribution per billing code, code type and price type.

    ``prices`` comes from :func:`pricelens.operators.flatten.flatten_prices` and is read several
    times, so give a written table.  A price counts once for each of its ids, which needs no row
    per id.  Only distinct providers do; their ids are moved as lists, by code and document.
    """
    hist = prices.groupBy(*_CODE_KEY, "negotiated_rate").agg(F.sum(F.size("ids")).alias("c"))
    stats = hist.groupBy(*_CODE_KEY).agg(
        F.sum("c").cast("bigint").alias("rate_rows"),
        F.min("negotiated_rate").alias("min_rate"),
        F.max("negotiated_rate").alias("max_rate"),
        (F.sum(F.col("negotiated_rate") * F.col("c")) / F.sum("c")).alias("mean_rate"),
    )
    by_document = [*_CODE_KEY, "source_file"]
    # Ids get rows after the shuffle, so there are more tasks than its size asks for.
    tasks = 4 * int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = prices.select(*by_document, "ids").repartition(tasks, *by_document).select(*by_document, F.explode("ids").alias("id"))
    providers = ids.select(*by_document, F.coalesce("id", F.lit(0)).alias("id")).distinct().groupBy(*_CODE_KEY).agg(
        F.count(F.lit(1)).alias("providers"))
    med = exact_median(hist, _CODE_KEY, "negotiated_rate", "median_rate", weight="c")
    return stats.join(providers, _CODE_KEY).join(med, _CODE_KEY, "left").select(
        *_CODE_KEY, "rate_rows", "min_rate", "max_rate", "mean_rate", "median_rate", "providers"
    )


def provider_rate_range(rates: DataFrame, providers: DataFrame) -> DataFrame:
    """Lowest and highest rate per NPI, code, code type and price type.

    Aggregated per provider reference before NPIs are attached, then per document and
    per key, so distinct documents need no distinct-count expansion.
    """
    key = ["npi", *_CODE_KEY]
    per_reference = rates.groupBy("source_file", "provider_reference", *_CODE_KEY).agg(
        F.count(F.lit(1)).alias("c"),
        F.min("negotiated_rate").alias("lo"),
        F.max("negotiated_rate").alias("hi"),
    )
    # Moved once, by the final key, which the step per document keeps to.
    per_doc = attach_npis(per_reference, providers).repartition(*key).groupBy(*key, "source_file").agg(
        F.sum(F.col("c") * F.col("provider_rows")).alias("c"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return per_doc.groupBy(*key).agg(
        F.sum("c").cast("bigint").alias("rate_rows"),
        F.min("lo").alias("min_rate"),
        F.max("hi").alias("max_rate"),
        F.count(F.lit(1)).alias("documents"),
    ).withColumn("spread", F.col("max_rate") - F.col("min_rate"))


def code_volumes(items: DataFrame) -> DataFrame:
    """Per (billing_code, billing_code_type), '' for missing: items and rate_rows."""
    return items.select(
        _text_key("billing_code"), _text_key("billing_code_type"), item_rate_rows().alias("n")
    ).groupBy("billing_code", "billing_code_type").agg(
        F.count(F.lit(1)).alias("items"), F.sum("n").cast("bigint").alias("rate_rows")
    )


def top_codes_by_rate_rows(items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` codes with the most rate rows, ranked 1..n."""
    order = [F.desc("rate_rows"), F.asc("billing_code"), F.asc("billing_code_type")]
    vols = code_volumes(items).where(F.col("rate_rows") > 0)
    top = vols.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "billing_code",
        "billing_code_type",
        "rate_rows",
        "items",
    )


def tin_npi_crosswalk(provider_rows: DataFrame) -> DataFrame:
    """Per TIN: distinct NPIs (count and sorted list), documents and groups.

    NPIs are made distinct per TIN before they are listed, so a list holds
    each NPI once however often it repeats.
    """
    tin = ["tin_type", "tin_value"]
    npis = provider_rows.select(*tin, "npi").distinct().groupBy(*tin).agg(
        F.count(F.lit(1)).alias("npi_count"), F.array_sort(F.collect_list("npi")).alias("npis")
    )
    other = provider_rows.groupBy(*tin).agg(
        F.count_distinct("source_file").alias("documents"),
        F.count_distinct("source_file", "provider_group_id").alias("groups"),
    )
    return npis.join(other, tin).select(*tin, "npi_count", "npis", "documents", "groups")


def npi_plan_coverage(provider_rows: DataFrame, file_plans: DataFrame) -> DataFrame:
    """Per NPI: documents, plans, TINs and provider rows.

    ``file_plans`` has one row per source_file with its plan_key; it is small
    (one row per landed file).
    """
    rows = provider_rows.join(file_plans, "source_file", "left")
    return rows.groupBy("npi").agg(
        F.count_distinct("source_file").alias("documents"),
        F.count_distinct("plan_key").alias("plans"),
        F.count_distinct("tin_type", "tin_value").alias("tins"),
        F.count(F.lit(1)).alias("provider_rows"),
    )


def billing_code_catalog(items: DataFrame) -> DataFrame:
    """Per (billing_code_type, billing_code): items, files, distinct names, the
    most frequent name (ties to the smallest text) and rate rows."""
    key = ["billing_code_type", "billing_code"]
    base = items.select(
        _text_key("billing_code_type"),
        _text_key("billing_code"),
        _text_key("name"),
        "source_file",
        item_rate_rows().alias("n"),
    )
    per_name = base.groupBy(*key, "name").agg(F.count(F.lit(1)).alias("c"))
    names = per_name.groupBy(*key).agg(
        F.count(F.lit(1)).alias("names"),
        F.min_by("name", F.struct((-F.col("c")).alias("neg"), F.col("name"))).alias("name"),
    )
    totals = base.groupBy(*key).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("source_file").alias("files"),
        F.sum("n").cast("bigint").alias("rate_rows"),
    )
    return totals.join(names, key).select(*key, "items", "files", "names", "name", "rate_rows")


def rates_in_force(details: DataFrame, as_of: str = "2027-01-01") -> DataFrame:
    """Per code: rate rows, those in force on ``as_of`` (expiration on or after
    it, '9999-12-31', empty or unreadable), the expired rest and the smallest
    rate in force."""
    from pricelens.functions.dates import parse_iso_date

    exp = parse_iso_date(F.col("expiration_date"))
    in_force = exp.isNull() | (exp >= F.lit(as_of).cast("date"))
    flagged = details.select("billing_code", "billing_code_type", "negotiated_rate",
                             in_force.alias("f"))
    return flagged.groupBy("billing_code", "billing_code_type").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.count(F.when(F.col("f"), 1)).alias("in_force"),
        F.count(F.when(~F.col("f"), 1)).alias("expired"),
        F.min(F.when(F.col("f"), F.col("negotiated_rate"))).alias("min_rate_in_force"),
    )


def approx_rate_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per code and price type.

    Spark's percentile_approx keeps a bounded sketch per group, merged from
    partial aggregates, so a hot code costs no more memory than a small one.
    The rank error is at most rate_rows / accuracy.
    """
    q = F.percentile_approx("negotiated_rate", [0.1, 0.5, 0.9], accuracy)
    agg = rates.groupBy(*_CODE_KEY).agg(F.count(F.lit(1)).alias("rate_rows"), q.alias("q"))
    return agg.select(
        *_CODE_KEY,
        "rate_rows",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def approx_distinct_npis(rates: DataFrame, providers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rate rows and an HLL estimate of distinct NPIs per code and code type.

    HLL sketches are small, fixed-size buffers merged across partitions; for
    small sets they hold the hashed values themselves and count exactly.
    """
    per_reference = rates.groupBy("source_file", "provider_reference", "billing_code", "billing_code_type").agg(
        F.count(F.lit(1)).alias("c"))
    agg = attach_npis(per_reference, providers).groupBy("billing_code", "billing_code_type").agg(
        F.sum(F.col("c") * F.col("provider_rows")).alias("rate_rows"),
        F.hll_sketch_agg("npi", lg_k).alias("sk"),
    )
    return agg.select(
        "billing_code",
        "billing_code_type",
        "rate_rows",
        F.round(F.hll_sketch_estimate("sk")).cast("bigint").alias("npis"),
    )


def top_npis_by_rate_rows(rates: DataFrame, providers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` NPIs with the most rate rows, ranked by count then NPI.

    Counts per NPI combine map-side, so hot NPIs reach the shuffle as one
    partial count per partition; the top ``n`` is a per-partition top-k.
    """
    order = [F.desc("rate_rows"), F.asc("npi")]
    per_reference = rates.groupBy("source_file", "provider_reference").agg(F.count(F.lit(1)).alias("c"))
    counts = attach_npis(per_reference, providers).groupBy("npi").agg(
        F.sum(F.col("c") * F.col("provider_rows")).alias("rate_rows"))
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "npi", "rate_rows"
    )


def sample_rates(positioned_rates: DataFrame, fraction: float = 0.001, seed: int = 0) -> DataFrame:
    """Keep each rate row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's position in its document
    (item, block, price and id), so it does not depend on partitioning or
    row order, repeats are drawn independently, and reruns give the same rows.
    """
    h = F.xxhash64(
        F.lit(seed), "source_file", "idx", "block_pos", "price_pos", "id_pos"
    )
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return positioned_rates.where(u < F.lit(fraction))


def repeated_rate_rows(rates: DataFrame) -> DataFrame:
    """Per document: rate rows, distinct rows over all nine columns, repeats."""
    distinct_rows = rates.groupBy(*rates.columns).agg(F.count(F.lit(1)).alias("c"))
    per_file = distinct_rows.groupBy("source_file").agg(
        F.sum("c").cast("bigint").alias("rate_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.withColumn("repeated", F.col("rate_rows") - F.col("distinct_rows"))


def unknown_provider_references(rates: DataFrame, references: DataFrame) -> DataFrame:
    """Per document with rate rows pointing at ids it never defines: those rows,
    their distinct ids, and all the document's rate rows."""
    known = references.select(
        "source_file",
        F.coalesce("provider_group_id", F.lit(0).cast("bigint")).alias("provider_reference"),
    ).distinct().withColumn("known", F.lit(True))
    # Rates are counted per id before the join, which then has one row for each id.
    per_id = rates.groupBy("source_file", "provider_reference").agg(F.count(F.lit(1)).alias("c")).join(
        known, ["source_file", "provider_reference"], "left")
    unknown = F.col("known").isNull()
    return per_id.groupBy("source_file").agg(
        F.sum(F.when(unknown, F.col("c"))).alias("rate_rows"),
        F.count_if(unknown).alias("unknown_ids"),
        F.sum("c").alias("all_rate_rows"),
    ).where("unknown_ids > 0")


def reused_provider_ids(references: DataFrame) -> DataFrame:
    """Provider group ids defined by two or more documents."""
    per_doc = references.select(
        F.coalesce("provider_group_id", F.lit(0).cast("bigint")).alias("provider_group_id"),
        "source_file",
    ).groupBy("provider_group_id", "source_file").agg(F.count(F.lit(1)).alias("c"))
    per_id = per_doc.groupBy("provider_group_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("c").cast("bigint").alias("elements"),
        F.count(F.when(F.col("c") > 1, 1)).alias("repeated_within"),
    )
    return per_id.where(F.col("documents") >= 2)


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Registry NPIs with two or more distinct records over the nine matched
    columns (NULL equal to NULL)."""
    from pricelens.schemas import REGISTRY_COLUMNS

    cols = [src for src, _ in REGISTRY_COLUMNS]
    records = registry.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    per_npi = records.groupBy("npi").agg(
        F.sum("c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("records")
    ).where(F.col("records") >= 2)
    phones = registry.groupBy("npi").agg(F.count_distinct("practice_phone").alias("phones"))
    return per_npi.join(phones, "npi").select("npi", "rows", "records", "phones")


def npis_missing_from_registry(provider_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Provider NPIs no registry record has, with rows and documents."""
    missing = provider_rows.join(registry.select("npi"), "npi", "left_anti")
    return missing.groupBy("npi").agg(
        F.count(F.lit(1)).alias("provider_rows"),
        F.count_distinct("source_file").alias("documents"),
    )


def registry_match_rate_by_file(provider_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Per document: distinct NPIs, registered ones, their share, and rows."""
    known = registry.select("npi").distinct().withColumn("_reg", F.lit(True))
    rows = provider_rows.join(known, "npi", "left")
    reg = F.coalesce(F.col("_reg"), F.lit(False))
    agg = rows.groupBy("source_file").agg(
        F.count_distinct("npi").alias("npis"),
        F.count_distinct(F.when(reg, F.col("npi"))).alias("registered"),
        F.count(F.lit(1)).alias("provider_rows"),
        F.count(F.when(reg, 1)).alias("registered_rows"),
    )
    return agg.select(
        "source_file",
        "npis",
        "registered",
        (F.col("registered") / F.col("npis")).alias("share"),
        "provider_rows",
        "registered_rows",
    )


def rates_by_group(matched: DataFrame, group: Column, name: str, with_range: bool) -> DataFrame:
    """Rates per (group, code, code type, price type) over matched rates.

    The matched rows are moved once, to the task of their key; the counts, distinct NPIs
    and the exact median are all taken there.
    """
    keys = [name, *_CODE_KEY]
    base = matched.select(
        group.alias(name), "billing_code", "billing_code_type", "negotiated_type",
        "npi", "negotiated_rate",
    ).repartition(*keys)
    per_npi = base.groupBy(*keys, "npi").agg(
        F.count(F.lit(1)).alias("c"), F.min("negotiated_rate").alias("lo"), F.max("negotiated_rate").alias("hi")
    )
    aggs = [F.sum("c").cast("bigint").alias("rate_rows"), F.count(F.lit(1)).alias("npis")]
    if with_range:
        aggs += [F.min("lo").alias("min_rate"), F.max("hi").alias("max_rate")]
    stats = per_npi.groupBy(*keys).agg(*aggs)
    return stats.join(grouped_median(base, keys, "negotiated_rate", "median_rate"), keys, "left")


def state_name(state: str) -> Column:
    """A registry state in upper case without outer spaces, '' when missing."""
    return F.upper(F.regexp_replace(F.coalesce(state, F.lit("")), r"(?U)^\s+|\s+$", ""))


def rates_by_state(matched: DataFrame) -> DataFrame:
    return rates_by_group(matched, state_name("state"), "state", with_range=False).select(
        "state", *_CODE_KEY, "rate_rows", "npis", "median_rate"
    )


def rates_by_taxonomy(matched: DataFrame) -> DataFrame:
    tax = F.coalesce("taxonomy_code", F.lit(""))
    return rates_by_group(matched, tax, "taxonomy_code", with_range=True).select(
        "taxonomy_code", *_CODE_KEY, "rate_rows", "npis", "min_rate", "max_rate", "median_rate"
    )


def rate_text_export(rates: DataFrame) -> DataFrame:
    """Each distinct rate with its six-decimal export text and row count."""
    return rates.groupBy("negotiated_rate").agg(F.count(F.lit(1)).alias("rows")).select(
        "negotiated_rate", format_rate(F.col("negotiated_rate")).alias("rate_text"), "rows"
    )


def export_manifest(rates_per_code: DataFrame, prefix: str = "mrf-output") -> DataFrame:
    """Per exported code: its file name and object key, and its row count.

    ``rates_per_code`` has billing_code and rows.
    """
    code = F.col("billing_code")
    return rates_per_code.select(
        "billing_code",
        export_file_name(code).alias("file_name"),
        output_key(prefix, code).alias("object_key"),
        "rows",
    )


def npi_values(values: DataFrame) -> DataFrame:
    """How each distinct raw NPI value becomes text, and whether it is kept.

    ``values`` has raw (JSON text as written) and npi_text per occurrence.
    """
    return values.groupBy("raw").agg(
        F.first("npi_text").alias("npi_text"), F.count(F.lit(1)).alias("occurrences")
    ).select("raw", "npi_text", is_kept_npi(F.col("npi_text")).alias("kept"), "occurrences")


def fetch_health_by_host(locations: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per host of the referenced locations: locations, attempts, retried
    locations, timeouts (attempts without a status), failed locations (latest
    attempt does not resolve, or never fetched) and late rows (attempts whose
    fetched_at is earlier than that of an attempt stored before them).

    ``locations`` has location (distinct, non-empty).  The window that finds
    late rows runs per location over its attempts, which are few.
    """
    from pricelens.sources.fetches import location_outcomes

    host = F.lower(F.call_function("try_parse_url", F.col("location"), F.lit("HOST")))
    locs = locations.select("location", host.alias("host"))
    earlier = Window.partitionBy("location").orderBy("fetch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    attempts = fetches.join(locations, "location", "left_semi").select(
        "location", "http_status",
        (F.col("fetched_at") < F.max("fetched_at").over(earlier)).alias("late"),
    )
    per_loc = attempts.groupBy("location").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status").isNull(), 1)).alias("timeouts"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
    )
    resolved = location_outcomes(fetches.join(locations, "location", "left_semi")).select(
        "location", "resolved"
    )
    rows = locs.join(per_loc, "location", "left").join(resolved, "location", "left")
    z = F.lit(0).cast("bigint")
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("locations"),
        F.coalesce(F.sum("attempts"), z).cast("bigint").alias("attempts"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
        F.coalesce(F.sum("timeouts"), z).cast("bigint").alias("timeouts"),
        F.count(F.when(~F.coalesce("resolved", F.lit(False)), 1)).alias("failed"),
        F.coalesce(F.sum("late_rows"), z).cast("bigint").alias("late_rows"),
    )


# Registry NPIs with more than one distinct record, stated in SQL (DuckDB
# dialect) over the landed npi_registry table; GROUP BY treats NULLs as equal.
REGISTRY_CONFLICTS_SQL = """
WITH records AS (
  SELECT npi, provider_organization_name, provider_last_name, provider_first_name,
         practice_city, practice_state, practice_postal_code, practice_phone,
         taxonomy_code_1, count(*) AS c
  FROM npi_registry
  GROUP BY ALL
), per_npi AS (
  SELECT npi, sum(c)::BIGINT AS rows, count(*)::BIGINT AS records
  FROM records GROUP BY npi HAVING count(*) >= 2
), phones AS (
  SELECT npi, count(DISTINCT practice_phone)::BIGINT AS phones FROM npi_registry GROUP BY npi
)
SELECT p.npi, p.rows, p.records, ph.phones
FROM per_npi p JOIN phones ph USING (npi)
"""


def matched_counts(matched: DataFrame) -> DataFrame:
    """One row: matched ``rows``, distinct ``npis`` and distinct ``group_ids``."""
    per_pair = matched.groupBy("npi", "provider_group_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"), F.count_distinct("npi").alias("npis"),
                        F.count_distinct("provider_group_id").alias("group_ids"))

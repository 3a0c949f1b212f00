"""Jobs over a folder of landed tables, one function per job.

Each job takes a SparkSession and the folder holding the landed tables
(``mrf_files``, ``ref_elements``, ``item_elements``, ``ref_fetches``,
``npi_registry``, stored as ``<name>.parquet``) and returns a DataFrame.
Jobs that write files take their destination as an argument or, when none is
given, use a fresh folder under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import (
    comparisons, filters, flatten, matching, networks, price_levels, price_lists, references, reports,
)
from pricelens.operators.key_filter import with_possible_match
from pricelens.plans import manifest, rollups, versions
from pricelens.plans import registry as registry_plans
from pricelens.session import broadcast_if_small, new_run_dir, shared_dir
from pricelens.sinks import exports
from pricelens.sources import elements
from pricelens.sources.fetches import location_outcomes
from pricelens.sources.tables import read_table


# ----------------------------------------------------------------- building blocks

def _elements(spark: SparkSession, base: str, table: str, files: DataFrame | None = None) -> DataFrame:
    """A landed element table; with ``files``, only the elements of their source_file, chosen before any is decoded."""
    landed = read_table(spark, base, table)
    if files is None:
        return landed
    return landed.join(broadcast_if_small(files.select("source_file").distinct()), "source_file", "left_semi")


def _items(spark: SparkSession, base: str, files: DataFrame | None = None) -> DataFrame:
    return elements.valid_items(_elements(spark, base, "item_elements", files))


def _refs(spark: SparkSession, base: str, files: DataFrame | None = None) -> DataFrame:
    return elements.valid_references(_elements(spark, base, "ref_elements", files))


def _fetches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ref_fetches")


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "npi_registry")


def _invalid(spark: SparkSession, base: str) -> DataFrame:
    return elements.invalid_elements(
        read_table(spark, base, "ref_elements"), read_table(spark, base, "item_elements")
    )


def _rates(spark: SparkSession, base: str, files: DataFrame | None = None) -> DataFrame:
    return flatten.flatten_rates(_items(spark, base, files))


def _providers(spark: SparkSession, base: str, files: DataFrame | None = None) -> DataFrame:
    return references.resolve_provider_groups(_refs(spark, base, files), _fetches(spark, base))


def _npi_rates(spark: SparkSession, base: str) -> DataFrame:
    return matching.npi_rates(_rates(spark, base), _providers(spark, base))


def _matched(spark: SparkSession, base: str) -> DataFrame:
    """Matched rates; only rates of groups that may have a registered provider are shuffled."""
    from pricelens.plans.stores import stage

    registered = stage(matching.registered_providers(_providers(spark, base), _registry(spark, base)),
                       new_run_dir(spark, "registered_providers"))
    rates = with_possible_match(_rates(spark, base), ["source_file", "provider_reference"],
                                registered.select("source_file", "provider_group_id"))
    return matching.registered_rates(rates, registered)


# ----------------------------------------------------------------- decoding

def quarantine_bad_elements(spark: SparkSession, base: str) -> DataFrame:
    """Elements of either section that cannot be decoded, with a reason."""
    return _invalid(spark, base)


def decode_references(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Valid reference elements as typed rows, NPIs as text (JSON null kept as NULL).

    Written under ``out_dir``: ``references``, which is returned, and ``quarantine``, the
    invalid elements with a reason.
    """
    from pricelens.functions.json_values import json_text
    from pricelens.functions.npi import npi_text
    from pricelens.plans.stores import stage

    out = out_dir or new_run_dir(spark, "references")
    refs = _decoded_references(spark, base, out)
    groups = F.transform(
        "provider_groups",
        lambda g: F.struct(
            F.transform(g["npi"], npi_text).alias("npi"),
            json_text(g["tin"]["type"]).alias("tin_type"),
            json_text(g["tin"]["value"]).alias("tin_value"),
        ),
    )
    return stage(refs.select(
        "source_file", "idx", "provider_group_id", "location", groups.alias("provider_groups")
    ), f"{out}/references")


def _decoded_references(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Decode the references once: the invalid ones are written to ``out``/quarantine, the valid ones returned."""
    from pricelens.plans.stores import stage

    parsed = stage(elements.parse_references(elements.distinct_elements(read_table(spark, base, "ref_elements"))).select(
        "source_file", "idx", "ref", "valid", "reason", F.when(~F.col("valid"), F.col("element")).alias("element")),
        f"{out}/_parsed")
    stage(parsed.where("not valid").select("source_file", "idx", "element", "reason"), f"{out}/quarantine")
    return elements.valid_references_from_parsed(parsed)


# ----------------------------------------------------------------- rates

def flatten_rates(spark: SparkSession, base: str) -> DataFrame:
    """One row per item, rate block, price and provider id."""
    return _rates(spark, base)


def flatten_rates_keep_nulls(spark: SparkSession, base: str) -> DataFrame:
    """The rows of flatten_rates with missing values left NULL: a missing rate is no price of 0."""
    return flatten.flatten_rates(_items(spark, base), keep_nulls=True)


def flatten_rate_details(spark: SparkSession, base: str) -> DataFrame:
    return flatten.flatten_rate_details(_items(spark, base))


def flatten_inline_groups(spark: SparkSession, base: str) -> DataFrame:
    return flatten.flatten_inline_groups(_items(spark, base))


def filter_ffs(spark: SparkSession, base: str) -> DataFrame:
    """Rates of fee-for-service items; the arrangement test runs before flattening."""
    return flatten.flatten_rates(filters.filter_ffs_items(_items(spark, base)))


def filter_negotiated_type(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_negotiated_type(_rates(spark, base))


def clean_rate_text(spark: SparkSession, base: str) -> DataFrame:
    return filters.clean_rate_text(flatten.flatten_rates(_items(spark, base), modifier_list=True))


def clean_service_codes(spark: SparkSession, base: str) -> DataFrame:
    details = flatten.flatten_rate_details(_items(spark, base))
    return filters.clean_service_codes(details).select(
        *[c for c in details.columns if c in (
            "source_file", "provider_reference", "negotiated_rate", "billing_code",
            "billing_code_type", "negotiation_arrangement", "negotiated_type",
            "billing_class", "billing_code_modifier")],
        "service_code",
    )


def item_count(spark: SparkSession, base: str) -> DataFrame:
    return reports.item_count(_items(spark, base), _invalid(spark, base).where(
        F.col("section") == elements.ITEMS))


def rate_text_export(spark: SparkSession, base: str) -> DataFrame:
    return reports.rate_text_export(_rates(spark, base))


def rate_stats_by_code(spark: SparkSession, base: str) -> DataFrame:
    from pricelens.plans.stores import stage

    prices = flatten.flatten_prices(_items(spark, base)).select(
        "source_file", "billing_code", "billing_code_type", "negotiated_type", "negotiated_rate", "ids")
    return reports.rate_stats_by_code(stage(prices, new_run_dir(spark, "rate_stats")))


def top_codes_by_rate_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_codes_by_rate_rows(_items(spark, base))


def billing_code_catalog(spark: SparkSession, base: str) -> DataFrame:
    return reports.billing_code_catalog(_items(spark, base))


def rates_in_force_on_date(spark: SparkSession, base: str, as_of: str = "2027-01-01") -> DataFrame:
    return reports.rates_in_force(flatten.flatten_rate_details(_items(spark, base)), as_of)


def approx_rate_quantiles_by_code(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_rate_quantiles(_rates(spark, base))


def sample_rate_audit(spark: SparkSession, base: str, fraction: float = 0.001,
                      seed: int = 0) -> DataFrame:
    positioned = flatten.flatten_rates(_items(spark, base), positions=True)
    sampled = reports.sample_rates(positioned, fraction, seed)
    return sampled.select(*flatten.flatten_rates(_items(spark, base)).columns)


def repeated_rate_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.repeated_rate_rows(_rates(spark, base))


def unknown_provider_references(spark: SparkSession, base: str) -> DataFrame:
    return reports.unknown_provider_references(_rates(spark, base), _refs(spark, base))


def export_manifest(spark: SparkSession, base: str, prefix: str = "mrf-output") -> DataFrame:
    per_code = reports.code_volumes(_items(spark, base)).groupBy("billing_code").agg(
        F.sum("rate_rows").cast("bigint").alias("rows")
    ).where(F.col("rows") > 0)
    return reports.export_manifest(per_code, prefix)


# ----------------------------------------------------------------- references

def split_references(spark: SparkSession, base: str) -> DataFrame:
    return references.split_references(_refs(spark, base))


def flatten_provider_groups(spark: SparkSession, base: str) -> DataFrame:
    """Local references only, one row per reference, group and kept NPI."""
    return flatten.flatten_provider_groups(references.local_references(_refs(spark, base)))


def resolve_remote_references(spark: SparkSession, base: str) -> DataFrame:
    from pricelens.functions.npi import is_kept_npi, npi_text

    resolved = references.resolve_remote(_refs(spark, base), _fetches(spark, base))
    npis = F.aggregate(
        "provider_groups",
        F.lit(0).cast("bigint"),
        lambda acc, g: acc + F.coalesce(
            F.size(F.filter(g["npi"], lambda v: is_kept_npi(npi_text(v)))), F.lit(0)
        ).cast("bigint"),
    )
    return resolved.select(
        "source_file",
        "provider_group_id",
        "idx",
        "location",
        F.coalesce(F.size("provider_groups"), F.lit(0)).cast("int").alias("groups"),
        F.coalesce(npis, F.lit(0).cast("bigint")).alias("npis"),
    )


def fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    return _failures(references.remote_outcomes(_refs(spark, base), _fetches(spark, base)))


def _failures(out: DataFrame) -> DataFrame:
    failed = out.where(~F.col("resolved"))
    return failed.select(
        "source_file",
        "idx",
        F.coalesce("provider_group_id", F.lit(0).cast("bigint")).alias("provider_group_id"),
        "location",
        "http_status",
        F.coalesce(
            "error",
            F.when(F.col("http_status").isNull(), F.lit("location was never fetched")),
            F.lit("response body is not a provider reference"),
        ).alias("error"),
    )


def reference_counts(spark: SparkSession, base: str) -> DataFrame:
    refs = _refs(spark, base)
    fx = _fetches(spark, base)
    return reports.reference_counts(
        references.split_references(refs),
        references.remote_outcomes(refs, fx),
        references.resolve_remote(refs, fx),
        _invalid(spark, base).where(F.col("section") == elements.REFERENCES),
    )


def resolve_provider_groups(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Provider rows of all resolved references.

    Written under ``out_dir``: ``provider_groups`` (CSV of the returned rows), ``references_json``
    (the resolved references, one JSON object a line), ``failures`` (remote references that did
    not resolve, with their error), ``counts`` (references by outcome) and ``quarantine``
    (invalid elements).
    """
    from pricelens.plans.stores import stage

    out = out_dir or new_run_dir(spark, "provider_groups")
    refs, fetches = _decoded_references(spark, base, out), _fetches(spark, base)
    outcomes = stage(references.remote_outcomes(refs, fetches), f"{out}/_outcomes")
    resolved = stage(references.resolved_references(refs, fetches), f"{out}/_resolved")
    providers = stage(flatten.flatten_provider_groups(resolved), f"{out}/_providers")
    exports.write_provider_groups(providers, f"{out}/provider_groups")
    exports.write_references_json(resolved, f"{out}/references_json")
    stage(_failures(outcomes), f"{out}/failures")
    stage(reports.reference_counts(references.split_references(refs), outcomes, references.resolve_remote(refs, fetches),
                                   spark.read.parquet(f"{out}/quarantine")), f"{out}/counts")
    return providers


def trim_npi_groups(spark: SparkSession, base: str) -> DataFrame:
    resolved = references.resolved_references(_refs(spark, base), _fetches(spark, base))
    rows = flatten.group_npis(resolved, ["source_file", "provider_group_id"])
    return filters.trim_npi(rows).select(
        "source_file", "provider_group_id", "npi", "tin_type", "tin_value"
    )


def provider_stats(spark: SparkSession, base: str) -> DataFrame:
    resolved = references.resolved_references(_refs(spark, base), _fetches(spark, base))
    return reports.provider_stats(resolved, flatten.flatten_provider_groups(resolved))


def tin_type_distribution(spark: SparkSession, base: str) -> DataFrame:
    resolved = references.resolved_references(_refs(spark, base), _fetches(spark, base))
    return reports.tin_type_distribution(resolved)


def npi_values_to_text(spark: SparkSession, base: str) -> DataFrame:
    from pricelens.functions.json_values import is_json_object

    refs = elements.parse_references(
        elements.distinct_elements(read_table(spark, base, "ref_elements"))
    ).where("valid").select(elements.normalize_keys(F.col("element")).alias("t"))
    outcomes = _fetches(spark, base).where(
        (F.col("http_status") == 200) & is_json_object(F.col("body"))
    ).select(elements.normalize_keys(F.col("body")).alias("t"))
    values = elements.raw_npi_values(refs.unionByName(outcomes), "t")
    return reports.npi_values(values)


def reused_provider_ids(spark: SparkSession, base: str) -> DataFrame:
    return reports.reused_provider_ids(_refs(spark, base))


def tin_npi_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    return reports.tin_npi_crosswalk(_providers(spark, base))


def shared_provider_groups(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each provider group with the first identical one; every distinct group is also
    written once, with its TIN and NPIs, as a Parquet table under ``out_dir``."""
    from pricelens.plans.stores import stage

    out = out_dir or new_run_dir(spark, "provider_groups")
    groups = stage(references.shared_provider_groups(
        references.resolved_references(_refs(spark, base), _fetches(spark, base))), f"{out}/all")
    is_first = (F.col("source_file") == F.col("first_source_file")) & (F.col("idx") == F.col("first_idx")) & (
        F.col("position") == F.col("first_position"))
    groups.where(is_first).select(
        "source_file", "idx", "position", "tin_type", "tin_value", F.col("npi_list").alias("npis"), "copies"
    ).write.mode("overwrite").parquet(f"{out}/distinct")
    return groups.drop("tin_type", "tin_value", "npi_list")


def npi_plan_coverage(spark: SparkSession, base: str) -> DataFrame:
    plans = manifest.file_plans(read_table(spark, base, "mrf_files"))
    return reports.npi_plan_coverage(_providers(spark, base), plans)


def provider_org_components(spark: SparkSession, base: str) -> DataFrame:
    from pricelens.operators.graph import npi_tin_components

    return npi_tin_components(_providers(spark, base))


# ----------------------------------------------------------------- registry

def npi_rates(spark: SparkSession, base: str) -> DataFrame:
    return _npi_rates(spark, base)


def match_provider_groups(spark: SparkSession, base: str) -> DataFrame:
    return matching.match_provider_groups(_providers(spark, base), _registry(spark, base))


def match_rates_to_registry(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Matched rates in report order.

    Written under ``out_dir``: ``csv`` (the rows in order, with a header), ``counts`` (rows,
    distinct NPIs and distinct group ids) and ``preview`` (the first ten rows).  The rows are
    sorted once: they stay on the executors' disks until the returned table is unpersisted.
    """
    from pricelens.plans.stores import stage

    out = out_dir or new_run_dir(spark, "matched_rates")
    staged = stage(_matched(spark, base), f"{out}/_staged")
    ordered = matching.sort_matched_rates(staged).persist(StorageLevel.DISK_ONLY)
    exports.write_matched_rates(ordered, f"{out}/csv")
    stage(reports.matched_counts(staged), f"{out}/counts")
    stage(matching.preview_matched_rates(staged), f"{out}/preview")
    return ordered


def match_stored_rates(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Matched rates, in no order, from rates stored by document and provider id.

    The first run on ``store_dir`` flattens and stores the rates; later ones, with a new
    registry, read them where they lie and shuffle the providers only.
    """
    from pricelens.plans.buckets import BucketedTable
    from pricelens.plans.stores import RATES_STORE_SCHEMA, _exists

    buckets = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = BucketedTable(spark, store_dir or new_run_dir(spark, "stored_rates"), RATES_STORE_SCHEMA,
                           ["source_file", "provider_reference"], buckets)
    if not _exists(spark, stored.path):
        stored.write(_rates(spark, base))
    return matching.registered_rates(
        stored.read(), matching.registered_providers(_providers(spark, base), _registry(spark, base)))


def prices_for_codes(spark: SparkSession, base: str, billing_codes: list[str] | None = None,
                     npis: list[str] | None = None) -> DataFrame:
    """What registered providers have negotiated for chosen billing codes, in report order.

    Codes and NPIs are compared as exact text and chosen before anything is flattened or
    joined.  Without ``billing_codes``, the code that most items carry is chosen; without
    ``npis``, all providers.
    """
    items, providers = _items(spark, base), _providers(spark, base)
    if billing_codes is None:
        most = reports.code_volumes(items).groupBy("billing_code").agg(F.sum("items").alias("n")).orderBy(
            F.desc("n"), "billing_code").first()
        billing_codes = [most["billing_code"]] if most else []
    items = items.where(F.coalesce("billing_code", F.lit("")).isin(billing_codes))
    if npis is not None:
        providers = providers.where(F.col("npi").isin(npis))
    return matching.sort_matched_rates(
        matching.matched_rates(flatten.flatten_rates(items), providers, _registry(spark, base)))


def provider_market_position(spark: SparkSession, base: str) -> DataFrame:
    """Where each registered provider's rate for a code stands among those of its state."""
    from pricelens.plans.stores import stage

    states = _registry(spark, base).select("npi", reports.state_name("practice_state").alias("state")).distinct()
    # Levels and providers both read the middle rates; stage them once.
    rates = stage(comparisons.provider_market_rates(_rates(spark, base), _providers(spark, base), states),
                  new_run_dir(spark, "market_rates"))
    return comparisons.provider_market_position(rates)


def match_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.match_summary(_rates(spark, base), _providers(spark, base), _registry(spark, base))


def preview_matched_rates(spark: SparkSession, base: str) -> DataFrame:
    return matching.preview_matched_rates(_matched(spark, base))


def registry_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return reports.registry_conflicts(_registry(spark, base))


def npis_missing_from_registry(spark: SparkSession, base: str) -> DataFrame:
    return reports.npis_missing_from_registry(_providers(spark, base), _registry(spark, base))


def registry_match_rate_by_file(spark: SparkSession, base: str) -> DataFrame:
    return reports.registry_match_rate_by_file(_providers(spark, base), _registry(spark, base))


def rates_by_state(spark: SparkSession, base: str) -> DataFrame:
    return reports.rates_by_state(_matched(spark, base))


def rates_by_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    return reports.rates_by_taxonomy(_matched(spark, base))


def provider_rate_range(spark: SparkSession, base: str) -> DataFrame:
    return reports.provider_rate_range(_rates(spark, base), _providers(spark, base))


def approx_distinct_npis_by_code(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_npis(_rates(spark, base), _providers(spark, base))


def approx_top_npis_by_rate_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_npis_by_rate_rows(_rates(spark, base), _providers(spark, base))


def upsert_registry_by_npi(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Merge the registry extract into a stored provider table (fresh by default)."""
    root = store_dir or new_run_dir(spark, "registry")
    return registry_plans.upsert_registry(
        spark, _registry(spark, base), root
    )


# ----------------------------------------------------------------- manifest and plans

def latest_file_per_plan(spark: SparkSession, base: str) -> DataFrame:
    return manifest.latest_file_per_plan(read_table(spark, base, "mrf_files"))


def plan_rate_changes(spark: SparkSession, base: str) -> DataFrame:
    """Provider rates that changed between each plan's two newest dates."""
    files = manifest.two_newest_dates(read_table(spark, base, "mrf_files"))
    return manifest.plan_rate_changes(_rates(spark, base, files), _providers(spark, base, files), files)


def plan_rate_history(spark: SparkSession, base: str) -> DataFrame:
    """From which document date until which each provider's rate in a plan held."""
    given = flatten.flatten_rates(_items(spark, base), keep_nulls=True).where(F.col("negotiated_rate").isNotNull())
    versions = manifest.plan_versions(read_table(spark, base, "mrf_files"), read_table(spark, base, "item_elements"))
    return comparisons.plan_rate_history(given.na.fill(0, ["provider_reference"]).na.fill(""),
                                         _providers(spark, base), versions)


def plan_price_index(spark: SparkSession, base: str) -> DataFrame:
    """The price level of each plan's current file on the services it shares with others."""
    files = latest_file_per_plan(spark, base)
    return comparisons.plan_price_index(_rates(spark, base, files), _providers(spark, base, files), files)


def provider_price_levels(spark: SparkSession, base: str) -> DataFrame:
    """How expensive each provider is for the same services, over the plans' current files."""
    files = latest_file_per_plan(spark, base)
    lowest = comparisons.lowest_rates(comparisons.amounts_only(_rates(spark, base, files)), files.select("source_file"),
                                      _providers(spark, base, files), [])
    return price_levels.provider_price_levels(lowest, new_run_dir(spark, "price_levels"))


def plan_network_changes(spark: SparkSession, base: str) -> DataFrame:
    """Providers that joined or left each plan's network from one document date to the next."""
    versions = manifest.plan_versions(read_table(spark, base, "mrf_files"), read_table(spark, base, "ref_elements"))
    return comparisons.plan_network_changes(_providers(spark, base), fetch_failures(spark, base), versions)


def file_landing_report(spark: SparkSession, base: str) -> DataFrame:
    return manifest.file_landing_report(
        read_table(spark, base, "mrf_files"),
        read_table(spark, base, "ref_elements"),
        read_table(spark, base, "item_elements"),
        _invalid(spark, base),
    )


def validate_documents_strict(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Per document: element counts, invalid elements and whether it passes.

    With ``strict``, computing the result fails the job if any document does
    not pass, as a strict run would.
    """
    report = manifest.validate_documents(
        read_table(spark, base, "ref_elements"),
        read_table(spark, base, "item_elements"),
        _invalid(spark, base),
    )
    if not strict:
        return report
    # The check is the value of a returned column; a column of its own would be pruned.
    failure = F.raise_error(F.concat(F.lit("document failed validation: "), "source_file"))
    return report.withColumn("ok", F.when(F.col("ok"), F.lit(True)).otherwise(failure.cast("boolean")))


# ----------------------------------------------------------------- exports

def export_rates_by_code(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV folder per billing code; return rows per written code.

    Items are parsed once into a staged table, from which the rates, the
    run's item count (items giving no rows included) and the quarantined
    elements are all taken.
    """
    from pricelens.plans.stores import stage

    out = out_dir or new_run_dir(spark, "rates_by_code")
    run = new_run_dir(spark, "rates_run")
    parsed = stage(
        elements.parse_items(elements.distinct_elements(read_table(spark, base, "item_elements")))
        .select("source_file", "idx", "item", "valid", "reason", "numeric_code",
                F.when(~F.col("valid"), F.col("element")).alias("element")),
        f"{run}/parsed_items",
    )
    items = elements.valid_items_from_parsed(parsed)
    invalid_items = parsed.where(~F.col("valid")).select(
        F.lit(elements.ITEMS).alias("section"), "source_file", "idx", "element", "reason")
    invalid_refs = elements.parse_references(
        elements.distinct_elements(read_table(spark, base, "ref_elements"))
    ).where(~F.col("valid")).select(
        F.lit(elements.REFERENCES).alias("section"), "source_file", "idx", "element", "reason")
    stage(invalid_refs.unionByName(invalid_items), f"{run}/quarantine")
    stage(reports.item_count(items, invalid_items), f"{run}/item_count")
    staged = stage(flatten.flatten_rates(items), f"{run}/rates")
    exports.write_rates_by_code(staged, out)
    # The write succeeded, so each code's files hold exactly its staged rows.
    return staged.groupBy("billing_code").agg(F.count(F.lit(1)).alias("rate_rows"))


def export_rates_by_plan(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write each plan's rates as CSV by plan and billing code; return documents and rows
    of each.  Documents without a plan are not exported."""
    from pricelens.plans.stores import stage

    plans = manifest.landings(read_table(spark, base, "mrf_files")).where(F.col("plan_key").isNotNull()).select(
        "source_file", "plan_key").distinct()
    rates = stage(_rates(spark, base).join(plans, "source_file"), new_run_dir(spark, "plan_export_rows"))
    exports.write_rates_by_plan(rates, out_dir or new_run_dir(spark, "rates_by_plan"))
    return rates.groupBy("plan_key", "billing_code", "source_file").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "plan_key", "billing_code"
    ).agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("rate_rows"))


def append_rates_rerun(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Append this run's rates to per-code files left by earlier runs."""
    from pricelens.plans.stores import stage

    out = out_dir or new_run_dir(spark, "rates_by_code")
    # The export reads its rows twice; staged, they are decoded once.
    exports.write_rates_by_code(stage(_rates(spark, base), new_run_dir(spark, "appended_rates")), out, mode="append")
    return exports.rows_per_code(spark, out)


def replace_rates_for_codes(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored rows of the codes present in this run only."""
    from pricelens.plans.stores import replace_codes

    return replace_codes(spark, _rates(spark, base), store_dir or new_run_dir(spark, "rate_store"))


def write_references_json(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "references_json")
    resolved = references.resolved_references(_refs(spark, base), _fetches(spark, base))
    exports.write_references_json(resolved, out)
    return exports.read_references_json(spark, out)


def read_flat_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the rate and provider CSV exports, then read both back typed."""
    from pricelens.plans.stores import stage

    out = out_dir or new_run_dir(spark, "flat_csv")
    # The export reads its rows twice; staged, they are decoded once.
    exports.write_rates_by_code(stage(_rates(spark, base), new_run_dir(spark, "flat_csv_rates")), f"{out}/in_network")
    exports.write_provider_groups(_providers(spark, base), f"{out}/provider_references")
    rates = exports.read_rates_export(spark, f"{out}/in_network")
    provs = exports.read_provider_groups(spark, f"{out}/provider_references")
    null = F.lit(None).cast("string")
    return rates.select(
        F.lit("rates").alias("table"),
        F.col("provider_reference").alias("id"),
        F.col("negotiated_rate").alias("rate"),
        *[F.col(c).alias(f"text_{i + 1}") for i, c in enumerate(exports.RATE_FILE_COLUMNS[2:])],
    ).unionByName(
        provs.select(
            F.lit("provider_groups").alias("table"),
            F.col("provider_group_id").alias("id"),
            F.lit(None).cast("double").alias("rate"),
            F.col("npi").alias("text_1"),
            F.col("tin_type").alias("text_2"),
            F.col("tin_value").alias("text_3"),
            null.alias("text_4"),
            null.alias("text_5"),
            null.alias("text_6"),
        )
    )


def publish_exports(spark: SparkSession, base: str, bucket_uri: str | None = None,
                    prefix: str = "mrf-output", keep_local: bool = True) -> DataFrame:
    from pricelens.plans.stores import publish

    bucket = bucket_uri or new_run_dir(spark, "bucket")
    local = new_run_dir(spark, "local_exports")
    return publish(spark, _rates(spark, base), _providers(spark, base), local, bucket, prefix,
                   keep_local)


# ----------------------------------------------------------------- networks and price lists

def plan_network_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of each plan's current network every other plan covers."""
    return networks.plan_network_overlap(_providers(spark, base), latest_file_per_plan(spark, base))


def tax_id_names(spark: SparkSession, base: str) -> DataFrame:
    """The organizations behind the tax ids of rate files."""
    return networks.tax_id_names(_providers(spark, base), _registry(spark, base))


def shared_price_lists(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Provider ids with the same price list; each distinct list is also written once, with its prices."""
    from pricelens.plans.buckets import BucketedTable
    from pricelens.plans.stores import RATES_STORE_SCHEMA, stage

    out, run = out_dir or new_run_dir(spark, "price_lists"), new_run_dir(spark, "price_lists")
    # Stored by provider id, the rates of a list lie together and are moved this once only.
    buckets = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = BucketedTable(spark, f"{run}/prices", RATES_STORE_SCHEMA, price_lists.HOLDER, buckets)
    stored.write(_rates(spark, base).repartition(buckets, *price_lists.HOLDER).distinct())
    sums = stage(price_lists.list_sums(stored.read()), f"{run}/sums")
    lists, prices = price_lists.shared_price_lists(stored.read(), sums)
    prices.write.mode("overwrite").parquet(f"{out}/distinct")
    return lists


def publishing_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """Where each rate file breaks the rules of the public schema."""
    return price_lists.publishing_rule_report(_items(spark, base))


def provider_count_rollup(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Exact provider counts by insurer and month with all totals, from a store that grows by month."""
    members = rollups.update_members(spark, read_table(spark, base, "mrf_files"), read_table(spark, base, "ref_elements"),
                                     _fetches(spark, base), store_dir or new_run_dir(spark, "provider_counts"))
    return rollups.provider_count_rollup(members.read(), _registry(spark, base))


# ----------------------------------------------------------------- runs

def merge_latest_plan_rates(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Merge landed files into the stored rates of each plan; return what each plan now holds."""
    store = store_dir or new_run_dir(spark, "plan_rates")
    versions.update_plan_rates(spark, read_table(spark, base, "mrf_files"), read_table(spark, base, "item_elements"), store)
    return versions.current_files(spark, store)


def plan_rate_versions(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Store every version of the plans' current rates, readable by day, and return what changed when."""
    store = store_dir or new_run_dir(spark, "plan_rates")
    held = versions.update_plan_rates(
        spark, read_table(spark, base, "mrf_files"), read_table(spark, base, "item_elements"), store)
    return versions.plan_rate_versions(held, versions.rate_table(spark, store))


def resume_staging_after_stop(spark: SparkSession, base: str, store_dir: str | None = None,
                              stop_after: int | None = None) -> DataFrame:
    """Stage and flatten file by file; a rerun on the same store resumes."""
    from pricelens.plans.runs import stage_files

    return stage_files(spark, base, store_dir or new_run_dir(spark, "staging"),
                       stop_after=stop_after)


def process_rate_files(spark: SparkSession, base: str, out_dir: str | None = None,
                       bucket_uri: str | None = None) -> DataFrame:
    from pricelens.plans.runs import process_rate_files as run

    return run(spark, base, out_dir or new_run_dir(spark, "run"), bucket_uri)


# ----------------------------------------------------------------- streaming

def _table_path(base: str, name: str) -> tuple[str, str]:
    """A landed table as a stream source: the folder and the name pattern of its files or folders."""
    return base.rstrip("/"), f"{name}*.parquet"


def stream_flatten_rates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    from pricelens.streaming.jobs import stream_flatten_rates as run

    return run(spark, _table_path(base, "item_elements"), out_dir or new_run_dir(spark, "stream_rates"))


def stream_quarantine_elements(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    from pricelens.streaming.jobs import stream_quarantine_elements as run

    return run(spark, _table_path(base, "ref_elements"), _table_path(base, "item_elements"),
               out_dir or new_run_dir(spark, "stream_quarantine"))


def stream_latest_fetch_outcomes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    from pricelens.streaming.jobs import stream_latest_fetch_outcomes as run

    return run(spark, _table_path(base, "ref_fetches"), out_dir or new_run_dir(spark, "stream_fetches"))


def stream_rate_rows_by_landing_day(spark: SparkSession, base: str,
                                    out_dir: str | None = None) -> DataFrame:
    from pricelens.streaming.jobs import stream_rate_rows_by_landing_day as run

    return run(spark, _table_path(base, "item_elements"), read_table(spark, base, "mrf_files"),
               out_dir or new_run_dir(spark, "stream_days"))


def stream_resolve_provider_groups(spark: SparkSession, base: str,
                                   out_dir: str | None = None) -> DataFrame:
    from pricelens.streaming.jobs import stream_resolve_provider_groups as run

    return run(spark, _table_path(base, "ref_elements"), _table_path(base, "ref_fetches"),
               out_dir or new_run_dir(spark, "stream_refs"))


# ----------------------------------------------------------------- remote fetches

def _remote_locations(spark: SparkSession, base: str) -> DataFrame:
    refs = _refs(spark, base)
    return references.remote_references(refs).select("location").distinct()


def fetch_health_by_host(spark: SparkSession, base: str) -> DataFrame:
    return reports.fetch_health_by_host(_remote_locations(spark, base), _fetches(spark, base))


def fetch_remote_references(spark: SparkSession, base: str, store: str | None = None,
                            fetch=None, max_concurrent: int = 200) -> DataFrame:
    """Fetch every distinct remote location once and store the outcome first;
    a rerun with the same store fetches only what it lacks."""
    from pricelens.sources.remote import fetch_and_store, http_get

    # By default the store belongs to the input folder, so that a rerun finds it.
    own = f"{shared_dir(spark)}/pricelens/fetches/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:32]}"
    return fetch_and_store(spark, _remote_locations(spark, base), store or own, fetch or http_get,
                           max_concurrent)


def refetch_failed_locations(spark: SparkSession, base: str, rounds: int = 3,
                             backoff_seconds: float = 0.5, fetch=None,
                             store: str | None = None) -> DataFrame:
    """Retry locations whose latest attempt failed, in rounds with exponential
    backoff, then resolve provider groups with the new attempts added."""
    from pricelens.plans.retry import refetch_and_resolve
    from pricelens.sources.remote import http_get

    return refetch_and_resolve(spark, _refs(spark, base), _fetches(spark, base),
                               store or new_run_dir(spark, "refetch"), rounds, backoff_seconds,
                               fetch or http_get)


# ----------------------------------------------------------------- models

def rate_prediction_model(spark: SparkSession, base: str, seed: int = 11) -> DataFrame:
    """Predict every matched rate and flag unusual prices (more than three times
    above or below the prediction).  Each fifth of the rows is scored by a model
    that was fitted on the other four."""
    from pricelens.operators import models
    from pricelens.plans.stores import stage

    run = new_run_dir(spark, "rate_model")
    rows = stage(models.rate_training_rows(_matched(spark, base)), f"{run}/rows")
    # A hash of the row, not randomSplit: the split must not change if a lost
    # partition is recomputed with its rows in another order.
    rows = rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(5)))
    # Fitting scans its input many times, so it gets the few different points, staged once.
    points = stage(models.training_points(rows, "fold"), f"{run}/points")
    if points.isEmpty():
        return models.without_prediction(rows)
    scored = None
    for k in range(5):
        train = points.where(F.col("fold") != k)
        if train.isEmpty():  # a table of a few equal rows has nothing else to learn from
            train = points
        part = models.flag_unusual(models.rate_model(train), rows.where(F.col("fold") == k))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def provider_rate_clusters(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    from pricelens.operators import models
    from pricelens.plans.stores import stage

    # k-means scans its input many times; stage it once to cut the lineage.
    rows = stage(_npi_rates(spark, base), new_run_dir(spark, "rate_clusters"))
    return models.provider_clusters(rows, k=k)

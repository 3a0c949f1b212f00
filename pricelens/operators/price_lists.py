"""Price lists behind the rates, and where files break the rules for publishing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.json_values import json_text

HOLDER = ["source_file", "provider_reference"]


def list_sums(prices: DataFrame) -> DataFrame:
    """What tells price lists apart: per provider id and document, ``prices`` (their number), ``a`` and ``b``.

    ``prices`` has distinct rates.  A list is the set of a provider id's rates within a
    document, compared over all other columns: by its size and two 64-bit sums over its rows'
    hashes, so that no list has to fit in a task.
    """
    columns = [c for c in prices.columns if c not in HOLDER]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)"))
    return prices.groupBy(*HOLDER).agg(F.count(F.lit(1)).alias("prices"), total(1).alias("a"), total(2).alias("b"))


def shared_price_lists(prices: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every provider id's price list with the first identical one, and the distinct lists.

    ``lists`` comes from :func:`list_sums`.  Returns rows of source_file, provider_reference,
    prices, holders, first_source_file and first_reference; and the first holders' rates.
    """
    same = lists.groupBy("prices", "a", "b").agg(F.count(F.lit(1)).alias("holders"), F.min(F.struct(*HOLDER)).alias("first"))
    found = lists.join(same, ["prices", "a", "b"]).select(
        *HOLDER, "prices", "holders", F.col("first.source_file").alias("first_source_file"),
        F.col("first.provider_reference").alias("first_reference"))
    return found, prices.join(same.select("first.*"), HOLDER, "left_semi")


ARRANGEMENTS = ("ffs", "bundle", "capitation")
PRICE_TYPES = ("negotiated", "derived", "fee schedule", "percentage", "per diem")
BILLING_CLASSES = ("professional", "institutional", "both")


def _outside(text: Column, allowed: tuple[str, ...]) -> Column:
    return ~F.coalesce(text.isin(*allowed), F.lit(False))


def _empty(values: Column) -> Column:
    return F.coalesce(F.size(values), F.lit(0)) <= 0


def _no_date(text: Column) -> Column:
    """Not a calendar date written YYYY-MM-DD."""
    written = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    return F.coalesce(written.try_cast("date").isNull(), F.lit(True))


def publishing_rule_report(items: DataFrame) -> DataFrame:
    """Where each file breaks the rules of the public schema.

    One row per source_file and rule with something to check: checked (items, rate blocks or
    prices), broken, and first_idx (the first item that breaks the rule, or null).
    """
    blocks = F.filter("negotiated_rates", lambda b: b.isNotNull())
    prices = F.filter(F.flatten(F.transform(blocks, lambda b: F.coalesce(
        b["negotiated_prices"], F.array().cast(items.schema["negotiated_rates"].dataType.elementType["negotiated_prices"].dataType)))),
        lambda p: p.isNotNull())
    parts = items.select("source_file", "idx", "negotiation_arrangement", "billing_code", "billing_code_type",
                         F.coalesce(blocks, F.array()).alias("blocks"), F.coalesce(prices, F.array()).alias("prices"))
    one = lambda broken: (F.lit(1), broken.cast("int"))
    many = lambda values, breaks: (F.size(values), F.size(F.filter(values, breaks)))
    missing = lambda c: F.coalesce(F.col(c), F.lit("")) == ""
    rules = {
        "arrangement": one(_outside(F.col("negotiation_arrangement"), ARRANGEMENTS)),
        "code": one(missing("billing_code") | missing("billing_code_type")),
        "providers": many("blocks", lambda b: _empty(b["provider_references"]) & _empty(b["provider_groups"])),
        "rate": many("prices", lambda p: F.variant_get(p["negotiated_rate"], "$", "double").isNull()),
        "type": many("prices", lambda p: _outside(json_text(p["negotiated_type"]), PRICE_TYPES)),
        "class": many("prices", lambda p: _outside(json_text(p["billing_class"]), BILLING_CLASSES)),
        "service_code": many("prices", lambda p: F.coalesce(json_text(p["billing_class"]) == "professional", F.lit(False))
                             & _empty(p["service_code"])),
        "expiration": many("prices", lambda p: _no_date(json_text(p["expiration_date"]))),
    }
    counted = parts.select("source_file", "idx", F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), checked.cast("bigint").alias("checked"), broken.cast("bigint").alias("broken"))
        for rule, (checked, broken) in rules.items()])))
    return counted.groupBy("source_file", "rule").agg(
        F.sum("checked").alias("checked"), F.sum("broken").alias("broken"),
        F.min(F.when(F.col("broken") > 0, F.col("idx"))).alias("first_idx")).where("checked > 0")

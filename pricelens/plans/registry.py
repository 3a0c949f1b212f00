"""Keeping a provider table with one current registry record per NPI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_FIELDS = (
    "npi",
    "entity_type_code",
    "provider_organization_name",
    "provider_last_name",
    "provider_first_name",
    "practice_city",
    "practice_state",
    "practice_postal_code",
    "practice_phone",
    "taxonomy_code_1",
    "enumeration_date",
    "last_update_date",
)

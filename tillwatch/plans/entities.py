"""Maintain the entity tables for emails, cards and merchants: profiles, reach and rings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.operators.entities import (
    ENTITY_KEY,
    describe_profiles,
    estimate_reach,
    merge_profiles,
    profile_entities,
    reach_sketches,
)
from tillwatch.operators.payments import filter_by_month, list_months
from tillwatch.operators.rings import email_card_links, node_entity_columns, find_rings
from tillwatch.sources.files import write_parquet
from tillwatch.sources.versioned_table import VersionedTable


def profile_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the entity profile table. Its labels record which months have been merged."""
    return VersionedTable(spark, path, key=ENTITY_KEY, part=col("entity_kind"))


def merge_month(payments: DataFrame, month: date, path: str) -> None:
    """Merge one month's payments into the profiles, unless that month is already merged.

    Months can be merged in any order. Only the profiles of entities active in the month are upserted.
    """
    table = profile_table(payments.sparkSession, path)
    month_label = month.isoformat()[:7]
    if month_label not in table.labels:
        new_profiles_df = profile_entities(filter_by_month(payments, month))
        table.upsert(
            (
                merge_profiles(table.read(), new_profiles_df)
                if table.exists
                else new_profiles_df
            ),
            label=month_label,
        )


def merge_all_months(payments: DataFrame, path: str) -> DataFrame:
    """Merge all pending months and return the resulting profiles."""
    for month in list_months(payments):
        merge_month(payments, month, path)
    table = profile_table(payments.sparkSession, path)
    return describe_profiles(
        table.read() if table.exists else profile_entities(payments)
    )


def write_merchant_reach(payments: DataFrame, output: str) -> DataFrame:
    """Write each merchant's monthly sketches and estimate its reach from the written data."""
    return estimate_reach(
        write_parquet(reach_sketches(payments), output, partition_by="period")
    )


def write_rings(payments: DataFrame, output: str) -> DataFrame:
    """Write the ring membership of every email and card, and return one row per ring."""
    rings = find_rings(email_card_links(payments))
    write_parquet(rings.members.select(*node_entity_columns(), "ring_id"), output)
    return rings.groups

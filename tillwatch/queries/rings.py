"""Fraud ring queries on the email-card graph."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.rings import distance_to_fraud, email_card_links
from tillwatch.plans.entities import write_rings
from tillwatch.queries.inputs import read_table
from tillwatch.sources.scratch import new_work_folder


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the connected components of the email-card graph, with fraud statistics for each."""
    return write_rings(
        read_table(spark, data_dir, "payments"), new_work_folder(spark, "rings")
    )


def distance_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each email and card to the nearest card used for fraud."""
    return distance_to_fraud(email_card_links(read_table(spark, data_dir, "payments")))

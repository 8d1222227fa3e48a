"""Generate synthetic payment DataFrames of any size directly in Spark."""

from pyspark.sql.functions import expr

from tillwatch.schema import PAYMENTS

_COLUMN_EXPRESSIONS = {
    "payment_id": "id",
    "payment_date": "concat('2024-0', 8 + id % 2, '-1', id % 9, ' 12:00:00')",
    "is_fraud_transaction": "int(id % 7 = 0)",
    "buyer_email": "concat(id % 50, '@shop.example')",
}


def make_payments_df(spark, num_rows):
    columns = (
        expr(_COLUMN_EXPRESSIONS.get(f.name, "id % 5")).cast(f.dataType).alias(f.name)
        for f in PAYMENTS
    )
    return spark.range(num_rows, numPartitions=2).select(*columns)

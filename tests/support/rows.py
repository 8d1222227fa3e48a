"""Helpers for building small test tables and collecting results as Python values."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schema import PAYMENTS, TABLES


def utc_time(timestamp, **offset):
    """Parse an ISO timestamp as UTC and add an offset given as ``timedelta`` keyword arguments."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_payment(payment_id, payment_date, label=0, **columns):
    return {
        "payment_id": payment_id,
        "payment_date": payment_date,
        "is_fraud_transaction": label,
        **columns,
    }


def payments(spark, rows):
    return make_df(spark, PAYMENTS, rows)


def write_tables(data_dir, **rows_by_table):
    """Write every payment processor table as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key="payment_id"):
    """Collect rows into a dict indexed by ``key``, which must be unique."""
    records = collect_dicts(df)
    by_key = {record[key]: record for record in records}
    assert len(by_key) == len(records), f"{key} repeats"
    return by_key


def column(df, name, key="payment_id"):
    """Collect one column's values, ordered by ``key``."""
    return [record[name] for _, record in sorted(collect_by_key(df, key).items())]


def get_file_mtimes(directory):
    """Return the modification time of every file under the directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }

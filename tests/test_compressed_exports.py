"""Test round-tripping a gzip-compressed CSV export with a joined column."""

from pathlib import Path

from tests.support.rows import make_df, collect_by_key
from tests.support.traffic import make_payments_df
from tillwatch.operators.payments import join_to_payments
from tillwatch.plans.feature_tables import read_payments
from tillwatch.schema import ID
from tillwatch.sources.exports import ExportLayout
from tillwatch.sources.files import write_csv


def test_compressed_export_preserves_all_rows_and_columns(spark, folder):
    payments_df = make_payments_df(spark, 20).replace("3", None)
    extra_df = make_df(spark, f"{ID} long, outside double", [(1, 0.25), (99, 0.5)])
    write_csv(
        join_to_payments(payments_df, extra_df, "left"), folder, compression="gzip"
    )
    assert {path.suffix for path in Path(folder).glob("part-*")} == {".gz"}
    actual_df = read_payments(spark, folder, ExportLayout(line_breaks=True))
    expected_df = payments_df.join(extra_df, ID, "left")
    assert actual_df.dtypes == expected_df.dtypes and collect_by_key(
        actual_df
    ) == collect_by_key(expected_df)

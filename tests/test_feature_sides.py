"""The two sides of a feature table are stored apart. All rows are made up for the tests."""

import pytest
from pyspark.sql.functions import expr

from tests.support.fitting import STUMP_SETTINGS, spy_on
from tests.support.traffic import make_payments_df
from tests.support.work import rows_scanned
from tillwatch.queries import streams
from tillwatch.sources import scratch


def test_training_and_replay_scan_only_their_own_split(spark, folder, monkeypatch):
    make_payments_df(spark, 200).write.parquet(f"{folder}/payments.parquet")
    training_rows_scanned = spy_on(
        monkeypatch, streams, "train_model", lambda df, _: rows_scanned(df)
    )
    replay_rows_scanned = spy_on(monkeypatch, streams, "Recording", rows_scanned)
    assert (
        streams.stream_shadow_scoring(spark, folder, settings=STUMP_SETTINGS).count()
        == 100
    )
    assert training_rows_scanned == replay_rows_scanned == [100]


@pytest.mark.parametrize(
    ("count", "condition", "meeting"),
    [
        (6, "share > 1", [3, 5]),
        (2, "true", [0, 1]),
        (2, "false", []),
        (0, "share > 1", []),
    ],
)
def test_materialize_split_stores_each_row_once_and_treats_null_as_false(
    spark, count, condition, meeting
):
    df = spark.range(count, numPartitions=2).selectExpr(
        "id", "if(id % 2 = 1, id / 2, NULL) AS share"
    )
    original_conf = spark.conf.getAll
    matched_df, unmatched_df = scratch.materialize_split(df, expr(condition))
    assert sorted(row.id for row in matched_df.collect()) == meeting
    assert sorted(matched_df.union(unmatched_df).collect()) == df.collect()
    assert (
        matched_df.union(unmatched_df).filter("share IS NULL AND id >= 0").count()
        == count // 2
    )
    assert spark.conf.getAll == original_conf

"""Tests that feature importance materializes only training rows but computes profiles over all payments."""

from tests.support.fitting import STUMP_SETTINGS, spy_on
from tests.support.traffic import make_payments_df
from tillwatch.queries import models


def test_materializes_only_training_rows_with_full_table_profiles(
    spark, folder, monkeypatch
):
    make_payments_df(spark, 100).write.parquet(f"{folder}/payments.parquet")
    input_files = spy_on(
        monkeypatch, models, "train_model", lambda df, *_: df.inputFiles()
    )
    assert models.feature_importance(spark, folder, STUMP_SETTINGS).count() == 88
    training_df = spark.read.parquet(*input_files[0]).select("card_total_txn_count")
    assert training_df.collect() == [(20,)] * 50

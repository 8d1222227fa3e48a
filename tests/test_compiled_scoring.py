"""Test that scoring wide rows uses whole-stage code generation. All rows are synthetic."""

import re

from tests.support.fitting import STUMP_SETTINGS
from tests.support.settings import with_settings
from tillwatch.models.boosting import train_model
from tillwatch.schema import ID, LABEL, SCORE
from tillwatch.sources.scratch import materialize


def test_scoring_sixty_features_stays_within_codegen_method_limit(spark, capsys):
    numeric_exprs = [
        f"{'double' if n < 10 else 'bigint'}(id % {n + 2}) AS number_{n}"
        for n in range(42)
    ]
    string_exprs = [f"string(id % {40 if n < 6 else 3}) AS text_{n}" for n in range(18)]
    columns = f"id AS {ID}", f"id % 2 AS {LABEL}", *numeric_exprs, *string_exprs
    features_df = materialize(spark.range(200, numPartitions=2).selectExpr(*columns))
    scored_df = (
        train_model(features_df, STUMP_SETTINGS).score(features_df).select(ID, SCORE)
    )

    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scored_df.explain("codegen")
        assert scored_df.rdd.getNumPartitions() == features_df.rdd.getNumPartitions()
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert max(method_sizes) <= int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    assert sorted(
        payment_id for payment_id, score in scored_df.collect() if score > 0.5
    ) == list(range(1, 200, 2))

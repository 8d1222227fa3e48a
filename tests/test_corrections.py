"""Test splitting rows by key so that correcting a few payments leaves the rest untouched."""

import pytest

from tests.support.rows import utc_time, column, make_df
from tillwatch.operators import joins


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_split_by_keys_preserves_all_rows_with_no_false_negatives(spark, words):
    values = [*range(-100, 100), 3, 4, None]
    keys = [-7, 3, 3, 64, 1000, None]
    df = make_df(spark, "key long", [(value,) for value in values])
    split_dfs = joins.split_by_keys(
        df, make_df(spark, "key int", [(key,) for key in keys]), words
    )
    unmatched_keys, candidate_keys = (
        [key for (key,) in split_df.collect()] for split_df in split_dfs
    )
    assert sorted(unmatched_keys + candidate_keys, key=str) == sorted(values, key=str)
    assert len(unmatched_keys) > 150 and not set(unmatched_keys) & set(keys)

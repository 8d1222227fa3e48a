"""Test that shards contain every row exactly once, follow key order and are balanced by size."""

import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, timestamp_micros

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.rows import make_df
from tillwatch.llm import sharding
from tillwatch.llm.sharding import (
    ShardSettings,
    assign_shards,
    shard_documents,
    write_shards,
)


def make_skewed_texts(count):
    rng = random.Random(1)
    return [f"{n} " + "é" * int(rng.lognormvariate(4, 1)) for n in range(count)]


def get_shard_sizes(sharded_df):
    """Assert that each shard's slots are contiguous from zero, then return the shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot", "text").collect():
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return [
        sum(len((row.text or "").encode()) + 1 for row in rows_by_shard[shard])
        for shard in range(8)
    ]


def test_sharding_balances_sizes_colocates_duplicates_and_ignores_partitioning(spark):
    docs = make_documents_df(spark, make_skewed_texts(2000) * 2 + [None, ""])
    sharded_df = shard_documents(with_conflicting_columns(docs, "shard", "weight"))
    sizes = get_shard_sizes(sharded_df)
    assert max(sizes) <= 1.05 * min(sizes)
    assert sharded_df.select("text", "shard").distinct().count() == 2002
    assert collect_multiset(
        sharded_df.select("doc_id", "text", "shard", "slot")
    ) == collect_multiset(shard_documents(docs.repartition(5)))
    assert_conflicting_columns_preserved(sharded_df)
    assert not any(
        marker in get_executed_plan(sharded_df)
        for marker in ("Python", "Arrow", "SinglePartition", "from_json")
    )


def test_splits_oversized_ranges_even_with_duplicate_rows(spark, monkeypatch):
    ranges_by_pass = []
    original_weigh = sharding._weigh
    monkeypatch.setattr(
        sharding,
        "_weigh",
        lambda df: ranges_by_pass.append(original_weigh(df)) or ranges_by_pass[-1],
    )
    rows = [
        *enumerate(make_skewed_texts(2000)),
        *[(7, "x" * 200)] * 2000,
        *[(None, None)] * 2000,
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows)
    sharded_df = shard_documents(docs, ShardSettings(ranges_per_shard=64))
    sizes = get_shard_sizes(sharded_df)
    assert collect_multiset(sharded_df.select("doc_id", "text")) == collect_multiset(
        docs
    ) and max(sizes) <= 1.15 * min(sizes)
    max_rows_by_pass = [
        max(key_range.rows for key_range in ranges) for ranges in ranges_by_pass
    ]
    assert max_rows_by_pass[0] >= 2000 and max_rows_by_pass[-1] < 100


def test_written_shards_preserve_key_order(spark, folder):
    df = spark.range(500).select(
        "id", timestamp_micros(col("id") * 7919 % 500).alias("at")
    )
    write_shards(
        assign_shards(df, [col("at")], col("id"), ShardSettings(shards=3)), folder
    )
    files = sorted(Path(folder).glob("shard=*/*.parquet"))
    written_ids = [
        row_id
        for path in files
        for row_id in pq.ParquetFile(path).read()["id"].to_pylist()
    ]
    assert written_ids == sorted(range(500), key=lambda row_id: row_id * 7919 % 500)


def test_shard_boundaries_approximate_exact_prefix_sums(spark):
    sizes = [len(text) for text in make_skewed_texts(3000)]
    sharded_df = assign_shards(
        make_df(spark, "id long, size long", list(enumerate(sizes))),
        [col("id")],
        col("size"),
    )
    shards = [row.shard for row in sharded_df.orderBy("id").collect()]
    exact_positions = [
        8 * prefix_sum / sum(sizes) for prefix_sum in accumulate(sizes, initial=0)
    ]
    assert shards == sorted(shards)
    assert all(
        abs(exact_positions[shards.index(shard)] - shard) < 0.05 for shard in range(8)
    )


def test_oversized_row_gets_own_shard_and_small_input_fills_first_shards(spark):
    sizes = sorted(
        get_shard_sizes(
            shard_documents(
                make_documents_df(spark, [*make_skewed_texts(300), "x" * 2_000_000])
            )
        )
    )
    assert sizes[-1] == 2_000_001 and sizes[0] > 0
    assert get_shard_sizes(
        shard_documents(make_documents_df(spark, ["a", "b", "c"]))
    ) == [2, 2, 2, 0, 0, 0, 0, 0]
    assert shard_documents(make_documents_df(spark, [])).collect() == []

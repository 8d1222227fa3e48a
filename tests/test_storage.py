"""Tests for sources, sinks and tables: lossless round trips and atomic writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, length, lit, raise_error, repeat

from tests.support.compare import assert_same_rows
from tests.support.rows import get_file_mtimes, make_df
from tests.support.work import sum_plan_metric, rows_scanned
from tillwatch.plans.feature_tables import read_payments
from tillwatch.queries.inputs import read_table
from tillwatch.schema import PAYMENTS, SCORE_LOG
from tillwatch.sources import versioned_table
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.files import read_csv, read_parquet, write_csv, write_parquet
from tillwatch.sources.filesystem import publishing
from tillwatch.sources.lookup_table import Lookup, LookupTable
from tillwatch.sources.scratch import materialize, shared_folder
from tillwatch.sources.versioned_table import VersionedTable

SCHEMA = "key bigint, shelf string, value string"


def with_injected_failure(df):
    return df.withColumn("value", raise_error(lit("executor lost")).cast("string"))


def collect_row_set(df):
    return {tuple(row) for row in df.collect()}


def count_parquet_rows(folder):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def test_parquet_and_csv_round_trips(spark, awkward_dir, folder):
    original_df = read_table(spark, awkward_dir, "payments")
    assert_same_rows(write_parquet(original_df, f"{folder}/parquet"), original_df)
    write_csv(original_df, f"{folder}/csv")
    assert_same_rows(
        read_csv(spark, f"{folder}/csv", PAYMENTS, line_breaks=True), original_df
    )


def test_csv_detection_schema_inference_and_header_validation(spark, small_dir, folder):
    original_df = read_table(spark, small_dir, "payments")
    write_csv(original_df, folder)
    assert_same_rows(read_payments(spark, folder), original_df)
    assert dict(read_csv(spark, folder).dtypes)["price"] == "double"
    with pytest.raises(Exception, match="header"):
        read_csv(spark, folder, SCORE_LOG).collect()


def test_assert_same_rows_distinguishes_empty_string_from_null(spark):
    with pytest.raises(AssertionError, match="value differs"):
        assert_same_rows(
            make_df(spark, SCHEMA, [(1, "a", "")]),
            make_df(spark, SCHEMA, [(1, "a", None)]),
        )


def test_write_parquet_is_atomic_and_never_overwrites(spark, folder):
    df = make_df(spark, SCHEMA, [(1, "a", "x")])
    with pytest.raises(Exception, match="executor lost"):
        write_parquet(with_injected_failure(df), folder)
    with pytest.raises(FileNotFoundError, match="feature table not found"):
        read_parquet(spark, folder, what="feature table")
    write_parquet(df, folder)
    with pytest.raises(FileExistsError):
        write_parquet(df, folder)


def test_second_concurrent_writer_to_commit_fails(spark, folder):
    with pytest.raises(FileExistsError, match="another job"), publishing(
        spark, folder
    ) as staging_path:
        spark.range(1).write.parquet(staging_path, mode="append")
        write_parquet(spark.range(5), folder)
    assert spark.read.parquet(folder).count() == 5


def test_append_new_skips_existing_keys(spark, folder):
    table = AppendTable(spark, folder, partition_by="shelf", lookups=[Lookup("key")])
    for rows in (
        [],
        [(1, "a", "x"), (5, "b", "x")],
        [(5, "a", "again"), (3, "a", "y")],
        [(3, "a", "y")],
    ):
        table.append_new(make_df(spark, SCHEMA, rows))
    assert sorted(table.read().collect()) == [
        (1, "a", "x"),
        (3, "a", "y"),
        (5, "b", "x"),
    ]
    assert spark.read.parquet(folder).count() == 3


def test_files_read_for_redelivered_key_do_not_grow_with_history(spark, folder):
    def open_table():
        return AppendTable(spark, folder, lookups=[Lookup("id", width=100)])

    batch_df = make_df(spark, "id long", [(150,), (10**6,)])
    file_counts = []
    for load in range(13):
        late_df = spark.range(-load - 1, -load, numPartitions=1)
        open_table().append(
            spark.range(100 * load, 100 * load + 100).union(late_df).coalesce(1)
        )
        file_counts.append(len(open_table().unseen(batch_df).inputFiles()))
    assert file_counts == [0, *[1] * 12] and open_table().unseen(
        batch_df
    ).collect() == [(10**6,)]
    assert open_table().unseen(spark.range(-20, 3310)).count() == 7 + 2010


def test_page_skipping_and_bloom_filters_prune_rows_within_key_range(spark, folder):
    table = AppendTable(spark, folder, lookups=[Lookup("id")])
    table.append(spark.range(0, 600_000, 2))
    existing_df, new_df = (spark.range(start, 600_000, 40_000) for start in (0, 1))
    assert table.unseen(existing_df).isEmpty() and table.unseen(new_df).count() == 15
    assert (
        rows_scanned(table.unseen(existing_df)) < 10_000
        and rows_scanned(table.unseen(new_df.limit(2))) == 0
    )


def test_lookup_handles_extreme_keys_and_lookback_across_ranges(spark, folder):
    keys = [-(2**63), -1, 0, 99, 100, 205, 100 * 4096, 2**63 - 1]
    table = AppendTable(spark, folder, lookups=[Lookup("id", width=100)])
    table.append(df := make_df(spark, "id long", [(key,) for key in [*keys, None]]))
    assert table.unseen(df).collect() == [(None,)]
    assert collect_row_set(
        table.read_near(make_df(spark, "id long", [(150,)]), "id", reach_back=60)
    ) == {(99,), (100,)}


def test_lookup_recovers_keys_after_failure_between_data_and_lookup_writes(
    spark, folder, monkeypatch
):
    def open_table():
        return AppendTable(spark, folder, lookups=[Lookup("key")])

    df = make_df(spark, SCHEMA, [(1, "a", "x"), (2, "a", "x")])
    with pytest.raises(Exception, match="executor lost"):
        open_table().append(with_injected_failure(df))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LookupTable, "add", lambda *_: 1 / 0)
        open_table().append(df.filter("key = 1"))
    assert open_table().unseen(df).collect() == [(2, "a", "x")]


def test_upserts_are_incremental_and_compaction_preserves_later_versions(spark, folder):
    table = VersionedTable(spark, folder, ["key"], col("shelf"))
    table.replace(
        make_df(spark, SCHEMA, [(key, "abcd"[key % 4], "old") for key in range(1000)])
    )
    table.upsert(
        make_df(spark, SCHEMA, [(key, "abcd"[key], "new") for key in range(4)]),
        version=10,
    )
    table.upsert(
        make_df(spark, SCHEMA, [(0, "b", "moved"), (1, "b", None)]),
        isnull("value"),
        version=20,
    )
    assert [count_parquet_rows(f"{folder}/commit-{n}") for n in range(3)] == [
        1000,
        4,
        2,
    ]
    as_of_10 = collect_row_set(table.read(as_of=10))
    latest = collect_row_set(table.read())

    table.compact(before=20)
    assert table.vacuum() == [] and count_parquet_rows(folder) == 1002
    assert (
        table.versions,
        collect_row_set(table.read(as_of=0)),
        collect_row_set(table.read()),
    ) == ([0, 20], as_of_10, latest)
    history = collect_row_set(table.history().filter("key < 2"))
    assert history == {
        (0, "a", "new", 0, 20),
        (0, "b", "moved", 20, None),
        (1, "b", "new", 0, 20),
    }
    compacted_mtimes = get_file_mtimes(folder)
    table.compact(before=20)
    assert get_file_mtimes(folder) == compacted_mtimes


def test_vacuum_lists_but_does_not_delete_commits_from_other_runs(
    spark, folder, monkeypatch
):
    table = VersionedTable(spark, folder, ["key"], col("shelf"))
    for value in "xy":
        table.upsert(make_df(spark, SCHEMA, [(1, "a", value)]))
    monkeypatch.setattr(versioned_table, "_written_here", {})
    table.compact()
    assert [count_parquet_rows(obsolete_path) for obsolete_path in table.vacuum()] == [
        1,
        1,
    ]


def test_repeated_compaction_preserves_deletes(spark, folder):
    table = VersionedTable(spark, folder, ["key"], col("shelf"))
    for step in range(17):
        table.upsert(
            make_df(spark, SCHEMA, [(step, "a", "x"), (step - 6, "a", None)]),
            isnull("value"),
        )
        if len(table.versions) == 8:
            table.compact()
    assert len(table.versions) == 3 and collect_row_set(table.read()) == {
        (key, "a", "x") for key in range(11, 17)
    }


def test_upsert_writes_only_changed_rows(spark, folder):
    def open_table():
        return VersionedTable(spark, folder, ["key"], col("shelf"))

    open_table().upsert(
        make_df(
            spark,
            SCHEMA,
            [(1, "a", "x"), (None, "b", "x"), (3, "c", "x"), (4, "d", "x")],
        )
    )
    initial_mtimes = get_file_mtimes(folder)
    changes_df = make_df(
        spark, SCHEMA, [(None, "e", "moved"), (3, "c", None), (5, "e", "new")]
    )
    open_table().upsert(changes_df, delete_where=isnull("value"))

    expected = {(1, "a", "x"), (4, "d", "x"), (None, "e", "moved"), (5, "e", "new")}
    assert collect_row_set(open_table().read()) == expected
    assert count_parquet_rows(f"{folder}/commit-1") == 3
    assert initial_mtimes.items() <= get_file_mtimes(folder).items()


def test_failed_or_conflicting_commit_leaves_table_unchanged(spark, folder):
    df = make_df(spark, SCHEMA, [(1, "a", "x")])
    first_writer, second_writer = (
        VersionedTable(spark, folder, ["key"], col("shelf")) for _ in range(2)
    )
    first_writer.replace(df, label="one")
    with pytest.raises(FileExistsError):
        second_writer.replace(df)
    with pytest.raises(Exception, match="executor lost"):
        first_writer.replace(with_injected_failure(df), label="two")
    reopened_table = VersionedTable(spark, folder, ["key"], col("shelf"))
    assert (collect_row_set(reopened_table.read()), reopened_table.labels) == (
        {(1, "a", "x")},
        ["one"],
    )


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(path.removeprefix("file:")).is_relative_to(
        shared_folder(spark).removeprefix("file:")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_history_and_compaction_shuffle_only_changed_rows(spark, folder, monkeypatch):
    table = VersionedTable(spark, folder, key=["id"], part=lit("all"))
    size = 1000
    table.replace(
        spark.range(size, numPartitions=2).withColumn("text", repeat(lit("x"), size))
    )
    for key in (1, 2):
        table.upsert(make_df(spark, "id long, text string", [(key, "changed")]))
    assert sum_plan_metric(table.history(), "Exchange", "dataSize") < size * size / 10

    shuffle_bytes, original_commit = [], table._commit

    def spy_commit(df, *args):
        shuffle_bytes.append(sum_plan_metric(df, "Exchange", "dataSize"))
        original_commit(df, *args)

    monkeypatch.setattr(table, "_commit", spy_commit)
    table.compact(before=2)
    assert shuffle_bytes[0] < size * size / 10
    history = (
        table.history().select("id", "version", "replaced_in", length("text")).collect()
    )
    unchanged_rows = [(key, 0, None, size) for key in range(size) if key not in (1, 2)]
    assert sorted(history) == sorted(
        [*unchanged_rows, (1, 0, None, 7), (2, 0, 2, size), (2, 2, None, 7)]
    )

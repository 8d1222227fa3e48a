"""Range-partition a table by key into shards of nearly equal byte size.

Splitters are taken at the quantiles of a size-weighted key sample, giving many more ranges than
shards. Range sizes are then computed exactly, and overloaded ranges are resampled and split. Each
shard is assigned consecutive ranges. Row numbers are computed per range, never over a whole shard.

All row-level processing uses built-in DataFrame functions.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillwatch.functions.numbers import hash_fraction
from tillwatch.llm.columns import unique_column_name
from tillwatch.sources.filesystem import publishing
from tillwatch.sources.scratch import materialize

# A range is overloaded if its load, excluding its largest row, exceeds this multiple of the target.
_MAX_RANGE_LOAD_FACTOR = 3
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class ShardSettings:
    """Sharding options. About ``shards * ranges_per_shard * samples_per_range`` keys are sampled for any table.

    A shard boundary may shift by ``tolerance`` times the target shard size to keep rows with the same
    leading key together.
    """

    shards: int = 8
    ranges_per_shard: int = 128
    samples_per_range: int = 16
    tolerance: float = 0.04


def shard_documents(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Assign shards balanced by ``document_size``, in pseudorandom hash order with identical texts adjacent."""
    return assign_shards(
        docs, [xxhash64("text"), col("doc_id")], document_size(), settings
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    rows: DataFrame,
    keys: Sequence[Column],
    size: Column,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index in the shard in key order.

    Null keys sort first, and a null or negative size is treated as 0. Rows with equal keys, including
    exact duplicates, get distinct slots and may span shards if needed for balance. With fewer rows
    than shards, the trailing shards are empty, and empty input gives empty output. A row is never
    split, regardless of size. Existing ``shard`` and ``slot`` columns are overwritten; all other
    columns are preserved.
    """
    sort_key_col, size_col, range_col = (
        unique_column_name(rows, prefix) for prefix in ("place", "weight", "range")
    )
    key_fields = [key.alias(f"key_{i}") for i, key in enumerate(keys)]
    sort_key = struct(
        struct(*key_fields).alias("keys"), monotonically_increasing_id().alias("copy")
    )
    rows = materialize(
        rows.withColumns(
            {sort_key_col: sort_key, size_col: greatest(size.cast("long"), lit(0))}
        )
    )

    splitters, range_stats = _compute_splitters(
        rows.select(sort_key_col, size_col).toDF("place", "size"), settings
    )
    shard_by_range = [0] * (len(splitters) + 1)
    slot_offsets = [0] * (len(splitters) + 1)
    for shard, (start, end) in enumerate(
        pairwise(_shard_boundaries(range_stats, settings))
    ):
        shard_ranges = range_stats[start:end]
        for stats, offset in zip(
            shard_ranges, accumulate((stats.rows for stats in shard_ranges), initial=0)
        ):
            shard_by_range[stats.range], slot_offsets[stats.range] = shard, offset

    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col)) - 1
    )
    output_cols = {
        "shard": _array_literal(shard_by_range, "array<int>")[col(range_col)],
        "slot": _array_literal(slot_offsets, "array<long>")[col(range_col)]
        + index_in_range,
    }
    return (
        rows.withColumn(range_col, _range_of(rows, sort_key_col, splitters))
        .withColumns(output_cols)
        .drop(sort_key_col, size_col, range_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard, with rows sorted by slot."""
    with publishing(sharded_df.sparkSession, folder) as staging_path:
        sharded_df.orderBy("shard", "slot").write.parquet(
            staging_path, mode="append", partitionBy="shard"
        )


def _compute_splitters(
    rows: DataFrame, settings: ShardSettings
) -> tuple[list[str], list[Row]]:
    """Return JSON-encoded splitters that leave no range overloaded, and statistics for the non-empty ranges."""
    n_rows, total_size = rows.agg(F.count("*"), F.sum("size")).first()
    if not n_rows:
        return [], []
    # Add the average row size to each row's load, so that many tiny rows can also overload a range.
    rows = rows.withColumn("load", col("size") + (total_size + 1) / n_rows)
    target_load = (2 * total_size + 1) / (settings.shards * settings.ranges_per_shard)

    splitters, overloaded_ids = [], [0]
    for attempt in count():
        overloaded_df = rows.withColumn(
            "range", _range_of(rows, "place", splitters)
        ).filter(col("range").isin(overloaded_ids))
        new_splitters = _sample_splitters(
            overloaded_df, target_load, settings.samples_per_range, attempt
        )
        splitters = [
            splitter
            for i in range(len(splitters) + 1)
            for splitter in (*new_splitters[i], *splitters[i : i + 1])
        ]
        range_stats = _weigh(
            rows.withColumn("range", _range_of(rows, "place", splitters))
        )
        overloaded_ids = [
            stats.range
            for stats in range_stats
            if stats.divisible_load > _MAX_RANGE_LOAD_FACTOR * target_load
        ]
        if not overloaded_ids:
            return splitters, range_stats


def _sample_splitters(
    rows: DataFrame, share: float, samples_per_range: int, attempt: int
) -> defaultdict[int, list[str]]:
    """Select splitters for each range from a load-weighted sample, targeting a load of ``share`` per subrange."""
    # The first attempt hashes only the keys, so the result does not depend on the input partitioning.
    uniform_hash = hash_fraction("place" if attempt else "place.keys", lit(attempt))
    load_per_sample = share / samples_per_range
    sample_df = rows.filter(uniform_hash * load_per_sample < col("load"))
    if not attempt:
        normalized_key = col("place").withField("copy", lit(0).cast("long"))
        sample_df = sample_df.select(
            "range", normalized_key.alias("place"), "load"
        ).distinct()

    splitters = defaultdict(list)
    running_load = defaultdict(float)
    sort_key_json = to_json("place", _JSON_TIMESTAMP_OPTIONS)
    for range_id, sort_key, load in (
        sample_df.orderBy("place").select("range", sort_key_json, "load").collect()
    ):
        if (
            running_load[range_id]
            and running_load[range_id] + max(load, load_per_sample) > share
        ):
            splitters[range_id].append(sort_key)
            running_load[range_id] = 0.0
        running_load[range_id] += max(load, load_per_sample)
    return splitters


def _weigh(rows: DataFrame) -> list[Row]:
    stats_df = rows.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        (F.sum("load") - F.max("load")).alias("divisible_load"),
        F.min("place.keys.key_0").alias("first_key"),
        F.max("place.keys.key_0").alias("last_key"),
    )
    return sorted(stats_df.collect(), key=lambda stats: stats.range)


def _shard_boundaries(range_stats: list[Row], settings: ShardSettings) -> list[int]:
    """Return the index of each shard's first range, followed by the total number of ranges.

    Each shard targets an equal fraction of the remaining size.
    """
    cumulative_sizes = list(
        accumulate((stats.size for stats in range_stats), initial=0)
    )
    key_boundaries = [
        i
        for i in range(1, len(range_stats))
        if range_stats[i - 1].last_key != range_stats[i].first_key
    ]

    def find_nearest_boundary(
        candidates: Sequence[int], size: float, previous_boundary: int
    ) -> int | None:
        index = bisect_left(candidates, size, key=cumulative_sizes.__getitem__)
        neighbors = [
            boundary
            for boundary in candidates[max(0, index - 1) : index + 1]
            if boundary > previous_boundary
        ]
        return min(
            neighbors,
            key=lambda boundary: abs(cumulative_sizes[boundary] - size),
            default=None,
        )

    boundaries = [0]
    for remaining_shards in range(settings.shards, 1, -1):
        target_size = (
            cumulative_sizes[-1] - cumulative_sizes[boundaries[-1]]
        ) / remaining_shards
        target_offset = cumulative_sizes[boundaries[-1]] + target_size
        end = find_nearest_boundary(key_boundaries, target_offset, boundaries[-1])
        if (
            end is None
            or abs(cumulative_sizes[end] - target_offset)
            > settings.tolerance * target_size
        ):
            end = find_nearest_boundary(
                range(len(cumulative_sizes)), target_offset, boundaries[-1]
            )
        boundaries.append(
            min(boundaries[-1] + 1, len(range_stats)) if end is None else end
        )
    return [*boundaries, len(range_stats)]


def _range_of(rows: DataFrame, place: str, splitters: list[str]) -> Column:
    """Find each row's range ID by binary search: the number of splitters at or below its sort key ``place``."""
    if not splitters:
        return lit(0)
    splitter_array = _array_literal(splitters, ArrayType(rows.schema[place].dataType))
    steps = lit([1 << power for power in reversed(range(len(splitters).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(splitter_array, index + step - 1) <= col(place), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _array_literal(values: list, kind: ArrayType | str) -> Column:
    """Build an array literal from numbers or JSON values, which Spark parses once during query planning."""
    return from_json(
        lit(f"[{','.join(map(str, values))}]"), kind, _JSON_TIMESTAMP_OPTIONS
    )

"""Null-safe joins that handle skewed keys."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillwatch.operators.slices import BOUNDS, SLICE, plan_slices

SALTS = "_salts"

_SALT = "_salt"
# Maximum number of 64-bit words in a key bitmap, regardless of the number of keys.
_BITMAP_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality of the keys, keeping one copy of the key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [equal_null(key, right_key) for key, right_key in right_keys.items()],
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def lookup_join(
    df: DataFrame, lookups: Mapping[str, DataFrame], row_key: Sequence[str]
) -> DataFrame:
    """Left-join to lookup tables of any size. ``lookups`` maps each join key to its table.

    The rows of a hot key are salted by ``row_key`` into as many slices as needed, and only
    that key's lookup row is replicated to each slice.
    """
    salted = df.withColumn(_SALT, xxhash64(*row_key))
    slice_plans = plan_slices(salted, {(key,): () for key in lookups}, [_SALT])
    for key, lookup in lookups.items():
        if slices := slice_plans.get((key,)):
            sliced = slices.assign(salted)
            replicated = slices.copy_to_all(lookup)
            salted = join_null_safe(sliced, replicated, [key, SLICE], "left").drop(
                SLICE, *BOUNDS
            )
        else:
            salted = join_null_safe(salted, lookup, [key], "left")
    return salted.drop(_SALT)


def salted_lookup_join(
    df: DataFrame, key: str, lookup: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Left-join like ``lookup_join``, taking each key's salt count from the ``SALTS`` column. Supports streams.

    A hash and a salt count are broadcast for each key with multiple salts, so the number of such keys must be bounded.
    """
    hot_keys = (
        lookup.filter(col(SALTS) > 1)
        .groupBy(xxhash64(key).alias("_hot"))
        .agg(F.max(SALTS).alias(SALTS))
    )

    def with_salt_counts(side: DataFrame) -> DataFrame:
        joined = side.join(broadcast(hot_keys), xxhash64(key) == col("_hot"), "left")
        return joined.fillna({SALTS: 1}).drop("_hot")

    salted = with_salt_counts(df).withColumn(_SALT, pmod(xxhash64(*row_key), SALTS))
    replicated = with_salt_counts(lookup.drop(SALTS)).withColumn(
        _SALT, explode(sequence(lit(0), col(SALTS) - 1))
    )
    return join_null_safe(
        salted.drop(SALTS), replicated.drop(SALTS), [key, _SALT], "left"
    ).drop(_SALT)


def split_by_keys(
    df: DataFrame, keys: DataFrame, num_words: int = _BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches for ``keys``, without shuffling ``df``.

    Keys are hashed into a bounded bitmap, which is broadcast. Only the possible matches need an
    exact join; their false positive rate grows as the bitmap fills up.
    """
    keys = keys.select(
        *(
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    bit_index = pmod(xxhash64(*keys.columns), 64 * num_words).cast("int")
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_anti"), df.join(bitmap, is_set, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

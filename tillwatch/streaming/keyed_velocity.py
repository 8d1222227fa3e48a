"""Streaming velocity features from keyed state, so a micro-batch neither rereads nor shuffles earlier payments.

The output matches ``velocity``, which windows a day of stored payments in each batch. This job calls
Python for each key that receives data or times out, and Spark scans the keys for timeouts. That costs
more per payment, so it is intended for batches covering a small fraction of a day, not for backfills.

State is keyed by entity and shard. A hot entity's payments are spread over 360 shards by event time, and
only ten-second totals go to a single shard; ``velocity_state`` explains how windows are built from those.
Event-time timeouts finalize a payment once no late data can affect it, and evict a shard after its longest
window. Python call overhead far exceeds the work per shard, so shards are hashed into ``state_keys`` keys.
"""

from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    posexplode,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tillwatch.features.velocity import AMOUNT_WINDOWS, COUNT_WINDOWS
from tillwatch.functions.times import HOUR
from tillwatch.operators.payments import with_card_keys
from tillwatch.schema import CARD, EMAIL, ID, MERCHANT, PRICE, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.filesystem import exists, read_json, write_json
from tillwatch.sources.scratch import temporarily
from tillwatch.streaming import velocity_state
from tillwatch.streaming.admission import MAX_DELAY, Admissions
from tillwatch.streaming.feeds import EndOfStream, start
from tillwatch.streaming.velocity_state import (
    PARTIALS_SCHEMA,
    SHARD_KEYS,
    SLICE,
    STATE_SCHEMA,
    TOTALS_SHARD,
)

# Pickle the executor-side code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(velocity_state)

STATE_KEYS = 512

_ENTITIES = (EMAIL, CARD, MERCHANT)
_WINDOW_KEYS = ["kind", "entity", "slice", "hours"]


def keyed_velocity_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of finalized velocity rows, with one load per micro-batch."""
    return AppendTable(spark, f"{output}/keyed_velocity")


def follow_velocity(
    spark: SparkSession,
    output: str,
    every: timedelta | None = None,
    state_keys: int = STATE_KEYS,
) -> StreamingQuery:
    """Stream the payments that ``admit_deliveries`` writes to ``output`` and append their finalized velocity rows.

    ``state_keys`` is fixed on the first run. Updating a key rewrites all of its state, so allow one key per few
    hundred daily payments.
    """
    Admissions(spark, output).require_open()
    return _start_velocity_query(spark, output, every, state_keys)


def close_keyed_velocity(spark: SparkSession, output: str) -> DataFrame:
    """Finalize the pending payments and return all velocity rows.

    Call only after the feed has permanently ended and the query has stopped.
    """
    Admissions(spark, output).close()
    _ending(spark, output).declare()
    _start_velocity_query(spark, output, None, STATE_KEYS).awaitTermination()
    return keyed_velocity_table(spark, output).read()


def state_entries(payments: DataFrame, state_keys: int = STATE_KEYS) -> DataFrame:
    """Build a ``shard`` entry and a slice-total entry per payment and entity, each with its state ``key``."""
    event_micros = unix_micros(TIME)
    entity_keys = (
        coalesce(concat(lit("="), col(name).cast("string")), lit(""))
        for name in _ENTITIES
    )
    entries = with_card_keys(payments).select(
        posexplode(array(*entity_keys)).alias("kind", "entity"),
        (pmod(event_micros, velocity_state.HOUR) / SLICE).cast("int").alias("shard"),
        event_micros.alias("at"),
        col(ID).alias("id"),
        lit(1).cast("long").alias("payments"),
        col(PRICE).alias("amount"),
        "received_at",
    )
    slice_cols = {
        "shard": lit(TOTALS_SHARD),
        "at": col("at") - pmod("at", SLICE),
        "id": lit(0).cast("long"),
    }
    totals = entries.withColumns(slice_cols).mapInArrow(
        velocity_state.combine_totals, entries.schema.toNullable()
    )
    return entries.union(totals).withColumn(
        "key", pmod(xxhash64(*SHARD_KEYS), state_keys)
    )


def _start_velocity_query(
    spark: SparkSession, output: str, every: timedelta | None, state_keys: int
) -> StreamingQuery:
    if not exists(spark, layout_path := f"{output}/keyed_layout.json"):
        write_json(spark, layout_path, {"state_keys": state_keys})
    windows = {*COUNT_WINDOWS.values(), *AMOUNT_WINDOWS.values()}
    hours_by_kind = [
        sorted(length // HOUR for key, length in windows if key == name)
        for name in _ENTITIES
    ]

    def update_group_state(_key, batches, state):
        return velocity_state.update_state(hours_by_kind, batches, state)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with temporarily(batch) as batch_partials:
            keyed_velocity_table(batch.sparkSession, output).append_batch(
                _sum_partial_aggregates(batch_partials), batch_id
            )

    # Admission rejects payments made more than MAX_DELAY before the latest arrival, so no row is behind this watermark.
    delay = MAX_DELAY + timedelta(milliseconds=1)
    entries = state_entries(
        Admissions(spark, output).counted_stream(), **read_json(spark, layout_path)
    )
    grouped = (
        _ending(spark, output).watermark(entries, "received_at", delay).groupBy("key")
    )
    partials = grouped.applyInPandasWithState(
        update_group_state,
        PARTIALS_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return start(
        partials.writeStream.foreachBatch(write_batch),
        f"{output}/keyed_checkpoint",
        every,
    )


def _sum_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Return one row per payment, adding its window edges to the whole-slice aggregates shared across its slice."""
    middle_totals = partials.where("is_middle").select(
        *_WINDOW_KEYS, struct("payments", "amount").alias("middle")
    )
    columns = []
    for measure, windows in (("payments", COUNT_WINDOWS), ("amount", AMOUNT_WINDOWS)):
        for name, (key, length) in windows.items():
            is_window = (col("kind") == _ENTITIES.index(key)) & (
                col("hours") == length // HOUR
            )
            columns.append(
                F.max(when(is_window, col(measure) + col("middle")[measure])).alias(
                    name
                )
            )
    return (
        partials.where(~col("is_middle"))
        .join(middle_totals, _WINDOW_KEYS)
        .groupBy(col("id").alias(ID))
        .agg(*columns)
    )


def _ending(spark: SparkSession, output: str) -> EndOfStream:
    return EndOfStream(spark, f"{output}/keyed_ending")

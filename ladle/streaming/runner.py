"""Run a streaming query that upserts into a keyed table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladle.session import session_settings
from ladle.sources.scratch import temporary_tables
from ladle.streaming.keyed_table import KeyedTable

TRIGGER_INTERVAL_SETTING = "spark.ladle.triggerInterval"

# State never expires and would outgrow the heap, so use RocksDB unless the session overrides it.
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKS_DB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps a micro-batch and its batch ID to the rows to upsert.
ChangesFunction = Callable[[DataFrame, int], DataFrame]


def run_streaming_upsert(
    table: KeyedTable,
    stream_df: DataFrame,
    compute_changes: ChangesFunction | None = None,
) -> DataFrame:
    """Upsert each available micro-batch, or its ``compute_changes`` output, and return the table.

    The checkpoint is stored in the table's directory, so neither exists without the other.
    If ``spark.ladle.triggerInterval`` is set, the query polls for new files until it is stopped.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Already committed, but the batch must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables():
            table.upsert(
                compute_changes(batch_df, batch_id) if compute_changes else batch_df,
                batch_id,
            )

    interval = stream_df.sparkSession.conf.get(TRIGGER_INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", (table.stored.folder / "_checkpoint").path)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the override is only needed for start().
    spark = stream_df.sparkSession
    state_settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_DEFAULTS.items()
    }
    with session_settings(spark, state_settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()

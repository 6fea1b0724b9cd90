"""Write a stream to a warehouse table with exactly-once semantics across restarts.

Records can be redelivered or corrected weeks later, and late data must not be dropped. The streams in this package
therefore use no watermark. They keep their state on disk and their results in tables partitioned by date.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from matinee.operators.frames import summarize
from matinee.session import default_settings, is_local
from matinee.sources.scratch import materialized
from matinee.sources.warehouse import Warehouse
from matinee.streaming.progress import StreamCheckpoint

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation combines duplicates
    before the shuffle. A row is new if its earliest and latest batch timestamps are equal. Spark fixes the timestamp
    per batch and stores it in the checkpoint, so a replayed batch produces the same result.
    """
    distinct_events = summarize(
        events.withColumn("batch_time", current_timestamp()),
        events.columns,
        is_new="min(batch_time) = max(batch_time)",
    )
    return distinct_events.filter("is_new").drop("is_new")


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    apply_batch: Callable[[DataFrame, dict], None],
) -> DataFrame:
    """Process all available data, stop, and return the table. The next call resumes from the checkpoint.

    ``apply_batch`` receives each materialized batch, which it may read repeatedly, and the stream position. Its last
    step must publish ``table`` with that position as its ``notes`` metadata, which is how replays are detected.
    """
    spark = warehouse.spark
    checkpoint = StreamCheckpoint(spark, f"{warehouse.folder(table)}/_progress")
    checkpoint.verify(warehouse.notes(table))

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        # Materialize a replayed batch even if it was already applied, because that restores the streaming state.
        with materialized(spark, batch, "batch") as materialized_batch:
            if batch_id > warehouse.notes(table).get("batch_id", -1):
                apply_batch(materialized_batch, checkpoint.position(batch_id))

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch_once)
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, default_settings(spark, _get_state_store_settings(spark)):
        query = writer.start(checkpointLocation=checkpoint.folder)
    query.awaitTermination()
    if warehouse.current(table) is None:
        apply_batch(spark.read.schema(stream.schema).parquet(), checkpoint.position(-1))
    return warehouse.read(table)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, which a query copies from the session when it starts."""
    partition_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        _STATE_STORE_SETTINGS | partition_settings
        if is_local(spark)
        else _STATE_STORE_SETTINGS
    )
